"""Token ids as compact files, compressed with a Re-Pair grammar and readable at any position.

A file holds a run of documents in ascending id order. Its token ids are compressed by rounds:
the pairs of neighbouring ids that occur most often each get a new symbol (a rule) that replaces
them, until few are left that pay. Stored are the rules, how many tokens each symbol expands to,
and the symbols that remain, so any span of tokens can be decoded by expanding the symbols that
cover it alone. Files are rows of a Parquet table, which every store that Spark writes to can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.text import text_blocks
from huddle.llm.tokens import encoder

#: Symbols are stored in 16 bits, or in 32 if the tokenizer's own ids don't fit.
MAX_SYMBOLS = 1 << 16
MAX_ROUNDS = 4
_TABLE_BITS = 20

FILE_SCHEMA = (
    "shard int, file int, n_tokens long, first_symbol int, doc_ids binary, doc_tokens binary, rules binary, lengths binary, symbols binary"
)


def _symbol_type(first_symbol: int) -> str:
    return "<u2" if first_symbol <= MAX_SYMBOLS else "<u4"


def _without_overlap(at: np.ndarray) -> np.ndarray:
    """From positions of pairs, the ones replaced when reading from the left."""
    new_run = np.ones(len(at), bool)
    new_run[1:] = np.diff(at) > 1
    run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - run_start) % 2 == 0]


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """``(symbols, rules)``: rule ``i`` is the pair that symbol ``first_symbol + i`` stands for."""
    ids = ids.astype(np.int64)
    rules = np.zeros((0, 2), np.int64)
    most = MAX_SYMBOLS if first_symbol <= MAX_SYMBOLS else first_symbol + MAX_SYMBOLS
    for _ in range(MAX_ROUNDS):
        free = most - first_symbol - len(rules)
        if free <= 0 or len(ids) < 2:
            break
        slot = ids[:-1] * 40503
        slot ^= ids[1:]
        slot &= (1 << _TABLE_BITS) - 1
        counts = np.bincount(slot, minlength=1 << _TABLE_BITS)
        # A rule stores 8 bytes and saves 2 at each use. Early rounds leave symbols for later ones.
        top = np.argpartition(-counts, min(free // 3 + 1, len(counts) - 1))[: free // 3 + 1]
        top = top[counts[top] >= 8]
        if not len(top) or counts[top].sum() < len(ids) // 50:
            break
        rule_of = np.full(1 << _TABLE_BITS, -1)
        rule_of[top] = np.arange(len(top))
        rule = rule_of[slot]
        at = np.flatnonzero(rule >= 0)
        rule = rule[at]
        pairs = np.zeros((len(top), 2), np.int64)
        pairs[rule, 0], pairs[rule, 1] = ids[at], ids[at + 1]
        same = (pairs[rule, 0] == ids[at]) & (pairs[rule, 1] == ids[at + 1])
        at, rule = at[same], rule[same]
        chosen = np.zeros(len(ids), bool)
        chosen[_without_overlap(at)] = True
        used = chosen[at]
        at, rule = at[used], rule[used]
        ids[at] = rule + first_symbol + len(rules)
        keep = np.ones(len(ids), bool)
        keep[at + 1] = False
        ids = ids[keep]
        rules = np.concatenate([rules, pairs])
    return ids.astype(_symbol_type(first_symbol)), rules


def expansions(rules: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of every symbol, one after the other, and how many each symbol stands for."""
    ids = np.arange(first_symbol + len(rules))
    lengths = np.ones(len(ids), np.int64)
    while ids.max() >= first_symbol:
        paired = ids >= first_symbol
        place = np.cumsum(1 + paired) - 1 - paired
        out = np.empty(place[-1] + 1 + paired[-1], np.int64)
        out[place[~paired]] = ids[~paired]
        at, pair = place[paired], rules[ids[paired] - first_symbol]
        out[at], out[at + 1] = pair[:, 0], pair[:, 1]
        ids = out
    for i, (a, b) in enumerate(rules):  # a rule refers to earlier symbols only
        lengths[first_symbol + i] = lengths[a] + lengths[b]
    return ids.astype("<u4"), lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The tokens that ``symbols`` stand for."""
    tokens, lengths = expansions(rules, first_symbol)
    begin = np.cumsum(lengths) - lengths
    counts = lengths[symbols]
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return tokens[np.repeat(begin[symbols] - (ends - counts), counts) + np.arange(total)]


def decode_span(file: dict, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of one file (a row of the table), expanding only what covers them."""
    rules = np.frombuffer(file["rules"], "<i4").reshape(-1, 2)
    symbols = np.frombuffer(file["symbols"], _symbol_type(file["first_symbol"]))
    lengths = np.concatenate([np.ones(file["first_symbol"], np.int64), np.frombuffer(file["lengths"], "<i4")])
    ends = np.cumsum(lengths[symbols])
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop) + 1
    before = ends[a - 1] if a else 0
    return expand(symbols[a:b], rules, file["first_symbol"])[start - before : stop - before]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0, first_symbol: int = 50257,
    file_tokens: int = 1 << 21, id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Write the ids of all texts, ``end_id`` after each, in ascending id order to ``folder``.

    Null and empty texts have the end id alone. ``first_symbol`` is the tokenizer's number of
    ids. A file closes after about ``file_tokens`` tokens, at a document's end. Rows that share
    an id follow each other; rows without one come first.
    """

    def run(batches):
        encode, shard, file = encoder(tokenizer_json).encode, TaskContext.get().partitionId(), 0
        names, counts, parts, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            symbols, rules = compress(np.concatenate(parts), first_symbol)
            lengths = expansions(rules, first_symbol)[1][first_symbol:]
            row = {
                "shard": shard, "file": file, "n_tokens": held, "first_symbol": first_symbol,
                "doc_ids": pa.concat_arrays(names).fill_null(-1).to_numpy(zero_copy_only=False).astype("<i8").tobytes(),
                "doc_tokens": np.concatenate(counts).astype("<i8").tobytes(),
                "rules": rules.astype("<i4").tobytes(), "lengths": lengths.astype("<i4").tobytes(), "symbols": symbols.tobytes(),
            }
            types = {"shard": pa.int32(), "file": pa.int32(), "first_symbol": pa.int32()}
            return pa.RecordBatch.from_arrays([pa.array([v], types.get(k)) for k, v in row.items()], names=list(row))

        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                ids, first = encode(texts, end_id)
                names.append(batch.column(0).slice(texts.first_row, len(texts)))
                counts.append(np.diff(first))
                parts.append(ids)
                held += len(ids)
                if held >= file_tokens:
                    yield close()
                    names, counts, parts, held, file = [], [], [], 0, file + 1
        if parts:
            yield close()

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    source.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, FILE_SCHEMA).write.parquet(folder)


def read_token_files(files: DataFrame) -> DataFrame:
    """``(id, start, ids)`` for each document: its tokens as little-endian unsigned 32-bit ids, and how many precede it.

    ``files`` is the table that ``write_token_files`` wrote. Tokens are numbered from the per-file totals.
    """
    totals = files.select("shard", "file", "n_tokens")
    before = F.sum("n_tokens").over(Window.orderBy("shard", "file")) - F.col("n_tokens")
    numbered = files.join(totals.select("shard", "file", before.alias("before")), ["shard", "file"])

    def run(batches):
        for batch in batches:
            for file in batch.to_pylist():
                rules = np.frombuffer(file["rules"], "<i4").reshape(-1, 2)
                ids = expand(np.frombuffer(file["symbols"], _symbol_type(file["first_symbol"])), rules, file["first_symbol"])
                names, counts = np.frombuffer(file["doc_ids"], "<i8"), np.frombuffer(file["doc_tokens"], "<i8")
                ends = np.concatenate([[0], np.cumsum(counts)])
                for i in range(0, len(names), 1000):
                    part = ends[i : i + 1001]
                    binary = pa.Array.from_buffers(
                        pa.large_binary(), len(part) - 1,
                        [None, pa.py_buffer(((part - part[0]) * 4).tobytes()), pa.py_buffer(ids[part[0] : part[-1]].tobytes())],
                    )
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[i : i + 1000]), pa.array(part[:-1] + file["before"]), binary.cast(pa.binary())], names=["id", "start", "ids"]
                    )

    return numbered.mapInArrow(run, "id long, start long, ids binary")
