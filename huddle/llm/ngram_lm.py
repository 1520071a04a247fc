"""Score texts with a word n-gram model of the whole corpus, as a backoff automaton.

The automaton's states are the histories that the training texts hold. A state has an arc for each
word seen after it, and a failure arc to the next shorter history. The more often a history was
seen, the less weight its failure arc has. The state after a word depends on the last words alone,
so a block of texts is traversed at once.

The model may be far larger than a task's memory, and is never gathered anywhere. Documents are
dealt into blocks of bounded size. Each block sends the different n-grams of its texts, with their
counts, to shards by hash; a shard adds up what all blocks counted and answers each block with the
totals of what it asked for, in the order asked, so that no n-gram travels back. That answer is the
part of the automaton that the block's texts can reach. Frequent words cost one entry a block, so
they make no shard large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.text import per_text, text_blocks, window_hashes, words

BLOCK_BYTES = 16 << 20
_END = np.uint64(0x2545F4914F6CDD1D)
_MAX_SHARDS = 1 << 24


def _tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, with an end token after each, and each text's first token."""
    parts, sizes = [], [np.zeros(1, np.int64)]
    for texts in text_blocks(column):
        _, _, hashes, first = words(texts, lower=True)
        parts.append(np.insert(hashes, first[1:], _END))
        sizes.append(np.diff(first) + 1)
    return np.concatenate(parts), np.cumsum(np.concatenate(sizes))


def _grams(tokens: np.ndarray, first: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one order inside each text, and the positions of their last tokens."""
    if order == 1:
        return tokens, np.arange(len(tokens))
    owner, hashes = per_text(first), window_hashes(tokens, order)
    at = np.flatnonzero(owner[: len(hashes)] == owner[order - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return hashes[at], at + order - 1


def _packed(hashes: np.ndarray, order: int) -> bytes:
    """Hashes in 6 bytes, or for longer n-grams in 5: their shard stands for the rest.

    A shard holds a few million n-grams, so about one longer one in a million shares its 5 bytes with another.
    """
    raw = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.ascontiguousarray(raw[:, : 6 if order == 1 else 5]).tobytes()


def _unpacked(data: bytes, order: int) -> np.ndarray:
    size = 6 if order == 1 else 5
    raw = np.zeros((len(data) // size, 8), np.uint8)
    raw[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return raw.view("<u8")[:, 0]


def _different(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in ascending order, and each hash's place among them."""
    return np.unique(hashes, return_inverse=True)


def _packed_counts(counts: np.ndarray) -> dict[str, bytes]:
    """Counts in one byte each; those from 255 up follow in full."""
    return {"counts": np.minimum(counts, 255).astype(np.uint8).tobytes(), "large": counts[counts >= 255].astype("<i8").tobytes()}


def _unpacked_counts(rows: pa.Table) -> np.ndarray:
    """The counts of all rows, one after another."""
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(b"".join(rows["large"].to_pylist()), "<i8")
    return counts


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) * np.uint64(shards) >> np.uint64(24)).astype(np.int64)


def score_texts(
    docs: DataFrame, train: Column, order: int = 3, prior: float = 20.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_tokens, n_known, train_tokens, train_types, base_score, score)`` for each row of ``docs``.

    The model learns from the rows where ``train`` is true. Tokens are lower-cased words and an end
    for each text, so null and empty texts have one token. ``base_score`` is the base-10 logarithm of the text's
    probability under single-token counts, each one higher than counted. ``score`` is that of the
    automaton: after a history seen ``c`` times, a word has ``c / (c + prior)`` times its share of
    what followed there, plus ``prior / (c + prior)`` times its probability after the shorter
    history. So the probabilities after any history sum to one. Repeated rows count and score each by itself. Without
    training texts both use the smoothed counts of nothing; an empty table gives no rows.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    shards = min(2 * blocks, _MAX_SHARDS)
    block = F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int")
    texts = docs.select(
        block.alias("block"), F.col(id_col).cast("long").alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text_col).cast("string").alias("text")
    )

    def ask(table: pa.Table) -> pa.Table:
        tokens, first = _tokens(table["text"])
        trained = np.repeat(table["train"].to_numpy(), np.diff(first))
        rows = []
        for n in range(1, order + 1):
            hashes, at = _grams(tokens, first, n)
            use = trained[at]
            different, place = _different(hashes)
            counts = np.bincount(place[use], minlength=len(different))
            cuts = np.searchsorted(_shard_of(different, shards), np.arange(shards + 1))
            rows += [
                {"shard": s, "block": table["block"][0].as_py(), "size": n, "grams": _packed(different[a:b], n), **_packed_counts(counts[a:b])}
                for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a
            ]
        return pa.Table.from_pylist(rows, pa.schema([*places, ("grams", pa.binary()), *packed]))

    def answer(table: pa.Table) -> pa.Table:
        rows, types, total, shard = [], 0, 0, table["shard"][0].as_py()
        for n in range(1, order + 1):
            part = table.filter(pa.compute.equal(table["size"], n))
            if not len(part):
                continue
            asked = [_unpacked(x, n) for x in part["grams"].to_pylist()]
            different, place = _different(np.concatenate(asked))
            sums = np.bincount(place, _unpacked_counts(part), len(different)).astype(np.int64)
            if n == 1:
                types, total = int((sums > 0).sum()), int(sums.sum())
            ends = np.cumsum([len(x) for x in asked])[:-1]
            rows += [
                {"shard": shard, "block": b, "size": n, **_packed_counts(mine), "types": 0, "total": 0}
                for b, mine in zip(part["block"].to_pylist(), np.split(sums[place], ends), strict=True)
            ]
        rows += [{"shard": shard, "block": b, "size": 0, "counts": b"", "large": b"", "types": types, "total": total} for b in range(blocks)]
        return pa.Table.from_pylist(rows, pa.schema([*places, *packed, ("types", pa.int64()), ("total", pa.int64())]))

    def traverse(table: pa.Table, model: pa.Table) -> pa.Table:
        if not len(table):
            return schema.empty_table()
        types, total = (pa.compute.sum(model[c]).as_py() for c in ("types", "total"))
        tokens, first = _tokens(table["text"])
        found = []
        for n in range(1, order + 1):
            part = model.filter(pa.compute.equal(model["size"], n)).sort_by("shard")
            hashes, at = _grams(tokens, first, n)
            seen = np.zeros(len(tokens), np.int64)
            seen[at] = _unpacked_counts(part)[_different(hashes)[1]]  # shards hold ascending ranges of hashes
            found.append(seen)
        chance = (found[0] + 1) / (total + types + 1)
        base = np.log10(chance)
        for shorter, longer in zip(found[:-1], found[1:], strict=True):
            history = np.append(0, shorter[:-1])  # how often the state before each token was seen
            history[first[:-1]] = 0
            chance = (longer + prior * chance) / (history + prior)
        sums = [np.add.reduceat(x, first[:-1]) for x in (found[0] > 0, base, np.log10(chance))]
        n = len(table)
        columns = [table["id"], np.diff(first), sums[0].astype(np.int64), np.full(n, total), np.full(n, types), sums[1], sums[2]]
        return pa.Table.from_arrays([c if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns], schema=schema)

    places = [("shard", pa.int32()), ("block", pa.int32()), ("size", pa.int32())]
    packed = [("counts", pa.binary()), ("large", pa.binary())]
    names = ["id", "n_tokens", "n_known", "train_tokens", "train_types"]
    schema = pa.schema([*[(c, pa.int64()) for c in names], ("base_score", pa.float64()), ("score", pa.float64())])
    asked = texts.groupBy("block").applyInArrow(ask, "shard int, block int, size int, grams binary, counts binary, large binary")
    answers = asked.groupBy("shard").applyInArrow(answer, "shard int, block int, size int, counts binary, large binary, types long, total long")
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        traverse, ", ".join([*[f"{c} long" for c in names], "base_score double", "score double"])
    )
    return scored.withColumnRenamed("id", id_col)
