"""Near-duplicate documents by SimHash fingerprints, pigeonhole blocks and exact Hamming distances.

1. A text's fingerprint has 64 bits, each the majority vote of that bit over the hashes of all word
   shingles. Documents with equal fingerprints form one class, which one row stands for.
2. A fingerprint is split into twice as many blocks as bits may differ. Two close fingerprints then
   agree in at least half of the blocks, so every choice of half the blocks is a join key. A key
   fixes 32 bits, which unrelated fingerprints seldom share, at any size of the corpus.
3. The fingerprints of a key are compared exactly. If one key has very many, they are split by the
   same rule once more. What leaves the comparison is one link per fingerprint and not all pairs.
4. Links are grouped into components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.components import link_components
from huddle.llm.storage import stored

BITS = 64
SEED = 42
#: From so many fingerprints on, splitting a key again is cheaper than comparing all of them.
CROWDED = 2000
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes | None, width: int = 4) -> int:
    """The majority of each bit over the hashes of all runs of ``width`` words; 0 without words.

    Letters A-Z count as a-z. A text of fewer words has one run, all of them.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    width = min(width, len(words))
    runs = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.uint64, len(words) - width + 1)
    votes = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def block_masks(distance: int, bits: np.ndarray) -> np.ndarray:
    """Masks of which any two values that differ in ``distance`` of ``bits`` or fewer agree under at least one."""
    if not distance:
        return np.array([np.bitwise_or.reduce(bits)])
    blocks = [np.bitwise_or.reduce(b) for b in np.array_split(bits, 2 * distance)]
    return np.array([np.bitwise_or.reduce(chosen) for chosen in itertools.combinations(blocks, distance)])


def _close_pairs(prints: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs in each group (a run of equal ``groups``) that differ in ``distance`` bits or fewer."""
    end = np.searchsorted(groups, groups, "right")
    at, pairs = np.arange(len(prints)), [np.zeros((2, 0), np.int64)]
    for step in range(1, len(prints)):
        at = at[at + step < end[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        pairs.append(np.stack([near, near + step]))
    return tuple(np.concatenate(pairs, axis=1))


def _spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` items with links between them, the smallest item of each one's component."""
    label = np.arange(n)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def close_links(keys: np.ndarray, prints: np.ndarray, distance: int, crowded: int = CROWDED) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of each key (in order) as all pairs within ``distance`` would."""
    sizes = np.searchsorted(keys, keys, "right") - np.searchsorted(keys, keys)
    found = []
    few = (sizes > 1) & (sizes <= crowded)
    a, b = _close_pairs(prints[few], keys[few], distance)
    found.append((prints[few], a, b))
    for key in np.unique(keys[sizes > crowded]):
        members = prints[np.searchsorted(keys, key) : np.searchsorted(keys, key, "right")]
        differing = np.bitwise_or.reduce(members ^ members[0])
        bits = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
        free, ends = bits[(bits & differing) > 0], []
        for mask in block_masks(distance, free):
            order = np.argsort(members & mask)
            a, b = _close_pairs(members[order], (members & mask)[order], distance)
            ends.append(np.stack([order[a], order[b]]))
            label = _spanning_links(len(members), *np.concatenate(ends, axis=1))
            ends = [np.stack([np.arange(len(members)), label])]
        found.append((members, *ends[0]))
    links = []
    for values, a, b in found:
        label = _spanning_links(len(values), a, b)
        moved = np.flatnonzero(label != np.arange(len(values)))
        links.append(np.stack([values[moved], values[label[moved]]]))
    return tuple(np.unique(np.concatenate(links, axis=1), axis=1))


def near_fingerprints(docs: DataFrame, width: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for each row of ``docs``; the fingerprint is a long.

    Documents whose fingerprints differ in ``distance`` bits or fewer are linked, and
    ``component_id`` is the smallest id that links lead to. Null and empty texts, and texts without
    words, have fingerprint 0, which is linked like any other. Repeated rows give repeated results
    and an empty table an empty one. Other columns are ignored. A row without an id takes part, but
    its id is never the smallest.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text, width) for text in _bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in itertools.chain(batches, [None]):
            done = len(keys)
            if batch is not None:
                # The last key may go on in the next batch.
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
                done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            a, b = close_links(keys[:done], prints[:done], distance)
            keys, prints = keys[done:], prints[done:]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    prints = stored(source.mapInArrow(describe, "id long, print long"), "fingerprints")
    classes = stored(prints.groupBy("print").agg(F.min("id").alias("first_id")), "fingerprint-classes")
    masks = block_masks(distance, np.uint64(1) << np.arange(BITS, dtype=np.uint64)).view(np.int64).tolist()
    keyed = classes.select(F.explode(F.array(*map(F.lit, masks))).alias("mask"), "print")
    keyed = keyed.select(F.xxhash64("mask", F.col("mask").bitwiseAND(F.col("print"))).alias("key"), "print")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")
    groups = link_components(links).toDF("print", "component")
    grouped = stored(classes.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print")), "grouped")
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(smallest, "component").select("print", "component_id")
    return prints.join(of_print, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def _bytes(column: pa.Array) -> Iterator[bytes | None]:
    """A string column's values as UTF-8, a few at a time."""
    for i in range(0, len(column), 256):
        yield from column.slice(i, 256).cast(pa.large_binary()).to_pylist()
