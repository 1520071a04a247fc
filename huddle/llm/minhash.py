"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and grouping.

1. Each text becomes its set of hashed word shingles and a SuperMinHash signature. Every shingle
   visits the signature's slots in its own pseudo-random order; its value in the slot it visits
   in step ``j`` is ``j`` plus a random fraction. Earlier steps always beat later ones, so a
   text is finished as soon as every slot has a value: one or two steps for ordinary texts.
2. Documents with equal sets form one class, whose smallest id stands for it from there on, so a
   large group of copies costs one row.
3. Classes that agree in a band of slots are candidates. A bucket isn't expanded into all its
   pairs: its members are checked against its smallest and largest member first, and only members
   that are still in different components, and have enough shingles that others have too, are
   paired up.
4. Candidates are confirmed on their full sets, and confirmed links are grouped into components.

With 32 bands of 4 slots a pair at similarity 0.75 shares a bucket with probability 0.999995.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.components import bucket_components, with_ends
from huddle.llm.storage import stored
from huddle.llm.text import Texts, mix, per_text, text_blocks, window_hashes, windows, words

_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles of all texts in order, and each text's first one.

    Letters A-Z count as a-z. A text of fewer than ``width`` words has one shingle, its whole
    word sequence; a text without words has none.
    """
    _, _, hashes, first = words(texts, lower=True)
    shingles, owner, _ = windows(hashes, first, width)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = [window_hashes(hashes[first[i] : first[i + 1]], counts[i])[0] + np.uint64(counts[i]) for i in short]
        shingles, owner = np.concatenate([shingles, np.array(whole, np.uint64)]), np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    return shingles, np.searchsorted(owner, np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """One SuperMinHash signature a text, ``slots`` values each; ``slots`` is prime.

    A shingle's order of slots is ``offset + step * j`` modulo the prime, which visits each once.
    """
    owner = per_text(first)
    table = np.full((len(first) - 1, slots), _UNSET)
    flat = table.reshape(-1)
    seeds = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    offset = (seeds >> np.uint64(32)) % np.uint64(slots)
    step = (seeds & np.uint64(0xFFFFFFFF)) % np.uint64(slots - 1) + np.uint64(1)
    for j in range(slots):
        if not len(owner):
            break
        slot = (offset + step * np.uint64(j)) % np.uint64(slots)
        value = np.uint64(j << 32) | (mix(seeds + np.uint64(j)) >> np.uint64(32))
        np.minimum.at(flat, owner * slots + slot.astype(np.int64), value)
        open_texts = (table == _UNSET).any(1)
        if not open_texts.all():
            go_on = open_texts[owner]
            owner, seeds, offset, step = owner[go_on], seeds[go_on], offset[go_on], step[go_on]
    return table


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int, bands: int, rows: int) -> DataFrame:
    """``(id, n_shingles, set_a, set_b, bands)``: size and 128-bit hash of each text's set, and its band keys."""
    slots = next(p for p in range(bands * rows, 2 * bands * rows + 2) if all(p % q for q in range(2, int(p**0.5) + 1)))

    def run(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                shingles, first = shingle_sets(texts, width)
                table = signatures(shingles, first, slots)[:, : bands * rows].reshape(len(texts), bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(texts), bands)).copy()
                for r in range(rows):
                    keys = mix(keys * np.uint64(31) + table[:, :, r])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, len(texts)),
                        pa.array(np.diff(first)),
                        pa.array(_sums(mix(shingles + np.uint64(1)), first).view(np.int64)),
                        pa.array(_sums(mix(shingles ^ _UNSET), first).view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1).view(np.int64)),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "bands"],
                )

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _full_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``(id, shingles)`` of the named documents only."""

    def run(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                shingles, first = shingle_sets(texts, width)
                sets = pa.ListArray.from_arrays(first.astype(np.int32), shingles.view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first_row, len(texts)), sets], names=["id", "shingles"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.join(ids, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(run, "id long, shingles array<long>")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75, bands: int = 32, rows: int = 4
) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)``, one row per row of ``docs``.

    Documents are linked when ``100 * |A and B| >= percent * |A or B|`` for their sets of word
    shingles. ``component_id`` is the smallest id that links lead to, and ``kept`` marks the one
    document of each component to keep. Null and empty texts, and texts without words, have an
    empty set, are linked with nothing and are kept. Other columns of ``docs`` are ignored; an
    empty table gives an empty result. Ids are expected to be unique: rows that share one are
    one document, and a row without an id is never linked by it.
    """
    prints = stored(fingerprints(docs, id_col, text_col, width, bands, rows), "fingerprints")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = stored(prints.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("first_id")), "classes")
    heads = prints.join(classes.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
    members = with_ends(heads.select(F.explode("bands").alias("bucket"), "id", F.col("n_shingles").alias("size")))
    sets = stored(_full_sets(docs, members.select("id").distinct(), id_col, text_col, width), "shingle-sets")

    def similar(common: Column, size_a: Column, size_b: Column) -> Column:
        return common * 100 >= (size_a + size_b - common) * percent

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        common = F.size(F.array_intersect("set_a", "set_b"))
        return both.where(similar(common, F.size("set_a"), F.size("set_b"))).select("a", "b")

    groups = bucket_components(members, sets.toDF("id", "values"), confirmed, similar)
    of_class = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    of_class = of_class.select(*same_set, F.coalesce("component", "first_id").alias("component_id"))
    joined = prints.join(of_class, same_set, "left").withColumn("component_id", F.coalesce("component_id", "id"))
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    return joined.select(F.col("id").alias(id_col), "n_shingles", "component_id", kept.alias("kept"))
