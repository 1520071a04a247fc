"""Remove passages that occur in an earlier document, by partitioning windows on their minimisers.

Every window of consecutive words has a minimiser: the smallest hash among its short word n-grams.
Neighbouring windows mostly share it, so a run of them travels as one packed string to the bucket
of that minimiser, and equal windows always meet there. Minimisers found in one document only are
dropped before any text moves, which leaves the repeated parts of the corpus. A bucket is read
sorted by document, keeping one entry per different window, so a passage that a third of all
documents share takes no more room than a rare one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.storage import stored
from huddle.llm.text import Texts, mix, per_text, text_blocks, window_hashes, words

GRAM = 8


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, from running minima of blocks read both ways."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.full((len(values) // width + 1) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def window_runs(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one minimiser: the minimisers, first windows and numbers of windows."""
    owner = per_text(first)
    least = _sliding_min(window_hashes(hashes, min(GRAM, width)), width - min(GRAM, width) + 1)
    at = np.flatnonzero(owner[: len(least)] == owner[width - 1 :]) if len(least) else np.zeros(0, np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (least[at[1:]] != least[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])
    begin = np.flatnonzero(new)
    return least[at[begin]], at[begin], np.diff(np.append(begin, len(at)))


def _spaced(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and where each begins (plus the total)."""
    sizes = ends - starts + 1
    place = np.concatenate([[0], np.cumsum(sizes)])
    data = np.append(texts.data, np.uint8(32))
    out = data[np.repeat(starts - place[:-1], sizes) + np.arange(place[-1])]
    out[place[1:] - 1] = 32
    return out, place


def remove_repeated_passages(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_removed, text_col)``: each document without the words that earlier documents hold.

    A word goes if it lies in a window of ``width`` words whose word sequence also begins in a
    document with a smaller id. Windows are judged on the input, so the first document that has a
    passage keeps it, and repeats within one document stay. The words left are joined by single
    spaces. Null, empty and short texts lose nothing. Ids are expected to be unique; rows that
    share one, and an empty table, don't fail.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def mark(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                _, _, hashes, first = words(texts)
                least, at, _ = window_runs(hashes, first, width)
                owner = np.searchsorted(first, at, "right") - 1
                ids = batch.column(0).take(pa.array(owner + texts.first_row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(least.view(np.int64))], names=["id", "bucket"])

    marks = stored(source.mapInArrow(mark, "id long, bucket long"), "minimisers")
    shared = marks.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("bucket")
    wanted = stored(marks.join(stored(shared, "shared-minimisers"), "bucket").groupBy("id").agg(F.collect_set("bucket").alias("buckets")), "wanted-windows")

    def send(batches):
        for batch in batches:
            named = batch.column(2)
            for texts in text_blocks(batch.column(1)):
                lists = named.slice(texts.first_row, len(texts))
                if lists.null_count == len(lists):
                    continue
                starts, ends, hashes, first = words(texts)
                least, at, count = window_runs(hashes, first, width)
                owner = np.searchsorted(first, at, "right") - 1
                asked = pa.compute.list_parent_indices(lists).to_numpy().astype(np.uint64)
                keys = mix(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + mix(asked))
                take = np.isin(mix(least + mix(owner.astype(np.uint64))), keys)
                least, at, count, owner = least[take], at[take], count[take], owner[take]
                flat, place = _spaced(texts, starts, ends)
                flat, cuts = flat.tobytes(), zip(place[at].tolist(), (place[at + count + width - 1] - 1).tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(least.view(np.int64)), batch.column(0).take(pa.array(owner + texts.first_row)),
                        pa.array(at - first[owner]), pa.array([flat[a:b] for a, b in cuts], pa.binary()),
                    ],
                    names=["bucket", "id", "start", "packed"],
                )

    def count_windows(batches):
        # Of the bucket that the last batch ended in: its windows so far, and the first document of each.
        last, known, known_ids = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for texts in text_blocks(batch.column(3).cast(pa.string())):
                bucket, ids, start = (batch.column(i).slice(texts.first_row, len(texts)).to_numpy() for i in range(3))
                _, _, hashes, first = words(texts)
                sizes = np.diff(first) - width + 1
                owner = np.repeat(np.arange(len(texts)), sizes)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                keys = mix(window_hashes(hashes, width)[first[owner] + place] + mix(bucket.view(np.uint64))[owner])
                if last != bucket[0]:
                    known, known_ids = known[:0], known_ids[:0]
                all_keys, all_ids = np.concatenate([known, keys]), np.concatenate([known_ids, ids[owner]])
                order = np.lexsort((all_ids, all_keys))
                new = np.ones(len(order), bool)
                new[1:] = all_keys[order[1:]] != all_keys[order[:-1]]
                earliest = np.empty(len(order), np.int64)
                earliest[order] = all_ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
                repeated = np.flatnonzero(earliest[len(known) :] < ids[owner])
                # Neighbouring repeated windows make one passage.
                begin = np.ones(len(repeated), bool)
                begin[1:] = (np.diff(repeated) > 1) | (np.diff(owner[repeated]) > 0)
                a, b = repeated[begin], repeated[np.append(begin[1:], True)] if len(repeated) else repeated
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[owner[a]]), pa.array(start[owner[a]] + place[a]), pa.array(start[owner[b]] + place[b] + width)], names=["id", "from", "to"]
                )
                last = bucket[-1]
                of_last = new & (np.concatenate([np.full(len(known), bucket[0]), bucket[owner]])[order] == last)
                known, known_ids = all_keys[order[of_last]], all_ids[order[of_last]]

    def clean(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                starts, ends, _, first = words(texts)
                passages = batch.column(2).slice(texts.first_row, len(texts))
                depth = np.zeros(len(starts) + 1, np.int64)
                if passages.null_count < len(passages):
                    base, found = first[pa.compute.list_parent_indices(passages).to_numpy()], passages.flatten()
                    np.add.at(depth, base + found.field("from").to_numpy(), 1)
                    np.add.at(depth, base + found.field("to").to_numpy(), -1)
                keep = np.cumsum(depth)[:-1] == 0
                kept = np.concatenate([[0], np.cumsum(keep)])
                flat, place = _spaced(texts, starts[keep], ends[keep])
                bounds = place[kept[first]].tolist()
                flat = flat.tobytes()
                cleaned = [flat[a : max(b - 1, a)] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                n, left = np.diff(first), np.diff(kept[first])
                ids = batch.column(0).slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(n), pa.array(n - left), pa.array(cleaned, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "text"])

    # Both joins read the same shuffled texts.
    sent = source.join(wanted, "id", "left").select("id", "text", "buckets").mapInArrow(send, "bucket long, id long, start long, packed binary")
    sorted_windows = sent.repartition("bucket").sortWithinPartitions("bucket", "id")
    passages = sorted_windows.mapInArrow(count_windows, "id long, from long, to long")
    per_doc = passages.groupBy("id").agg(F.collect_list(F.struct("from", "to")).alias("passages"))
    cleaned = source.join(per_doc, "id", "left").select("id", "text", "passages").mapInArrow(clean, "id long, n_words long, n_removed long, text string")
    return cleaned.withColumnsRenamed({"id": id_col, "text": text_col})
