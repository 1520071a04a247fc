"""Pack documents into fixed-length training sequences with the sum-of-squares rule.

Each task packs the documents of its partition in one pass. A level array counts the open
windows by how full they are. The next document goes into the fill level that makes the sum of
the squared counts smallest, which keeps windows of every level in stock, so that later documents
find one they fill exactly. Documents longer than a window fill whole windows first, and only
their rest is placed. When the partition ends, the windows still open are merged by cutting
pieces, and the last one is split into sequences whose lengths are powers of two, so no sequence
needs padding. Nothing is shuffled; memory holds the open windows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.text import text_blocks
from huddle.llm.tokens import encoder

#: document id, first token within the document, the document's token count, token ids
Piece = tuple[int, int, int, np.ndarray]

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WindowPacker:
    """Sum-of-squares packing of one stream of documents; yields full windows as lists of pieces."""

    def __init__(self, size: int):
        self.size = size
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.levels = np.zeros(size + 1, np.int64)

    def best_level(self, length: int) -> int:
        """The fill level to put ``length`` tokens on top of; 0 opens a window."""
        before, after = self.levels[: self.size + 1 - length], self.levels[length:]
        growth = 2 * (after - before) + 2
        growth[0] = 2 * self.levels[length] + 1
        growth[-1] = 1 - 2 * before[-1] if length < self.size else 0
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return int(growth.argmin())

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield [(doc_id, start, len(ids), ids[start : start + self.size])]
        rest = ids[whole:]
        if not len(rest):
            return
        level = self.best_level(len(rest))
        window = []
        if level:
            window = self.open[level].pop()
            self.levels[level] -= 1
        window.append((doc_id, whole, len(ids), rest.copy()))
        level += len(rest)
        if level == self.size:
            yield window
        else:
            self.open[level].append(window)
            self.levels[level] += 1

    def close(self) -> Iterator[list[Piece]]:
        """Merge the open windows, the fullest first, by cutting pieces where a sequence is full."""
        pieces = [p for level in reversed(self.open) for window in level for p in window]
        left = sum(len(p[3]) for p in pieces)
        window, room = [], min(self.size, 1 << max(left.bit_length() - 1, 0))
        for doc_id, start, total, ids in pieces:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                window.append((doc_id, start, total, part))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    yield window
                    window, room = [], min(self.size, 1 << max(left.bit_length() - 1, 0))


def _rows(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    out: list[list] = [[], [], [], [], [], [], []]
    for sequence, window in windows:
        offset = 0
        for doc_id, start, total, ids in window:
            for column, value in zip(out, (doc_id, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()), strict=True):
                column.append(value)
            offset += len(ids)
    types = [pa.int64()] * 6 + [pa.binary()]
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types, strict=True)], names=names)


def pack(
    docs: DataFrame, tokenizer_json: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``.

    A document's tokens are the ids of its text and then ``end_id``; null and empty texts have
    that one alone. ``start`` counts the document's tokens before the piece and ``offset`` the
    sequence's; ``ids`` holds the piece as little-endian unsigned 32-bit ids. Sequences hold
    ``size`` tokens, but for the last few of a partition, whose lengths are smaller powers of
    two. Rows that share an id are packed as separate documents, and an empty table gives an empty result.
    """

    def run(batches):
        packer, encode = WindowPacker(size), encoder(tokenizer_json).encode
        sequence, ready, held = TaskContext.get().partitionId() << 36, [], 0

        def done(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence, held
            for window in windows:
                ready.append((sequence, window))
                sequence, held = sequence + 1, held + 1

        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                ids, first = encode(texts, end_id)
                names = batch.column(0).slice(texts.first_row, len(texts)).to_pylist()
                for i, doc_id in enumerate(names):
                    done(packer.add(doc_id, ids[first[i] : first[i + 1]]))
                    if held >= 500:
                        yield _rows(ready)
                        ready.clear()
                        held = 0
        done(packer.close())
        yield _rows(ready)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, SCHEMA).withColumnRenamed("doc_id", id_col)
