"""Vectorised text helpers: words, 64-bit word hashes and per-text sets straight from Arrow buffers.

A string column arrives in a task as one byte buffer plus offsets, so words can be found and
hashed for thousands of texts at a time with numpy, without making a Python string for each.
A word hash is polynomial over the word's bytes (prefix sums modulo 2**64 give every word's
value at once) and then mixed; equal words always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([32, 9, 10, 11, 12, 13])
_IS_WORD_BYTE = np.ones(256, bool)
_IS_WORD_BYTE[list(WHITE_SPACE)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, BLOCK_BYTES + 4096)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Texts:
    """Some texts of a column: ``data`` holds their UTF-8 bytes, text ``i`` is ``bounds[i]:bounds[i+1]``."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``block_bytes`` (a longer text is a run alone).

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def spans(keep: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true bytes, never across two texts: their starts, ends and each text's first run (plus the total)."""
    padded = np.zeros(len(keep) + 1, bool)
    padded[1:] = keep
    begins = keep & ~padded[:-1]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(keep))]
    joined = cuts[keep[cuts] & keep[cuts - 1]]
    begins[joined] = True
    ends = ~keep
    ends = np.append(ends[1:], True) & keep
    ends[joined - 1] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, "right")), i + 1)
        a, b = int(starts[i]), int(ends[j - 1])
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[a:b]] * _power(_BASE, b - a), out=sums[1:])
        s = starts[i:j] - a
        out[i:j] = (sums[ends[i:j] - a] - sums[s]) * _power(_BASE_INVERSE, b - a + 1)[s]
        i = j
    return mix(out)


def words(texts: Texts, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of anything but white space) of all texts: starts, ends, hashes, and each text's first word.

    ``lower`` hashes the letters A-Z as a-z.
    """
    starts, ends, first = spans(_IS_WORD_BYTE[texts.data], texts.bounds)
    return starts, ends, hash_spans(_LOWER[texts.data] if lower else texts.data, starts, ends), first


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive hashes (order matters); shorter input gives none."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[width:] - sums[:n]) * _power(_BASE_INVERSE, n))


def per_text(first: np.ndarray) -> np.ndarray:
    """The text index of each item, from each text's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``width`` words inside each text: their hashes, text indexes and first words."""
    owner = per_text(first)
    all_hashes = window_hashes(hashes, width)
    at = np.flatnonzero(owner[: len(all_hashes)] == owner[width - 1 :]) if len(all_hashes) else np.zeros(0, np.int64)
    return all_hashes[at], owner[at], at
