"""Fast token ids of whole texts with a byte-level BPE tokenizer.

Byte-level BPE first splits a text into words, numbers, punctuation and white space, and encodes
each part alone. Texts repeat the same parts over and over, so they are cut at places where such
a part always ends, each different segment is encoded once by the ``tokenizers`` library and kept,
and the ids of a text are gathered from the kept ones. The result equals encoding the text whole.
"""

from __future__ import annotations

import os
import re

import numpy as np

from huddle.llm.text import Texts, hash_spans

#: About 40 bytes each.
MAX_KEPT_SEGMENTS = 2_000_000

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in _BYTES])
#: ASCII punctuation without the apostrophe, which can begin a part such as 's.
_MARK = np.array([33 <= b < 127 and not _ALNUM[b] and b != 39 for b in _BYTES])


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, to be sent to tasks: only the reader of this file needs access to it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _has_wide_space(data: np.ndarray) -> np.ndarray:
    """Positions of white space outside ASCII (U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000)."""
    at = np.flatnonzero((data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3))
    if not len(at):
        return at
    b = np.concatenate([data, np.zeros(2, np.uint8)])
    one, two, three = b[at], b[at + 1], b[at + 2]
    general = (two == 0x80) & ((three <= 0x8A) | np.isin(three, [0xA8, 0xA9, 0xAF])) | (two == 0x81) & (three == 0x9F)
    wide = (one == 0xC2) & np.isin(two, [0x85, 0xA0]) | (one == 0xE2) & general
    wide |= (one == 0xE1) & (two == 0x9A) & (three == 0x80) | (one == 0xE3) & (two == 0x80) & (three == 0x80)
    return at[wide]


def segment_starts(data: np.ndarray, bounds: np.ndarray, special: list[int] = ()) -> np.ndarray:
    """Where segments begin: every text's start, and places that no part can span.

    Texts with one of the positions ``special`` are one segment each.

    The last character of white space begins a part; if it is a line feed, it is one alone.
    Punctuation after a letter or digit begins a part, too.
    """
    space, cut = _SPACE[data], np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        cut[:-2] = space[:-1] & ~space[1:]
        cut[bounds[1:-1] - 1] = False
        cut[1:-1] |= (data[:-1] == 10) & ~space[1:]
        cut[1:-1] |= _ALNUM[data[:-1]] & _MARK[data[1:]]
    wide = np.concatenate([_has_wide_space(data), np.array(special, np.int64)])
    for i in np.unique(np.searchsorted(bounds, wide, "right") - 1):
        cut[bounds[i] : bounds[i + 1]] = False
    cut[bounds] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class SegmentEncoder:
    """Encodes blocks of texts and keeps the ids of segments it has met."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        #: Tokens such as an end-of-text mark, which are found in a text before it is split.
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        """Forget all segments. Kept: their hashes in order, and where the ids of each lie in ``_ids``."""
        self._hashes = np.full(1, 2**64 - 1, np.uint64)
        self._begin, self._length, self._ids = np.zeros(1, np.int64), np.zeros(1, np.int32), np.zeros(0, np.uint32)

    def _encode_new(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments, and how many each has.

        Segments that hold no white space but one leading space are encoded as one text with line
        feeds between them; there a line feed is always an id of its own.
        """
        def encode(texts: list[str]) -> list:
            return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

        plain = np.array([s.removeprefix(" ").split() == [s.removeprefix(" ")] and not any(t in s for t in self._added) for s in segments])
        joined = [s for s, p in zip(segments, plain, strict=True) if p]
        (feed,) = encode(["\n"])[0].ids
        runs = [np.array(x.ids + [feed], np.uint32) for x in encode(["\n".join(joined[i : i + 2000]) for i in range(0, len(joined), 2000)])]
        flat = np.concatenate([np.zeros(0, np.uint32), *runs])
        feeds = np.flatnonzero(flat == feed)
        other = [x.ids for x in encode([s for s, p in zip(segments, plain, strict=True) if not p])]
        lengths = np.empty(len(segments), np.int64)
        lengths[plain] = np.diff(feeds, prepend=-1) - 1
        lengths[~plain] = [len(x) for x in other]
        out = np.empty(lengths.sum(), np.uint32)
        from_plain = np.repeat(plain, lengths)
        out[from_plain] = flat[flat != feed]
        out[~from_plain] = np.fromiter((i for x in other for i in x), np.uint32)
        return out, lengths

    def _learn(self, hashes: np.ndarray, segments: list[str]) -> None:
        ids, lengths = self._encode_new(segments)
        begin = np.cumsum(lengths) - lengths + len(self._ids)
        self._ids = np.concatenate([self._ids, ids])
        merged = np.concatenate([self._hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self._hashes = merged[order]
        self._begin = np.concatenate([self._begin, begin])[order]
        self._length = np.concatenate([self._length, lengths.astype(np.int32)])[order]

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, ``end_id`` after each, and each text's first id (plus the total)."""
        data, bounds = texts.data, texts.bounds
        raw = data.tobytes()
        special = [m.start() for t in self._added for m in re.finditer(re.escape(t.encode()), raw)]
        starts = segment_starts(data, bounds, special)
        ends = np.append(starts[1:], len(data))
        hashes, first_seen, inverse = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > MAX_KEPT_SEGMENTS:
            self._clear()
        new = np.flatnonzero(self._hashes[np.searchsorted(self._hashes, hashes)] != hashes)
        if len(new):
            at = first_seen[new]
            cut = zip(starts[at].tolist(), ends[at].tolist(), strict=True)
            self._learn(hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in cut])
        place = np.searchsorted(self._hashes, hashes)
        begin, lengths = self._begin[place][inverse], self._length[place][inverse]
        # An end id follows each text's last segment.
        total = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(lengths, out=total[1:])
        closed = np.searchsorted(starts, bounds)
        first = total[closed] + np.arange(len(bounds))
        shift = begin - total[:-1]
        flat = self._ids[np.repeat(shift, lengths) + np.arange(total[-1])]
        out = np.full(total[-1] + len(texts), end_id, np.uint32)
        keep = np.ones(len(out), bool)
        keep[first[1:] - 1] = False
        out[keep] = flat
        return out, first


_encoders: dict[int, SegmentEncoder] = {}


def encoder(tokenizer_json: str) -> SegmentEncoder:
    """This process's encoder for the tokenizer, with what it already keeps."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = SegmentEncoder(tokenizer_json)
    return _encoders[key]
