"""Find stretches of text in which the same words come again and again, with suffix trees.

A run is a stretch of words that repeats with some period at least twice and can't be extended.
Every run contains its Lyndon root: the longest Lyndon word that starts somewhere in it, under the
order of words or the reverse one. So each position gives two candidates, which are extended to
both sides as far as words one period apart are equal. How far that is comes from the suffix trees
of the words and of their reversal: it is the depth of the lowest common ancestor of two leaves, a
range minimum over the tree's Euler tour, found in constant time.

Most words lie in no run. A run of ``min_words`` words or more consists of windows of half as many
that occur again within it, so trees are built for stretches of such windows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.text import mix, text_blocks, windows, words

RUN = "struct<start:long,length:long,period:long>"


def suffix_tree(symbols: list[int]) -> tuple[list[int], list[dict | None]]:
    """Ukkonen's suffix tree of ``symbols``, whose last one must be unique.

    Returns where each node's edge begins in ``symbols``, and its children by their edges' first
    symbol. A leaf has none and its edge reaches the end. Node 0 is the root.
    """
    n = len(symbols)
    starts, ends, links, children = [0], [0], [0], [{}]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting, unlinked = waiting + 1, 0
        while waiting:
            if not length:
                edge = i
            first = symbols[edge]
            child = children[node].get(first)
            if child is None:
                children[node][first] = len(starts)
                target = node
            else:
                size = ends[child] - starts[child]
                if length >= size:
                    node, edge, length = child, edge + size, length - size
                    continue
                middle = starts[child] + length
                if symbols[middle] == symbol:
                    if unlinked:
                        links[unlinked] = node
                    length += 1
                    break
                target = len(starts)
                children[node][first] = target
                starts.append(starts[child])
                ends.append(middle)
                links.append(0)
                children.append({symbols[middle]: child, symbol: target + 1})
                starts[child] = middle
            starts.append(i)
            ends.append(n)
            links.append(0)
            children.append(None)
            if unlinked:
                links[unlinked] = target
            unlinked, waiting = target, waiting - 1
            if node:
                node = links[node]
            elif length:
                length, edge = length - 1, i - waiting + 1
    return starts, ends, children


def tour(starts: list[int], ends: list[int], children: list[dict | None], reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in the order of their leaves, and how deep the tour branches before each.

    Children follow the order of their symbols, or with ``reverse`` the opposite one; symbol 0 is
    first in both.
    """
    n = ends[-1]
    suffixes, depths, turn, stack = [], [], 0, [(0, 0)]
    while stack:
        node, depth = stack.pop()
        if depth < turn:
            turn = depth
        depth += ends[node] - starts[node]
        below = children[node]
        if below is None:
            suffixes.append(n - depth)
            depths.append(turn)
            turn = n
        else:
            for symbol in sorted(below, key=(lambda s: -s if s else -n - 2) if reverse else None, reverse=True):
                stack.append((below[symbol], depth))
    return np.array(suffixes), np.array(depths, np.int32)


class CommonLengths:
    """How many words two suffixes have in common from their starts, in constant time."""

    def __init__(self, symbols: list[int]):
        self.tree = suffix_tree(symbols)
        order, depths = tour(*self.tree)
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.minima = [depths]
        while 2 << (len(self.minima) - 1) <= len(depths):
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of different suffixes."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level, out = np.frexp(high - low)[1] - 1, np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k))])
        return out


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix but the last, the next one that sorts before it: where its longest Lyndon prefix ends."""
    ranks = rank.tolist()
    following = [len(ranks)] * len(ranks)
    for i in range(len(ranks) - 2, -1, -1):
        j, own = i + 1, ranks[i]
        while ranks[j] > own:
            j = following[j]
        following[i] = j
    return np.array(following[:-1], np.int64)


def find_runs(tokens: np.ndarray, min_words: int) -> np.ndarray:
    """``(start, length, period)`` of each run of ``tokens`` with ``min_words`` tokens or more, by start, then period."""
    n = len(tokens)
    symbols = (np.unique(tokens, return_inverse=True)[1] + 1).tolist()
    ahead, behind = CommonLengths([*symbols, 0]), CommonLengths([*symbols[::-1], 0])
    other = np.empty(n + 1, np.int64)
    other[tour(*ahead.tree, reverse=True)[0]] = np.arange(n + 1)
    begin = np.tile(np.arange(n), 2)
    end = np.concatenate([_next_smaller(ahead.rank), _next_smaller(other)])
    left, right = behind(n - begin, n - end), ahead(begin, end)
    runs = np.stack([begin - left, end + right - begin + left, end - begin], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(min_words, 2 * runs[:, 2])]
    runs = np.unique(runs, axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _stretches(hashes: np.ndarray, first: np.ndarray, min_words: int) -> Iterator[tuple[int, int]]:
    """Stretches of words, each in one text, that hold all runs: neighbouring windows that their text has twice."""
    width = max(min_words // 2, 1)
    values, owner, at = windows(hashes, first, width)
    values = mix(values + mix(owner.astype(np.uint64)))
    order = np.argsort(values, kind="stable")
    again = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    if not len(again):
        return
    repeated = at[np.union1d(order[again], order[again + 1])]
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + width, -1)
    inside = np.cumsum(covered) > 0
    new_text = np.zeros(len(inside), bool)
    new_text[first] = True
    begins = inside & (new_text | ~np.roll(inside, 1))
    number = np.cumsum(begins) - 1
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(inside[:-1] & (new_text | ~inside)[1:]) + 1
    # A stretch without a window that comes again inside it has no run.
    a, b = at[order[again]], at[order[again + 1]]
    for k in np.unique(number[a[number[a] == number[b]]]):
        yield int(starts[k]), int(stops[k])


def periodic_runs(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, runs, text_col)``: each text's runs, and the text with each run cut down to its first period.

    A run is a longest stretch of ``min_words`` words or more whose words equal those one period
    before, and which is at least two periods long. ``runs`` holds ``start`` (a word's number from
    0), ``length`` and ``period``, in the order of start and period. The words left are joined by
    single spaces. Null and empty texts, and texts without words, have no runs and an empty text.
    Repeated rows give repeated results and an empty table an empty one. Other columns are ignored.
    A task holds the trees of one repetitive stretch at a time, about 500 bytes a word.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                _, _, hashes, first = words(texts)
                found = [np.zeros((0, 3), np.int64)]
                for a, b in _stretches(hashes, first, min_words):
                    found.append(find_runs(hashes[a:b], min_words) + [a, 0, 0])
                runs = np.concatenate(found)
                depth = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(depth) == 0
                cleaned = []
                for i in range(len(texts)):
                    own = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().split()
                    keep = kept[first[i] : first[i + 1]]
                    cleaned.append(b" ".join(own if keep.all() else [w for w, k in zip(own, keep.tolist(), strict=True) if k]))
                cuts = np.searchsorted(runs[:, 0], first).astype(np.int32)
                runs[:, 0] -= np.repeat(first[:-1], np.diff(cuts))
                items = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in range(3)], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.ListArray.from_arrays(pa.array(cuts), items), pa.array(cleaned, pa.binary()).cast(pa.string())],
                    names=["id", "runs", "text"],
                )

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, runs array<{RUN}>, text string").withColumnsRenamed({"id": id_col, "text": text_col})
