"""Remove lines that repeat across a corpus, also when they differ in a few words.

Lines are normalised to their words (lower case, digits equal, no punctuation). Equal ones form a
class that one row stands for. Classes that share a block of their SimHash are candidates. They are
confirmed by their edit similarity over words and grouped; of each group the first occurrence stays.

In a SimHash the features of a line, here its pairs of neighbouring words, vote on every bit. With
equal votes a few changed words flip some bits of most blocks, so that blocks must be short to find
copies, and then unrelated lines share them, too. Here each half of a block has votes of its own,
each twice as heavy as all lighter ones together; long words tend to be heavier, as they are
rarer. The heaviest pair decides its half alone, so blocks stay equal unless that pair changed.

Lines so short that only one word may differ have too few pairs for that. They are candidates if
they have the same words but for one.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from huddle.llm.components import link_components
from huddle.llm.storage import freeing_shuffles, stored, stored_meanwhile
from huddle.llm.text import Texts, hash_spans, mix, spans, text_blocks, window_hashes

BLOCKS = 10
#: Lines with a common block are compared in one task; more than this are dealt into several, two parts at a time.
PART = 8192
#: Lines are first compared by the words they have, in so many times 64 bits.
SIGNATURE = 4
#: The keys of lines are shuffled in so many parts, one after the other.
KEY_PARTS = 2

_NORMAL = np.zeros(256, np.uint8)
for _b in range(256):
    _c = chr(_b)
    _NORMAL[_b] = _b if _b >= 128 else ord("0") if _c.isdigit() else ord(_c.lower()) if _c.isalpha() else 0


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each range, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _single_letters(data: np.ndarray) -> np.ndarray:
    """Starts and ends of the characters of scripts that put no spaces between words: Chinese, Japanese, Thai, Lao, Burmese and Khmer."""
    at = np.flatnonzero(data >= 0xE0)
    lead, after = data[at], np.append(data[1:], 0)[at]
    alone = (lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xF0) & (after >= 0xA0) | (lead == 0xE0) & (after >= 0xB8) & (after <= 0xBB)
    alone |= (lead == 0xE1) & ((after >= 0x80) & (after <= 0x82) | (after == 0x9E) | (after == 0x9F))
    starts = at[alone]
    return np.concatenate([starts, starts + np.where(data[starts] == 0xF0, 4, 3)])


def _lines(texts: Texts) -> tuple[np.ndarray, ...]:
    """Of each line with a character: text, number in the text, start, end and first word; and all words' hashes and lengths."""
    starts, ends, _ = spans(texts.data != 10, texts.bounds)
    owner = np.searchsorted(texts.bounds, starts, "right") - 1
    feeds = np.concatenate([[0], np.cumsum(texts.data == 10)])
    number = feeds[starts] - feeds[texts.bounds[owner]]
    normal = _NORMAL[texts.data]
    word_starts, word_ends, _ = spans(normal > 0, np.unique(np.concatenate([texts.bounds, _single_letters(texts.data)])))
    hashes = hash_spans(normal, word_starts, word_ends)
    return owner, number, starts, ends, np.append(np.searchsorted(word_starts, starts), len(hashes)), hashes, word_ends - word_starts


def _exact_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each line as it is written, without the white space around it; every line has a visible character."""
    ends = np.cumsum(sizes := ends - starts)
    data, starts = data[_ranges(starts, sizes)], ends - sizes
    visible = np.flatnonzero(data > 32)
    return hash_spans(data, visible[np.searchsorted(visible, starts)], visible[np.searchsorted(visible, ends) - 1] + 1)


def _word_keys(hashes: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each chosen line, keys of its words and of its words but for each one, in any order; and each line's first key."""
    sizes = np.diff(first)
    values = mix(hashes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    sums = sums[first[1:]] - sums[first[:-1]]
    line = np.repeat(np.arange(len(sizes)), sizes)
    own = chosen[line]
    keys, owner = np.concatenate([sums[chosen], sums[line[own]] - values[own]]), np.concatenate([np.flatnonzero(chosen), line[own]])
    return mix(keys)[np.argsort(owner, kind="stable")], np.concatenate([[0], np.cumsum(np.where(chosen, sizes + 1, 0))])


def _block_keys(hashes: np.ndarray, lengths: np.ndarray, first: np.ndarray, chosen: np.ndarray, halves: int) -> tuple[np.ndarray, np.ndarray]:
    """The SimHash blocks of each chosen line (of two words or more), and each line's first block."""
    line = np.repeat(np.arange(len(chosen)), np.diff(first))
    first_key = np.concatenate([[0], np.cumsum(np.where(chosen, BLOCKS, 0))])
    at = np.flatnonzero((line[:-1] == line[1:]) & chosen[line[1:]])
    if not len(at):
        return np.zeros(0, np.uint64), first_key
    pairs, starts = window_hashes(hashes, 2)[at], np.searchsorted(line[at], np.flatnonzero(chosen))
    # A smaller number is a heavier vote. Three more letters double the chance to be the heaviest.
    lead = (np.minimum(lengths[at] + lengths[at + 1], 32) // 3).astype(np.uint64)
    keys = np.zeros((len(starts), BLOCKS), np.uint64)
    for i, factor in enumerate(np.random.default_rng(3).integers(1 << 62, 1 << 63, halves * BLOCKS, dtype=np.uint64) | np.uint64(1)):
        heaviest = np.minimum.reduceat(pairs * factor >> lead, starts)
        keys[:, i // halves] = mix(keys[:, i // halves] * np.uint64(31) + heaviest + np.uint64(i))
    return keys.reshape(-1), first_key


def _joined(a: np.ndarray, first_a: np.ndarray, b: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's items of ``a``, then those of ``b``."""
    owner = np.concatenate([np.repeat(np.arange(len(f) - 1), np.diff(f)) for f in (first_a, first_b)])
    return np.concatenate([a, b])[np.argsort(owner, kind="stable")], first_a + first_b


def edit_distance(a: list, b: list) -> int:
    """Insertions, deletions and replacements between two sequences, by bit-parallel dynamic programming."""
    if not a:
        return len(b)
    masks: dict = {}
    for i, x in enumerate(a):
        masks[x] = masks.get(x, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    plus, minus, distance = full, 0, len(a)
    for x in b:
        equal = masks.get(x, 0)
        vertical = equal | minus
        cross = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(cross | plus) & full, plus & cross
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1 | 1) & full, (down << 1) & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
    return distance


def _distinct_shared(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys (in order) that several rows have, with each of their ids once: equal lines of different texts bring the same keys."""
    equal = keys[1:] == keys[:-1]
    shared = np.append(equal, False) | np.append(False, equal) if len(keys) else np.zeros(0, bool)
    keys, ids = keys[shared], ids[shared]
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))[: len(keys)]
    return keys[new], ids[new]


def _in_parts(keys: np.ndarray, ids: np.ndarray, part: int = PART) -> tuple[np.ndarray, np.ndarray]:
    """``(bucket, id)`` of the keys (in order) with several ids: keys with the same ids give the same bucket.

    A key with more than ``part`` ids gives a bucket for every two parts of them, so each two ids still meet.
    """
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(start, len(keys)))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ids.view(np.uint64)))])
    bucket = mix(total[start + sizes] - total[start])
    few = np.repeat((sizes > 1) & (sizes <= part), sizes)
    buckets, members = [np.repeat(bucket, sizes)[few]], [ids[few]]
    for k in np.flatnonzero(sizes > part):
        parts = np.array_split(np.sort(ids[start[k] : start[k] + sizes[k]]), -(-2 * sizes[k] // part))
        for (i, a), (j, b) in itertools.combinations(enumerate(parts), 2):
            members.append(np.concatenate([a, b]))
            buckets.append(np.full(len(members[-1]), mix(bucket[k : k + 1] + np.uint64(i << 32 | j))[0]))
    return np.concatenate(buckets), np.concatenate(members)


def _few_replaced(flat: np.ndarray, first: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Whether the lines ``a`` and ``b`` of each pair have as many words, of which ``most`` at most differ."""
    few = np.zeros(len(a), bool)
    sizes = np.diff(first)
    equal = np.flatnonzero(sizes[a] == sizes[b])
    # Some million words at a time.
    for at in np.split(equal, np.flatnonzero(np.diff(np.cumsum(sizes[a[equal]]) >> 22)) + 1) if len(equal) else []:
        n = sizes[a[at]]
        differs = flat[_ranges(first[a[at]], n)] != flat[_ranges(first[b[at]], n)]
        few[at] = np.add.reduceat(differs, np.cumsum(n) - n, dtype=np.int64) <= most[at]
    return few


def link_similar(buckets: np.ndarray, flat: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between lines of the same bucket (in order) that join them as all pairs of similar ones would.

    Line ``i`` has the words ``flat[first[i]:first[i + 1]]``. Lines already joined aren't compared.
    """
    sizes = np.diff(first)
    # A bit for each word: bits that only one line has stand for words that only it has. With few bits,
    # long lines would have nearly all of them.
    bits = np.zeros((len(sizes), SIGNATURE), np.uint64)
    np.bitwise_or.at(bits, (np.repeat(np.arange(len(sizes)), sizes), flat // 64 % SIGNATURE), np.uint64(1) << (flat % 64).astype(np.uint64))
    end, at, label = np.searchsorted(buckets, buckets, "right"), np.arange(len(buckets)), np.arange(len(buckets))
    links = []
    for step in range(1, len(buckets)):
        at = at[at + step < end[at]]
        if not len(at):
            break
        to = at + step
        allowed = (100 - percent) * np.maximum(sizes[at], sizes[to]) // 100
        near = np.flatnonzero((label[at] != label[to]) & (np.abs(sizes[at] - sizes[to]) <= allowed))
        x, y = bits[at[near]], bits[to[near]]
        only = np.maximum(np.bitwise_count(x & ~y).sum(1), np.bitwise_count(y & ~x).sum(1))
        near = near[only <= allowed[near]]
        replaced = _few_replaced(flat, first, at[near], to[near], allowed[near])
        found = list(zip(at[near[replaced]].tolist(), to[near[replaced]].tolist(), strict=True))
        near = near[~replaced]
        for a, b, most in zip(at[near].tolist(), to[near].tolist(), allowed[near].tolist(), strict=True):
            x, y = flat[first[a] : first[a + 1]].tolist(), flat[first[b] : first[b + 1]].tolist()
            if len(set(x).difference(y)) <= most and edit_distance(x, y) <= most:
                found.append((a, b))
        if found:
            links += found
            ends = np.array(found)
            while (label[ends[:, 0]] != label[ends[:, 1]]).any():
                # Every label moves to the smallest one it is linked with.
                to_label = np.arange(len(label))
                low, high = label[ends].min(1), label[ends].max(1)
                np.minimum.at(to_label, high, low)
                label = to_label[label]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return a, b


def find_repeated_lines(docs: DataFrame, min_words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, lines)``: the numbers of the lines to remove from each document that has any."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    shortest = max(min_words, 1)
    # From so many words on, lines may differ in two.
    two_edits = -(-200 // (100 - percent)) if percent < 100 else 1 << 30
    halves = 2 if percent >= 75 else 1

    def described(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                owner, number, starts, ends, first, hashes, lengths = _lines(texts)
                worded = np.flatnonzero(np.diff(first))
                sizes = np.diff(first)[worded]
                # The words of the lines that have any, one after the other.
                own = _ranges(first[worded], sizes)
                kept, begin = hashes[own], np.concatenate([[0], np.cumsum(sizes)])
                place = np.arange(len(kept)) - np.repeat(begin[:-1], sizes)
                total = np.concatenate([[0], np.cumsum(mix(kept + mix(place.astype(np.uint64))))]).astype(np.uint64)
                same = total[begin[1:]] - total[begin[:-1]]
                # Of equal lines, one is enough to find similar ones.
                new, enough = np.zeros(len(same), bool), np.flatnonzero(sizes >= shortest)
                new[enough[np.unique(same[enough], return_index=True)[1]]] = True
                at = batch.column(0).take(pa.array(owner[worded] + texts.first_row)), number[worded]
                yield at, (texts.data, starts[worded], ends[worded]), same, new, kept, lengths[own], begin

    def key(batches):
        for (ids, number), (data, starts, ends), same, new, kept, lengths, begin in described(batches):
            sizes = np.diff(begin)
            few = sizes < shortest
            # Short lines may differ in a digit or sign only and still say different things.
            same[few] = _exact_hashes(data, starts[few], ends[few])
            by_words = _word_keys(kept, begin, new & (sizes < two_edits))
            # A line of fewer words can be similar to one that may differ in two.
            by_blocks = _block_keys(kept, lengths, begin, new & (sizes > 1) & (100 * sizes >= percent * two_edits), halves)
            keys, first_key = _joined(*by_words, *by_blocks)
            keys = pa.ListArray.from_arrays(first_key.astype(np.int32), (keys >> np.uint64(24)).view(np.int64))
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(same.view(np.int64)), keys], names=["id", "line", "words", "keys"])

    def mark(batches):
        for _, _, same, new, kept, _, begin in described(batches):
            marks, cuts = (kept >> np.uint64(48)).astype("<u2").tobytes(), zip((2 * begin[:-1][new]).tolist(), (2 * begin[1:][new]).tolist(), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(same[new].view(np.int64)), pa.array([marks[a:b] for a, b in cuts], pa.binary())], names=["words", "marks"])

    def meet(batches):
        keys, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in itertools.chain(batches, [None]):
            done = len(keys)
            if batch is not None:
                # The last key may go on in the next batch.
                keys, ids = np.concatenate([keys, batch.column(0).to_numpy()]), np.concatenate([ids, batch.column(1).to_numpy()])
                done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            buckets, members = _in_parts(*_distinct_shared(keys[:done], ids[:done]))
            keys, ids = keys[done:], ids[done:]
            yield pa.RecordBatch.from_arrays([pa.array(buckets.view(np.int64)), pa.array(members)], names=["bucket", "words"])

    # Keys take most of the disk. They are grouped a part at a time and deleted before the lines are compared.
    # They have 40 bits: a few unrelated lines may share one, which the comparison sorts out.
    with stored_meanwhile(source.mapInArrow(key, "id long, line int, words long, keys array<long>"), "line-keys", "zstd") as keyed:
        met = []
        for part in range(KEY_PARTS):
            keys = keyed.select(F.explode("keys").alias("key"), "words").where(F.col("key") % KEY_PARTS == part)
            keys = keys.repartition("key").sortWithinPartitions("key")
            met.append(stored(keys.mapInArrow(meet, "bucket long, words long").distinct(), "line-buckets"))
        lines = stored(keyed.select("id", "line", "words"), "lines", "zstd")
    members = functools.reduce(DataFrame.union, met).distinct()

    def compare(batches):
        held = None
        for batch in itertools.chain(batches, [None]):
            table = pa.Table.from_batches([x for x in (held, batch) if x is not None]).combine_chunks()
            if not len(table):
                continue
            buckets = table["bucket"].to_numpy()
            done = int(np.searchsorted(buckets, buckets[-1])) if batch is not None else len(table)
            held = table.slice(done).to_batches()[0] if done < len(table) else None
            words = table["marks"].slice(0, done).to_pylist()
            flat = np.frombuffer(b"".join(words), "<u2")
            a, b = link_similar(buckets[:done], flat, np.concatenate([[0], np.cumsum([len(w) // 2 for w in words])]).astype(np.int64), percent) if done else ([], [])
            ids = table["words"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[a] if done else [], pa.int64()), pa.array(ids[b] if done else [], pa.int64())], names=["a", "b"])

    # A word's mark is 16 bits of its hash, enough to tell the words of two lines apart. To read the texts again
    # for them takes less disk than to keep them from the first time.
    marks = source.mapInArrow(mark, "words long, marks binary").groupBy("words").agg(F.first("marks").alias("marks"))
    together = members.join(marks, "words").select("bucket", "words", "marks").repartition("bucket").sortWithinPartitions("bucket")
    groups = link_components(together.mapInArrow(compare, "a long, b long")).toDF("words", "component")
    classes = stored(lines.groupBy("words").agg(F.min(F.struct("id", "line")).alias("at"), F.count(F.lit(1)).alias("n")), "line-classes")
    grouped = classes.join(groups, "words", "left").select("words", "at", "n", F.coalesce("component", "words").alias("group"))
    firsts = grouped.groupBy("group").agg(F.min("at").alias("first"), F.sum("n").alias("n")).where("n > 1")
    repeated = grouped.join(firsts.drop("n"), "group").select("words", "first")
    extra = lines.join(repeated, "words").where(F.struct("id", "line") != F.col("first"))
    return extra.groupBy("id").agg(F.collect_set("line").alias("lines"))


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Each text compressed, or as it is where that saves nothing, or so much that a batch could become too large when unpacked."""
    codec = pa.Codec("zstd")

    def pack(text: pa.Buffer | None) -> bytes | None:
        if text is None:
            return None
        packed = codec.compress(text, asbytes=True)
        return packed if text.size // 4 < len(packed) < text.size else text.to_pybytes()

    return pa.array([pack(text.as_buffer()) for text in texts], pa.binary())


@F.arrow_udf(BinaryType())
def _unpacked(texts: pa.Array, sizes: pa.Array) -> pa.Array:
    """The texts of ``sizes`` bytes that ``_packed`` was given."""
    codec = pa.Codec("zstd")

    def unpack(text: pa.Buffer | None, size: int | None) -> bytes | None:
        if text is None:
            return None
        return text.to_pybytes() if text.size == size else codec.decompress(text, size, asbytes=True)

    return pa.array([unpack(text.as_buffer(), size) for text, size in zip(texts, sizes.to_pylist(), strict=True)], pa.binary())


def remove_repeated_lines(
    docs: DataFrame, min_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``n_lines`` and ``n_removed`` per document.

    Of the lines that are equal or at least ``percent`` similar in their words, the first in the
    order of id and place stays. Nearly all
    similar pairs of lines are found, and all of which only one word may differ. Lines of fewer than ``min_words`` words must be written alike. In
    scripts without spaces each character counts as a word. Lines without a word always stay. A text
    keeps its other lines as they are; one that loses all becomes empty. Null texts stay null and
    have no lines, and an empty table gives an empty result. Ids are expected to be unique; rows
    that share one lose the same lines. All columns of ``docs`` are kept, but for earlier ones
    named ``n_lines`` or ``n_removed``, which are replaced.
    """
    with freeing_shuffles(docs.sparkSession):
        drop = stored(find_repeated_lines(docs, min_words, percent, id_col, text_col), "repeated-lines").toDF("_repeated_id", "_repeated_lines")
    # The texts may have to be shuffled to their lists of lines. Packed one by one they take less disk than the shuffle's own codec leaves.
    text = F.col(text_col).cast("string")
    packed = docs.drop("n_lines", "n_removed").withColumns({"_size": F.octet_length(text), text_col: _packed(text.cast("binary"))})
    joined = packed.join(drop, F.col(id_col) == F.col("_repeated_id"), "left").drop("_repeated_id")
    joined = joined.withColumn(text_col, _unpacked(text_col, "_size").cast("string")).drop("_size")
    lines = F.split(text := F.col(text_col), "\n", -1)
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_repeated_lines", i)), "\n")
    counts = {
        "n_lines": F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long"),
        "n_removed": F.coalesce(F.size("_repeated_lines"), F.lit(0)).cast("long"),
        text_col: F.when(F.col("_repeated_lines").isNull(), text).otherwise(left),
    }
    return joined.withColumns(counts).drop("_repeated_lines")
