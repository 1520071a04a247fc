"""Find and remove benchmark passages in training documents, with built-in functions only.

The benchmark's word windows form a broadcast hash table, keyed by each window's longest word, which
is rare in most texts. Every word of every document is looked up in it as the text is scanned, and
the window around a match is compared word by word, so only confirmed hits leave the scanning task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Windows up to this number are broadcast (at most about 300 MB); a larger set is joined by shuffling.
MAX_BROADCAST_WINDOWS = 1_000_000

_OTHER = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_OTHER_ANY_CASE = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower(text: Column) -> Column:
    return F.translate(text.cast("string"), _UPPER, _UPPER.lower())


def words(text: Column) -> Column:
    """The normalised words of a text: runs of letters a-z, digits and characters beyond ASCII. Null has none."""
    # Splitting is ten times as fast as extracting all matches.
    return F.coalesce(F.array_remove(F.split(_lower(text), f"[{_OTHER}]+"), ""), F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    """The size of ``words(text)``, without making them."""
    return F.coalesce(F.size(F.array_remove(F.split(text.cast("string"), f"[{_OTHER_ANY_CASE}]+"), "")), F.lit(0)).cast("long")


def benchmark_windows(benchmark: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """``(key, place, width, window, items)``: each different window of the items, the ids of those
    that have it, and the window's longest word and where it stands."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("width", F.least(F.size("words"), F.lit(width)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    split = items.select("item", "width", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.col("width")))).alias("window"))
    longest = F.array_max(F.transform("window", lambda w, i: F.struct(F.length(w).alias("length"), w.alias("key"), i.alias("place"))))
    merged = split.groupBy("width", "window").agg(F.collect_set("item").alias("items")).withColumn("longest", longest)
    return merged.select("longest.key", "longest.place", "width", "window", "items")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``(id, hits, items, n_hit)`` for each document that holds a window of the benchmark.

    A window is ``width`` consecutive words of an item, or the whole of a shorter one. ``hits``
    lists ``(start, width)`` of the occurrences in words, ``items`` the ids of the items they are
    from in text order, and ``n_hit`` counts the words inside any of them. Null and empty texts,
    on either side, have no windows. Rows that share an id count as one document.
    """
    windows = benchmark_windows(benchmark, width, item_id_col, item_text_col).cache()
    lookup = F.broadcast(windows) if windows.count() <= MAX_BROADCAST_WINDOWS else windows
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    start = F.col("at") - F.col("place")
    spread = texts.select("id", "words", F.posexplode_outer("words").alias("at", "key"))  # without _outer, Spark computes the words twice to skip empty texts
    same = (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("width")) == F.col("window"))
    found = spread.join(lookup, "key").where(same).select("id", start.alias("start"), "width", "items")
    by_doc = found.groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("start", "width"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def cover(seen: Column, hit: Column) -> Column:
        end = hit["start"] + hit["width"]
        new = F.greatest(end - F.greatest(hit["start"], seen["end"]), F.lit(0))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(end, seen["end"]).alias("end"))

    return by_doc.withColumn("n_hit", F.aggregate("hits", zero, cover, lambda s: s["n"]))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold benchmark windows, or with ``spans_only`` without those words.

    A removed word takes the separators after it along. All columns are kept; rows with a null id stay.
    """
    found = find_contamination(docs, benchmark, id_col=id_col, text_col=text_col, **options)
    if not spans_only:
        return docs.join(found.select(F.col("id").alias("_hit_id")), F.col(id_col) == F.col("_hit_id"), "left_anti")
    found = found.select(F.col("id").alias("_hit_id"), F.col("hits").alias("_hits"))
    pattern = F.lit(f"(?:^[{_OTHER_ANY_CASE}]+)?[^{_OTHER_ANY_CASE}]+[{_OTHER_ANY_CASE}]*")
    parts = F.regexp_extract_all(F.col(text_col), pattern, F.lit(0))
    clean = F.filter(parts, lambda _, i: ~F.exists("_hits", lambda h: (h["start"] <= i) & (i < h["start"] + h["width"])))
    text = F.when(F.col("_hits").isNull(), F.col(text_col)).otherwise(F.array_join(clean, ""))
    return docs.join(found, F.col(id_col) == F.col("_hit_id"), "left").withColumn(text_col, text).drop("_hit_id", "_hits")
