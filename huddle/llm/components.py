"""Connected components of a table of links, by repeated contraction.

In each round every node moves to the neighbour (or itself) that comes first in a fresh random
order, and the links are rewritten between the nodes moved to. The number of nodes that still
have links falls by a constant factor a round, whatever the shape of the graph, so long chains
and large stars both end after a few rounds. No link or label reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.storage import stored


def link_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is its smallest node.

    Repeated links, links in both directions and self-links are allowed. Without links the
    result is empty.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    hops = []
    while not links.isEmpty():
        both_ways = links.union(links.select("b", "a")).toDF("root", "to")
        both_ways = both_ways.union(both_ways.select("root", "root"))
        rank = F.xxhash64(F.lit(len(hops)), "to")
        hop = both_ways.groupBy("root").agg(F.min(F.struct(rank.alias("rank"), "to")).alias("best"))
        hop = stored(hop.select("root", "best.to"), "hops")
        links = (
            links.join(hop.toDF("a", "a_to"), "a").join(hop.toDF("b", "b_to"), "b")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .where("a <> b").distinct()
        )
        links = stored(links, "links")
        hops.append(hop)
    if not hops:
        return links.toDF("node", "component")
    # From the last, smallest round back to the first, which has every node.
    moved = hops.pop().toDF("node", "root")
    while hops:
        ends = moved.toDF("to", "end")
        moved = hops.pop().join(ends, "to", "left").select(F.col("root").alias("node"), F.coalesce("end", "to").alias("root"))
    moved = stored(moved, "moved")
    smallest = moved.groupBy("root").agg(F.min("node").alias("component"))
    return moved.join(smallest, "root").select("node", "component")


def merge_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``groups(node, component)`` after adding ``links(a, b)``, of which only those between components count."""
    for end in ("a", "b"):
        links = links.join(groups.toDF(end, "component"), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    merged = stored(link_components(links), "merged")
    nodes = groups.union(merged.select("node", "node")).distinct()
    into = merged.toDF("component", "into")
    return nodes.join(into, "component", "left").select("node", F.coalesce("into", "component").alias("component"))


#: Values are told apart by how often they occur: twice or more, four times or more, and so on up to this power of two.
FREQUENCY_LEVELS = 12


def shared_profiles(items: DataFrame) -> DataFrame:
    """``(id, profile)`` of ``items(id, values)``: how many of an item's values are how frequent among the items.

    Values that no other item has are left out. Two items have at most the sum of the smaller
    counts of each level in common, which rules out most pairs without looking at their values.
    """
    values = items.select("id", F.explode("values").alias("value"))
    frequent = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    levels = frequent.select("value", F.least(F.floor(F.log2("n")), F.lit(FREQUENCY_LEVELS)).alias("level"))
    counts = [F.count_if(F.col("level") == k) for k in range(1, FREQUENCY_LEVELS + 1)]
    return values.join(levels, "value").groupBy("id").agg(F.array(*counts).alias("profile"))


def _total(profile: Column) -> Column:
    return F.aggregate(profile, F.lit(0).cast("long"), lambda total, n: total + n)


def bucket_components(
    members: DataFrame, items: DataFrame, confirmed: Callable[[DataFrame], DataFrame], possible: Callable[[Column, Column, Column], Column]
) -> DataFrame:
    """Components of the similar items among those that share a bucket: ``(node, component)``.

    ``members`` comes from ``with_ends``, and ``items`` has ``(id, values)``. ``confirmed`` returns the pairs ``(a, b)``
    of a table that are really similar; ``possible(common, size_a, size_b)`` tells whether items
    of these sizes with so many values in common can be, and must not turn true when ``common``
    falls or a size grows. A bucket isn't expanded into its pairs: members are compared with its
    two ends first. Of those that are then still in different components, only pairs whose
    profiles leave room for enough common values are compared. Items linked with nothing are left out.
    """
    both_ends = F.array(*[F.struct(F.col(end).alias("id"), F.col(f"{end}_size").alias("size")) for end in ("low", "high")])
    ends = members.select(F.explode(both_ends).alias("end"), "id", "size").where("end.id <> id")
    ends = ends.where(possible(F.least("end.size", "size"), F.col("end.size"), F.col("size"))).select(F.col("end.id").alias("a"), F.col("id").alias("b"))
    ends = ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = stored(confirmed(ends), "confirmed")
    groups = stored(link_components(links), "groups")
    inner = members.where("id <> low and id <> high").join(groups.withColumnRenamed("node", "id"), "id", "left")
    inner = inner.select("bucket", "id", "size", F.coalesce("component", "id").alias("component"))
    split = inner.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.min("size").alias("least")).where("x < y")
    inner = stored(inner.join(split.select("bucket", "least"), "bucket"), "undecided")
    profiles = stored(shared_profiles(items.join(inner.select("id").distinct(), "id", "left_semi")), "profiles")
    inner = inner.join(profiles, "id").where(possible(_total(F.col("profile")), F.col("size"), F.col("least")))
    inner = stored(inner.select("bucket", "id", "size", "component", "profile"), "undecided")
    left, right = (inner.select(*[F.col(c).alias(f"{c}_{s}") for c in inner.columns]) for s in "ab")
    common = _total(F.zip_with("profile_a", "profile_b", lambda a, b: F.least(a, b)))
    rest = left.join(
        right,
        (F.col("bucket_a") == F.col("bucket_b")) & (F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b"))
        & possible(common, F.col("size_a"), F.col("size_b")),
    )
    more = stored(confirmed(rest.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()), "confirmed")
    return groups if more.isEmpty() else merge_components(groups, more)


def with_ends(members: DataFrame) -> DataFrame:
    """``(bucket, id, size)`` of all buckets with two or more ids, and the bucket's ``low`` and ``high`` id with their sizes."""
    low, high = [F.min("id").alias("low"), F.min_by("size", "id").alias("low_size")], [F.max("id").alias("high"), F.max_by("size", "id").alias("high_size")]
    crowded = members.groupBy("bucket").agg(*low, *high).where("low < high")
    return stored(members.join(crowded, "bucket"), "buckets")
