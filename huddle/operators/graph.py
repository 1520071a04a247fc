"""Connected components over a membership relation, without emitting pairs.

Two nodes are linked when they share a group (for example two players on the field for
one team on one play). Instead of joining each group with itself, which would emit every
pair of members, each member is first tied to the smallest of its group. Many groups give
the same ties, so what remains grows with the nodes that meet, not with their meetings.
Labels then propagate through the bipartite graph of nodes and ties: a tie takes
the smallest label among its members, a node the smallest label among its ties, and a
pointer-jumping step lets a node adopt its label's own label. Each round is a few joins
and grouped minimums; the label table is checkpointed every round to cut the lineage,
and the loop stops when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.session import checkpoint_root


def connected_components(memberships: DataFrame, node: str, groups: list[str]) -> DataFrame:
    """``(node, component, size)``: component is the smallest node of its connected component.

    ``memberships`` has one row per (node, group) membership; null nodes are ignored.
    """
    checkpoint_root(memberships.sparkSession)
    members = memberships.where(F.col(node).isNotNull()).select(F.col(node).alias("n"), F.struct(*groups).alias("group"))
    smallest = members.groupBy("group").agg(F.min("n").alias("g"))
    edges = members.join(smallest, "group").select("n", "g").distinct().checkpoint(eager=True)
    labels = edges.select("n").distinct().withColumn("label", F.col("n")).checkpoint(eager=True)
    changed = 1
    while changed:
        group_label = edges.join(labels, "n").groupBy("g").agg(F.min("label").alias("label"))
        node_label = edges.join(group_label, "g").groupBy("n").agg(F.min("label").alias("label"))
        hop = node_label.select(F.col("n").alias("label"), F.col("label").alias("label_of_label"))
        jumped = node_label.join(hop, "label", "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("label_of_label"), F.col("label"))).alias("label")
        )
        new_labels = jumped.checkpoint(eager=True)
        changed = (
            new_labels.alias("a")
            .join(labels.alias("b"), "n")
            .where(F.col("a.label") != F.col("b.label"))
            .limit(1)
            .count()
        )
        labels = new_labels
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("n").alias(node), F.col("label").alias("component"), F.col("size").cast("bigint")
    )
