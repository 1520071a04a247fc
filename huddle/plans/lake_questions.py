"""The standing questions, answered from the published lake alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.relational import union_tables
from huddle.plans import analyses as A
from huddle.plans.lake import table_path
from huddle.sources import schemas
from huddle.sources.readers import lake_scan


def lake_questions(spark: SparkSession, root: str) -> DataFrame:
    """Six rankings from the lake under ``root``: ``question, rank, subject, name, value``.

    ``subject`` is the ranked player id or college, ``name`` the player's name in the published
    roster (null if absent there) or the college, and ``value`` the measure ranked by.
    """
    lake = {n: lake_scan(spark, table_path(root, n), schema) for n, schema in schemas.LAKE_TABLES.items()}
    defense = union_tables([lake["lb_stats"], lake["safeties_stats"], lake["cb_stats"]])
    players = {
        "qb_first_down_yards": (A.qb_first_down_yards(lake["qb_stats"]), "yards"),
        "te_blocking_plays": (A.te_blocking_plays(lake["te_stats"]), "blocking_plays"),
        "te_route_plays": (A.te_route_plays(lake["te_stats"]), "route_plays"),
        "sack_leaders": (A.sack_leaders(defense), "sack_plays_on_field"),
        "qb_first_down_accuracy": (A.qb_first_down_accuracy(lake["qb_stats"]), "accuracy"),
    }
    ranked = union_tables([
        df.select(F.lit(q).alias("question"), "rank", "nfl_id", F.col(v).cast("double").alias("value")) for q, (df, v) in players.items()
    ])
    names = lake["roster"].select("nfl_id", F.col("display_name").alias("name"))
    answers = ranked.join(names, "nfl_id", "left").select("question", "rank", F.col("nfl_id").cast("string").alias("subject"), "name", "value")
    colleges = A.college_receivers(lake["wr_stats"], lake["te_stats"], lake["roster"]).select(
        F.lit("college_receivers").alias("question"), "rank", F.col("college_name").alias("subject"), F.col("college_name").alias("name"),
        F.col("yards_per_play").cast("double").alias("value"),
    )
    return answers.unionByName(colleges)
