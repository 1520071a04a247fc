"""Summaries of the plays feed: outcomes, formations, personnel, penalties, down and distance.

All of them run over the distinct plays (a repeated play row counts once) and are
single grouped aggregates, combined per task before the shuffle. Null group values
form their own group, as Spark's grouping does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions import columns as C
from huddle.operators.relational import share
from huddle.plans.tables import distinct_games, distinct_plays


def pass_result_counts(plays: DataFrame) -> DataFrame:
    """Plays per pass result code (null included)."""
    return (
        distinct_plays(plays)
        .groupBy(F.col("passResult").alias("pass_result"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def epa_by_formation(plays: DataFrame) -> DataFrame:
    """Expected points added per offensive formation, over plays with a known EPA."""
    return (
        distinct_plays(plays)
        .where(F.col("epa").isNotNull())
        .groupBy(F.col("offenseFormation").alias("offense_formation"))
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("epa").alias("total_epa"), F.avg("epa").alias("mean_epa"))
    )


def penalty_code_counts(plays: DataFrame) -> DataFrame:
    """How many plays list each penalty code, and how many of those were defensive pass interference."""
    codes = (
        distinct_plays(plays)
        .select("gameId", "playId", "isDefensivePI", F.explode(F.split("penaltyCodes", ";")).alias("code"))
        .withColumn("code", F.regexp_replace("code", r"^\s+|\s+$", ""))
        .where(F.col("code") != "")
        .dropDuplicates(["gameId", "playId", "code"])
    )
    return codes.groupBy("code").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("isDefensivePI")).alias("dpi_plays"),
    )


def down_distance_yards(plays: DataFrame) -> DataFrame:
    """Mean yards and conversion rate (yards gained reach yards to go) by down and distance band."""
    return (
        distinct_plays(plays)
        .groupBy("down", C.distance_band("yardsToGo").alias("band"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.avg("offensePlayResult").alias("mean_yards"),
            F.avg(F.when(F.col("offensePlayResult") >= F.col("yardsToGo"), 1.0).otherwise(0.0)).alias(
                "conversion_rate"
            ),
        )
    )


def team_weekly_offense(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Each team's pass plays, completions and completion yards per week."""
    weeks = distinct_games(games).select("gameId", "week")
    return (
        distinct_plays(plays)
        .join(weeks, "gameId", "inner")
        .groupBy(F.col("possessionTeam").alias("team"), "week")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(F.col("passResult") == "C").alias("completions"),
            F.coalesce(
                F.sum(F.when(F.col("passResult") == "C", F.col("offensePlayResult"))).cast("bigint"), F.lit(0).cast("bigint")
            ).alias("completion_yards"),
        )
    )


def results_by_pass_rushers(plays: DataFrame) -> DataFrame:
    """Pass outcomes by the number of pass rushers."""
    grouped = (
        distinct_plays(plays)
        .groupBy(F.col("numberOfPassRushers").alias("number_of_pass_rushers"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(F.col("passResult") == "C").alias("completions"),
            F.count_if(F.col("passResult") == "S").alias("sacks"),
            F.count_if(F.col("passResult").isin(C.ATTEMPT_RESULTS)).alias("attempts"),
        )
    )
    return grouped.withColumn(
        "completion_rate", F.when(F.col("attempts") > 0, F.col("completions") / F.col("attempts"))
    )


def results_by_box_count(plays: DataFrame) -> DataFrame:
    """Offensive yards by the number of defenders in the box."""
    return (
        distinct_plays(plays)
        .groupBy(F.col("defendersInTheBox").alias("defenders_in_the_box"))
        .agg(F.count(F.lit(1)).alias("plays"), F.avg("offensePlayResult").alias("mean_yards"))
    )


def formation_usage(plays: DataFrame) -> DataFrame:
    """How often each team lines up in each offensive formation, and its share of the team's plays."""
    counts = (
        distinct_plays(plays)
        .groupBy(F.col("possessionTeam").alias("team"), F.col("offenseFormation").alias("offense_formation"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return counts.withColumn("share", share("plays", ["team"]))


def personnel_usage(plays: DataFrame) -> DataFrame:
    """Offensive against defensive personnel: how often they meet and the mean yards gained."""
    return (
        distinct_plays(plays)
        .groupBy(F.col("personnelO").alias("personnel_o"), F.col("personnelD").alias("personnel_d"))
        .agg(F.count(F.lit(1)).alias("plays"), F.avg("offensePlayResult").alias("mean_yards"))
    )


def dropback_type_results(plays: DataFrame) -> DataFrame:
    """Pass outcomes and mean yards by dropback type."""
    return (
        distinct_plays(plays)
        .groupBy(F.col("typeDropback").alias("type_dropback"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(F.col("passResult") == "C").alias("completions"),
            F.count_if(F.col("passResult") == "S").alias("sacks"),
            F.count_if(F.col("passResult") == "IN").alias("interceptions"),
            F.avg("offensePlayResult").alias("mean_yards"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw feeds)
# ---------------------------------------------------------------------------

_DP = "(SELECT DISTINCT * FROM plays)"

PASS_RESULT_COUNTS_SQL = f"SELECT passResult AS pass_result, count(*) AS plays FROM {_DP} GROUP BY 1"

EPA_BY_FORMATION_SQL = f"""SELECT offenseFormation AS offense_formation, count(*) AS plays,
       sum(epa) AS total_epa, avg(epa) AS mean_epa
FROM {_DP} WHERE epa IS NOT NULL GROUP BY 1"""

PENALTY_CODE_COUNTS_SQL = f"""WITH c AS (
  SELECT DISTINCT gameId, playId, isDefensivePI, regexp_replace(unnest(string_split(penaltyCodes, ';')), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS code
  FROM {_DP} WHERE penaltyCodes IS NOT NULL)
SELECT code, count(*) AS plays, count(*) FILTER (WHERE isDefensivePI) AS dpi_plays
FROM c WHERE code <> '' GROUP BY code"""

DOWN_DISTANCE_YARDS_SQL = f"""SELECT down,
       CASE WHEN yardsToGo < 1 THEN NULL WHEN yardsToGo <= 3 THEN '1-3' WHEN yardsToGo <= 6 THEN '4-6'
            WHEN yardsToGo <= 10 THEN '7-10' WHEN yardsToGo >= 11 THEN '11+' END AS band,
       count(*) AS plays, avg(offensePlayResult) AS mean_yards,
       avg(CASE WHEN offensePlayResult >= yardsToGo THEN 1.0 ELSE 0.0 END)::DOUBLE AS conversion_rate
FROM {_DP} GROUP BY 1, 2"""

TEAM_WEEKLY_OFFENSE_SQL = f"""SELECT p.possessionTeam AS team, g.week, count(*) AS plays,
       count(*) FILTER (WHERE p.passResult = 'C') AS completions,
       COALESCE(sum(p.offensePlayResult) FILTER (WHERE p.passResult = 'C'), 0)::BIGINT AS completion_yards
FROM {_DP} p JOIN (SELECT DISTINCT * FROM games) g ON p.gameId = g.gameId GROUP BY 1, 2"""

RESULTS_BY_PASS_RUSHERS_SQL = f"""SELECT numberOfPassRushers AS number_of_pass_rushers, count(*) AS plays,
       count(*) FILTER (WHERE passResult = 'C') AS completions,
       count(*) FILTER (WHERE passResult = 'S') AS sacks,
       count(*) FILTER (WHERE passResult IN ('C', 'I', 'IN')) AS attempts,
       CASE WHEN count(*) FILTER (WHERE passResult IN ('C', 'I', 'IN')) > 0
            THEN (count(*) FILTER (WHERE passResult = 'C'))::DOUBLE
                 / count(*) FILTER (WHERE passResult IN ('C', 'I', 'IN')) END AS completion_rate
FROM {_DP} GROUP BY 1"""

RESULTS_BY_BOX_COUNT_SQL = f"""SELECT defendersInTheBox AS defenders_in_the_box, count(*) AS plays,
       avg(offensePlayResult) AS mean_yards FROM {_DP} GROUP BY 1"""

FORMATION_USAGE_SQL = f"""SELECT possessionTeam AS team, offenseFormation AS offense_formation, count(*) AS plays,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY possessionTeam) AS share
FROM {_DP} GROUP BY 1, 2"""

PERSONNEL_USAGE_SQL = f"""SELECT personnelO AS personnel_o, personnelD AS personnel_d, count(*) AS plays,
       avg(offensePlayResult) AS mean_yards FROM {_DP} GROUP BY 1, 2"""

DROPBACK_TYPE_RESULTS_SQL = f"""SELECT typeDropback AS type_dropback, count(*) AS plays,
       count(*) FILTER (WHERE passResult = 'C') AS completions,
       count(*) FILTER (WHERE passResult = 'S') AS sacks,
       count(*) FILTER (WHERE passResult = 'IN') AS interceptions,
       avg(offensePlayResult) AS mean_yards FROM {_DP} GROUP BY 1"""
