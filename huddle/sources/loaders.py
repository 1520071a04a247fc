"""Validating loaders: read a feed with its declared schema, split valid rows from bad ones.

Each loader returns ``(valid, quarantine)``. ``quarantine`` holds the invalid rows with a
``reason`` naming the first rule they break, so bad input is kept for inspection rather
than silently dropped. Validation is a projection and a filter: it pipelines into the
scan with no shuffle; only the final one-copy-per-row step shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions import columns as C
from huddle.plans.tables import BIRTH_DATE_SQL, HEIGHT_INCHES_SQL, HEIGHT_SQL, cleaned_players
from huddle.sources.readers import read_feed


def _reason(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule a row breaks, or null when it breaks none."""
    expr = None
    for name, ok in rules:
        broken = F.coalesce(~ok, F.lit(True))
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def split_valid(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Rows that satisfy every rule, and the others with the reason they were rejected."""
    tagged = df.withColumn("reason", _reason(rules))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def tracking_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_game_id", F.col("gameId").isNotNull()),
        ("missing_play_id", F.col("playId").isNotNull()),
        ("missing_frame_id", F.col("frameId").isNotNull()),
        ("missing_time", F.col("time").isNotNull()),
        ("unknown_team", F.col("team").isin(C.TRACKING_SIDES)),
        ("ball_id_mismatch", F.col("nflId").isNull() == (F.col("team") == "football")),
    ]


def validate_tracking(tracking: DataFrame, cluster_by_game: bool = False) -> tuple[DataFrame, DataFrame]:
    """Valid tracking rows (one copy each) and the quarantined ones.

    Rows equal in (gameId, nflId, playId, time) are copies of one another, so one copy
    per that key is one copy per distinct row. Late rows are kept like any other.
    ``cluster_by_game`` hash partitions valid rows by game first: the dedup then needs no
    second shuffle, and a write partitioned by game gets each game from a single task.
    A game's rows are bounded by the length of a game, so no task gets an unbounded group.
    """
    valid, quarantine = split_valid(tracking, tracking_rules())
    if cluster_by_game:
        valid = valid.repartition("gameId")
    return valid.dropDuplicates(["gameId", "nflId", "playId", "time"]), quarantine


def load_tracking(spark: SparkSession, path: str, fmt: str = "parquet", cluster_by_game: bool = False
                  ) -> tuple[DataFrame, DataFrame]:
    """Read tracking (for example ``week*.csv``) with its declared schema and validate it."""
    return validate_tracking(read_feed(spark, path, "tracking", fmt), cluster_by_game)


def validate_plays(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    rules = [
        ("missing_game_id", F.col("gameId").isNotNull()),
        ("missing_play_id", F.col("playId").isNotNull()),
        ("unknown_play_type", F.col("playType").isin(C.PLAY_TYPES)),
        ("unknown_pass_result", F.col("passResult").isNull() | F.col("passResult").isin(C.PASS_RESULTS)),
    ]
    valid, quarantine = split_valid(plays, rules)
    return valid.dropDuplicates(["gameId", "playId"]), quarantine


def load_plays(spark: SparkSession, path: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Read plays with the declared schema; keep valid codes, one row per play."""
    return validate_plays(read_feed(spark, path, "plays", fmt))


def validate_games(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    rules = [
        ("missing_game_id", F.col("gameId").isNotNull()),
        ("week_out_of_range", F.col("week").between(1, 17)),
        ("unreadable_game_date", C.parse_game_date("gameDate").isNotNull()),
    ]
    valid, quarantine = split_valid(games, rules)
    return valid.dropDuplicates(["gameId"]).withColumn("game_date", C.parse_game_date("gameDate")), quarantine


def load_games(spark: SparkSession, path: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Read games with the declared schema; one row per valid game, with its parsed date."""
    return validate_games(read_feed(spark, path, "games", fmt))


def validate_players(players: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid, quarantine = split_valid(players, [("missing_nfl_id", F.col("nflId").isNotNull())])
    return cleaned_players(valid), quarantine


def load_players(spark: SparkSession, path: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Read player records; clean height and birth date; quarantine rows without an id."""
    return validate_players(read_feed(spark, path, "players", fmt))


def validate_player_bio(player_bio: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = player_bio.select(
        F.col("Player_Id").alias("player_id"),
        C.extract_slug("Player_Id").alias("slug"),
        C.extract_id("Player_Id").alias("nfl_id"),
        F.col("Name").alias("name"),
        F.col("Position").alias("position"),
        F.col("High_School").alias("high_school"),
        F.col("High_School_Location").alias("high_school_location"),
        F.col("Birth_Place").alias("birth_place"),
    )
    _, quarantine = split_valid(parsed, [("unreadable_player_id", F.col("nfl_id").isNotNull())])
    return parsed, quarantine


def load_player_bio(spark: SparkSession, path: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Read the biographies (a multi-line JSON document, or Parquet) and split each ``Player_Id``.

    Every row is returned; rows without a readable id are also quarantined.
    """
    return validate_player_bio(read_feed(spark, path, "player_bio", fmt))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw feeds)
# ---------------------------------------------------------------------------

LOAD_TRACKING_SQL = """SELECT DISTINCT * FROM tracking
WHERE gameId IS NOT NULL AND playId IS NOT NULL AND frameId IS NOT NULL AND time IS NOT NULL
  AND team IN ('home', 'away', 'football') AND ((nflId IS NULL) = (team = 'football'))"""

LOAD_PLAYS_SQL = """SELECT DISTINCT * FROM plays
WHERE gameId IS NOT NULL AND playId IS NOT NULL
  AND playType IN ('play_type_pass', 'play_type_sack', 'play_type_unknown')
  AND (passResult IS NULL OR passResult IN ('C', 'I', 'S', 'IN', 'R'))"""

LOAD_GAMES_SQL = """SELECT DISTINCT *, try_strptime(gameDate, '%m/%d/%Y')::DATE AS game_date FROM games
WHERE gameId IS NOT NULL AND week BETWEEN 1 AND 17
  AND regexp_full_match(gameDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND try_strptime(gameDate, '%m/%d/%Y') IS NOT NULL"""

LOAD_PLAYER_BIO_SQL = """SELECT Player_Id AS player_id, string_split(Player_Id, '/')[1] AS slug,
       TRY_CAST(string_split(Player_Id, '/')[2] AS BIGINT) AS nfl_id, Name AS name, Position AS position,
       High_School AS high_school, High_School_Location AS high_school_location, Birth_Place AS birth_place
FROM player_bio"""


LOAD_PLAYERS_SQL = f"""SELECT nflId AS nfl_id, displayName AS display_name, position,
       {HEIGHT_SQL.format(c='height')} AS height,
       {HEIGHT_INCHES_SQL.format(c='height')} AS height_inches, weight,
       {BIRTH_DATE_SQL.format(c='birthDate')} AS birth_date, collegeName AS college_name
FROM players WHERE nflId IS NOT NULL"""
