"""Linking and cleaning the people feeds, and the play-by-play feed.

Biographies, player records and the season roster come from different sources. Player
records and biographies share an id (inside the biography's ``<slug>/<id>``); the season
roster shares none and is linked by a normalized name. Namesakes then multiply rows,
which is what the links report: each matching pair is a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions import columns as C
from huddle.operators.relational import share
from huddle.plans.tables import BIRTH_DATE_SQL, HEIGHT_INCHES_SQL, HEIGHT_SQL

# ---------------------------------------------------------------------------
# Per-row cleaning of the people feeds
# ---------------------------------------------------------------------------


def bio_id_parts(player_bio: DataFrame) -> DataFrame:
    """Split each biography id into its name slug, its id token and the numeric id."""
    return player_bio.select(
        F.col("Player_Id").alias("player_id"),
        C.extract_slug("Player_Id").alias("slug"),
        C.id_token("Player_Id").alias("id_token"),
        C.extract_id("Player_Id").alias("nfl_id"),
    )


def name_keys(players: DataFrame) -> DataFrame:
    """The cross-source name key of each player record."""
    return players.select(
        F.col("nflId").alias("nfl_id"),
        F.col("displayName").alias("display_name"),
        C.name_key("displayName").alias("name_key"),
    )


def height_normalize(players: DataFrame) -> DataFrame:
    """Each player's raw height with its value in feet (one decimal) and in exact inches."""
    return players.select(
        F.col("nflId").alias("nfl_id"),
        F.col("height").alias("height_raw"),
        C.height_feet("height").alias("height"),
        C.height_inches("height").alias("height_inches"),
    )


def birth_date_parse(players: DataFrame) -> DataFrame:
    """Each player's raw birth date with its parsed date."""
    return players.select(
        F.col("nflId").alias("nfl_id"),
        F.col("birthDate").alias("birth_date_raw"),
        C.parse_date("birthDate").alias("birth_date"),
    )


# ---------------------------------------------------------------------------
# Links
# ---------------------------------------------------------------------------


def bio_player_link(players: DataFrame, player_bio: DataFrame) -> DataFrame:
    """Player records joined to every biography whose id token is the player's id."""
    bio = player_bio.select(
        C.extract_id("Player_Id").alias("nfl_id"),
        F.col("Player_Id").alias("player_id"),
        F.col("Name").alias("name"),
        F.col("High_School").alias("high_school"),
    ).where(F.col("nfl_id").isNotNull())
    recs = players.select(F.col("nflId").alias("nfl_id"), F.col("displayName").alias("display_name"))
    return recs.join(bio, "nfl_id", "inner").select("nfl_id", "player_id", "display_name", "name", "high_school")


def name_link_roster_bio(season_roster: DataFrame, player_bio: DataFrame) -> DataFrame:
    """Season-roster rows joined to biographies whose slug equals the roster name key."""
    roster = season_roster.select(
        "gsis_id", "team", "full_player_name", C.name_key("full_player_name").alias("name_key")
    )
    bio = player_bio.select(F.col("Player_Id").alias("player_id"), C.extract_slug("Player_Id").alias("name_key"))
    return roster.join(bio, "name_key", "inner").select("gsis_id", "team", "full_player_name", "player_id", "name_key")


# ---------------------------------------------------------------------------
# Play-by-play feed
# ---------------------------------------------------------------------------


def distinct_pbp(play_by_play: DataFrame) -> DataFrame:
    """One row per play-by-play play; repeated rows are exact copies."""
    return play_by_play.dropDuplicates(["game_id", "play_id"])


def pbp_passes(play_by_play: DataFrame) -> DataFrame:
    return distinct_pbp(play_by_play).where((F.col("play_type") == "pass") & F.col("passer_player_id").isNotNull())


def pbp_passer_yards(play_by_play: DataFrame) -> DataFrame:
    """Pass plays and yards gained per passer."""
    return pbp_passes(play_by_play).groupBy("passer_player_id").agg(
        F.count(F.lit(1)).alias("pass_plays"),
        F.coalesce(F.sum("yards_gained").cast("bigint"), F.lit(0).cast("bigint")).alias("yards"),
        F.min("passer_player_name").alias("passer_name"),
    )


def pbp_passer_roster_link(play_by_play: DataFrame, season_roster: DataFrame) -> DataFrame:
    """Each pass joined to its passer's season-roster entry for the team in possession."""
    entries = season_roster.dropDuplicates(["gsis_id", "team"]).select(
        F.col("gsis_id").alias("passer_player_id"),
        F.col("team").alias("posteam"),
        "full_player_name",
    )
    return (
        pbp_passes(play_by_play)
        .select("game_id", "play_id", "passer_player_id", "posteam")
        .join(entries, ["passer_player_id", "posteam"], "inner")
        .select(
            "game_id",
            "play_id",
            "passer_player_id",
            F.col("posteam").alias("team"),
            "full_player_name",
            C.name_key("full_player_name").alias("name_key"),
        )
    )


def pbp_team_play_mix(play_by_play: DataFrame) -> DataFrame:
    """Share of each play type among the plays of each team in possession."""
    counts = (
        distinct_pbp(play_by_play)
        .groupBy(F.col("posteam").alias("team"), "play_type")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return counts.withColumn("share", share("plays", ["team"]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw feeds)
# ---------------------------------------------------------------------------

BIO_ID_PARTS_SQL = """SELECT Player_Id AS player_id, string_split(Player_Id, '/')[1] AS slug,
       string_split(Player_Id, '/')[2] AS id_token,
       TRY_CAST(string_split(Player_Id, '/')[2] AS BIGINT) AS nfl_id
FROM player_bio"""

NAME_KEYS_SQL = """SELECT nflId AS nfl_id, displayName AS display_name, lower(replace(displayName, ' ', '')) AS name_key
FROM players"""

HEIGHT_NORMALIZE_SQL = f"""SELECT nflId AS nfl_id, height AS height_raw, {HEIGHT_SQL.format(c='height')} AS height,
       {HEIGHT_INCHES_SQL.format(c='height')} AS height_inches FROM players"""

BIRTH_DATE_PARSE_SQL = f"""SELECT nflId AS nfl_id, birthDate AS birth_date_raw,
       {BIRTH_DATE_SQL.format(c='birthDate')} AS birth_date FROM players"""

BIO_PLAYER_LINK_SQL = """SELECT p.nflId AS nfl_id, b.Player_Id AS player_id, p.displayName AS display_name,
       b.Name AS name, b.High_School AS high_school
FROM players p JOIN player_bio b ON TRY_CAST(string_split(b.Player_Id, '/')[2] AS BIGINT) = p.nflId"""

NAME_LINK_ROSTER_BIO_SQL = """SELECT r.gsis_id, r.team, r.full_player_name, b.Player_Id AS player_id,
       lower(replace(r.full_player_name, ' ', '')) AS name_key
FROM season_roster r JOIN player_bio b
  ON lower(replace(r.full_player_name, ' ', '')) = string_split(b.Player_Id, '/')[1]"""

_PASSES = """(SELECT DISTINCT * FROM play_by_play) WHERE play_type = 'pass' AND passer_player_id IS NOT NULL"""

PBP_PASSER_YARDS_SQL = f"""SELECT passer_player_id, count(*) AS pass_plays,
       COALESCE(sum(yards_gained), 0)::BIGINT AS yards, min(passer_player_name) AS passer_name
FROM {_PASSES} GROUP BY passer_player_id"""

PBP_PASSER_ROSTER_LINK_SQL = f"""SELECT p.game_id, p.play_id, p.passer_player_id, r.team, r.full_player_name,
       lower(replace(r.full_player_name, ' ', '')) AS name_key
FROM (SELECT * FROM {_PASSES}) p
JOIN (SELECT DISTINCT ON (gsis_id, team) * FROM season_roster) r
  ON r.gsis_id = p.passer_player_id AND r.team = p.posteam"""

PBP_TEAM_PLAY_MIX_SQL = """SELECT posteam AS team, play_type, count(*) AS plays,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY posteam) AS share
FROM (SELECT DISTINCT * FROM play_by_play) GROUP BY 1, 2"""

