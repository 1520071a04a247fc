"""Declared schemas of the source feeds and of the published lake tables.

Reading with a declared schema avoids a schema-inference pass over the data (a full
extra scan for CSV and JSON) and makes a bad value a null instead of a type change.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRACKING = _schema(
    ("time", TimestampType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
    ("s", DoubleType()),
    ("a", DoubleType()),
    ("dis", DoubleType()),
    ("o", DoubleType()),
    ("dir", DoubleType()),
    ("event", StringType()),
    ("nflId", LongType()),
    ("displayName", StringType()),
    ("jerseyNumber", IntegerType()),
    ("position", StringType()),
    ("frameId", IntegerType()),
    ("team", StringType()),
    ("gameId", LongType()),
    ("playId", LongType()),
    ("playDirection", StringType()),
    ("route", StringType()),
)

GAMES = _schema(
    ("gameId", LongType()),
    ("gameDate", StringType()),
    ("gameTimeEastern", StringType()),
    ("homeTeamAbbr", StringType()),
    ("visitorTeamAbbr", StringType()),
    ("week", IntegerType()),
)

PLAYS = _schema(
    ("gameId", LongType()),
    ("playId", LongType()),
    ("playDescription", StringType()),
    ("quarter", IntegerType()),
    ("down", IntegerType()),
    ("yardsToGo", IntegerType()),
    ("possessionTeam", StringType()),
    ("playType", StringType()),
    ("yardlineSide", StringType()),
    ("yardlineNumber", IntegerType()),
    ("offenseFormation", StringType()),
    ("personnelO", StringType()),
    ("defendersInTheBox", IntegerType()),
    ("numberOfPassRushers", IntegerType()),
    ("personnelD", StringType()),
    ("typeDropback", StringType()),
    ("preSnapVisitorScore", IntegerType()),
    ("preSnapHomeScore", IntegerType()),
    ("gameClock", StringType()),
    ("absoluteYardlineNumber", IntegerType()),
    ("penaltyCodes", StringType()),
    ("penaltyJerseyNumbers", StringType()),
    ("passResult", StringType()),
    ("offensePlayResult", IntegerType()),
    ("playResult", IntegerType()),
    ("epa", DoubleType()),
    ("isDefensivePI", BooleanType()),
)

PLAYERS = _schema(
    ("nflId", LongType()),
    ("height", StringType()),
    ("weight", IntegerType()),
    ("birthDate", StringType()),
    ("collegeName", StringType()),
    ("position", StringType()),
    ("displayName", StringType()),
)

PLAYER_BIO = _schema(
    ("Player_Id", StringType()),
    ("Name", StringType()),
    ("Number", StringType()),
    ("Position", StringType()),
    ("Current_Team", StringType()),
    ("Current_Status", StringType()),
    ("College", StringType()),
    ("High_School", StringType()),
    ("High_School_Location", StringType()),
    ("Birth_Place", StringType()),
    ("Birthday", StringType()),
    ("Age", IntegerType()),
    ("Experience", StringType()),
    ("Height", IntegerType()),
    ("Weight", IntegerType()),
)

SEASON_ROSTER = _schema(
    ("full_player_name", StringType()),
    ("abbr_player_name", StringType()),
    ("team", StringType()),
    ("position", StringType()),
    ("gsis_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("season", IntegerType()),
)

PLAY_BY_PLAY = _schema(
    ("play_id", LongType()),
    ("game_id", LongType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("posteam", StringType()),
    ("defteam", StringType()),
    ("game_date", StringType()),
    ("qtr", IntegerType()),
    ("down", IntegerType()),
    ("ydstogo", IntegerType()),
    ("desc", StringType()),
    ("play_type", StringType()),
    ("yards_gained", IntegerType()),
    ("passer_player_id", StringType()),
    ("passer_player_name", StringType()),
    ("receiver_player_id", StringType()),
    ("receiver_player_name", StringType()),
    ("rusher_player_id", StringType()),
    ("rusher_player_name", StringType()),
    ("air_yards", DoubleType()),
    ("epa", DoubleType()),
)

#: Source feed name -> declared schema.
SOURCES = {
    "tracking": TRACKING,
    "games": GAMES,
    "plays": PLAYS,
    "players": PLAYERS,
    "player_bio": PLAYER_BIO,
    "season_roster": SEASON_ROSTER,
    "play_by_play": PLAY_BY_PLAY,
}

# ---------------------------------------------------------------------------
# Published lake tables
# ---------------------------------------------------------------------------

ROSTER = _schema(
    ("nfl_id", LongType()),
    ("display_name", StringType()),
    ("position", StringType()),
    ("team", StringType()),
    ("jersey_number", IntegerType()),
    ("high_school", StringType()),
    ("high_school_location", StringType()),
    ("birth_place", StringType()),
    ("height", DoubleType()),
    ("weight", IntegerType()),
    ("birth_date", DateType()),
    ("college_name", StringType()),
    ("height_inches", IntegerType()),
)

DEFENSE_STATS = _schema(
    ("nfl_id", LongType()),
    ("team", StringType()),
    ("position", StringType()),
    ("play_id", LongType()),
    ("game_id", LongType()),
    ("play_description", StringType()),
    ("offense_formation", StringType()),
    ("personnel_o", StringType()),
    ("defenders_in_the_box", IntegerType()),
    ("number_of_pass_rushers", IntegerType()),
    ("personnel_d", StringType()),
    ("pass_result", StringType()),
)

QB_STATS = _schema(
    ("nfl_id", LongType()),
    ("team", StringType()),
    ("position", StringType()),
    ("route", StringType()),
    ("play_id", LongType()),
    ("game_id", LongType()),
    ("play_description", StringType()),
    ("down", IntegerType()),
    ("yds_to_go", IntegerType()),
    ("play_type", StringType()),
    ("offense_formation", StringType()),
    ("personnel_o", StringType()),
    ("defenders_in_the_box", IntegerType()),
    ("number_of_pass_rushers", IntegerType()),
    ("personnel_d", StringType()),
    ("type_dropback", StringType()),
    ("pass_result", StringType()),
    ("offense_play_result", IntegerType()),
)

RECEIVER_STATS = StructType([f for f in QB_STATS.fields if f.name != "number_of_pass_rushers"])

#: Lake table name -> schema of its published rows.
LAKE_TABLES = {
    "roster": ROSTER,
    "lb_stats": DEFENSE_STATS,
    "safeties_stats": DEFENSE_STATS,
    "cb_stats": DEFENSE_STATS,
    "qb_stats": QB_STATS,
    "te_stats": RECEIVER_STATS,
    "wr_stats": RECEIVER_STATS,
}

#: Directory partitioning of each lake table.
LAKE_PARTITIONS = {name: (["team"] if name == "roster" else ["team", "game_id"]) for name in LAKE_TABLES}

POSITION_TABLES = ["lb_stats", "safeties_stats", "cb_stats", "qb_stats", "te_stats", "wr_stats"]
