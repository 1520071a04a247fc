"""Table builders: from raw feeds to the roster and the six per-position play tables.

The heavy input is tracking: hundreds of samples per player per play. Every builder
reduces it with one grouped aggregate on ``(gameId, playId, nflId)`` before any join,
so the aggregate combines samples inside each task before the shuffle, and the join
to games sees a few rows per player-play instead of every frame. A hot player (one on
almost half of all plays) is spread over many keys, so no task receives his rows alone.

Each builder returns a lazy DataFrame; writing is left to ``huddle.sources.writers``.
Reference SQL (DuckDB, over the raw feeds as views named like the feeds) sits beside
each builder and states what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions import columns as C
from huddle.operators.relational import union_tables

# ---------------------------------------------------------------------------
# Shared inputs
# ---------------------------------------------------------------------------


def distinct_games(games: DataFrame) -> DataFrame:
    """One row per game. Repeated game rows are exact copies, so one per ``gameId`` is kept."""
    return games.dropDuplicates(["gameId"])


def distinct_plays(plays: DataFrame) -> DataFrame:
    """One row per play. Repeated play rows are exact copies of one another."""
    return plays.dropDuplicates(["gameId", "playId"])


def player_play_picks(tracking: DataFrame) -> DataFrame:
    """Reduce tracking to one row per ``(gameId, playId, nflId)``, the ball included.

    ``pick`` is the player's row first in ascending (team, position, route, display name,
    jersey), nulls last. ``home_pick`` is the first home-side row in ascending (display
    name, position, jersey), nulls last, or null when the player was not on the home side.
    Both ``player_plays`` and ``home_players`` derive from this one aggregate, so the
    lake build scans and shuffles tracking once.

    A player's samples of one play differ in time and place but hardly in these columns, so a
    batch first reduces them to their distinct values by hash; only those few rows are sorted.
    """
    described = tracking.select("gameId", "playId", "nflId", "team", "position", "route", "displayName", "jerseyNumber")
    if not tracking.isStreaming:  # in a stream, distinct would keep every row ever seen
        # The repartition also keeps the optimizer from merging both steps back into one that sorts everything.
        described = described.distinct().repartition("gameId", "playId", "nflId")
    return described.groupBy("gameId", "playId", "nflId").agg(
        F.min(
            C.nulls_last(
                team=F.col("team"),
                position=F.col("position"),
                route=F.col("route"),
                display_name=F.col("displayName"),
                jersey_number=F.col("jerseyNumber"),
            )
        ).alias("pick"),
        F.min(
            F.when(
                F.col("team") == "home",
                C.nulls_last(
                    display_name=F.col("displayName"),
                    position=F.col("position"),
                    jersey_number=F.col("jerseyNumber"),
                ),
            )
        ).alias("home_pick"),
    )


# ---------------------------------------------------------------------------
# player_plays
# ---------------------------------------------------------------------------


def player_plays(tracking: DataFrame | None, games: DataFrame, picks: DataFrame | None = None) -> DataFrame:
    """One row per game, play and player (the ball as one null-id player per play).

    Only games present in ``games`` are kept. ``team`` is the real team code: the home
    team's for the ``home`` side, the visitor's for anything else.
    """
    picks = picks if picks is not None else player_play_picks(tracking)
    g = distinct_games(games).select("gameId", "homeTeamAbbr", "visitorTeamAbbr")
    joined = picks.join(g, "gameId", "inner")
    return joined.select(
        F.col("gameId").alias("game_id"),
        F.col("playId").alias("play_id"),
        F.col("nflId").alias("nfl_id"),
        C.resolve_team(F.col("pick.team"), F.col("homeTeamAbbr"), F.col("visitorTeamAbbr")).alias("team"),
        F.col("pick.position").alias("position"),
        F.col("pick.route").alias("route"),
        F.col("pick.display_name").alias("display_name"),
        F.col("pick.jersey_number").alias("jersey_number"),
    )


PLAYER_PLAYS_CTE = """
pp_games AS (SELECT DISTINCT gameId, homeTeamAbbr, visitorTeamAbbr FROM games),
pp_ranked AS (
  SELECT gameId, playId, nflId, team, position, route, displayName, jerseyNumber,
         row_number() OVER (PARTITION BY gameId, playId, nflId
                            ORDER BY team NULLS LAST, position NULLS LAST, route NULLS LAST,
                                     displayName NULLS LAST, jerseyNumber NULLS LAST) AS rn
  FROM tracking
),
player_plays AS (
  SELECT r.gameId AS game_id, r.playId AS play_id, r.nflId AS nfl_id,
         CASE WHEN r.team = 'home' THEN g.homeTeamAbbr ELSE g.visitorTeamAbbr END AS team,
         r.position, r.route, r.displayName AS display_name, r.jerseyNumber AS jersey_number
  FROM pp_ranked r JOIN pp_games g ON r.gameId = g.gameId
  WHERE r.rn = 1
)"""

PLAYER_PLAYS_SQL = f"WITH {PLAYER_PLAYS_CTE} SELECT * FROM player_plays"

# ---------------------------------------------------------------------------
# home_players
# ---------------------------------------------------------------------------


def home_players(tracking: DataFrame | None, games: DataFrame, picks: DataFrame | None = None) -> DataFrame:
    """One row per player seen on the home side, from his latest home game.

    Latest means latest game date, then largest game id, then largest play id; within
    that play the smallest (display name, position, jersey), nulls last. ``team`` is that
    game's home team. Two aggregates: per player-play (from ``player_play_picks``), then
    per player, both combining inside each task before their shuffle.
    """
    picks = picks if picks is not None else player_play_picks(tracking)
    g = distinct_games(games).select(
        "gameId", C.parse_game_date("gameDate").alias("game_date"), "homeTeamAbbr"
    )
    home = picks.where(F.col("home_pick").isNotNull() & F.col("nflId").isNotNull())
    latest = (
        home.join(g, "gameId", "inner")
        .groupBy("nflId")
        .agg(F.max(F.struct("game_date", "gameId", "playId", "homeTeamAbbr", "home_pick")).alias("last"))
    )
    return latest.select(
        F.col("nflId").alias("nfl_id"),
        F.col("last.home_pick.display_name").alias("display_name"),
        F.col("last.home_pick.position").alias("position"),
        F.col("last.home_pick.jersey_number").alias("jersey_number"),
        F.col("last.homeTeamAbbr").alias("team"),
        F.col("last.gameId").alias("game_id"),
        F.col("last.playId").alias("play_id"),
    )


HOME_PLAYERS_CTE = """
hp_games AS (SELECT DISTINCT gameId, gameDate, homeTeamAbbr FROM games),
hp_ranked AS (
  SELECT t.nflId, t.gameId, t.playId, t.displayName, t.position, t.jerseyNumber, g.homeTeamAbbr,
         row_number() OVER (PARTITION BY t.nflId
                            ORDER BY CASE WHEN regexp_full_match(g.gameDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                          THEN try_strptime(g.gameDate, '%m/%d/%Y')::DATE END DESC NULLS LAST,
                                     t.gameId DESC, t.playId DESC,
                                     t.displayName NULLS LAST, t.position NULLS LAST,
                                     t.jerseyNumber NULLS LAST) AS rn
  FROM tracking t JOIN hp_games g ON t.gameId = g.gameId
  WHERE t.team = 'home' AND t.nflId IS NOT NULL
),
home_players AS (
  SELECT nflId AS nfl_id, displayName AS display_name, position, jerseyNumber AS jersey_number,
         homeTeamAbbr AS team, gameId AS game_id, playId AS play_id
  FROM hp_ranked WHERE rn = 1
)"""

HOME_PLAYERS_SQL = f"WITH {HOME_PLAYERS_CTE} SELECT * FROM home_players"

# ---------------------------------------------------------------------------
# roster
# ---------------------------------------------------------------------------


def bio_by_player(player_bio: DataFrame) -> DataFrame:
    """One biography per player id: the smallest ``Player_Id`` whose id token is that player."""
    keyed = player_bio.select(
        C.extract_id("Player_Id").alias("nfl_id"),
        F.struct("Player_Id", "High_School", "High_School_Location", "Birth_Place").alias("bio"),
    ).where(F.col("nfl_id").isNotNull())
    best = keyed.groupBy("nfl_id").agg(F.min("bio").alias("bio"))
    return best.select(
        "nfl_id",
        F.col("bio.High_School").alias("high_school"),
        F.col("bio.High_School_Location").alias("high_school_location"),
        F.col("bio.Birth_Place").alias("birth_place"),
    )


def cleaned_players(players: DataFrame) -> DataFrame:
    """Player records with height in feet (one decimal), exact inches and a parsed birth date."""
    return players.select(
        F.col("nflId").alias("nfl_id"),
        F.col("displayName").alias("display_name"),
        F.col("position"),
        C.height_feet("height").alias("height"),
        C.height_inches("height").alias("height_inches"),
        F.col("weight"),
        C.parse_date("birthDate").alias("birth_date"),
        F.col("collegeName").alias("college_name"),
    )


ROSTER_COLUMNS = [
    "nfl_id", "display_name", "position", "team", "jersey_number", "high_school",
    "high_school_location", "birth_place", "height", "weight", "birth_date",
    "college_name", "height_inches",
]


def roster_from_home(home: DataFrame, player_bio: DataFrame, players: DataFrame) -> DataFrame:
    """Attach biography and player record to each home player; both must exist."""
    bio = bio_by_player(player_bio)
    recs = cleaned_players(players).select("nfl_id", "height", "height_inches", "weight", "birth_date", "college_name")
    return home.join(bio, "nfl_id", "inner").join(recs, "nfl_id", "inner").select(*ROSTER_COLUMNS)


def roster(tracking: DataFrame | None, games: DataFrame, player_bio: DataFrame, players: DataFrame,
           picks: DataFrame | None = None) -> DataFrame:
    """The roster: one row per home player found in both the biographies and the player records."""
    return roster_from_home(home_players(tracking, games, picks), player_bio, players)


HEIGHT_SQL = """round_even(CASE WHEN TRY_CAST(replace(trim({c}), '-', '.') AS DOUBLE) < 10
                        THEN TRY_CAST(replace(trim({c}), '-', '.') AS DOUBLE)
                        ELSE TRY_CAST(replace(trim({c}), '-', '.') AS DOUBLE) / 12 END, 1)"""
HEIGHT_INCHES_SQL = """CASE WHEN regexp_full_match(trim({c}), '[0-9]+-[0-9]+')
                     THEN TRY_CAST(string_split(trim({c}), '-')[1] AS INTEGER) * 12
                          + TRY_CAST(string_split(trim({c}), '-')[2] AS INTEGER)
                     ELSE TRY_CAST(trim({c}) AS INTEGER) END"""
BIRTH_DATE_SQL = """COALESCE(
   CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE END,
   CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END)"""

ROSTER_CTE = HOME_PLAYERS_CTE + f""",
r_bio AS (
  SELECT TRY_CAST(string_split(Player_Id, '/')[2] AS BIGINT) AS nfl_id,
         arg_min(struct_pack(hs := High_School, hsl := High_School_Location, bp := Birth_Place), Player_Id) AS b
  FROM player_bio
  WHERE TRY_CAST(string_split(Player_Id, '/')[2] AS BIGINT) IS NOT NULL
  GROUP BY 1
),
roster AS (
  SELECT h.nfl_id, h.display_name, h.position, h.team, h.jersey_number,
         b.b.hs AS high_school, b.b.hsl AS high_school_location, b.b.bp AS birth_place,
         {HEIGHT_SQL.format(c='p.height')} AS height,
         p.weight,
         {BIRTH_DATE_SQL.format(c='p.birthDate')} AS birth_date,
         p.collegeName AS college_name,
         {HEIGHT_INCHES_SQL.format(c='p.height')} AS height_inches
  FROM home_players h JOIN r_bio b ON h.nfl_id = b.nfl_id JOIN players p ON h.nfl_id = p.nflId
)"""

ROSTER_SQL = f"WITH {ROSTER_CTE} SELECT * FROM roster"

# ---------------------------------------------------------------------------
# Position tables
# ---------------------------------------------------------------------------

DEFENSE_COLUMNS = [
    "nfl_id", "team", "position", "play_id", "game_id", "play_description", "offense_formation",
    "personnel_o", "defenders_in_the_box", "number_of_pass_rushers", "personnel_d", "pass_result",
]

QB_COLUMNS = [
    "nfl_id", "team", "position", "route", "play_id", "game_id", "play_description", "down",
    "yds_to_go", "play_type", "offense_formation", "personnel_o", "defenders_in_the_box",
    "number_of_pass_rushers", "personnel_d", "type_dropback", "pass_result", "offense_play_result",
]

RECEIVER_COLUMNS = [c for c in QB_COLUMNS if c != "number_of_pass_rushers"]

#: Lake column name -> plays column.
PLAY_COLUMNS = {
    "play_description": "playDescription",
    "down": "down",
    "yds_to_go": "yardsToGo",
    "play_type": "playType",
    "offense_formation": "offenseFormation",
    "personnel_o": "personnelO",
    "defenders_in_the_box": "defendersInTheBox",
    "number_of_pass_rushers": "numberOfPassRushers",
    "personnel_d": "personnelD",
    "type_dropback": "typeDropback",
    "pass_result": "passResult",
    "offense_play_result": "offensePlayResult",
}


def _play_details(plays: DataFrame, wanted: list[str], condition=None) -> DataFrame:
    p = distinct_plays(plays)
    if condition is not None:
        p = p.where(condition)
    cols = [F.col("gameId").alias("game_id"), F.col("playId").alias("play_id")]
    cols += [F.col(PLAY_COLUMNS[c]).alias(c) for c in wanted if c in PLAY_COLUMNS]
    return p.select(*cols)


def _with_plays(pp: DataFrame, plays: DataFrame, columns: list[str], condition=None, positions=None) -> DataFrame:
    if positions is not None:
        pp = pp.where(F.col("position").isin(positions))
    details = _play_details(plays, columns, condition)
    return pp.join(details, ["game_id", "play_id"], "inner").select(*columns)


def defense_plays(pp: DataFrame, plays: DataFrame, positions: list[str] | None = None) -> DataFrame:
    """Player-plays on passes that ended incomplete, in a sack or in an interception.

    Without ``positions`` every player-play is kept (offense and the ball too).
    """
    return _with_plays(pp, plays, DEFENSE_COLUMNS, F.col("passResult").isin(C.FAILED_PASS_RESULTS), positions)


def lb_stats(pp: DataFrame, plays: DataFrame) -> DataFrame:
    """Linebackers on the field for incomplete, sacked or intercepted passes."""
    return defense_plays(pp, plays, C.LINEBACKERS)


def safeties_stats(pp: DataFrame, plays: DataFrame) -> DataFrame:
    """Safeties on the field for incomplete, sacked or intercepted passes."""
    return defense_plays(pp, plays, C.SAFETIES)


def cb_stats(pp: DataFrame, plays: DataFrame) -> DataFrame:
    """Cornerbacks on the field for incomplete, sacked or intercepted passes."""
    return defense_plays(pp, plays, C.CORNERBACKS)


def defense_union(pp: DataFrame, plays: DataFrame) -> DataFrame:
    """The three defensive tables stacked; they are disjoint by position."""
    return union_tables([lb_stats(pp, plays), safeties_stats(pp, plays), cb_stats(pp, plays)])


def qb_stats(pp: DataFrame, plays: DataFrame) -> DataFrame:
    """Quarterbacks on every play, with down, distance, play type and outcome."""
    return _with_plays(pp, plays, QB_COLUMNS, None, ["QB"])


def receiver_plays(pp: DataFrame, plays: DataFrame, positions: list[str] | None = None) -> DataFrame:
    """Player-plays on completed passes whose play type is a pass."""
    condition = (F.col("playType") == "play_type_pass") & (F.col("passResult") == "C")
    return _with_plays(pp, plays, RECEIVER_COLUMNS, condition, positions)


def te_stats(pp: DataFrame, plays: DataFrame) -> DataFrame:
    """Tight ends on the field for completed passes; a null route means he stayed in to block."""
    return receiver_plays(pp, plays, ["TE"])


def wr_stats(pp: DataFrame, plays: DataFrame) -> DataFrame:
    """Wide receivers on the field for completed passes."""
    return receiver_plays(pp, plays, ["WR"])


def position_tables(pp: DataFrame, plays: DataFrame) -> dict[str, DataFrame]:
    """The six per-position tables, keyed by their lake names."""
    return {
        "lb_stats": lb_stats(pp, plays),
        "safeties_stats": safeties_stats(pp, plays),
        "cb_stats": cb_stats(pp, plays),
        "qb_stats": qb_stats(pp, plays),
        "te_stats": te_stats(pp, plays),
        "wr_stats": wr_stats(pp, plays),
    }


TABLE_POSITIONS = {
    "lb_stats": C.LINEBACKERS,
    "safeties_stats": C.SAFETIES,
    "cb_stats": C.CORNERBACKS,
    "qb_stats": ["QB"],
    "te_stats": ["TE"],
    "wr_stats": ["WR"],
}


def position_base(pp: DataFrame, plays: DataFrame) -> DataFrame:
    """Player-plays of every position any table keeps, joined once to their play's details.

    All six tables are filters and projections of this one join, so a job that builds
    them all (the lake build) joins player-plays to plays once instead of six times.
    """
    wanted = sorted({p for ps in TABLE_POSITIONS.values() for p in ps})
    details = _play_details(plays, list(PLAY_COLUMNS))
    return pp.where(F.col("position").isin(wanted)).join(details, ["game_id", "play_id"], "inner")


def position_tables_from_base(base: DataFrame) -> dict[str, DataFrame]:
    """The six per-position tables as filters of ``position_base``."""
    failed = F.col("pass_result").isin(C.FAILED_PASS_RESULTS)
    completed_pass = (F.col("play_type") == "play_type_pass") & (F.col("pass_result") == "C")
    conditions = {"lb_stats": failed, "safeties_stats": failed, "cb_stats": failed,
                  "qb_stats": F.lit(True), "te_stats": completed_pass, "wr_stats": completed_pass}
    columns = {"lb_stats": DEFENSE_COLUMNS, "safeties_stats": DEFENSE_COLUMNS, "cb_stats": DEFENSE_COLUMNS,
               "qb_stats": QB_COLUMNS, "te_stats": RECEIVER_COLUMNS, "wr_stats": RECEIVER_COLUMNS}
    return {
        name: base.where(F.col("position").isin(TABLE_POSITIONS[name]) & conditions[name]).select(*columns[name])
        for name in TABLE_POSITIONS
    }


# Reference SQL of the position tables, built on the player_plays CTE.

_DEF_SELECT = """SELECT pp.nfl_id, pp.team, pp.position, pp.play_id, pp.game_id,
       p.playDescription AS play_description, p.offenseFormation AS offense_formation,
       p.personnelO AS personnel_o, p.defendersInTheBox AS defenders_in_the_box,
       p.numberOfPassRushers AS number_of_pass_rushers, p.personnelD AS personnel_d,
       p.passResult AS pass_result
FROM player_plays pp JOIN (SELECT DISTINCT * FROM plays) p ON pp.game_id = p.gameId AND pp.play_id = p.playId
WHERE p.passResult IN ('I', 'S', 'IN')"""

_QB_SELECT_COLS = """pp.nfl_id, pp.team, pp.position, pp.route, pp.play_id, pp.game_id,
       p.playDescription AS play_description, p.down, p.yardsToGo AS yds_to_go, p.playType AS play_type,
       p.offenseFormation AS offense_formation, p.personnelO AS personnel_o,
       p.defendersInTheBox AS defenders_in_the_box, {rushers}p.personnelD AS personnel_d,
       p.typeDropback AS type_dropback, p.passResult AS pass_result, p.offensePlayResult AS offense_play_result"""

_QB_SELECT = ("SELECT " + _QB_SELECT_COLS.format(rushers="p.numberOfPassRushers AS number_of_pass_rushers, ")
              + "\nFROM player_plays pp JOIN (SELECT DISTINCT * FROM plays) p"
                " ON pp.game_id = p.gameId AND pp.play_id = p.playId\nWHERE pp.position = 'QB'")

_RECEIVER_SELECT = ("SELECT " + _QB_SELECT_COLS.format(rushers="")
                    + "\nFROM player_plays pp JOIN (SELECT DISTINCT * FROM plays) p"
                      " ON pp.game_id = p.gameId AND pp.play_id = p.playId"
                      "\nWHERE p.playType = 'play_type_pass' AND p.passResult = 'C'")

POSITION_CTE = PLAYER_PLAYS_CTE + f""",
defense_plays AS ({_DEF_SELECT}),
lb_stats AS (SELECT * FROM defense_plays WHERE position IN ('OLB', 'ILB', 'MLB', 'LB')),
safeties_stats AS (SELECT * FROM defense_plays WHERE position IN ('SS', 'FS')),
cb_stats AS (SELECT * FROM defense_plays WHERE position IN ('CB')),
defense_union AS (SELECT * FROM lb_stats UNION ALL SELECT * FROM safeties_stats UNION ALL SELECT * FROM cb_stats),
qb_stats AS ({_QB_SELECT}),
receiver_plays AS ({_RECEIVER_SELECT}),
te_stats AS (SELECT * FROM receiver_plays WHERE position = 'TE'),
wr_stats AS (SELECT * FROM receiver_plays WHERE position = 'WR')"""


def _position_sql(name: str) -> str:
    return f"WITH {POSITION_CTE} SELECT * FROM {name}"


DEFENSE_PLAYS_SQL = _position_sql("defense_plays")
LB_STATS_SQL = _position_sql("lb_stats")
SAFETIES_STATS_SQL = _position_sql("safeties_stats")
CB_STATS_SQL = _position_sql("cb_stats")
DEFENSE_UNION_SQL = _position_sql("defense_union")
QB_STATS_SQL = _position_sql("qb_stats")
RECEIVER_PLAYS_SQL = _position_sql("receiver_plays")
TE_STATS_SQL = _position_sql("te_stats")
WR_STATS_SQL = _position_sql("wr_stats")
