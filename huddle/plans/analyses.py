"""Questions answered on the lake tables: rankings and per-group summaries.

Rows of the position tables mean "was on the field": every defender on the field
shares a sack, every receiver shares the play's yards. Metric names say so; none of
them claims individual credit.

Rankings use ``top_k``: a per-partition top-k, then a merge of ``k`` rows per partition.
Ties are always broken down to a total order, so results are stable across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions import columns as C
from huddle.operators.relational import top_k, union_tables
from huddle.plans.tables import POSITION_CTE, ROSTER_CTE, distinct_games, distinct_plays

# ---------------------------------------------------------------------------
# Quarterbacks
# ---------------------------------------------------------------------------


def qb_first_down_yards(qb: DataFrame, k: int = 10) -> DataFrame:
    """Quarterbacks by yards from completed passes on first down; also the longest completion."""
    grouped = (
        qb.where((F.col("down") == 1) & (F.col("pass_result") == "C"))
        .groupBy("nfl_id")
        .agg(
            F.count(F.lit(1)).alias("completions"),
            F.sum("offense_play_result").cast("bigint").alias("yards"),
            F.max("offense_play_result").cast("int").alias("longest"),
        )
    )
    return top_k(grouped, [F.col("yards").desc_nulls_last(), F.col("nfl_id").asc()], k)


def qb_first_down_accuracy(qb: DataFrame, k: int = 10, min_attempts: int = 1) -> DataFrame:
    """Completions per attempt on first down; attempts are complete, incomplete and intercepted."""
    grouped = (
        qb.where(F.col("down") == 1)
        .groupBy("nfl_id")
        .agg(
            F.count_if(F.col("pass_result").isin(C.ATTEMPT_RESULTS)).alias("attempts"),
            F.count_if(F.col("pass_result") == "C").alias("completions"),
        )
        .where(F.col("attempts") >= min_attempts)
        .withColumn("accuracy", F.col("completions") / F.col("attempts"))
    )
    return top_k(grouped, [F.col("accuracy").desc(), F.col("attempts").desc(), F.col("nfl_id").asc()], k)


def qb_epa_leaders(qb: DataFrame, plays: DataFrame, k: int = 10, min_plays: int = 20) -> DataFrame:
    """Quarterbacks by mean expected points added over their plays with a known EPA."""
    epa = distinct_plays(plays).where(F.col("epa").isNotNull()).select(
        F.col("gameId").alias("game_id"), F.col("playId").alias("play_id"), "epa"
    )
    grouped = (
        qb.select("nfl_id", "game_id", "play_id")
        .join(epa, ["game_id", "play_id"], "inner")
        .groupBy("nfl_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.avg("epa").alias("mean_epa"))
        .where(F.col("plays") >= min_plays)
    )
    return top_k(grouped, [F.col("mean_epa").desc(), F.col("plays").desc(), F.col("nfl_id").asc()], k)


# ---------------------------------------------------------------------------
# Receivers and tight ends
# ---------------------------------------------------------------------------


def te_blocking_plays(te: DataFrame, k: int = 10) -> DataFrame:
    """Tight ends by completed-pass plays on which they ran no route (stayed in to block)."""
    grouped = te.groupBy("nfl_id").agg(
        F.count_if(F.col("route").isNull()).alias("blocking_plays"),
        F.count(F.lit(1)).alias("plays"),
    )
    return top_k(grouped, [F.col("blocking_plays").desc(), F.col("nfl_id").asc()], k)


def te_route_plays(te: DataFrame, k: int = 10) -> DataFrame:
    """Tight ends by completed-pass plays on which they ran a route."""
    grouped = te.groupBy("nfl_id").agg(
        F.count("route").alias("route_plays"),
        F.count(F.lit(1)).alias("plays"),
    )
    return top_k(grouped, [F.col("route_plays").desc(), F.col("nfl_id").asc()], k)


def receiver_yards_on_field(wr: DataFrame, te: DataFrame, k: int = 10) -> DataFrame:
    """Receivers and tight ends by completed-pass yards gained while they were on the field."""
    grouped = (
        union_tables([wr, te])
        .groupBy("nfl_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("offense_play_result").cast("bigint").alias("yards"))
    )
    return top_k(grouped, [F.col("yards").desc_nulls_last(), F.col("nfl_id").asc()], k)


def college_receivers(wr: DataFrame, te: DataFrame, roster: DataFrame, k: int = 10) -> DataFrame:
    """Colleges by the mean yards per completed play of their receivers and tight ends."""
    colleges = roster.where(F.col("college_name").isNotNull()).select("nfl_id", "college_name")
    grouped = (
        union_tables([wr.select("nfl_id", "offense_play_result"), te.select("nfl_id", "offense_play_result")])
        .join(colleges, "nfl_id", "inner")
        .groupBy("college_name")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum("offense_play_result").cast("bigint").alias("yards"),
            F.count_distinct("nfl_id").alias("receivers"),
        )
        .withColumn("yards_per_play", F.col("yards") / F.col("plays"))
    )
    return top_k(
        grouped,
        [F.col("yards_per_play").desc_nulls_last(), F.col("plays").desc(), F.col("college_name").asc()],
        k,
    )


def route_usage_by_receiver(pp: DataFrame) -> DataFrame:
    """How often each receiver, tight end and running back runs each route (null: stayed in)."""
    return (
        pp.where(F.col("position").isin("WR", "TE", "RB"))
        .groupBy("nfl_id", "route")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


# ---------------------------------------------------------------------------
# Defense
# ---------------------------------------------------------------------------


def sack_leaders(defense: DataFrame, k: int = 10) -> DataFrame:
    """Defenders by sacks while on the field (every defender on the field shares each sack)."""
    grouped = (
        defense.where(F.col("pass_result") == "S")
        .groupBy("nfl_id")
        .agg(F.count(F.lit(1)).alias("sack_plays_on_field"))
    )
    return top_k(grouped, [F.col("sack_plays_on_field").desc(), F.col("nfl_id").asc()], k)


def interception_plays_on_field(defense: DataFrame, k: int = 10) -> DataFrame:
    """Defenders by interceptions while on the field."""
    grouped = (
        defense.where(F.col("pass_result") == "IN")
        .groupBy("nfl_id")
        .agg(F.count(F.lit(1)).alias("interception_plays"))
    )
    return top_k(grouped, [F.col("interception_plays").desc(), F.col("nfl_id").asc()], k)


def team_pass_defense(defense: DataFrame) -> DataFrame:
    """Per defending team, its failed-pass plays split into incompletions, sacks and interceptions."""
    per_play = defense.select("team", "game_id", "play_id", "pass_result").distinct()
    return per_play.groupBy("team").agg(
        F.count_distinct("game_id", "play_id").alias("plays"),
        F.count_if(F.col("pass_result") == "I").alias("incompletions"),
        F.count_if(F.col("pass_result") == "S").alias("sacks"),
        F.count_if(F.col("pass_result") == "IN").alias("interceptions"),
    )


def team_pass_rush(pp: DataFrame, plays: DataFrame, k: int = 10) -> DataFrame:
    """Teams by the share of the pass plays they defended that ended in a sack.

    A team defended a play when one of its linebackers, safeties or cornerbacks was on
    the field. All results count as defended plays, completions included.
    """
    defended = pp.where(F.col("position").isin(C.DEFENDERS)).select("team", "game_id", "play_id").distinct()
    results = distinct_plays(plays).select(
        F.col("gameId").alias("game_id"), F.col("playId").alias("play_id"), "passResult"
    )
    grouped = (
        defended.join(results, ["game_id", "play_id"], "inner")
        .groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(F.col("passResult") == "S").alias("sacks"),
        )
        .withColumn("sack_rate", F.col("sacks") / F.col("plays"))
    )
    return top_k(grouped, [F.col("sack_rate").desc(), F.col("plays").desc(), F.col("team").asc()], k)


# ---------------------------------------------------------------------------
# Roster summaries
# ---------------------------------------------------------------------------


def season_start(games: DataFrame):
    """The earliest game date, as a scalar subquery evaluated inside the same plan."""
    return distinct_games(games).select(F.min(C.parse_game_date("gameDate"))).scalar()


def age_by_position(roster: DataFrame, games: DataFrame) -> DataFrame:
    """Roster size and mean age (full years on the season's first game day) by position."""
    day = season_start(games)
    return (
        roster.where(F.col("birth_date").isNotNull())
        .withColumn("age", C.age_on(F.col("birth_date"), day))
        .groupBy("position")
        .agg(F.count(F.lit(1)).alias("players"), F.avg("age").alias("mean_age"))
    )


def size_by_position(roster: DataFrame) -> DataFrame:
    """Mean height in inches and mean weight of roster players by position."""
    return roster.groupBy("position").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("height_inches").alias("mean_height_inches"),
        F.avg("weight").alias("mean_weight"),
    )


def college_roster_counts(roster: DataFrame) -> DataFrame:
    """Roster players per college and position."""
    return (
        roster.where(F.col("college_name").isNotNull())
        .groupBy("college_name", "position")
        .agg(F.count(F.lit(1)).alias("players"))
    )


# ---------------------------------------------------------------------------
# Player-play summaries
# ---------------------------------------------------------------------------


def player_snap_counts(pp: DataFrame) -> DataFrame:
    """Tracked plays per player per game, with the player's (smallest) team code that game."""
    return (
        pp.where(F.col("nfl_id").isNotNull())
        .groupBy("nfl_id", "game_id")
        .agg(F.min("team").alias("team"), F.count_distinct("play_id").alias("plays"))
        .select("nfl_id", "game_id", "team", "plays")
    )


def traded_players(pp: DataFrame) -> DataFrame:
    """Players seen for more than one team, with their team codes in ascending order."""
    return (
        pp.where(F.col("nfl_id").isNotNull())
        .groupBy("nfl_id")
        .agg(F.array_sort(F.collect_set("team")).alias("teams"))
        .withColumn("team_count", F.size("teams").cast("bigint"))
        .where(F.col("team_count") > 1)
        .select("nfl_id", "team_count", "teams")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw feeds)
# ---------------------------------------------------------------------------


def _ranked(body: str, order: str, k: int, cols: str) -> str:
    return (
        f"WITH {POSITION_CTE}, grouped AS ({body})\n"
        f"SELECT (row_number() OVER (ORDER BY {order}))::INTEGER AS rank, {cols}\n"
        f"FROM grouped ORDER BY {order} LIMIT {k}"
    )


QB_FIRST_DOWN_YARDS_SQL = _ranked(
    """SELECT nfl_id, count(*) AS completions, sum(offense_play_result)::BIGINT AS yards,
              max(offense_play_result)::INTEGER AS longest
       FROM qb_stats WHERE down = 1 AND pass_result = 'C' GROUP BY nfl_id""",
    "yards DESC NULLS LAST, nfl_id", 10, "nfl_id, completions, yards, longest",
)

QB_FIRST_DOWN_ACCURACY_SQL = _ranked(
    """SELECT nfl_id, count(*) FILTER (WHERE pass_result IN ('C', 'I', 'IN')) AS attempts,
              count(*) FILTER (WHERE pass_result = 'C') AS completions,
              (count(*) FILTER (WHERE pass_result = 'C'))::DOUBLE
                / (count(*) FILTER (WHERE pass_result IN ('C', 'I', 'IN'))) AS accuracy
       FROM qb_stats WHERE down = 1 GROUP BY nfl_id
       HAVING count(*) FILTER (WHERE pass_result IN ('C', 'I', 'IN')) >= 1""",
    "accuracy DESC, attempts DESC, nfl_id", 10, "nfl_id, attempts, completions, accuracy",
)

QB_EPA_LEADERS_SQL = _ranked(
    """SELECT q.nfl_id, count(*) AS plays, avg(p.epa) AS mean_epa
       FROM qb_stats q JOIN (SELECT DISTINCT * FROM plays) p ON q.game_id = p.gameId AND q.play_id = p.playId
       WHERE p.epa IS NOT NULL GROUP BY q.nfl_id HAVING count(*) >= 20""",
    "mean_epa DESC, plays DESC, nfl_id", 10, "nfl_id, plays, mean_epa",
)

TE_BLOCKING_PLAYS_SQL = _ranked(
    """SELECT nfl_id, count(*) FILTER (WHERE route IS NULL) AS blocking_plays, count(*) AS plays
       FROM te_stats GROUP BY nfl_id""",
    "blocking_plays DESC, nfl_id", 10, "nfl_id, blocking_plays, plays",
)

TE_ROUTE_PLAYS_SQL = _ranked(
    "SELECT nfl_id, count(route) AS route_plays, count(*) AS plays FROM te_stats GROUP BY nfl_id",
    "route_plays DESC, nfl_id", 10, "nfl_id, route_plays, plays",
)

RECEIVER_YARDS_ON_FIELD_SQL = _ranked(
    """SELECT nfl_id, count(*) AS plays, sum(offense_play_result)::BIGINT AS yards
       FROM (SELECT * FROM wr_stats UNION ALL SELECT * FROM te_stats) GROUP BY nfl_id""",
    "yards DESC NULLS LAST, nfl_id", 10, "nfl_id, plays, yards",
)

SACK_LEADERS_SQL = _ranked(
    "SELECT nfl_id, count(*) AS sack_plays_on_field FROM defense_union WHERE pass_result = 'S' GROUP BY nfl_id",
    "sack_plays_on_field DESC, nfl_id", 10, "nfl_id, sack_plays_on_field",
)

INTERCEPTION_PLAYS_ON_FIELD_SQL = _ranked(
    "SELECT nfl_id, count(*) AS interception_plays FROM defense_union WHERE pass_result = 'IN' GROUP BY nfl_id",
    "interception_plays DESC, nfl_id", 10, "nfl_id, interception_plays",
)

TEAM_PASS_RUSH_SQL = _ranked(
    """SELECT d.team, count(*) AS plays, count(*) FILTER (WHERE p.passResult = 'S') AS sacks,
              (count(*) FILTER (WHERE p.passResult = 'S'))::DOUBLE / count(*) AS sack_rate
       FROM (SELECT DISTINCT team, game_id, play_id FROM player_plays
             WHERE position IN ('OLB', 'ILB', 'MLB', 'LB', 'SS', 'FS', 'CB')) d
       JOIN (SELECT DISTINCT * FROM plays) p ON d.game_id = p.gameId AND d.play_id = p.playId
       GROUP BY d.team""",
    "sack_rate DESC, plays DESC, team", 10, "team, plays, sacks, sack_rate",
)

TEAM_PASS_DEFENSE_SQL = f"""WITH {POSITION_CTE}
SELECT team, count(*) AS plays,
       count(*) FILTER (WHERE pass_result = 'I') AS incompletions,
       count(*) FILTER (WHERE pass_result = 'S') AS sacks,
       count(*) FILTER (WHERE pass_result = 'IN') AS interceptions
FROM (SELECT DISTINCT team, game_id, play_id, pass_result FROM defense_union) GROUP BY team"""

ROUTE_USAGE_BY_RECEIVER_SQL = f"""WITH {POSITION_CTE}
SELECT nfl_id, route, count(*) AS plays FROM player_plays WHERE position IN ('WR', 'TE', 'RB')
GROUP BY nfl_id, route"""

PLAYER_SNAP_COUNTS_SQL = f"""WITH {POSITION_CTE}
SELECT nfl_id, game_id, min(team) AS team, count(DISTINCT play_id) AS plays
FROM player_plays WHERE nfl_id IS NOT NULL GROUP BY nfl_id, game_id"""

TRADED_PLAYERS_SQL = f"""WITH {POSITION_CTE}
SELECT nfl_id, count(DISTINCT team) AS team_count, list_sort(list(DISTINCT team)) AS teams
FROM player_plays WHERE nfl_id IS NOT NULL AND team IS NOT NULL GROUP BY nfl_id HAVING count(DISTINCT team) > 1"""

COLLEGE_RECEIVERS_SQL = (
    f"WITH {POSITION_CTE}, {ROSTER_CTE}, grouped AS (\n"
    """SELECT r.college_name, count(*) AS plays, sum(x.offense_play_result)::BIGINT AS yards,
          count(DISTINCT x.nfl_id) AS receivers, sum(x.offense_play_result)::DOUBLE / count(*) AS yards_per_play
   FROM (SELECT nfl_id, offense_play_result FROM wr_stats UNION ALL SELECT nfl_id, offense_play_result FROM te_stats) x
   JOIN roster r ON x.nfl_id = r.nfl_id WHERE r.college_name IS NOT NULL GROUP BY r.college_name)
SELECT (row_number() OVER (ORDER BY yards_per_play DESC NULLS LAST, plays DESC, college_name))::INTEGER AS rank,
       college_name, plays, yards, receivers, yards_per_play
FROM grouped ORDER BY yards_per_play DESC NULLS LAST, plays DESC, college_name LIMIT 10"""
)

AGE_BY_POSITION_SQL = f"""WITH {ROSTER_CTE},
d AS (SELECT min(try_strptime(gameDate, '%m/%d/%Y')::DATE) AS d FROM games)
SELECT position, count(*) AS players,
       avg(year(d.d) - year(birth_date)
           - CASE WHEN month(d.d) < month(birth_date)
                    OR (month(d.d) = month(birth_date) AND day(d.d) < day(birth_date)) THEN 1 ELSE 0 END) AS mean_age
FROM roster, d WHERE birth_date IS NOT NULL GROUP BY position"""

SIZE_BY_POSITION_SQL = f"""WITH {ROSTER_CTE}
SELECT position, count(*) AS players, avg(height_inches) AS mean_height_inches, avg(weight) AS mean_weight
FROM roster GROUP BY position"""

COLLEGE_ROSTER_COUNTS_SQL = f"""WITH {ROSTER_CTE}
SELECT college_name, position, count(*) AS players FROM roster WHERE college_name IS NOT NULL
GROUP BY college_name, position"""
