"""Questions answered directly on tracking samples.

Tracking is the largest feed by far, so every query here starts with column pruning
and a grouped aggregate keyed on play and player, which Spark combines within each task
before the shuffle. Where two aggregates share a key prefix, the data is hash
partitioned once on the prefix and both aggregates run without a second shuffle.
Per-play arrays (the players of one frame, the throw frames of one play) are bounded by
what fits on a field, never by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.relational import distinct_count_with_null, spread
from huddle.plans.tables import distinct_games

# ---------------------------------------------------------------------------
# Profiles of the raw feed
# ---------------------------------------------------------------------------


def tracking_without_ball(tracking: DataFrame) -> DataFrame:
    """Player samples only: the ball's rows (null player id) removed."""
    return tracking.where(F.col("nflId").isNotNull())


def player_play_lookup(tracking: DataFrame, game_id, play_id, nfl_id) -> DataFrame:
    """All samples of one player on one play. Ids compare as integers; text ids are read as numbers."""

    def as_id(v):
        return F.lit(None if v is None else str(v)).try_cast("bigint")

    return tracking.where(
        (F.col("gameId") == as_id(game_id)) & (F.col("playId") == as_id(play_id)) & (F.col("nflId") == as_id(nfl_id))
    )


def distinct_positions(tracking: DataFrame) -> DataFrame:
    """The distinct position codes (null, as on the ball, is one value)."""
    return tracking.select("position").distinct()


def distinct_nfl_ids(tracking: DataFrame) -> DataFrame:
    """Row count and distinct player ids, the ball's null id counting as one value."""
    per_id = tracking.groupBy("nflId").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
    )


def dedup_profile(tracking: DataFrame) -> DataFrame:
    """What deduplication on (game, player) does: rows, ids, pairs, pairs without the ball."""
    pairs = tracking.groupBy("gameId", "nflId").agg(F.count(F.lit(1)).alias("n"))
    return pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        distinct_count_with_null("nflId").alias("distinct_ids"),
        F.count(F.lit(1)).alias("after_dedup"),
        F.count("nflId").alias("after_drop_ball"),
    )


def tracking_duplicate_samples(tracking: DataFrame) -> DataFrame:
    """Keys (game, play, player, frame) with more than one sample, and how many differ.

    Rows of a player that are equal in time are copies, so the key and the time are all that is
    read. They are partitioned once on the key; both counts then run inside those partitions.
    """
    key = ["gameId", "playId", "nflId", "frameId"]
    by_key = spread(tracking.select(*key, "time"), key, tracking)
    distinct_rows = by_key.groupBy(*key, "time").agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy(*key)
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select(
            F.col("gameId").alias("game_id"),
            F.col("playId").alias("play_id"),
            F.col("nflId").alias("nfl_id"),
            F.col("frameId").alias("frame_id"),
            "rows",
            "distinct_rows",
        )
    )


def game_side_teams(tracking: DataFrame, games: DataFrame) -> DataFrame:
    """Each tracking side label of a game resolved to its team code."""
    sides = tracking.select("gameId", "team").distinct()
    g = distinct_games(games).select("gameId", "homeTeamAbbr", "visitorTeamAbbr")
    return sides.join(g, "gameId", "inner").select(
        F.col("gameId").alias("game_id"),
        F.col("team").alias("side"),
        F.when(F.col("team") == "home", F.col("homeTeamAbbr")).otherwise(F.col("visitorTeamAbbr")).alias("team_code"),
    )


# ---------------------------------------------------------------------------
# Who played where
# ---------------------------------------------------------------------------


def _player_game_sides(tracking: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct (player, game, side) of player rows, with the game's week and home team."""
    sides = tracking.where(F.col("nflId").isNotNull()).select("nflId", "gameId", "team").distinct()
    g = distinct_games(games).select("gameId", "week", "homeTeamAbbr")
    return sides.join(g, "gameId", "inner")


def home_away_same_week(tracking: DataFrame, games: DataFrame) -> DataFrame:
    """Players seen on both the home and the away side within one week."""
    return (
        _player_game_sides(tracking, games)
        .groupBy(F.col("nflId").alias("nfl_id"), "week")
        .agg(
            F.count_distinct(F.when(F.col("team") == "home", F.col("gameId"))).alias("home_games"),
            F.count_distinct(F.when(F.col("team") == "away", F.col("gameId"))).alias("away_games"),
        )
        .where((F.col("home_games") > 0) & (F.col("away_games") > 0))
    )


def home_in_both_weeks(tracking: DataFrame, games: DataFrame, week_1: int, week_2: int) -> DataFrame:
    """Players at home in both weeks, one row per combination of their home teams in each."""
    home = (
        _player_game_sides(tracking, games)
        .where(F.col("team") == "home")
        .select(F.col("nflId").alias("nfl_id"), "week", F.col("homeTeamAbbr").alias("home_team"))
        .distinct()
    )
    first = home.where(F.col("week") == week_1).select("nfl_id", F.col("home_team").alias("team_w1"))
    second = home.where(F.col("week") == week_2).select("nfl_id", F.col("home_team").alias("team_w2"))
    return first.join(second, "nfl_id", "inner").select("nfl_id", "team_w1", "team_w2")


# ---------------------------------------------------------------------------
# Movement
# ---------------------------------------------------------------------------


def player_max_speed(tracking: DataFrame) -> DataFrame:
    """Top speed of each player over all his samples."""
    return (
        tracking.where(F.col("nflId").isNotNull())
        .groupBy(F.col("nflId").alias("nfl_id"))
        .agg(F.count(F.lit(1)).alias("samples"), F.max("s").alias("max_speed"))
    )


def frame_samples(tracking: DataFrame, value_cols: list[str], partition_keys: list[str] | None = None) -> DataFrame:
    """One sample per (game, play, player, frame): the earliest in time.

    Repeated rows are identical, so the earliest is well defined. When
    ``partition_keys`` is given, tracking is first hash partitioned on it so that later
    aggregates on that prefix need no further shuffle.
    """
    df = tracking.where(F.col("nflId").isNotNull())
    if partition_keys:
        df = df.repartition(*partition_keys)
    earliest = F.min(F.struct("time", *value_cols)).alias("sample")
    return df.groupBy("gameId", "playId", "nflId", "frameId").agg(earliest).select(
        "gameId", "playId", "nflId", "frameId", *[F.col(f"sample.{c}").alias(c) for c in ["time", *value_cols]]
    )


def play_distance_run(tracking: DataFrame) -> DataFrame:
    """Frames and yards covered by each player on each play, one sample per frame."""
    players = tracking.where(F.col("nflId").isNotNull()).select("gameId", "playId", "nflId", "frameId", "time", "dis")
    samples = spread(players, ["gameId", "playId", "nflId"], tracking).groupBy("gameId", "playId", "nflId", "frameId").agg(
        F.min_by("dis", "time").alias("dis")
    )
    return samples.groupBy(
        F.col("gameId").alias("game_id"), F.col("playId").alias("play_id"), F.col("nflId").alias("nfl_id")
    ).agg(
        F.count(F.lit(1)).alias("frames"),
        F.coalesce(F.sum("dis"), F.lit(0.0)).alias("distance"),
    )


def time_to_throw(tracking: DataFrame) -> DataFrame:
    """Seconds from the snap to the first forward pass after it (frames are 0.1 s apart)."""
    per_play = tracking.where(F.col("event").isin("ball_snap", "pass_forward")).groupBy("gameId", "playId").agg(
        F.min(F.when(F.col("event") == "ball_snap", F.col("frameId"))).alias("snap_frame"),
        F.collect_set(F.when(F.col("event") == "pass_forward", F.col("frameId"))).alias("throws"),
    )
    throw = F.array_min(F.filter("throws", lambda f: f > F.col("snap_frame")))
    return (
        per_play.where(F.col("snap_frame").isNotNull())
        .select(
            F.col("gameId").alias("game_id"),
            F.col("playId").alias("play_id"),
            "snap_frame",
            throw.alias("throw_frame"),
        )
        .where(F.col("throw_frame").isNotNull())
        .withColumn("seconds", (F.col("throw_frame") - F.col("snap_frame")) / 10.0)
    )


def receiver_separation(tracking: DataFrame) -> DataFrame:
    """Distance from each route runner to the nearest opponent when the pass arrives.

    The arrival frame of each play is found first; only that frame's samples are then
    gathered per play (at most the players on the field), and each receiver's nearest
    opponent is computed with array functions inside the JVM.
    """
    arrival = (
        tracking.where(F.col("event") == "pass_arrived")
        .groupBy("gameId", "playId")
        .agg(F.min("frameId").alias("frameId"))
    )
    at_arrival = tracking.join(arrival, ["gameId", "playId", "frameId"], "left_semi")
    samples = frame_samples(at_arrival, ["x", "y", "team", "route"], ["gameId", "playId"])
    players = samples.where(F.col("team").isin("home", "away"))
    on_field = players.groupBy("gameId", "playId", "frameId").agg(
        F.collect_list(F.struct("nflId", "team", "x", "y", "route")).alias("field")
    )
    receivers = on_field.select(
        "gameId", "playId", "frameId", "field", F.explode(F.filter("field", lambda p: p.route.isNotNull())).alias("r")
    )

    def distance_to(o):
        return F.sqrt((o.x - F.col("r.x")) ** 2 + (o.y - F.col("r.y")) ** 2)

    opponents = F.filter(
        "field", lambda o: (o.team != F.col("r.team")) & o.x.isNotNull() & o.y.isNotNull()
    )
    nearest = F.array_min(F.transform(opponents, distance_to))
    return (
        receivers.where(F.col("r.x").isNotNull() & F.col("r.y").isNotNull())
        .select(
            F.col("gameId").alias("game_id"),
            F.col("playId").alias("play_id"),
            F.col("r.nflId").alias("nfl_id"),
            F.col("frameId").alias("frame_id"),
            nearest.alias("separation"),
        )
        .where(F.col("separation").isNotNull())
    )


# ---------------------------------------------------------------------------
# Approximate summaries (sketches merge across tasks, so no group is gathered whole)
# ---------------------------------------------------------------------------


def approx_players_by_week(tracking: DataFrame, games: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct players per week from HyperLogLog sketches.

    One sketch per game is built from tracking (combined inside each task), the small
    per-game sketch table is joined to games, and sketches are unioned per week.
    """
    per_game = (
        tracking.where(F.col("nflId").isNotNull())
        .groupBy("gameId")
        .agg(F.hll_sketch_agg("nflId", lg_k).alias("sketch"))
    )
    weeks = distinct_games(games).select("gameId", "week")
    return (
        per_game.join(weeks, "gameId", "inner")
        .groupBy("week")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("week", F.hll_sketch_estimate("sketch").cast("bigint").alias("players"))
    )


def approx_speed_percentiles(tracking: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed by position (rank error 1/accuracy)."""
    q = F.percentile_approx("s", [0.5, 0.9, 0.99], accuracy)
    return (
        tracking.where(F.col("position").isNotNull() & F.col("s").isNotNull())
        .groupBy("position")
        .agg(q.alias("q"))
        .select("position", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw feeds)
# ---------------------------------------------------------------------------

TRACKING_COLUMNS = ("time, x, y, s, a, dis, o, dir, event, nflId, displayName, jerseyNumber, position, "
                    "frameId, team, gameId, playId, playDirection, route")

TRACKING_WITHOUT_BALL_SQL = f"SELECT {TRACKING_COLUMNS} FROM tracking WHERE nflId IS NOT NULL"

DISTINCT_POSITIONS_SQL = "SELECT DISTINCT position FROM tracking"

DISTINCT_NFL_IDS_SQL = """SELECT count(*) AS rows,
       (count(DISTINCT nflId) + max(CASE WHEN nflId IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_ids
FROM tracking"""

DEDUP_PROFILE_SQL = """SELECT (SELECT count(*) FROM tracking) AS rows,
       (SELECT count(DISTINCT nflId) + max(CASE WHEN nflId IS NULL THEN 1 ELSE 0 END) FROM tracking)::BIGINT AS distinct_ids,
       (SELECT count(*) FROM (SELECT DISTINCT gameId, nflId FROM tracking)) AS after_dedup,
       (SELECT count(*) FROM (SELECT DISTINCT gameId, nflId FROM tracking WHERE nflId IS NOT NULL)) AS after_drop_ball"""

TRACKING_DUPLICATE_SAMPLES_SQL = """SELECT gameId AS game_id, playId AS play_id, nflId AS nfl_id, frameId AS frame_id,
       sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM tracking GROUP BY ALL)
GROUP BY gameId, playId, nflId, frameId HAVING sum(n) > 1"""

GAME_SIDE_TEAMS_SQL = """SELECT t.gameId AS game_id, t.team AS side,
       CASE WHEN t.team = 'home' THEN g.homeTeamAbbr ELSE g.visitorTeamAbbr END AS team_code
FROM (SELECT DISTINCT gameId, team FROM tracking) t JOIN (SELECT DISTINCT * FROM games) g ON t.gameId = g.gameId"""

HOME_AWAY_SAME_WEEK_SQL = """SELECT t.nflId AS nfl_id, g.week,
       count(DISTINCT t.gameId) FILTER (WHERE t.team = 'home') AS home_games,
       count(DISTINCT t.gameId) FILTER (WHERE t.team = 'away') AS away_games
FROM tracking t JOIN (SELECT DISTINCT * FROM games) g ON t.gameId = g.gameId
WHERE t.nflId IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT t.gameId) FILTER (WHERE t.team = 'home') > 0
   AND count(DISTINCT t.gameId) FILTER (WHERE t.team = 'away') > 0"""


def home_in_both_weeks_sql(week_1: int, week_2: int) -> str:
    """Reference SQL of ``home_in_both_weeks`` for two given weeks."""
    return f"""WITH h AS (SELECT DISTINCT t.nflId AS nfl_id, g.week, g.homeTeamAbbr AS team
  FROM tracking t JOIN (SELECT DISTINCT * FROM games) g ON t.gameId = g.gameId
  WHERE t.team = 'home' AND t.nflId IS NOT NULL)
SELECT a.nfl_id, a.team AS team_w1, b.team AS team_w2
FROM h a JOIN h b ON a.nfl_id = b.nfl_id WHERE a.week = {int(week_1)} AND b.week = {int(week_2)}"""


PLAYER_MAX_SPEED_SQL = """SELECT nflId AS nfl_id, count(*) AS samples, max(s) AS max_speed
FROM tracking WHERE nflId IS NOT NULL GROUP BY 1"""

_FRAME_SAMPLES = """(SELECT gameId, playId, nflId, frameId, arg_min_null({cols}, time) AS v
   FROM tracking WHERE nflId IS NOT NULL GROUP BY gameId, playId, nflId, frameId)"""

PLAY_DISTANCE_RUN_SQL = f"""SELECT gameId AS game_id, playId AS play_id, nflId AS nfl_id, count(*) AS frames,
       COALESCE(sum(v), 0.0) AS distance
FROM {_FRAME_SAMPLES.format(cols='dis')} GROUP BY 1, 2, 3"""

TIME_TO_THROW_SQL = """WITH s AS (SELECT gameId, playId, min(frameId) AS snap_frame FROM tracking
                 WHERE event = 'ball_snap' GROUP BY 1, 2),
t AS (SELECT s.gameId, s.playId, s.snap_frame, min(k.frameId) AS throw_frame
      FROM s JOIN tracking k ON k.gameId = s.gameId AND k.playId = s.playId
      WHERE k.event = 'pass_forward' AND k.frameId > s.snap_frame GROUP BY 1, 2, 3)
SELECT gameId AS game_id, playId AS play_id, snap_frame, throw_frame, (throw_frame - snap_frame) / 10.0 AS seconds
FROM t"""

RECEIVER_SEPARATION_SQL = """WITH a AS (SELECT gameId, playId, min(frameId) AS frameId FROM tracking
                 WHERE event = 'pass_arrived' GROUP BY 1, 2),
s AS (SELECT t.gameId, t.playId, t.nflId, t.frameId,
             arg_min(struct_pack(x := t.x, y := t.y, team := t.team, route := t.route), t.time) AS v
      FROM tracking t JOIN a ON t.gameId = a.gameId AND t.playId = a.playId AND t.frameId = a.frameId
      WHERE t.nflId IS NOT NULL GROUP BY 1, 2, 3, 4),
p AS (SELECT gameId, playId, nflId, frameId, v.x AS x, v.y AS y, v.team AS team, v.route AS route FROM s
      WHERE v.team IN ('home', 'away'))
SELECT r.gameId AS game_id, r.playId AS play_id, r.nflId AS nfl_id, r.frameId AS frame_id,
       min(sqrt((o.x - r.x) * (o.x - r.x) + (o.y - r.y) * (o.y - r.y))) AS separation
FROM p r JOIN p o ON r.gameId = o.gameId AND r.playId = o.playId AND r.team <> o.team
WHERE r.route IS NOT NULL AND r.x IS NOT NULL AND r.y IS NOT NULL AND o.x IS NOT NULL AND o.y IS NOT NULL
GROUP BY 1, 2, 3, 4"""

HOME_IN_BOTH_WEEKS_SQL = """WITH h AS (SELECT DISTINCT t.nflId AS nfl_id, g.week, g.homeTeamAbbr AS team
  FROM tracking t JOIN (SELECT DISTINCT * FROM games) g ON t.gameId = g.gameId
  WHERE t.team = 'home' AND t.nflId IS NOT NULL)
SELECT a.nfl_id, a.team AS team_w1, b.team AS team_w2
FROM h a JOIN h b ON a.nfl_id = b.nfl_id
WHERE a.week = (SELECT min(week) FROM games) AND b.week = (SELECT max(week) FROM games)"""

PLAYER_PLAY_LOOKUP_SQL = f"""WITH k AS (SELECT gameId, playId, nflId FROM tracking WHERE nflId IS NOT NULL
                ORDER BY gameId, playId, nflId LIMIT 1)
SELECT {TRACKING_COLUMNS.replace('gameId', 't.gameId').replace('playId', 't.playId').replace('nflId', 't.nflId')}
FROM tracking t JOIN k ON t.gameId = k.gameId AND t.playId = k.playId AND t.nflId = k.nflId"""
