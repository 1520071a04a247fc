"""Who was near whom: quarterbacks under pressure and receivers in coverage, frame by frame.

Tracking is partitioned once by play. Each frame's players, at most those on the field, are
gathered in an array there, and the opponents of the followed players are searched in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.relational import spread
from huddle.plans.tables import distinct_plays
from huddle.plans.tracking_stats import frame_samples

PLAY = ["gameId", "playId"]

#: Two yards, with positions given to the hundredth.
PRESSURE_YARDS = 2.005


def _players_on_plays(tracking: DataFrame, condition) -> DataFrame:
    """Each play's players for whom the condition holds in any row."""
    return tracking.where(condition & F.col("nflId").isNotNull()).select(*PLAY, "nflId").distinct()


def _event_frames(tracking: DataFrame, later: str) -> DataFrame:
    """Each play's first snap frame, and the first frame after it with the event ``later``."""
    events = tracking.where(F.col("event").isin("ball_snap", later)).groupBy(*PLAY).agg(
        F.min(F.when(F.col("event") == "ball_snap", F.col("frameId"))).alias("snap_frame"),
        F.collect_set(F.when(F.col("event") == later, F.col("frameId"))).alias("frames"),
    )
    after = F.array_min(F.filter("frames", lambda f: f > F.col("snap_frame")))
    return events.where(F.col("snap_frame").isNotNull()).select(*PLAY, "snap_frame", after.alias("later_frame"))


def nearest_opponents(tracking: DataFrame, followed: DataFrame) -> DataFrame:
    """The nearest opponent of each followed player in each frame.

    ``followed`` has ``gameId, playId, nflId, from_frame, to_frame``; a null ``to_frame`` means to
    the end of the play. Distances are rounded to six decimals, and the smaller id wins a tie.
    """
    no_end = F.lit(2**31 - 1)
    spans = followed.groupBy(*PLAY).agg(F.min("from_frame").alias("first"), F.max(F.coalesce("to_frame", no_end)).alias("last"))
    by_play = spread(tracking.select(*PLAY, "nflId", "frameId", "time", "x", "y", "team"), PLAY, tracking)
    samples = frame_samples(by_play.join(spans, PLAY).where(F.col("frameId").between(F.col("first"), F.col("last"))), ["x", "y", "team"])
    placed = samples.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("team").isin("home", "away"))
    fields = placed.groupBy(*PLAY, "frameId").agg(F.collect_list(F.struct("nflId", "team", "x", "y")).alias("field"))
    wanted = followed.withColumnRenamed("nflId", "followed")
    frames = fields.join(wanted, PLAY).where(
        (F.col("frameId") >= F.col("from_frame")) & (F.col("to_frame").isNull() | (F.col("frameId") <= F.col("to_frame")))
    )
    frames = frames.withColumn("me", F.get(F.filter("field", lambda p: p.nflId == F.col("followed")), F.lit(0)))
    opponents = F.filter("field", lambda p: p.team != F.col("me.team"))
    distances = F.transform(
        opponents,
        lambda p: F.struct(
            F.round(F.sqrt((p.x - F.col("me.x")) ** 2 + (p.y - F.col("me.y")) ** 2), 6).alias("distance"), p.nflId.alias("nflId")
        ),
    )
    found = frames.where(F.col("me").isNotNull()).select(*PLAY, "frameId", F.col("followed").alias("nflId"), F.array_min(distances).alias("nearest"))
    return found.where(F.col("nearest").isNotNull()).select(*PLAY, "frameId", "nflId", "nearest.distance", F.col("nearest.nflId").alias("opponent"))


def qb_pressure_time(tracking: DataFrame) -> DataFrame:
    """Seconds from the snap until a defender is within two yards of the quarterback.

    One row per play with a snap and quarterback. ``before_throw`` tells whether the pressure came
    no later than the first throw. All three are null if no defender gets that near.
    """
    starts = _players_on_plays(tracking, F.col("position") == "QB").join(_event_frames(tracking, "pass_forward"), PLAY)
    near = nearest_opponents(tracking, starts.select(*PLAY, "nflId", F.col("snap_frame").alias("from_frame"), F.lit(None).cast("int").alias("to_frame")))
    pressure = near.where(F.col("distance") < PRESSURE_YARDS).groupBy(*PLAY, "nflId").agg(F.min("frameId").alias("pressure_frame"))
    thrown_first = F.coalesce(F.col("later_frame") < F.col("pressure_frame"), F.lit(False))
    return starts.join(pressure, [*PLAY, "nflId"], "left").select(
        F.col("gameId").alias("game_id"), F.col("playId").alias("play_id"), F.col("nflId").alias("nfl_id"), "snap_frame", "pressure_frame",
        ((F.col("pressure_frame") - F.col("snap_frame")) / 10.0).alias("seconds"),
        F.when(F.col("pressure_frame").isNotNull(), ~thrown_first).alias("before_throw"),
    )


def coverage_assignments(tracking: DataFrame, plays: DataFrame) -> DataFrame:
    """For each route run, the defender who was nearest in most frames from the snap until the pass arrived.

    Plays without a snap and a later arrival are absent; ``pass_result`` is null for a play that
    ``plays`` lacks.
    """
    frames = _event_frames(tracking, "pass_arrived").where(F.col("later_frame").isNotNull())
    runners = _players_on_plays(tracking, F.col("route").isNotNull()).join(frames, PLAY)
    near = nearest_opponents(tracking, runners.select(*PLAY, "nflId", F.col("snap_frame").alias("from_frame"), F.col("later_frame").alias("to_frame")))
    millionths = F.round(F.col("distance") * 1e6).cast("bigint")  # whole numbers add up alike in any order
    by_defender = near.groupBy(*PLAY, "nflId", "opponent").agg(F.count(F.lit(1)).alias("n"), F.sum(millionths).alias("total"))
    covered = by_defender.groupBy(*PLAY, "nflId").agg(
        F.sum("n").alias("frames"), F.sum("total").alias("total"), F.max(F.struct("n", (-F.col("opponent")).alias("minus_id"))).alias("most")
    )
    results = distinct_plays(plays).select(*PLAY, "passResult")
    return covered.join(results, PLAY, "left").select(
        F.col("gameId").alias("game_id"), F.col("playId").alias("play_id"), F.col("nflId").alias("receiver_id"),
        (-F.col("most.minus_id")).alias("defender_id"), "frames", F.col("most.n").alias("nearest_frames"),
        (F.col("total") / 1e6 / F.col("frames")).alias("mean_separation"), F.col("passResult").alias("pass_result"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw feeds)
# ---------------------------------------------------------------------------

_SAMPLES = """t AS (SELECT * FROM tracking UNION ALL SELECT * FROM postseason_tracking),
s AS (SELECT gameId, playId, nflId, frameId, x, y, team FROM t WHERE nflId IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY gameId, playId, nflId, frameId ORDER BY time) = 1),
snap AS (SELECT gameId, playId, min(frameId) AS snap_frame FROM t WHERE event = 'ball_snap' GROUP BY ALL),
near AS (SELECT a.gameId, a.playId, a.frameId, a.nflId, b.nflId AS opponent,
                round(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)), 6) AS distance
         FROM s a JOIN s b USING (gameId, playId, frameId)
         WHERE (a.team = 'home' AND b.team = 'away' OR a.team = 'away' AND b.team = 'home')
           AND a.x IS NOT NULL AND a.y IS NOT NULL AND b.x IS NOT NULL AND b.y IS NOT NULL)"""

QB_PRESSURE_TIME_SQL = f"""WITH {_SAMPLES},
qb AS (SELECT DISTINCT gameId, playId, nflId, snap_frame FROM t JOIN snap USING (gameId, playId)
       WHERE position = 'QB' AND nflId IS NOT NULL),
p AS (SELECT gameId, playId, qb.nflId, snap_frame, min(frameId) AS pressure_frame
      FROM qb LEFT JOIN near USING (gameId, playId, nflId)
      WHERE frameId >= snap_frame AND distance < 2.005 GROUP BY ALL)
SELECT qb.gameId AS game_id, qb.playId AS play_id, qb.nflId AS nfl_id, qb.snap_frame, pressure_frame,
       (pressure_frame - qb.snap_frame) / 10.0 AS seconds,
       CASE WHEN pressure_frame IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM t WHERE t.gameId = qb.gameId AND t.playId = qb.playId AND event = 'pass_forward'
           AND t.frameId > qb.snap_frame AND t.frameId < pressure_frame) END AS before_throw
FROM qb LEFT JOIN p USING (gameId, playId, nflId)"""

COVERAGE_ASSIGNMENTS_SQL = f"""WITH {_SAMPLES},
w AS (SELECT gameId, playId, snap_frame, min(frameId) AS arrival FROM t JOIN snap USING (gameId, playId)
      WHERE event = 'pass_arrived' AND frameId > snap_frame GROUP BY ALL),
r AS (SELECT DISTINCT gameId, playId, nflId, snap_frame, arrival FROM t JOIN w USING (gameId, playId)
      WHERE route IS NOT NULL AND nflId IS NOT NULL),
n AS (SELECT near.* FROM near JOIN r USING (gameId, playId, nflId) WHERE frameId BETWEEN snap_frame AND arrival
      QUALIFY row_number() OVER (PARTITION BY gameId, playId, nflId, frameId ORDER BY distance, opponent) = 1),
d AS (SELECT * FROM (SELECT gameId, playId, nflId, opponent, count(*) AS k FROM n GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY gameId, playId, nflId ORDER BY k DESC, opponent) = 1),
p AS (SELECT DISTINCT gameId, playId, passResult FROM (SELECT * FROM plays UNION ALL SELECT * FROM postseason_plays))
SELECT gameId AS game_id, playId AS play_id, nflId AS receiver_id, d.opponent AS defender_id, count(*) AS frames,
       k AS nearest_frames, sum(round(distance * 1000000)::BIGINT)::DOUBLE / 1000000 / count(*) AS mean_separation, passResult AS pass_result
FROM n JOIN d USING (gameId, playId, nflId) LEFT JOIN p USING (gameId, playId) GROUP BY gameId, playId, nflId, d.opponent, k, passResult"""
