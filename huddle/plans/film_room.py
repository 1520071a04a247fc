"""What the players did on each play: tracks made comparable, and credit for the result.

Both start from the earliest sample of each player in each frame. A play's samples are bounded by
the players on the field and the length of a play, so they are brought together once, by play, and
everything after that happens in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators.relational import spread
from huddle.plans.tables import distinct_plays
from huddle.sources.loaders import split_valid, tracking_rules

PLAY = ["gameId", "playId"]

#: The field in yards, end zones included.
FIELD_LENGTH, FIELD_WIDTH = 120, 53.3

#: Results that are credited, with the event at which the players are compared.
CREDITED_EVENTS = {"C": "pass_arrived", "I": "pass_arrived", "IN": "pass_arrived", "S": "qb_sack"}


def normalized_tracking(tracking: DataFrame) -> DataFrame:
    """One sample per player and frame, every play running to the right, timed from the snap.

    Missing positions and speeds between two known ones lie on the straight line between them, and
    ``filled`` marks their rows; those before the first or after the last known one stay null.
    Invalid rows are left out. Missing frames aren't added.
    """
    valid = split_valid(tracking, tracking_rules())[0]
    values = ["team", "playDirection", "x", "y", "s", "dir"]
    by_play = spread(valid.select(*PLAY, "nflId", "frameId", "time", "event", *values), PLAY, tracking)
    samples = by_play.groupBy(*PLAY, "nflId", "frameId").agg(
        F.min(F.struct("time", *values)).alias("v"),
        F.min(F.when(F.col("event") == "ball_snap", F.col("frameId"))).alias("snap"),
    )
    left = F.coalesce(F.col("v.playDirection") == "left", F.lit(False))
    turned = samples.select(
        *PLAY, "nflId", "frameId", "v.team",
        F.min("snap").over(Window.partitionBy(*PLAY)).alias("snap"),
        F.when(left, FIELD_LENGTH - F.col("v.x")).otherwise(F.col("v.x")).alias("x"),
        F.when(left, FIELD_WIDTH - F.col("v.y")).otherwise(F.col("v.y")).alias("y"),
        F.col("v.s").alias("s"),
        F.when(left, (F.col("v.dir") + 180) % 360).otherwise(F.col("v.dir")).alias("dir"),
    )
    track = Window.partitionBy(*PLAY, "nflId").rowsBetween(Window.unboundedPreceding, -1)
    gaps = ["x", "y", "s"]

    def nearest_known(c, order):
        return F.last(F.when(F.col(c).isNotNull(), F.struct("frameId", F.col(c).alias("value"))), ignorenulls=True).over(track.orderBy(order))

    known = turned.select("*", *[nearest_known(c, F.asc("frameId")).alias(f"{c}_before") for c in gaps])
    known = known.select("*", *[nearest_known(c, F.desc("frameId")).alias(f"{c}_after") for c in gaps])

    def on_the_line(c):
        before, after = F.col(f"{c}_before"), F.col(f"{c}_after")
        passed = (F.col("frameId") - before.frameId) / (after.frameId - before.frameId)
        return before.value + (after.value - before.value) * passed

    was_filled = [F.col(c).isNull() & F.col(f"{c}_before").isNotNull() & F.col(f"{c}_after").isNotNull() for c in gaps]
    return known.select(
        F.col("gameId").alias("game_id"), F.col("playId").alias("play_id"), F.col("nflId").alias("nfl_id"), F.col("frameId").alias("frame_id"),
        "team", ((F.col("frameId") - F.col("snap")) / 10.0).alias("seconds"),
        *[F.round(F.coalesce(F.col(c), on_the_line(c)), 6).alias(c) for c in gaps],
        F.round("dir", 6).alias("dir"), (was_filled[0] | was_filled[1] | was_filled[2]).alias("filled"),
    )


def play_credits(tracking: DataFrame, plays: DataFrame) -> DataFrame:
    """The quarterback, the targeted receiver and the nearest defender of each pass or sack.

    Passes are judged where the ball is when it arrives, sacks where the quarterback is when they go
    down. Runners of a route on the quarterback's side can be the receiver. Who can't be told is null.
    """
    result = distinct_plays(plays).where(F.col("passResult").isin(list(CREDITED_EVENTS))).select(
        *PLAY, F.col("passResult").alias("pass_result"), F.col("offensePlayResult").alias("yards")
    )
    sack = F.col("pass_result") == "S"
    moments = tracking.where(F.col("event").isin(sorted(set(CREDITED_EVENTS.values())))).groupBy(*PLAY).agg(
        *[F.min(F.when(F.col("event") == e, F.col("frameId"))).alias(e) for e in sorted(set(CREDITED_EVENTS.values()))]
    )
    credited = result.join(moments, PLAY).select(*PLAY, F.when(sack, F.col("qb_sack")).otherwise(F.col("pass_arrived")).alias("frameId"))

    # What is true of a player in any row of the play. Only flags are kept, so rows combine by hash before the shuffle.
    is_home, is_qb = F.coalesce(F.col("team") == "home", F.lit(False)), F.coalesce(F.col("position") == "QB", F.lit(False))
    players = tracking.where(F.col("nflId").isNotNull()).groupBy(*PLAY, "nflId").agg(
        F.max(is_qb).alias("qb"), F.max(is_home).alias("home"), F.max(F.col("route").isNotNull()).alias("runs_route")
    )
    cast = players.groupBy(*PLAY).agg(
        F.min(F.when(F.col("qb"), F.struct("nflId", "home"))).alias("qb"), F.collect_set(F.when(F.col("runs_route"), F.col("nflId"))).alias("runners")
    )
    sample = F.min(F.struct("time", "team", "x", "y")).alias("v")
    there = tracking.join(credited, [*PLAY, "frameId"], "left_semi").groupBy(*PLAY, "nflId", "frameId").agg(sample)
    placed = there.where(F.col("v.x").isNotNull() & F.col("v.y").isNotNull())
    fields = placed.groupBy(*PLAY).agg(F.collect_list(F.struct("nflId", "v.team", "v.x", "v.y")).alias("field"))

    known = result.join(cast, PLAY, "left").join(fields, PLAY, "left")
    offense = F.when(F.col("qb.home"), "home").when(~F.col("qb.home"), "away")
    defense = F.when(F.col("qb.home"), "away").when(~F.col("qb.home"), "home")
    the_spot = F.filter("field", lambda p: F.when(sack, p.nflId == F.col("qb.nflId")).otherwise(p.team == "football"))
    known = known.select("*", offense.alias("offense"), defense.alias("defense"), F.get(the_spot, F.lit(0)).alias("spot"))

    def from_spot(p):
        return F.round(F.sqrt((p.x - F.col("spot.x")) ** 2 + (p.y - F.col("spot.y")) ** 2), 6)

    def nearest(condition):
        near = F.filter("field", lambda p: p.nflId.isNotNull() & condition(p))
        return F.when(F.col("spot").isNotNull(), F.array_min(F.transform(near, lambda p: F.struct(from_spot(p).alias("distance"), p.nflId.alias("nflId")))))

    receiver = nearest(lambda p: (p.team == F.col("offense")) & F.array_contains("runners", p.nflId))
    found = known.select("*", F.when(~sack, receiver).alias("receiver"), nearest(lambda p: p.team == F.col("defense")).alias("defender"))
    return found.select(
        F.col("gameId").alias("game_id"), F.col("playId").alias("play_id"), "pass_result", "yards", F.col("qb.nflId").alias("quarterback_id"),
        F.col("receiver.nflId").alias("receiver_id"), F.col("defender.nflId").alias("defender_id"), F.col("defender.distance").alias("defender_distance"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw feeds)
# ---------------------------------------------------------------------------

_GAP = """CASE WHEN {c} IS NOT NULL THEN {c} ELSE {c}0 + ({c}1 - {c}0) * (frameId - {c}f0) / ({c}f1 - {c}f0) END"""
_NEIGHBOURS = """
  last_value({c} IGNORE NULLS) OVER before AS {c}0, first_value({c} IGNORE NULLS) OVER after AS {c}1,
  last_value(CASE WHEN {c} IS NOT NULL THEN frameId END IGNORE NULLS) OVER before AS {c}f0,
  first_value(CASE WHEN {c} IS NOT NULL THEN frameId END IGNORE NULLS) OVER after AS {c}f1"""

NORMALIZED_TRACKING_SQL = f"""WITH t AS (
  SELECT * FROM (SELECT * FROM tracking UNION ALL SELECT * FROM postseason_tracking)
  WHERE gameId IS NOT NULL AND playId IS NOT NULL AND frameId IS NOT NULL AND time IS NOT NULL
    AND team IN ('home', 'away', 'football') AND ((nflId IS NULL) = (team = 'football'))),
snaps AS (SELECT gameId, playId, min(frameId) AS snap FROM t WHERE event = 'ball_snap' GROUP BY ALL),
one AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY gameId, playId, nflId, frameId ORDER BY time) = 1),
turned AS (
  SELECT gameId, playId, nflId, frameId, team, s,
         CASE WHEN playDirection = 'left' THEN 120 - x ELSE x END AS x,
         CASE WHEN playDirection = 'left' THEN 53.3::DOUBLE - y ELSE y END AS y,
         CASE WHEN playDirection = 'left' THEN (dir + 180) % 360 ELSE dir END AS dir
  FROM one),
neighbours AS (
  SELECT *, {", ".join(_NEIGHBOURS.format(c=c) for c in "xys")}
  FROM turned
  WINDOW before AS (PARTITION BY gameId, playId, nflId ORDER BY frameId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         after AS (PARTITION BY gameId, playId, nflId ORDER BY frameId ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT gameId AS game_id, playId AS play_id, nflId AS nfl_id, frameId AS frame_id, team, (frameId - snap) / 10.0::DOUBLE AS seconds,
       {", ".join(f"round({_GAP.format(c=c)}, 6) AS {c}" for c in "xys")}, round(dir, 6) AS dir,
       {" OR ".join(f"({c} IS NULL AND {c}0 IS NOT NULL AND {c}1 IS NOT NULL)" for c in "xys")} AS filled
FROM neighbours LEFT JOIN snaps USING (gameId, playId)"""

PLAY_CREDITS_SQL = """WITH t AS (SELECT * FROM tracking UNION ALL SELECT * FROM postseason_tracking),
p AS (SELECT DISTINCT gameId, playId, passResult, offensePlayResult FROM (SELECT * FROM plays UNION ALL SELECT * FROM postseason_plays)
      WHERE passResult IN ('C', 'I', 'IN', 'S')),
qb AS (SELECT gameId, playId, min(nflId) AS qb, arg_min(team, nflId) AS side FROM t WHERE position = 'QB' AND nflId IS NOT NULL GROUP BY ALL),
moment AS (SELECT gameId, playId, min(frameId) AS frameId FROM p JOIN t USING (gameId, playId)
           WHERE event = CASE WHEN passResult = 'S' THEN 'qb_sack' ELSE 'pass_arrived' END GROUP BY ALL),
there AS (SELECT t.* FROM t JOIN moment USING (gameId, playId, frameId)
          QUALIFY row_number() OVER (PARTITION BY gameId, playId, nflId ORDER BY time) = 1),
spot AS (SELECT gameId, playId, there.x, there.y FROM there JOIN p USING (gameId, playId) LEFT JOIN qb USING (gameId, playId)
         WHERE CASE WHEN passResult = 'S' THEN nflId = qb ELSE team = 'football' END),
near AS (SELECT gameId, playId, o.nflId, o.team = side AS offense, round(sqrt((o.x - spot.x) ** 2 + (o.y - spot.y) ** 2), 6) AS distance
         FROM there o JOIN spot USING (gameId, playId) JOIN qb USING (gameId, playId)
         WHERE o.nflId IS NOT NULL AND o.team IN ('home', 'away') AND o.x + o.y + spot.x + spot.y IS NOT NULL),
runners AS (SELECT DISTINCT gameId, playId, nflId FROM t WHERE route IS NOT NULL),
receiver AS (SELECT near.* FROM near JOIN runners USING (gameId, playId, nflId) WHERE offense
             QUALIFY row_number() OVER (PARTITION BY gameId, playId ORDER BY distance, nflId) = 1),
defender AS (SELECT * FROM near WHERE NOT offense QUALIFY row_number() OVER (PARTITION BY gameId, playId ORDER BY distance, nflId) = 1)
SELECT p.gameId AS game_id, p.playId AS play_id, passResult AS pass_result, offensePlayResult AS yards, qb AS quarterback_id,
       CASE WHEN passResult <> 'S' THEN receiver.nflId END AS receiver_id, defender.nflId AS defender_id, defender.distance AS defender_distance
FROM p LEFT JOIN qb USING (gameId, playId) LEFT JOIN receiver USING (gameId, playId) LEFT JOIN defender USING (gameId, playId)"""
