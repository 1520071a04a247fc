"""Learned models on the lake's inputs, trained and applied with Spark ML.

- ``completion_model``: probability that a pass attempt is completed, from pre-snap
  play features (down, distance, field position, score, box count, rushers, formation,
  personnel, dropback) and tracking (time to throw, route runners, separation when the
  pass arrives). Logistic regression learnt from attempts; every play is scored.
- ``route_classifier``: names a receiver's route from his whole tracked path after the snap
  (downfield and lateral offsets at shares of its length, duration, distance, speed), trained on labelled
  routes with a random forest, and labels the receivers whose route is missing.

Features are built with DataFrame aggregates on Spark; training and scoring are Spark ML
stages, distributed over the partitions. A stable hash of the play decides which plays
are held out for evaluation, so the split does not change between runs; held-out plays
are scored like all others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions import columns as C
from huddle.plans.tables import distinct_plays
from huddle.plans.tracking_stats import frame_samples, receiver_separation, time_to_throw

FIELD_WIDTH = 160 / 3  # yards between the sidelines


def holdout_flag(*cols, share_pct: int = 20):
    """True for about ``share_pct`` percent of keys, chosen by a stable hash."""
    return F.pmod(F.xxhash64(*cols), F.lit(100)) < share_pct


# ---------------------------------------------------------------------------
# Completion probability
# ---------------------------------------------------------------------------

PLAY_NUMERIC = [
    "down", "yardsToGo", "quarter", "absoluteYardlineNumber", "defendersInTheBox",
    "numberOfPassRushers", "score_margin",
]
PLAY_CATEGORICAL = ["offenseFormation", "personnelO", "personnelD", "typeDropback"]
TRACKING_NUMERIC = ["seconds_to_throw", "route_runners", "best_separation"]
#: The model's weights are held near zero as firmly as so many attempts would hold them.
PRIOR_ATTEMPTS = 100


def completion_features(plays: DataFrame, tracking: DataFrame, games: DataFrame, split: int = 0) -> DataFrame:
    """One row per play with its features; ``label`` is null unless it was a pass attempt (complete, incomplete, intercepted)."""
    home = games.select("gameId", "homeTeamAbbr").dropDuplicates(["gameId"])
    lead = F.col("preSnapHomeScore") - F.col("preSnapVisitorScore")
    # The lead of the team that has the ball.
    margin = F.when(F.col("possessionTeam") == F.col("homeTeamAbbr"), lead).when(F.col("homeTeamAbbr").isNotNull(), -lead)
    every = distinct_plays(plays).join(home, "gameId", "left").withColumn("score_margin", margin)
    throw = time_to_throw(tracking).select(
        F.col("game_id").alias("gameId"), F.col("play_id").alias("playId"), F.col("seconds").alias("seconds_to_throw")
    )
    runners = (
        tracking.where(F.col("route").isNotNull() & F.col("nflId").isNotNull())
        .groupBy("gameId", "playId")
        .agg(F.count_distinct("nflId").alias("route_runners"))
    )
    separation = (
        receiver_separation(tracking)
        .groupBy(F.col("game_id").alias("gameId"), F.col("play_id").alias("playId"))
        .agg(F.max("separation").alias("best_separation"))
    )
    feats = every.join(throw, ["gameId", "playId"], "left").join(runners, ["gameId", "playId"], "left")
    feats = feats.join(separation, ["gameId", "playId"], "left")
    return feats.select(
        "gameId", "playId", "passResult",
        *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in PLAY_NUMERIC + TRACKING_NUMERIC],
        *[(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).cast("double").alias(f"{c}_missing") for c in PLAY_NUMERIC + TRACKING_NUMERIC],
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in PLAY_CATEGORICAL],
        F.when(F.col("passResult").isin(C.ATTEMPT_RESULTS), (F.col("passResult") == "C").cast("double")).alias("label"),
        holdout_flag("gameId", F.col("playId") + split).alias("holdout"),
    )


def completion_model(plays: DataFrame, tracking: DataFrame, games: DataFrame, split: int = 0) -> DataFrame:
    """Train on the non-held-out attempts and score every play.

    Returns ``game_id, play_id, pass_result, completed, completion_probability, holdout``;
    ``completed`` is null for plays without an attempt. Missing numbers count as the mean of
    the training attempts, and a column of their own marks them. Another ``split`` holds out
    other plays.
    """
    feats = completion_features(plays, tracking, games, split).cache()
    numeric = PLAY_NUMERIC + TRACKING_NUMERIC
    training = F.col("label").isNotNull() & ~F.col("holdout")
    means = feats.where(training).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in numeric]).first()
    feats = feats.fillna({c: means[c] or 0.0 for c in numeric})
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in PLAY_CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in PLAY_CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in PLAY_CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}_missing" for c in numeric] + [f"{c}_oh" for c in PLAY_CATEGORICAL], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=PRIOR_ATTEMPTS / max(means["n"], 1), standardization=True)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(feats.where(training))
    scored = model.transform(feats)
    result = scored.select(
        F.col("gameId").alias("game_id"),
        F.col("playId").alias("play_id"),
        F.col("passResult").alias("pass_result"),
        (F.col("label") == 1.0).alias("completed"),
        vector_to_array("probability")[1].alias("completion_probability"),
        "holdout",
    )
    return result


# ---------------------------------------------------------------------------
# Route classifier
# ---------------------------------------------------------------------------

#: Shares of a path's length at which it is sampled; the last is its end.
PATH_SHARES = [0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 1.0]


def route_features(tracking: DataFrame) -> DataFrame:
    """One row per receiver-play (WR, TE, RB) with his whole path after the snap, relative to where it begins.

    Downfield is along the offense's direction of play; lateral is positive toward the
    sideline nearer to where he lined up, so mirror-image routes look alike.
    """
    snap = (
        tracking.where(F.col("event") == "ball_snap")
        .groupBy("gameId", "playId")
        .agg(F.min("frameId").alias("snap_frame"))
    )
    receivers = tracking.where(F.col("position").isin("WR", "TE", "RB"))
    samples = frame_samples(receivers, ["x", "y", "s", "dis", "route", "playDirection"], ["gameId", "playId", "nflId"])
    rel = samples.join(snap, ["gameId", "playId"], "inner").withColumn("t", F.col("frameId") - F.col("snap_frame"))
    point = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.struct("t", "x", "y"))
    grouped = rel.where(F.col("t") >= 0).groupBy("gameId", "playId", "nflId").agg(
        F.array_sort(F.collect_list(point)).alias("path"),
        F.max("s").alias("max_speed"),
        F.sum("dis").alias("distance"),
        F.max("route").alias("route"),
        F.max("playDirection").alias("direction"),
    )
    grouped = grouped.where(F.size("path") > 0).withColumn("start", F.col("path")[0]).withColumn("end", F.element_at("path", -1))
    for i, share in enumerate(PATH_SHARES):
        grouped = grouped.withColumn(f"p{i}", F.col("path")[F.round((F.size("path") - 1) * share).cast("int")])
    forward = F.when(F.col("direction") == "left", -1.0).otherwise(1.0)
    outward = F.when(F.col("start.y") > FIELD_WIDTH / 2, 1.0).otherwise(-1.0)
    cols = []
    for i in range(len(PATH_SHARES)):
        cols.append(((F.col(f"p{i}.x") - F.col("start.x")) * forward).alias(f"down_{i}"))
        cols.append(((F.col(f"p{i}.y") - F.col("start.y")) * outward).alias(f"lat_{i}"))
    feats = grouped.select(
        "gameId", "playId", "nflId", "route", *cols,
        F.coalesce("max_speed", F.lit(0.0)).alias("max_speed"),
        F.coalesce("distance", F.lit(0.0)).alias("distance"),
        (F.col("end.t") - F.col("start.t")).cast("double").alias("duration"),
        holdout_flag("gameId", "playId", "nflId").alias("holdout"),
    )
    return feats.fillna(0.0)


def route_classifier(tracking: DataFrame, num_trees: int = 40, max_depth: int = 8) -> DataFrame:
    """Train on labelled routes (non-held-out), then label every receiver-play.

    Returns ``game_id, play_id, nfl_id, route, predicted_route, labelled, holdout``.
    """
    feats = route_features(tracking).cache()
    feature_cols = [c for c in feats.columns if c.startswith(("down_", "lat_"))] + ["max_speed", "distance", "duration"]
    labelled = feats.where(F.col("route").isNotNull())
    indexer = StringIndexer(inputCol="route", outputCol="label").fit(labelled)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                    maxDepth=max_depth, seed=7)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_route", labels=indexer.labels)
    model = Pipeline(stages=[assembler, forest]).fit(indexer.transform(labelled.where(~F.col("holdout"))))
    scored = to_name.transform(model.transform(feats))
    return scored.select(
        F.col("gameId").alias("game_id"),
        F.col("playId").alias("play_id"),
        F.col("nflId").alias("nfl_id"),
        "route",
        "predicted_route",
        F.col("route").isNotNull().alias("labelled"),
        "holdout",
    )
