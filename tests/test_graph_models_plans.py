"""Components against a brute-force union-find, models on held-out plays, and plan shapes."""

from __future__ import annotations

import contextlib
import io
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from huddle import jobs
from huddle.operators.graph import connected_components
from huddle.plans import analyses as A
from huddle.plans import models as M
from huddle.plans import tables as T
from huddle.plans import tracking_stats as K
from huddle.sources.readers import read_sources


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for x in list(parent):
        comps[find(x)].append(x)
    return {x: (min(m), len(m)) for m in comps.values() for x in m}


def test_components_on_a_hand_built_graph(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (5, "c"), (6, "e"), (None, "a"),
            (9, "f"), (8, "f"), (7, "g"), (8, "g")]
    df = spark.createDataFrame(rows, "n long, g string")
    got = {r.n: (r.component, r.size) for r in connected_components(df, "n", ["g"]).collect()}
    by_group = defaultdict(list)
    for n, g in rows:
        if n is not None:
            by_group[g].append(n)
    pairs = [(m[0], x) for m in by_group.values() for x in m]
    assert got == _union_find(pairs)


def test_player_team_components_match_union_find(spark, odd_dir):
    s = read_sources(spark, odd_dir)
    pp = T.player_plays(s.tracking, s.games)
    got = {r.nfl_id: (r.component, r.size) for r in connected_components(pp, "nfl_id", ["game_id", "play_id", "team"]).collect()}
    groups = defaultdict(list)
    for r in pp.where(F.col("nfl_id").isNotNull()).select("nfl_id", "game_id", "play_id", "team").collect():
        groups[(r.game_id, r.play_id, r.team)].append(r.nfl_id)
    pairs = [(m[0], x) for m in groups.values() for x in m]
    assert got == _union_find(pairs)


def _held_out_losses(scored):
    """Log loss of the model and of the base rate over the held-out attempts."""
    held = scored.where(F.col("completed").isNotNull() & F.col("holdout")).select("completed", "completion_probability").collect()
    assert len(held) > 20
    base = sum(r.completed for r in held) / len(held)

    def loss(p):
        return -sum(_log(p(r)) if r.completed else _log(1 - p(r)) for r in held) / len(held)

    return loss(lambda r: r.completion_probability), loss(lambda r: base)


def test_completion_model_scores_every_play(spark, data_root):
    s = read_sources(spark, f"{data_root}/sf0.1")
    scored = M.completion_model(s.plays, s.tracking, s.games).cache()
    assert scored.where("completion_probability BETWEEN 0 AND 1").count() == s.plays.dropDuplicates(["gameId", "playId"]).count()
    attempts = F.col("pass_result").isin("C", "I", "IN")
    assert scored.where(attempts).count() < scored.count() and scored.where(~attempts & F.col("completed").isNotNull()).count() == 0
    # Here passes don't depend on the tracks, so there is little to learn.
    model, base = _held_out_losses(scored)
    assert model < base + 0.05


def test_completion_model_beats_the_base_rate_where_open_receivers_catch_more(spark, data_root):
    plays, tracking, games = (spark.read.parquet(f"{data_root}/sf0.1/postseason_{t}.parquet") for t in ("plays", "tracking", "games"))
    losses = [_held_out_losses(M.completion_model(plays, tracking, games, split)) for split in range(4)]
    assert sum(model for model, _ in losses) < sum(base for _, base in losses)


def _log(p):
    import math

    return math.log(min(max(p, 1e-9), 1 - 1e-9))


def _made_up_routes(spark, plays=900, length=40, stem=10.0):
    """Made-up tracking whose paths define the route: GO runs straight downfield, OUT breaks
    toward the near sideline after a stem, IN breaks toward the middle; with noise."""
    frames = spark.range(plays * length).select(
        (F.col("id") / length).cast("long").alias("k"), (F.col("id") % length + 1).cast("int").alias("frameId"))
    route_ix = F.pmod(F.col("k"), F.lit(3))
    route = F.when(route_ix == 0, "GO").when(route_ix == 1, "OUT").otherwise("IN")
    t = (F.col("frameId") - 1).cast("double")
    noise = (F.rand(11) - 0.5) * 0.6
    y0 = F.when(F.pmod(F.col("k"), F.lit(2)) == 0, 10.0).otherwise(43.0)
    outward = F.when(y0 > 26.0, 1.0).otherwise(-1.0)
    brk = F.greatest(t - stem, F.lit(0.0)) * 0.5
    lateral = F.when(route_ix == 1, brk).when(route_ix == 2, -brk).otherwise(F.lit(0.0)) * outward
    downfield = F.when(route_ix == 0, t * 0.8).otherwise(F.least(t, F.lit(stem)) * 0.8 + brk * 0.2)
    return frames.select(
        (F.lit(1_600_000_000_000_000).cast("long") + F.col("k") * 10_000_000 + F.col("frameId") * 100_000)
        .cast("timestamp").alias("time"),
        (F.lit(20.0) + downfield + noise).alias("x"),
        (y0 + lateral + noise).alias("y"),
        F.lit(5.0).alias("s"), F.lit(1.0).alias("a"), F.lit(0.5).alias("dis"), F.lit(None).cast("double").alias("o"),
        F.lit(None).cast("double").alias("dir"),
        F.when(F.col("frameId") == 1, "ball_snap").otherwise("None").alias("event"),
        F.col("k").alias("nflId"), F.lit("Made Up").alias("displayName"), F.lit(80).alias("jerseyNumber"),
        F.lit("WR").alias("position"), F.col("frameId"), F.lit("home").alias("team"), F.lit(1).cast("long").alias("gameId"),
        F.col("k").alias("playId"), F.lit("right").alias("playDirection"), route.alias("route"),
    )


@pytest.mark.parametrize(("length", "stem"), [(40, 10.0), (70, 40.0)], ids=["early break", "late break"])
def test_route_classifier_learns_routes_from_paths(spark, length, stem):
    scored = M.route_classifier(_made_up_routes(spark, length=length, stem=stem), num_trees=20, max_depth=5)
    rows = scored.where("holdout").select("route", "predicted_route").collect()
    assert len(rows) > 100
    accuracy = sum(r.route == r.predicted_route for r in rows) / len(rows)
    assert accuracy > 0.9


def test_route_classifier_scores_every_receiver_play(spark, data_root):
    s = read_sources(spark, f"{data_root}/sf0.01")
    scored = M.route_classifier(s.tracking, num_trees=10, max_depth=5)
    labels = {r.route for r in s.tracking.where(F.col("route").isNotNull()).select("route").distinct().collect()}
    assert scored.count() == scored.select("game_id", "play_id", "nfl_id").distinct().count() > 0
    assert {r.predicted_route for r in scored.select("predicted_route").distinct().collect()} <= labels
    assert scored.where("NOT labelled").count() > 0


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "build",
    [
        lambda s: T.player_plays(s.tracking, s.games),
        lambda s: T.roster(s.tracking, s.games, s.player_bio, s.players),
        lambda s: A.team_pass_rush(T.player_plays(s.tracking, s.games), s.plays),
        lambda s: K.receiver_separation(s.tracking),
        lambda s: K.play_distance_run(s.tracking),
    ],
)
def test_plans_have_no_python_udfs_or_cartesian_products(spark, small_dir, build):
    plan = _plan(build(read_sources(spark, small_dir)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_tracking_scan_reads_only_needed_columns(spark, small_dir):
    s = read_sources(spark, small_dir)
    plan = _plan(K.player_max_speed(s.tracking))
    assert "ReadSchema: struct<s:double,nflId:bigint>" in plan
    assert "PushedFilters: [IsNotNull(nflId)]" in plan


def test_play_distance_shuffles_tracking_once(spark, small_dir):
    s = read_sources(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(K.play_distance_run(s.tracking))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1


def test_player_plays_reduces_raw_tracking_by_hash(spark, small_dir):
    s = read_sources(spark, small_dir)
    plan = _plan(T.player_play_picks(s.tracking))
    # Printed from the result down to the scan: the step nearest the scan must not sort.
    nearest = [line for line in plan.splitlines() if "Aggregate(" in line or "Sort [" in line][-1]
    assert "HashAggregate(" in nearest and "Sort" not in nearest


def test_play_distance_needs_no_sort(spark, small_dir):
    assert "Sort" not in _plan(K.play_distance_run(read_sources(spark, small_dir).tracking))


def test_event_filters_reach_the_scan(spark, small_dir):
    plan = _plan(K.time_to_throw(read_sources(spark, small_dir).tracking))
    assert "In(event, [ball_snap,pass_forward])" in plan


@pytest.mark.parametrize("query", ["tracking_duplicate_samples", "qb_pressure_time", "coverage_assignments"])
def test_tasks_hold_no_more_samples_when_tracking_grows(spark, small_dir, monkeypatch, query):
    rows = read_sources(spark, small_dir).tracking.count()
    monkeypatch.setattr("huddle.operators.relational.ROWS_PER_TASK", rows // 30)
    plan = getattr(jobs, query)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    parts = [int(n) for n in re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan)]
    assert parts and min(parts) >= 30


def test_duplicate_samples_read_keys_and_time_only(spark, small_dir):
    plan = _plan(K.tracking_duplicate_samples(read_sources(spark, small_dir).tracking))
    assert "ReadSchema: struct<time:timestamp,nflId:bigint,frameId:int,gameId:bigint,playId:bigint>" in plan


def test_position_tables_are_disjoint_and_unique_on_grain(spark, odd_dir):
    s = read_sources(spark, odd_dir)
    pp = T.player_plays(s.tracking, s.games)
    union = T.defense_union(pp, s.plays)
    assert union.count() == union.select("game_id", "play_id", "nfl_id").distinct().count()
    for df in T.position_tables(pp, s.plays).values():
        assert df.count() == df.select("game_id", "play_id", "nfl_id").distinct().count()


def test_dedup_is_idempotent_and_ignores_partitioning(spark, odd_dir):
    s = read_sources(spark, odd_dir)
    once = T.player_plays(s.tracking, s.games)
    shuffled = T.player_plays(s.tracking.repartition(7, "x"), s.games)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)
