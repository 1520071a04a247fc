"""Lake jobs: checks gate publication, reruns are stable, incremental loads obey their laws."""

from __future__ import annotations

import glob
import os

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from huddle.plans import checks as CK
from huddle.plans import lake as LK
from huddle.plans import tables as T
from huddle.sources import schemas
from huddle.sources.readers import Sources, lake_scan, read_sources


def _lake_rows(spark, root, names):
    return {n: rows_of(lake_scan(spark, LK.table_path(root, n), schemas.LAKE_TABLES[n])) for n in names}


def test_build_lake_publishes_checked_tables(spark, mid_dir, scratch):
    s = read_sources(spark, mid_dir)
    counts = {r.table_name: r.rows for r in LK.build_lake(s, scratch).collect()}
    tables = LK.lake_tables(s, checkpoint=False)
    assert counts == {n: df.count() for n, df in tables.items()}
    assert {os.path.basename(p) for p in glob.glob(f"{scratch}/*")} == set(schemas.LAKE_TABLES)
    assert glob.glob(f"{scratch}/roster/team=*") and not glob.glob(f"{scratch}/roster/team=*/game_id=*")
    first = _lake_rows(spark, scratch, list(schemas.LAKE_TABLES))
    LK.build_lake(s, scratch)
    assert _lake_rows(spark, scratch, list(schemas.LAKE_TABLES)) == first


def test_failed_check_publishes_nothing(spark, mid_dir, scratch):
    s = read_sources(spark, mid_dir)
    # Without any 'CB' rows the cornerback table is empty, so the non-empty check must fail.
    no_cb = Sources(spark, paths=s.paths)
    no_cb.__dict__["tracking"] = s.tracking.where(F.coalesce(F.col("position"), F.lit("")) != "CB")
    with pytest.raises(CK.QualityCheckError, match="cb_stats.non_empty"):
        LK.build_lake(no_cb, scratch)
    assert not glob.glob(f"{scratch}/*")


def test_unreadable_heights_and_dates_block_the_odd_lake(spark, odd_dir, scratch):
    with pytest.raises(CK.QualityCheckError, match="roster.height_format"):
        LK.build_lake(read_sources(spark, odd_dir), scratch, allowance=0)
    assert not glob.glob(f"{scratch}/*")


def test_each_check_can_fail(spark):
    bad_roster = spark.createDataFrame([(1, None, None)], "nfl_id long, height double, birth_date date")
    assert CK.check_height_format(bad_roster).first().passed is False
    assert CK.check_birth_date_format(bad_roster).first().passed is False
    assert CK.check_height_format(bad_roster, allowance=1).first().passed is True
    empty = spark.createDataFrame([], "x int")
    row = CK.check_non_empty({"lb_stats": empty}).first()
    assert (row.observed, row.passed) == (0, False)
    with pytest.raises(CK.QualityCheckError):
        CK.enforce(CK.quality_report(bad_roster, {"lb_stats": empty}))


def _weeks(s):
    return sorted(r.week for r in T.distinct_games(s.games).select("week").distinct().collect())


def test_incremental_loads_in_any_order_equal_full_build(spark, mid_dir, scratch):
    s = read_sources(spark, mid_dir)
    weeks = _weeks(s)
    assert len(weeks) >= 2
    full = f"{scratch}/full"
    LK.build_lake(s, full)
    expected = _lake_rows(spark, full, schemas.POSITION_TABLES)
    for order in (weeks, weeks[::-1]):
        root = f"{scratch}/inc_{order[0]}"
        for week in order:
            report = LK.incremental_week_load(s, root, week)
        assert _lake_rows(spark, root, schemas.POSITION_TABLES) == expected
    again = LK.incremental_week_load(s, root, order[-1])
    assert _lake_rows(spark, root, schemas.POSITION_TABLES) == expected
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, report.collect()))


def test_reloading_a_corrected_week_equals_a_rebuild(spark, mid_dir, scratch):
    s = read_sources(spark, mid_dir)
    root, rebuilt = f"{scratch}/lake", f"{scratch}/rebuilt"
    for week in _weeks(s):
        LK.incremental_week_load(s, root, week)
    one = lake_scan(spark, f"{root}/lb_stats", schemas.LAKE_TABLES["lb_stats"]).orderBy("game_id", "team").first()
    gone = lake_scan(spark, f"{root}/lb_stats", schemas.LAKE_TABLES["lb_stats"]).where((F.col("game_id") == one["game_id"]) & (F.col("team") == one["team"]))
    players = [r["nfl_id"] for r in gone.select("nfl_id").distinct().collect()]
    # Made-up correction: that team's linebackers were never in that game.
    s.tracking = s.tracking.where(~((F.col("gameId") == one["game_id"]) & F.coalesce(F.col("nflId").isin(players), F.lit(False))))
    week = s.games.where(F.col("gameId") == one["game_id"]).first()["week"]
    LK.incremental_week_load(s, root, week)
    LK.publish({n: t for n, t in LK.lake_tables(s).items() if n != "roster"}, rebuilt)
    assert _lake_rows(spark, root, schemas.POSITION_TABLES) == _lake_rows(spark, rebuilt, schemas.POSITION_TABLES)


def test_a_week_is_loaded_without_reading_other_weeks(spark, mid_dir, scratch):
    s = read_sources(spark, mid_dir)
    first, *_, last = _weeks(s)
    LK.incremental_week_load(s, scratch, first)
    before = rows_of(LK.incremental_week_load(s, scratch, last))
    games = {r.gameId for r in s.games.where(F.col("week") == first).select("gameId").collect()}
    for path in (p for g in games for p in glob.glob(f"{scratch}/*/team=*/game_id={g}/part-*.parquet")):
        with open(path, "w") as file:
            file.write("made up for the test: not a Parquet file")
    assert rows_of(LK.incremental_week_load(s, scratch, last)) == before


def test_roster_upsert_laws(spark, mid_dir, scratch):
    s = read_sources(spark, mid_dir)
    weeks = _weeks(s)
    expected = rows_of(T.roster(s.tracking, s.games, s.player_bio, s.players))
    for order in (weeks, weeks[::-1]):
        store = f"{scratch}/store_{order[0]}"
        for week in order:
            merged = LK.roster_upsert(s, store, week)
        assert rows_of(merged) == expected
    assert rows_of(LK.roster_upsert(s, store, weeks[0])) == expected


def test_trial_run_writes_at_most_n_rows_of_each_table(spark, odd_dir, scratch):
    s = read_sources(spark, odd_dir)
    got = {r.table_name: r.rows for r in LK.trial_run_write(s, scratch, n=20).collect()}
    full = {n: df.count() for n, df in LK.lake_tables(s, checkpoint=False).items()}
    assert got == {n: min(20, c) for n, c in full.items()}
    full_rows = {n: set(rows_of(df)) for n, df in LK.lake_tables(s, checkpoint=False).items()}
    for n in schemas.LAKE_TABLES:
        written = rows_of(lake_scan(spark, LK.table_path(scratch, n), schemas.LAKE_TABLES[n]))
        assert set(written) <= full_rows[n]


def test_roster_write_counts_per_team(spark, odd_dir, scratch):
    s = read_sources(spark, odd_dir)
    roster = T.roster(s.tracking, s.games, s.player_bio, s.players)
    got = {r.team: r.rows for r in LK.roster_write(roster, f"{scratch}/roster").collect()}
    assert got == {r.team: r["count"] for r in roster.groupBy("team").count().collect()}
