"""Round trips through CSV, multi-line JSON and the partitioned Parquet lake."""

from __future__ import annotations

import contextlib
import glob
import io
import json
import math
import os

import pytest
from helpers import rows_of
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from huddle.plans import lake as LK
from huddle.plans import tables as T
from huddle.sources import loaders as LD
from huddle.sources import schemas
from huddle.sources.readers import CSV_WRITE_TIMESTAMP_FORMAT, csv_glob_scan, csv_scan, lake_scan, read_feed, read_sources
from huddle.sources.writers import partition_inventory, partitioned_write, write_csv


def test_weekly_csv_files_read_as_one_table(spark, odd_dir, scratch):
    s = read_sources(spark, odd_dir)
    games = T.distinct_games(s.games).select("gameId", "week")
    weekly = s.tracking.join(games, "gameId")
    # One CSV file per week.
    for week in sorted(r["week"] for r in games.select("week").distinct().collect()):
        weekly.where(F.col("week") == week).select(*schemas.TRACKING.fieldNames()).coalesce(1).write.option(
            "header", True).option("timestampFormat", CSV_WRITE_TIMESTAMP_FORMAT).csv(f"{scratch}/week{week}")
    back = csv_glob_scan(spark, f"{scratch}/week*", schemas.TRACKING)
    expected = s.tracking.join(games.select("gameId"), "gameId", "left_semi").select(*schemas.TRACKING.fieldNames())
    assert rows_of(back) == rows_of(expected)
    # A file with its columns in another order is read by their names; one that lacks a column is refused.
    late = weekly.limit(5).select(*schemas.TRACKING.fieldNames()).cache()
    late.select(*late.columns[::-1]).coalesce(1).write.option("header", True).option("timestampFormat", CSV_WRITE_TIMESTAMP_FORMAT).csv(f"{scratch}/week99")
    assert rows_of(csv_glob_scan(spark, f"{scratch}/week*", schemas.TRACKING)) == rows_of(expected.unionAll(late))
    late.withColumnRenamed("playId", "play").write.option("header", True).csv(f"{scratch}/week100")
    with pytest.raises(ValueError, match="header .* lacks playId"):
        csv_glob_scan(spark, f"{scratch}/week*", schemas.TRACKING)


def test_text_with_line_breaks_quotes_and_accents_survives_csv(spark, scratch):
    rows = [(1, 'He said "go",\nthen left\r\n'), (2, "Zoë – naïve, 日本"), (3, None), (4, ' "" \n\n,'), (2**60, "plain")]
    df = spark.createDataFrame(rows, "id long, note string")
    write_csv(df, f"{scratch}/one")
    write_csv(df.where("id > 4").select("note", "id"), f"{scratch}/two")
    for schema in (df.schema, None):
        back = csv_scan(spark, f"{scratch}/*", schema)
        assert rows_of(back) == rows_of(df.unionAll(df.where("id > 4")).select(*[F.col(f.name).cast(f.dataType) for f in back.schema]))


def test_csv_files_by_week_are_compressed_and_one_a_week(spark, scratch):
    df = spark.range(20_000).select("id", F.lit("in the pocket").alias("note"), (F.col("id") % 3).cast("int").alias("week"))
    write_csv(df, scratch, ["week"])
    files = glob.glob(f"{scratch}/week=*/part-*")
    assert sorted(os.path.dirname(f)[-1] for f in files) == ["0", "1", "2"]
    assert sum(map(os.path.getsize, files)) < 20_000 * len("in the pocket") / 2
    assert rows_of(csv_scan(spark, f"{scratch}/week=*", StructType.fromDDL("id long, note string"))) == rows_of(df.drop("week"))


def test_play_descriptions_with_commas_and_quotes_survive_csv(spark, odd_dir, scratch):
    plays = read_sources(spark, odd_dir).plays
    plays.write.option("header", True).option("quote", '"').option("escape", '"').csv(f"{scratch}/plays")
    back = read_feed(spark, f"{scratch}/plays", "plays", "csv")
    assert rows_of(back) == rows_of(plays)
    valid, bad = LD.load_plays(spark, f"{scratch}/plays", "csv")
    assert valid.count() == LD.validate_plays(plays)[0].count()


def test_multiline_json_biographies(spark, odd_dir, scratch):
    bio = read_sources(spark, odd_dir).player_bio
    records = [r.asDict() for r in bio.collect()]
    os.makedirs(f"{scratch}/bio")
    with open(f"{scratch}/bio/Basic_Stats.json", "w") as fh:
        json.dump(records, fh, indent=2)
    valid, bad = LD.load_player_bio(spark, f"{scratch}/bio/Basic_Stats.json", "json")
    expected, expected_bad = LD.validate_player_bio(bio)
    assert rows_of(valid) == rows_of(expected)
    assert bad.count() == expected_bad.count() > 0


def test_partitioned_layout_overwrite_and_stale_partitions(spark, odd_dir, scratch):
    s = read_sources(spark, odd_dir)
    lb = T.lb_stats(T.player_plays(s.tracking, s.games), s.plays)
    path = f"{scratch}/lb_stats"
    partitioned_write(lb, path, ["team", "game_id"])
    dirs = {os.path.relpath(d, path) for d in glob.glob(f"{path}/team=*/game_id=*")}
    expected = {f"team={r.team}/game_id={r.game_id}" for r in lb.select("team", "game_id").distinct().collect()}
    assert dirs == expected
    one_team = lb.select("team").first()["team"]
    partitioned_write(lb.where(F.col("team") == one_team), path, ["team", "game_id"])
    assert {os.path.basename(d) for d in glob.glob(f"{path}/team=*")} == {f"team={one_team}"}
    back = lake_scan(spark, path, schemas.DEFENSE_STATS)
    assert back.columns == schemas.DEFENSE_STATS.fieldNames()
    assert dict(back.dtypes)["game_id"] == "bigint"
    assert rows_of(back) == rows_of(lb.where(F.col("team") == one_team))


def test_capped_write_limits_rows_per_file(spark, odd_dir, scratch):
    s = read_sources(spark, odd_dir)
    lb = T.lb_stats(T.player_plays(s.tracking, s.games), s.plays)
    report = LK.partitioned_capped_write(lb, f"{scratch}/lb", 11).collect()
    assert sum(r.rows for r in report) == lb.count()
    for r in report:
        assert r.files >= math.ceil(r.rows / 11)
    for f in glob.glob(f"{scratch}/lb/team=*/game_id=*/*.parquet"):
        assert spark.read.parquet(f).count() <= 11


def test_forty_five_rows_capped_at_eleven_make_five_files(spark, scratch):
    df = spark.range(45).select(F.lit("AAA").alias("team"), F.lit(1).cast("bigint").alias("game_id"), F.col("id"))
    partitioned_write(df, f"{scratch}/t", ["team", "game_id"], max_records_per_file=11)
    inv = partition_inventory(
        spark, f"{scratch}/t", StructType.fromDDL("id long, team string, game_id long"), ["team", "game_id"]
    ).collect()
    assert [(r.rows, r.files) for r in inv] == [(45, 5)]


def test_partition_read_prunes_directories(spark, odd_dir, scratch):
    s = read_sources(spark, odd_dir)
    lb = T.lb_stats(T.player_plays(s.tracking, s.games), s.plays)
    partitioned_write(lb, f"{scratch}/lake/lb_stats", ["team", "game_id"])
    first = lb.select("team", "game_id").orderBy("team", "game_id").first()
    part = LK.lake_partition_read(spark, f"{scratch}/lake", first.team, first.game_id)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        part.explain()
    plan = out.getvalue()
    assert "PartitionFilters" in plan and "isnotnull(team" in plan
    assert rows_of(part) == rows_of(lb.where((F.col("team") == first.team) & (F.col("game_id") == first.game_id)))
    assert LK.lake_partition_read(spark, f"{scratch}/lake", "NOPE", 1).count() == 0
    assert LK.lake_partition_read(spark, f"{scratch}/missing", "NOPE", 1).count() == 0


def test_listing_a_table_takes_no_more_tasks_than_cores(spark, scratch):
    """A team of forty games has more folders than Spark lists without a job."""
    schema = StructType.fromDDL("id long, team string, game_id long")
    games = spark.range(40).select("id", F.lit("AAA").alias("team"), F.col("id").alias("game_id"))
    partitioned_write(games, f"{scratch}/t", ["team", "game_id"])
    context = spark.sparkContext
    context.setJobGroup(scratch, "list a table")
    try:
        table = lake_scan(spark, f"{scratch}/t", schema)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= context.defaultParallelism for s in stages)
    assert rows_of(table) == rows_of(games)
