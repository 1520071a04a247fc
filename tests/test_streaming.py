"""Streaming jobs equal their batch counterparts, across restarts and late files."""

from __future__ import annotations

import glob
import os
import shutil

from helpers import rows_of
from pyspark.sql import functions as F

from huddle import jobs
from huddle.plans import tables as T
from huddle.sources import loaders as LD
from huddle.sources.readers import read_sources
from huddle.streaming import tracking as ST


def _split_into_files(tracking, folder, parts):
    """Write tracking as ``parts`` arrival files; repeats of a row can land in different files."""
    os.makedirs(folder, exist_ok=True)
    chunks = tracking.withColumn("_part", F.pmod(F.xxhash64("time", "nflId", "x"), F.lit(parts)))
    for i in range(parts):
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/batch_{i}")
    return [f"{folder}/batch_{i}" for i in range(parts)]


def _arrive(spark, pieces, inbox, upto):
    """Make the first ``upto`` pieces visible in the inbox folder, one file per piece."""
    for i, piece in enumerate(pieces[:upto]):
        target = f"{inbox}/arrival_{i:03d}.parquet"
        if not os.path.exists(target):
            (part,) = glob.glob(f"{piece}/part-*.parquet")
            shutil.copyfile(part, target)


def test_ingest_survives_restart_and_drops_late_repeats(spark, odd_dir, scratch):
    s = read_sources(spark, odd_dir)
    pieces = _split_into_files(s.tracking, f"{scratch}/pieces", 4)
    inbox, table, bad, ck = f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/bad", f"{scratch}/ck"
    os.makedirs(inbox)
    _arrive(spark, pieces, inbox, 2)
    ST.ingest_tracking(ST.tracking_stream(spark, inbox, max_files_per_trigger=1), table, bad, ck)
    _arrive(spark, pieces, inbox, 4)
    ST.ingest_tracking(ST.tracking_stream(spark, inbox, max_files_per_trigger=1), table, bad, ck)
    ST.ingest_tracking(ST.tracking_stream(spark, inbox, max_files_per_trigger=1), table, bad, ck)
    expected, _ = LD.validate_tracking(s.tracking)
    assert rows_of(ST.read_ingested(spark, table)) == rows_of(expected)


def test_ingest_writes_each_game_of_a_batch_as_one_file(spark, mid_dir, scratch):
    tracking = read_sources(spark, mid_dir).tracking
    ST.ingest_tracking(ST.feed_stream(spark, f"{mid_dir}/tracking.parquet"), f"{scratch}/table", f"{scratch}/bad", f"{scratch}/ck")
    files = glob.glob(f"{scratch}/table/gameId=*/**/part-*.parquet", recursive=True)
    assert len(files) == LD.validate_tracking(tracking)[0].select("gameId").distinct().count() > 1


def test_stream_player_plays_and_summary_equal_batch(spark, odd_dir, scratch):
    s = read_sources(spark, odd_dir)
    pieces = _split_into_files(s.tracking, f"{scratch}/pieces", 3)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    _arrive(spark, pieces, inbox, 1)
    ST.stream_player_plays(ST.tracking_stream(spark, inbox), s.games, f"{scratch}/pp", f"{scratch}/ck_pp")
    ST.stream_play_summary(ST.tracking_stream(spark, inbox), f"{scratch}/ps", f"{scratch}/ck_ps")
    _arrive(spark, pieces, inbox, 3)
    ST.stream_player_plays(ST.tracking_stream(spark, inbox, max_files_per_trigger=1), s.games, f"{scratch}/pp",
                           f"{scratch}/ck_pp")
    ST.stream_play_summary(ST.tracking_stream(spark, inbox, max_files_per_trigger=1), f"{scratch}/ps",
                           f"{scratch}/ck_ps")
    assert rows_of(ST.read_player_plays(spark, f"{scratch}/pp")) == rows_of(T.player_plays(s.tracking, s.games))
    assert rows_of(ST.read_play_summary(spark, f"{scratch}/ps")) == rows_of(ST.play_summary(s.tracking))


def test_stream_jobs_equal_batch_results_after_the_feed_is_rewritten(spark, odd_dir, scratch):
    for name in ("games", "plays", "players", "player_bio"):
        shutil.copyfile(f"{odd_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    tracking = read_sources(spark, odd_dir).tracking
    game = tracking.agg(F.min("gameId")).first()[0]
    for rows in (tracking, tracking, tracking.where(F.col("gameId") > game)):
        rows.repartition(2).write.mode("overwrite").parquet(f"{scratch}/tracking.parquet")
        s = read_sources(spark, scratch)
        assert rows_of(jobs.stream_play_summary(spark, scratch)) == rows_of(ST.play_summary(s.tracking))
        assert rows_of(jobs.stream_player_plays(spark, scratch)) == rows_of(T.player_plays(s.tracking, s.games))
        assert rows_of(jobs.stream_tracking_ingest(spark, scratch)) == rows_of(LD.validate_tracking(s.tracking)[0])
    assert rows_of(jobs.stream_play_summary(spark, scratch)) == rows_of(ST.play_summary(s.tracking))


def test_a_feed_is_read_whole_as_one_file_and_as_a_folder(spark, small_dir, scratch):
    s = read_sources(spark, small_dir)
    s.tracking.repartition(3).write.parquet(f"{scratch}/tracking.parquet")
    expected = rows_of(ST.play_summary(s.tracking))
    for i, path in enumerate([f"{small_dir}/tracking.parquet", f"{scratch}/tracking.parquet"]):
        ST.stream_play_summary(ST.feed_stream(spark, path), f"{scratch}/out_{i}", f"{scratch}/ck_{i}")
        assert rows_of(ST.read_play_summary(spark, f"{scratch}/out_{i}")) == expected
