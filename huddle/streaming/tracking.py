"""Structured Streaming over tracking files as they arrive.

Three jobs:

- ``ingest_tracking``: validate, drop repeats however late they come, append valid rows
  to a Parquet table partitioned by game, and quarantine the rest. A micro-batch that runs
  again after a restart replaces what it wrote, so no row is lost or repeated.
- ``stream_player_plays``: keep the player-play table current while tracking streams in.
- ``stream_play_summary``: a live per-play summary (samples, frames, time span, outcome).

The last two are streaming aggregations in update mode. Each micro-batch's updated
groups are written to ``<out>/batch_id=<n>`` (replaced whole if the batch is replayed
after a restart), and the current table is the latest version of each key. Nothing is
gathered on the driver; the state lives in the state store under the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from huddle.plans import tables as T
from huddle.sources import schemas
from huddle.sources.loaders import split_valid, tracking_rules, validate_tracking
from huddle.sources.readers import lake_scan
from huddle.sources.writers import partitioned_write

#: Events that end a pass play, for the live summary.
OUTCOME_EVENTS = ["pass_outcome_caught", "pass_outcome_incomplete", "pass_outcome_interception", "qb_sack", "run"]


def tracking_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tracking files arriving in ``folder`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(schemas.TRACKING)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "csv":
        from huddle.sources.readers import CSV_OPTIONS

        return reader.options(**CSV_OPTIONS).csv(folder)
    return reader.format(fmt).load(folder)


def feed_stream(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet tracking feed at ``path`` as a stream, whether it is one file or a folder of files."""
    folder, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.schema(schemas.TRACKING).parquet(path).inputFiles()
    if any(f.rstrip("/").endswith(f"/{name}") for f in files):  # one file: a stream reads folders only
        return tracking_stream(spark, folder, name)
    return tracking_stream(spark, path)


FEED_FILES = "path string, length long, modificationTime timestamp, run long"


def feed_run(spark: SparkSession, folder: str, path: str) -> str:
    """The folder in which a job on the feed at ``path`` keeps its progress and output, under ``folder``.

    It stays the same while files are only added, so the job goes on where it stopped. If a file it
    has seen is gone or was rewritten, what came of it can't be taken back: the job gets a new folder
    and starts over with the files that are there now.
    """
    now = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    seen = lake_scan(spark, f"{folder}/feed_files", StructType.fromDDL(FEED_FILES))
    run = seen.agg(F.max("run")).first()[0] or 0
    latest = seen.where(F.col("run") == run)
    if not latest.join(now, now.columns, "left_anti").isEmpty():
        run, latest = run + 1, latest.limit(0)
    added = now.join(latest.select(now.columns), now.columns, "left_anti").withColumn("run", F.lit(run).cast("long"))
    # Written before the stream starts: a file noted but not yet processed does no harm.
    added.coalesce(1).write.mode("append").parquet(f"{folder}/feed_files")
    return f"{folder}/run_{run}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


COPY_KEY = ["gameId", "nflId", "playId", "time"]
INGESTED = StructType([*schemas.TRACKING.fields, StructField("batch", LongType())])


def _not_ingested(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """The rows of which earlier batches wrote no copy. Of the table, only the games around these rows are read."""
    first, last = rows.agg(F.min("gameId"), F.max("gameId")).first()
    stored = lake_scan(rows.sparkSession, table, INGESTED).where((F.col("batch") < batch_id) & F.col("gameId").between(first, last))
    same = [rows[c].eqNullSafe(stored[c]) for c in COPY_KEY]
    return rows.join(stored.select(*COPY_KEY), same, "left_anti")


def ingest_tracking(stream: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Validate and deduplicate streaming tracking into ``table`` (by ``gameId``); bad rows to ``quarantine``.

    Runs until the input available now is processed. A repeat is dropped no matter how late it
    arrives: each batch is held against what the table already has of its games, so no state grows
    with the feed. A batch writes ``gameId=<g>/batch=<n>``, which it replaces if it runs again after a stop.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        valid, _ = validate_tracking(batch, cluster_by_game=True)
        new = _not_ingested(valid, table, batch_id) if batch_id else valid
        partitioned_write(new.withColumn("batch", F.lit(batch_id).cast("long")), table, ["gameId", "batch"], replace="partitions", cluster=bool(batch_id))

    q_valid = (
        stream.writeStream.option("checkpointLocation", f"{checkpoint}/valid")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q_bad = (
        split_valid(stream, tracking_rules())[1].writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(q_valid)
    _run(q_bad)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested tracking table with its declared schema and column order."""
    return lake_scan(spark, table, INGESTED).select(*schemas.TRACKING.fieldNames())


def _versioned_sink(out: str, prepare):
    """``foreachBatch`` writer that stores each batch's updated rows under ``batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def latest_versions(spark: SparkSession, out: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current table of a versioned sink: for each key, its row from the latest batch."""
    log = spark.read.parquet(out)
    rest = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*columns)


PLAYER_PLAY_COLUMNS = ["game_id", "play_id", "nfl_id", "team", "position", "route", "display_name", "jersey_number"]


def stream_player_plays(stream: DataFrame, games: DataFrame, out: str, checkpoint: str) -> None:
    """Maintain player-plays from streaming tracking; games is a static table.

    The per-player-play pick is a streaming aggregate (its state is one small struct per
    key); each batch's updated picks are joined to games and written as a new version.
    """
    picks = T.player_play_picks(stream)

    def prepare(batch: DataFrame) -> DataFrame:
        return T.player_plays(None, games, batch).select(*PLAYER_PLAY_COLUMNS)

    query = (
        picks.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_versioned_sink(out, prepare))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_player_plays(spark: SparkSession, out: str) -> DataFrame:
    return latest_versions(spark, out, ["game_id", "play_id", "nfl_id"], PLAYER_PLAY_COLUMNS)


PLAY_SUMMARY_COLUMNS = ["game_id", "play_id", "rows", "frames", "first_time", "last_time", "outcome"]


def play_summary_aggregate(tracking: DataFrame) -> DataFrame:
    """Per play: rows, distinct frames, first and last sample time, and the earliest outcome event.

    Works on a stream or a table. Frames are counted from the set of frame ids, which is
    bounded by the length of a play.
    """
    outcome = F.min(F.when(F.col("event").isin(OUTCOME_EVENTS), F.struct("frameId", "event")))
    return tracking.groupBy("gameId", "playId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("frameId").alias("frame_set"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        outcome.alias("outcome"),
    )


def _summary_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("gameId").alias("game_id"),
        F.col("playId").alias("play_id"),
        "rows",
        F.size("frame_set").cast("bigint").alias("frames"),
        "first_time",
        "last_time",
        F.col("outcome.event").alias("outcome"),
    )


def stream_play_summary(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Live per-play summary; a late row updates its play's summary in a later batch."""
    query = (
        play_summary_aggregate(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_versioned_sink(out, _summary_columns))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_play_summary(spark: SparkSession, out: str) -> DataFrame:
    return latest_versions(spark, out, ["game_id", "play_id"], PLAY_SUMMARY_COLUMNS)


def play_summary(tracking: DataFrame) -> DataFrame:
    """The same summary over a table, for checking the stream against."""
    return _summary_columns(play_summary_aggregate(tracking))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw feeds)
# ---------------------------------------------------------------------------

STREAM_PLAY_SUMMARY_SQL = """SELECT gameId AS game_id, playId AS play_id, count(*) AS rows, count(DISTINCT frameId) AS frames,
       min(time) AS first_time, max(time) AS last_time,
       arg_min(event, struct_pack(f := frameId, e := event))
         FILTER (WHERE event IN ('pass_outcome_caught', 'pass_outcome_incomplete', 'pass_outcome_interception',
                                 'qb_sack', 'run')) AS outcome
FROM tracking GROUP BY gameId, playId"""

