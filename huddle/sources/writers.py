"""Writers for the lake: Hive-style partitioned Parquet on any Hadoop file system.

A table is written with ``partitionBy`` (one directory per partition value), after a
hash shuffle on the partition columns so that each directory is written by one task and
holds few files. Overwrites are either whole-table (static: stale partitions disappear)
or per-partition (dynamic: only the partitions present in the new data are replaced).
Both are safe to rerun: a stopped run is repaired by running it again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from huddle.session import session_setting
from huddle.sources.readers import CSV_WRITE_TIMESTAMP_FORMAT, Sources, lake_scan

#: CSV files that one task writes at the same time.
OPEN_FILES = 32


def partitioned_write(
    df: DataFrame,
    path: str,
    by: list[str],
    max_records_per_file: int | None = None,
    replace: str = "table",
    cluster: bool = True,
) -> None:
    """Write ``df`` as Parquet under ``path`` in ``col=value`` directories.

    ``replace="table"`` replaces the whole table, stale partitions included;
    ``replace="partitions"`` replaces only the partitions present in ``df``.
    ``max_records_per_file`` caps rows per data file. ``cluster`` shuffles on the
    partition columns first, so each directory is written by a single task.
    """
    if replace not in ("table", "partitions"):
        raise ValueError("replace must be 'table' or 'partitions'")
    out = df.repartition(*by) if cluster and by else df
    writer = out.write.mode("overwrite").option(
        "partitionOverwriteMode", "static" if replace == "table" else "dynamic"
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.partitionBy(*by).parquet(path)


def run_together(jobs: list[Callable[[], object]], at_once: int = 8) -> list:
    """Run independent jobs at the same time and return their results in order.

    Small writes leave most of a cluster idle when they follow one another. If a job fails, its
    error is raised after those already running have ended.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(job) for job in jobs]
        try:
            return [job.result() for job in running]
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise


def partition_inventory(spark: SparkSession, path: str, schema: StructType, by: list[str]) -> DataFrame:
    """Rows and data files per partition directory of a written table, read back from storage."""
    df = lake_scan(spark, path, schema).withColumn("_file", F.input_file_name())
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_file").alias("files"),
    )


def write_csv(df: DataFrame, path: str, by: list[str] | None = None) -> None:
    """Write headed, gzipped CSV that ``csv_scan`` reads back unchanged: one file, or one per value of the columns ``by``."""
    out = df.repartition(*by) if by else df.coalesce(1)
    options = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    writer = out.write.mode("overwrite").options(**options, compression="gzip").option("timestampFormat", CSV_WRITE_TIMESTAMP_FORMAT)
    # With a few files open at once, a task needn't sort its rows by file, which would spill them.
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        (writer.partitionBy(*by) if by else writer).csv(path)


def write_feed_files(sources: Sources, folder: str) -> Sources:
    """Write the feeds as their providers deliver them, and return them as sources that read those files.

    Games, plays and players are one CSV file each, tracking is one CSV file per week of its games,
    and the biographies are one JSON document that spans lines. Tracking of unknown games is left out.
    """
    paths = {name: f"{folder}/{name}" for name in ("games", "plays", "players", "player_bio")}
    for name in ("games", "plays", "players"):
        write_csv(getattr(sources, name), paths[name])
    weeks = sources.games.select("gameId", "week").where("week is not null").dropDuplicates(["gameId"])
    write_csv(sources.tracking.join(weeks, "gameId"), f"{folder}/tracking", ["week"])
    # One document is one value; the biographies are a fixed list of people.
    document = sources.player_bio.agg(F.to_json(F.collect_list(F.struct("*")), {"pretty": "true"}).alias("value"))
    document.write.mode("overwrite").text(paths["player_bio"])
    paths["tracking"] = f"{folder}/tracking/week=*"
    formats = dict.fromkeys(("games", "plays", "players", "tracking"), "csv") | {"player_bio": "json"}
    return Sources(sources.spark, paths=paths, fmt=formats)
