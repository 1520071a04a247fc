"""Readers for the source feeds and for the published lake.

Every domain read goes through a declared schema, so no job pays for schema inference
and every column has the type the table builders expect. Text feeds (CSV, JSON) are
supported alongside Parquet; the parsing options below keep quoted commas, doubled
quotes and multi-line documents intact.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from huddle.session import session_setting
from huddle.sources import schemas

#: CSV options for the feeds: a header line and RFC-4180 quoting (a doubled quote inside a
#: quoted field is one quote).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX",
}
#: Timestamp layout for writing CSV feeds: microseconds and an explicit offset.
CSV_WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _files_with_line_breaks(spark: SparkSession, path: str) -> set[str]:
    """The files in which some field goes on in the next line: a line of theirs has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    lines = spark.read.option("lineSep", "\n").text(path)
    files = lines.groupBy(F.input_file_name().alias("file")).agg(F.max(quotes % 2).alias("open"))
    return {unquote(r["file"]) for r in files.where("open = 1").collect()}


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None, null_value: str | None = None, line_breaks: bool | None = None) -> DataFrame:
    """Read headed CSV files (a file, a folder or a glob) as one table, matching columns by header name.

    Files may have their columns in different orders, and columns that ``schema`` doesn't name are
    left out; a file that lacks one it names is an error. Values that do not parse become null.
    Without a schema every column is a string, and a file's missing columns are null.
    ``null_value`` names a text such as ``NA`` to read as null.

    Files of one column order are one scan. Where fields hold line breaks, records can't be told
    from lines, so each such file is read by one task; all others are split. ``line_breaks`` tells
    whether there are any; by default a first pass over the lines finds out.
    """
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    reader = spark.read.options(**CSV_OPTIONS)
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda f: tuple(spark.read.options(**CSV_OPTIONS).csv(f).columns), files))
    broken = _files_with_line_breaks(spark, path) if line_breaks is None else set(files if line_breaks else ())
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    scans: dict[tuple, list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        if header:
            scans.setdefault((header, file in broken), []).append(file)
    tables = []
    for (header, multi_line), same in scans.items():
        types = {f.name: f.dataType for f in schema or []}
        if missing := types.keys() - set(header):
            raise ValueError(f"the header of {same[0]} lacks {', '.join(sorted(missing))}")
        own = StructType([StructField(name, types.get(name, StringType())) for name in header])
        table = reader.option("multiLine", multi_line).schema(own).csv(same)
        tables.append(table.select(*schema.fieldNames()) if schema else table)
    if not tables:
        return spark.createDataFrame([], schema or StructType())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def csv_glob_scan(spark: SparkSession, pattern: str, schema: StructType | None = None) -> DataFrame:
    """Read every file matching a glob (for example one tracking file per week) as one table; repeated rows are kept."""
    return csv_scan(spark, pattern, schema)


def json_multiline_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a JSON document that spans lines (for example one array of objects)."""
    reader = spark.read.option("multiLine", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_feed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source feed by name with its declared schema, in ``parquet``, ``csv`` or ``json``."""
    schema = schemas.SOURCES[name]
    if fmt == "parquet":
        return parquet_scan(spark, path, schema)
    if fmt == "csv":
        return csv_scan(spark, path, schema)
    if fmt == "json":
        return json_multiline_scan(spark, path, schema).select(*schema.fieldNames())
    raise ValueError(f"unknown format {fmt!r}")


class Sources:
    """The source feeds of one dataset, read lazily with their declared schemas.

    ``paths`` maps a feed name to its location; by default each feed is
    ``<root>/<name>.<format>``. ``fmt`` is the format of all feeds, or maps the names of feeds
    that aren't Parquet to theirs. Feeds are only opened when first used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, paths: dict | None = None, fmt: str | dict[str, str] = "parquet"):
        self.spark = spark
        self.formats = {name: fmt if isinstance(fmt, str) else fmt.get(name, "parquet") for name in schemas.SOURCES}
        self.paths = dict(paths or {})
        if root is not None:
            for name in schemas.SOURCES:
                self.paths.setdefault(name, f"{root.rstrip('/')}/{name}.{self.formats[name]}")

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.paths[name], name, self.formats[name])

    @cached_property
    def tracking(self) -> DataFrame:
        return self.feed("tracking")

    @cached_property
    def games(self) -> DataFrame:
        return self.feed("games")

    @cached_property
    def plays(self) -> DataFrame:
        return self.feed("plays")

    @cached_property
    def players(self) -> DataFrame:
        return self.feed("players")

    @cached_property
    def player_bio(self) -> DataFrame:
        return self.feed("player_bio")

    @cached_property
    def season_roster(self) -> DataFrame:
        return self.feed("season_roster")

    @cached_property
    def play_by_play(self) -> DataFrame:
        return self.feed("play_by_play")


def read_sources(spark: SparkSession, root: str, fmt: str | dict[str, str] = "parquet") -> Sources:
    """Open the feeds stored as ``<root>/<name>.<format>``."""
    return Sources(spark, root=root, fmt=fmt)


def listing_in_few_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """List the folders of tables opened in this block with one task a core.

    By default every folder is a task, and each sends its metrics to Spark's driver. A lake has a
    folder for each team and game, so these would soon outweigh all else that the driver gets.
    """
    return session_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))


def lake_scan(spark: SparkSession, path: str, schema: StructType, partition_filter: dict | None = None) -> DataFrame:
    """Read a published lake table with its declared schema and column order.

    Partition columns live in directory names; passing the schema keeps their declared
    types (``game_id`` stays 64-bit). Equality filters on partition columns are applied
    straight on the scan, so only matching directories are listed and read. A table that
    was never written reads as empty.
    """
    try:
        with listing_in_few_tasks(spark):
            df = spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    for column, value in (partition_filter or {}).items():
        df = df.where(F.col(column) == F.lit(value))
    return df.select(*schema.fieldNames())
