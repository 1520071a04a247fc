"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from huddle.session import run_folder, session_setting


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back.

    This cuts the lineage and computes ``df`` once for all its uses, and the copy survives the
    loss of any executor. ``compression`` names a Parquet codec other than the session's.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str, compression: str | None = None) -> Iterator[DataFrame]:
    """Like ``stored``, but the copy can only be read in this block; its fresh folder is deleted at the end."""
    spark, folder = df.sparkSession, run_folder(df.sparkSession, name)
    try:
        df.write.parquet(folder, compression=compression)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def freeing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each query that ends in this block delete its shuffle files, as what it stored makes them useless."""
    return session_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
