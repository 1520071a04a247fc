"""Relational building blocks shared by the table builders and analyses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_count_with_null(c: str) -> Column:
    """Exact distinct count in which null counts as one value."""
    return F.count_distinct(F.struct(F.col(c)))


def top_k(df: DataFrame, order_by: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, numbered ``1..k`` in column ``rank_col``.

    Planned as a per-partition top-k followed by a merge of ``k`` rows per partition, so
    at most ``k x partitions`` rows reach the final task; numbering then runs over only
    those ``k`` rows.
    """
    limited = df.orderBy(*order_by).limit(k)
    numbered = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return numbered.select(rank_col, *[c for c in df.columns])


def union_tables(dfs: list[DataFrame]) -> DataFrame:
    """Stack tables that share column names, matching columns by name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


#: A task that groups or sorts this many tracking samples needs some hundred megabytes.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, keys: list[str], feed: DataFrame) -> DataFrame:
    """``df`` hash partitioned on ``keys``, in as many partitions as the rows of ``feed`` need.

    Later aggregates on the keys run inside these partitions. Left alone, Spark merges partitions by
    their compressed size, and samples compress so well that a task's memory would grow with the feed.
    ``feed`` is the table that ``df`` is made from; counting a Parquet table reads no rows.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-feed.count() // ROWS_PER_TASK)), *keys)


def share(count_col: str, partition_cols: list[str]) -> Column:
    """``count_col`` as a share of its total within ``partition_cols``.

    Used after a grouped count, where each group of ``partition_cols`` is small (one
    team's formations, one team's play types), so the window holds few rows.
    """
    total = F.sum(count_col).over(Window.partitionBy(*partition_cols))
    return F.col(count_col) / total
