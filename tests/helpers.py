"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math

import duckdb

FEEDS = ["games", "plays", "tracking", "players", "player_bio", "season_roster", "play_by_play",
         "postseason_games", "postseason_plays", "postseason_tracking"]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each feed of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def normalize(value):
    """Make Spark and DuckDB values comparable: NaN as null, floats rounded, naive UTC times."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_sort_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    rows = sorted((tuple(normalize(v) for v in r) for r in rel.fetchall()), key=_sort_key)
    return list(rel.columns), rows


def assert_matches_sql(df, sql: str, con) -> None:
    """The DataFrame has the SQL's columns and, in any order, exactly its rows."""
    columns, expected = sql_rows(con, sql)
    assert df.columns == columns
    actual = rows_of(df)
    assert len(actual) == len(expected)
    mismatched = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not mismatched, mismatched[:3]
