"""Lake jobs: build, check and publish the roster and position tables; incremental loads.

Layout: ``<root>/<table>/team=<T>/game_id=<G>/part-*.parquet`` for the six position
tables and ``<root>/roster/team=<T>/`` for the roster.

The build reduces tracking once (``player_play_picks``) and checkpoints the result to
the shared checkpoint folder, which cuts the lineage: every table, every check and every
write then reads that small intermediate instead of re-reading tracking, and the loss of
an executor does not send the job back to the raw feed. Checks run before any write, so
a failed check publishes nothing.
"""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from huddle.functions import columns as C
from huddle.operators.relational import union_tables
from huddle.plans import tables as T
from huddle.plans.checks import check_non_empty, enforce, quality_report
from huddle.session import checkpoint_root
from huddle.sources import schemas
from huddle.sources.readers import Sources, lake_scan, listing_in_few_tasks
from huddle.sources.writers import partition_inventory, partitioned_write, run_together


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def snapshot_report(df: DataFrame) -> DataFrame:
    """Materialize a job report as it is when the job ends.

    Reports have a fixed, small number of rows (one per table, or per table and game of
    one week), so they are collected once and returned as a local DataFrame: a later
    run that rewrites the same files cannot change or break a report already returned.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _published_rows(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Rows per published table, read back from storage."""
    counts = [
        lake_scan(spark, table_path(root, n), schemas.LAKE_TABLES[n]).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("table_name"), "rows")
        for n in names
    ]
    return snapshot_report(union_tables(counts))


def lake_tables(sources: Sources, checkpoint: bool = True) -> dict[str, DataFrame]:
    """The seven lake tables, sharing one reduction of tracking and one join to plays.

    With ``checkpoint`` the reduction and the joined player-plays are written to the
    checkpoint folder, so checks and writes read them instead of recomputing.
    """
    picks = T.player_play_picks(sources.tracking)
    if checkpoint:
        checkpoint_root(sources.spark)
        picks = picks.checkpoint(eager=True)
    pp = T.player_plays(None, sources.games, picks)
    base = T.position_base(pp, sources.plays)
    if checkpoint:
        base = base.checkpoint(eager=True)
    roster = T.roster(None, sources.games, sources.player_bio, sources.players, picks)
    return {"roster": roster, **T.position_tables_from_base(base)}


def publish(tables: dict[str, DataFrame], root: str, max_records_per_file: int | None = None) -> None:
    """Write each table whole, partitioned as the lake lays it out."""
    for name, df in tables.items():
        partitioned_write(df, table_path(root, name), schemas.LAKE_PARTITIONS[name], max_records_per_file)


def build_lake(sources: Sources, root: str, max_records_per_file: int | None = None, allowance: int | None = None) -> DataFrame:
    """Build all seven tables, check them, publish them; return rows per published table.

    Raises ``QualityCheckError`` (and writes nothing) when a check fails. ``allowance`` limits the
    roster's unreadable heights, and its unreadable birth dates; by default there is no limit. A rerun
    replaces every table whole, so it repairs a run that stopped half way.
    """
    tables = lake_tables(sources)
    position = {n: tables[n] for n in schemas.POSITION_TABLES}
    enforce(quality_report(tables["roster"], position, allowance))
    publish(tables, root, max_records_per_file)
    return _published_rows(sources.spark, root, list(tables))


def trial_run_write(sources: Sources, root: str, n: int = 100) -> DataFrame:
    """Publish any ``n`` rows of each lake table, laid out as the full table, to test a run quickly."""
    tables = lake_tables(sources)
    for name, df in tables.items():
        partitioned_write(df.limit(n), table_path(root, name), schemas.LAKE_PARTITIONS[name])
    return _published_rows(sources.spark, root, list(tables))


def partitioned_capped_write(df: DataFrame, path: str, max_records_per_file: int = 11) -> DataFrame:
    """Write a position table in team and game directories with a cap on rows per file.

    Returns rows and data files per directory, read back from storage.
    """
    partitioned_write(df, path, ["team", "game_id"], max_records_per_file)
    return partition_inventory(df.sparkSession, path, schemas.DEFENSE_STATS, ["team", "game_id"]).select(
        "team", "game_id", "rows", "files"
    )


def roster_write(roster: DataFrame, path: str) -> DataFrame:
    """Publish the roster partitioned by team; return rows per team directory, read back."""
    partitioned_write(roster, path, ["team"])
    back = lake_scan(roster.sparkSession, path, schemas.ROSTER)
    return back.groupBy("team").agg(F.count(F.lit(1)).alias("rows"))


def lake_partition_read(spark: SparkSession, root: str, team: str, game_id: int, table: str = "lb_stats") -> DataFrame:
    """One team-and-game partition of a published position table, with its declared schema.

    The equality filters are on partition columns, so only that directory is read.
    """
    return lake_scan(spark, table_path(root, table), schemas.LAKE_TABLES[table], {"team": team, "game_id": int(game_id)})


# ---------------------------------------------------------------------------
# Incremental loads
# ---------------------------------------------------------------------------


def _week_games(games: DataFrame, week: int) -> DataFrame:
    return T.distinct_games(games).where(F.col("week") == int(week))


def _week_tracking(tracking: DataFrame, week_games: DataFrame) -> DataFrame:
    """The week's tracking. The range of its game ids lets the scan skip other weeks' row groups."""
    first, last = week_games.agg(F.min("gameId"), F.max("gameId")).first()
    return tracking.where(F.col("gameId").between(first, last)).join(week_games.select("gameId"), "gameId", "left_semi")


def _stored_games(spark: SparkSession, path: str, schema: StructType, ids: list[int]) -> DataFrame:
    """The rows that a published table has of some games. Only the folders of these games are listed and read."""
    try:
        found = spark.read.schema(schema).option("basePath", path).parquet(f"{path}/team=*/game_id={{{','.join(map(str, ids))}}}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return found.select(*schema.fieldNames())


def _partition_rows(tables: dict[str, DataFrame]) -> dict[tuple, int]:
    """Rows by table, team and game. Two teams play a game, so the list is as short as the schedule."""
    keys = union_tables([df.select(F.lit(name).alias("name"), "team", "game_id") for name, df in tables.items()])
    return {(r["name"], r["team"], r["game_id"]): r["count"] for r in keys.groupBy(*keys.columns).count().collect()}


def _replace_games(df: DataFrame, path: str, name: str, vanished: list[tuple]) -> None:
    """Replace the partitions that ``df`` has rows for, and empty the ``vanished`` ones.

    A load replaces only partitions it has rows for, so a team that a correction takes out of a
    game would stay.
    """
    nothing = df.sparkSession.createDataFrame([], schemas.LAKE_TABLES[name]).drop("team", "game_id")
    for _, team, game in vanished:
        nothing.write.mode("overwrite").parquet(f"{path}/team={team}/game_id={game}")
    partitioned_write(df, path, schemas.LAKE_PARTITIONS[name], replace="partitions")


def incremental_week_load(sources: Sources, root: str, week: int) -> DataFrame:
    """Rebuild the six position tables for the games of one week and replace only their partitions.

    Other partitions stay untouched, and a load doesn't list or read them, so it takes as long in a
    full lake as in an empty one. Loading weeks one at a time, in any order, gives the
    same lake as ``build_lake``; loading a week again changes nothing. The non-empty
    checks ask for one row of each table as it will be after the load, before anything is written.
    Returns the rows now in each (table, game) of the week.
    """
    spark = sources.spark
    games_w = _week_games(sources.games, week)
    checkpoint_root(spark)
    pp = T.player_plays(_week_tracking(sources.tracking, games_w), games_w)
    tables = T.position_tables_from_base(T.position_base(pp, sources.plays).checkpoint(eager=True))
    ids = [r["gameId"] for r in games_w.select("gameId").collect()]
    paths = {name: table_path(root, name) for name in tables}

    def stored() -> dict[str, DataFrame]:
        with listing_in_few_tasks(spark):
            found = run_together([partial(_stored_games, spark, paths[n], schemas.LAKE_TABLES[n], ids) for n in tables])
        return dict(zip(tables, found, strict=True))

    new, old = _partition_rows(tables), _partition_rows(stored())
    without = [n for n in tables if n not in {name for name, _, _ in new}]
    if without:  # their other games may still have rows
        week_ids = games_w.select(F.col("gameId").alias("game_id"))
        enforce(check_non_empty({
            n: lake_scan(spark, paths[n], schemas.LAKE_TABLES[n]).join(week_ids, "game_id", "left_anti").limit(1) for n in without
        }))

    vanished = {n: [k for k in old.keys() - new.keys() if k[0] == n] for n in tables}
    run_together([partial(_replace_games, df, paths[n], n, vanished[n]) for n, df in tables.items()])

    written: dict[tuple, int] = {}
    for (name, _, game), rows in _partition_rows(stored()).items():
        written[name, game] = written.get((name, game), 0) + rows
    return spark.createDataFrame([(*key, rows) for key, rows in written.items()], "table_name string, game_id long, rows long")


ROSTER_LOG_COLUMNS = ["nfl_id", "game_date", "game_id", "play_id", "team", "display_name", "position", "jersey_number"]


def _home_candidates(tracking: DataFrame, games: DataFrame) -> DataFrame:
    """Latest home row per player within ``games``, with the ordering key kept for merging."""
    home = T.home_players(tracking, games)
    dates = T.distinct_games(games).select(F.col("gameId").alias("game_id"), C.parse_game_date("gameDate").alias("game_date"))
    return home.join(dates, "game_id", "inner")


def roster_upsert(sources: Sources, store: str, week: int) -> DataFrame:
    """Merge one week's home players into the stored roster.

    The store keeps a log of each week's latest home rows (``<store>/home_log``, one
    partition per week, replaced whole when a week is merged again) and the published
    roster (``<store>/roster``, by team). A player's row is the latest over all logged
    weeks, so merging weeks in any order, or twice, gives the roster over all weeks;
    a stopped merge is repaired by running it again.
    """
    spark = sources.spark
    games_w = _week_games(sources.games, week)
    candidates = _home_candidates(_week_tracking(sources.tracking, games_w), games_w).select(*ROSTER_LOG_COLUMNS).withColumn("week", F.lit(int(week)))
    log_path = table_path(store, "home_log")
    partitioned_write(candidates, log_path, ["week"], replace="partitions")

    log = spark.read.parquet(log_path)
    latest = log.groupBy("nfl_id").agg(F.max(F.struct(*ROSTER_LOG_COLUMNS[1:])).alias("r")).select(
        "nfl_id", *[F.col(f"r.{c}").alias(c) for c in ["display_name", "position", "jersey_number", "team", "game_id", "play_id"]]
    )
    merged = T.roster_from_home(latest, sources.player_bio, sources.players)
    roster_path = table_path(store, "roster")
    partitioned_write(merged, roster_path, ["team"])
    return lake_scan(spark, roster_path, schemas.ROSTER)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw feeds) of what the jobs publish
# ---------------------------------------------------------------------------

_LAKE_CTE = f"{T.POSITION_CTE}, {T.ROSTER_CTE}"

BUILD_LAKE_SQL = f"WITH {_LAKE_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in schemas.LAKE_TABLES
)

TRIAL_RUN_WRITE_SQL = f"WITH {_LAKE_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, least(count(*), 100) AS rows FROM {n}" for n in schemas.LAKE_TABLES
)

ROSTER_WRITE_SQL = f"WITH {T.ROSTER_CTE}\nSELECT team, count(*) AS rows FROM roster GROUP BY team"

ROSTER_UPSERT_SQL = T.ROSTER_SQL

LAKE_PARTITION_READ_SQL = f"""WITH {T.POSITION_CTE},
first_partition AS (SELECT team, game_id FROM lb_stats ORDER BY team, game_id LIMIT 1)
SELECT lb.* FROM lb_stats lb JOIN first_partition f ON lb.team = f.team AND lb.game_id = f.game_id"""

INCREMENTAL_WEEK_LOAD_SQL = f"""WITH {T.POSITION_CTE},
last_week AS (SELECT DISTINCT gameId FROM games WHERE week = (SELECT max(week) FROM games))
""" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, game_id, count(*) AS rows FROM {n} WHERE game_id IN (SELECT gameId FROM last_week) GROUP BY game_id"
    for n in schemas.POSITION_TABLES
)
