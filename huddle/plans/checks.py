"""Data-quality checks that gate publication of the lake.

Each check returns rows ``(table_name, check_name, observed, passed)``; ``quality_report``
stacks them into one small DataFrame, and ``enforce`` raises on any failed row. Every
check is a single aggregate, so the report is one job whose result has a fixed number of
rows however large the tables are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.relational import union_tables
from huddle.plans.tables import POSITION_CTE, ROSTER_CTE


class QualityCheckError(RuntimeError):
    """Raised when a quality check fails; nothing may be published."""


def _check_row(df: DataFrame, table: str, check: str, observed, passed) -> DataFrame:
    return df.agg(observed.cast("bigint").alias("observed")).select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        "observed",
        passed(F.col("observed")).alias("passed"),
    )


def _check_format(roster: DataFrame, column: str, mark: str, allowance: int | None) -> DataFrame:
    uncleaned = F.col(column).cast("string").contains(mark)
    counts = roster.agg(F.count_if(F.col(column).isNull() | uncleaned).alias("observed"), F.count_if(uncleaned).alias("uncleaned"))
    passed = F.col("uncleaned") == 0 if allowance is None else F.col("observed") <= allowance
    return counts.select(F.lit("roster").alias("table_name"), F.lit(f"{column}_format").alias("check_name"), "observed", passed.alias("passed"))


def check_height_format(roster: DataFrame, allowance: int | None = 0) -> DataFrame:
    """Rows whose height is null or, written as text, still holds a ``-``; without an allowance nulls don't fail."""
    return _check_format(roster, "height", "-", allowance)


def check_birth_date_format(roster: DataFrame, allowance: int | None = 0) -> DataFrame:
    """Rows whose birth date is null or, written as text, still holds a ``/``; without an allowance nulls don't fail."""
    return _check_format(roster, "birth_date", "/", allowance)


def check_non_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its row count, passing when above zero."""
    rows = [_check_row(df, name, "non_empty", F.count(F.lit(1)), lambda o: o > 0) for name, df in tables.items()]
    return union_tables(rows)


def quality_report(roster: DataFrame | None, tables: dict[str, DataFrame], allowance: int | None = 0) -> DataFrame:
    """All checks of the lake in one report: roster formats, then non-empty position tables."""
    parts = []
    if roster is not None:
        parts += [check_height_format(roster, allowance), check_birth_date_format(roster, allowance)]
    parts.append(check_non_empty(tables))
    return union_tables(parts)


def enforce(report: DataFrame) -> list:
    """Collect the (fixed-size) report and raise if any check failed; return its rows."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['table_name']}.{r['check_name']}={r['observed']}" for r in failed)
        raise QualityCheckError(f"quality checks failed: {detail}")
    return rows


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw feeds)
# ---------------------------------------------------------------------------

CHECK_HEIGHT_FORMAT_SQL = f"""WITH {ROSTER_CTE}
SELECT 'roster' AS table_name, 'height_format' AS check_name,
       count(*) FILTER (WHERE height IS NULL OR contains(height::VARCHAR, '-')) AS observed,
       count(*) FILTER (WHERE height IS NULL OR contains(height::VARCHAR, '-')) <= 0 AS passed
FROM roster"""

CHECK_BIRTH_DATE_FORMAT_SQL = f"""WITH {ROSTER_CTE}
SELECT 'roster' AS table_name, 'birth_date_format' AS check_name,
       count(*) FILTER (WHERE birth_date IS NULL OR contains(birth_date::VARCHAR, '/')) AS observed,
       count(*) FILTER (WHERE birth_date IS NULL OR contains(birth_date::VARCHAR, '/')) <= 0 AS passed
FROM roster"""

_NON_EMPTY = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'non_empty' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM {t}"
    for t in ["lb_stats", "safeties_stats", "cb_stats", "qb_stats", "te_stats", "wr_stats"]
)

CHECK_NON_EMPTY_SQL = f"WITH {POSITION_CTE}\n{_NON_EMPTY}"

QUALITY_REPORT_SQL = (
    f"WITH {POSITION_CTE}, {ROSTER_CTE}\n"
    "SELECT 'roster' AS table_name, 'height_format' AS check_name,\n"
    "       count(*) FILTER (WHERE height IS NULL OR contains(height::VARCHAR, '-')) AS observed,\n"
    "       count(*) FILTER (WHERE height IS NULL OR contains(height::VARCHAR, '-')) <= 0 AS passed FROM roster\n"
    "UNION ALL\n"
    "SELECT 'roster', 'birth_date_format',\n"
    "       count(*) FILTER (WHERE birth_date IS NULL OR contains(birth_date::VARCHAR, '/')),\n"
    "       count(*) FILTER (WHERE birth_date IS NULL OR contains(birth_date::VARCHAR, '/')) <= 0 FROM roster\n"
    f"UNION ALL\n{_NON_EMPTY}"
)
