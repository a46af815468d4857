"""Declarative data quality checks, evaluated in a single pass over a table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.parsing import in_list_sql, literal_sql


@dataclass(frozen=True)
class Check:
    """A row-level check that fails rows for which the SQL predicate ``failing`` is true."""

    name: str
    failing: str


@dataclass(frozen=True)
class Unique:
    """A check that fails all rows with duplicate ``columns``, ignoring keys that contain nulls."""

    name: str
    columns: tuple[str, ...]


def is_complete(column: str) -> Check:
    """Check that ``column`` has no nulls."""
    return Check(f"complete:{column}", f"{column} IS NULL")


def is_unique(column: str) -> Unique:
    """Check that ``column`` has no duplicate non-null values."""
    return Unique(f"unique:{column}", (column,))


def values_in(column: str, allowed: Iterable[str]) -> Check:
    """Check that every value is in ``allowed``. Nulls fail."""
    return Check(
        f"values:{column}", f"({column} IN {in_list_sql(allowed)}) IS NOT TRUE"
    )


def values_above(column: str, lower_bound: float) -> Check:
    """Check that every value is greater than ``lower_bound``. Nulls fail."""
    return Check(f"values:{column}", f"({column} > {lower_bound}) IS NOT TRUE")


def evaluate(
    rows: DataFrame, checks: Sequence[Check | Unique], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``name``, ``rows_checked`` and ``failing_rows`` per check, even for an empty table.

    A uniqueness check needs one shuffle of partially aggregated keys, which also carries the other
    checks' counts. Each call therefore supports at most one uniqueness check.

    Args:
        by: Grouping columns. Checks are evaluated separately for each group.
    """
    unique_checks = [check for check in checks if isinstance(check, Unique)]
    if len(unique_checks) > 1:
        raise ValueError("evaluate each uniqueness check in a call of its own")
    failure_counts = [
        F.count_if(F.expr(check.failing)).alias(f"_failing_{index}")
        for index, check in enumerate(checks)
        if isinstance(check, Check)
    ]
    unique_key = unique_checks[0].columns if unique_checks else ()
    counts_df = rows.groupBy(*by, *unique_key).agg(
        F.count("*").alias("_rows"), *failure_counts
    )

    def build_result_sql(index: int, check: Check | Unique) -> str:
        failure_count_sql = f"_failing_{index}"
        if isinstance(check, Unique):
            is_duplicate = " AND ".join(
                ["_rows > 1", *(f"{name} IS NOT NULL" for name in unique_key)]
            )
            failure_count_sql = f"if({is_duplicate}, _rows, 0)"
        return f"""struct(
            {literal_sql(check.name)} AS name,
            coalesce(sum(_rows), 0) AS rows_checked,
            coalesce(sum({failure_count_sql}), 0) AS failing_rows)"""

    results_sql = ", ".join(
        build_result_sql(index, check) for index, check in enumerate(checks)
    )
    totals_df = counts_df.groupBy(*by).agg(F.expr(f"array({results_sql}) AS outcomes"))
    return totals_df.selectExpr(*by, "inline(outcomes)")


def with_quality_score(results_df: DataFrame, *group_columns: str) -> DataFrame:
    """Add a ``passed`` flag and a ``score``, the check pass rate per ``group_columns`` group."""
    passed = F.col("failing_rows") == 0
    score = F.avg(passed.cast("int")).over(Window.partitionBy(*group_columns))
    return results_df.withColumns({"passed": passed, "score": score})
