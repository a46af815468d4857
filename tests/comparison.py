"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

import io
import math
import re
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str | Path, query: str) -> list[dict]:
    """Return the result of :func:`run_sql` as a list of dictionaries."""
    return run_sql(data_dir, query).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = all(map(_values_match, actual_row, expected_row))
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_broadcast_columns(*plans: str) -> set[str]:
    """Return the names of the columns that any of the plans broadcasts via the driver."""
    inputs = re.findall(r"\) BroadcastExchange\nInput (.*)", "\n".join(plans))
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return exact_values, [value is None for value in row], rounded_floats


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-8, abs_tol=1e-8)
    return type(ours) is type(theirs) and ours == theirs
