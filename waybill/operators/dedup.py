"""Deterministic deduplication by key, independent of input row order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE
from waybill.functions.parsing import is_missing_sql, present_sql
from waybill.operators.skew import build_hot_key_filter

COPY_COUNT = "_copies"


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """Pack columns into a struct that sorts by each column in order, with nulls last."""
    fields_sql = ", ".join(f"{name} IS NULL AS _no_{name}, {name}" for name in columns)
    return F.expr(f"struct({fields_sql})")


def least_per_key(rows: DataFrame, key: str, *within: str) -> DataFrame:
    """Keep the row that sorts first per key and ingest date, with the group size in ``COPY_COUNT``.

    Rows with a missing key are dropped. Existing ``COPY_COUNT`` values are summed. No shuffle is
    needed if the input is partitioned by the ``within`` columns, which duplicates must share.

    Partial aggregation combines duplicates before the shuffle, however many a key has.

    Grouping by a leading hash has two benefits. It sorts much faster than keys with a long common
    prefix. It also forces a separate shuffle on this side of a later join on the key, which
    adaptive query execution needs to measure this side and split skewed keys in the child table.
    """
    columns = [name for name in rows.columns if name != COPY_COUNT]
    value_columns = [
        name for name in columns if name not in (key, INGEST_DATE, *within)
    ]
    select_exprs = (
        f"_least.{name}" if name in value_columns else name for name in columns
    )
    copy_count = F.sum(COPY_COUNT) if COPY_COUNT in rows.columns else F.count("*")
    return (
        rows.filter(present_sql(key))
        .groupBy(F.xxhash64(key, INGEST_DATE), key, INGEST_DATE, *within)
        .agg(
            F.min(nulls_last_struct(value_columns)).alias("_least"),
            copy_count.alias(COPY_COUNT),
        )
        .selectExpr(*select_exprs, COPY_COUNT)
    )


def deduplicate(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate with :func:`least_per_key`, but keep all rows with a missing key.

    Rows with a missing key are not duplicates of each other, and each must be quarantined.
    """
    return least_per_key(rows, key).unionByName(filter_missing_key_rows(rows, key))


def filter_missing_key_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows with a missing key, each with a ``COPY_COUNT`` of 1."""
    return _with_unit_copy_count(rows.filter(is_missing_sql(key)))


def collapse_hot_keys(
    rows: DataFrame,
    key: str,
    dedup_fn: Callable[[DataFrame, str], DataFrame] = least_per_key,
) -> DataFrame:
    """Pre-aggregate hot keys to avoid a skewed shuffle, without sorting or hashing every row first.

    Hot keys are detected eagerly, and only their rows are passed to ``dedup_fn``, which sets their
    ``COPY_COUNT``. All other rows get a count of 1.
    """
    is_hot_key = build_hot_key_filter(rows, key)
    if is_hot_key is None:
        return _with_unit_copy_count(rows)
    return dedup_fn(rows.filter(is_hot_key), key).unionByName(
        _with_unit_copy_count(rows.filter(~is_hot_key))
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: str = INGEST_DATE
) -> DataFrame:
    """Keep each key's row with the highest ``version``, which must be unique within a key."""
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(F.desc(version))
    return (
        rows.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def _with_unit_copy_count(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", f"1L AS {COPY_COUNT}")
