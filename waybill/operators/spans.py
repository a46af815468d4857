"""Gap-based sessionization of time spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.times import seconds_between, time_bucket


def aggregate_spans_by_slot(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    max_gap: int,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate to one span (``first_ts``, ``last_ts``) per key and ``slot`` of ``max_gap`` seconds.

    Rows in one slot always belong to the same session, so this is lossless. Partial aggregation runs
    before the shuffle, and even a hot key ends up with at most one span per time slot.
    """
    return df.groupBy(*keys, time_bucket(timestamp_col, max_gap).alias("slot")).agg(
        F.min(timestamp_col).alias("first_ts"),
        F.max(timestamp_col).alias("last_ts"),
        *aggregates,
    )


def sessionize_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add the session start as ``run_start``. A gap over ``max_gap`` seconds ends a key's session."""
    window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = seconds_between(max_previous_end, "first_ts") <= max_gap
    return spans.withColumn(
        "run_start", F.when(is_same_session, None).otherwise(F.col("first_ts"))
    ).withColumn("run_start", F.max("run_start").over(window))
