"""Skew-tolerant window operations on groups of any size.

A plain window sorts each group in one task, which fails when one group holds a third of a table.
These operators split a group into *slices*: contiguous ranges of its sort order. Windows run within
a slice, and only one summary row per slice is shuffled to combine the slices of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.sources.scratch import materialize

SLICE = "_slice"


def assign_range_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add an evenly sized ``SLICE`` by range partitioning, for an order with no natural slices.

    Spark samples the range boundaries, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())
    )


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lead_cols: Sequence[str],
) -> DataFrame:
    """Add ``successor``: a struct of ``lead_cols`` from the group's next row, or null.

    ``order_by`` must have no ties in a group. The preconditions of :func:`with_running_totals` apply.
    """
    payload = F.struct(*lead_cols)
    next_slice_head = F.lead("_head").over(Window.partitionBy(*keys).orderBy(SLICE))
    slice_boundaries = (
        df.groupBy(SLICE, *keys)
        .agg(F.min_by(payload, F.struct(*order_by)).alias("_head"))
        .select(SLICE, *keys, next_slice_head.alias("_next_head"))
    )
    next_row = F.lead(payload).over(Window.partitionBy(SLICE, *keys).orderBy(*order_by))
    return (
        df.join(slice_boundaries, [SLICE, *keys])
        .withColumn("successor", F.coalesce(next_row, "_next_head"))
        .drop(SLICE, "_next_head")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add each measure's running total within its group, and its group total as ``<name>_total``.

    The ``SLICE`` column must be non-decreasing along ``order_by``, and keys must not be null.
    ``df`` is read twice, so it should be materialized.
    """
    group_window = Window.partitionBy(*keys).orderBy(SLICE)
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(*keys, SLICE)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *keys,
            SLICE,
            *(
                F.sum(name).over(preceding_slices).alias(f"_before_{name}")
                for name in measures
            ),
            *(F.sum(name).over(all_slices).alias(f"{name}_total") for name in measures),
        )
    )
    running_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.coalesce(f"_before_{name}", F.lit(0))
        + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        df.join(offsets, [*keys, SLICE])
        .withColumns(running_totals)
        .drop(SLICE, *(f"_before_{name}" for name in measures))
    )


def take_first_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit_fn: Callable[[Column], Column],
    few_slices: bool = False,
) -> DataFrame:
    """Return the first ``limit_fn(group_size)`` rows per group, with ``group_size`` and ``rank``.

    Slices entirely beyond the limit are pruned before their rows are sorted. The preconditions of
    :func:`with_running_totals` apply. Set ``few_slices`` if the total slice count stays small at
    any row count: slice sizes are then broadcast, so pruned rows are not shuffled either.
    """
    slice_sizes = df.groupBy(*keys, SLICE).count()
    group_window = Window.partitionBy(*keys)
    needed_slices = slice_sizes.select(
        *keys,
        SLICE,
        (F.sum("count").over(group_window.orderBy(SLICE)) - F.col("count")).alias(
            "_before"
        ),
        F.sum("count").over(group_window).alias("group_size"),
    ).filter(F.col("_before") < limit_fn(F.col("group_size")))
    rank_in_slice = F.row_number().over(
        Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    )
    return (
        df.join(
            F.broadcast(needed_slices) if few_slices else needed_slices, [*keys, SLICE]
        )
        .withColumn("rank", F.col("_before") + rank_in_slice)
        .filter(F.col("rank") <= limit_fn(F.col("group_size")))
        .drop(SLICE, "_before")
    )
