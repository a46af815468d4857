"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Here values are counted
before the shuffle, cumulative counts are computed per slice, and a percentile is an ordinary
aggregate over the cumulative counts::

    ranked = with_cumulative_counts(value_counts(df, ["route_id"], "hours"), ["route_id"])
    ranked.groupBy("route_id").agg(percentile(0.9))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.ordering import SLICE, with_running_totals
from waybill.operators.skew import build_lookup_table
from waybill.sources.scratch import materialize

VALUE = "value"
FREQUENCY = "frequency"

# Column holding the number of values in the group, added by with_cumulative_counts.
GROUP_SIZE = "_rank_total"

# A slice spans about 0.4% of its values' magnitude, regardless of unit or distribution.
_SLICES_PER_LOG_UNIT = 256


def value_counts(
    df: DataFrame, keys: Sequence[str], value: Column | str, *aggregates: Column
) -> DataFrame:
    """Materialize each group's distinct non-null ``VALUE``s with their ``FREQUENCY``."""
    counts = df.withColumn(VALUE, F.col(value) if isinstance(value, str) else value)
    counts = counts.groupBy(*keys, VALUE).agg(
        F.count("*").alias(FREQUENCY), *aggregates
    )
    return materialize(counts.filter(F.col(VALUE).isNotNull()))


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative counts to :func:`value_counts` for :func:`value_at_rank` and :func:`percentile`."""
    log_bucket = F.floor(F.log1p(F.abs(VALUE)) * _SLICES_PER_LOG_UNIT)
    sliced = counts.withColumn(SLICE, F.signum(VALUE).cast("long") * log_bucket)
    return with_running_totals(sliced, keys, [VALUE], _rank=F.col(FREQUENCY))


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate for the group's value at a 1-based ascending rank."""
    return F.min(F.when(F.col("_rank") >= rank, F.col(VALUE)))


def percentile(share: float) -> Column:
    """Return an aggregate that interpolates linearly at the 0-based position ``share * (n - 1)``."""
    position = (F.col(GROUP_SIZE) - 1) * share
    lower = value_at_rank(F.floor(position) + 1)
    upper = value_at_rank(F.ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - F.floor(position))


def mean_value() -> Column:
    """Return an aggregate for the frequency-weighted mean of the values."""
    return F.sum(F.col(VALUE) * F.col(FREQUENCY)) / F.sum(FREQUENCY)


def compute_median_and_mad(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``size``, ``median`` and median absolute deviation per group of :func:`value_counts`."""
    medians = build_lookup_table(
        with_cumulative_counts(counts, keys), keys, percentile(0.5).alias("median")
    )
    deviations = counts.join(medians, list(keys)).withColumn(
        VALUE, F.abs(F.col(VALUE) - F.col("median"))
    )
    return (
        with_cumulative_counts(materialize(deviations), keys)
        .groupBy(*keys, "median")
        .agg(F.sum(FREQUENCY).alias("size"), percentile(0.5).alias("spread"))
    )
