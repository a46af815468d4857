"""Shard rows by ingest date and key once, so that later steps can reuse the partitioning."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE
from waybill.operators.frames import union_all
from waybill.operators.skew import build_hot_key_filter

SHARD = "_shard"

# Rows per shard. Use one shard per core as long as each stays within these bounds.
_MIN_ROWS, _MAX_ROWS = 10_000, 1_000_000

# Each task sorts its shard, and spills to disk if the shard does not fit in memory.
_MAX_BYTES = 128 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Evenly sized shards that each cover few dates and co-locate rows with the same date and key.

    Dates map to consecutive ranges proportional to their size in bytes, and a key's hash gives its
    offset within the range. Small dates therefore share a shard, while a large date spans many.
    """

    count: int
    number: Column

    @classmethod
    def of(cls, df: DataFrame, key: str, *other_dfs: DataFrame) -> ShardLayout:
        """Eagerly measure each ingest date and size the shards to fit ``df`` and ``other_dfs``."""
        row_sizes = union_all(
            side.select(INGEST_DATE, _estimate_row_bytes(side))
            for side in (df, *other_dfs)
        )
        date_stats = (
            row_sizes.groupBy(INGEST_DATE)
            .agg(F.count("*"), F.sum("bytes"))
            .dropna()
            .collect()
        )
        bytes_by_date = {day: size for day, _, size in sorted(date_stats)}
        total_bytes = sum(bytes_by_date.values())
        cores = df.sparkSession.sparkContext.defaultParallelism
        row_count = sum(count for _, count, _ in date_stats)
        min_shards = math.ceil(max(row_count / _MAX_ROWS, total_bytes / _MAX_BYTES))
        num_shards = max(min_shards, min(cores, row_count // _MIN_ROWS))
        if num_shards <= 1:
            return cls(1, F.lit(0))
        ranges_sql = ", ".join(
            f"DATE '{day}', named_struct('start', {end - size}L, 'size', {size}L)"
            for (day, size), end in zip(
                bytes_by_date.items(), accumulate(bytes_by_date.values()), strict=True
            )
        )
        byte_range = F.expr(f"map({ranges_sql})[{INGEST_DATE}]")
        offset = byte_range["start"] + F.pmod(F.xxhash64(key), byte_range["size"])
        return cls(
            num_shards,
            F.coalesce((offset / total_bytes * num_shards).cast("int"), F.lit(0)),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows using ``SHARD`` as the partition ID.

        The result can be grouped or joined on keys that include ``SHARD`` without another shuffle.
        """
        return df.repartitionById(self.count, SHARD)


def join_in_shards(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join on ``key`` and the ingest date, leaving few dates in each output partition.

    A single shuffle of ``df`` then serves both the join and a date-partitioned write. ``lookup_df``
    must have at most one row per key and date, and ``how`` must be an inner, left, semi or anti
    join. Both sides are measured eagerly. A shard cannot be split, so rows with hot keys are joined
    and rebalanced separately.

    Args:
        sized_by: The source of ``df``, to measure instead when ``df`` is expensive to compute.
    """
    join_keys = [INGEST_DATE, key]
    if how in ("left_semi", "left_anti"):
        # Spark would push these joins below the repartition, adding a separate shuffle.
        lookup_keys = lookup_df.selectExpr(*join_keys, "true AS _found")
        flagged_df = join_in_shards(df, lookup_keys, key, "left", sized_by)
        return flagged_df.filter(F.isnull("_found") == (how == "left_anti")).drop(
            "_found"
        )
    sizing_df = df if sized_by is None else sized_by
    layout = ShardLayout.of(sizing_df, key, lookup_df)
    if layout.count == 1:
        # Spark drops a constant shard from the join keys, and may then reshuffle the rows.
        return df.join(lookup_df, join_keys, how).coalesce(1)
    is_hot = build_hot_key_filter(sizing_df, key)
    left, right = (
        layout.deal(side.withColumn(SHARD, layout.number))
        for side in (df if is_hot is None else df.filter(~is_hot), lookup_df)
    )
    joined_df = left.join(right.hint("merge"), [*join_keys, SHARD], how).drop(SHARD)
    if is_hot is None:
        return joined_df
    hot_df = df.filter(is_hot).join(lookup_df.filter(is_hot), join_keys, how)
    return joined_df.unionByName(hot_df.hint("rebalance", INGEST_DATE))


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a flat row's in-memory size: eight bytes per column plus its string lengths."""
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    lengths = (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols)
    return sum(lengths, F.lit(8 * len(df.columns)).cast("long")).alias("bytes")
