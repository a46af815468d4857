"""Mitigate data skew caused by hot keys or heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with at most this many rows is small enough for a single task.
HOT_KEY_ROW_THRESHOLD = 50_000

_NUM_HASH_BUCKETS = 1 << 16
_HOT_FACTOR = 4


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for a join on that key whose other side may be skewed.

    A plain ``groupBy`` would pass its partitioning on to the join, but adaptive query execution
    splits a hot key only if both sides are freshly shuffled. Also grouping by the key hash forces that.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns. Deduplicate ``df`` first.

    Spark cannot split a hot key on the right side of a semi join, so ``keys_df`` is deduplicated.
    """
    return df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(df.columns)


def build_hot_key_filter(
    df: DataFrame, key: str, max_rows: int = HOT_KEY_ROW_THRESHOLD
) -> Column | None:
    """Build a predicate matching all hot keys with few false positives, or None if no key is hot.

    Rows are counted per hash bucket of their key, so neither the counts nor the predicate grow with
    the table. A bucket is hot if it exceeds both ``max_rows`` and several times the mean bucket size.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_NUM_HASH_BUCKETS))
    sizes = df.groupBy(bucket.alias("bucket")).count().toArrow().to_pydict()
    threshold = max(max_rows, _HOT_FACTOR * sum(sizes["count"]) / _NUM_HASH_BUCKETS)
    hot_buckets = [
        bucket_id
        for bucket_id, size in zip(sizes["bucket"], sizes["count"], strict=True)
        if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so it sends every duplicate of a row to the
    one task that holds its state. Running this first reduces thousands of duplicates to one.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
