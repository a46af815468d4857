"""Shared helpers for corpus operators: document selection, group statistics and staging.

A *document* is a row with an integer ``doc_id`` and a ``text``. Ids are expected to be unique. When
rows must be deduplicated by id, the row with the longest text is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.session import default_settings
from waybill.sources.scratch import staging

Stage = Callable[[DataFrame], DataFrame]

# A step's shuffle files are never read again once it is staged, so delete them without waiting for
# JVM garbage collection. Otherwise a job's disk usage is the sum of its steps, not their maximum.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame in shared storage until the context exits."""
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF), staging(spark) as stage:
        yield stage


def shuffle_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Inner join with a sort-merge hint, so neither side is broadcast through the driver.

    Spark decides to broadcast based on file size, which is a poor estimate for rows exploded after
    the scan or for highly compressible text: these can be hundreds of times larger in memory.
    """
    return left.join(right.hint("merge"), join_key)


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id and ``text``, dropping null ids and replacing null texts with empty strings."""
    df = docs.select(
        F.col(id_column).cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return df.filter(F.col(id_column).isNotNull())


def precedence(text: Column) -> Column:
    """Return a sort key (byte length, then hash) for deduplicating by id; the highest is kept."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(
        F.octet_length(text).alias("length"), F.xxhash64(text).alias("hash")
    )


def select_documents(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return each document's full row once per occurrence of its ``doc_id`` in ``selected_ids``."""
    df = docs.select("doc_id", F.struct("*").alias("row"))
    df = shuffle_join(df, selected_ids.groupBy("doc_id").count(), "doc_id")
    dedup_window = Window.partitionBy("doc_id").orderBy(
        precedence(F.col("row.text")).desc()
    )
    return (
        df.withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select("row", F.explode(F.sequence(F.lit(1), "count")))
        .select("row.*")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_group_stats(df: DataFrame, keys: Sequence[str], member: Column) -> DataFrame:
    """Add ``group_first`` (the minimum ``member`` of each row's group) and ``group_size``.

    Groups are salted by member and pre-aggregated before the shuffle, so even a heavily skewed
    group is spread across all tasks. Adaptive query execution would miss this skew: it uses
    compressed sizes, and repeated long keys compress to almost nothing. ``df`` is read twice, and
    keys must not be null.
    """
    salt = F.pmod(F.xxhash64(member), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("salt", salt)
    group_window = Window.partitionBy(*keys)
    stats = (
        salted.groupBy(*keys, "salt")
        .agg(F.min(member).alias("least"), F.count("*").alias("members"))
        .select(
            *keys,
            "salt",
            F.min("least").over(group_window).alias("group_first"),
            F.sum("members").over(group_window).alias("group_size"),
        )
        .filter("group_size > 1")
    )
    singleton_defaults = {
        "group_first": F.coalesce("group_first", member),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return (
        salted.join(stats, [*keys, "salt"], "left")
        .withColumns(singleton_defaults)
        .drop("salt")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it, even inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
