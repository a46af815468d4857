"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import cache, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.entities import ENTITIES, INGEST_DATE, Entity

_COPIES_PER_TASK = 10_000


@cache
def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema, in order."""
    return tuple(StructType.fromDDL(schema).names)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a ``label_column`` that holds each one's name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def union_entity_reports(
    build_report: Callable[[Entity], DataFrame], entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Build one report per entity and union them, prepending an ``entity`` column."""
    return union_with_label(
        "entity", {entity.name: build_report(entity) for entity in entities}
    )


def collect_ingest_dates(*dfs: DataFrame) -> list[date]:
    """Return the sorted distinct ingest dates across ``dfs``. Collects at most one row per day."""
    dates_df = union_all(df.select(INGEST_DATE) for df in dfs).distinct()
    return sorted(row[0] for row in dates_df.collect())


def last_ingest_date(df: DataFrame) -> date | None:
    """Return the latest ingest date, or None if ``df`` is empty."""
    return df.agg(F.max(INGEST_DATE)).first()[0]


def split_date_batches(dates: Sequence[date], max_batches: int) -> list[list[date]]:
    """Split sorted dates into at most ``max_batches`` non-empty batches of roughly equal length."""
    boundaries = [len(dates) * index // max_batches for index in range(max_batches + 1)]
    return [
        list(dates[start:end]) for start, end in pairwise(boundaries) if start < end
    ]


def batch_dates_by_size(
    size_by_date: Mapping[date, int], max_size: float
) -> list[list[date]]:
    """Group dates in ascending order into batches with a total size of at most ``max_size``.

    Always returns at least one batch. Only a single-date batch may exceed the limit.
    """
    batches, batch_size = [[]], 0
    for day, size in sorted(size_by_date.items()):
        if batches[-1] and batch_size + size > max_size:
            batches.append([])
            batch_size = 0
        batches[-1].append(day)
        batch_size += size
    return batches


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by the value in ``count_column``, splitting large counts across tasks."""
    chunks_df = (
        df.where(F.col(count_column) > 0)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), count_column, F.lit(_COPIES_PER_TASK))),
        )
        .repartition(*df.columns, "_first")
    )
    chunk_end = F.least(F.col("_first") + (_COPIES_PER_TASK - 1), count_column)
    return chunks_df.withColumn(
        "_copy", F.explode(F.sequence("_first", chunk_end))
    ).drop("_first", "_copy", count_column)
