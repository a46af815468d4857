"""The raw layer: source records stored as unmodified strings, with lineage columns.

Two directory layouts are supported. The loader writes ``<entity>/ingest_date=<day>/`` partitions.
An extract, such as history from another system, has one ``raw_<entity>.parquet`` table per entity.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import (
    ENTITIES,
    INGEST_DATE,
    LINEAGE_COLUMNS,
    Entity,
    with_lineage_schema,
)
from waybill.operators.frames import collect_ingest_dates
from waybill.sources import storage
from waybill.sources.dated_table import DatedTable, folder_dates


def raw_schema(entity: Entity) -> str:
    """Return the DDL schema of an entity's raw table."""
    return with_lineage_schema(entity.text_schema)


def raw_table(spark: SparkSession, raw_dir: str, entity: Entity) -> DatedTable:
    """Return the date-partitioned table that the loader writes an entity to."""
    return DatedTable(spark, f"{raw_dir}/{entity.name}", raw_schema(entity))


def read_raw(
    spark: SparkSession,
    raw_dir: str,
    entity: Entity,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Read an entity's raw rows from either layout, optionally filtered to the given dates."""
    extract_path = _extract_path(raw_dir, entity)
    if storage.exists(spark, extract_path):
        date_col = F.col(INGEST_DATE)
        # Always filter nulls: joins would add this filter to only some scans, preventing shuffle reuse.
        date_filter = (
            date_col.isNotNull()
            if dates is None
            else date_col.isNotNull() & date_col.isin(list(dates))
        )
        return (
            spark.read.schema(raw_schema(entity))
            .parquet(extract_path)
            .filter(date_filter)
        )
    table = raw_table(spark, raw_dir, entity)
    if (dates is None or dates) and not storage.exists(spark, table.folder):
        raise FileNotFoundError(f"{raw_dir} holds no raw {entity.name}")
    return table.read(dates)


def stream_raw(spark: SparkSession, raw_dir: str, entity: Entity) -> DataFrame:
    """Stream an entity's raw rows as files arrive under ``<entity>/``."""
    # Declare the date last, which is where Spark puts it when it is a partition column.
    lineage_schema = ", ".join(f"{name} string" for name in LINEAGE_COLUMNS)
    reader = spark.readStream.schema(
        f"{entity.text_schema}, {lineage_schema}, {INGEST_DATE} date"
    )
    df = reader.parquet(f"{raw_dir}/{entity.name}")
    return df.selectExpr(*entity.field_names, INGEST_DATE, *LINEAGE_COLUMNS)


def list_ingest_dates(
    spark: SparkSession, raw_dir: str, entities: Iterable[Entity] = ENTITIES
) -> list[date]:
    """Return the sorted ingest dates on which any of the entities was loaded.

    Only extracts need a scan; for loader tables, the dates come from partition directory names.
    """
    dates, dfs_to_scan = set(), []
    for entity in entities:
        partition_dates = folder_dates(spark, raw_table(spark, raw_dir, entity).folder)
        if partition_dates and not storage.exists(
            spark, _extract_path(raw_dir, entity)
        ):
            dates.update(partition_dates)
        else:
            dfs_to_scan.append(read_raw(spark, raw_dir, entity))
    return sorted(
        dates.union(collect_ingest_dates(*dfs_to_scan) if dfs_to_scan else [])
    )


def _extract_path(raw_dir: str, entity: Entity) -> str:
    return f"{raw_dir}/raw_{entity.name}.parquet"
