"""Read and restore landing files archived as Parquet tables with one row per line."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import (
    DELIVERY_EVENTS,
    ENTITIES,
    INGEST_DATE,
    ORDERS,
    ROUTES,
    WAREHOUSES,
    Entity,
)
from waybill.functions.text import decode_path
from waybill.operators.frames import create_literal_df, union_entity_reports
from waybill.sources import storage
from waybill.sources.dated_table import date_folder, date_folders, folder_dates
from waybill.sources.files import list_files, write_files
from waybill.sources.landing import read_landing
from waybill.sources.scratch import new_scratch_path

LINE_SCHEMA = "file_name string, entity string, ingest_date date, line_no bigint, line_text string"
FILE_KEY = ["entity", INGEST_DATE, "file_name"]

# Master data snapshots and incremental feeds are archived separately.
_MASTER_ARCHIVE_FILE = "landing_master_lines.parquet"
_FEED_ARCHIVE_FILE = "landing_feed_lines.parquet"

_ROW_COUNTER_BITS = 33


def read_lines(
    spark: SparkSession, source_dir: str, entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Read the lines of the given entities' files from an archive or a landing directory.

    ``line_no`` orders the lines within a file, but is only guaranteed consecutive in an archive.
    """
    if not _is_archive(spark, source_dir):
        return union_entity_reports(
            partial(_read_landing_lines, spark, source_dir), entities
        )
    tables = {
        entity.name: (
            _MASTER_ARCHIVE_FILE
            if entity in (WAREHOUSES, ROUTES)
            else _FEED_ARCHIVE_FILE
        )
        for entity in entities
    }
    paths = sorted({f"{source_dir}/{table}" for table in tables.values()})
    return (
        spark.read.schema(LINE_SCHEMA)
        .parquet(*paths)
        .filter(F.col("entity").isin(*tables))
    )


def get_file_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ``size_bytes`` for each archived or landing file. Landing files are not opened."""
    if _is_archive(spark, source_dir):
        size = F.sum(F.octet_length("line_text") + 1).alias("size_bytes")
        return read_lines(spark, source_dir).groupBy(*FILE_KEY).agg(size)
    partition_dirs = [
        (date_folder(entity.name, day),)
        for entity in ENTITIES
        for day in folder_dates(spark, f"{source_dir}/{entity.name}")
    ]
    path_parts = F.split("object_key", "/")
    return list_files(
        create_literal_df(spark, partition_dirs, "folder string"), source_dir
    ).select(
        path_parts[0].alias("entity"),
        F.substring_index(path_parts[1], "=", -1).cast("date").alias(INGEST_DATE),
        path_parts[2].alias("file_name"),
        "size_bytes",
    )


def lines_to_file_chunks(lines: DataFrame) -> DataFrame:
    """Convert lines to the file chunks expected by :func:`waybill.sources.files.write_files`."""
    return lines.selectExpr(
        f"concat(entity, '/{INGEST_DATE}=', string({INGEST_DATE}), '/', file_name) AS object_key",
        "line_no AS position",
        r"coalesce(concat(line_text, '\n'), '') AS text",
    )


def restore_files(lines: DataFrame, landing_dir: str) -> None:
    """Rebuild the original landing files from their lines."""
    write_files(lines_to_file_chunks(lines), landing_dir)


def read_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and read the archived order files, mapping columns by position."""
    return _restore_and_read(spark, data_dir, ORDERS)


def read_landing_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and read the archived event files. Malformed lines yield all-null fields."""
    return _restore_and_read(spark, data_dir, DELIVERY_EVENTS)


def _is_archive(spark: SparkSession, source_dir: str) -> bool:
    return storage.exists(spark, f"{source_dir}/{_FEED_ARCHIVE_FILE}")


def _read_landing_lines(
    spark: SparkSession, landing_dir: str, entity: Entity
) -> DataFrame:
    entity_dir = f"{landing_dir}/{entity.name}"
    paths = date_folders(spark, entity_dir)
    if not paths:
        return create_literal_df(spark, [], LINE_SCHEMA).drop("entity")
    reader = spark.read.schema(f"value string, {INGEST_DATE} date").option(
        "basePath", entity_dir
    )
    # Large files are read in splits, so order lines by split offset and then by row counter.
    row_in_task = F.monotonically_increasing_id().bitwiseAND(
        (1 << _ROW_COUNTER_BITS) - 1
    )
    split_offset_kib = F.expr("_metadata.file_block_start DIV 1024")
    return reader.text(paths).select(
        decode_path(F.col("_metadata.file_name")).alias("file_name"),
        INGEST_DATE,
        (F.shiftleft(split_offset_kib, _ROW_COUNTER_BITS) + row_in_task).alias(
            "line_no"
        ),
        F.col("value").alias("line_text"),
    )


def _restore_and_read(
    spark: SparkSession, archive_dir: str, entity: Entity
) -> DataFrame:
    landing_dir = new_scratch_path(spark, "landing")
    restore_files(read_lines(spark, archive_dir, [entity]), landing_dir)
    return read_landing(spark, landing_dir, entity).select(
        *entity.field_names,
        INGEST_DATE,
        F.substring_index("_source_file", "/", -3).alias("source_file"),
    )
