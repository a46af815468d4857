"""Incrementally copy complete deliveries from the drop folder to the landing zone."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import ENTITIES, INGEST_DATE
from waybill.operators.frames import create_literal_df
from waybill.sources.dated_table import date_folder
from waybill.sources.files import copy_files, find_files, list_files
from waybill.sources.landing import IncompleteDelivery, missing_entities
from waybill.sources.manifests import MANIFEST_FOLDER, parse_manifest_date
from waybill.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class UploadReport:
    """Summary of an upload.

    Attributes:
        files: ``object_key``, ``ingest_date``, ``size_bytes`` and ``action`` of each file.
        refused: The missing entities for each rejected date.
    """

    files: DataFrame
    uploaded: int
    skipped: int
    refused: dict[date, list[str]]


def upload_date(
    spark: SparkSession, day: date, drop_dir: str, landing_dir: str
) -> UploadReport:
    """Upload one date, or raise :class:`IncompleteDelivery` without copying any files."""
    report = upload_dates(spark, [day], drop_dir, landing_dir)
    if report.refused:
        raise IncompleteDelivery(day, report.refused[day])
    return report


def upload_dates(
    spark: SparkSession,
    dates: Collection[date],
    drop_dir: str,
    landing_dir: str,
    manifest_index: DataFrame | None = None,
) -> UploadReport:
    """Copy each complete date's files and manifests to the landing zone, keeping relative paths.

    Files that already exist with the same size are skipped, so reruns are idempotent and cheap.
    Listing and copying run on the executors.

    Args:
        manifest_index: Maps each manifest ``file_name`` to its ``ingest_date``, for sources whose
            file names do not include the date.
    """
    missing_by_date = {
        day: missing
        for day in dates
        if (missing := missing_entities(spark, drop_dir, day))
    }
    for day, missing in missing_by_date.items():
        logger.error("refusing %s: no files of %s", day, ", ".join(missing))
    complete_dates = [day for day in dates if day not in missing_by_date]

    # Materialize before copying, or a retried task would see the copied files as already uploaded.
    files_df = materialize(
        _plan_upload_actions(
            spark, complete_dates, drop_dir, landing_dir, manifest_index
        )
    )
    totals = files_df.agg(
        F.count_if(F.col("action") == "uploaded").alias("uploaded"),
        F.count_if(F.col("action") == "skipped").alias("skipped"),
        F.collect_set(F.when(_is_manifest(), F.col(INGEST_DATE))).alias(
            "dates_with_manifest"
        ),
    ).first()
    for day in sorted(set(complete_dates) - set(totals.dates_with_manifest)):
        logger.warning("%s has no manifest; uploading without one", day)
    if totals.uploaded:
        copy_files(files_df.filter("action = 'uploaded'"), drop_dir, landing_dir)
    logger.info("uploaded %d files, skipped %d", totals.uploaded, totals.skipped)
    return UploadReport(files_df, totals.uploaded, totals.skipped, missing_by_date)


def _is_manifest():
    return F.col("object_key").startswith(f"{MANIFEST_FOLDER}/")


def _plan_upload_actions(
    spark: SparkSession,
    dates: list[date],
    drop_dir: str,
    landing_dir: str,
    manifest_index: DataFrame | None,
) -> DataFrame:
    """Return the drop folder's files for the given dates, each marked to upload or skip.

    The landing zone holds the full history, so look up only these files instead of listing it.
    """
    partition_date = F.regexp_extract(
        "object_key", f"/{INGEST_DATE}=([^/]+)/", 1
    ).try_cast("date")
    folders = [date_folder(entity.name, day) for entity in ENTITIES for day in dates]
    source_df = (
        _list_folder_files(spark, folders, drop_dir)
        .withColumn(INGEST_DATE, partition_date)
        .unionByName(_manifests(spark, dates, drop_dir, manifest_index))
    )
    existing_df = find_files(source_df, landing_dir).withColumnRenamed(
        "size_bytes", "landed_bytes"
    )
    is_unchanged = F.col("landed_bytes") == F.col("size_bytes")
    action = F.when(is_unchanged, "skipped").otherwise("uploaded").alias("action")
    joined_df = source_df.join(existing_df, "object_key", "left")
    return joined_df.select("object_key", INGEST_DATE, "size_bytes", action)


def _manifests(
    spark: SparkSession,
    dates: list[date],
    drop_dir: str,
    manifest_index: DataFrame | None,
) -> DataFrame:
    """Find the drop folder's manifests for the given dates, listing only if there is no index."""
    date_filter = F.col(INGEST_DATE).isin(dates)
    if manifest_index is None:
        files_df = _list_folder_files(spark, [MANIFEST_FOLDER], drop_dir)
        return files_df.withColumn(
            INGEST_DATE, parse_manifest_date(F.col("object_key"))
        ).filter(date_filter)
    keys_df = manifest_index.filter(date_filter).selectExpr(
        f"concat('{MANIFEST_FOLDER}/', file_name) AS object_key", INGEST_DATE
    )
    return find_files(keys_df, drop_dir).join(keys_df, "object_key")


def _list_folder_files(spark: SparkSession, folders: list[str], root: str) -> DataFrame:
    return list_files(
        create_literal_df(spark, [(folder,) for folder in folders], "folder string"),
        root,
    )
