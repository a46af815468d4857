"""Landing to raw: store every record with its original string values and add lineage columns."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE, Entity
from waybill.functions.control_totals import null_values, value_chars
from waybill.operators.frames import union_entity_reports
from waybill.plans.journal import LOAD
from waybill.plans.lake import Lake
from waybill.plans.versions import record_versions, require_compatible_contracts
from waybill.session import map_concurrently
from waybill.sources.dated_table import folder_dates
from waybill.sources.landing import read_landing
from waybill.sources.line_archive import read_lines, restore_files

logger = logging.getLogger(__name__)


def list_landing_dates(lake: Lake) -> list[date]:
    """Return the sorted dates for which any entity has a landing folder."""
    folders = (f"{lake.landing_dir}/{entity.name}" for entity in lake.entities)
    return sorted(
        {day for folder in folders for day in folder_dates(lake.spark, folder)}
    )


def load_dates(
    lake: Lake,
    dates: Collection[date],
    batch_id: str | None = None,
    **reader_options: bool,
) -> dict[str, int]:
    """Overwrite the raw partitions for ``dates`` with the records from their landing files.

    All rows of a run share one load timestamp and one batch id, which is generated if not given.
    Each file holds a single date, so each task writes what it reads and no shuffle is needed.
    ``reader_options`` are passed to :func:`waybill.sources.landing.read_landing`.

    Returns:
        The row count per entity for those dates, read back from storage.
    """
    lineage_columns = {
        "_load_ts": F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "_batch_id": F.lit(batch_id or f"batch-{uuid.uuid4()}"),
    }

    def load_entity(entity: Entity) -> int:
        landing_df = read_landing(
            lake.spark, lake.landing_dir, entity, dates, **reader_options
        )
        lake.raw(entity).clustered().replace(
            landing_df.withColumns(lineage_columns), dates
        )
        return lake.raw(entity).read(dates).count()

    require_compatible_contracts(lake)
    with lake.journal.running(LOAD, dates):
        counts = map_concurrently(lake.spark, load_entity, lake.entities)
        record_versions(lake, dates)
    counts_by_name = {entity.name: row_count for entity, row_count in counts.items()}
    logger.info("loaded %d dates: %s", len(dates), counts_by_name)
    return counts_by_name


def loaded_files(lake: Lake) -> DataFrame:
    """Compute control totals per file in the raw layer, for reconciliation with the source."""

    def compute_totals(entity: Entity) -> DataFrame:
        return (
            lake.raw(entity)
            .read()
            .groupBy(
                INGEST_DATE,
                F.substring_index("_source_file", "/", -1).alias("file_name"),
                F.col("_batch_id").alias("batch_id"),
            )
            .agg(
                F.count("*").alias("raw_rows"), null_values(entity), value_chars(entity)
            )
        )

    return union_entity_reports(compute_totals, lake.entities)


def restore_lake_from_archive(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> Lake:
    """Restore a line archive into a lake's landing folder and return the lake."""
    lake = Lake.at(spark, lake_dir)
    restore_files(read_lines(spark, archive_dir), lake.landing_dir)
    return lake


def landing_to_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = "batch-test",
) -> DataFrame:
    """Load all archived landing files, including incomplete dates, and return per-file totals."""
    lake = restore_lake_from_archive(spark, data_dir, output_dir)
    load_dates(lake, list_landing_dates(lake), batch_id)
    return loaded_files(lake)
