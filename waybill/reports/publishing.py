"""Publish the four KPI reports as CSV files from a lake's stored tables."""

from __future__ import annotations

import hashlib
import logging
import uuid
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE
from waybill.plans.catalog import register_lake
from waybill.plans.curate import STAR_ENTITIES
from waybill.plans.journal import LOAD
from waybill.plans.lake import Lake, StoredLayers
from waybill.reports import kpis
from waybill.session import map_concurrently
from waybill.sources.dated_table import folder_dates
from waybill.sources.landing import CSV_OPTIONS

logger = logging.getLogger(__name__)

REFUSED = "refused"
PARTIAL = "partial"
COMPLETE = "complete"

REPORTS = {
    "kpi_carrier_performance": kpis.kpi_carrier_performance,
    "kpi_warehouse_incidents": kpis.kpi_warehouse_incidents,
    "kpi_status_mix": kpis.kpi_status_mix,
    "kpi_slowest_routes": kpis.kpi_slowest_routes,
}


@dataclass(frozen=True)
class PublishResult:
    """A publish run's covered and pending dates, and its reports read back from the CSV files."""

    covered: list[date]
    pending: list[date]
    reports: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def status(self) -> str:
        return REFUSED if not self.covered else PARTIAL if self.pending else COMPLETE


class _CatalogLayers(StoredLayers):
    """Lake layers that read curated tables from the catalog, filtered to the given ingest dates."""

    def __init__(self, lake: Lake, database: str, dates: list[date]) -> None:
        super().__init__(lake)
        self._database, self._dates = database, dates

    def _curated(self, name: str) -> DataFrame:
        table = self._lake.spark.table(f"`{self._database}`.curated_{name}")
        return table.filter(F.col(INGEST_DATE).isin(self._dates))


def publish_kpis(
    lake: Lake, output_dir: str, database: str | None = None
) -> PublishResult:
    """Write each report for the curated dates to ``<output_dir>/<run>/<report>`` as one CSV file.

    Nothing is written if no date is curated. Dates that are processed but not curated, or are
    stale, are skipped with a warning. The curated tables are registered in ``database``, which
    defaults to a name derived from a hash of the curated directory path.
    """
    spark = lake.spark
    due_stages = lake.journal.due_stages()
    covered_dates = sorted(day for day, stage in due_stages.items() if stage is None)
    processed_dates = {day for day, stage in due_stages.items() if stage != LOAD}
    for entity in STAR_ENTITIES:
        processed_dates.update(folder_dates(spark, lake.processed(entity).folder))
    pending_dates = sorted(processed_dates.difference(covered_dates))
    if pending_dates:
        logger.warning(
            "not curated, and in no report: %s", ", ".join(map(str, pending_dates))
        )
    if not covered_dates:
        logger.error(
            "refusing to report: no date has been curated into %s", lake.curated_dir
        )
        return PublishResult(covered_dates, pending_dates)

    database = (
        database
        or f"waybill_{hashlib.sha256(lake.curated_dir.encode()).hexdigest()[:12]}"
    )
    register_lake(lake, database, ["curated"])
    layers = _CatalogLayers(lake, database, covered_dates)
    run_dir = f"{output_dir}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"

    def publish_report(name: str) -> DataFrame:
        # Reports are small (a row per carrier, warehouse or label), so write one sorted file.
        report = REPORTS[name](spark, layers)
        report.coalesce(1).write.options(**CSV_OPTIONS, lineSep="\n").csv(
            f"{run_dir}/{name}"
        )
        reader = spark.read.options(**CSV_OPTIONS, multiLine=True, lineSep="\n")
        return reader.csv(f"{run_dir}/{name}", report.schema)

    return PublishResult(
        covered_dates, pending_dates, map_concurrently(spark, publish_report, REPORTS)
    )
