"""Storage layout of the data lake, and read access to its layers for reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import (
    ENTITIES,
    INGEST_DATE,
    LINEAGE_COLUMNS,
    Entity,
    with_lineage_schema,
)
from waybill.operators.rules import DUPLICATE, REASONS
from waybill.operators.skew import semi_join
from waybill.plans import star
from waybill.plans.journal import InputNotReady, RunJournal
from waybill.plans.layers import DerivedLayers, Layers
from waybill.sources import storage
from waybill.sources.control_log import ControlLog
from waybill.sources.dated_table import DatedTable, folder_dates
from waybill.sources.raw import raw_table, read_raw
from waybill.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

FOLDERS = ("landing", "raw", "processed", "quarantine", "curated", "control")

COUNTS_SCHEMA = """
    entity string, ingest_date date, raw_rows long, duplicates_removed long,
    quarantined_rows long, valid_rows long"""


@dataclass(frozen=True)
class Lake:
    """The folders of a lake, which may be in different buckets, and the entities it holds.

    ``control_dir`` stores job metadata: progress and row counts.
    """

    spark: SparkSession
    landing_dir: str
    raw_dir: str
    processed_dir: str
    quarantine_dir: str
    curated_dir: str
    control_dir: str
    entities: tuple[Entity, ...] = ENTITIES

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None, **overrides) -> Lake:
        """Return a lake with one folder per layer under ``root`` or this run's scratch space."""
        root = root or new_scratch_path(spark, "lake")
        return cls(
            spark,
            **{**{f"{name}_dir": f"{root}/{name}" for name in FOLDERS}, **overrides},
        )

    def raw(self, entity: Entity) -> DatedTable:
        return raw_table(self.spark, self.raw_dir, entity)

    def processed(self, entity: Entity) -> DatedTable:
        schema = with_lineage_schema(entity.typed_schema)
        return DatedTable(self.spark, f"{self.processed_dir}/{entity.name}", schema)

    def quarantine(self, entity: Entity) -> DatedTable:
        schema = f"{with_lineage_schema(entity.text_schema)}, {REASONS} string"
        return DatedTable(self.spark, f"{self.quarantine_dir}/{entity.name}", schema)

    def curated(self, table: str) -> DatedTable:
        return DatedTable(
            self.spark, f"{self.curated_dir}/{table}", star.CURATED_SCHEMAS[table]
        )

    def entity(self, name: str) -> Entity:
        return {entity.name: entity for entity in self.entities}[name]

    @property
    def journal(self) -> RunJournal:
        return RunJournal(self.spark, f"{self.control_dir}/journal")

    @property
    def counts(self) -> ControlLog:
        """The log of reconciled row counts per entity and ingest date."""
        folder = f"{self.control_dir}/counts"
        return ControlLog(self.spark, folder, COUNTS_SCHEMA, ("entity", INGEST_DATE))

    @property
    def contracts(self) -> ControlLog:
        """The log of the contract version and fields used to load each entity and ingest date."""
        schema = f"entity string, {INGEST_DATE} date, contract_version int, fields array<string>"
        folder = f"{self.control_dir}/contracts"
        return ControlLog(self.spark, folder, schema, ("entity", INGEST_DATE))


class StoredLayers(Layers):
    """Layers read from the tables that the lake's jobs have written.

    Reading a curated table warns about incomplete dates, and raises ``InputNotReady`` if no date
    has ever been curated, since an empty report could be mistaken for a valid result.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake

    def raw(self, entity: Entity) -> DataFrame:
        return read_raw(self._lake.spark, self._lake.raw_dir, entity)

    def processed(self, entity: Entity, lineage: bool = False) -> DataFrame:
        df = self._lake.processed(entity).read()
        return df if lineage else df.drop(*LINEAGE_COLUMNS)

    def quarantine(self, entity: Entity, lineage: bool = False) -> DataFrame:
        df = self._lake.quarantine(entity).read()
        return df if lineage else df.drop(*LINEAGE_COLUMNS)

    def verdicts(self, entity: Entity, keys_df: DataFrame) -> DataFrame:
        valid_df = self.processed(entity).selectExpr(
            entity.key, INGEST_DATE, f"'' AS {REASONS}"
        )
        results_df = valid_df.unionByName(
            self.quarantine(entity).select(valid_df.columns)
        )
        return semi_join(results_df, keys_df)

    def outcomes(self, entity: Entity) -> DataFrame:
        counts_df = self._lake.counts.latest().filter(F.col("entity") == entity.name)
        unpivot_sql = f"stack(2, '', valid_rows, '{DUPLICATE}', duplicates_removed)"
        rejected_groups = self.quarantine(entity).groupBy(INGEST_DATE, REASONS)
        return (
            rejected_groups.agg(F.count("*").alias("row_count"))
            .union(counts_df.selectExpr(INGEST_DATE, unpivot_sql))
            .filter("row_count > 0")
        )

    def dim_warehouse(self) -> DataFrame:
        return self._curated(star.DIM_WAREHOUSE)

    def dim_route(self) -> DataFrame:
        return self._curated(star.DIM_ROUTE)

    def facts(self) -> DataFrame:
        return self._curated(star.FACT_SHIPMENTS)

    def _curated(self, name: str) -> DataFrame:
        table = self._lake.curated(name)
        if not (self._finished_dates or folder_dates(table.spark, table.folder)):
            raise InputNotReady(f"no date has been curated into {table.folder}")
        return table.read()

    @cached_property
    def _finished_dates(self) -> list[date]:
        next_stages = self._lake.journal.due_stages()
        if pending_dates := sorted(
            str(day) for day, stage in next_stages.items() if stage
        ):
            logger.warning(
                "the curated layer is missing or outdated for %s",
                ", ".join(pending_dates),
            )
        return [day for day, stage in next_stages.items() if not stage]


def open_layers(spark: SparkSession, source: str | Layers) -> Layers:
    """Open a folder for reporting, or return ``source`` unchanged if it is a :class:`Layers`.

    A lake root is read from its stored tables, which is what scheduled reports should use. For a
    lake without a single root, pass its :class:`StoredLayers`. A raw folder is validated on the
    fly, which is useful for exploring an extract or testing rule changes.
    """
    if isinstance(source, Layers):
        return source
    lake = Lake.at(spark, source)
    if storage.exists(spark, lake.processed_dir):
        return StoredLayers(lake)
    return DerivedLayers(partial(read_raw, spark, source))
