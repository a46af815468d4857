"""Roll out version 2 of the shipments contract, which adds the optional loading ``dock`` field."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from waybill.entities import INGEST_DATE, SHIPMENTS, Entity, Field
from waybill.plans.curate import STAR_ENTITIES
from waybill.plans.lake import Lake
from waybill.plans.load import load_dates
from waybill.plans.validate import validate_dates
from waybill.plans.versions import read_versioned
from waybill.sources.dated_table import folder_dates
from waybill.sources.line_archive import read_lines, restore_files

SHIPMENTS_WITH_DOCK = SHIPMENTS.next_version(Field("dock", required=False))


def with_entity_contract(lake: Lake, entity: Entity) -> Lake:
    """Return a copy of ``lake`` that reads and writes ``entity`` with its contract version."""
    entities = (
        entity if existing.name == entity.name else existing
        for existing in lake.entities
    )
    return replace(lake, entities=tuple(entities))


def contract_version_upgrade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_dates: int = 2,
) -> DataFrame:
    """Load an archive into one table: the first dates without ``dock``, and the rest with it."""
    lake = Lake.at(spark, output_dir, entities=STAR_ENTITIES)
    restore_files(read_lines(spark, data_dir, lake.entities), lake.landing_dir)
    dates = folder_dates(spark, f"{lake.landing_dir}/{SHIPMENTS.name}")
    dates_by_contract = {
        SHIPMENTS: dates[:old_dates],
        SHIPMENTS_WITH_DOCK: dates[old_dates:],
    }
    for contract, contract_dates in dates_by_contract.items():
        if contract_dates:
            load_dates(with_entity_contract(lake, contract), contract_dates)
            validate_dates(with_entity_contract(lake, contract), contract_dates)
    return read_versioned(lake, SHIPMENTS_WITH_DOCK).select(
        "shipment_id",
        INGEST_DATE,
        "contract_version",
        "order_id",
        "status",
        "cost_eur",
        "dock",
    )
