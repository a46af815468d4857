"""Export the raw layer as landing files, for another system or to seed a test environment."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import ENTITIES, INGEST_DATE, Entity
from waybill.functions.control_totals import empty_values, null_values, value_chars
from waybill.operators.frames import union_entity_reports
from waybill.plans.lake import open_layers
from waybill.session import run_concurrently
from waybill.sources.landing import read_landing, write_landing
from waybill.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)


def export_entities(
    spark: SparkSession, entity_dfs: Mapping[Entity, DataFrame], landing_dir: str
) -> list[str]:
    """Write each entity's string-typed rows as landing files.

    Returns:
        The names of the entities skipped because they have no rows. No folder is created for them,
        since a reader could mistake an empty folder for a delivery.
    """

    def export_entity(entity: Entity) -> str | None:
        if entity_dfs[entity].isEmpty():
            logger.warning("%s has no rows and is not exported", entity.name)
            return entity.name
        write_landing(entity_dfs[entity], landing_dir, entity)
        return None

    return [
        name
        for name in run_concurrently(
            spark, [partial(export_entity, entity) for entity in entity_dfs]
        )
        if name
    ]


def compute_export_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the exported files back and compute control totals per entity and ingest date."""

    def compute_totals(entity: Entity) -> DataFrame:
        return (
            read_landing(spark, landing_dir, entity, multiline=True)
            .groupBy(INGEST_DATE)
            .agg(
                F.count("*").alias("row_count"),
                null_values(entity),
                empty_values(entity),
                value_chars(entity),
            )
        )

    return union_entity_reports(compute_totals)


def export_landing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all raw rows as landing files and return the control totals of the written files."""
    layers = open_layers(spark, data_dir)
    landing_dir = output_dir or new_scratch_path(spark, "export")
    export_entities(
        spark, {entity: layers.raw(entity) for entity in ENTITIES}, landing_dir
    )
    return compute_export_totals(spark, landing_dir)
