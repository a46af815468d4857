"""Consumer-facing views of the lake's main tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.entities import (
    DELIVERY_EVENTS,
    ENTITIES,
    INGEST_DATE,
    ORDERS,
    SHIPMENTS,
    Entity,
)
from waybill.operators.frames import union_entity_reports
from waybill.operators.rules import REASONS
from waybill.plans.lake import Lake, open_layers
from waybill.plans.layers import Layers
from waybill.session import map_concurrently


def dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's valid, typed warehouses, including inactive ones."""
    return open_layers(spark, data_dir).dim_warehouse()


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's valid routes, with the city and province of that day's origin warehouse."""
    return open_layers(spark, data_dir).dim_route()


def processed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed orders of valid warehouses, one per id and date, with the source file."""
    return _with_source_file(open_layers(spark, data_dir), ORDERS)


def processed_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed shipments of valid orders and routes, with the source file."""
    return _with_source_file(open_layers(spark, data_dir), SHIPMENTS)


def processed_delivery_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed events of valid shipments, with the source file."""
    return _with_source_file(open_layers(spark, data_dir), DELIVERY_EVENTS)


def quarantine_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a raw folder's rejected rows to the quarantine tables and list every stored row."""
    layers = open_layers(spark, data_dir)
    lake = Lake.at(spark, output_dir)

    def write_quarantine(entity: Entity) -> DataFrame:
        lake.quarantine(entity).create(layers.quarantine(entity, lineage=True))
        return (
            lake.quarantine(entity)
            .read()
            .selectExpr(
                INGEST_DATE,
                f"{entity.key} AS record_key",
                "_source_file AS source_file",
                REASONS,
            )
        )

    return union_entity_reports(map_concurrently(spark, write_quarantine, ENTITIES).get)


def _with_source_file(layers: Layers, entity: Entity) -> DataFrame:
    return layers.processed(entity, lineage=True).selectExpr(
        *entity.field_names, INGEST_DATE, "_source_file AS source_file"
    )
