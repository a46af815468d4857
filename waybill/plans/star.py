"""The star schema: two daily dimensions and the shipment fact table.

Warehouses and routes arrive as full snapshots every day, so every join here and downstream is on
the key *and* the ingest date. Joining on the key alone would multiply rows by the number of days.

A row released from quarantine, or validated against an earlier parent, has no parent on its own
ingest date. It falls back to the parent's latest earlier row, or else its first later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.entities import (
    INCIDENT_STATUSES,
    INGEST_DATE,
    ROUTES,
    SHIPMENTS,
    WAREHOUSES,
)
from waybill.functions.times import hours_between
from waybill.operators.shards import join_in_shards

DIM_WAREHOUSE = "dim_warehouse"
DIM_ROUTE = "dim_route"
FACT_SHIPMENTS = "fact_shipments"

# Each curated table has one row per processed row of its entity.
SOURCE_ENTITIES = {
    DIM_WAREHOUSE: WAREHOUSES,
    DIM_ROUTE: ROUTES,
    FACT_SHIPMENTS: SHIPMENTS,
}

# The published columns of each curated table; the first is its key within an ingest date.
CURATED_SCHEMAS = {
    DIM_WAREHOUSE: f"{WAREHOUSES.typed_schema}, ingest_date date",
    DIM_ROUTE: """
        route_id string, origin_warehouse_id string, origin_city string, origin_province string,
        destination_city string, destination_province string, distance_km double,
        expected_transit_hours int, carrier string, ingest_date date""",
    FACT_SHIPMENTS: """
        shipment_id string, order_id string, route_id string, customer_id string,
        origin_warehouse_id string, destination_city string, carrier string, service_level string,
        status string, planned_departure_ts timestamp, planned_delivery_ts timestamp,
        actual_departure_ts timestamp, actual_delivery_ts timestamp, num_packages int,
        total_weight_kg double, distance_km double, expected_transit_hours int, cost_eur double,
        delivery_delay_hours double, actual_transit_hours double, on_time boolean,
        is_incident boolean, ingest_date date, order_ingest_date date, route_ingest_date date""",
}

# Fact columns holding the ingest dates of the parent rows that each fact was built from.
PARENT_DATES = ("order_ingest_date", "route_ingest_date")

# The original ingest date of a parent row used as a fallback for another date.
SOURCE_INGEST_DATE = "_sent_on"

_ORDER_ATTRIBUTES = (
    "customer_id",
    "origin_warehouse_id",
    "destination_city",
    "service_level",
    "num_packages",
    "total_weight_kg",
)
_ROUTE_ATTRIBUTES = ("carrier", "distance_km", "expected_transit_hours")


def get_curated_columns(table: str) -> list[str]:
    """Return the column names of a curated table, in schema order."""
    return [column.split()[0] for column in CURATED_SCHEMAS[table].split(",")]


def join_same_day_parent(
    df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    *attributes: str,
    how: str = "inner",
) -> DataFrame:
    """Add attributes (SQL expressions) of the parent row with the same key and ingest date.

    The parent's key is its first column; ``foreign_key`` is the ``df`` column that references it.
    """
    return df.join(
        _build_parent_lookup(parent_df, foreign_key, *attributes),
        [foreign_key, INGEST_DATE],
        how,
    )


def join_route_snapshot(
    facts: DataFrame, routes: DataFrame, *attributes: str
) -> DataFrame:
    """Add attributes (SQL expressions) of the route snapshot row that each fact was built from."""
    lookup_df = routes.selectExpr(
        "route_id", f"{INGEST_DATE} AS route_ingest_date", *attributes
    )
    return facts.join(lookup_df, ["route_id", "route_ingest_date"])


def find_unmatched_keys(
    df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return the distinct (foreign key, ingest date) pairs that have no parent row.

    The foreign key column is renamed to match the parent's key.
    """
    keys_df = df.selectExpr(
        f"{foreign_key} AS {parent_df.columns[0]}", INGEST_DATE
    ).distinct()
    return keys_df.join(parent_df, keys_df.columns, "left_anti")


def find_fallback_parents(unmatched_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return a fallback parent row for each key and date from :func:`find_unmatched_keys`.

    Picks the latest earlier row, or else the first later one, and gives it the unmatched date.
    ``SOURCE_INGEST_DATE`` holds its original date, or null if the key has no row on any date.
    """
    fallback_window = Window.partitionBy(*unmatched_df.columns).orderBy(
        F.col(SOURCE_INGEST_DATE) > F.col(INGEST_DATE),
        F.abs(F.datediff(SOURCE_INGEST_DATE, INGEST_DATE)),
    )
    return (
        unmatched_df.join(
            history_df.withColumnRenamed(INGEST_DATE, SOURCE_INGEST_DATE),
            unmatched_df.columns[0],
            "left",
        )
        .withColumn("_choice", F.row_number().over(fallback_window))
        .filter("_choice = 1")
        .drop("_choice")
    )


def union_fallback_parents(parent_df: DataFrame, fallback_df: DataFrame) -> DataFrame:
    """Union parent rows with :func:`find_fallback_parents` rows, for one join on key and date."""
    return parent_df.withColumn(SOURCE_INGEST_DATE, F.col(INGEST_DATE)).unionByName(
        fallback_df
    )


def build_warehouse_dimension(warehouses: DataFrame) -> DataFrame:
    """Return processed warehouses without their lineage columns."""
    return warehouses.selectExpr(*get_curated_columns(DIM_WAREHOUSE))


def build_route_dimension(routes: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Enrich routes with their origin city and province, dropping routes without a warehouse."""
    origin_attributes = ("city AS origin_city", "province AS origin_province")
    enriched_df = join_same_day_parent(
        routes, "origin_warehouse_id", warehouses, *origin_attributes
    )
    return enriched_df.selectExpr(*get_curated_columns(DIM_ROUTE))


def shipment_facts(
    shipments: DataFrame, orders: DataFrame, routes: DataFrame, in_shards: bool = False
) -> DataFrame:
    """Enrich shipments with order and route attributes and compute the delivery measures.

    The joins also enforce both foreign keys, which saves two joins when the shipments have not had
    a referential integrity check yet. A measure is null if any timestamp it depends on is null.

    Args:
        in_shards: Limit each task to a few dates, so that writing the facts needs no further
            shuffle. Shipments and orders are measured eagerly, so they should be stored tables.
    """
    order_date_sql, route_date_sql = (
        f"{SOURCE_INGEST_DATE if SOURCE_INGEST_DATE in parent_df.columns else INGEST_DATE} AS {name}"
        for parent_df, name in zip((orders, routes), PARENT_DATES, strict=True)
    )
    with_route_df = join_same_day_parent(
        shipments, "route_id", routes, *_ROUTE_ATTRIBUTES, route_date_sql
    )
    if in_shards:
        lookup_df = _build_parent_lookup(
            orders, "order_id", *_ORDER_ATTRIBUTES, order_date_sql
        )
        enriched_df = join_in_shards(
            with_route_df, lookup_df, "order_id", sized_by=shipments
        )
    else:
        enriched_df = join_same_day_parent(
            with_route_df, "order_id", orders, *_ORDER_ATTRIBUTES, order_date_sql
        )
    measures = {
        "delivery_delay_hours": hours_between(
            "planned_delivery_ts", "actual_delivery_ts"
        ),
        "actual_transit_hours": hours_between(
            "actual_departure_ts", "actual_delivery_ts"
        ),
        "on_time": F.expr("actual_delivery_ts <= planned_delivery_ts"),
        "is_incident": F.col("status").isin(*INCIDENT_STATUSES),
    }
    return enriched_df.withColumns(measures).selectExpr(
        *get_curated_columns(FACT_SHIPMENTS)
    )


def _build_parent_lookup(
    parent_df: DataFrame, foreign_key: str, *attributes: str
) -> DataFrame:
    return parent_df.selectExpr(
        f"{parent_df.columns[0]} AS {foreign_key}", INGEST_DATE, *attributes
    )
