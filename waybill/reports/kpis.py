"""The four headline KPIs. They count fact rows, so a shipment counts once per ingest date.

Facts are pre-aggregated by dimension key and date before each dimension join. This keeps the join
as small as the dimension and avoids skew from high-volume warehouses or routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE
from waybill.plans.lake import open_layers
from waybill.plans.star import join_same_day_parent
from waybill.reports.measures import incidents, on_time_deliveries, percentage


def kpi_carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, on-time rate, mean delay and mean cost per carrier, highest rate first.

    ``on_time_pct`` includes undelivered shipments in its denominator; ``on_time_pct_delivered``
    excludes them.
    """
    on_time_count = F.count_if("on_time")
    return (
        open_layers(spark, data_dir)
        .facts()
        .groupBy("carrier")
        .agg(
            F.count("*").alias("total_shipments"),
            on_time_deliveries(),
            percentage(on_time_count, F.count("*")).alias("on_time_pct"),
            percentage(on_time_count, F.count("on_time")).alias(
                "on_time_pct_delivered"
            ),
            F.round(F.avg("delivery_delay_hours"), 2).alias("avg_delay_hours"),
            F.round(F.avg("cost_eur"), 2).alias("avg_cost_eur"),
        )
        .orderBy(F.desc("on_time_pct"), "carrier")
    )


def kpi_warehouse_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incident rate per origin warehouse and city name, highest rate first."""
    layers = open_layers(spark, data_dir)
    daily_totals = layers.facts().groupBy("origin_warehouse_id", INGEST_DATE)
    daily_totals = daily_totals.agg(F.count("*").alias("shipments"), incidents())
    # Forward-fill, then back-fill: a recovered shipment's same-day snapshot may lack its warehouse.
    running_window = Window.partitionBy("origin_warehouse_id").orderBy(INGEST_DATE)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    city = F.coalesce(
        F.last("city", True).over(running_window),
        F.first("city", True).over(full_window),
    )
    return (
        join_same_day_parent(
            daily_totals,
            "origin_warehouse_id",
            layers.dim_warehouse(),
            "city",
            how="full",
        )
        .withColumn("warehouse_city", city)
        .filter("shipments IS NOT NULL")
        .groupBy("origin_warehouse_id", "warehouse_city")
        .agg(
            F.sum("shipments").alias("total_shipments"),
            F.sum("incidents").alias("incidents"),
        )
        .withColumn("incident_pct", percentage("incidents", "total_shipments"))
        .orderBy(F.desc("incident_pct"), "origin_warehouse_id", "warehouse_city")
    )


def kpi_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments by service level and status."""
    return (
        open_layers(spark, data_dir)
        .facts()
        .groupBy("service_level", "status")
        .agg(F.count("*").alias("shipments"))
        .orderBy("service_level", F.desc("shipments"), "status")
    )


def kpi_slowest_routes(
    spark: SparkSession, data_dir: str, top: int = 10, min_deliveries: int = 2
) -> DataFrame:
    """Return the top routes by mean delay. A change of cities or carrier counts as a new route."""
    layers = open_layers(spark, data_dir)
    daily_totals = (
        layers.facts()
        .filter("actual_delivery_ts IS NOT NULL")
        .groupBy("route_id", F.col("route_ingest_date").alias(INGEST_DATE))
        .agg(
            F.count("*").alias("deliveries"),
            F.count("actual_transit_hours").alias("timed"),
            F.sum("actual_transit_hours").alias("transit"),
            F.sum("expected_transit_hours").alias("expected"),
            F.sum("delivery_delay_hours").alias("delay"),
        )
    )

    def compute_mean(sum_col: str, count_col: str, decimals: int):
        return F.round(F.try_divide(F.sum(sum_col), F.sum(count_col)), decimals)

    route_cols = ("origin_city", "destination_city", "carrier")
    return (
        join_same_day_parent(daily_totals, "route_id", layers.dim_route(), *route_cols)
        .groupBy("route_id", *route_cols)
        .agg(
            F.sum("deliveries").alias("delivered_shipments"),
            compute_mean("transit", "timed", 1).alias("avg_transit_hours"),
            compute_mean("expected", "deliveries", 1).alias("expected_transit_hours"),
            compute_mean("delay", "deliveries", 2).alias("avg_delay_hours"),
        )
        .filter(F.col("delivered_shipments") >= min_deliveries)
        .orderBy(F.desc("avg_delay_hours"), "route_id", *route_cols)
        .limit(top)
    )
