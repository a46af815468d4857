"""Carrier and route performance reports, based on the latest fact row for each shipment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.entities import ATTEMPT_EVENTS, DELIVERY_EVENTS, ROUTES
from waybill.functions.text import normalize_place_name
from waybill.functions.times import to_utc_date
from waybill.operators.percentiles import (
    FREQUENCY,
    percentile,
    with_cumulative_counts,
    value_counts,
)
from waybill.operators.scans import SCAN_COLUMNS, parse_valid_scans
from waybill.plans.lake import open_layers
from waybill.plans.star import join_route_snapshot
from waybill.reports.measures import incidents, on_time_deliveries

ROLLUP_LABEL = "*"


def delivery_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery measures by carrier, service level and warehouse, with all subtotals.

    Rolled-up dimensions show '*', and ``rolled_up`` is their bitmask. Facts are pre-aggregated by
    customer, so the cube's 8x row expansion applies to those aggregates instead of every shipment.
    """
    dimensions = ("carrier", "service_level", "origin_warehouse_id")
    additive_measures = (
        "delivered",
        "on_time_deliveries",
        "incidents",
        "total_cost_eur",
    )
    per_customer = (
        open_layers(spark, data_dir)
        .current_facts()
        .groupBy(*dimensions, "customer_id")
        .agg(
            F.count("*").alias("shipments"),
            F.count("actual_delivery_ts").alias("delivered"),
            on_time_deliveries(),
            incidents(),
            F.sum("cost_eur").alias("total_cost_eur"),
            F.sum("delivery_delay_hours").alias("delay_hours"),
        )
    )
    cube = per_customer.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("shipments").alias("shipments"),
        F.count_distinct("customer_id").alias("customers"),
        *(F.sum(name).alias(name) for name in additive_measures),
        F.try_divide(F.sum("delay_hours"), F.sum("delivered")).alias("avg_delay_hours"),
    )
    labels = (F.coalesce(name, F.lit(ROLLUP_LABEL)).alias(name) for name in dimensions)
    return cube.select(
        "rolled_up",
        *labels,
        "shipments",
        "customers",
        *additive_measures,
        "avg_delay_hours",
    )


def carrier_rolling_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's daily and volume-weighted rolling 7-day on-time rate."""
    window_7d = (
        Window.partitionBy("carrier")
        .orderBy(F.unix_date("delivery_date"))
        .rangeBetween(-6, 0)
    )
    deliveries_7d = F.sum("deliveries").over(window_7d)
    return (
        open_layers(spark, data_dir)
        .current_facts()
        .filter("actual_delivery_ts IS NOT NULL")
        .groupBy("carrier", to_utc_date("actual_delivery_ts").alias("delivery_date"))
        .agg(F.count("*").alias("deliveries"), on_time_deliveries())
        .withColumns(
            {
                "on_time_rate": F.col("on_time_deliveries") / F.col("deliveries"),
                "deliveries_7d": deliveries_7d,
                "on_time_rate_7d": F.sum("on_time_deliveries").over(window_7d)
                / deliveries_7d,
            }
        )
        .drop("on_time_deliveries")
    )


def route_transit_percentiles(
    spark: SparkSession, data_dir: str, min_deliveries: int = 2
) -> DataFrame:
    """Compute exact transit-time percentiles per route and the share exceeding the expected time."""
    overruns = F.count_if(
        F.expr("actual_transit_hours > expected_transit_hours")
    ).alias("overruns")
    facts = open_layers(spark, data_dir).current_facts()
    counts = value_counts(facts, ["route_id"], "actual_transit_hours", overruns)
    return (
        with_cumulative_counts(counts, ["route_id"])
        .groupBy("route_id")
        .agg(
            F.sum(FREQUENCY).alias("deliveries"),
            *(percentile(p / 100).alias(f"p{p}_hours") for p in (50, 90, 99)),
            (F.sum("overruns") / F.sum(FREQUENCY)).alias("over_expected_share"),
        )
        .filter(F.col("deliveries") >= min_deliveries)
    )


def lane_carrier_ranking(
    spark: SparkSession, data_dir: str, min_deliveries: int = 2
) -> DataFrame:
    """Rank the carriers on each warehouse-to-city lane by on-time rate, then by volume."""
    per_raw_city = (
        open_layers(spark, data_dir)
        .current_facts()
        .filter("actual_delivery_ts IS NOT NULL")
        .groupBy("origin_warehouse_id", "destination_city", "carrier")
        .agg(
            F.count("*").alias("deliveries"),
            on_time_deliveries(),
            F.sum("cost_eur").alias("cost"),
        )
    )
    lane_keys = ("origin_warehouse_id", "city")
    rank_window = Window.partitionBy(*lane_keys).orderBy(
        F.desc("on_time_rate"), F.desc("deliveries"), "carrier"
    )
    return (
        per_raw_city.withColumn("city", normalize_place_name("destination_city"))
        .groupBy(*lane_keys, "carrier")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            (F.sum("on_time_deliveries") / F.sum("deliveries")).alias("on_time_rate"),
            (F.sum("cost") / F.sum("deliveries")).alias("avg_cost_eur"),
        )
        .filter(F.col("deliveries") >= min_deliveries)
        .withColumn("lane_rank", F.row_number().over(rank_window))
    )


def peak_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's peak concurrent shipments in transit for each day with departures.

    Departures and deliveries are netted per second, and the running total is computed within each
    day (at most 86,400 rows) and then across days, so no task sorts all of a carrier's shipments.
    """
    per_second = (
        open_layers(spark, data_dir)
        .current_facts()
        .filter("actual_transit_hours IS NOT NULL")
        .selectExpr(
            "carrier",
            "stack(2, actual_departure_ts, 1, actual_delivery_ts, -1) AS (ts, change)",
        )
        .groupBy("carrier", "ts")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("departures"),
        )
        .withColumn("departure_date", to_utc_date("ts"))
    )
    intraday_balance = F.sum("change").over(
        Window.partitionBy("carrier", "departure_date").orderBy("ts")
    )
    peak_sort_key = F.struct((-F.col("balance")).alias("negated"), "ts")
    per_day = (
        per_second.withColumn("balance", intraday_balance)
        .groupBy("carrier", "departure_date")
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("change").alias("change"),
            F.min(F.when(F.col("departures") > 0, peak_sort_key)).alias("peak"),
        )
    )
    date_window = Window.partitionBy("carrier").orderBy("departure_date")
    opening_balance = F.sum("change").over(date_window) - F.col("change")
    return per_day.select(
        "carrier",
        "departure_date",
        "departures",
        (opening_balance - F.col("peak.negated")).alias("peak_shipments"),
        F.col("peak.ts").alias("peak_ts"),
    ).filter("departures > 0")


def first_attempt_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first-attempt delivery rate by carrier and destination province."""
    layers = open_layers(spark, data_dir)
    attempts = (
        parse_valid_scans(layers.raw(DELIVERY_EVENTS))
        .filter(F.col("event_type").isin(*ATTEMPT_EVENTS))
        .select(*SCAN_COLUMNS)
        .distinct()
        .groupBy("shipment_id")
        .agg(
            F.count("*").alias("attempts"),
            F.min("event_ts").alias("first_attempt_ts"),
            F.min(F.when(F.col("event_type") == "delivered", F.col("event_ts"))).alias(
                "door_ts"
            ),
        )
    )
    attempted_shipments = layers.current_facts().join(attempts, "shipment_id")
    success_count = F.count_if(F.col("door_ts") == F.col("first_attempt_ts"))
    return (
        join_route_snapshot(
            attempted_shipments, layers.processed(ROUTES), "destination_province"
        )
        .groupBy("carrier", "destination_province")
        .agg(
            F.count("*").alias("attempted_shipments"),
            success_count.alias("first_time_successes"),
            (success_count / F.count("*")).alias("first_time_rate"),
            F.count_if(F.col("door_ts").isNull()).alias("never_delivered"),
            F.avg("attempts").alias("avg_attempts"),
        )
    )
