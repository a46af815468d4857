"""Shipment-level reports: route terms, status history and anomalies to review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE, ROUTES, SHIPMENTS, STATUSES
from waybill.functions.text import normalize_place_name
from waybill.functions.times import hours_between, to_utc_date
from waybill.operators.frames import last_ingest_date
from waybill.operators.percentiles import compute_median_and_mad, value_counts
from waybill.plans.lake import open_layers
from waybill.plans.star import join_route_snapshot
from waybill.sources.scratch import materialize

# Inclusive upper bound of each weight band in kilograms; anything above is 'heavy'.
WEIGHT_BANDS = {"light": 10, "medium": 100}

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MODIFIED_Z_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5

_MIN_GROUP_SIZE = 5
_MIN_MAD_EUR = 0.001


def route_as_of_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shipment to the route terms in effect on its planned departure date.

    Each snapshot is forward-filled until the route's next one, which turns the as-of join into an
    equi-join with one row per route and day. Route terms are null for shipments that depart before
    their route's first snapshot.
    """
    layers = open_layers(spark, data_dir)
    latest_date = F.lit(last_ingest_date(layers.raw(ROUTES))).cast("date")
    next_snapshot_date = F.lead(INGEST_DATE).over(
        Window.partitionBy("route_id").orderBy(INGEST_DATE)
    )
    daily_routes = (
        layers.processed(ROUTES)
        .withColumn(
            "in_force_until", F.coalesce(F.date_sub(next_snapshot_date, 1), latest_date)
        )
        .selectExpr(
            "route_id",
            f"explode(sequence(unix_date({INGEST_DATE}), unix_date(in_force_until))) AS day",
            f"{INGEST_DATE} AS snapshot_date",
            "carrier",
            "expected_transit_hours",
        )
    )
    shipments = layers.current_facts().select(
        "shipment_id",
        "route_id",
        F.unix_date(F.least(to_utc_date("planned_departure_ts"), latest_date)).alias(
            "day"
        ),
        F.col("carrier").alias("billed_carrier"),
        hours_between("planned_departure_ts", "planned_delivery_ts").alias(
            "planned_hours"
        ),
    )
    return shipments.join(daily_routes, ["route_id", "day"], "left").selectExpr(
        "shipment_id",
        "route_id",
        "snapshot_date",
        "carrier",
        "expected_transit_hours",
        "carrier != billed_carrier AS carrier_changed",
        "planned_hours - expected_transit_hours AS plan_gap_hours",
    )


def status_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipments in, entering and exiting each status as of each ingest date.

    Counts are running totals of status transitions, which avoids expanding each shipment to one
    row per day of history.
    """
    layers = open_layers(spark, data_dir)
    previous_status = F.lag("status").over(
        Window.partitionBy("shipment_id").orderBy(INGEST_DATE)
    )
    deltas = (
        layers.processed(SHIPMENTS)
        .withColumn("previous", previous_status)
        .filter("NOT status <=> previous")
        .selectExpr(
            INGEST_DATE, "stack(2, status, 1, previous, -1) AS (status, change)"
        )
        .filter("status IS NOT NULL")
    )
    ingest_dates = layers.raw(SHIPMENTS).select(INGEST_DATE).distinct()
    zero_deltas = ingest_dates.select(
        "*", F.explode(F.lit(list(STATUSES))).alias("status"), F.lit(0)
    )
    running_window = Window.partitionBy("status").orderBy("as_of_date")
    return (
        deltas.union(zero_deltas)
        .groupBy(F.col(INGEST_DATE).alias("as_of_date"), "status")
        .agg(
            F.count_if(F.col("change") > 0).alias("entered"),
            F.count_if(F.col("change") < 0).alias("exited"),
        )
        .withColumn(
            "shipments", F.sum(F.col("entered") - F.col("exited")).over(running_window)
        )
        .select("as_of_date", "status", "shipments", "entered", "exited")
    )


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose cost is an outlier for their route and weight band.

    The modified z-score uses the median absolute deviation (MAD), which is robust to outliers.
    Groups with too few rows or a near-zero MAD are skipped.
    """
    band_exprs = (
        F.when(F.col("total_weight_kg") <= max_kg, name)
        for name, max_kg in WEIGHT_BANDS.items()
    )
    weight_band = F.coalesce(*band_exprs, F.lit("heavy")).alias("weight_band")
    facts = open_layers(spark, data_dir).current_facts()
    costs = materialize(
        facts.select("shipment_id", "route_id", weight_band, "cost_eur")
    )
    group_cols = ["route_id", "weight_band"]
    group_stats = compute_median_and_mad(
        value_counts(costs, group_cols, "cost_eur"), group_cols
    ).filter((F.col("size") >= _MIN_GROUP_SIZE) & (F.col("spread") >= _MIN_MAD_EUR))
    score = F.try_divide(
        MODIFIED_Z_SCALE * (F.col("cost_eur") - F.col("median")), "spread"
    )
    return (
        costs.join(group_stats, group_cols)
        .select(
            *costs.columns,
            F.col("median").alias("median_cost_eur"),
            score.alias("score"),
        )
        .filter(F.abs("score") > OUTLIER_THRESHOLD)
    )


def misrouted_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose route and order differ in origin warehouse or destination city.

    City names are compared ignoring case, surrounding whitespace and Unicode composition.
    """
    layers = open_layers(spark, data_dir)
    endpoint_exprs = (
        "origin_warehouse_id AS route_origin",
        "destination_city AS route_city",
    )
    facts = layers.current_facts().withColumnRenamed("destination_city", "order_city")
    return (
        join_route_snapshot(facts, layers.processed(ROUTES), *endpoint_exprs)
        .filter("origin_warehouse_id != route_origin OR order_city != route_city")
        .select(
            "shipment_id",
            "order_id",
            "route_id",
            "order_city",
            "route_city",
            F.expr("origin_warehouse_id != route_origin").alias("wrong_origin"),
            (
                normalize_place_name("order_city") != normalize_place_name("route_city")
            ).alias("wrong_destination"),
        )
        .filter("wrong_origin OR wrong_destination")
    )
