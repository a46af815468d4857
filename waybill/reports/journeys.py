"""Shipment journey reports built from scan events, including scan-to-status reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.entities import (
    CLOSING_EVENTS,
    DELIVERY_EVENTS,
    EVENT_TYPES,
    OPEN_STATUSES,
    SHIPMENTS,
)
from waybill.functions.text import normalize_place_name
from waybill.functions.times import end_of_day, hours_between
from waybill.operators.frames import last_ingest_date
from waybill.operators.percentiles import (
    FREQUENCY,
    VALUE,
    mean_value,
    percentile,
    with_cumulative_counts,
)
from waybill.operators.scans import (
    get_scans_with_next,
    scan_sort_key,
    parse_valid_scans,
)
from waybill.plans.lake import open_layers
from waybill.sources.scratch import materialize

# Maps each milestone event type to the output column for its first scan timestamp.
MILESTONES = {
    "pickup": "pickup_ts",
    "depart_warehouse": "depart_ts",
    "arrival_hub": "hub_ts",
    "out_for_delivery": "out_for_delivery_ts",
    "delivered": "delivered_ts",
    "returned": "returned_ts",
}

NORMAL_JOURNEY = ">".join(EVENT_TYPES[: EVENT_TYPES.index("delivered") + 1])


def shipment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each milestone's first timestamp per scanned shipment, including unknown shipments."""
    return (
        open_layers(spark, data_dir)
        .scans()
        .groupBy("shipment_id")
        .agg(
            F.count("*").alias("scans"),
            *(
                _first_scan_ts(event_type).alias(name)
                for event_type, name in MILESTONES.items()
            ),
            F.count_if(F.col("event_type") == "delivery_failed").alias(
                "failed_attempts"
            ),
        )
        .withColumn("pickup_to_door_hours", hours_between("pickup_ts", "delivered_ts"))
    )


def scan_leg_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between consecutive scans, by city and event type transition."""
    duration_counts = (
        get_scans_with_next(
            open_layers(spark, data_dir).raw(DELIVERY_EVENTS),
            ["event_ts", "event_type"],
        )
        .filter("successor IS NOT NULL")
        .groupBy(
            F.col("location_city").alias("city"),
            F.col("event_type").alias("from_type"),
            F.col("successor.event_type").alias("to_type"),
            hours_between("event_ts", "successor.event_ts").alias(VALUE),
        )
        .agg(F.count("*").alias(FREQUENCY))
        # Normalize city names after aggregating: once per duration instead of once per scan.
        .withColumn("city", normalize_place_name("city"))
    )
    group_cols = ["city", "from_type", "to_type"]
    return (
        with_cumulative_counts(materialize(duration_counts), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(FREQUENCY).alias("legs"),
            mean_value().alias("avg_hours"),
            percentile(0.9).alias("p90_hours"),
            F.max(VALUE).alias("max_hours"),
        )
    )


def journey_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments per journey variant: the event types in order of first occurrence.

    A variant depends only on the first timestamp of each of the eight event types, so a shipment's
    scans are aggregated without being sorted or collected.
    """
    first_scans = (
        F.struct(
            _first_scan_ts(name).alias("ts"),
            F.lit(index),
            F.lit(name).alias("event_type"),
        )
        for index, name in enumerate(EVENT_TYPES)
    )
    steps = F.sort_array(
        F.filter(F.array(*first_scans), lambda scan: scan.ts.isNotNull())
    )
    shipments = (
        open_layers(spark, data_dir)
        .scans()
        .groupBy("shipment_id")
        .agg(
            steps.getField("event_type").alias("steps"),
            F.count("*").alias("scans"),
            hours_between(F.min("event_ts"), F.max("event_ts")).alias("span_hours"),
        )
    )
    journeys = shipments.groupBy(F.array_join("steps", ">").alias("journey")).agg(
        F.count("*").alias("shipments"),
        F.count_if(F.col("scans") > F.size("steps")).alias("with_repeats"),
        F.avg("span_hours").alias("avg_span_hours"),
    )
    # The unpartitioned window is safe: eight event types allow at most 109,600 variants.
    total_shipments = F.sum("shipments").over(Window.partitionBy())
    return journeys.select(
        "journey",
        "shipments",
        (F.col("shipments") / total_shipments).alias("share"),
        "with_repeats",
        "avg_span_hours",
        (F.col("journey") == NORMAL_JOURNEY).alias("is_normal"),
    )


def status_scan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose latest reported status conflicts with their scans."""
    layers = open_layers(spark, data_dir)
    scan_summary = (
        layers.scans()
        .groupBy("shipment_id")
        .agg(
            F.count("*").alias("scans"),
            F.max("event_ts").alias("last_scan_ts"),
            *(_first_scan_ts(name).alias(f"{name}_ts") for name in CLOSING_EVENTS),
        )
    )
    conflict = F.expr("""CASE
            WHEN status = 'delivered' THEN if(delivered_ts IS NULL, 'no_delivery_scan', NULL)
            WHEN status = 'returned' THEN if(returned_ts IS NULL, 'no_return_scan', NULL)
            WHEN coalesce(delivered_ts, returned_ts) IS NOT NULL THEN 'closed_by_scan'
            WHEN status = 'created' AND scans > 0 THEN 'moving_unreported'
        END""")
    return (
        layers.current(SHIPMENTS)
        .join(scan_summary, "shipment_id", "left")
        .select(
            "shipment_id",
            "status",
            conflict.alias("conflict"),
            F.coalesce("scans", F.lit(0)).alias("scans"),
            "last_scan_ts",
        )
        .filter("conflict IS NOT NULL")
    )


def stalled_shipments(
    spark: SparkSession, data_dir: str, max_idle_hours: float = 48
) -> DataFrame:
    """Find open shipments idle for over ``max_idle_hours`` at the end of the latest ingest date.

    Last activity is the latest scan, falling back to the actual and then the planned departure.
    Future-dated scans are ignored, since clock skew would otherwise hide a stalled shipment.
    """
    layers = open_layers(spark, data_dir)
    as_of_ts = end_of_day(F.lit(last_ingest_date(layers.raw(SHIPMENTS))).cast("date"))
    # Duplicates affect neither aggregate, so deduplication is unnecessary.
    scan_summary = (
        parse_valid_scans(layers.raw(DELIVERY_EVENTS))
        .filter(F.col("event_ts") < as_of_ts)
        .groupBy("shipment_id")
        .agg(
            F.max(scan_sort_key()).alias("last"),
            F.bool_or(F.col("event_type").isin(*CLOSING_EVENTS)).alias("is_closed"),
        )
    )
    last_activity = F.coalesce(
        "last.event_ts", "actual_departure_ts", "planned_departure_ts"
    )
    return (
        layers.current_facts()
        .filter(F.col("status").isin(*OPEN_STATUSES))
        .join(scan_summary, "shipment_id", "left")
        .filter("is_closed IS NOT TRUE")
        .select(
            "shipment_id",
            "carrier",
            "status",
            last_activity.alias("last_activity_ts"),
            hours_between(last_activity, as_of_ts).alias("idle_hours"),
            F.col("last.location_city").alias("last_city"),
        )
        .filter(F.col("idle_hours") > max_idle_hours)
    )


def _first_scan_ts(event_type: str) -> Column:
    return F.min(F.when(F.col("event_type") == event_type, F.col("event_ts")))
