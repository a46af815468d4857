"""Order and customer reports, based on the latest processed row for each order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE, ORDERS, SHIPMENTS
from waybill.functions.times import (
    MINUTE,
    end_of_day,
    hours_between,
    time_bucket,
    to_utc_date,
)
from waybill.operators.graphs import connected_components
from waybill.operators.ordering import assign_range_slices, with_running_totals
from waybill.operators.skew import build_lookup_table
from waybill.operators.spans import aggregate_spans_by_slot, sessionize_spans
from waybill.plans.lake import open_layers
from waybill.sources.scratch import materialize

# ABC class cutoffs: the cumulative percentage of packages ordered by higher-ranked customers.
VOLUME_CLASSES = {"A": 80, "B": 95}

DOUBLE_BOOKING_SECONDS = 10 * MINUTE


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order was delivered on time and in full, across all of its shipments.

    The outcome is 'unshipped', 'failed' (a shipment was lost or returned), 'open', 'late' or
    'on_time'. Only the last two have a lead time, measured from the order to its last delivery.
    """
    layers = open_layers(spark, data_dir)
    is_delivered = F.expr("status = 'delivered' AND actual_delivery_ts IS NOT NULL")
    shipment_summary = (
        layers.current(SHIPMENTS)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(is_delivered).alias("delivered_shipments"),
            F.sum("cost_eur").alias("total_cost_eur"),
            F.bool_or(F.col("status").isin("lost", "returned")).alias("any_failed"),
            F.bool_or(F.expr("actual_delivery_ts > planned_delivery_ts")).alias(
                "any_late"
            ),
            F.max("actual_delivery_ts").alias("last_delivery_ts"),
        )
    )
    is_complete = F.col("delivered_shipments") == F.col("shipments")
    outcome = (
        F.when(F.col("shipments").isNull(), "unshipped")
        .when(F.col("any_failed"), "failed")
        .when(~is_complete, "open")
        .when(F.col("any_late"), "late")
        .otherwise("on_time")
    )
    return (
        layers.current(ORDERS)
        .join(shipment_summary, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in shipment_summary.columns[1:4]
            ),
            outcome.alias("outcome"),
            F.when(is_complete, hours_between("order_ts", "last_delivery_ts")).alias(
                "lead_hours"
            ),
        )
    )


def customer_volume_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by packages ordered and assign ABC classes by cumulative share."""
    customers = (
        open_layers(spark, data_dir)
        .current(ORDERS)
        .groupBy("customer_id")
        .agg(F.count("*").alias("order_count"), F.sum("num_packages").alias("packages"))
    )
    sort_cols = (F.desc("packages"), "customer_id")
    ranked = with_running_totals(
        assign_range_slices(customers, *sort_cols),
        [],
        sort_cols,
        volume_rank=F.lit(1),
        held=F.col("packages"),
    )
    preceding_total = F.col("held") - F.col("packages")
    total = F.col("held_total")
    class_exprs = (
        F.when(preceding_total * 100 < total * cutoff, name)
        for name, cutoff in VOLUME_CLASSES.items()
    )
    return ranked.select(
        *customers.columns,
        "volume_rank",
        (F.col("held") / total).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("volume_class"),
    )


def warehouse_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's end-of-day backlog and capacity utilisation per snapshot date.

    An order is in the backlog from booking until its first shipment departs. The backlog is a
    running total of daily net changes per warehouse, which avoids a range join of orders to
    snapshots. The oldest waiting order is the earliest of those that depart on a later day.
    """
    layers = open_layers(spark, data_dir)
    departures = layers.current(SHIPMENTS).groupBy("order_id")
    departures = departures.agg(
        to_utc_date(F.min("actual_departure_ts")).alias("left_on")
    )
    interval_cols = {
        "booked_on": to_utc_date("order_ts"),
        "left_on": F.coalesce("left_on", F.lit(date.max)),
    }
    deltas = (
        layers.current(ORDERS)
        .join(departures, "order_id", "left")
        .withColumns(interval_cols)
        .filter("booked_on < left_on")
        .selectExpr(
            "origin_warehouse_id AS warehouse_id",
            """stack(2, booked_on, 1, num_packages, NULL, left_on, -1, -num_packages, order_ts)
               AS (snapshot_date, orders, packages, leaver_ts)""",
        )
    )
    snapshots = layers.dim_warehouse().selectExpr(
        "warehouse_id", f"{INGEST_DATE} AS snapshot_date", "capacity_packages"
    )
    daily_deltas = (
        deltas.unionByName(snapshots, allowMissingColumns=True)
        .groupBy("warehouse_id", "snapshot_date")
        .agg(
            F.max("capacity_packages").alias("capacity_packages"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            F.coalesce(F.sum("packages"), F.lit(0)).alias("packages"),
            F.min("leaver_ts").alias("leaver_ts"),
        )
    )
    warehouse_window = Window.partitionBy("warehouse_id")
    running_window = warehouse_window.orderBy("snapshot_date")
    lookahead_window = warehouse_window.orderBy(F.desc("snapshot_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    waiting_orders = F.sum("orders").over(running_window)
    waiting_packages = F.sum("packages").over(running_window)
    longest_wait = hours_between(
        F.min("leaver_ts").over(lookahead_window), end_of_day("snapshot_date")
    )
    return daily_deltas.select(
        *snapshots.columns,
        waiting_orders.alias("waiting_orders"),
        waiting_packages.alias("waiting_packages"),
        (waiting_packages / F.col("capacity_packages")).alias("utilisation"),
        F.when(waiting_orders > 0, longest_wait).alias("oldest_wait_hours"),
    ).filter("capacity_packages IS NOT NULL")


def find_double_bookings(
    orders: DataFrame, max_gap: int = DOUBLE_BOOKING_SECONDS
) -> DataFrame:
    """Group likely duplicate orders that were booked under different ids.

    Two orders match if the same customer booked them at the same warehouse within ``max_gap``
    seconds, with the same postal code or weight; each group is a connected component of matches.
    To avoid pairwise comparison, orders are sessionized separately by postal code and by weight,
    then linked to the first order of each session, which yields the same components.
    """
    # The booking struct sorts by timestamp, then id, so a group's minimum is the original order.
    match_attributes = materialize(
        orders.selectExpr(
            "struct(order_ts, order_id) AS booking",
            "customer_id",
            "origin_warehouse_id",
            "posexplode(array(destination_postal_code, string(total_weight_kg))) AS (kind, trait)",
        )
    )
    match_keys = ["customer_id", "origin_warehouse_id", "kind", "trait"]
    slots = aggregate_spans_by_slot(
        match_attributes,
        match_keys,
        "booking.order_ts",
        max_gap,
        F.min("booking").alias("first"),
    )
    running_window = Window.partitionBy(*match_keys).orderBy("first_ts", "last_ts")
    is_session_start = F.col("first_ts") == F.col("run_start")
    sessions = sessionize_spans(slots, match_keys, max_gap).select(
        *match_keys,
        "slot",
        F.max(F.when(is_session_start, F.col("first")))
        .over(running_window)
        .alias("dst"),
    )
    edges = match_attributes.withColumn(
        "slot", time_bucket("booking.order_ts", max_gap)
    )
    edges = edges.join(sessions, [*match_keys, "slot"]).selectExpr(
        "booking AS src", "dst"
    )

    members = connected_components(edges).selectExpr(
        "node.order_id AS order_id", "root.order_id AS group_id"
    )
    group_sizes = build_lookup_table(
        members, ["group_id"], F.count("*").alias("group_size")
    )
    return members.join(group_sizes, "group_id").selectExpr(
        "order_id", "group_id", "group_size", "order_id != group_id AS is_repeat"
    )


def double_booking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_double_bookings` on the current orders."""
    return find_double_bookings(open_layers(spark, data_dir).current(ORDERS))
