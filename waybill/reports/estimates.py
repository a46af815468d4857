"""Approximate reports that trade a small, known error for bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.entities import DELIVERY_EVENTS, INGEST_DATE, ORDERS, SHIPMENTS
from waybill.functions.parsing import present_sql
from waybill.operators.bloom import BloomFilter
from waybill.operators.frames import union_all
from waybill.plans.lake import open_layers
from waybill.reports.performance import ROLLUP_LABEL
from waybill.sources.scratch import materialize, new_scratch_path, write_and_read_back

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14

# The rank error of an approximate quantile is at most n / accuracy.
_QUANTILE_ACCURACY = 2000

# A frequent-items sketch of this size has a count error below 0.1% of the total row count.
_TRACKED_VALUES = 4000

# Skew-prone columns to check for heavy hitters, by entity.
HEAVY_HITTER_FIELDS = {
    DELIVERY_EVENTS: ("shipment_id", "location_city"),
    ORDERS: ("customer_id",),
}


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build an order count and a HyperLogLog customer sketch per warehouse and ingest date."""
    return orders.groupBy("origin_warehouse_id", INGEST_DATE).agg(
        F.count("*").alias("order_rows"),
        F.hll_sketch_agg("customer_id", _HLL_PRECISION).alias("customers"),
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct customers using only the daily sketches."""
    date_window = Window.partitionBy("origin_warehouse_id").orderBy(
        F.unix_date(INGEST_DATE)
    )
    sketch_7d = F.hll_union_agg("customers").over(date_window.rangeBetween(-6, 0))
    return sketches.select(
        "origin_warehouse_id",
        INGEST_DATE,
        "order_rows",
        F.hll_sketch_estimate("customers").alias("customers_day"),
        F.hll_sketch_estimate(sketch_7d).alias("customers_7d"),
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily customer sketches for all orders and estimate active customers from them."""
    sketches = build_daily_customer_sketches(
        open_layers(spark, data_dir).processed(ORDERS)
    )
    return estimate_active_customers(write_and_read_back(sketches, output_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 delivery delay per carrier and service level, and overall ('*')."""
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "delivery_delay_hours", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    group_cols = ["carrier", "service_level"]
    return (
        open_layers(spark, data_dir)
        .current_facts()
        .filter("delivery_delay_hours IS NOT NULL")
        .groupingSets([group_cols, []], *group_cols)
        .agg(F.count("*").alias("deliveries"), quantiles.alias("hours"))
        .select(
            *(F.coalesce(name, F.lit(ROLLUP_LABEL)).alias(name) for name in group_cols),
            "deliveries",
            *(
                F.col("hours")[i].alias(f"p{p}_hours")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: tuple[str, ...], min_share: float = 0.0075
) -> DataFrame:
    """Find values that account for roughly ``min_share`` or more of a column's non-missing rows.

    Runs in a single pass; each task holds and shuffles only one fixed-size sketch per column.
    """

    def build_summary_sql(name: str) -> str:
        value_sql = f"nullif({name}, '')"
        top_k_sql = (
            f"approx_top_k({value_sql}, {math.ceil(1 / min_share)}, {_TRACKED_VALUES})"
        )
        return f"struct('{name}' AS field_name, count({value_sql}) AS total_rows, {top_k_sql} AS top)"

    return (
        df.selectExpr(
            f"array({', '.join(map(build_summary_sql, columns))}) AS summaries"
        )
        .selectExpr("inline(summaries)")
        .selectExpr("field_name", "total_rows", "inline(top)")
        .selectExpr(
            "field_name", "item AS key_value", "total_rows", "count AS estimated_rows"
        )
        .filter(f"key_value IS NOT NULL AND estimated_rows >= total_rows * {min_share}")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter shipments, cities and customers in the raw feeds.

    Every value in at least 1% of a column's rows is reported; values below 0.5% never are.
    """
    layers = open_layers(spark, data_dir)
    return union_all(
        find_heavy_hitters(layers.raw(entity), columns)
        for entity, columns in HEAVY_HITTER_FIELDS.items()
    )


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Use a Bloom filter to find shipment ids in events that have no processed shipment.

    A known shipment is never reported; false positives hide about one orphan in 600. Events are
    pre-aggregated by shipment, so each id is probed once.
    """
    layers = open_layers(spark, data_dir)
    shipment_ids = materialize(layers.processed(SHIPMENTS).select("shipment_id"))
    bloom_filter = BloomFilter(
        spark, output_dir or new_scratch_path(spark, "known-shipments")
    )
    bloom_filter.build(
        shipment_ids,
        "shipment_id",
        shipment_ids.agg(F.approx_count_distinct("shipment_id")).first()[0],
    )
    event_counts = (
        layers.raw(DELIVERY_EVENTS)
        .filter(present_sql("shipment_id"))
        .groupBy("shipment_id")
        .agg(
            F.count("*").alias("event_rows"),
            F.min(INGEST_DATE).alias("first_ingest_date"),
        )
    )
    return bloom_filter.certainly_absent(event_counts, "shipment_id")
