"""Graph analytics on the parcel network, with cities as nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import DELIVERY_EVENTS
from waybill.functions.text import normalize_place_name
from waybill.functions.times import seconds_between
from waybill.operators.graphs import pagerank, all_pairs_shortest_paths
from waybill.operators.percentiles import (
    GROUP_SIZE,
    with_cumulative_counts,
    value_at_rank,
    value_counts,
)
from waybill.operators.scans import get_scans_with_next
from waybill.plans.lake import open_layers
from waybill.plans.star import join_route_snapshot
from waybill.sources.scratch import materialize


def fastest_route_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path for each city pair, along with the direct transit time, if any.

    Each edge is weighted by the lower median of its shipments' actual transit times.
    """
    layers = open_layers(spark, data_dir)
    endpoint_exprs = ("origin_city AS src", "destination_city AS dst")
    shipments = join_route_snapshot(
        layers.current_facts(), layers.dim_route(), *endpoint_exprs
    )
    transit_seconds = seconds_between("actual_departure_ts", "actual_delivery_ts")
    edge_keys = ["src", "dst"]
    edges = materialize(
        with_cumulative_counts(
            value_counts(shipments.filter("src != dst"), edge_keys, transit_seconds),
            edge_keys,
        )
        .groupBy(*edge_keys)
        .agg(value_at_rank(F.ceil(F.col(GROUP_SIZE) / 2)).alias("cost"))
    )
    return (
        all_pairs_shortest_paths(edges)
        .join(edges.withColumnRenamed("cost", "direct_seconds"), edge_keys, "left")
        .selectExpr(
            "src AS from_city",
            "dst AS to_city",
            "cost AS total_seconds",
            "legs",
            "direct_seconds",
        )
    )


def count_city_hops(raw_events: DataFrame) -> DataFrame:
    """Count distinct shipments (``weight``) with consecutive scans in cities ``src`` and ``dst``."""
    events_with_city = raw_events.filter("trim(location_city) != ''")
    raw_cities = events_with_city.select("location_city").distinct()
    city_lookup = materialize(
        raw_cities.withColumn("name", normalize_place_name("location_city"))
    )
    return (
        get_scans_with_next(events_with_city, ["location_city"])
        .filter("location_city != successor.location_city")
        .selectExpr(
            "shipment_id", "location_city AS here", "successor.location_city AS there"
        )
        .join(city_lookup.toDF("here", "src"), "here")
        .join(city_lookup.toDF("there", "dst"), "there")
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.count_distinct("shipment_id").alias("weight"))
    )


def hub_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's PageRank and weighted in- and out-degree from observed parcel flows."""
    edges = materialize(
        count_city_hops(open_layers(spark, data_dir).raw(DELIVERY_EVENTS))
    )
    weighted_degrees = (
        edges.selectExpr(
            "stack(2, dst, weight, 0L, src, 0L, weight) AS (node, inflow, outflow)"
        )
        .groupBy("node")
        .agg(F.sum("inflow").alias("in_weight"), F.sum("outflow").alias("out_weight"))
    )
    return weighted_degrees.join(pagerank(edges), "node").withColumnsRenamed(
        {"node": "city", "rank": "importance"}
    )
