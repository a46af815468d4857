"""Checks across ingest dates, on keys that are sent more than once.

Validation processes one date at a time, so it cannot detect updates that restate earlier values,
regress a shipment's status, or were rejected and left a record stale. A key has at most one row per
day after deduplication, so the number of dates bounds the size of every per-key window here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE, SHIPMENTS, Entity
from waybill.functions.parsing import present_sql
from waybill.operators.frames import union_entity_reports
from waybill.operators.rules import REASONS
from waybill.plans.lake import open_layers

# Position of each status in the shipment lifecycle. A shipment's rank should never decrease.
STATUS_RANK = {
    "created": 0,
    "in_transit": 1,
    "delayed": 1,
    "lost": 2,
    "delivered": 3,
    "returned": 4,
}


def is_backward(from_status: Column, to_status: Column) -> Column:
    """Return whether a transition lowers the status rank, or null if either status is unknown."""
    rank_by_status = F.create_map(
        *(F.lit(item) for pair in STATUS_RANK.items() for item in pair)
    )
    return F.try_element_at(rank_by_status, to_status) < F.try_element_at(
        rank_by_status, from_status
    )


def field_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field is filled, cleared or rewritten when a key is resent on a later day.

    An upsert replaces the whole row with the latest version. That is safe for a field that only gets
    filled, but clearing or rewriting one changes figures that have already been reported.
    """
    layers = open_layers(spark, data_dir)

    def count_restatements(entity: Entity) -> DataFrame:
        value_cols = entity.field_names[1:]
        change_counts_sql = ", ".join(
            f"""struct(
                '{name}' AS field_name, count(*) AS resends,
                count_if(before.{name} IS NULL AND {name} IS NOT NULL) AS filled,
                count_if(before.{name} IS NOT NULL AND {name} IS NULL) AS cleared,
                count_if(before.{name} != {name}) AS rewritten)"""
            for name in value_cols
        )
        return (
            layers.processed(entity)
            .withColumn(
                "before", F.lag(F.struct(*value_cols)).over(_key_history_window(entity))
            )
            .filter("before IS NOT NULL")
            .selectExpr(f"array({change_counts_sql}) AS outcomes")
            .selectExpr("inline(outcomes)")
        )

    return union_entity_reports(count_restatements)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between a shipment's consecutive rows, and flag backward ones.

    ``share`` is relative to all transitions out of ``from_status``, and ``avg_days`` is the mean
    number of days between the two rows.
    """
    history_window = _key_history_window(SHIPMENTS)
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_status"))
    return (
        open_layers(spark, data_dir)
        .processed(SHIPMENTS)
        .select(
            F.lag("status").over(history_window).alias("from_status"),
            F.col("status").alias("to_status"),
            F.datediff(INGEST_DATE, F.lag(INGEST_DATE).over(history_window)).alias(
                "days"
            ),
        )
        .filter("from_status != to_status")
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("transitions"), F.avg("days").alias("avg_days"))
        .withColumns(
            {
                "share": F.col("transitions") / total_outgoing,
                "is_backward": is_backward(F.col("from_status"), F.col("to_status")),
            }
        )
    )


def stale_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose latest update was quarantined, leaving reports with a stale state.

    ``known_status`` and ``known_since`` come from the latest valid row, and are null for a shipment
    that is absent from reports. ``sent_status`` is the raw status value of the rejected update.
    """
    layers = open_layers(spark, data_dir)
    state_cols = ("shipment_id", INGEST_DATE, "status")
    valid_df = layers.processed(SHIPMENTS).select(*state_cols, F.lit("").alias(REASONS))
    quarantine_df = layers.quarantine(SHIPMENTS).filter(present_sql("shipment_id"))
    update_struct = F.struct(INGEST_DATE, "status", REASONS)
    return (
        valid_df.union(quarantine_df.select(*state_cols, REASONS))
        .groupBy("shipment_id")
        .agg(
            F.max(F.when(F.col(REASONS) == "", update_struct)).alias("known"),
            F.max(update_struct).alias("sent"),
        )
        .filter(f"sent.{REASONS} != ''")
        .selectExpr(
            "shipment_id",
            "known.status AS known_status",
            f"known.{INGEST_DATE} AS known_since",
            "sent.status AS sent_status",
            f"sent.{INGEST_DATE} AS sent_on",
            f"sent.{REASONS}",
        )
    )


def _key_history_window(entity: Entity) -> WindowSpec:
    # Keys share a long prefix, so sorting by their hash first is much faster.
    return Window.partitionBy(F.xxhash64(entity.key), entity.key).orderBy(INGEST_DATE)
