"""Reconcile manual status corrections from the help desk with the shipment feed.

Corrections are a separate feed and do not modify any layer. A correction is *valid* if its status
exactly matches one allowed by the contract and its shipment had a valid row on or before its date.
A shipment's latest valid correction, by date and then id, is *active* until the feed sends a valid
row on a later date.

Corrections can be heavily skewed by shipment, so they are only aggregated or joined to one row per
shipment. Only feed rows, at most one per shipment per day, are collected into a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE, SHIPMENTS, STATUSES
from waybill.functions.parsing import present_sql
from waybill.operators.skew import build_lookup_table
from waybill.plans.lake import open_layers
from waybill.quality.updates import is_backward

_SCHEMA = f"correction_id long, shipment_id string, status string, {INGEST_DATE} date"


def corrected_shipment_status(
    spark: SparkSession, data_dir: str, corrections_path: str | None = None
) -> DataFrame:
    """Return each valid shipment's ``status`` after applying its active correction, if any.

    ``status_date`` is the ingest date of that status. ``correction_id`` is null when the status
    comes from the feed. ``corrections_path`` defaults to ``<data_dir>/status_corrections.parquet``.
    """
    corrections_df = _read_corrections(spark, data_dir, corrections_path)
    is_active = F.col("corrected")[INGEST_DATE] >= F.col("sent")[INGEST_DATE]
    return (
        _union_status_updates(
            open_layers(spark, data_dir).processed(SHIPMENTS), corrections_df
        )
        .groupBy("shipment_id")
        .agg(F.max("sent").alias("sent"), F.max("corrected").alias("corrected"))
        .filter("sent IS NOT NULL")
        .withColumn("corrected", F.when(is_active, F.col("corrected")))
        .selectExpr(
            "shipment_id",
            "coalesce(corrected.status, sent.status) AS status",
            f"coalesce(corrected.{INGEST_DATE}, sent.{INGEST_DATE}) AS status_date",
            "sent.status AS feed_status",
            "corrected.correction_id",
        )
    )


def correction_outcomes(
    spark: SparkSession, data_dir: str, corrections_path: str | None = None
) -> DataFrame:
    """Classify each correction's outcome and flag backward status transitions.

    ``outcome`` is the first match among ``missing_shipment``, ``invalid_status``,
    ``unknown_shipment``, ``superseded`` (by a later correction), ``overtaken`` (by the feed) and
    ``in_force``. ``feed_status`` is the feed's status as of the correction date. ``is_backward``
    compares the correction with that status, and is null unless the correction is valid.
    """
    corrections_df = _read_corrections(spark, data_dir, corrections_path)
    history_df = build_lookup_table(
        _union_status_updates(
            open_layers(spark, data_dir).processed(SHIPMENTS), corrections_df
        ),
        ["shipment_id"],
        F.collect_list("sent").alias("history"),
        F.max("corrected").alias("last"),
    )

    def is_on_or_before_correction(feed_update: Column) -> Column:
        return feed_update[INGEST_DATE] <= F.col(INGEST_DATE)

    feed_status = F.array_max(F.filter("history", is_on_or_before_correction))["status"]
    outcome = (
        F.when(
            F.expr(f"({present_sql('shipment_id')}) IS NOT TRUE"), "missing_shipment"
        )
        .when(~_is_allowed_status(F.col("status")), "invalid_status")
        .when(F.col("feed_status").isNull(), "unknown_shipment")
        .when(F.col("correction_id") != F.col("last.correction_id"), "superseded")
        .when(~F.forall("history", is_on_or_before_correction), "overtaken")
        .otherwise("in_force")
    )
    return (
        corrections_df.join(history_df, "shipment_id", "left")
        .withColumn("feed_status", feed_status)
        .select(
            *corrections_df.columns,
            "feed_status",
            outcome.alias("outcome"),
            is_backward(F.col("feed_status"), F.col("status")).alias("is_backward"),
        )
    )


def _read_corrections(
    spark: SparkSession, data_dir: str, path: str | None
) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(
        path or f"{data_dir}/status_corrections.parquet"
    )


def _is_allowed_status(status: Column) -> Column:
    return status.isNotNull() & status.isin(*STATUSES)


def _union_status_updates(
    shipments_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Return one row per status update, as a ``sent`` or ``corrected`` struct sortable by date."""
    feed_updates_df = shipments_df.select(
        "shipment_id", F.struct(INGEST_DATE, "status").alias("sent")
    )
    manual_updates_df = corrections_df.filter(
        _is_allowed_status(F.col("status"))
    ).select(
        "shipment_id",
        F.struct(INGEST_DATE, "correction_id", "status").alias("corrected"),
    )
    return feed_updates_df.unionByName(manual_updates_df, allowMissingColumns=True)
