"""Check whether validation detected the injected faults listed in the manifests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE, Entity
from waybill.functions.parsing import present_sql
from waybill.operators.frames import union_entity_reports
from waybill.operators.rules import DUPLICATE, REASONS, has_error_code
from waybill.operators.skew import build_lookup_table
from waybill.plans.lake import open_layers
from waybill.plans.layers import Layers
from waybill.sources.manifests import parse_manifest_faults, read_manifests
from waybill.sources.scratch import materialize, write_and_read_back

logger = logging.getLogger(__name__)


def flag_detected_faults(faults_df: DataFrame, layers: Layers) -> DataFrame:
    """Add ``detected`` and ``same_code`` to faults (entity, ingest_date, error_code, pk_value).

    An injected duplicate is detected if its key has at most one processed row. Any other fault is
    detected if its key is quarantined. ``same_code`` is true when a rejection reason matches the
    injected error code. ``faults_df`` should be materialized.
    """
    join_keys = ["entity", INGEST_DATE, "pk_value"]

    def get_validation_results(entity: Entity) -> DataFrame:
        entity_faults_df = faults_df.filter(
            (F.col("entity") == entity.name) & F.expr(present_sql("pk_value"))
        )
        keys_df = entity_faults_df.selectExpr(f"pk_value AS {entity.key}", INGEST_DATE)
        return layers.verdicts(entity, keys_df).withColumnRenamed(
            entity.key, "pk_value"
        )

    results_df = build_lookup_table(
        union_entity_reports(get_validation_results),
        join_keys,
        F.count_if(F.col(REASONS) == "").alias("processed_rows"),
        F.max(REASONS).alias(REASONS),
    )
    is_detected = F.when(
        F.col("error_code") == DUPLICATE, F.expr("(processed_rows > 1) IS NOT TRUE")
    ).otherwise(F.expr(f"({REASONS} != '') IS TRUE"))
    has_same_code = F.coalesce(has_error_code(F.col("error_code")), F.lit(False))
    return faults_df.join(results_df, join_keys, "left").select(
        *faults_df.columns,
        is_detected.alias("detected"),
        has_same_code.alias("same_code"),
    )


def detection_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count detected and missed manifest faults, and write out the missed entries.

    Entries are excluded if they have no error code, or if their entity has no rows on the
    manifest's date, since they cannot be evaluated.
    """
    layers = open_layers(spark, data_dir)
    loaded_dates_df = union_entity_reports(
        lambda entity: layers.raw(entity).select(INGEST_DATE)
    ).distinct()
    # Small enough to broadcast: one row per entity and date.
    faults_df = parse_manifest_faults(read_manifests(spark, data_dir)).join(
        F.broadcast(loaded_dates_df), ["entity", INGEST_DATE], "left_semi"
    )
    flagged_df = materialize(
        flag_detected_faults(
            materialize(faults_df.filter("error_code IS NOT NULL")), layers
        )
    )
    missed_df = write_and_read_back(
        flagged_df.filter("NOT detected").drop("detected", "same_code"), output_dir
    )
    logger.info("%d listed faults were missed", missed_df.count())
    return flagged_df.groupBy(INGEST_DATE, "entity", "error_code").agg(
        F.count("*").alias("listed"),
        F.count_if("detected").alias("detected"),
        F.count_if(~F.col("detected")).alias("missed"),
        F.count_if("same_code").alias("same_code"),
    )
