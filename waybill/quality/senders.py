"""Data quality feedback for senders: source file errors and inconsistent city spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import (
    DELIVERY_EVENTS,
    INGEST_DATE,
    ORDERS,
    ROUTES,
    WAREHOUSES,
    Entity,
)
from waybill.functions.text import normalize_place_name
from waybill.operators.frames import union_entity_reports, union_with_label, union_all
from waybill.operators.rules import BROKEN_REFERENCE, first_reason
from waybill.operators.skew import build_lookup_table
from waybill.plans.lake import open_layers
from waybill.sources.scratch import materialize

CITY_FIELDS = {
    WAREHOUSES: "city",
    ROUTES: "destination_city",
    ORDERS: "destination_city",
    DELIVERY_EVENTS: "location_city",
}


def source_file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's rows by outcome, to identify the files that should be resent.

    ``faulty_rows`` fail a row-level rule, most often ``top_fault``. ``orphaned_rows`` only lack a
    parent record, so resending their file would not fix them.
    """
    layers = open_layers(spark, data_dir)
    file_key_cols = ["entity", INGEST_DATE, "source_file"]

    def union_layers(entity: Entity) -> DataFrame:
        def select_file_and_reason(df: DataFrame, reason: Column) -> DataFrame:
            source_file = F.col("_source_file").alias("source_file")
            return df.select(INGEST_DATE, source_file, reason.alias("reason"))

        tables = {
            "raw": select_file_and_reason(layers.raw(entity), F.lit("")),
            "kept": select_file_and_reason(layers.kept(entity), first_reason()),
        }
        return union_with_label("layer", tables)

    def count_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    layer = F.col("layer")
    is_orphaned = F.col("reason").startswith(BROKEN_REFERENCE)
    is_valid = (layer == "kept") & (F.col("reason") == "")
    has_row_error = (F.col("reason") != "") & ~is_orphaned
    most_frequent = F.min(F.when(has_row_error, F.struct(-F.col("count"), "reason")))
    return (
        union_entity_reports(union_layers)
        .groupBy(*file_key_cols, "layer", "reason")
        .count()
        .groupBy(*file_key_cols)
        .agg(
            count_rows(layer == "raw").alias("raw_rows"),
            (count_rows(layer == "raw") - count_rows(layer != "raw")).alias(
                "duplicates_removed"
            ),
            count_rows(has_row_error).alias("faulty_rows"),
            count_rows(is_orphaned).alias("orphaned_rows"),
            count_rows(is_valid).alias("valid_rows"),
            most_frequent.getField("reason").alias("top_fault"),
        )
    )


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a city in the raw feeds to its most frequent spelling.

    Reports that match names exactly treat each variant as a separate city; join this table on
    ``spelling`` to standardise them. Spellings belong to the same city if they differ only in case,
    padding or Unicode composition.
    """
    layers = open_layers(spark, data_dir)
    raw_cities_df = union_all(
        layers.raw(entity).selectExpr(f"{name} AS spelling")
        for entity, name in CITY_FIELDS.items()
    )
    spellings_df = materialize(
        raw_cities_df.filter("trim(spelling) != ''")
        .groupBy("spelling")
        .agg(F.count("*").alias("mentions"))
        .withColumn("city", normalize_place_name("spelling"))
    )
    most_frequent = F.min(F.struct(-F.col("mentions"), "spelling")).getField("spelling")
    city_lookup_df = build_lookup_table(
        spellings_df,
        ["city"],
        most_frequent.alias("preferred_spelling"),
        F.sum("mentions").alias("total"),
    )
    return spellings_df.join(city_lookup_df, "city").selectExpr(
        "spelling",
        "preferred_spelling",
        "mentions",
        "mentions / total AS share_of_city",
    )
