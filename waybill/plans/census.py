"""Audit row and key counts of lake tables, computed from the data files rather than job metadata."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE
from waybill.operators.frames import create_literal_df, union_with_label, union_all
from waybill.plans.lake import Lake, open_layers
from waybill.plans.star import CURATED_SCHEMAS, SOURCE_ENTITIES
from waybill.sources.raw import read_raw


def count_rows_and_keys(lake: Lake, dates: Collection[date]) -> DataFrame:
    """Count rows and distinct keys per table and given date, reporting zeros for empty partitions.

    Two lakes built from the same files have the same counts, however often their runs were
    interrupted. In the processed and curated layers, row and distinct key counts must be equal.
    """
    tables = list(_iter_tables(lake, dates))
    stored_keys = union_all(
        df.selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS table_name",
            INGEST_DATE,
            f"nullif({df.columns[0]}, '') AS record_key",
            "1L AS rows",
        )
        for layer, name, df in tables
    )
    zero_counts = create_literal_df(
        lake.spark,
        [(layer, name, day, None, 0) for layer, name, _ in tables for day in dates],
        f"layer string, table_name string, {INGEST_DATE} date, record_key string, rows long",
    )
    return (
        stored_keys.unionByName(zero_counts)
        .groupBy("layer", "table_name", INGEST_DATE)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("record_key").alias("distinct_keys"),
        )
    )


def curated_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each curated table with its processed source by key, per ingest date.

    A duplicate can mask a missing row in the totals, so ``missing_rows`` and ``surplus_rows`` are
    reported separately. A date that gained rows from a replay or repair shows missing rows until
    it is curated again.
    """
    layers = open_layers(spark, data_dir)

    def union_layer_keys(name: str, curated_df: DataFrame) -> DataFrame:
        entity = SOURCE_ENTITIES[name]
        layer_dfs = {"processed": layers.processed(entity), "curated": curated_df}
        key_exprs = (INGEST_DATE, f"{entity.key} AS record_key")
        return union_with_label(
            "layer",
            {layer: df.selectExpr(*key_exprs) for layer, df in layer_dfs.items()},
        )

    tables = {name: union_layer_keys(name, df) for name, df in layers.curated().items()}
    count_diff = F.col("processed") - F.col("curated")
    return (
        union_with_label("table_name", tables)
        .groupBy("table_name", INGEST_DATE, "record_key")
        .agg(
            *(
                F.count_if(F.col("layer") == name).alias(name)
                for name in ("processed", "curated")
            )
        )
        .groupBy("table_name", INGEST_DATE)
        .agg(
            F.sum("processed").alias("processed_rows"),
            F.sum("curated").alias("curated_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
            F.bool_and(count_diff == 0).alias("is_reconciled"),
        )
    )


def _iter_tables(
    lake: Lake, dates: Collection[date]
) -> Iterator[tuple[str, str, DataFrame]]:
    for entity in lake.entities:
        yield "raw", entity.name, read_raw(lake.spark, lake.raw_dir, entity, dates)
        yield "processed", entity.name, lake.processed(entity).read(dates)
        yield "quarantine", entity.name, lake.quarantine(entity).read(dates)
    for name in CURATED_SCHEMAS:
        yield "curated", name, lake.curated(name).read(dates)
