"""Reports on rows excluded from the processed layer: counts, root causes, duplicates and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.entities import ENTITIES, INGEST_DATE, Entity, with_lineage_schema
from waybill.functions.hashing import uniform
from waybill.functions.parsing import present_sql
from waybill.operators.dedup import COPY_COUNT, collapse_hot_keys, nulls_last_struct
from waybill.operators.frames import union_entity_reports, repeat_rows
from waybill.operators.rules import (
    DUPLICATE,
    REASON_SEPARATOR,
    REASONS,
    first_reason,
    build_foreign_key_rule,
    build_row_rules,
)
from waybill.operators.skew import semi_join, build_lookup_table
from waybill.operators.validation import none_broken_sql, with_typed_values
from waybill.plans.lake import open_layers
from waybill.session import map_concurrently
from waybill.sources.dated_table import DatedTable
from waybill.sources.scratch import materialize, new_scratch_path


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections per entity, date, error code and field, with their share of the raw rows.

    A row with several reasons counts under each. Removed duplicates count only under E02.
    """
    layers = open_layers(spark, data_dir)
    key_by_entity = F.create_map(
        *(F.lit(name) for entity in ENTITIES for name in (entity.name, entity.key))
    )
    daily_window = Window.partitionBy("entity", INGEST_DATE)
    outcomes_df = union_entity_reports(layers.outcomes).withColumn(
        "raw_rows", F.sum("row_count").over(daily_window)
    )
    reason_parts = F.split("reason", ":")
    field_name = F.when(
        reason_parts[0] == DUPLICATE, key_by_entity[F.col("entity")]
    ).otherwise(reason_parts[1])
    return (
        outcomes_df.filter(f"{REASONS} != ''")
        .withColumn("reason", F.explode(F.split(REASONS, REASON_SEPARATOR)))
        .groupBy(
            "entity",
            INGEST_DATE,
            reason_parts[0].alias("error_code"),
            field_name.alias("field_name"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            (F.sum("row_count") / F.max("raw_rows")).alias("share_of_raw"),
        )
    )


def quarantine_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace cascading rejections through foreign keys to their root-cause rows.

    A row whose first reason is a foreign key to a row quarantined on the same date inherits that
    row's root cause; any other row is its own root. Comparing ``row_count`` with ``root_keys``
    shows how much data could be recovered by fixing a few rows.
    """
    layers = open_layers(spark, data_dir)

    def load_first_reasons(entity: Entity) -> DataFrame:
        foreign_key_cols = (field.name for field in entity.foreign_keys)
        return materialize(
            layers.quarantine(entity).select(
                F.nullif(entity.key, F.lit("")).alias("record_key"),
                INGEST_DATE,
                first_reason().alias("reason"),
                *foreign_key_cols,
            )
        )

    roots_by_entity: dict[str, DataFrame] = {}
    for entity, df in map_concurrently(spark, load_first_reasons, ENTITIES).items():
        root_sql = f"struct('{entity.name}' AS root_entity, reason AS root_reason, record_key AS key)"
        df = df.withColumn("root", F.expr(root_sql))
        for field in entity.foreign_keys:
            parents_df = roots_by_entity[field.references].selectExpr(
                f"record_key AS {field.name}", INGEST_DATE, "root AS inherited"
            )
            inherits_root = F.col("reason") == build_foreign_key_rule(field).reason
            df = (
                df.join(parents_df, [field.name, INGEST_DATE], "left")
                .withColumn(
                    "root",
                    F.coalesce(F.when(inherits_root, F.col("inherited")), "root"),
                )
                .drop("inherited")
            )
        roots_by_entity[entity.name] = df.select("record_key", INGEST_DATE, "root")
    return (
        union_entity_reports(
            lambda entity: roots_by_entity[entity.name].select(INGEST_DATE, "root.*")
        )
        .groupBy("entity", INGEST_DATE, "root_entity", "root_reason")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("key").alias("root_keys")
        )
    )


def find_duplicate_groups(
    raw_df: DataFrame, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Find keys that have multiple raw rows on the same ingest date.

    Returns:
        A summary per duplicated key and date, and the rows deduplication removes, with ``error_code``.
    """
    group_cols = [entity.key, INGEST_DATE]
    value_cols = [name for name in raw_df.columns if name not in group_cols]
    # Most keys are unique. Finding duplicates by hash keeps unique rows out of later aggregations.
    hashed_df = raw_df.filter(present_sql(entity.key)).withColumn(
        "_key_hash", F.xxhash64(*group_cols)
    )
    counts_df = build_lookup_table(hashed_df, ["_key_hash"], F.count("*").alias("sent"))
    duplicate_hashes_df = materialize(counts_df.filter("sent > 1").drop("sent"))

    def count_exact_duplicates(hot_df: DataFrame, key: str) -> DataFrame:
        return hot_df.groupBy(*hot_df.columns).agg(F.count("*").alias(COPY_COUNT))

    candidates_df = semi_join(
        collapse_hot_keys(hashed_df, entity.key, count_exact_duplicates),
        duplicate_hashes_df,
    )
    candidates_df = materialize(
        candidates_df.groupBy(*raw_df.columns).agg(F.sum(COPY_COUNT).alias(COPY_COUNT))
    )

    validated_df = with_typed_values(candidates_df, entity).withColumn(
        "_sound", F.expr(none_broken_sql(build_row_rules(entity)))
    )
    groups_df = materialize(
        validated_df.groupBy(*group_cols).agg(
            F.sum(COPY_COUNT).alias("copies"),
            F.count_distinct(F.struct(*entity.field_names)).alias("variants"),
            F.min(F.struct(nulls_last_struct(value_cols).alias("row"), "_sound")).alias(
                "kept"
            ),
            F.bool_or("_sound").alias("any_sound"),
        )
    ).filter("copies > 1")
    summary_df = groups_df.selectExpr(
        INGEST_DATE,
        f"{entity.key} AS record_key",
        "copies",
        "variants",
        "kept.row._source_file AS kept_file",
        "any_sound AND NOT kept._sound AS displaced_sound_copy",
    )
    is_kept = (nulls_last_struct(value_cols) == F.col("kept.row")).cast("long")
    removed_df = candidates_df.join(groups_df, group_cols).select(
        *raw_df.columns, (F.col(COPY_COUNT) - is_kept).alias(COPY_COUNT)
    )
    return summary_df, repeat_rows(removed_df, COPY_COUNT).withColumn(
        "error_code", F.lit(DUPLICATE)
    )


def duplicate_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows that deduplication removes, and summarise them per key and date.

    Deduplication runs before validation, so an invalid duplicate can be kept over a valid one. Such
    keys are flagged because their data can be recovered from the written rows.
    """
    layers = open_layers(spark, data_dir)
    audit_dir = output_dir or new_scratch_path(spark, "duplicates")

    def audit_entity(entity: Entity) -> DataFrame:
        summary_df, removed_df = find_duplicate_groups(layers.raw(entity), entity)
        schema = f"{with_lineage_schema(entity.text_schema)}, error_code string"
        DatedTable(spark, f"{audit_dir}/{entity.name}", schema).create(removed_df)
        return summary_df

    return union_entity_reports(map_concurrently(spark, audit_entity, ENTITIES).get)


def stratified_sample(
    df: DataFrame, strata: list[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, uniformly and independently of input order.

    Each row gets an exponentially distributed sort key from its content hash, and the rows with the
    smallest keys are selected. Identical rows are collapsed to a count, and only their ``size``
    smallest keys are generated, as cumulative sums of exponential gaps. Each task emits only its
    local top ``size`` rows per stratum.
    """
    input_cols = df.columns
    counts_df = materialize(df.groupBy(*input_cols).agg(F.count("*").alias(COPY_COUNT)))

    def draw_exponential_gap(copy_index):
        uniform_draw = uniform(seed, F.to_json(F.struct(*input_cols)), copy_index)
        return -F.log(uniform_draw) / (F.col(COPY_COUNT) - copy_index)

    copy_indices = F.sequence(F.lit(0), F.col("_copy"))
    candidates_df = counts_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.least(COPY_COUNT, F.lit(size)) - 1))
    ).withColumn(
        "_wait",
        F.aggregate(
            copy_indices, F.lit(0.0), lambda acc, i: acc + draw_exponential_gap(i)
        ),
    )
    sample_df = candidates_df.withColumn(
        "draw_no",
        F.row_number().over(Window.partitionBy(*strata).orderBy("_wait", *input_cols)),
    ).filter(F.col("draw_no") <= size)
    stratum_sizes_df = counts_df.groupBy(*strata).agg(
        F.sum(COPY_COUNT).alias("stratum_rows")
    )
    return sample_df.join(stratum_sizes_df, strata).select(
        *strata,
        "draw_no",
        "stratum_rows",
        (F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))).alias("weight"),
        *(name for name in input_cols if name not in strata),
    )


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a reproducible sample per entity and first reason, weighted to the whole quarantine."""
    layers = open_layers(spark, data_dir)
    quarantine_df = union_entity_reports(
        lambda entity: layers.quarantine(entity).select(
            first_reason().alias("first_reason"),
            INGEST_DATE,
            F.col(entity.key).alias("record_key"),
            REASONS,
        )
    )
    return stratified_sample(quarantine_df, ["entity", "first_reason"], size, seed)
