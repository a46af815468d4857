"""Infer candidate rules from dirty raw data, as a draft for the next version of the data contract.

Only entity and field names are assumed. Every rule has some violations in dirty data, so a rule is
suggested when nearly all rows satisfy it; ``support`` is the fraction that do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE, Entity
from waybill.functions.parsing import parse_sql
from waybill.operators.frames import union_entity_reports, union_with_label
from waybill.operators.percentiles import (
    FREQUENCY,
    GROUP_SIZE,
    VALUE,
    with_cumulative_counts,
    value_at_rank,
)
from waybill.plans.lake import open_layers
from waybill.plans.layers import Layers
from waybill.quality.profile import FIELD_KEY, count_rows_where, count_raw_values
from waybill.session import run_concurrently
from waybill.sources.scratch import materialize

MIN_SUPPORT = 0.9

# Lower for keys, which are occasionally duplicated and whose distinct count is approximate.
_MIN_KEY_SUPPORT = 0.8

# Lower for foreign keys: orphaned rows are common, while unrelated fields barely overlap.
_MIN_REFERENCE_SUPPORT = 0.7

# A field is optional if it is missing from more than this share of rows.
_MAX_MISSING_SHARE = 0.05

# Limits for an allowed-values list: its maximum length and each value's minimum share of rows.
_MAX_LIST_LENGTH = 12
_MIN_VALUE_SHARE = 0.005

# Share of values trimmed from each tail when inferring a range.
_TAIL_SHARE = 0.01

# Narrowest type first. Zero-padded numbers are codes, so they do not indicate a numeric type.
_TYPES = ("boolean", "int", "double", "date", "timestamp")
_MAX_PADDED_SHARE = 0.01


def suggest_contract_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per suggestion: ``entity``, ``field_name``, ``kind``, ``rule`` and ``support``.

    The kinds are 'type', 'required', 'key', 'values', 'range', 'form' and 'references'.
    """
    layers = open_layers(spark, data_dir)
    value_counts_df, keys = run_concurrently(
        spark,
        [
            lambda: materialize(count_raw_values(layers)),
            lambda: materialize(_infer_keys(layers)),
        ],
    )
    profile_df = materialize(_profile_fields(value_counts_df))
    # The profile has one row per field, so it is small enough to broadcast.
    non_empty_df = value_counts_df.filter("text != ''").join(
        F.broadcast(profile_df), list(FIELD_KEY)
    )
    string_values_df = non_empty_df.filter("type = 'string'")
    suggestions = {
        "type": profile_df.selectExpr(
            *FIELD_KEY, "type AS rule", "type_support AS support"
        ),
        "required": profile_df.filter(
            f"present_rows >= {1 - _MAX_MISSING_SHARE} * all_rows"
        ).selectExpr(
            *FIELD_KEY, "'not missing' AS rule", "present_rows / all_rows AS support"
        ),
        "key": keys.selectExpr(
            *FIELD_KEY, "'unique per ingest date' AS rule", "support"
        ),
        "values": _infer_allowed_values(string_values_df),
        "range": _infer_ranges(non_empty_df.filter("type IN ('int', 'double')")),
        "form": _infer_patterns(string_values_df),
        "references": _infer_foreign_keys(string_values_df, keys),
    }
    return union_with_label("kind", suggestions).select(
        *FIELD_KEY, "kind", "rule", "support"
    )


def _profile_fields(value_counts_df: DataFrame) -> DataFrame:
    non_empty_count = count_rows_where("text != ''")
    is_zero_padded = (
        count_rows_where(r"text RLIKE '^0\\d'") > _MAX_PADDED_SHARE * non_empty_count
    )
    candidates = []
    for type_name in _TYPES:
        support = (
            count_rows_where(f"({parse_sql('text', type_name)}) IS NOT NULL")
            / non_empty_count
        )
        matches_type = (support >= MIN_SUPPORT) & ~(
            is_zero_padded & F.lit(type_name in ("int", "double"))
        )
        candidates.append(
            F.when(
                matches_type,
                F.struct(F.lit(type_name).alias("type"), support.alias("share")),
            )
        )
    string_fallback = F.struct(F.lit("string").alias("type"), F.lit(1.0).alias("share"))
    return (
        value_counts_df.groupBy(*FIELD_KEY)
        .agg(
            F.sum("rows").alias("all_rows"),
            non_empty_count.alias("present_rows"),
            F.when(non_empty_count > 0, F.coalesce(*candidates, string_fallback)).alias(
                "best"
            ),
        )
        .filter("present_rows > 0")
        .selectExpr(
            *FIELD_KEY,
            "all_rows",
            "present_rows",
            "best.type",
            "best.share AS type_support",
        )
    )


def _infer_keys(layers: Layers) -> DataFrame:
    """Find each entity's first field that is approximately unique within an ingest date."""

    def estimate_uniqueness(entity: Entity) -> DataFrame:
        field_stats_sql = ", ".join(
            f"""struct({position} AS place, '{name}' AS field_name, least(1D, try_divide(
                hll_sketch_estimate(hll_sketch_agg(xxhash64({name}, {INGEST_DATE}), 14)), count(*)
            )) AS support, count(*) AS rows)"""
            for position, name in enumerate(entity.field_names)
        )
        summary_df = layers.raw(entity).selectExpr(
            f"array({field_stats_sql}) AS fields"
        )
        return summary_df.selectExpr("inline(fields)")

    return (
        union_entity_reports(estimate_uniqueness)
        .filter(f"rows > 0 AND support >= {_MIN_KEY_SUPPORT}")
        .groupBy("entity")
        .agg(F.min(F.struct("place", "field_name", "support")).alias("key"))
        .select("entity", "key.field_name", "key.support")
    )


def _infer_allowed_values(string_values_df: DataFrame) -> DataFrame:
    frequent_values_df = string_values_df.filter(
        F.col("rows") >= _MIN_VALUE_SHARE * F.col("present_rows")
    )
    return (
        frequent_values_df.groupBy(*FIELD_KEY)
        .agg(F.sort_array(F.collect_list("text")).alias("values"), _support_ratio())
        .filter(
            (F.size("values") <= _MAX_LIST_LENGTH) & (F.col("support") >= MIN_SUPPORT)
        )
        .select(*FIELD_KEY, F.array_join("values", ", ").alias("rule"), "support")
    )


def _infer_ranges(numeric_values_df: DataFrame) -> DataFrame:
    counts_df = numeric_values_df.selectExpr(
        *FIELD_KEY, f"{parse_sql('text', 'double')} AS {VALUE}", f"rows AS {FREQUENCY}"
    ).filter(f"{VALUE} IS NOT NULL")
    tail_count = F.floor(F.col(GROUP_SIZE) * _TAIL_SHARE)
    bounds = with_cumulative_counts(counts_df, FIELD_KEY).groupBy(*FIELD_KEY)
    bounds = bounds.agg(
        value_at_rank(tail_count + 1).alias("low"),
        value_at_rank(F.col(GROUP_SIZE) - tail_count).alias("high"),
    )
    in_range_count = F.sum(
        F.when(F.col(VALUE).between(F.col("low"), F.col("high")), F.col(FREQUENCY))
    )
    return (
        counts_df.join(F.broadcast(bounds), list(FIELD_KEY))
        .groupBy(*FIELD_KEY, F.concat_ws(" to ", "low", "high").alias("rule"))
        .agg((in_range_count / F.sum(FREQUENCY)).alias("support"))
    )


def _infer_patterns(string_values_df: DataFrame) -> DataFrame:
    """Infer a regex matching most values of each field by masking decimal digits, or else hex."""
    masked_values = F.array(
        *(
            F.struct(
                F.lit(digit_class).alias("digit"),
                F.regexp_replace("text", digit_class, "#").alias("shape"),
            )
            for digit_class in ("[0-9]", "[0-9a-f]")
        )
    )
    frequent_patterns_df = (
        string_values_df.filter("text RLIKE '^[A-Za-z0-9_-]+$' AND text RLIKE '[0-9]'")
        .select(*FIELD_KEY, "rows", "present_rows", F.inline(masked_values))
        .groupBy(*FIELD_KEY, "digit", "shape")
        .agg(_support_ratio())
        .filter(F.col("support") >= MIN_SUPPORT)
    )
    specificity_rank = F.row_number().over(
        Window.partitionBy(*FIELD_KEY).orderBy(F.length("digit"))
    )
    pattern_sql = """array_join(transform(regexp_extract_all(shape, '(#+|[^#]+)'),
        run -> if(run LIKE '#%', concat(digit, '{', length(run), '}'), run)), '')"""
    return (
        frequent_patterns_df.withColumn("choice", specificity_rank)
        .filter("choice = 1")
        .selectExpr(*FIELD_KEY, f"{pattern_sql} AS rule", "support")
    )


def _infer_foreign_keys(string_values_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Find fields that mostly hold another entity's keys. A value joins at most once per entity."""
    parent_keys_df = string_values_df.join(
        F.broadcast(keys.select(*FIELD_KEY)), list(FIELD_KEY)
    ).select(
        F.col("entity").alias("parent"),
        F.concat_ws(".", *FIELD_KEY).alias("rule"),
        "text",
    )
    return (
        string_values_df.join(parent_keys_df, "text")
        .filter("entity != parent")
        .groupBy(*FIELD_KEY, "rule")
        .agg(_support_ratio())
        .filter(F.col("support") >= _MIN_REFERENCE_SUPPORT)
    )


def _support_ratio():
    return (F.sum("rows") / F.max("present_rows")).alias("support")
