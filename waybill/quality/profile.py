"""Column profiling for the raw layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import ENTITIES, Entity
from waybill.functions.parsing import parse_sql
from waybill.operators.frames import create_literal_df, union_all
from waybill.plans.lake import open_layers
from waybill.plans.layers import Layers

FIELD_KEY = ("entity", "field_name")

# Every value is shuffled with its field, so encode fields by index in this list to cut shuffle size.
_FIELDS = [(entity, field) for entity in ENTITIES for field in entity.fields]


def count_raw_values(layers: Layers) -> DataFrame:
    """Count the ``rows`` for each distinct ``text`` value of each raw field, including null.

    Scans each entity once. Downstream expressions are then evaluated once per distinct value
    rather than once per row. A field with no rows still appears, with a null value and a 0 count.
    """
    return _with_field_names(_count_values_by_field_index(layers))


def count_rows_where(condition: str) -> Column:
    """Build an aggregate over :func:`count_raw_values` that counts rows matching a SQL condition."""
    return F.sum(F.expr(f"if({condition}, rows, 0)"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field's completeness, parse failures, exact cardinality, lengths and mode."""
    parse_failure_cases = " ".join(
        f"WHEN {field_index} THEN ({parse_sql('value', field.type)}) IS NULL"
        for field_index, (_, field) in enumerate(_FIELDS)
        if field.type != "string"
    )
    most_frequent = F.min(
        F.expr("if(value IS NULL, NULL, struct(-rows AS negated, value))")
    )
    return _with_field_names(
        _count_values_by_field_index(open_layers(spark, data_dir))
        .withColumn("value", F.nullif("text", F.lit("")))
        .groupBy("field_no")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where("text IS NULL").alias("null_values"),
            count_rows_where("text = ''").alias("empty_values"),
            count_rows_where(
                f"text != '' AND CASE field_no {parse_failure_cases} END"
            ).alias("unparseable_values"),
            F.count("value").alias("distinct_values"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent.getField("value").alias("top_value"),
            (-most_frequent.getField("negated")).alias("top_count"),
        )
    )


def _count_values_by_field_index(layers: Layers) -> DataFrame:
    def unpivot_fields(entity: Entity) -> DataFrame:
        offset = _FIELDS.index((entity, entity.fields[0]))
        exploded_df = layers.raw(entity).select(
            F.posexplode(F.array(*entity.field_names))
        )
        return exploded_df.selectExpr(
            f"{offset} + pos AS field_no", "col AS text", "1 AS rows"
        )

    values_df = union_all(map(unpivot_fields, ENTITIES))
    placeholders_df = create_literal_df(
        values_df.sparkSession,
        [(field_index, None, 0) for field_index in range(len(_FIELDS))],
        "field_no int, text string, rows int",
    )
    return (
        values_df.union(placeholders_df)
        .groupBy("field_no", "text")
        .agg(F.sum("rows").alias("rows"))
    )


def _with_field_names(df: DataFrame) -> DataFrame:
    field_index = F.col("field_no")
    return df.select(
        F.lit([entity.name for entity, _ in _FIELDS])[field_index].alias("entity"),
        F.lit([field.name for _, field in _FIELDS])[field_index].alias("field_name"),
        "*",
    ).drop("field_no")
