"""Pre-load completeness and structure checks for landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import ENTITIES, INGEST_DATE
from waybill.functions.parsing import csv_values_sql, json_object_sql, in_list_sql
from waybill.operators.skew import build_lookup_table
from waybill.sources.landing import blank_line_sql
from waybill.sources.line_archive import FILE_KEY, get_file_sizes, read_lines
from waybill.sources.manifests import read_manifests


def landing_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all entities and a manifest have arrived for each date with files.

    A missing entity is an 'error' and a missing manifest a 'warning'; any other date is 'ready'.
    ``data_dir`` is a landing folder or an archive of one.
    """
    files_df = get_file_sizes(spark, data_dir).select(
        INGEST_DATE, "entity", "size_bytes"
    )
    manifests_df = read_manifests(spark, data_dir).select(INGEST_DATE)
    expected_entities = F.lit([entity.name for entity in ENTITIES])
    status = (
        F.when(F.col("missing_entities") != "", "error")
        .when(F.col("manifests") == 0, "warning")
        .otherwise("ready")
    )
    return (
        files_df.unionByName(manifests_df, allowMissingColumns=True)
        .groupBy(INGEST_DATE)
        .agg(
            F.count("entity").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(F.col("entity").isNull()).alias("manifests"),
            F.array_join(
                F.array_except(expected_entities, F.collect_set("entity")), ","
            ).alias("missing_entities"),
        )
        .filter("files > 0")
        .withColumn("verdict", status)
    )


def landing_structure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report structural problems in each file that positional parsing would silently accept.

    CSV files are checked for a 'reordered' or 'different' header, lines with too few or too many
    values, and repeated headers. JSON Lines files are checked for lines that are not valid objects.
    ``data_dir`` is a landing folder or an archive of one.
    """
    csv_entities = [entity for entity in ENTITIES if entity.file_format == "csv"]
    is_csv = f"entity IN {in_list_sql(entity.name for entity in csv_entities)}"
    schema_cases = (
        f"WHEN '{entity.name}' THEN array{in_list_sql(entity.field_names)}"
        for entity in csv_entities
    )
    lines_df = read_lines(spark, data_dir).withColumns(
        {
            "is_blank": F.expr(blank_line_sql("line_text")),
            "fields": F.expr(f"CASE entity {' '.join(schema_cases)} END"),
        }
    )
    header_without_bom = r"regexp_replace(min_by(line_text, line_no), '^\\uFEFF', '')"
    headers_df = build_lookup_table(
        lines_df.filter(f"{is_csv} AND NOT is_blank"),
        FILE_KEY,
        F.min("line_no").alias("header_no"),
        F.expr(csv_values_sql(header_without_bom)).alias("header"),
    )
    is_malformed_json = f"{json_object_sql('line_text', 'any_member string')} IS NULL"
    parsed_df = (
        lines_df.join(headers_df, FILE_KEY, "left")
        .withColumn("is_record", F.expr("NOT is_blank AND NOT line_no <=> header_no"))
        .selectExpr(
            "*",
            f"CASE WHEN is_record AND {is_csv} THEN {csv_values_sql('line_text')} END AS values",
            f"is_record AND NOT {is_csv} AND {is_malformed_json} AS is_broken",
            f"""CASE WHEN NOT {is_csv} THEN 'none'
                     WHEN header = fields THEN 'ok'
                     WHEN sort_array(header) = sort_array(fields) THEN 'reordered'
                     ELSE 'different' END AS header_state""",
        )
    )
    field_count_diff = F.array_size("values") - F.array_size("fields")
    counts_df = parsed_df.groupBy(*FILE_KEY, "header_state").agg(
        F.count_if("is_record").alias("records"),
        F.count_if("is_blank").alias("blank_lines"),
        F.count_if(field_count_diff < 0).alias("short_lines"),
        F.count_if(field_count_diff > 0).alias("long_lines"),
        F.count_if(F.col("values") == F.col("header")).alias("repeated_headers"),
        F.count_if("is_broken").alias("broken_lines"),
    )
    return counts_df.select(
        *FILE_KEY, "records", "blank_lines", "header_state", *counts_df.columns[-4:]
    )
