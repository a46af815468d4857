"""Fault manifests: JSON documents that list the test faults injected by upstream producers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE
from waybill.functions.parsing import json_object_sql
from waybill.functions.text import decode_path
from waybill.operators.frames import create_literal_df
from waybill.sources import storage
from waybill.sources.files import write_files

MANIFEST_FOLDER = "_manifests"

_ENTRIES_PER_MANIFEST = 10_000

_ENTRY_SCHEMA = (
    "entity string, error_code string, pk_value string, field string, detail string"
)
_BODY_SCHEMA = f"""
    ingest_date string, config struct<error_rate double>, injected_error_count bigint,
    errors array<struct<{_ENTRY_SCHEMA}>>, _corrupt_record string"""


def parse_manifest_date(file_name: Column) -> Column:
    """Parse the date from a name like ``errors_manifest_20260302_00001.json``; null if absent."""
    return F.try_to_date(F.regexp_extract(file_name, r"_(\d{8})[_.]", 1), "yyyyMMdd")


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per manifest with ``file_name``, ``ingest_date`` and ``body``.

    Reads the first location that exists under ``folder``: the ``error_manifests.parquet`` archive
    table, the ``_manifests`` directory, or ``landing/_manifests`` when ``folder`` is a lake root.
    """
    schema = f"file_name string, {INGEST_DATE} date, body string"
    archive_path = f"{folder}/error_manifests.parquet"
    if storage.exists(spark, archive_path):
        return spark.read.schema(schema).parquet(archive_path)
    file_name = decode_path(F.col("_metadata.file_name"))
    for manifest_dir in (
        f"{folder}/{MANIFEST_FOLDER}",
        f"{folder}/landing/{MANIFEST_FOLDER}",
    ):
        if storage.exists(spark, manifest_dir):
            bodies = spark.read.text(manifest_dir, wholetext=True)
            return bodies.select(
                file_name, parse_manifest_date(file_name), "value"
            ).toDF("file_name", INGEST_DATE, "body")
    return create_literal_df(spark, [], schema)


def build_manifest_bodies(faults: DataFrame, error_rate: float, seed: int) -> DataFrame:
    """Build size-limited manifests from faults numbered by ``fault_no`` per entity and date."""
    entry_sql = "struct(entity, error_code, pk_value, field_name AS field, detail)"
    part_no = F.expr(f"(fault_no - 1) DIV {_ENTRIES_PER_MANIFEST}").alias("part")
    document_sql = f"""struct(
        {INGEST_DATE}, struct({error_rate}D AS error_rate, {seed}L AS seed) AS config,
        size(errors) AS injected_error_count, errors)"""
    return (
        faults.groupBy(INGEST_DATE, "entity", part_no)
        .agg(F.sort_array(F.collect_list(F.expr(entry_sql))).alias("errors"))
        .selectExpr(
            f"""format_string('errors_manifest_%s_%s_%05d.json',
                replace(string({INGEST_DATE}), '-'), entity, part) AS file_name""",
            f"to_json({document_sql}, map('pretty', 'true')) AS body",
        )
    )


def manifests_to_file_chunks(manifests: DataFrame) -> DataFrame:
    """Convert each manifest to a single file chunk keyed by ``_manifests/<file_name>``."""
    return manifests.selectExpr(
        f"concat('{MANIFEST_FOLDER}/', file_name) AS object_key",
        "1L AS position",
        "body AS text",
    )


def write_manifests(manifests: DataFrame, folder: str) -> None:
    """Write each manifest's ``body`` to its file under ``folder``."""
    write_files(manifests_to_file_chunks(manifests), folder)


def parse_manifest_faults(manifests: DataFrame) -> DataFrame:
    """Return every manifest entry that is a JSON object, with the manifest's ingest date.

    Entries are parsed individually, so a non-object element does not invalidate the others.
    """
    document_sql = json_object_sql("body", "ingest_date string, errors array<string>")
    elements = manifests.selectExpr(
        INGEST_DATE, f"explode({document_sql}.errors) AS element"
    )
    objects = elements.filter(F.col("element").startswith("{"))
    return objects.select(
        INGEST_DATE, F.inline(F.array(F.from_json("element", _ENTRY_SCHEMA)))
    )


def flatten_manifests(manifests: DataFrame) -> DataFrame:
    """Return one row per entry, or a single row with ``entry_no`` 0 for a manifest with no entries.

    ``manifest_state`` is 'unreadable' if the body is truncated or does not match the schema,
    'miscounted' if the declared count differs from the number of entries, and 'ok' otherwise.
    """
    parsed = manifests.select(
        "file_name",
        INGEST_DATE,
        F.expr(json_object_sql("body", "ingest_date string"))
        .isNotNull()
        .alias("complete"),
        F.from_json("body", _BODY_SCHEMA).alias("document"),
    ).withColumn(
        "document",
        F.expr(
            "CASE WHEN complete AND document._corrupt_record IS NULL THEN document END"
        ),
    )
    entry_count = F.coalesce(F.array_size("document.errors"), F.lit(0))
    state = (
        F.when(F.col("document").isNull(), "unreadable")
        .when(F.col("document.injected_error_count") == entry_count, "ok")
        .otherwise("miscounted")
    )
    return parsed.select(
        "file_name",
        INGEST_DATE,
        state.alias("manifest_state"),
        F.col("document.injected_error_count").alias("declared_count"),
        "document.config.error_rate",
        F.posexplode_outer("document.errors").alias("position", "entry"),
    ).selectExpr(
        "file_name",
        "coalesce(position + 1, 0) AS entry_no",
        INGEST_DATE,
        "manifest_state",
        "declared_count",
        "error_rate",
        "entry.entity",
        "entry.error_code",
        "entry.pk_value",
        "entry.field AS field_name",
        "entry.detail",
    )


def read_error_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the manifests in a directory, flagging unreadable and miscounted ones."""
    return flatten_manifests(read_manifests(spark, data_dir))
