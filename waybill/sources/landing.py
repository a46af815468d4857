"""Read and write CSV or JSON Lines landing files at ``<entity>/ingest_date=<day>/<name>``.

Files are read with explicit all-string schemas and no record is dropped: a CSV line with the wrong
number of fields is padded or truncated to fit, and a malformed JSON line becomes an all-null
record. Rejecting bad rows is left to validation, which can report the reason.
"""

from __future__ import annotations

import csv
from collections.abc import Collection, Iterable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from waybill.entities import ENTITIES, INGEST_DATE, Entity
from waybill.functions.parsing import json_string_fields_sql
from waybill.functions.text import decode_path
from waybill.operators.frames import create_literal_df
from waybill.sources import storage
from waybill.sources.dated_table import date_folder, date_folders

# Upstream CSV dialect: the header is ignored, quotes are escaped by doubling, whitespace is kept.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


class IncompleteDelivery(RuntimeError):
    """Raised when one or more entities have no files for an ingest date."""

    def __init__(self, day: date, missing: list[str]) -> None:
        super().__init__(f"no files of {', '.join(missing)} for {day}")
        self.day = day
        self.missing = missing


def missing_entities(
    spark: SparkSession,
    landing_dir: str,
    day: date,
    entities: Iterable[Entity] = ENTITIES,
) -> list[str]:
    """Return the names of entities that have no data file for the given date."""
    partition_dirs = {
        entity.name: date_folder(f"{landing_dir}/{entity.name}", day)
        for entity in entities
    }
    return [
        name
        for name, path in partition_dirs.items()
        if not (storage.exists(spark, path) and storage.find_data_file(spark, path))
    ]


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    entity: Entity,
    dates: Collection[date] | None = None,
    *,
    check_header: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read an entity's records as strings, adding ``ingest_date`` and ``_source_file``.

    Args:
        dates: Ingest dates to read. Defaults to all.
        check_header: Fail if a CSV header does not match the entity's field names. Otherwise
            values are mapped by position regardless of the header.
        multiline: Allow quoted CSV values to span lines. This makes the files non-splittable.
    """
    entity_dir = f"{landing_dir}/{entity.name}"
    paths = date_folders(spark, entity_dir, dates)
    if not paths:
        schema = f"{entity.text_schema}, {INGEST_DATE} date, _source_file string"
        return create_literal_df(spark, [], schema)
    reader = spark.read.options(basePath=entity_dir)
    if multiline and entity.file_format == "csv":
        # Setting lineSep explicitly preserves carriage returns inside quoted values.
        reader = reader.options(**CSV_OPTIONS, multiLine=True, lineSep="\n")
        schema = f"{entity.text_schema}, {INGEST_DATE} date"
        records = reader.csv(paths, schema, enforceSchema=not check_header)
        return records.select(
            *entity.field_names, *_source_metadata_columns("_metadata.file_path")
        )
    return _records(reader, paths, entity, check_header)


def stream_landing(spark: SparkSession, landing_dir: str, entity: Entity) -> DataFrame:
    """Stream an entity's landing files as they arrive, parsed as in :func:`read_landing`."""
    return _records(spark.readStream, f"{landing_dir}/{entity.name}", entity)


def write_landing(df: DataFrame, landing_dir: str, entity: Entity) -> None:
    """Write string-typed rows as landing files. Fails if the entity's directory already exists.

    All values round-trip when read with ``multiline=True``, except that CSV cannot distinguish
    empty strings from nulls.
    """
    writer = (
        df.select(*entity.field_names, INGEST_DATE)
        .hint("rebalance", INGEST_DATE)
        .write.partitionBy(INGEST_DATE)
        .option("lineSep", "\n")
    )
    entity_dir = f"{landing_dir}/{entity.name}"
    if entity.file_format == "csv":
        writer.options(**CSV_OPTIONS, quoteAll=True).csv(entity_dir)
    else:
        writer.option("ignoreNullFields", False).json(entity_dir)


def blank_line_sql(line: str) -> str:
    """Return a SQL predicate that matches blank lines."""
    return f"trim({line}) = ''"


def json_record_sql(line: str, entity: Entity) -> str:
    """Return a SQL generator that parses a JSON line into entity fields (all null if malformed)."""
    return f"inline(array({json_string_fields_sql(line, entity.field_names)}))"


def _records(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    entity: Entity,
    check_header: bool = False,
) -> DataFrame:
    lines = reader.schema(f"value string, {INGEST_DATE} date").text(paths)
    lines = lines.filter(f"NOT {blank_line_sql('value')}").select(
        "value", INGEST_DATE, "_metadata.file_path", "_metadata.file_block_start"
    )
    fields = F.expr(json_record_sql("value", entity))
    if entity.file_format == "csv":
        lines = _drop_header_lines(lines, entity.field_names if check_header else None)
        fields = F.inline(F.array(F.from_csv("value", entity.text_schema, CSV_OPTIONS)))
    return lines.select(fields, *_source_metadata_columns("file_path"))


def _source_metadata_columns(file_path_col: str) -> tuple[str, Column]:
    return INGEST_DATE, decode_path(F.col(file_path_col)).alias("_source_file")


def _drop_header_lines(
    lines: DataFrame, expected_header: list[str] | None
) -> DataFrame:
    """Drop each file's header during the scan, validating it if ``expected_header`` is given.

    Spark's CSV source treats tab-only lines as blank, and SQL cannot identify a file's first line
    without a shuffle or a second scan. Only the first line of each file is inspected in Python.
    """

    def skip_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_paths = set()
        for batch in batches:
            first_split_paths = pc.if_else(
                pc.equal(batch["file_block_start"], 0), batch["file_path"], None
            )
            runs = pc.run_end_encode(first_split_paths)
            is_record = np.ones(len(batch), bool)
            for path, row_index in zip(
                runs.values.to_pylist(), [0, *runs.run_ends.to_pylist()]
            ):
                if path and path not in seen_paths:
                    seen_paths.add(path)
                    is_record[row_index] = False
                    header = batch["value"][row_index]
                    if (
                        expected_header
                        and next(csv.reader([header.as_py().lower()]))
                        != expected_header
                    ):
                        raise ValueError(
                            f"the header of {path} is not {','.join(expected_header)}"
                        )
            yield batch.filter(is_record)

    return lines.mapInArrow(skip_headers, lines.schema)
