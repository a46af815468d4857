"""Test data builders for feed rows and files. Rows are valid unless a test overrides fields."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from waybill.entities import (
    ENTITIES,
    INGEST_DATE,
    LINEAGE_COLUMNS,
    Entity,
    with_lineage_schema,
)
from waybill.operators.frames import create_literal_df

DAY = date(2026, 3, 2)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``DAY``."""
    return DAY + timedelta(days=offset)


def instant(hours: float) -> datetime:
    """Return the UTC timestamp ``hours`` hours after the start of ``DAY``."""
    midnight = datetime(DAY.year, DAY.month, DAY.day, tzinfo=UTC)
    return midnight + timedelta(seconds=round(hours * 3600))


def at(hours: float) -> str:
    """Return :func:`instant` as a string in the feeds' ISO 8601 format."""
    return instant(hours).strftime("%Y-%m-%dT%H:%M:%SZ")


def warehouse(key: str | None = "WH-001", **changes) -> dict:
    defaults = ["Nave Norte", "Alba", "Norte", "ES", "1000", "2020-01-01", "true"]
    return _make_row(ENTITIES[0], key, defaults, changes)


def route(key: str | None = "RT-0001", **changes) -> dict:
    return _make_row(
        ENTITIES[1], key, ["WH-001", "Brezo", "Sur", "100.5", "24", "EuroLink"], changes
    )


def order(key: str | None = "ORD-1", **changes) -> dict:
    defaults = [
        "CUST-00001",
        at(1),
        "WH-001",
        "Brezo",
        "01234",
        "2",
        "3.5",
        "10",
        "standard",
    ]
    return _make_row(ENTITIES[2], key, defaults, changes)


def shipment(key: str | None = "SHP-1", **changes) -> dict:
    defaults = ["ORD-1", "RT-0001", at(2), at(12), at(3), at(11), "delivered", "20"]
    return _make_row(ENTITIES[3], key, defaults, changes)


def event(key: str | None = "EV-1", **changes) -> dict:
    return _make_row(
        ENTITIES[4], key, ["SHP-1", at(4), "pickup", "Alba", None], changes
    )


def make_valid_rows(ingest_date: date = DAY) -> list[dict]:
    """Build one valid row per entity."""
    return [
        build(ingest_date=ingest_date)
        for build in (warehouse, route, order, shipment, event)
    ]


def to_raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Convert rows of a single entity to a DataFrame with its raw schema."""
    entity = rows[0]["entity"]
    data = [[row[name] for name in _raw_columns(entity)] for row in rows]
    return create_literal_df(spark, data, with_lineage_schema(entity.text_schema))


def to_raw_table(entity: Entity, rows: Iterable[dict]) -> pa.Table:
    """Filter ``rows`` to ``entity`` and return an Arrow table with its raw schema."""
    fields = [
        (n, pa.date32() if n == INGEST_DATE else pa.string())
        for n in _raw_columns(entity)
    ]
    return pa.Table.from_pylist(
        [row for row in rows if row["entity"] == entity], pa.schema(fields)
    )


def write_extract(output_dir: Path, rows: list[dict]) -> str:
    """Write one raw Parquet table per entity and return the extract's path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for entity in ENTITIES:
        pq.write_table(
            to_raw_table(entity, rows), output_dir / f"raw_{entity.name}.parquet"
        )
    return str(output_dir)


def write_corrections(output_dir: Path, rows: Iterable[tuple]) -> None:
    """Write the help desk's status corrections table to an extract."""
    column_names = ["correction_id", "shipment_id", "status", INGEST_DATE]
    table = pa.table(list(map(list, zip(*rows, strict=True))), column_names)
    pq.write_table(table, output_dir / "status_corrections.parquet")


def to_landing_lines(entity: Entity, rows: Iterable[dict]) -> list[str]:
    """Serialise rows to lines in the entity's landing format (JSONL, or CSV with a header)."""
    records = [{name: row[name] for name in entity.field_names} for row in rows]
    if entity.file_format == "jsonl":
        return [json.dumps(record) for record in records]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerows([entity.field_names, *map(dict.values, records)])
    return buffer.getvalue().splitlines()


def write_file(
    landing_dir: str | Path,
    entity: Entity,
    ingest_date: date,
    lines: list[str],
    name="part",
) -> Path:
    """Write one landing file."""
    path = Path(
        landing_dir,
        entity.name,
        f"{INGEST_DATE}={ingest_date}",
        f"{name}.{entity.file_format}",
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def write_landing(landing_dir: str | Path, rows: list[dict]) -> None:
    """Write one landing file per entity and ingest date in ``rows``."""
    for entity, ingest_date in {(row["entity"], row[INGEST_DATE]) for row in rows}:
        partition_rows = [
            row
            for row in rows
            if (row["entity"], row[INGEST_DATE]) == (entity, ingest_date)
        ]
        write_file(
            landing_dir, entity, ingest_date, to_landing_lines(entity, partition_rows)
        )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by ``repr``."""
    table = df.select(*columns).toArrow()
    rows = sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True), key=repr
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_files(root_dir: str | Path) -> dict[str, bytes]:
    """Read every non-hidden file under ``root_dir`` into a dict keyed by relative path."""
    paths = (path for path in Path(root_dir).rglob("*") if path.is_file())
    return {
        str(p.relative_to(root_dir)): p.read_bytes()
        for p in paths
        if p.name[0] not in "._"
    }


def _raw_columns(entity: Entity) -> list[str]:
    return [*entity.field_names, INGEST_DATE, *LINEAGE_COLUMNS]


def _make_row(entity: Entity, key: str | None, defaults: list, changes: dict) -> dict:
    lineage = [DAY, f"{entity.name}.file", at(30), "batch-1"]
    row = dict(zip(_raw_columns(entity), [key, *defaults, *lineage], strict=True))
    assert set(changes) <= set(row), f"unknown fields in {changes}"
    return {**row, **changes, "entity": entity}
