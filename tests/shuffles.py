"""Helpers for estimating a job's shuffle count, using events whose keys dominate shuffle size."""

from __future__ import annotations

import random
from collections.abc import Callable
from contextlib import suppress
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests import feeds
from tests.feeds import day
from waybill.session import default_settings

EVENTS, KEY_BYTES = 2000, 4000


def write_large_extract(output_dir: Path, ingest_date: date | None = None) -> str:
    """Write four days of valid events, plus a fifth day with one row to replay and one to repair.

    If ``ingest_date`` is given, all large-key events use that date instead.
    """
    # Use synthetic random keys so that shuffle compression cannot shrink them.
    keys = (random.Random(n).randbytes(KEY_BYTES // 2).hex() for n in range(EVENTS))
    rows = [
        feeds.event(key, ingest_date=ingest_date or day(n % 4))
        for n, key in enumerate(keys)
    ]
    rows += [row for n in range(5) for row in feeds.make_valid_rows(day(n))]
    rows += [
        feeds.shipment("SHP-2"),
        feeds.event("EV-late", shipment_id="SHP-2", ingest_date=day(4)),
        feeds.event("EV-padded", event_type=" pickup", ingest_date=day(4)),
    ]
    return feeds.write_extract(output_dir, rows)


def run_and_count_shuffles(
    spark: SparkSession, job: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> tuple[pa.Table, float]:
    """Run a job on :func:`write_large_extract` data; return its result and event shuffle count."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    file_sizes = {}
    original_write = DataFrameWriter.parquet

    def record_shuffle_sizes() -> None:
        for local_dir in disk_manager.localDirsString():
            for path in Path(local_dir).rglob("shuffle_*.data"):
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size

    def write_and_record_sizes(*args, **kwargs) -> None:
        original_write(*args, **kwargs)
        record_shuffle_sizes()

    record_shuffle_sizes()
    baseline_bytes = sum(file_sizes.values())
    with (
        patch.object(DataFrameWriter, "parquet", write_and_record_sizes),
        default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        result_df = job(spark, data_dir)
        result_table = result_df.toArrow()
        record_shuffle_sizes()
    return result_table, (sum(file_sizes.values()) - baseline_bytes) / (
        EVENTS * KEY_BYTES
    )
