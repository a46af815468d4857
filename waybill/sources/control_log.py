"""Append-only log of run metadata. Stores a few rows per ingest date and no business data."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.dedup import latest_per_key
from waybill.operators.frames import create_literal_df
from waybill.sources import storage

RECORDED_NS = "recorded_ns"


@dataclass(frozen=True)
class ControlLog:
    """A directory of JSON Lines files with last-write-wins semantics per key.

    Each append writes a separate file, so runs for different dates can share the log.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: tuple[str, ...]

    def append(self, records: Iterable[Mapping]) -> None:
        """Append records, superseding earlier ones with the same keys."""
        now = time.time_ns()
        lines = [
            json.dumps({**record, RECORDED_NS: now}, default=str) + "\n"
            for record in records
        ]
        if lines:
            path = f"{self.folder}/{now}-{uuid.uuid4().hex[:8]}.json"
            storage.write_text(self.spark, path, "".join(lines))

    def latest(self) -> DataFrame:
        """Return the latest record for each key, ignoring lines truncated by a crash."""
        return self.latest_with_time().drop(RECORDED_NS)

    def latest_with_time(self) -> DataFrame:
        """Like :meth:`latest`, but include the write time in nanoseconds (``RECORDED_NS``)."""
        schema = f"{self.schema}, {RECORDED_NS} long"
        if not storage.exists(self.spark, self.folder):
            return create_literal_df(self.spark, [], schema)
        records = self.spark.read.schema(schema).json(self.folder)
        complete_records = records.filter(f"{RECORDED_NS} IS NOT NULL")
        return latest_per_key(complete_records, self.keys, RECORDED_NS)
