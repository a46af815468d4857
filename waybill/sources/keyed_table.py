"""Upserts on plain Parquet, for tables updated incrementally in numbered batches."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Container
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.dedup import latest_per_key
from waybill.operators.frames import column_names, create_literal_df
from waybill.sources import storage

_KEY_RANGE_COLUMN = "key_range"

_UNDATED_RANGES = 8


def id_week_sql(column: str) -> str:
    """A range for ids such as ``SHP-20260302-00001``: their week. Others are hashed below 0.

    Updates concern recent ids, so a batch touches a few ranges however long the history is.
    """
    date_parts = (
        rf"regexp_extract({column}, r'-(\d{{4}})(\d\d)(\d\d)-', {n})" for n in (1, 2, 3)
    )
    epoch_day = f"unix_date(try_cast(concat_ws('-', {', '.join(date_parts)}) AS date))"
    return (
        f"coalesce({epoch_day} DIV 7, -1 - pmod(xxhash64({column}), {_UNDATED_RANGES}))"
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as batch deltas partitioned by key range.

    ``key_range`` is a SQL expression that maps keys to a bounded set of integers. Each batch reads
    only the affected ranges and writes only its changes to a new directory. It becomes visible
    through a commit file that lists the active batches for each range, so commits are atomic and
    idempotent: a failed batch leaves the table unchanged and a replayed batch is ignored. Reads
    return the latest row per key, and a range is compacted into a full snapshot once it has
    accumulated ``snapshot_every`` batches. Cleanup of superseded directories is left to the storage
    retention policy. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: tuple[str, ...]
    key_range: str = "0"
    snapshot_every: int = 16

    def last_batch(self) -> int:
        """Return the latest committed batch number, or -1 for a new table."""
        return max(self._commits(), default=-1)

    def has_batch(self, batch_no: int) -> bool:
        """Return whether a batch has been committed."""
        return batch_no in self._commits()

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        ranges: Container[int] | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        Args:
            before: Read the table as it was before this batch.
            matching: Read only rows that match this DataFrame on all of its columns. These must be
                key columns and include every column referenced by ``key_range``.
            ranges: Read only these key ranges.
        """
        active_batches = {
            n: batches
            for n, batches in self._live(before).items()
            if ranges is None or n in ranges
        }
        if matching is not None and len(active_batches) > 1:
            matched_ranges = matching.selectExpr(self.key_range).distinct().collect()
            active_batches = {
                range_id: active_batches[range_id]
                for (range_id,) in matched_ranges
                if range_id in active_batches
            }
        if not active_batches:
            return create_literal_df(self.spark, [], self.schema)
        paths = [
            f"{self._data_folder(batch)}/{_KEY_RANGE_COLUMN}={n}"
            for n in active_batches
            for batch in active_batches[n]
        ]
        reader = self.spark.read.schema(
            f"{self.schema}, _version long, _deleted boolean"
        )
        df = reader.parquet(*paths)
        if matching is not None:
            # Deduplicate first: Spark cannot split a skewed key on the right side of a semi join.
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        if any(len(batches) > 1 for batches in active_batches.values()):
            df = latest_per_key(df, self.keys, "_version")
        return df.filter("NOT _deleted").selectExpr(*self._columns())

    def commit(
        self, batch_no: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deletes``, then apply ``upserts`` (one row per key)."""
        if self.has_batch(batch_no):
            return
        if batch_no < self.last_batch():
            raise ValueError(
                f"batch {batch_no} is older than the last one in {self.folder}"
            )
        df = self._versioned(upserts, 2 * batch_no + 1)
        active_batches = self._live()
        if active_batches and deletes is not None:
            tombstone_exprs = (
                *self.keys,
                f"{2 * batch_no}L AS _version",
                "true AS _deleted",
            )
            df = df.unionByName(
                deletes.selectExpr(*tombstone_exprs), allowMissingColumns=True
            )
        key_range = F.expr(self.key_range)
        if ranges_to_compact := [
            range_id
            for range_id, batches in active_batches.items()
            if len(batches) >= self.snapshot_every
        ]:
            df = df.unionByName(
                self._versioned(self.read(ranges=ranges_to_compact), -1)
            )
            is_obsolete_tombstone = F.col("_deleted") & key_range.isin(
                ranges_to_compact
            )
            df = latest_per_key(df, self.keys, "_version").filter(
                ~is_obsolete_tombstone
            )

        batch_dir = self._data_folder(batch_no)
        writer = df.withColumn(_KEY_RANGE_COLUMN, key_range).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(batch_dir, "overwrite", _KEY_RANGE_COLUMN)
        active_batches = {
            range_id: batches
            for range_id, batches in active_batches.items()
            if range_id not in ranges_to_compact
        }
        for range_id in storage.list_partition_values(
            self.spark, batch_dir, _KEY_RANGE_COLUMN
        ):
            active_batches.setdefault(int(range_id), []).append(batch_no)
        temp_path = f"{self.folder}/_commits/.{uuid.uuid4().hex}"
        storage.write_text(
            self.spark, temp_path, json.dumps(list(active_batches.items()))
        )
        storage.atomic_rename(
            self.spark, temp_path, f"{self.folder}/_commits/{batch_no}"
        )

    def merge(
        self,
        batch_no: int,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Combine ``changes`` with the existing rows for the same keys and upsert the result.

        ``combine`` receives the union of existing and new rows and returns one row per key.
        ``changes`` is evaluated more than once, so it should already be materialized.
        """
        existing_df = self.read(before=batch_no, matching=changes.select(*self.keys))
        self.commit(
            batch_no,
            combine(existing_df.unionByName(changes.select(existing_df.columns))),
        )

    def _commits(self) -> list[int]:
        names = storage.list_dir(self.spark, f"{self.folder}/_commits")
        return [int(name) for name in names if not name.startswith(".")]

    def _live(self, before: int | None = None) -> dict[int, list[int]]:
        """Return the active batch numbers for each key range."""
        commits = [
            batch_no
            for batch_no in self._commits()
            if before is None or batch_no < before
        ]
        if not commits:
            return {}
        commit_json = storage.read_text(
            self.spark, f"{self.folder}/_commits/{max(commits)}"
        )
        return dict(json.loads(commit_json))

    def _data_folder(self, batch_no: int) -> str:
        return f"{self.folder}/{batch_no:010d}"

    def _columns(self) -> tuple[str, ...]:
        return column_names(self.schema)

    def _versioned(self, df: DataFrame, version: int) -> DataFrame:
        return df.selectExpr(
            *self._columns(), f"{version}L AS _version", "false AS _deleted"
        )
