"""Shared infrastructure for streaming jobs: sources, checkpoints, sinks and historical replay.

Streams assume that ingest dates arrive in ascending order. A row is then either within the allowed
lag of its ingest date, and guaranteed to be ahead of the watermark, or filtered out before it can
advance the watermark. Results therefore never depend on processing time or micro-batch boundaries,
and one row with a bad timestamp cannot cause other rows to be dropped as late data.
"""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waybill.entities import DELIVERY_EVENTS, INGEST_DATE, Entity
from waybill.operators.frames import batch_dates_by_size, split_date_batches, union_all
from waybill.operators.scans import (
    MAX_LAG_DAYS,
    SCAN_COLUMNS,
    is_within_allowed_lag,
    parse_valid_scans,
)
from waybill.operators.skew import deduplicate_within_batches
from waybill.plans.journal import LOAD, VALIDATE
from waybill.plans.lake import Lake, open_layers
from waybill.session import default_settings, map_concurrently, is_local
from waybill.sources import storage
from waybill.sources.control_log import RECORDED_NS, ControlLog
from waybill.sources.keyed_table import KeyedTable
from waybill.sources.raw import read_raw, stream_raw
from waybill.sources.scratch import new_scratch_path, staging

logger = logging.getLogger(__name__)

# Upper bound on how far a row within the allowed lag can trail the maximum event time seen so far.
WATERMARK_DELAY = f"{MAX_LAG_DAYS + 1} days"

REPLAY_BATCHES = 3

# Maximum total rows across the dates in one batch. A date over the limit gets its own batch.
BATCH_ROWS_SETTING = "spark.waybill.stream.maxRows"
_DEFAULT_BATCH_ROWS = 100_000_000

# Defaults that the session config can override. Use RocksDB because two weeks of scans do not fit
# in an executor's heap. Disable no-data micro-batches because no output waits for the watermark.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def deduplicate_stream(df: DataFrame, event_time_col: str) -> DataFrame:
    """Deduplicate a stream of rows within the allowed lag, evicting state behind the watermark."""
    return (
        deduplicate_within_batches(df)
        .withWatermark(event_time_col, WATERMARK_DELAY)
        .dropDuplicates()
    )


class StreamJob(ABC):
    """A job that streams from ``source_dir`` and writes checkpoints and outputs to ``folder``."""

    sources: ClassVar[tuple[Entity, ...]] = (DELIVERY_EVENTS,)

    def __init__(self, spark: SparkSession, source_dir: str, folder: str) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.folder = folder

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start or resume the queries. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        settings = dict(_STREAM_SETTINGS)
        if is_local(self.spark):
            # The state partition count is fixed on the first run, and AQE cannot coalesce it.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        with default_settings(self.spark, settings):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers().items()
            ]

    def catch_up(self) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        batches: int = REPLAY_BATCHES,
        **kwargs,
    ) -> Self:
        """Replay stored raw rows through a new job in at least ``batches`` runs, with restarts."""
        layers = open_layers(spark, data_dir)
        source_dfs = {entity: layers.raw(entity) for entity in cls.sources}
        job = cls.with_own_feed(
            spark, output_dir or new_scratch_path(spark, "stream"), **kwargs
        )
        row_counts = _count_rows_per_date(source_dfs)
        for dates in split_date_batches(sorted(row_counts), batches) or [[]]:
            for batch_dates in job._runs(row_counts, dates):
                job._feed(source_dfs, batch_dates)
        return job

    @classmethod
    def with_own_feed(cls, spark: SparkSession, folder: str, **kwargs) -> Self:
        """Create a job with its own source directory of complete dates, as :meth:`follow` needs."""
        return cls(spark, f"{folder}/feed/*", folder, **kwargs)

    def follow(self, lake: Lake) -> list[date]:
        """Process and return the dates that the lake has validated since the last call.

        Complete dates are processed in ascending order and in size-limited batches, so the
        watermark keeps advancing during a backfill of any length. A date awaiting load or
        validation blocks later dates. A revalidated date is passed to :meth:`retract` and then
        reprocessed.
        """
        if storage.exists(self.spark, f"{self.folder}/feed"):
            self.catch_up()
        schema = f"{INGEST_DATE} date, validated_ns long"
        progress_log = ControlLog(
            self.spark, f"{self.folder}/fed", schema, (INGEST_DATE,)
        )
        processed = dict(progress_log.latest().collect())
        pending = {
            day: ts
            for day, ts in _get_validation_times(lake).items()
            if processed.get(day) != ts
        }
        if pending:
            source_dfs = {
                entity: read_raw(self.spark, lake.raw_dir, entity, pending)
                for entity in self.sources
            }
            for batch_dates in self._runs(_count_rows_per_date(source_dfs), pending):
                self.retract(batch_dates)
                self._feed(source_dfs, batch_dates)
                progress_log.append(
                    {INGEST_DATE: day, "validated_ns": pending[day]}
                    for day in batch_dates
                )
        return sorted(pending)

    def retract(self, dates: Collection[date]) -> None:
        """Clear the output for dates that may be reprocessed. Not needed if the job deduplicates."""

    def _runs(
        self, row_counts: Mapping[date, int], dates: Collection[date]
    ) -> list[list[date]]:
        max_rows = int(
            self.spark.conf.get(BATCH_ROWS_SETTING, str(_DEFAULT_BATCH_ROWS))
        )
        return batch_dates_by_size(
            {day: row_counts.get(day, 0) for day in dates}, max_rows
        )

    def _feed(self, source_dfs: Mapping[Entity, DataFrame], dates: list[date]) -> None:
        """Atomically publish the rows for ``dates`` and process them as one micro-batch."""
        dir_name = uuid.uuid4().hex
        staging_dir = f"{self.folder}/drafts/{dir_name}"
        date_filter = F.col(INGEST_DATE).isin(dates)

        def stage_entity(entity: Entity) -> None:
            source_dfs[entity].filter(date_filter).write.parquet(
                f"{staging_dir}/{entity.name}"
            )

        map_concurrently(self.spark, stage_entity, source_dfs)
        storage.atomic_rename(self.spark, staging_dir, f"{self.folder}/feed/{dir_name}")
        self.catch_up()

    def raw(self, entity: Entity) -> DataFrame:
        """Read an entity's raw rows as a stream."""
        return stream_raw(self.spark, self.source_dir, entity)

    def timely_scans(self, event_types: Sequence[str] | None = None) -> DataFrame:
        """Return a deduplicated stream of valid scans within the allowed lag."""
        scans = parse_valid_scans(self.raw(DELIVERY_EVENTS)).filter(
            is_within_allowed_lag("event_ts")
        )
        if event_types:
            scans = scans.filter(F.col("event_type").isin(*event_types))
        return deduplicate_stream(scans.select(*SCAN_COLUMNS), "event_ts")

    def table(
        self, name: str, schema: str, *keys: str, key_range: str = "0"
    ) -> KeyedTable:
        """Return a keyed table stored under the job's directory."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, key_range)

    def append_files(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends a stream to a Parquet sink with exactly-once semantics."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def upsert(self, updates: DataFrame, table: KeyedTable) -> DataStreamWriter:
        """Return a writer that upserts a streaming aggregate's changed rows into ``table``."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # Already committed, but the batch must still be consumed to update operator state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.commit(batch_id, batch_df)

        return updates.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that passes each micro-batch to ``handler``, which must be idempotent.

        The batch is materialized first, so the handler can read it repeatedly without rerunning
        the stateful operators, and its joins can use AQE to split skewed keys.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staging(self.spark) as stage:
                handler(stage(batch_df), batch_id)

        return df.writeStream.foreachBatch(process_batch)


def _count_rows_per_date(source_dfs: Mapping[Entity, DataFrame]) -> dict[date, int]:
    dates_df = union_all(df.select(INGEST_DATE) for df in source_dfs.values())
    return dict(dates_df.groupBy(INGEST_DATE).count().collect())


def _get_validation_times(lake: Lake) -> dict[date, int]:
    """Return the latest validation time for each date before the first unvalidated date."""
    due_stages = lake.journal.due_stages()
    cutoff = min(
        (day for day, stage in due_stages.items() if stage in (LOAD, VALIDATE)),
        default=date.max,
    )
    if cutoff != date.max:
        logger.warning("waiting for %s to be validated", cutoff)
    validation_times = (
        lake.counts.latest_with_time().groupBy(INGEST_DATE).max(RECORDED_NS).collect()
    )
    return {day: ts for day, ts in validation_times if day < cutoff}
