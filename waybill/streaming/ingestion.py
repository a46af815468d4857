"""Streaming versions of the lake's three stages: load, validate and curate."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from waybill.entities import (
    DELIVERY_EVENTS,
    ENTITY_BY_NAME,
    INGEST_DATE,
    ORDERS,
    ROUTES,
    SHIPMENTS,
    Entity,
    with_lineage_schema,
)
from waybill.functions.control_totals import all_null_rows, value_chars
from waybill.functions.times import format_utc_timestamp
from waybill.operators.dedup import deduplicate, latest_per_key
from waybill.operators.frames import collect_ingest_dates, create_literal_df
from waybill.operators.rules import REASONS
from waybill.operators.validation import Parents, accepted, judge, rejected
from waybill.plans import star
from waybill.plans.lake import open_layers
from waybill.plans.reconcile import reconciled_counts
from waybill.session import run_concurrently, map_concurrently
from waybill.sources.dated_table import DatedTable, date_folders
from waybill.sources.keyed_table import KeyedTable, id_week_sql
from waybill.sources.landing import stream_landing
from waybill.sources.raw import raw_table
from waybill.sources.scratch import materialize, staging
from waybill.streaming.job import StreamJob


class EventLoader(StreamJob):
    """Loads each new event file from a landing directory into the raw layer exactly once.

    ``folder`` is used as the raw layer directory. Files must appear atomically, for example
    through a rename or an upload.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        loaded_at = format_utc_timestamp(F.current_timestamp())
        events = stream_landing(
            self.spark, self.source_dir, DELIVERY_EVENTS
        ).withColumns(
            {"_load_ts": loaded_at, "_batch_id": F.concat(F.lit("stream-"), loaded_at)}
        )
        return {
            "load": self.append_files(events, DELIVERY_EVENTS.name).partitionBy(
                INGEST_DATE
            )
        }

    def read(self) -> DataFrame:
        return raw_table(self.spark, self.folder, DELIVERY_EVENTS).read()

    def loaded_files(self) -> DataFrame:
        """Return control totals for each loaded file. All-null rows indicate malformed lines."""
        file_name = F.substring_index("_source_file", "/", -1).alias("file_name")
        return (
            self.read()
            .groupBy(INGEST_DATE, file_name)
            .agg(
                F.count("*").alias("raw_rows"),
                all_null_rows(DELIVERY_EVENTS),
                value_chars(DELIVERY_EVENTS),
            )
        )


class ValidatingJob(StreamJob):
    """Base class for jobs that validate a single source against stored parent tables.

    ``processed`` returns a parent entity's processed rows. It is called for every micro-batch, so
    dates newly added to the lake are picked up.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        folder: str,
        processed: Callable[[Entity], DataFrame],
    ) -> None:
        super().__init__(spark, source_dir, folder)
        (self.entity,) = self.sources
        self._processed = processed

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with their original string values and rejection reasons."""
        schema = f"{with_lineage_schema(self.entity.text_schema)}, {REASONS} string"
        return self._output("quarantine", schema).read()

    def retract(self, dates: Collection[date]) -> None:
        empty_df = create_literal_df(
            self.spark, [], f"{self.entity.key} string, batch_no long"
        )
        for name in ("valid", "quarantine"):
            for partition_dir in date_folders(
                self.spark, f"{self.folder}/{name}", dates
            ):
                writer = empty_df.write.option("partitionOverwriteMode", "static")
                writer.parquet(partition_dir, "overwrite", "batch_no")

    def _parents(self, dates: list) -> Parents:
        names = (field.references for field in self.entity.foreign_keys)
        date_filter = F.col(INGEST_DATE).isin(dates)
        return {
            name: self._processed(ENTITY_BY_NAME[name]).filter(date_filter)
            for name in names
        }

    def _write_output(
        self, name: str, df: DataFrame, dates: list, batch_id: int
    ) -> DataFrame:
        """Write a batch's partitions, overwriting any previous attempt, and read back its keys."""
        writer = df.withColumn("batch_no", F.lit(batch_id)).write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.folder}/{name}", "overwrite", [INGEST_DATE, "batch_no"])
        table = self._output(
            name, f"{self.entity.key} string, {INGEST_DATE} date, batch_no long"
        )
        return table.read(dates).filter(F.col("batch_no") == batch_id)

    def _output(self, name: str, schema: str) -> DatedTable:
        return DatedTable(self.spark, f"{self.folder}/{name}", schema)


class EventValidator(ValidatingJob):
    """Validates each incoming event independently and writes it as valid or quarantined."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "validate": self.raw(self.entity).writeStream.foreachBatch(self._validate)
        }

    def read(self) -> DataFrame:
        return self._output(
            "valid", with_lineage_schema(self.entity.typed_schema)
        ).read()

    def outcomes(self) -> DataFrame:
        """Count rows in both outputs by ingest date and outcome ('valid' or rejection reasons)."""
        return (
            self.read()
            .selectExpr(INGEST_DATE, "'valid' AS outcome")
            .union(self.quarantine().select(INGEST_DATE, REASONS))
            .groupBy(INGEST_DATE, "outcome")
            .agg(F.count("*").alias("row_count"))
        )

    def _validate(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = collect_ingest_dates(batch_df)
        with staging(self.spark) as stage:
            checked_df = stage(judge(batch_df, self.entity, self._parents(dates)))
            accepted_df = accepted(checked_df, self.entity)
            rejected_df = rejected(checked_df, self.entity)
            valid_df, quarantined_df = run_concurrently(
                self.spark,
                [
                    partial(self._write_output, "valid", accepted_df, dates, batch_id),
                    partial(
                        self._write_output, "quarantine", rejected_df, dates, batch_id
                    ),
                ],
            )
        reconciled_counts(
            self.entity.name,
            dates,
            raw_rows=batch_df,
            quarantined_rows=quarantined_df,
            valid_rows=valid_df,
        )


class LiveShipmentFacts(ValidatingJob):
    """Maintains the latest fact row per shipment. An ingest date must not span micro-batches.

    :meth:`follow` and :meth:`replay` guarantee this. Reprocessing a date upserts its facts, but
    does not delete shipments that are no longer present in that date.
    """

    sources = (SHIPMENTS,)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"curate": self.raw(self.entity).writeStream.foreachBatch(self._curate)}

    def read(self) -> DataFrame:
        return self._facts().read().drop("arrival")

    def _facts(self) -> KeyedTable:
        schema = f"{star.CURATED_SCHEMAS[star.FACT_SHIPMENTS]}, arrival array<long>"
        return self.table(
            "facts", schema, SHIPMENTS.key, key_range=id_week_sql(SHIPMENTS.key)
        )

    def _curate(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = collect_ingest_dates(batch_df)
        parents = self._parents(dates)
        with staging(self.spark) as stage:
            checked_df = stage(
                judge(deduplicate(batch_df, SHIPMENTS.key), SHIPMENTS, parents)
            )
            shipments = accepted(checked_df, SHIPMENTS)
            rejected_df = rejected(checked_df, SHIPMENTS)
            facts = star.shipment_facts(
                shipments, parents[ORDERS.name], parents[ROUTES.name]
            )
            row_version = F.array(
                F.unix_date(INGEST_DATE), F.lit(batch_id).cast("long")
            )
            facts = stage(facts.withColumn("arrival", row_version))
            keep_latest = partial(
                latest_per_key, keys=[SHIPMENTS.key], version="arrival"
            )
            run_concurrently(
                self.spark,
                [
                    partial(
                        self._write_output, "quarantine", rejected_df, dates, batch_id
                    ),
                    partial(self._facts().merge, batch_id, facts, keep_latest),
                ],
            )


def stream_validate_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored events through an :class:`EventValidator`, and count its outcomes."""
    processed = _materialize_static_tables(spark, data_dir, SHIPMENTS)
    return EventValidator.replay(
        spark, data_dir, output_dir, processed=processed
    ).outcomes()


def stream_curate_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored shipments into :class:`LiveShipmentFacts`, and return its main columns."""
    processed = _materialize_static_tables(spark, data_dir, ORDERS, ROUTES)
    facts = LiveShipmentFacts.replay(
        spark, data_dir, output_dir, processed=processed
    ).read()
    return facts.select(
        "shipment_id",
        INGEST_DATE,
        "carrier",
        "service_level",
        "origin_warehouse_id",
        "status",
        "cost_eur",
        "delivery_delay_hours",
        "on_time",
        "is_incident",
    )


def _materialize_static_tables(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> Callable[[Entity], DataFrame]:
    layers = open_layers(spark, data_dir)
    return map_concurrently(
        spark, lambda entity: materialize(layers.processed(entity)), entities
    ).get
