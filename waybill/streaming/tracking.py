"""Track shipments from late and out-of-order scan events.

Shipment state is kept in keyed tables rather than in operator state, which would grow unbounded
and send all scans for a hot shipment key to one task. Each micro-batch is pre-aggregated to a few
rows per shipment, and only those rows are merged with the stored state.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from waybill.entities import CLOSING_EVENTS, DELIVERY_EVENTS
from waybill.functions.times import DAY, HOUR, end_of_day, seconds_between
from waybill.operators.frames import last_ingest_date
from waybill.operators.scans import (
    SCAN_ORDER_TYPE,
    is_within_allowed_lag,
    scan_sort_key,
    parse_valid_scans,
)
from waybill.operators.spans import aggregate_spans_by_slot, sessionize_spans
from waybill.sources.control_log import ControlLog
from waybill.sources.keyed_table import KeyedTable, id_week_sql
from waybill.sources.scratch import staging
from waybill.streaming.job import StreamJob

SESSION_GAP = 6 * HOUR
SILENCE_THRESHOLD = 24 * HOUR

_ID_WEEK = id_week_sql("shipment_id")
_EPOCH = date(1970, 1, 1)


class ShipmentTracker(StreamJob):
    """Maintains each shipment's latest event and location. Older scans never overwrite them."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"track": self.each_batch(self.timely_scans(), self._track)}

    def read(self) -> DataFrame:
        return (
            self._positions()
            .read()
            .selectExpr(
                "shipment_id",
                "first_event_ts",
                "last.event_ts AS last_event_ts",
                "last.event_type AS last_event_type",
                "last.location_city AS last_city",
                "scans",
                "failed_attempts",
                "is_closed",
            )
        )

    def _positions(self) -> KeyedTable:
        schema = f"""
            shipment_id string, first_event_ts timestamp, last {SCAN_ORDER_TYPE}, scans long,
            failed_attempts long, is_closed boolean"""
        return self.table("positions", schema, "shipment_id", key_range=_ID_WEEK)

    def _track(self, scans: DataFrame, batch_id: int) -> None:
        updates = scans.select(
            "shipment_id",
            F.col("event_ts").alias("first_event_ts"),
            scan_sort_key().alias("last"),
            F.lit(1).alias("scans"),
            (F.col("event_type") == "delivery_failed")
            .cast("long")
            .alias("failed_attempts"),
            F.col("event_type").isin(*CLOSING_EVENTS).alias("is_closed"),
        )
        self._positions().merge(batch_id, updates, self._combine)

    @staticmethod
    def _combine(positions: DataFrame) -> DataFrame:
        return positions.groupBy("shipment_id").agg(
            F.min("first_event_ts").alias("first_event_ts"),
            F.max("last").alias("last"),
            F.sum("scans").alias("scans"),
            F.sum("failed_attempts").alias("failed_attempts"),
            F.bool_or("is_closed").alias("is_closed"),
        )


class ScanSessions(StreamJob):
    """Sessionizes scans by shipment and city, starting a new session after a gap of over six hours.

    Open sessions are stored too. If a late scan bridges two sessions, the merged one replaces both.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"sessions": self.each_batch(self.timely_scans(), self._extend)}

    def read(self) -> DataFrame:
        column_mapping = {"first_ts": "session_start", "last_ts": "session_end"}
        return self._sessions().read().withColumnsRenamed(column_mapping)

    def _sessions(self) -> KeyedTable:
        schema = """
            shipment_id string, location_city string, first_ts timestamp, last_ts timestamp,
            scans long"""
        keys = ("shipment_id", "location_city", "first_ts")
        return self.table("sessions", schema, *keys, key_range=_ID_WEEK)

    def _extend(self, scans: DataFrame, batch_id: int) -> None:
        group_keys = ["shipment_id", "location_city"]
        stored_sessions = self._sessions().read(
            before=batch_id, matching=scans.select(*group_keys)
        )
        new_spans = aggregate_spans_by_slot(
            scans, group_keys, "event_ts", SESSION_GAP, F.count("*").alias("scans")
        )
        sessions = (
            sessionize_spans(
                stored_sessions.unionByName(new_spans.drop("slot")),
                group_keys,
                SESSION_GAP,
            )
            .groupBy(*group_keys, F.col("run_start").alias("first_ts"))
            .agg(F.max("last_ts").alias("last_ts"), F.sum("scans").alias("scans"))
        )
        self._sessions().commit(batch_id, sessions, deletes=stored_sessions)


class SilenceAlerts(StreamJob):
    """Raises an alert when an in-transit shipment has no scans for more than a day.

    Scans are sessionized on that gap and stored in the ``spells`` table, so an alert marks the end
    of a session. The stream's clock is the end of its latest ingest date. An alert is pending until
    that clock passes its deadline, and is retracted if a late scan fills the gap. Each micro-batch
    reads only the sessions of its own shipments and the alerts that have just become due.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        # Duplicate scans do not change the sessions, so no stateful deduplication is needed.
        return {
            "alerts": self.raw(DELIVERY_EVENTS).writeStream.foreachBatch(self._watch)
        }

    def read(self) -> DataFrame:
        return self._alerts().read()

    def _spells(self) -> KeyedTable:
        schema = f"""
            shipment_id string, first_ts timestamp, last_ts timestamp, last {SCAN_ORDER_TYPE},
            resumed_ts timestamp"""
        return self.table(
            "spells", schema, "shipment_id", "first_ts", key_range=_ID_WEEK
        )

    def _alerts(self, name: str = "alerts") -> KeyedTable:
        schema = """
            shipment_id string, silent_since timestamp, event_type string, location_city string,
            resumed_ts timestamp"""
        # Partition pending alerts by due day. They are raised at the end of that day.
        due_day_sql = (
            f"floor((unix_seconds(silent_since) + {SILENCE_THRESHOLD}) / {DAY})"
        )
        key_range = due_day_sql if name == "pending" else _ID_WEEK
        return self.table(
            name, schema, "shipment_id", "silent_since", key_range=key_range
        )

    def _watch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_date, latest_date = self._advance_clock(batch_df, batch_id)
        scans = parse_valid_scans(batch_df).filter(is_within_allowed_lag("event_ts"))
        last_scan = F.max(scan_sort_key()).alias("last")
        with staging(self.spark) as stage:
            new_spans = stage(
                aggregate_spans_by_slot(
                    scans, ["shipment_id"], "event_ts", SILENCE_THRESHOLD, last_scan
                ).drop("slot")
            )
            stored_sessions = stage(
                self._spells().read(
                    before=batch_id, matching=new_spans.select("shipment_id")
                )
            )
            sessions = stage(self._merged(stored_sessions, new_spans))
            self._spells().commit(batch_id, sessions, deletes=stored_sessions)

            in_transit = sessions.filter(
                ~F.col("last.event_type").isin(*CLOSING_EVENTS)
            )
            is_open = F.col("resumed_ts").isNull()
            is_pending = is_open & ~_exceeds_silence_threshold(latest_date)
            pending_table = self._alerts("pending")
            superseded_alerts = _to_alerts(
                stored_sessions.filter(
                    is_open & ~_exceeds_silence_threshold(previous_date)
                )
            )
            pending_table.commit(
                batch_id,
                _to_alerts(in_transit.filter(is_pending)),
                deletes=superseded_alerts,
            )

            due_days = (
                range(
                    (previous_date - _EPOCH).days + 1, (latest_date - _EPOCH).days + 1
                )
                if previous_date
                else ()
            )
            due_alerts = _to_alerts(in_transit.filter(~is_pending)).unionByName(
                pending_table.read(ranges=due_days)
            )
            self._alerts().commit(
                batch_id, due_alerts, deletes=_to_alerts(stored_sessions)
            )

    def _advance_clock(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[date | None, date | None]:
        """Record the latest ingest date, and return its values before and after this batch."""
        clock_log = ControlLog(
            self.spark,
            f"{self.folder}/clock",
            "batch_no long, ingest_date date",
            ("batch_no",),
        )
        previous_date = last_ingest_date(
            clock_log.latest().filter(F.col("batch_no") < batch_id)
        )
        latest_date = max(
            filter(None, [previous_date, last_ingest_date(batch_df)]), default=None
        )
        clock_log.append([{"batch_no": batch_id, "ingest_date": latest_date}])
        return previous_date, latest_date

    @staticmethod
    def _merged(stored_sessions: DataFrame, new_spans: DataFrame) -> DataFrame:
        next_session_start = F.lead("first_ts").over(
            Window.partitionBy("shipment_id").orderBy("first_ts")
        )
        return (
            sessionize_spans(
                stored_sessions.select(new_spans.columns).unionByName(new_spans),
                ["shipment_id"],
                SILENCE_THRESHOLD,
            )
            .groupBy("shipment_id", F.col("run_start").alias("first_ts"))
            .agg(F.max("last_ts").alias("last_ts"), F.max("last").alias("last"))
            .withColumn("resumed_ts", next_session_start)
        )


def stream_shipment_tracker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored events through a :class:`ShipmentTracker`."""
    return ShipmentTracker.replay(spark, data_dir, output_dir).read()


def stream_scan_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored events through :class:`ScanSessions`."""
    return ScanSessions.replay(spark, data_dir, output_dir).read()


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored events through :class:`SilenceAlerts`."""
    return SilenceAlerts.replay(spark, data_dir, output_dir).read()


def _exceeds_silence_threshold(day: date | None) -> Column:
    """Check whether a session ended more than ``SILENCE_THRESHOLD`` before the end of ``day``."""
    return (
        seconds_between("last_ts", end_of_day(F.lit(day))) > SILENCE_THRESHOLD
        if day
        else F.lit(False)
    )


def _to_alerts(sessions: DataFrame) -> DataFrame:
    return sessions.selectExpr(
        "shipment_id",
        "last_ts AS silent_since",
        "last.event_type",
        "last.location_city",
        "resumed_ts",
    )
