"""Join the order stream with the shipment stream.

A *movement* is an ``order_id`` with an event time (``instant``) and its UTC ``day``. It is a
departure if it has a ``shipment_id``, and a booking otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from waybill.entities import INGEST_DATE, ORDERS, SHIPMENTS, Entity
from waybill.functions.parsing import parse_sql, present_sql
from waybill.functions.times import DAY, hours_between, time_bucket
from waybill.operators.scans import is_within_allowed_lag
from waybill.sources.keyed_table import KeyedTable, id_week_sql
from waybill.sources.scratch import staging
from waybill.streaming.job import StreamJob, deduplicate_stream

_BOOKING_COLUMNS = ["order_id", "order_ts"]


def match_new_dispatches(movements: DataFrame) -> DataFrame:
    """Join bookings to departures within the next 24 hours, where either side ``is_new``."""
    bookings = movements.filter("shipment_id IS NULL").selectExpr(
        "order_id",
        "explode(array(day, day + 1)) AS day",
        "instant AS order_ts",
        "is_new AS booked",
    )
    departures = movements.filter("shipment_id IS NOT NULL").selectExpr(
        "order_id",
        "day",
        "shipment_id",
        "instant AS actual_departure_ts",
        "is_new AS departed",
    )
    return (
        departures.join(bookings, ["order_id", "day"])
        .withColumn("dispatch_hours", hours_between("order_ts", "actual_departure_ts"))
        .filter("(booked OR departed) AND dispatch_hours BETWEEN 0 AND 24")
        .select(
            *_BOOKING_COLUMNS, "shipment_id", "actual_departure_ts", "dispatch_hours"
        )
    )


class OrderDispatch(StreamJob):
    """Matches each booking to its shipments that departed within 24 hours, in any arrival order.

    A stream-stream join would keep a full day of a hot order key in one task's state, and delay
    unmatched bookings by two weeks. Instead, each micro-batch is joined with the stored movements
    for its orders and days, so adaptive query execution (AQE) can split skewed keys. An unmatched
    booking is written immediately with a null shipment, and replaced by its first match.
    """

    sources = (ORDERS, SHIPMENTS)

    def writers(self) -> dict[str, DataStreamWriter]:
        bookings = self._timely(ORDERS, ["order_id"], "order_ts")
        departures = self._timely(
            SHIPMENTS, ["shipment_id", "order_id"], "actual_departure_ts"
        )
        movements = departures.unionByName(bookings, allowMissingColumns=True)
        movements = movements.withColumn("day", time_bucket("instant", DAY))
        return {"dispatch": self.each_batch(movements, self._record)}

    def read(self) -> DataFrame:
        return self._dispatches().read()

    def _timely(
        self, entity: Entity, id_cols: list[str], event_time_col: str
    ) -> DataFrame:
        df = (
            self.raw(entity)
            .filter(" AND ".join(map(present_sql, id_cols)))
            .selectExpr(
                *id_cols,
                f"{parse_sql(event_time_col, 'timestamp')} AS instant",
                INGEST_DATE,
            )
            .filter(is_within_allowed_lag("instant"))
        )
        return deduplicate_stream(df.drop(INGEST_DATE), "instant")

    def _movements(self) -> KeyedTable:
        schema = "order_id string, day long, instant timestamp, shipment_id string"
        keys = ("order_id", "day", "instant", "shipment_id")
        return self.table("movements", schema, *keys, key_range="day DIV 7")

    def _dispatches(self) -> KeyedTable:
        schema = """
            order_id string, order_ts timestamp, shipment_id string, actual_departure_ts timestamp,
            dispatch_hours double"""
        keys = (*_BOOKING_COLUMNS, "shipment_id", "actual_departure_ts")
        return self.table(
            "dispatches", schema, *keys, key_range=id_week_sql("order_id")
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        lookup_keys = batch_df.selectExpr(
            "order_id",
            "explode(array(day, day + if(shipment_id IS NULL, 1, -1))) AS day",
        )
        stored_movements = self._movements().read(before=batch_id, matching=lookup_keys)
        movements = batch_df.selectExpr("*", "true AS is_new").unionByName(
            stored_movements.selectExpr("*", "false AS is_new")
        )
        bookings = batch_df.filter("shipment_id IS NULL").selectExpr(
            "order_id", "instant AS order_ts"
        )
        with staging(self.spark) as stage:
            matches = stage(match_new_dispatches(stage(movements)))
            matched_bookings = matches.select(*_BOOKING_COLUMNS).distinct()
            unmatched_bookings = bookings.join(
                matched_bookings, _BOOKING_COLUMNS, "left_anti"
            )
            placeholders = matched_bookings.selectExpr(
                "*",
                "string(NULL) AS shipment_id",
                "timestamp(NULL) AS actual_departure_ts",
            )
            upserts = matches.unionByName(unmatched_bookings, allowMissingColumns=True)
            self._dispatches().commit(batch_id, upserts, deletes=placeholders)
        self._movements().commit(batch_id, batch_df)


def stream_order_dispatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored orders and shipments through :class:`OrderDispatch`."""
    return OrderDispatch.replay(spark, data_dir, output_dir).read()
