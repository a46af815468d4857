"""The validated, deduplicated scan stream and its windowed aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from waybill.entities import ATTEMPT_EVENTS, DELIVERY_EVENTS
from waybill.operators.rules import build_row_rules, typed_column_name
from waybill.operators.scans import MAX_LAG_DAYS, lag_days
from waybill.operators.validation import as_text, none_broken_sql, with_typed_values
from waybill.sources.keyed_table import KeyedTable
from waybill.streaming.job import StreamJob

# A window raises an alert if it has at least this many attempts and more than one in five fail.
ALERT_MIN_ATTEMPTS = 5
ALERT_RATE_DENOMINATOR = 5


class ScanFeed(StreamJob):
    """Appends deduplicated scans within the allowed lag, and writes rejected rows separately."""

    def writers(self) -> dict[str, DataStreamWriter]:
        lag = lag_days(typed_column_name(DELIVERY_EVENTS.field("event_ts")))
        cause = (
            F.when(
                ~F.expr(none_broken_sql(build_row_rules(DELIVERY_EVENTS))), "malformed"
            )
            .when(lag > MAX_LAG_DAYS, "too_late")
            .when(lag < 0, "future")
        )
        typed_df = with_typed_values(self.raw(DELIVERY_EVENTS), DELIVERY_EVENTS)
        checked_df = as_text(
            typed_df.withColumn("cause", cause), DELIVERY_EVENTS, "cause"
        )
        return {
            "scans": self.append_files(self.timely_scans(), "scans"),
            "set_aside": self.append_files(
                checked_df.filter("cause IS NOT NULL"), "set_aside"
            ),
        }

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/scans")

    def set_aside(self) -> DataFrame:
        """Return the rejected raw rows, each with its ``cause``: malformed, too_late or future."""
        return self.spark.read.parquet(f"{self.folder}/set_aside")


class HourlyScans(StreamJob):
    """Counts scans per UTC hour and city. Late scans within the allowed lag update their window."""

    def writers(self) -> dict[str, DataStreamWriter]:
        counts = (
            self.timely_scans()
            .groupBy(F.window("event_ts", "1 hour"), "location_city")
            .agg(
                F.count("*").alias("scans"),
                F.count_if(F.col("event_type") == "depart_warehouse").alias(
                    "departures"
                ),
                F.count_if(F.col("event_type") == "arrival_hub").alias("hub_arrivals"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        return {"hours": self.upsert(counts, self._hours())}

    def read(self) -> DataFrame:
        return self._hours().read()

    def _hours(self) -> KeyedTable:
        schema = """
            window_start timestamp, location_city string, scans long, departures long,
            hub_arrivals long"""
        return self.table("hours", schema, "window_start", "location_city")


class FailureRate(StreamJob):
    """Monitors the delivery failure rate per city over 24-hour windows sliding every six hours."""

    def writers(self) -> dict[str, DataStreamWriter]:
        attempts = F.count("*")
        failures = F.count_if(F.col("event_type") == "delivery_failed")
        alert = (attempts >= ALERT_MIN_ATTEMPTS) & (
            failures * ALERT_RATE_DENOMINATOR > attempts
        )
        rates = (
            self.timely_scans(ATTEMPT_EVENTS)
            .groupBy(F.window("event_ts", "24 hours", "6 hours"), "location_city")
            .agg(
                attempts.alias("attempts"),
                failures.alias("failures"),
                (failures / attempts).alias("failure_rate"),
                alert.alias("alert"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        return {"windows": self.upsert(rates, self._windows())}

    def read(self) -> DataFrame:
        return self._windows().read()

    def _windows(self) -> KeyedTable:
        schema = """
            window_start timestamp, location_city string, attempts long, failures long,
            failure_rate double, alert boolean"""
        return self.table("windows", schema, "window_start", "location_city")


def stream_dedup_scans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored events through a :class:`ScanFeed`."""
    return ScanFeed.replay(spark, data_dir, output_dir).read()


def stream_hourly_scans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored events through :class:`HourlyScans`."""
    return HourlyScans.replay(spark, data_dir, output_dir).read()


def stream_failure_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored events through :class:`FailureRate`."""
    return FailureRate.replay(spark, data_dir, output_dir).read()
