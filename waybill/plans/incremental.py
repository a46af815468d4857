"""Tables updated incrementally from each new batch, without reprocessing history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE
from waybill.functions.times import HOUR, seconds_between, week_start
from waybill.operators.dedup import latest_per_key
from waybill.operators.frames import collect_ingest_dates
from waybill.plans.lake import open_layers
from waybill.session import run_concurrently
from waybill.sources.keyed_table import KeyedTable, id_week_sql
from waybill.sources.scratch import materialize, new_scratch_path

_SHIPMENT_KEY_SPEC = ("shipment_id",), id_week_sql("shipment_id")

# Costs are grouped into magnitude bands spanning 20 powers of two. Each cost is stored as an
# integer number of units, where a unit is 2**-52 times the lower bound of its band.
_COST_BAND = "int(greatest(floor(log2(cost_eur) / 20), -48))"
_COST_UNIT = "pow(2, 20 * cost_band - 52)"


class CurrentShipments:
    """Each shipment's latest state, with its first and last ingest dates."""

    _STATE = (
        "order_id",
        "route_id",
        "status",
        "actual_departure_ts",
        "actual_delivery_ts",
        "cost_eur",
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = """
            shipment_id string, order_id string, route_id string, status string,
            actual_departure_ts timestamp, actual_delivery_ts timestamp, cost_eur double,
            first_ingest_date date, last_ingest_date date"""
        self._table = KeyedTable(spark, folder, schema, *_SHIPMENT_KEY_SPEC)

    def merge(self, shipments: DataFrame) -> None:
        """Upsert a batch of processed shipments. Batches may arrive out of order or be replayed.

        All state columns, including nulls, are taken from the row with the latest ingest date.
        """
        updates_df = shipments.withColumns(
            {
                "first_ingest_date": F.col(INGEST_DATE),
                "last_ingest_date": F.col(INGEST_DATE),
            }
        )
        self._table.merge(self._table.last_batch() + 1, updates_df, self._newest)

    def read(self) -> DataFrame:
        """Return the table as of the last completed merge."""
        return self._table.read()

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("shipment_id")
            .agg(
                F.max_by(F.struct(*self._STATE), "last_ingest_date").alias("state"),
                F.min("first_ingest_date").alias("first_ingest_date"),
                F.max("last_ingest_date").alias("last_ingest_date"),
            )
            .select("*", "state.*")
        )


class CarrierTotals:
    """Running totals per carrier that count each shipment once, using its latest fact row.

    Each shipment's contribution is stored so that an update can retract it, even if the carrier
    changes. All sums are integers, so retractions leave no rounding error: delays are in seconds,
    and costs, which have no upper bound, are summed separately per magnitude band.
    """

    _MEASURES = {
        "shipments": "long",
        "delivered": "long",
        "on_time_deliveries": "long",
        "incidents": "long",
        "cost_units": "decimal(38, 0)",
        "delay_seconds": "long",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        measures_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self._MEASURES.items()
        )
        self._spark = spark
        self._contributions = KeyedTable(
            spark,
            f"{folder}/contributions",
            f"shipment_id string, carrier string, cost_band int, {measures_ddl}",
            *_SHIPMENT_KEY_SPEC,
        )
        self._totals = KeyedTable(
            spark,
            f"{folder}/totals",
            f"week_start date, carrier string, cost_band int, {measures_ddl}",
            ("week_start", "carrier", "cost_band"),
        )

    def apply(self, week_start_date: date, facts: DataFrame) -> None:
        """Apply one week of fact rows. Weeks must be applied in order; replays are ignored."""
        batch_no = week_start_date.toordinal()
        incoming_df = self._contribution(latest_per_key(facts, ["shipment_id"]))
        existing_df = self._contributions.read(
            before=batch_no, matching=facts.select("shipment_id")
        )
        group_keys = ["carrier", "cost_band"]
        retractions_df = existing_df.selectExpr(
            *group_keys, *(f"-{name} AS {name}" for name in self._MEASURES)
        )
        previous_totals_df = latest_per_key(
            self._totals.read(before=batch_no), group_keys, "week_start"
        )
        totals_df = (
            retractions_df.unionByName(incoming_df.drop("shipment_id"))
            .unionByName(previous_totals_df.drop("week_start"))
            .groupBy(F.lit(week_start_date).alias("week_start"), *group_keys)
            .agg(*(F.sum(name).alias(name) for name in self._MEASURES))
        )
        # Both commits derive from the pre-batch state, so a retry can finish whichever is missing.
        run_concurrently(
            self._spark,
            [
                lambda: self._contributions.commit(batch_no, incoming_df),
                lambda: self._totals.commit(batch_no, totals_df),
            ],
        )

    def read(self) -> DataFrame:
        """Return the running totals after each week, for carriers with shipments at that point."""
        aggregations = {name: F.sum(name).alias(name) for name in self._MEASURES}
        aggregations["cost_units"] = F.expr(
            f"sum(double(cost_units) * {_COST_UNIT}) AS total_cost_eur"
        )
        return (
            self._totals.read()
            .groupBy("week_start", "carrier")
            .agg(*aggregations.values())
            .filter("shipments > 0")
            .withColumn(
                "avg_delay_hours", F.try_divide("delay_seconds", "delivered") / HOUR
            )
            .drop("delay_seconds")
        )

    @staticmethod
    def _contribution(facts: DataFrame) -> DataFrame:
        delay = seconds_between("planned_delivery_ts", "actual_delivery_ts")
        derived_columns = {
            "delay_seconds": F.coalesce(delay, F.lit(0)),
            "cost_band": F.expr(_COST_BAND),
        }
        return facts.withColumns(derived_columns).selectExpr(
            "shipment_id",
            "carrier",
            "cost_band",
            "1L AS shipments",
            "bigint(actual_delivery_ts IS NOT NULL) AS delivered",
            "bigint(on_time IS TRUE) AS on_time_deliveries",
            "bigint(is_incident) AS incidents",
            f"CAST(cost_eur / {_COST_UNIT} AS decimal(38, 0)) AS cost_units",
            "delay_seconds",
        )


def kpi_carrier_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the fact rows to stored carrier totals week by week, and return each week's totals."""
    facts = (
        open_layers(spark, data_dir)
        .facts()
        .withColumn("week_start", week_start(INGEST_DATE))
    )
    facts = materialize(facts, partition_by="week_start")
    totals = CarrierTotals(
        spark, output_dir or new_scratch_path(spark, "carrier-totals")
    )
    for week_start_date in sorted(
        {day - timedelta(days=day.weekday()) for day in collect_ingest_dates(facts)}
    ):
        totals.apply(
            week_start_date, facts.filter(F.col("week_start") == week_start_date)
        )
    return totals.read()
