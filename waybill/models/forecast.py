"""Week-ahead forecast of daily order volume per warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE, ORDERS
from waybill.models.holdout import (
    HELD_OUT_DAYS,
    get_holdout_start_date,
    log_model_metrics,
)
from waybill.operators.frames import collect_ingest_dates
from waybill.plans.lake import open_layers
from waybill.sources.scratch import materialize, new_scratch_path

# Half-life of the exponential decay used to weight each warehouse's share of orders.
_HALF_LIFE_DAYS = 21


def compute_daily_volumes(orders_df: DataFrame, warehouses_df: DataFrame) -> DataFrame:
    """Count ``orders`` per warehouse and day, zero-filling snapshot days with no orders."""
    zero_fill_df = warehouses_df.selectExpr(
        "warehouse_id AS origin_warehouse_id", INGEST_DATE, "0 AS n"
    )
    return (
        zero_fill_df.union(
            orders_df.select("origin_warehouse_id", INGEST_DATE, F.lit(1))
        )
        .groupBy("origin_warehouse_id", INGEST_DATE)
        .agg(F.sum("n").alias("orders"))
    )


def forecast_orders(
    volumes_df: DataFrame,
    start_date: date,
    horizon_days: int = HELD_OUT_DAYS,
    closed_after: int = 3,
) -> DataFrame:
    """Forecast daily ``predicted_orders`` per warehouse from ``start_date``, using prior days only.

    The forecast is the warehouse's exponentially weighted share of network orders times the median
    network volume for that weekday. Pooling the seasonality avoids overfitting small warehouses,
    the median is robust to spikes, and a day on which a warehouse's own row was rejected is not
    treated as zero demand. ``volumes_df`` is the output of :func:`compute_daily_volumes`, so it
    has at most one row per warehouse and day.

    The full history is used. A warehouse is considered closed if it is missing from the last
    ``closed_after`` snapshots; days without a snapshot do not count towards that limit.
    """
    history_df = volumes_df.filter(F.col(INGEST_DATE) < start_date).withColumns(
        {
            "age": F.datediff(F.lit(start_date), INGEST_DATE),
            "snapshots_ago": F.dense_rank().over(Window.orderBy(F.desc(INGEST_DATE))),
            "network": F.sum("orders").over(Window.partitionBy(INGEST_DATE)),
        }
    )
    weight = F.pow(0.5, F.col("age") / _HALF_LIFE_DAYS)
    share = F.try_divide(
        F.sum(weight * F.col("orders")), F.sum(weight * F.col("network"))
    )
    shares_df = history_df.groupBy("origin_warehouse_id").agg(
        F.when(F.min("snapshots_ago") <= closed_after, share).alias("share"),
        F.sum("orders").alias("training_orders"),
    )
    seasonality_df = (
        history_df.select(INGEST_DATE, "network")
        .distinct()
        .cube(F.weekday(INGEST_DATE).alias("weekday"))
        .agg(F.median("network"))
    )
    # One median per weekday, plus the overall median under the key None.
    medians = dict(seasonality_df.collect())
    forecast_dates = [
        date.fromordinal(start_date.toordinal() + n) for n in range(horizon_days)
    ]
    network_volumes = [
        medians.get(day.weekday(), medians.get(None, 0.0)) for day in forecast_dates
    ]
    return (
        shares_df.filter("training_orders > 0")
        .select("*", F.posexplode(F.lit(network_volumes)).alias("ahead", "network"))
        .select(
            "origin_warehouse_id",
            F.date_add(F.lit(start_date), "ahead").alias("forecast_date"),
            "training_orders",
            (F.coalesce("share", F.lit(0.0)) * F.col("network")).alias(
                "predicted_orders"
            ),
        )
    )


def warehouse_volume_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the forecast on the last week against actuals and a historical mean baseline."""
    layers = open_layers(spark, data_dir)
    ingest_dates = collect_ingest_dates(layers.raw(ORDERS))
    holdout_start = get_holdout_start_date(ingest_dates[-1] if ingest_dates else None)
    training_days = (
        max((holdout_start - ingest_dates[0]).days, 1) if ingest_dates else 1
    )
    volumes_df = materialize(
        compute_daily_volumes(layers.processed(ORDERS), layers.dim_warehouse())
    )
    actuals_df = volumes_df.withColumnRenamed(INGEST_DATE, "forecast_date")
    backtest_df = materialize(
        forecast_orders(volumes_df, holdout_start)
        .join(actuals_df, ["origin_warehouse_id", "forecast_date"], "left")
        .selectExpr(
            "origin_warehouse_id",
            "forecast_date",
            "coalesce(orders, 0) AS actual_orders",
            f"training_orders / {training_days} AS baseline_orders",
            "predicted_orders",
        )
    )
    mae_row = backtest_df.selectExpr(
        "avg(abs(predicted_orders - actual_orders))",
        "avg(abs(baseline_orders - actual_orders))",
    ).first()
    model_dir = output_dir or new_scratch_path(spark, "forecast")
    log_model_metrics(spark, model_dir, {"mean_absolute_error_orders": tuple(mae_row)})
    return backtest_df
