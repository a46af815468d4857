"""Carrier comparison models: tariff regression, delivery survival curves and delay attribution."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.entities import CARRIERS, INGEST_DATE, SERVICE_LEVELS
from waybill.functions.times import end_of_day, hours_between
from waybill.operators.frames import create_literal_df
from waybill.plans.lake import open_layers
from waybill.sources.scratch import materialize

# Distance and weight count as collinear if one minus their squared correlation is below this.
_COLLINEARITY_TOLERANCE = 1e-12

RIDGE_PENALTY = 10

# (factor, level) pairs for the two factors whose values are enumerated in the data contract.
_KNOWN_FACTOR_LEVELS = [
    *(("carrier", name) for name in CARRIERS),
    *(("service_level", name) for name in SERVICE_LEVELS),
]


def carrier_tariff_fit(
    spark: SparkSession, data_dir: str, min_shipments: int = 10
) -> DataFrame:
    """Regress cost on distance and weight by least squares, per carrier and service level.

    The closed-form solution uses each group's means and covariances, so it needs only one
    aggregation. Coefficients and RMSE are null where distance and weight are collinear.
    """
    moments_df = (
        open_layers(spark, data_dir)
        .current_facts()
        .withColumnsRenamed(
            {"distance_km": "km", "total_weight_kg": "kg", "cost_eur": "eur"}
        )
        .groupBy("carrier", "service_level")
        .agg(
            F.count("*").alias("shipments"),
            *(F.avg(name).alias(name) for name in ("km", "kg", "eur")),
            *(F.var_pop(name).alias(f"{name}_{name}") for name in ("km", "kg", "eur")),
            *(
                F.covar_pop(a, b).alias(f"{a}_{b}")
                for a, b in combinations(("km", "kg", "eur"), 2)
            ),
        )
    )
    determinant = "km_km * kg_kg - km_kg * km_kg"
    slopes_df = moments_df.filter(F.col("shipments") >= min_shipments).selectExpr(
        "*",
        f"CASE WHEN {determinant} > {_COLLINEARITY_TOLERANCE} * km_km * kg_kg THEN {determinant} END AS det",
        "(km_eur * kg_kg - kg_eur * km_kg) / det AS eur_per_km",
        "(kg_eur * km_km - km_eur * km_kg) / det AS eur_per_kg",
    )
    return slopes_df.selectExpr(
        "carrier",
        "service_level",
        "shipments",
        "eur - eur_per_km * km - eur_per_kg * kg AS base_eur",
        "eur_per_km",
        "eur_per_kg",
        "sqrt(abs(eur_eur - eur_per_km * km_eur - eur_per_kg * kg_eur)) AS rmse_eur",
    )


def delivery_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each carrier's shipments still in transit by hour (Kaplan-Meier).

    Undelivered shipments are right-censored at the end of their last ingest date. Excluding them
    would bias the estimate in favour of slow carriers.
    """
    observed_until = F.coalesce("actual_delivery_ts", end_of_day(INGEST_DATE))
    elapsed_hours = F.ceil(hours_between("actual_departure_ts", observed_until))
    survival_window = Window.partitionBy("carrier").orderBy("elapsed_hours")
    at_risk_window = Window.partitionBy("carrier").orderBy(F.desc("elapsed_hours"))
    at_risk_count = F.sum("ended").over(at_risk_window)
    conditional_survival = 1 - F.col("arrivals") / F.col("at_risk")
    return (
        open_layers(spark, data_dir)
        .current_facts()
        .groupBy("carrier", elapsed_hours.alias("elapsed_hours"))
        .agg(
            F.count("*").alias("ended"), F.count("actual_delivery_ts").alias("arrivals")
        )
        .filter("elapsed_hours > 0")
        .withColumn("at_risk", at_risk_count)
        .filter("arrivals > 0")
        .select(
            "carrier",
            "elapsed_hours",
            "at_risk",
            "arrivals",
            F.product(conditional_survival)
            .over(survival_window)
            .alias("still_under_way"),
        )
    )


def fit_transit_effects(
    facts_df: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit a ridge regression of actual/expected transit time on carrier, route and service level.

    ``raw_ratio`` is confounded by route mix: a carrier serving difficult routes looks slow.
    ``adjusted_ratio`` is the global mean plus only that level's own effect.

    The solution is exact and non-iterative. Every row has one route, so route effects can be
    expressed in terms of the carrier and service level effects and eliminated (Schur complement).
    This leaves one small linear system, regardless of the number of routes or shipments.
    """
    ratio = F.col("actual_transit_hours") / F.col("expected_transit_hours")
    stats_df = materialize(
        facts_df.filter(ratio.isNotNull())
        .groupBy("route_id", "carrier", "service_level")
        .agg(F.count("*").alias("n"), F.sum(ratio).alias("total"))
    )
    # Safe to collect: one row per carrier and service level.
    groups = (
        stats_df.groupBy("carrier", "service_level")
        .agg(F.sum("n"), F.sum("total"))
        .collect()
    )
    design = np.array(
        [[row[f] == level for f, level in _KNOWN_FACTOR_LEVELS] for row in groups],
        float,
    )
    design = design.reshape(len(groups), len(_KNOWN_FACTOR_LEVELS))
    counts, totals = (
        np.array([row[index] for row in groups], float) for index in (2, 3)
    )
    global_mean = float(totals.sum() / max(counts.sum(), 1))

    # Per route: the row count for each known factor level, followed by the sum of residuals.
    terms = [
        F.sum(F.when(F.col(f) == level, F.col("n")).otherwise(0))
        for f, level in _KNOWN_FACTOR_LEVELS
    ]
    terms.append(F.sum(F.col("total") - F.col("n") * global_mean))
    route_stats_df = stats_df.groupBy("route_id").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.array(*terms).alias("terms"),
    )
    outer_products_df = route_stats_df.selectExpr(f"""posexplode(flatten(
            transform(terms, a -> transform(terms, b -> a * b / (n + {penalty})))))""")
    correction = np.zeros((len(terms), len(terms)))
    for index, total in outer_products_df.groupBy("pos").sum("col").collect():
        correction.flat[index] = total

    gram = design.T @ (design * counts[:, None]) + penalty * np.eye(
        len(_KNOWN_FACTOR_LEVELS)
    )
    effects = np.linalg.solve(
        gram - correction[:-1, :-1],
        design.T @ (totals - counts * global_mean) - correction[:-1, -1],
    )

    level_rows = [
        (factor, level, int(count), float(total / count), global_mean + float(effect))
        for (factor, level), count, total, effect in zip(
            _KNOWN_FACTOR_LEVELS,
            design.T @ counts,
            design.T @ totals,
            effects,
            strict=True,
        )
        if count
    ]
    route_residual = sum(
        F.col("terms")[i] * float(w) for i, w in enumerate([*-effects, 1])
    )
    schema = """
        factor string, level_name string, deliveries long, raw_ratio double,
        adjusted_ratio double"""
    return create_literal_df(facts_df.sparkSession, level_rows, schema).union(
        route_stats_df.select(
            F.lit("route_id"),
            "route_id",
            "n",
            F.col("total") / F.col("n"),
            global_mean + route_residual / (F.col("n") + penalty),
        )
    )


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`fit_transit_effects` on the current shipments."""
    return fit_transit_effects(open_layers(spark, data_dir).current_facts())
