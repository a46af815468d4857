"""Multivariate anomaly detection on shipment cost, timing and scan features."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import hours_between
from waybill.operators.frames import create_literal_df
from waybill.plans.lake import open_layers
from waybill.sources.scratch import materialize


@dataclass(frozen=True)
class AnomalySignal:
    """A feature that contributes to a shipment's anomaly score.

    Attributes:
        value: SQL expression, transformed so typical shipments vary about evenly; null if unknown.
        peers: Columns that define the peer group a shipment is compared with.
        least_spread: Lower bound on the scale, so small differences are not flagged even when the
            peer group has no variance.
    """

    value: str
    peers: tuple[str, ...]
    least_spread: float


SIGNALS = {
    "cost": AnomalySignal(
        "ln(cost_eur / tariff_eur)", ("carrier", "service_level"), 0.05
    ),
    "transit": AnomalySignal(
        "ln(actual_transit_hours / expected_transit_hours)",
        ("carrier", "service_level"),
        0.05,
    ),
    "departure": AnomalySignal(
        "asinh(departure_lag_hours)", ("origin_warehouse_id",), 0.25
    ),
    "scan_count": AnomalySignal("ln(1 + scans)", ("status",), 0.2),
    "stray_scans": AnomalySignal("ln(1 + stray_hours)", ("status",), 0.75),
}

# With five normally distributed signals, fewer than 1 in 100,000 scores exceed this threshold.
ANOMALY_THRESHOLD = 5.6

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Clip z-scores to this bound when estimating correlations, so outliers do not distort them.
_CLIP = 3.0

_QUANTILE_ACCURACY = 1000


def compute_anomaly_scores(facts_df: DataFrame, scans_df: DataFrame) -> DataFrame:
    """Score each shipment by the Mahalanobis distance of its ``SIGNALS``.

    Expects one fact row per shipment. Each signal is converted to a robust z-score around its peer
    group's median, or 0 if null. The distance accounts for correlation between signals, so a rare
    combination of mild deviations also scores high. ``main_signal`` is the signal with the largest
    absolute z-score.
    """
    features_df = materialize(_build_shipment_features(facts_df, scans_df))
    features_df = features_df.join(
        _fit_tariffs(features_df), ["carrier", "service_level"], "left"
    )
    tariff = F.expr(
        "greatest(base_eur + per_km * distance_km + per_kg * total_weight_kg, 0.01D)"
    )
    peer_columns = sorted(
        {name for signal in SIGNALS.values() for name in signal.peers}
    )
    features_df = materialize(
        features_df.withColumn("tariff_eur", tariff).selectExpr(
            "shipment_id",
            *peer_columns,
            *(f"{signal.value} AS {name}" for name, signal in SIGNALS.items()),
        )
    )
    z_scores_df = features_df
    for name, signal in SIGNALS.items():
        quartiles = F.percentile_approx(
            name, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
        ).alias("q")
        scale = F.greatest(
            F.expr(f"(q[2] - q[0]) / {_NORMAL_IQR}"), F.lit(signal.least_spread)
        )
        z_scores_df = (
            z_scores_df.join(
                features_df.groupBy(*signal.peers).agg(quartiles), list(signal.peers)
            )
            .withColumn(
                name, F.coalesce((F.col(name) - F.col("q")[1]) / scale, F.lit(0.0))
            )
            .drop("q")
        )
    z_scores_df = materialize(z_scores_df.select("shipment_id", *SIGNALS))

    whitening_matrix = np.linalg.inv(
        np.linalg.cholesky(_shrunk_correlation_matrix(z_scores_df))
    )
    squared_components = (
        sum(
            float(weight) * F.col(name)
            for weight, name in zip(row, SIGNALS, strict=True)
        )
        ** 2
        for row in whitening_matrix
    )
    score = F.sqrt(sum(squared_components))
    max_deviation = F.greatest(
        *(F.struct(F.abs(n).alias("size"), F.lit(n).alias("name")) for n in SIGNALS)
    )
    return z_scores_df.select(
        "shipment_id",
        score.alias("anomaly_score"),
        (score > ANOMALY_THRESHOLD).alias("is_anomaly"),
        max_deviation.getField("name").alias("main_signal"),
        *(F.col(name).alias(f"{name}_deviation") for name in SIGNALS),
    )


def shipment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_anomaly_scores` on the current shipments."""
    layers = open_layers(spark, data_dir)
    return compute_anomaly_scores(layers.current_facts(), layers.scans())


def _build_shipment_features(facts_df: DataFrame, scans_df: DataFrame) -> DataFrame:
    scan_stats_df = scans_df.groupBy("shipment_id").agg(
        F.count("*").alias("scans"),
        F.min("event_ts").alias("first"),
        F.max("event_ts").alias("last"),
    )
    departure_ts = F.coalesce("actual_departure_ts", "planned_departure_ts")
    hours_outside_transit = F.greatest(
        hours_between("first", departure_ts),
        hours_between("actual_delivery_ts", "last"),
        F.lit(0.0),
    )
    return facts_df.join(scan_stats_df, "shipment_id", "left").select(
        "shipment_id",
        "carrier",
        "service_level",
        "origin_warehouse_id",
        "status",
        "cost_eur",
        "distance_km",
        "total_weight_kg",
        "actual_transit_hours",
        "expected_transit_hours",
        hours_between("planned_departure_ts", "actual_departure_ts").alias(
            "departure_lag_hours"
        ),
        F.coalesce("scans", F.lit(0)).alias("scans"),
        hours_outside_transit.alias("stray_hours"),
    )


def _fit_tariffs(features_df: DataFrame) -> DataFrame:
    """Fit a linear tariff per carrier and service level by minimising squared relative error.

    This downweights inflated costs, such as a 10x overcharge, that would dominate an OLS fit.
    """
    terms = [F.lit(1.0), F.col("distance_km"), F.col("total_weight_kg")]
    weighted = [
        term / F.greatest("cost_eur", F.lit(1.0))
        for term in [*terms, F.col("cost_eur")]
    ]
    normal_equations = F.array(
        *(F.array(*(F.sum(a * b) for b in weighted)) for a in weighted[:-1])
    )
    # Safe to collect: one row per carrier and service level.
    groups = (
        features_df.groupBy("carrier", "service_level").agg(normal_equations).collect()
    )
    tariffs = [
        (
            carrier,
            level,
            *np.linalg.lstsq(np.array(m)[:, :-1], np.array(m)[:, -1])[0].tolist(),
        )
        for carrier, level, m in groups
    ]
    schema = "carrier string, service_level string, base_eur double, per_km double, per_kg double"
    return create_literal_df(features_df.sparkSession, tariffs, schema)


def _shrunk_correlation_matrix(z_scores_df: DataFrame) -> np.ndarray:
    """Return the signal correlation matrix, shrunk towards the identity to keep it invertible."""

    def clip(name: str) -> Column:
        return F.greatest(F.least(F.col(name), F.lit(_CLIP)), F.lit(-_CLIP))

    def correlation(a: str, b: str) -> Column:
        scale = F.stddev_pop(clip(a)) * F.stddev_pop(clip(b))
        return F.coalesce(
            F.try_divide(F.covar_pop(clip(a), clip(b)), scale), F.lit(0.0)
        )

    upper_triangle = np.zeros((len(SIGNALS), len(SIGNALS)))
    correlations = z_scores_df.agg(
        *(correlation(a, b) for a, b in combinations(SIGNALS, 2))
    ).first()
    upper_triangle[np.triu_indices(len(SIGNALS), 1)] = correlations
    return np.eye(len(SIGNALS)) + 0.95 * (upper_triangle + upper_triangle.T)
