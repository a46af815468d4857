"""Test exact fits against dense linear algebra, and trained models against their baselines."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import feeds
from tests.comparison import assert_same_rows, run_sql
from tests.feeds import at, day, values
from waybill.models.anomalies import shipment_anomaly_scores
from waybill.models.carriers import carrier_tariff_fit, delay_attribution
from waybill.models.forecast import warehouse_volume_forecast
from waybill.models.holdout import get_metrics_log
from waybill.models.planning import (
    late_delivery_risk,
    planning_features,
    predict,
    train,
    transit_time_estimate,
)
from waybill.models.segments import SegmentModel, customer_segments
from waybill.specification import prepend_definitions


def test_delay_attribution_matches_ridge_solution(spark, awkward_dir):
    query = "-- uses: layers\nFROM current_facts WHERE actual_transit_hours IS NOT NULL"
    facts = run_sql(awkward_dir, prepend_definitions(query)).to_pandas()
    ratio = (facts.actual_transit_hours / facts.expected_transit_hours).to_numpy()
    one_hot = pd.get_dummies(
        facts[["carrier", "route_id", "service_level"]], prefix_sep="="
    )
    design = one_hot.to_numpy(float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (ratio - ratio.mean()),
    )
    rows = delay_attribution(spark, awkward_dir).collect()
    actual = {f"{row.factor}={row.level_name}": row[2:] for row in rows}
    assert set(actual) == set(one_hot)
    for level, effect in zip(one_hot, effects, strict=True):
        subset = ratio[one_hot[level]]
        assert actual[level] == pytest.approx(
            (len(subset), subset.mean(), ratio.mean() + effect)
        )


def test_tariff_fit_recovers_coefficients_unless_features_are_collinear(
    spark, tmp_path
):
    rows = [feeds.warehouse()]
    for n in range(1, 13):
        rows.append(feeds.route(f"R{n}", distance_km=f"{n * 10.1}"))
        for level, kg in {
            "standard": n * n,
            "express": n * 0.7 + 1,
            "same_day": 5,
        }.items():
            key = f"{level}{n}"
            cost = f"{4 + 0.02 * n * 10.1 + 0.5 * kg}"
            rows.append(feeds.order(key, service_level=level, total_weight_kg=f"{kg}"))
            rows.append(
                feeds.shipment(key, order_id=key, route_id=f"R{n}", cost_eur=cost)
            )
    fits = carrier_tariff_fit(spark, feeds.write_extract(tmp_path, rows)).collect()
    assert {row.service_level: row[3:] for row in fits} == {
        "standard": pytest.approx((4, 0.02, 0.5, 0), abs=1e-5),
        "express": (None,) * 4,
        "same_day": (None,) * 4,
    }


def test_late_delivery_risk_beats_late_rate_baseline(spark, sample_dir, tmp_path):
    scored = late_delivery_risk(spark, sample_dir, str(tmp_path)).toPandas()
    query = """-- uses: layers
        SELECT shipment_id, NOT on_time FROM current_facts WHERE on_time IS NOT NULL
        AND ingest_date > (SELECT max(ingest_date) - 7 FROM raw_shipments)"""
    holdout = run_sql(sample_dir, prepend_definitions(query)).to_pandas()
    assert sorted(scored.iloc[:, :2].values.tolist()) == sorted(holdout.values.tolist())
    late_scores, on_time_scores = (
        scored.late_probability[scored.is_late == x].to_numpy() for x in (True, False)
    )
    auc = (late_scores[:, None] > on_time_scores).mean()
    assert auc >= 0.7
    metrics = {
        row.metric: row
        for row in get_metrics_log(spark, str(tmp_path)).latest().collect()
    }
    assert metrics["roc_auc"].model == pytest.approx(auc, abs=0.01)
    assert metrics["mean_squared_error"].model < metrics["mean_squared_error"].baseline


def test_transit_time_estimate_beats_expected_hours_baseline(spark, sample_dir):
    scored = transit_time_estimate(spark, sample_dir).toPandas()
    errors = scored[["predicted_hours", "expected_transit_hours"]].sub(
        scored.actual_transit_hours, 0
    )
    model_mae, baseline_mae = errors.abs().mean()
    assert model_mae <= 0.95 * baseline_mae


def test_route_effects_are_fit_per_route_and_zero_for_unseen_routes(spark, tmp_path):
    def make_shipments_df(count: int, route_expr: str):
        return spark.range(count).selectExpr(
            f"concat('RT-', {route_expr}) AS route_id",
            "'WH-1' AS origin_warehouse_id",
            *(f"0D AS {name}" for name in planning_features()),
            "if(id % 2 = 0, 3D, -3D) AS label",
        )

    train(make_shipments_df(600 * 20, "id % 600"), "gaussian", 0.0, str(tmp_path))
    predicted = (
        predict(make_shipments_df(601, "id"), str(tmp_path))
        .select("prediction")
        .collect()
    )
    # Each route's 20 rows carry the same weight as the prior, so its effect shrinks by half.
    assert [row[0] for row in predicted] == pytest.approx(
        [1.5, -1.5] * 300 + [0], abs=1e-3
    )


def _write_transit_extract(
    output_dir: Path, hours_by_day: dict[int, list[float]]
) -> str:
    """Write an extract of shipments with the given transit times and a distinct route per day."""
    rows = []
    for offset, transit_hours in hours_by_day.items():
        partition = {"ingest_date": day(offset)}
        route_id = f"RT-{offset}"
        rows += [feeds.warehouse(**partition), feeds.route(route_id, **partition)]
        for n, hours in enumerate(transit_hours):
            key = f"{offset}-{n}"
            rows.append(feeds.order(key, total_weight_kg=str(n + 1), **partition))
            arrival = {"actual_delivery_ts": at(3 + hours)}
            rows.append(
                feeds.shipment(
                    key, order_id=key, route_id=route_id, **arrival, **partition
                )
            )
    return feeds.write_extract(output_dir, rows)


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    training = {0: [5, 6, 8, 12, 7, 14, 20, 30]}
    fast_dir, slow_dir = (
        _write_transit_extract(tmp_path / f"{h}", {**training, 7: [h, h]})
        for h in (2, 90)
    )
    fast_predictions, slow_predictions = (
        values(transit_time_estimate(spark, d), "predicted_hours")
        for d in (fast_dir, slow_dir)
    )
    assert len(fast_predictions) == 2 and fast_predictions == pytest.approx(
        slow_predictions
    )


def test_models_fall_back_on_empty_or_single_class_training_data(spark, tmp_path):
    no_training_dir = _write_transit_extract(tmp_path / "untrained", {7: [5, 50]})
    always_late_dir = _write_transit_extract(tmp_path / "late", {0: [40, 50], 7: [5]})
    assert values(late_delivery_risk(spark, no_training_dir), "late_probability") == [
        0.5,
        0.5,
    ]
    assert values(late_delivery_risk(spark, always_late_dir), "late_probability") == [
        1.0
    ]
    assert values(transit_time_estimate(spark, no_training_dir), "predicted_hours") == [
        24.0,
        24.0,
    ]


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, sample_dir, tmp_path
):
    segments_df = customer_segments(spark, sample_dir, str(tmp_path))
    query = """-- uses: layers
        SELECT customer_id, count(*) AS order_count, avg(num_packages) AS avg_packages,
            avg(total_weight_kg) AS avg_weight_kg,
            avg((service_level <> 'standard')::INT) AS urgent_share
        FROM current_orders GROUP BY ALL"""
    assert_same_rows(
        segments_df.drop("segment"), run_sql(sample_dir, prepend_definitions(query))
    )
    customers = segments_df.toPandas()
    points = np.column_stack([np.log(customers.iloc[:, 1:4]), customers.urgent_share])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[customers.segment == n].mean(axis=0) for n in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.97
    assert (
        distances[np.arange(len(points)), customers.segment].sum()
        <= 0.55 * (points**2).sum()
    )
    reassigned_df = SegmentModel(spark, str(tmp_path)).assign(
        segments_df.drop("segment")
    )
    assert values(reassigned_df, "customer_id", "segment") == values(
        segments_df, "customer_id", "segment"
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_holdout(
    spark, tmp_path
):
    rows = []
    for offset in range(35):
        order_count = (
            60 if offset == 9 else 100 if offset == 34 else 10 + 2 * (offset % 7)
        )
        rows.append(feeds.warehouse(ingest_date=day(offset)))
        rows += [
            feeds.order(f"{n}", ingest_date=day(offset)) for n in range(order_count)
        ]
    forecast_df = warehouse_volume_forecast(spark, feeds.write_extract(tmp_path, rows))
    results = forecast_df.orderBy("forecast_date").collect()
    assert [row.forecast_date for row in results] == [
        day(offset) for offset in range(28, 35)
    ]
    assert [row.predicted_orders for row in results] == pytest.approx(
        list(range(10, 24, 2))
    )
    assert (results[-1].actual_orders, results[-1].baseline_orders) == (
        100,
        (4 * 112 + 46) / 28,
    )


def test_forecast_uses_full_history_and_tolerates_feed_outages(spark, tmp_path):
    rows = []
    # The feed is missing for the last three training days and the last ten Mondays.
    for offset in (n for n in range(91) if n not in (81, 82, 83) and (n % 7 or n < 14)):
        order_ids = range(2 + offset % 7)
        rows.append(feeds.warehouse(ingest_date=day(offset)))
        rows += [feeds.order(f"{n}", ingest_date=day(offset)) for n in order_ids]
    forecast_df = warehouse_volume_forecast(spark, feeds.write_extract(tmp_path, rows))
    predicted = [
        row.predicted_orders for row in forecast_df.orderBy("forecast_date").collect()
    ]
    assert predicted == pytest.approx(list(range(2, 9)))


def test_injected_outliers_get_highest_anomaly_scores(spark, tmp_path):
    rng = random.Random(5)
    rows = [feeds.warehouse(), feeds.route()]
    for key in [*map(str, range(200)), "cost", "transit", "scan_count"]:
        kg = rng.uniform(1, 300)
        cost = (5 + 0.4 * kg) * rng.uniform(0.95, 1.05) * (10 if key == "cost" else 1)
        arrival = at(3 + (200 if key == "transit" else rng.uniform(18, 28)))
        rows.append(feeds.order(key, total_weight_kg=f"{kg}"))
        rows.append(
            feeds.shipment(
                key, order_id=key, cost_eur=f"{cost}", actual_delivery_ts=arrival
            )
        )
        scan_count = 90 if key == "scan_count" else rng.randint(4, 6)
        rows += [feeds.event(f"{key}-{n}", shipment_id=key) for n in range(scan_count)]
    scores_df = shipment_anomaly_scores(spark, feeds.write_extract(tmp_path, rows))
    assert scores_df.count() == 203
    flagged = values(scores_df.where("is_anomaly"), "shipment_id", "main_signal")
    assert flagged == [(name, name) for name in ("cost", "scan_count", "transit")]
