"""Tests that approximate reports meet their error bounds and the graph report matches PageRank."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparison import fetch_sql_rows
from waybill.reports import estimates
from waybill.reports.network import hub_importance
from waybill.specification import prepend_definitions


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir: str, query: str) -> list[dict]:
    return fetch_sql_rows(data_dir, prepend_definitions(f"-- uses: layers\n{query}"))


def test_active_customer_counts_are_within_five_percent(spark, data_dir):
    customers = defaultdict(list)
    for row in exact(data_dir, "FROM processed_orders"):
        customers[row["origin_warehouse_id"], row["ingest_date"]].append(
            row["customer_id"]
        )
    actual = estimates.approx_active_customers(spark, data_dir).collect()
    assert {row[:2]: row.order_rows for row in actual} == {
        k: len(v) for k, v in customers.items()
    }
    for row in actual:
        weekly_customers = {
            customer_id
            for (warehouse_id, ingest_date), customer_ids in customers.items()
            if warehouse_id == row.origin_warehouse_id
            and 0 <= (row.ingest_date - ingest_date).days < 7
            for customer_id in customer_ids
        }
        assert row.customers_day == pytest.approx(
            len(set(customers[row[:2]])), rel=0.05, abs=2
        )
        assert row.customers_7d == pytest.approx(len(weekly_customers), rel=0.05, abs=2)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays = defaultdict(list)
    for row in exact(data_dir, "FROM current_facts WHERE on_time IS NOT NULL"):
        for group in [(row["carrier"], row["service_level"]), ("*", "*")]:
            delays[group].append(row["delivery_delay_hours"])
    actual = estimates.approx_delay_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.deliveries for row in actual} == {
        k: len(v) for k, v in delays.items()
    }
    for row in actual:
        sorted_delays = sorted(delays[row[:2]])
        n = row.deliveries
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 90 = 1 THEN 'percent' WHEN id % 300 = 2"
    key_expr += " THEN 'rare' WHEN id % 30 = 4 THEN '' WHEN id % 30 != 5 THEN string(id) END AS key"
    df = spark.range(0, 180_000, numPartitions=6).selectExpr(key_expr)
    actual = {
        row.key_value: row
        for row in estimates.find_heavy_hitters(df, ("key",)).collect()
    }
    assert {row.total_rows for row in actual.values()} == {168_000}
    estimated_counts = {value: row.estimated_rows for value, row in actual.items()}
    assert estimated_counts == pytest.approx(
        {"third": 60_000, "percent": 2000}, abs=0.005 * 168_000
    )


def test_heavy_hitters_meet_error_bounds_for_every_field(spark, data_dir):
    report_rows = estimates.approx_heavy_keys(spark, data_dir).collect()
    for entity, fields in estimates.HEAVY_HITTER_FIELDS.items():
        rows = exact(data_dir, f"FROM raw_{entity.name}")
        for field in fields:
            counts = Counter(row[field] for row in rows if row[field])
            total = counts.total()
            actual = {
                row.key_value: row for row in report_rows if row.field_name == field
            }
            heavy_hitters = {
                value for value, count in counts.items() if count >= 0.01 * total
            }
            assert heavy_hitters and heavy_hitters <= actual.keys()
            for value, row in actual.items():
                assert row.total_rows == total and counts[value] >= 0.005 * total
                assert row.estimated_rows == pytest.approx(
                    counts[value], abs=0.005 * total
                )


def test_orphan_screen_has_no_false_positives_and_few_false_negatives(spark, data_dir):
    query = """
        SELECT shipment_id, count(*), min(ingest_date) FROM raw_delivery_events
        ANTI JOIN processed_shipments USING (shipment_id) WHERE shipment_id <> '' GROUP BY ALL"""
    orphans = {tuple(row.values()) for row in exact(data_dir, query)}
    actual = set(map(tuple, estimates.approx_orphan_screen(spark, data_dir).collect()))
    assert actual <= orphans
    assert len(orphans - actual) <= max(3, 0.02 * len(orphans))


def test_hub_importance_matches_pagerank_of_hop_graph(spark, awkward_dir):
    query = """
        SELECT city, next_city, count(DISTINCT shipment_id) AS weight FROM (
            SELECT *, lead(city) OVER (
                PARTITION BY shipment_id ORDER BY event_ts, step, event_id, location_city
            ) AS next_city
            FROM (SELECT *, lower(trim(nfc_normalize(location_city), ' ')) AS city FROM scans)
            WHERE city <> ''
        ) WHERE city <> next_city GROUP BY ALL"""
    hubs = hub_importance(spark, awkward_dir).collect()
    city_index = {row.city: i for i, row in enumerate(hubs)}
    weights = np.zeros((len(hubs), len(hubs)))
    for edge in exact(awkward_dir, query):
        weights[city_index[edge["city"]], city_index[edge["next_city"]]] = edge[
            "weight"
        ]
    assert [row.in_weight for row in hubs] == weights.sum(axis=0).tolist()
    assert [row.out_weight for row in hubs] == weights.sum(axis=1).tolist()
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(hubs)
    assert [row.importance for row in hubs] == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 300)[0]
    )
