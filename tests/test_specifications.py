"""Test that every job and report with a SQL specification returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows, run_sql
from waybill.registry import discover_runnables
from waybill.specification import load_specification, list_specification_names

RUNNABLES = discover_runnables()


@pytest.mark.parametrize("name", list_specification_names())
def test_matches_specification_on_edge_cases(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, load_specification(name))
    assert expected.num_rows > 0
    assert_same_rows(RUNNABLES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name", [name for name in list_specification_names() if name.startswith("kpi_")]
)
def test_kpis_match_specification_on_sample_data(spark, sample_dir, name):
    assert_same_rows(
        RUNNABLES[name](spark, sample_dir),
        run_sql(sample_dir, load_specification(name)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "column_profile",
        "daily_run",
        "documented_rules_audit",
        "field_restatements",
        "processed_to_curated",
        "quality_ruleset_orders",
        "stream_hourly_scans",
    ],
)
def test_matches_specification_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        RUNNABLES[name](spark, empty_dir), run_sql(empty_dir, load_specification(name))
    )


KPI_ORDERS = {
    "kpi_carrier_performance": lambda row: (-row.on_time_pct, row.carrier),
    "kpi_warehouse_incidents": lambda row: (-row.incident_pct, *row[:2]),
    "kpi_status_mix": lambda row: (row.service_level, -row.shipments, row.status),
    "kpi_slowest_routes": lambda row: (-row.avg_delay_hours, *row[:4]),
}


@pytest.mark.parametrize("name", KPI_ORDERS)
def test_kpis_have_expected_sort_order(spark, awkward_dir, name):
    rows = RUNNABLES[name](spark, awkward_dir).collect()
    assert len(rows) > 2 and rows == sorted(rows, key=KPI_ORDERS[name])
