"""Tests for the daily run and its stages: reruns, failures, restarts, backfills and the catalog."""

from __future__ import annotations

import dataclasses
import re

import pytest
from pyspark.errors import AnalysisException

from tests import feeds
from tests.comparison import assert_same_rows
from tests.feeds import DAY, day, read_files, values
from waybill.cli import main
from waybill.entities import SHIPMENTS
from waybill.plans import star
from waybill.plans.census import curated_reconciliation
from waybill.plans.daily import backfill, run_date
from waybill.plans.journal import LOAD, STARTED
from waybill.plans.lake import Lake
from waybill.plans.load import load_dates
from waybill.registry import discover_runnables


def facts(lake: Lake):
    return lake.curated(star.FACT_SHIPMENTS).read()


def test_reconciliation_detects_missing_fact_masked_by_duplicate(lake, tmp_path):
    feeds.write_landing(
        lake.landing_dir, [*feeds.make_valid_rows(), feeds.shipment("SHP-2")]
    )
    assert run_date(lake, DAY)
    duplicated_df = facts(lake).replace("SHP-2", "SHP-1")
    lake.curated(star.FACT_SHIPMENTS).replace(duplicated_df, [DAY])
    report_df = curated_reconciliation(lake.spark, str(tmp_path / "lake")).filter(
        "NOT is_reconciled"
    )
    count_columns = ("processed_rows", "curated_rows", "missing_rows", "surplus_rows")
    assert values(report_df, "table_name", *count_columns) == [
        (star.FACT_SHIPMENTS, 2, 2, 1, 1)
    ]


@pytest.mark.parametrize("moved", [["curated_dir"], ["curated_dir", "processed_dir"]])
def test_backfill_rebuilds_completed_date_with_missing_output(lake, tmp_path, moved):
    feeds.write_landing(lake.landing_dir, feeds.make_valid_rows())
    assert run_date(lake, DAY)
    processed_files = read_files(lake.processed_dir)
    relocated_lake = dataclasses.replace(
        lake, **{name: str(tmp_path / name) for name in moved}
    )
    assert backfill(relocated_lake) == [DAY]
    assert_same_rows(facts(relocated_lake), facts(lake))
    assert read_files(lake.processed_dir) == processed_files
    assert backfill(relocated_lake) == []


def test_stage_rejects_date_with_missing_or_incomplete_input(lake, tmp_path, capsys):
    feeds.write_landing(lake.landing_dir, feeds.make_valid_rows())
    lake_args = ["--lake", str(tmp_path / "lake")]
    stage_args = [*lake_args, "--date", str(DAY)]
    assert [main([stage, *stage_args]) for stage in ("load", "curate", "validate")] == [
        0,
        1,
        0,
    ]
    assert main(["curate", *stage_args]) == main(["status", *lake_args]) == 0

    assert main(["load", *stage_args, "--landing-dir", str(tmp_path / "expired")]) == 1
    assert main(["validate", *lake_args, "--date", str(day(1))]) == 1
    lake.journal.record(LOAD, STARTED, [DAY])
    assert main(["validate", *stage_args]) == main(["status", *lake_args]) == 1
    assert f"{DAY} {LOAD} {STARTED}" in capsys.readouterr().out
    assert lake.raw(SHIPMENTS).read().count() == facts(lake).count() == 1


@pytest.mark.parametrize(
    "name", ["inject_errors", "duplicate_audit", "export_landing_files"]
)
def test_report_does_not_overwrite_existing_table(lake, name):
    feeds.write_landing(lake.landing_dir, feeds.make_valid_rows())
    load_dates(lake, [DAY])
    before = read_files(lake.raw_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        discover_runnables()[name](lake.spark, lake.raw_dir, output_dir=lake.raw_dir)
    assert read_files(lake.raw_dir) == before


def test_reports_on_materialized_lake_match_reports_on_raw_data(
    spark, awkward_dir, lake, tmp_path
):
    for entity in lake.entities:
        lake.raw(entity).create(
            spark.read.parquet(f"{awkward_dir}/raw_{entity.name}.parquet")
        )
    backfill(lake)
    for name in [
        "kpi_slowest_routes",
        "error_histogram",
        "feed_health_alerts",
        "events_outside_lifecycle",
        "quarantine_root_causes",
    ]:
        report = discover_runnables()[name]
        assert_same_rows(
            report(spark, str(tmp_path / "lake")), report(spark, awkward_dir)
        )
    for name in ["star_invariants", "processed_invariants"]:
        assert set(
            values(
                discover_runnables()[name](spark, str(tmp_path / "lake")), "violations"
            )
        ) == {0}


def test_cli_runs_end_to_end_from_drop_folder_to_report(spark, tmp_path):
    drop_dir, lake_dir, report_dir, stream_dir = (
        str(tmp_path / name) for name in ("drop", "lake", "kpi", "hours")
    )
    feeds.write_landing(drop_dir, feeds.make_valid_rows())
    assert (
        main(["upload", "--lake", lake_dir, "--drop", drop_dir, "--date", str(DAY)])
        == 0
    )
    assert main(["run", "--lake", lake_dir, "--date", str(DAY), str(day(1))]) == 1
    assert (
        main(["report", "kpi_status_mix", "--data", lake_dir, "--output", report_dir])
        == 0
    )
    assert values(spark.read.parquet(report_dir), "status", "shipments") == [
        ("delivered", 1)
    ]
    assert (
        main(["stream", "validate-events", "--lake", lake_dir, "--output", stream_dir])
        == 0
    )
    valid_df = spark.read.parquet(f"{stream_dir}/valid")
    assert values(valid_df, "event_id", "ingest_date") == [("EV-1", DAY)]


def test_sql_command_queries_all_layers_and_filters_by_snapshot_date(spark, tmp_path):
    rows = [
        *feeds.make_valid_rows(),
        *feeds.make_valid_rows(day(1)),
        feeds.order("ORD-2", num_packages="0"),
    ]
    data_dir = feeds.write_extract(tmp_path / "raw", rows)
    query = """
        SELECT count(*) AS joined, (SELECT max(order_id) FROM quarantine_orders) AS rejected
        FROM fact_shipments JOIN dim_warehouse ON warehouse_id = origin_warehouse_id"""
    for name, date_args, expected_count in [
        ("all", [], 4),
        ("one", ["--date", str(DAY)], 1),
    ]:
        output_dir = str(tmp_path / name)
        assert (
            main(["sql", query, "--data", data_dir, "--output", output_dir, *date_args])
            == 0
        )
        assert values(spark.read.parquet(output_dir), "joined", "rejected") == [
            (expected_count, "ORD-2")
        ]
