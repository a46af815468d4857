"""Test physical plan properties that matter at scale but are not visible in small results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests import feeds
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.feeds import DAY, day
from waybill.entities import DELIVERY_EVENTS, INGEST_DATE, ORDERS
from waybill.operators.dedup import deduplicate
from waybill.plans.daily import run_dates
from waybill.plans.lake import Lake, open_layers
from waybill.registry import discover_runnables
from waybill.session import default_settings
from waybill.sources import scratch
from waybill.sources.raw import read_raw
from waybill.specification import load_specification
from waybill.streaming.dispatch import match_new_dispatches

RUNNABLES = discover_runnables()

# Force large-table plans on small data: disable broadcast joins and split skewed partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


def get_scanned_columns(df: DataFrame) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.fixture(scope="module")
def lake_dir(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("lake"))
    lake = Lake.at(spark, root)
    feeds.write_landing(
        lake.landing_dir, [*feeds.make_valid_rows(), *feeds.make_valid_rows(day(1))]
    )
    assert run_dates(lake, [DAY, day(1)]) == {}
    return root


def test_kpi_prunes_unused_fact_columns(spark, lake_dir):
    assert get_scanned_columns(RUNNABLES["kpi_status_mix"](spark, lake_dir)) == {
        "service_level",
        "status",
    }


def test_shipment_milestones_prunes_notes_and_lineage_columns(spark, lake_dir):
    milestones_df = RUNNABLES["shipment_milestones"](spark, lake_dir)
    assert get_scanned_columns(milestones_df) == set(DELIVERY_EVENTS.field_names) - {
        "notes"
    }


def test_date_filter_uses_partition_pruning_and_predicate_pushdown(
    spark, lake_dir, awkward_dir
):
    files = read_raw(spark, f"{lake_dir}/raw", ORDERS, [DAY]).inputFiles()
    assert files and all(str(DAY) in path for path in files)
    extract_plan = get_physical_plan(read_raw(spark, awkward_dir, ORDERS, [DAY]))
    assert f"EqualTo(ingest_date,{DAY})" in extract_plan


def test_deduplicate_partially_aggregates_before_single_shuffle(spark, awkward_dir):
    plan = get_physical_plan(
        deduplicate(read_raw(spark, awkward_dir, ORDERS), ORDERS.key)
    )
    operators = re.findall(r"^\(\d+\) \w*(Aggregate|Exchange)", plan, re.MULTILINE)
    assert operators == ["Aggregate", "Exchange", "Aggregate"]


@pytest.mark.parametrize(
    "name", ["quarantine_records", "processed_delivery_events", "shipment_milestones"]
)
def test_shuffle_and_skew_joins_preserve_results(spark, awkward_dir, name):
    with default_settings(spark, LARGE_DATA_CONF):
        actual_df = RUNNABLES[name](spark, awkward_dir)
        assert_same_rows(actual_df, run_sql(awkward_dir, load_specification(name)))


def test_delivery_events_use_skew_join_for_hot_shipment(spark, awkward_dir):
    name = "processed_delivery_events"
    with default_settings(spark, LARGE_DATA_CONF):
        events_df = RUNNABLES[name](spark, awkward_dir)
        assert_same_rows(events_df, run_sql(awkward_dir, load_specification(name)))
        assert "skew=true" in get_physical_plan(events_df)


def test_dispatch_matching_uses_skew_join_for_hot_order(spark):
    movements_df = spark.range(20_000, numPartitions=8).selectExpr(
        "concat('ORD-', if(id < 200, id % 100, 0)) AS order_id",
        "0L AS day",
        "timestamp_seconds(id) AS instant",
        "if(id < 100, NULL, concat('SHP-', id)) AS shipment_id",
        "id >= 150 AS is_new",
    )
    with default_settings(spark, LARGE_DATA_CONF):
        dispatches_df = match_new_dispatches(movements_df)
        assert len(dispatches_df.toArrow()) == 20_000 - 150
        assert "skew=true" in get_physical_plan(dispatches_df)


@pytest.mark.parametrize(
    "name", ["kpi_slowest_routes", "warehouse_backlog", "error_histogram"]
)
def test_reports_use_only_shuffle_equi_joins_at_scale(spark, awkward_dir, name):
    with default_settings(spark, LARGE_DATA_CONF):
        report_df = RUNNABLES[name](spark, awkward_dir)
        assert_same_rows(report_df, run_sql(awkward_dir, load_specification(name)))
        assert not re.search(
            "Broadcast|CartesianProduct|EvalPython", get_physical_plan(report_df)
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "lake_dir"])
def test_lookup_keys_are_not_broadcast_at_scale(spark, request, folder):
    layers = open_layers(spark, request.getfixturevalue(folder))
    keys_df = layers.processed(ORDERS).select(ORDERS.key, INGEST_DATE)
    with default_settings(spark, LARGE_DATA_CONF):
        validation_df = layers.verdicts(ORDERS, keys_df.union(keys_df))
        assert "Broadcast" not in get_physical_plan(validation_df)
        assert_same_rows(validation_df.select(keys_df.columns), keys_df)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (path,) = scratch.materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert scratch.get_checkpoint_dir(spark).rpartition(":")[2].lstrip("/") in path
