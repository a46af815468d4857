"""Test incrementally maintained tables: upserts, running totals and versioned dimensions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import feeds
from tests.comparison import assert_same_rows
from tests.feeds import DAY, day, values
from waybill.entities import SHIPMENTS, WAREHOUSES
from waybill.operators.frames import create_literal_df
from waybill.plans.history import VersionedDimension
from waybill.plans.incremental import CarrierTotals, CurrentShipments
from waybill.plans.lake import open_layers
from waybill.sources import scratch
from waybill.sources.keyed_table import KeyedTable, id_week_sql

SCHEMA = "key string, value int"


def test_keyed_table_matches_reference_dict_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",), snapshot_every=3)
    batches = [({"a": 1, "b": 1, None: 1}, []), ({"a": None}, ["b", "a"]), ({}, [None])]
    batches += [({"b": 4}, ["x"]), ({"c": 5}, ["a"])]
    states = [{}]
    for batch_id, (upserts, deletes) in enumerate(batches):
        deletes_df = create_literal_df(spark, [(key,) for key in deletes], "key string")
        table.commit(
            batch_id, create_literal_df(spark, upserts.items(), SCHEMA), deletes_df
        )
        states.append(
            {k: v for k, v in states[-1].items() if k not in deletes} | upserts
        )
    for batch_id, state in enumerate(states):
        assert values(table.read(before=batch_id), "key", "value") == sorted(
            state.items(), key=repr
        )


def test_large_table_lookup_returns_only_matching_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",))
    df = spark.range(5_000).selectExpr("string(id) AS key", "int(id) AS value")
    table.commit(0, df)
    table.commit(
        1, create_literal_df(spark, [("1", -1)], SCHEMA), deletes=df.filter("value = 2")
    )
    keys_df = create_literal_df(
        spark, [(key,) for key in [*"0112x", None]], "key string"
    )
    assert values(table.read(matching=keys_df), "key", "value") == [("0", 0), ("1", -1)]


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",))
    df = create_literal_df(spark, [("a", 1)], SCHEMA)
    table.commit(0, df)
    table.commit(0, df.withColumn("value", F.lit(2)))
    with pytest.raises(Exception, match="lost"):
        table.commit(1, df.withColumn("value", F.raise_error("lost").cast("int")))
    assert values(table.read(), "value") == [1]
    table.commit(1, df.withColumn("value", F.lit(3)))
    assert values(table.read(), "value") == [3]


def test_out_of_order_merge_keeps_latest_shipment_record(spark, tmp_path):
    rows = [row for offset in range(3) for row in feeds.make_valid_rows(day(offset))]
    rows[-2].update(status="lost", actual_delivery_ts=None)
    shipments_df = open_layers(spark, feeds.write_extract(tmp_path, rows)).processed(
        SHIPMENTS
    )
    table = CurrentShipments(spark, str(tmp_path / "current"))
    for offset in (1, 2, 0, 1):
        table.merge(shipments_df.filter(F.col("ingest_date") == day(offset)))
    columns = ("status", "actual_delivery_ts", "first_ingest_date", "last_ingest_date")
    assert values(table.read(), *columns) == [("lost", None, DAY, day(2))]


def test_carrier_change_is_applied_to_totals_exactly_once(spark, tmp_path):
    rows = feeds.make_valid_rows() + feeds.make_valid_rows(day(7))
    rows[-4]["carrier"] = "LogiFast"
    facts_df = open_layers(spark, feeds.write_extract(tmp_path, rows)).facts()
    totals = CarrierTotals(spark, str(tmp_path / "totals"))
    for week_start in (DAY, day(7), day(7), DAY):
        totals.apply(week_start, facts_df.filter(F.col("ingest_date") == week_start))
    assert values(
        totals.read(), "week_start", "carrier", "shipments", "total_cost_eur"
    ) == [
        (DAY, "EuroLink", 1, 20.0),
        (day(7), "LogiFast", 1, 20.0),
    ]


def test_scd2_history_matches_between_full_and_incremental_loads(spark, tmp_path):
    states = [
        ("9", "true"),
        ("9", "1"),
        ("5", "1"),
        ("bad", "1"),
        ("5", "1"),
        ("9", "True"),
    ]
    rows = [
        feeds.warehouse(
            ingest_date=day(offset), capacity_packages=capacity, is_active=active
        )
        for offset, (capacity, active) in enumerate(states)
    ]
    snapshots_df = open_layers(spark, feeds.write_extract(tmp_path, rows)).processed(
        WAREHOUSES
    )
    full_dim, incremental_dim = (
        VersionedDimension(spark, str(tmp_path / n), WAREHOUSES) for n in "ab"
    )
    full_dim.merge(snapshots_df, day(5))
    for offset in (0, 3, 3, 1, 5):
        incremental_dim.merge(snapshots_df, day(offset))
    assert_same_rows(incremental_dim.read(), full_dim.read())
    assert values(full_dim.read(), "version_no", "valid_from", "valid_to") == [
        (1, DAY, day(2)),
        (2, day(2), day(5)),
        (3, day(5), None),
    ]


def test_staged_files_are_deleted_on_context_exit(spark):
    with scratch.staging(spark) as stage:
        (path,) = stage(spark.range(1).coalesce(1)).inputFiles()
        assert scratch.storage.exists(spark, path)
    assert not scratch.storage.exists(spark, path)


def test_iterative_materializer_keeps_only_latest_result(spark):
    materialize = scratch.make_iterative_materializer(spark)
    first_df = materialize(spark.range(1).coalesce(1))
    paths = [*first_df.inputFiles(), *materialize(first_df).inputFiles()]
    assert [scratch.storage.exists(spark, path) for path in paths] == [False, True]


def test_small_batch_reads_and_compacts_only_affected_key_range(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ("key",), id_week_sql("key"), snapshot_every=2
    )
    state = {f"SHP-{day(7 * week):%Y%m%d}-1": 0 for week in range(20)} | {
        "SHP-99999999-1": 0
    }
    table.commit(0, create_literal_df(spark, state.items(), SCHEMA).coalesce(1))
    initial_files = set(table.read().inputFiles())
    for batch_id in (1, 2):
        batch_df = create_literal_df(spark, [("SHP-20260302-1", batch_id)], SCHEMA)
        assert len(table.read(matching=batch_df.select("key")).inputFiles()) == batch_id
        table.commit(batch_id, batch_df)
    assert (
        len(initial_files) == 21
        and len(initial_files ^ set(table.read().inputFiles())) == 2
    )
    assert dict(table.read().collect()) == state | {"SHP-20260302-1": 2}


def test_totals_keep_precision_after_extreme_cost_is_corrected(spark, tmp_path):
    first_week = [*feeds.make_valid_rows()[:3], feeds.shipment(cost_eur="1e18")]
    rows = [
        *first_week,
        feeds.shipment("SHP-2", cost_eur="12.5"),
        *feeds.make_valid_rows(day(7)),
    ]
    facts_df = open_layers(spark, feeds.write_extract(tmp_path, rows)).facts()
    totals = CarrierTotals(spark, str(tmp_path / "totals"))
    for week_start in (DAY, day(7)):
        totals.apply(week_start, facts_df.filter(F.col("ingest_date") == week_start))
    assert values(totals.read(), "week_start", "total_cost_eur") == [
        (DAY, 1e18),
        (day(7), 32.5),
    ]
