"""Test that jobs over full feeds minimize shuffles without changing their results."""

from __future__ import annotations

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from tests import feeds
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.feeds import day
from tests.shuffles import EVENTS, write_large_extract, run_and_count_shuffles
from waybill.entities import DELIVERY_EVENTS, INGEST_DATE
from waybill.operators import shards
from waybill.quality.rejections import find_duplicate_groups
from waybill.registry import discover_runnables
from waybill.session import default_settings
from waybill.specification import load_specification

RUNNABLES = discover_runnables()


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    return write_large_extract(tmp_path_factory.mktemp("bulky"))


@pytest.fixture(autouse=True)
def small_shards(monkeypatch) -> None:
    monkeypatch.setattr(shards, "_MIN_ROWS", 10)


def assert_correct_with_one_shuffle(spark, name: str, data_dir: str) -> None:
    result, shuffles_per_row = run_and_count_shuffles(spark, RUNNABLES[name], data_dir)
    assert_same_rows(result, run_sql(data_dir, load_specification(name)))
    assert shuffles_per_row < 1.3


def test_shards_are_balanced_and_span_few_dates(spark, monkeypatch):
    monkeypatch.setattr(shards, "_MAX_ROWS", 1000)
    monkeypatch.setattr(shards, "_MIN_ROWS", 1000)
    df = spark.range(20_000).selectExpr(
        "string(id) AS key",
        f"DATE '2026-03-02' + int(if(id < 5000, id % 25, 9)) AS {INGEST_DATE}",
    )
    layout = shards.ShardLayout.of(df, "key")
    sharded_df = layout.deal(df.withColumn(shards.SHARD, layout.number))
    stats_df = sharded_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_distinct(INGEST_DATE)
    )
    _, row_counts, date_counts = zip(*stats_df.collect(), strict=True)
    assert len(row_counts) == 20 and max(row_counts) < 1150
    assert sum(date_counts) < 20 + 25


def test_wide_rows_are_spread_over_more_shards(spark, monkeypatch):
    monkeypatch.setattr(shards, "_MAX_BYTES", 500_000, raising=False)
    monkeypatch.setattr(shards, "_MIN_ROWS", 10_000)
    df = spark.range(10_000).selectExpr(
        "string(id) AS key",
        f"DATE '2026-03-02' + int(id % 2) AS {INGEST_DATE}",
        "if(id % 2 = 0, repeat('é', 500), NULL) AS notes",
    )
    layout = shards.ShardLayout.of(df, "key")
    sharded_df = layout.deal(df.withColumn(shards.SHARD, layout.number))
    stats_df = sharded_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.octet_length("notes"))
    )
    assert max(size or 0 for _, size in stats_df.collect()) < 550_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_in_shards_shuffles_each_side_once(spark, how):
    df = spark.range(1000).selectExpr(
        f"DATE '2026-03-02' + int(id % 3) AS {INGEST_DATE}",
        "string(nullif(id % 100, 7)) AS key",
        "id",
    )
    lookup_df = df.filter("id < 150").withColumnRenamed("id", "other")
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = shards.join_in_shards(df, lookup_df, "key", how)
        assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(joined_df))) == 2
        assert_same_rows(joined_df, df.join(lookup_df, [INGEST_DATE, "key"], how))


def test_default_settings_persist_until_last_context_exits(spark):
    key = "spark.waybill.test.setting"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(default_settings(spark, {key: "first"}))
        with default_settings(spark, {key: "second"}):
            outer_stack.close()
            assert spark.conf.get(key, None) == "first"
    assert spark.conf.get(key, None) is None

    spark.conf.set(key, "chosen")
    with default_settings(spark, {key: "default"}):
        assert spark.conf.get(key) == "chosen"
    assert spark.conf.get(key) == "chosen"
    spark.conf.unset(key)


def test_quarantine_records_shuffles_once(spark, bulky_dir):
    assert_correct_with_one_shuffle(spark, "quarantine_records", bulky_dir)


def test_inject_errors_shuffles_once_for_each_of_two_validations(spark, bulky_dir):
    faults, shuffles_per_row = run_and_count_shuffles(
        spark, RUNNABLES["inject_errors"], bulky_dir
    )
    assert faults["entity"].to_pylist().count(DELIVERY_EVENTS.name) == EVENTS // 50 + 1
    assert shuffles_per_row < 2.7


def test_source_file_scorecard_shuffles_once(spark, bulky_dir):
    assert_correct_with_one_shuffle(spark, "source_file_scorecard", bulky_dir)


def test_default_and_strict_rules_share_one_shuffle(spark, bulky_dir):
    assert_correct_with_one_shuffle(spark, "strict_validation", bulky_dir)


def test_same_day_and_historical_parent_lookups_share_one_shuffle(spark, bulky_dir):
    assert_correct_with_one_shuffle(spark, "validate_against_history", bulky_dir)


def test_full_row_aggregation_runs_only_on_duplicate_keys(spark, written_plans):
    raw_df = feeds.to_raw_df(
        spark, [feeds.event(), feeds.event(notes="again"), feeds.event("EV-2")]
    )
    summary_df, _ = find_duplicate_groups(raw_df, DELIVERY_EVENTS)
    assert feeds.values(summary_df, "record_key", "copies", "variants") == [
        ("EV-1", 2, 2)
    ]
    plan_matches = re.findall(
        r"Join type: (LeftSemi)|Keys .*(notes)", written_plans[-2]
    )
    assert list(map("".join, plan_matches)) == ["LeftSemi", "notes", "notes"]


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda key, *_: F.length(key).cast("long"))
    hot_key_df = (
        spark.range(60_000)
        .crossJoin(feeds.to_raw_df(spark, [feeds.event()]))
        .drop("id")
    )
    raw_df = hot_key_df.union(
        feeds.to_raw_df(spark, [feeds.event("EV-2"), feeds.event("EV-30")])
    )
    summary_df, removed_df = find_duplicate_groups(raw_df, DELIVERY_EVENTS)
    assert feeds.values(summary_df, "record_key", "copies", "variants") == [
        ("EV-1", 60_000, 1)
    ]
    assert removed_df.count() == 59_999
