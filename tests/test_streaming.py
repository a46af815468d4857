"""Tests for late data handling and crash recovery in the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import feeds
from tests.feeds import DAY, at, day, instant, values
from waybill.entities import DELIVERY_EVENTS
from waybill.plans.lake import open_layers
from waybill.session import default_settings
from waybill.sources.keyed_table import KeyedTable
from waybill.streaming.dispatch import OrderDispatch
from waybill.streaming.ingestion import (
    EventLoader,
    EventValidator,
    LiveShipmentFacts,
    ValidatingJob,
)
from waybill.streaming.job import BATCH_ROWS_SETTING, StreamJob
from waybill.streaming.scan_feed import HourlyScans, ScanFeed
from waybill.streaming.tracking import ScanSessions, ShipmentTracker, SilenceAlerts


@pytest.fixture
def new_job(spark, tmp_path):
    return lambda job_class: job_class(
        spark, str(tmp_path / "feed"), str(tmp_path / "output")
    )


def write_daily_batch(job: StreamJob, day_offset: int, *rows: dict) -> StreamJob:
    """Write rows to the job's source directory with the given day as their ingest date."""
    dated_rows = [{**row, "ingest_date": day(day_offset)} for row in rows]
    for entity in job.sources:
        entity_dir = Path(job.source_dir, entity.name)
        entity_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            feeds.to_raw_table(entity, dated_rows),
            entity_dir / f"{uuid.uuid4()}.parquet",
        )
    return job


def make_scan_event(hours: float, **overrides) -> dict:
    return feeds.event(f"EV-{hours}", event_ts=at(hours), **overrides)


def test_scan_feed_isolates_future_timestamps_and_evicts_old_state(new_job):
    job = new_job(ScanFeed)
    invalid_events = (make_scan_event(900_000), make_scan_event(2, event_type="?"))
    write_daily_batch(
        job, 0, make_scan_event(1), make_scan_event(1, notes="again"), *invalid_events
    ).catch_up()
    write_daily_batch(
        job, 14, make_scan_event(1), make_scan_event(15 * 24 - 1 / 3600)
    ).catch_up()
    write_daily_batch(job, 14, make_scan_event(0)).catch_up()
    write_daily_batch(job, 40, make_scan_event(3), make_scan_event(40 * 24)).catch_up()
    assert len(values(job.read(), "event_id")) == 4
    assert values(job.set_aside(), "cause") == ["future", "malformed", "too_late"]

    scans_query, rejected_query = write_daily_batch(
        job, 41, make_scan_event(41 * 24)
    ).start(availableNow=True)
    for query in (scans_query, rejected_query):
        query.awaitTermination()
    assert scans_query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_late_scan_merges_two_sessions(new_job):
    job = write_daily_batch(
        new_job(ScanSessions),
        0,
        make_scan_event(0),
        make_scan_event(12),
        make_scan_event(18.5),
    ).catch_up()
    assert job.read().count() == 3
    write_daily_batch(job, 5, make_scan_event(6), make_scan_event(12)).catch_up()
    assert values(job.read(), "scans", "session_start", "session_end") == [
        (1, instant(18.5), instant(18.5)),
        (3, instant(0), instant(12)),
    ]


def test_alert_is_raised_on_timeout_and_retracted_by_late_scan(new_job):
    def get_alerts():
        return values(
            job.read().filter("shipment_id = 'SHP-1'"), "silent_since", "resumed_ts"
        )

    job = write_daily_batch(new_job(SilenceAlerts), 0, make_scan_event(10)).catch_up()
    assert get_alerts() == []
    write_daily_batch(job, 1, feeds.event(None)).catch_up()
    assert get_alerts() == [(instant(10), None)]
    write_daily_batch(job, 2, make_scan_event(50, event_type="delivered")).catch_up()
    assert get_alerts() == [(instant(10), instant(50))]
    write_daily_batch(job, 9, make_scan_event(34)).catch_up()
    assert get_alerts() == []


def test_order_is_unmatched_until_its_departure_arrives(new_job):
    early_shipment = feeds.shipment("SHP-2", order_id="ORD-2")
    job = write_daily_batch(
        new_job(OrderDispatch), 0, feeds.order(), early_shipment
    ).catch_up()
    assert values(job.read(), "order_id", "dispatch_hours") == [("ORD-1", None)]
    departures = (
        feeds.shipment(f"SHP-{h}", actual_departure_ts=at(h)) for h in (0.5, 25, 25.01)
    )
    write_daily_batch(
        job, 14, feeds.order(), feeds.order("ORD-2"), *departures
    ).catch_up()
    assert values(job.read(), "order_id", "dispatch_hours") == [
        ("ORD-1", 24.0),
        ("ORD-2", 2.0),
    ]


def test_order_and_departure_match_across_midnight_in_either_arrival_order(new_job):
    def make_order_and_departure(order_id: str) -> tuple[dict, dict]:
        departure = feeds.shipment(
            f"SHP-{order_id}", order_id=order_id, actual_departure_ts=at(73)
        )
        return feeds.order(order_id, order_ts=at(71)), departure

    (order_a, departure_a), (order_b, departure_b) = make_order_and_departure(
        "A"
    ), make_order_and_departure("B")
    job = write_daily_batch(new_job(OrderDispatch), 3, order_a, departure_b).catch_up()
    write_daily_batch(job, 4, departure_a, order_b).catch_up()
    assert values(job.read(), "order_id", "dispatch_hours") == [("A", 2.0), ("B", 2.0)]


@contextmanager
def crash_after(owner: type, method: str) -> Iterator[None]:
    """Expect the block to fail because the process is lost right after a call of a method."""
    original = getattr(owner, method)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("the process is lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="process is lost"
    ):
        patch.setattr(owner, method, call_then_crash)
        yield


@pytest.mark.parametrize("kind", [HourlyScans, ShipmentTracker, ScanSessions])
def test_batch_retry_after_crash_is_idempotent(new_job, kind):
    job = write_daily_batch(new_job(kind), 0, make_scan_event(1.5)).catch_up()
    with crash_after(KeyedTable, "commit"):
        write_daily_batch(job, 1, make_scan_event(1.25)).catch_up()
    write_daily_batch(
        new_job(kind), 2, make_scan_event(1.25), make_scan_event(1.75)
    ).catch_up()
    assert values(job.read(), "scans") == [3]


def test_alert_due_during_crash_is_raised_exactly_once(new_job):
    job = write_daily_batch(new_job(SilenceAlerts), 0, make_scan_event(10)).catch_up()
    with crash_after(KeyedTable, "commit"):
        write_daily_batch(job, 1, make_scan_event(30, shipment_id="SHP-2")).catch_up()
    assert values(new_job(SilenceAlerts).catch_up().read(), "shipment_id") == ["SHP-1"]


def test_departure_arriving_during_crash_is_matched_exactly_once(new_job):
    job = write_daily_batch(new_job(OrderDispatch), 0, feeds.order()).catch_up()
    with crash_after(KeyedTable, "commit"):
        write_daily_batch(job, 1, feeds.shipment()).catch_up()
    assert values(new_job(OrderDispatch).catch_up().read(), "dispatch_hours") == [2.0]


@pytest.mark.parametrize("kind", [EventValidator, LiveShipmentFacts])
def test_crash_between_output_writes_does_not_lose_or_duplicate_rows(
    spark, tmp_path, kind
):
    parent_layers = open_layers(
        spark, feeds.write_extract(tmp_path / "extract", feeds.make_valid_rows())
    )
    job = kind(
        spark, str(tmp_path / "feed"), str(tmp_path / "output"), parent_layers.processed
    )
    invalid_rows = feeds.shipment("SHP-2", status="?"), feeds.event(
        "EV-2", event_type="?"
    )
    with crash_after(ValidatingJob, "_write_output"):
        write_daily_batch(job, 0, *feeds.make_valid_rows(), *invalid_rows).catch_up()
    assert values(job.catch_up().read(), "shipment_id") == ["SHP-1"]
    assert [reasons[:3] for reasons in values(job.quarantine(), "error_reasons")] == [
        "E06"
    ]


def test_state_stays_bounded_over_a_long_catch_up(spark, tmp_path):
    queries = []

    class ScanFeedSpy(ScanFeed):
        def start(self, **trigger):
            started_queries = super().start(**trigger)
            queries.append(started_queries[0])
            return started_queries

    rows = [
        {**make_scan_event(24 * day_offset), "ingest_date": day(day_offset)}
        for day_offset in range(60)
    ]
    with default_settings(spark, {BATCH_ROWS_SETTING: "10"}):
        assert (
            ScanFeedSpy.replay(spark, feeds.write_extract(tmp_path, rows))
            .read()
            .count()
            == 60
        )
    state_row_counts = [
        query.lastProgress.stateOperators[0].numRowsTotal for query in queries
    ]
    assert len(state_row_counts) == 6 and max(state_row_counts) <= 15 + 10


def test_each_landing_file_is_loaded_exactly_once(new_job):
    job = new_job(EventLoader)
    lines = feeds.to_landing_lines(DELIVERY_EVENTS, [feeds.event()] * 2)
    feeds.write_file(job.source_dir, DELIVERY_EVENTS, DAY, lines, "first")
    job.catch_up()
    feeds.write_file(job.source_dir, DELIVERY_EVENTS, DAY, [lines[0][:9], ""], "second")
    new_job(EventLoader).catch_up().catch_up()
    assert values(job.loaded_files(), "file_name", "raw_rows", "all_null_rows") == [
        ("first.jsonl", 2, 0),
        ("second.jsonl", 1, 1),
    ]
    assert job.read().filter("_load_ts LIKE '____-__-__T__:__:__Z'").count() == 3
