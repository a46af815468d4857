"""Tests for reconciling manual status corrections with the shipment feed."""

from __future__ import annotations

import pytest

from tests import feeds
from tests.comparison import assert_same_rows, run_sql
from tests.feeds import day, values
from waybill.quality.corrections import corrected_shipment_status, correction_outcomes
from waybill.specification import load_specification

JOBS = [corrected_shipment_status, correction_outcomes]


def test_latest_valid_correction_applies_until_newer_feed_record(spark, tmp_path):
    shipments = [
        ("A", "delivered", 0),
        ("B", "created", 0),
        ("B", "in_transit", 2),
        ("C", "lost", 2),
    ]
    parent_factories = (feeds.warehouse, feeds.route, feeds.order)
    rows = [factory(ingest_date=day(n)) for factory in parent_factories for n in (0, 2)]
    rows += [
        feeds.shipment(key, status=status, ingest_date=day(n))
        for key, status, n in shipments
    ]
    cases = {
        (1, "A", "returned", day(0)): ("superseded", False),
        (2, "A", "in_transit", day(0)): ("in_force", True),
        (3, "A", "LOST", day(1)): ("invalid_status", None),
        (4, "A", None, day(1)): ("invalid_status", None),
        (5, "B", "delayed", day(1)): ("overtaken", False),
        (6, "C", "delivered", day(1)): ("unknown_shipment", None),
        (7, "a", "lost", day(2)): ("unknown_shipment", None),
        (8, "", "lost", day(2)): ("missing_shipment", None),
        (9, None, None, day(2)): ("missing_shipment", None),
    }
    data_dir = feeds.write_extract(tmp_path, rows)
    feeds.write_corrections(tmp_path, cases)

    outcomes = values(
        correction_outcomes(spark, data_dir), "correction_id", "outcome", "is_backward"
    )
    assert outcomes == [
        (correction[0], *expected) for correction, expected in cases.items()
    ]
    assert values(
        corrected_shipment_status(spark, data_dir), "shipment_id", "status"
    ) == [
        ("A", "in_transit"),
        ("B", "in_transit"),
        ("C", "lost"),
    ]


@pytest.mark.parametrize("job", JOBS)
def test_matches_specification_on_sample_data(spark, sample_dir, job):
    assert_same_rows(
        job(spark, sample_dir), run_sql(sample_dir, load_specification(job.__name__))
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
