"""Test fault injection, data quality audits and rule inference from dirty data."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest

from tests import feeds
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.feeds import day, values
from waybill.entities import ENTITIES, SHIPMENTS
from waybill.plans.lake import open_layers
from waybill.quality.detection import detection_audit
from waybill.quality.injection import sample_faults, inject_errors, inject_faults
from waybill.quality.rejections import duplicate_audit, quarantine_review_sample
from waybill.quality.rulesets import find_star_schema_violations
from waybill.quality.suggestions import suggest_contract_rules
from waybill.specification import prepend_definitions


def test_injected_faults_are_listed_and_detected_with_matching_codes(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "rehearsal")
    faults = inject_errors(spark, awkward_dir, output_dir, rate=0.25).collect()

    counts = fetch_sql_rows(
        awkward_dir, prepend_definitions("-- uses: layers\nFROM row_counts")
    )
    valid_counts = {
        (c["entity"], c["ingest_date"]): c["valid_rows"]
        for c in counts
        if c["valid_rows"]
    }
    assert {fault[:2]: fault.clean_rows for fault in faults} == valid_counts
    for group, size in valid_counts.items():
        group_faults = sorted(
            (f.pk_value, f.fault_no) for f in faults if f[:2] == group
        )
        assert [fault_no for _, fault_no in group_faults] == list(
            range(1, max(1, round(Fraction(size, 4))) + 1)
        )
    assert len({f.error_code for f in faults if f.entity == "shipments"}) == 6

    audit = detection_audit(spark, output_dir).collect()
    assert (
        sum(row.detected for row in audit)
        == sum(row.listed for row in audit)
        == len(faults)
    )
    assert all(row.same_code == row.listed for row in audit if row.error_code != "E02")


def test_faults_are_balanced_deterministic_and_change_only_target_fields(spark):
    clean_df = feeds.to_raw_df(spark, [feeds.shipment(f"SHP-{n}") for n in range(125)])
    faults_df = sample_faults(clean_df, SHIPMENTS, 0.1, seed=1)
    assert Counter(values(faults_df, "error_code")) == {
        f"E0{n}": 2 for n in range(1, 7)
    }
    assert_same_rows(
        sample_faults(clean_df.repartition(5), SHIPMENTS, 0.1, seed=1), faults_df
    )
    assert values(sample_faults(clean_df, SHIPMENTS, 0.1, 2), "pk_value") != values(
        faults_df, "pk_value"
    )

    originals = {row.shipment_id: row.asDict() for row in clean_df.collect()}
    dirty_rows = inject_faults(clean_df, SHIPMENTS, faults_df).collect()
    changes = {
        (row.shipment_id, name)
        for row in dirty_rows
        for name, _ in row.asDict().items() - originals[row.shipment_id].items()
    }
    assert changes == set(
        values(faults_df.filter("error_code != 'E02'"), "pk_value", "field_name")
    )
    assert len(dirty_rows) == 127


def test_removed_duplicates_are_stored_with_lineage(spark, tmp_path):
    rows = [
        feeds.order(),
        feeds.order(),
        feeds.order(num_packages="0", _source_file="bad"),
    ]
    rows += [rows[-1], feeds.order(ingest_date=day(1))]
    summary_df = duplicate_audit(
        spark, feeds.write_extract(tmp_path, rows), str(tmp_path / "out")
    )
    columns = ("copies", "variants", "kept_file", "displaced_sound_copy")
    assert values(summary_df, *columns) == [(4, 2, "bad", True)]
    removed_df = spark.read.parquet(str(tmp_path / "out/orders"))
    assert values(removed_df, "_source_file", "error_code") == [
        ("bad", "E02"),
        ("orders.file", "E02"),
        ("orders.file", "E02"),
    ]


def test_review_sample_is_representative_of_quarantine(spark, awkward_dir):
    rejected = fetch_sql_rows(
        awkward_dir, prepend_definitions("-- uses: layers\nFROM quarantined")
    )
    strata = Counter((row["entity"], row["first_reason"]) for row in rejected)
    draws = quarantine_review_sample(spark, awkward_dir).collect()
    assert Counter(row[:2] for row in draws) == {
        key: min(n, 20) for key, n in strata.items()
    }
    assert sum(row.weight for row in draws) == pytest.approx(len(rejected))
    population = Counter(
        (r["entity"], r["ingest_date"], r["record_key"], r["reasons"]) for r in rejected
    )
    assert Counter((row.entity, *row[-3:]) for row in draws) <= population


def test_detects_star_schema_violations(spark, tmp_path):
    tables = open_layers(
        spark, feeds.write_extract(tmp_path, feeds.make_valid_rows())
    ).curated()
    tables["dim_warehouse"] = tables["dim_warehouse"].union(tables["dim_warehouse"])
    tables["fact_shipments"] = tables["fact_shipments"].replace(
        {True: False}, subset="on_time"
    )
    violations_df = find_star_schema_violations(tables).filter("violations > 0")
    assert values(violations_df, "check_name", "violations") == [
        ("on_time_matches_delay", 1),
        ("warehouse_key_unique", 2),
    ]


def test_infers_contract_rules_from_dirty_sample(spark, sample_dir):
    suggestions = suggest_contract_rules(spark, sample_dir).collect()
    inferred = {(row.entity, row.field_name, row.kind): row.rule for row in suggestions}
    primary_keys = {entity.name: f"{entity.name}.{entity.key}" for entity in ENTITIES}
    for entity in ENTITIES:
        assert (entity.name, entity.key, "key") in inferred
        for field in entity.fields:
            field_path = [entity.name, field.name]
            rules = {
                kind: rule
                for (*path, kind), rule in inferred.items()
                if path == field_path
            }
            assert rules["type"] == field.type
            assert ("required" in rules) == field.required
            assert rules.get("references") == primary_keys.get(field.references)
            assert not field.values or rules["values"] == ", ".join(
                sorted(field.values)
            )
    assert inferred["orders", "customer_id", "form"] == "CUST-[0-9]{5}"
