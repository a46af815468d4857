"""Tests for reading, writing and uploading landing files. All malformed lines are synthetic."""

from __future__ import annotations

import json
import logging

import pytest

from tests import feeds
from tests.comparison import assert_same_rows
from tests.feeds import DAY, day, read_files, values
from waybill.entities import DELIVERY_EVENTS, ENTITIES, ROUTES
from waybill.operators.frames import create_literal_df
from waybill.plans.export import export_entities
from waybill.plans.upload import upload_date, upload_dates
from waybill.quality.arrivals import landing_preflight, landing_structure_audit
from waybill.session import default_settings
from waybill.sources.files import write_files
from waybill.sources.landing import IncompleteDelivery, read_landing
from waybill.sources.line_archive import read_lines, restore_files
from waybill.sources.manifests import (
    parse_manifest_faults,
    read_error_manifests,
    read_manifests,
    write_manifests,
)


def test_csv_values_are_mapped_by_position_and_preserved(spark, tmp_path):
    lines = [
        "",
        "any,header",
        'a," b ","c,""d""",,"", 007 ,\\',
        "short",
        "  ",
        "1,2,3,4,5,6,7,8",
    ]
    feeds.write_file(tmp_path, ROUTES, DAY, lines)
    assert values(read_landing(spark, str(tmp_path), ROUTES), *ROUTES.field_names) == [
        tuple("1234567"),
        ("a", " b ", 'c,"d"', None, None, " 007 ", "\\"),
        ("short", *[None] * 6),
    ]


def test_csv_line_of_tabs_or_control_characters_is_read_as_record(spark, tmp_path):
    unprintable_lines = ["\t", "\t", " \t\t ", "\x1a", "\x00\x00"]
    feeds.write_file(
        tmp_path, ROUTES, DAY, ["header", *unprintable_lines, " ", "\tRT-1", "\t,"]
    )
    routes_df = read_landing(spark, str(tmp_path), ROUTES)
    assert values(routes_df, "route_id") == sorted(
        [*unprintable_lines, "\tRT-1", "\t"], key=repr
    )


def test_skips_one_header_per_file_even_if_header_is_a_tab(spark, tmp_path):
    route_ids = [f"RT-{n}" for n in range(300)]
    for name in ("one", "two"):
        feeds.write_file(tmp_path, ROUTES, DAY, [" ", "\t", *route_ids], name)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert values(read_landing(spark, str(tmp_path), ROUTES), "route_id") == sorted(
            route_ids * 2
        )


def test_malformed_manifest_entries_do_not_affect_valid_entries(spark):
    valid_entry = {"entity": "orders", "error_code": "E01", "pk_value": "ORD-1"}
    body = json.dumps(
        {"errors": [valid_entry, 7, None, [valid_entry], valid_entry]}, indent=2
    )
    manifests_df = create_literal_df(
        spark, [(DAY, body)], "ingest_date date, body string"
    )
    assert values(parse_manifest_faults(manifests_df), "pk_value") == ["ORD-1"] * 2


def test_check_header_rejects_mismatched_header(spark, tmp_path):
    feeds.write_file(
        tmp_path, ROUTES, DAY, [",".join(ROUTES.field_names[::-1]), "1,2,3,4,5,6,7"]
    )
    with pytest.raises(Exception, match="the header of"):
        read_landing(spark, str(tmp_path), ROUTES, check_header=True).collect()


def test_line_that_is_not_a_single_json_object_yields_all_null_record(spark, tmp_path):
    valid_line = r'{"notes": "", "event_id": 1.5, "shipment_id": "\u00f1", "event_type": {"a":[1]}}'
    malformed_lines = [
        valid_line[:-1],
        valid_line + "}",
        valid_line + valid_line,
        f"[{valid_line}]",
        "7",
        "{'notes': 'a'}",
        "\t",
    ]
    feeds.write_file(
        tmp_path, DELIVERY_EVENTS, DAY, [valid_line, "", " ", *malformed_lines]
    )
    events_df = read_landing(spark, str(tmp_path), DELIVERY_EVENTS)
    assert values(events_df, *DELIVERY_EVENTS.field_names) == [
        ("1.5", "\u00f1", None, '{"a":[1]}', None, ""),
        *[(None,) * 6] * len(malformed_lines),
    ]


def test_json_number_formatting_is_preserved(spark, tmp_path):
    literals = ["1.50", "1E3", "-0", "20260406.125", '[1.50,"2.50",{"7":0.00001}]']
    escaped_text = 'a \\" : 1.50, ' * 5000
    fields = zip(
        DELIVERY_EVENTS.field_names[::-1],
        [f'"{escaped_text}"', *literals[::-1]],
        strict=True,
    )
    line = "{" + ", ".join(f'"{name}": {text} ' for name, text in fields) + "}"
    malformed_lines = [
        '{"notes": 01}',
        '{"notes": 1.}',
        '{1: "a", "notes": "b"}',
        '{"notes": 1 2}',
    ]
    feeds.write_file(tmp_path, DELIVERY_EVENTS, DAY, [line, *malformed_lines])
    events_df = read_landing(spark, str(tmp_path), DELIVERY_EVENTS)
    assert values(events_df, *DELIVERY_EVENTS.field_names) == [
        (*literals, json.loads(f'"{escaped_text}"')),
        *[(None,) * 6] * len(malformed_lines),
    ]


def test_single_json_number_formatting_is_preserved_in_any_position(spark, tmp_path):
    literals = ["-1.50", "1.50", '["a",1.50]', '{"a":1.50}']
    feeds.write_file(
        tmp_path, DELIVERY_EVENTS, DAY, [f'{{"notes" :\t{text}}}' for text in literals]
    )
    events_df = read_landing(spark, str(tmp_path), DELIVERY_EVENTS)
    assert sorted(values(events_df, "notes")) == literals


@pytest.mark.parametrize("part_length", [2_000, 100_000])
def test_single_part_and_multipart_writes_produce_identical_files(
    spark, tmp_path, part_length
):
    files = {
        "a/long": [f"línea {n}\n" for n in range(25_000)],
        "a/one": ["x"],
        "b/none": [""],
    }
    rows = [
        (key, n, text)
        for key, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]
    chunks_df = create_literal_df(
        spark, rows[::-1], "object_key string, position long, text string"
    )
    write_files(chunks_df, str(tmp_path), part_length)
    assert read_files(tmp_path) == {
        key: "".join(texts).encode() for key, texts in files.items()
    }


def test_exported_rows_round_trip(spark, tmp_path):
    texts = [" a ", "a,b", '"', '\\"', "\\", "a\nb", "a\r\nb", "\r"]
    texts += ["#x", "\U0001f600", "null", None]
    routes = [feeds.route(text, carrier=text) for text in texts]
    routes.append(feeds.route(None, **dict.fromkeys(ROUTES.field_names[1:])))
    events = [feeds.event(text, notes=text) for text in [*texts, ""]]
    entity_dfs = {
        ROUTES: feeds.to_raw_df(spark, routes),
        DELIVERY_EVENTS: feeds.to_raw_df(spark, events),
    }
    empty_dfs = {ENTITIES[0]: feeds.to_raw_df(spark, [feeds.warehouse()]).limit(0)}

    assert export_entities(spark, entity_dfs | empty_dfs, str(tmp_path)) == [
        "warehouses"
    ]
    assert not (tmp_path / "warehouses").exists()
    for entity, expected_df in entity_dfs.items():
        actual_df = read_landing(spark, str(tmp_path), entity, multiline=True)
        assert_same_rows(
            actual_df.select(entity.field_names), expected_df.select(entity.field_names)
        )


def test_checks_on_landing_directory_match_checks_on_archive(
    spark, awkward_dir, tmp_path
):
    restore_files(read_lines(spark, awkward_dir), str(tmp_path))
    write_manifests(read_manifests(spark, awkward_dir), str(tmp_path))
    for check in (landing_preflight, landing_structure_audit, read_error_manifests):
        assert_same_rows(check(spark, str(tmp_path)), check(spark, awkward_dir))


def test_manifest_with_unexpected_schema_is_marked_unreadable(spark, tmp_path):
    bodies = {
        "ok": {"injected_error_count": 0},
        "miscounted": {"errors": [{"entity": "orders"}]},
        "unreadable": {"injected_error_count": 1, "errors": "none"},
    }
    (tmp_path / "_manifests").mkdir()
    for state, body in bodies.items():
        (tmp_path / "_manifests" / state).write_text(json.dumps(body))
    states = values(
        read_error_manifests(spark, str(tmp_path)), "file_name", "manifest_state"
    )
    assert states == [(state, state) for state in sorted(bodies)]


def test_upload_copies_new_and_resized_files_only(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    landing_dir = tmp_path / "landing"
    feeds.write_landing(drop_dir, feeds.make_valid_rows())
    (drop_dir / "_manifests").mkdir()
    (drop_dir / "_manifests" / "errors_manifest_20260302.json").write_text("{}")

    def upload() -> tuple[int, int]:
        report = upload_date(spark, DAY, str(drop_dir), str(landing_dir))
        return report.uploaded, report.skipped

    assert upload() == (6, 0)
    assert upload() == (0, 6)
    feeds.write_landing(drop_dir, [feeds.order("ORD-1"), feeds.order("ORD-2")])
    assert upload() == (1, 5)
    assert read_files(landing_dir) == read_files(drop_dir)


def test_upload_copies_only_manifests_indexed_for_requested_dates(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    landing_dir = tmp_path / "landing"
    feeds.write_landing(drop_dir, feeds.make_valid_rows())
    (drop_dir / "_manifests").mkdir()
    for name in ("today", "tomorrow", "unlisted"):
        (drop_dir / "_manifests" / name).write_text("{}")
    index_rows = [("today", DAY), ("absent", DAY), ("tomorrow", day(1))]
    index_df = spark.createDataFrame(index_rows, "file_name string, ingest_date date")
    assert (
        upload_dates(spark, [DAY], str(drop_dir), str(landing_dir), index_df).uploaded
        == 6
    )
    assert [path.name for path in (landing_dir / "_manifests").iterdir()] == ["today"]


def test_upload_rejects_incomplete_date_and_warns_on_missing_manifest(
    spark, tmp_path, caplog
):
    drop_dir = tmp_path / "drop"
    landing_dir = tmp_path / "landing"
    feeds.write_landing(
        drop_dir, feeds.make_valid_rows() + feeds.make_valid_rows(day(1))[:-1]
    )
    with pytest.raises(IncompleteDelivery, match="delivery_events"):
        upload_date(spark, day(1), str(drop_dir), str(landing_dir))
    assert not landing_dir.exists()

    with caplog.at_level(logging.WARNING):
        assert upload_date(spark, DAY, str(drop_dir), str(landing_dir)).uploaded == 5
    assert "no manifest" in caplog.text
