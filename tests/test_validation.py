"""Tests for type casting, deduplication and rejection reasons."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import feeds
from tests.feeds import at, day, instant, values
from waybill.entities import (
    DELIVERY_EVENTS,
    ENTITIES,
    ORDERS,
    ROUTES,
    SHIPMENTS,
    Entity,
    Field,
    group_by_dependency_level,
)
from waybill.functions.parsing import parse_sql
from waybill.functions.text import normalize_place_name
from waybill.functions.times import format_utc_timestamp
from waybill.operators.dedup import COPY_COUNT, deduplicate
from waybill.operators.frames import create_literal_df
from waybill.operators.rules import REASONS, STRICT_VALIDATION, ValidationOptions
from waybill.plans.lake import open_layers

# Per type: valid inputs with their expected values, and invalid inputs that must parse to null.
PARSE_CASES = {
    "int": (
        {"7": 7, " +7 ": 7, "-007": -7, "2147483647": 2**31 - 1},
        ["7.0", "12.7", "2147483648", "1e3", "\u0663", "7\t", "7\n", "+", "1 2"],
    ),
    "double": (
        {"1.5": 1.5, " -.5 ": -0.5, "5.": 5.0, "1E-2": 0.01, "+3": 3.0},
        ["1,5", "NaN", "Infinity", "1e999", "2d", "0x10", ".", "1e"],
    ),
    "boolean": (
        {"TRUE": True, "1": True, "False": False, "0": False},
        [" true", "t", "yes", "01"],
    ),
    "date": (
        {"2024-02-29": date(2024, 2, 29)},
        ["2026-02-29", "2026-3-1", "2026-03-01 ", "2026-03-01T00:00:00Z", "0000-01-01"],
    ),
    "timestamp": (
        {"2026-03-08T02:30:00Z": instant(6 * 24 + 2.5)},
        [
            "2026-03-02T24:00:00Z",
            "2026-03-02 10:00:00Z",
            "2026-03-02T10:00:00",
            "2026-03-02",
        ],
    ),
}


@pytest.mark.parametrize("target", PARSE_CASES)
def test_parse_accepts_only_exact_formats(spark, target):
    valid_cases, invalid_inputs = PARSE_CASES[target]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, "", " ", None])}
    input_df = create_literal_df(spark, [(text,) for text in expected], "text string")
    parsed_df = input_df.selectExpr("text", f"{parse_sql('text', target)} AS value")
    assert dict(values(parsed_df, "text", "value")) == expected


def test_timestamps_are_formatted_in_utc(spark):
    input_df = create_literal_df(
        spark, [(instant(h),) for h in (146.5, -500_000.25)], "ts timestamp"
    )
    assert set(values(input_df.select(format_utc_timestamp("ts").alias("t")), "t")) == {
        at(146.5),
        at(-500_000.25),
    }


def test_place_names_ignore_case_padding_and_composition_but_not_accents(spark):
    names = ["Ca\u00f1ada", " CAN\u0303ADA ", "Canada", None]
    names_df = create_literal_df(spark, enumerate(names), "n int, name string")
    normalized = dict(
        values(
            names_df.select("n", normalize_place_name("name").alias("name")),
            "n",
            "name",
        )
    )
    assert normalized == {0: "ca\u00f1ada", 1: "ca\u00f1ada", 2: "canada", 3: None}


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Field("weight", "decimal"),
        lambda: Field("name", above=0),
        lambda: Entity("things", (Field("id", "int"),)),
        lambda: Entity("things", (Field("id"), Field("id"))),
        lambda: Entity("things", (Field("id"), Field("end", "date", after="start"))),
        lambda: group_by_dependency_level([ORDERS]),
    ],
)
def test_invalid_contract_declaration_fails_fast(declare):
    with pytest.raises(ValueError):
        declare()


def test_dependency_levels_order_parents_before_children():
    names = [
        sorted(entity.name for entity in level)
        for level in group_by_dependency_level(ENTITIES[::-1])
    ]
    assert names == [
        ["warehouses"],
        ["orders", "routes"],
        ["shipments"],
        ["delivery_events"],
    ]


def test_deduplicate_keeps_first_in_sort_order_and_preserves_rows_with_missing_keys(
    spark,
):
    rows = [
        feeds.event("A", location_city=None),
        feeds.event("A", location_city="b"),
        feeds.event("A", location_city="B", _source_file="2"),
        feeds.event("A", location_city="B", _source_file="1"),
        feeds.event("A", ingest_date=day(1), location_city="next day"),
        *(feeds.event(key) for key in (None, None, "", "", " ", " ")),
    ]
    for input_rows in (rows, rows[::-1]):
        deduped_df = deduplicate(feeds.to_raw_df(spark, input_rows), "event_id")
        assert values(
            deduped_df.filter("event_id = 'A'"),
            "location_city",
            "_source_file",
            COPY_COUNT,
        ) == [
            ("B", "1", 4),
            ("next day", "delivery_events.file", 1),
        ]
        other_keys_df = deduped_df.filter("NOT event_id <=> 'A'")
        assert values(other_keys_df, "event_id") == [" ", "", "", None, None]


def test_all_rejection_reasons_are_listed_in_order(spark, tmp_path):
    invalid_shipment = feeds.shipment(
        "SHP-2",
        order_id="",
        route_id="RT-9999",
        planned_departure_ts="yesterday",
        actual_delivery_ts=at(3),
        status="Delivered",
        cost_eur="0",
    )
    rows = [
        *feeds.make_valid_rows(),
        invalid_shipment,
        feeds.shipment("SHP-3", order_id=None),
    ]
    quarantine_df = open_layers(spark, feeds.write_extract(tmp_path, rows)).quarantine(
        SHIPMENTS
    )
    assert {
        key: reasons.split(";")
        for key, reasons in values(quarantine_df, "shipment_id", REASONS)
    } == {
        "SHP-2": [
            "E01:order_id:obligatorio_vacio",
            "E07:planned_departure_ts:no_parseable",
            "E06:status:fuera_de_enum",
            "E04:cost_eur:fuera_de_rango",
            "E05:actual_delivery_ts:incoherencia_temporal",
            "E03:order_id:fk_rota",
            "E03:route_id:fk_rota",
        ],
        "SHP-3": ["E01:order_id:obligatorio_vacio"],
    }


def test_lower_bounds_are_exclusive_and_upper_bounds_inclusive(spark, tmp_path):
    rows = [feeds.route(km, distance_km=km) for km in ("0", "0.001", "5000", "5000.01")]
    layers = open_layers(
        spark, feeds.write_extract(tmp_path, [feeds.warehouse(), *rows])
    )
    assert values(layers.processed(ROUTES), "route_id") == ["0.001", "5000"]


def test_rejection_cascades_only_within_its_ingest_date(spark, tmp_path):
    second_day_rows = feeds.make_valid_rows(day(1))
    second_day_rows[0]["capacity_packages"] = "-1"
    layers = open_layers(
        spark, feeds.write_extract(tmp_path, feeds.make_valid_rows() + second_day_rows)
    )
    assert values(layers.processed(DELIVERY_EVENTS), "ingest_date") == [day(0)]
    assert values(layers.quarantine(DELIVERY_EVENTS), REASONS) == [
        "E03:shipment_id:fk_rota"
    ]

    lenient_layers = layers.revalidated(ValidationOptions(accept_earlier_parents=True))
    assert values(lenient_layers.processed(DELIVERY_EVENTS), "ingest_date") == [
        day(0),
        day(1),
    ]


def test_optional_rules_are_disabled_by_default(spark, tmp_path):
    id_prefix = "ORD-20260302-0000"
    rows = [
        feeds.warehouse(),
        feeds.order(f"{id_prefix}1"),
        feeds.order(f"{id_prefix}2", declared_value_eur="1,5"),
        feeds.order(f"{id_prefix}3", destination_postal_code="1234"),
    ]
    layers = open_layers(spark, feeds.write_extract(tmp_path, rows))
    assert layers.processed(ORDERS).filter(F.isnull("declared_value_eur")).count() == 1
    assert layers.quarantine(ORDERS).isEmpty()
    assert values(
        layers.revalidated(STRICT_VALIDATION).quarantine(ORDERS), REASONS
    ) == [
        "E07:declared_value_eur:no_parseable",
        "E08:destination_postal_code:fuera_de_convencion",
    ]
