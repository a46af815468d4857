"""Generate a small synthetic extract of dirty data for edge-case tests.

Values have low cardinality, so ties, duplicates and boundary values are frequent. Keys are skewed:
one shipment has a third of the scan events, and one customer and one route each have a third of the
shipments. The ingest dates include a gap that spans a daylight saving time transition.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import feeds
from tests.feeds import at, day
from waybill.entities import (
    CARRIERS,
    ENTITIES,
    EVENT_TYPES,
    SERVICE_LEVELS,
    SHIPMENTS,
    STATUSES,
)

_DAYS = [0, 1, 2, 3, 5, 6, 7, 8, 9, 24]
_CITY_NAMES = [
    *("Alba", "Brezo", "Ca\u00f1ada", "Can\u0303ada", " CA\u00d1ADA", "Canada", "Duna"),
    *("\U0001f600", "\uff21"),
]

# Deliberately malformed or borderline raw values, keyed by target field type.
_EDGE_CASE_VALUES = {
    "string": [
        None,
        "",
        " ",
        "EXPRESS",
        " delivered ",
        "eurolink",
        "NULL",
        'a,"b"\\',
        "WH-001 ",
    ],
    "int": [
        *(None, "", " 7 ", "+7", "0", "-1", "7.0", "168", "200", "201"),
        *("2147483648", "\u0663", "7\t"),
    ],
    "double": [
        None,
        "",
        " ",
        "1,5",
        "1e2",
        ".5",
        "5.",
        "0",
        "5000",
        "NaN",
        "1e999",
        "2d",
        "-0.0",
    ],
    "boolean": [None, "", "1", "FALSE", "True", " true", "yes"],
    "date": [
        None,
        "",
        "2026-02-30",
        "2026-3-1",
        "2024-02-29",
        "2099-01-01",
        "2020-01-01 ",
    ],
    "timestamp": [
        *(
            None,
            "",
            " ",
            "2026-02-30T00:00:00Z",
            "2026-03-02 10:00:00",
            "2026-03-02T10:00:60Z",
        ),
        *(
            "2026-03-02T10:00:00+01:00",
            "2026-03-02T10:00:00.5Z",
            "2026-03-02T10:00:00Z ",
        ),
        *("1969-12-31T23:59:59Z", "2099-01-01T00:00:00Z"),
    ],
}


def write_dirty_extract(output_dir: Path, seed: int = 7) -> str:
    """Write the raw tables, a landing archive, manifests and corrections; return the path."""
    rng = random.Random(seed)
    rows = [
        variant
        for n in _DAYS
        for row in _generate_daily_rows(rng, n)
        for variant in _corrupt_and_duplicate(rng, row)
    ]
    rng.shuffle(rows)
    _write_archive(output_dir, rng, rows)
    _write_manifests(output_dir, rng, rows)
    _write_corrections(output_dir, rng, rows)
    return feeds.write_extract(output_dir, rows)


def _generate_daily_rows(rng: random.Random, day_offset: int) -> list[dict]:
    day_start_hour = 24 * day_offset

    def pick_skewed(hot_key: str, other_key: str) -> str:
        return hot_key if rng.random() < 1 / 3 else other_key

    rows = [
        feeds.warehouse(
            f"WH-00{n}", city=_CITY_NAMES[n], capacity_packages=rng.choice("5559")
        )
        for n in range(4)
        if rng.random() < 0.95
    ]
    for n in rng.sample(range(10), 9):
        route_attrs = {
            "carrier": pick_skewed(rng.choice(CARRIERS), CARRIERS[n % 4]),
            "distance_km": f"{n + 1}0",
        }
        endpoints = {
            "origin_warehouse_id": f"WH-00{n % 4}",
            "destination_city": _CITY_NAMES[n * 5 % 7],
        }
        rows.append(feeds.route(f"RT-000{n}", **route_attrs, **endpoints))
    order_ids = [
        f"ORD-20260302-{n:05}"
        for n in rng.sample(range(20 * day_offset, 20 * day_offset + 70), 45)
    ]
    for key in order_ids:
        order_hour = day_start_hour + rng.choice(
            [-30, 0, 1, 1 + 1 / 6, 1 + 2 / 6, 1.51, 5]
        )
        rows.append(
            feeds.order(
                key,
                customer_id=pick_skewed(
                    "CUST-00000", f"CUST-000{rng.randrange(60):02}"
                ),
                order_ts=at(order_hour),
                origin_warehouse_id=pick_skewed("WH-000", f"WH-00{rng.randrange(4)}"),
                destination_city=rng.choice(_CITY_NAMES),
                destination_postal_code=rng.choice(["01234", "28001", "999"]),
                num_packages=rng.choice("1119"),
                total_weight_kg=rng.choice(["1", "1.0", "2.5", "10", "100", "250"]),
                declared_value_eur=rng.choice([None, "-5", "0", "20", "300"]),
                service_level=rng.choice(SERVICE_LEVELS),
            )
        )
    shipment_ids = [
        f"SHP-20260302-{n:05}"
        for n in rng.sample(range(20 * day_offset, 20 * day_offset + 80), 50)
    ]
    for key in shipment_ids:
        departure_hour = day_start_hour + rng.choice([-20, 1, 2, 5, 24, 25])
        delivery_hour = departure_hour + rng.choice([1, 4, 10, 24, 30, 47.5])
        rows.append(
            feeds.shipment(
                key,
                order_id=rng.choice(order_ids),
                route_id=pick_skewed("RT-0001", f"RT-000{rng.randrange(10)}"),
                planned_departure_ts=at(departure_hour),
                planned_delivery_ts=at(departure_hour + 24),
                actual_departure_ts=at(departure_hour) if rng.random() < 0.85 else None,
                actual_delivery_ts=at(delivery_hour) if rng.random() < 0.7 else None,
                status=rng.choice(STATUSES),
                cost_eur=rng.choice(["9", "10", "10.5", "11", "12", "13", "140"]),
            )
        )
    for _ in range(180):
        offset_hours = rng.choice(
            [0, 0, 1 / 3600, 2 / 3600, 6, 12, 23.99]
        ) - 24 * rng.choice([0, 0, 0, 0, 1, 2, 14, 15, -1])
        rows.append(
            feeds.event(
                f"{rng.randrange(300):08x}-0000-4000-8000-00000000000{day_offset % 2}",
                shipment_id=pick_skewed("SHP-STANDING", rng.choice(shipment_ids)),
                event_ts=at(day_start_hour + offset_hours),
                event_type=rng.choice(EVENT_TYPES),
                location_city=rng.choice([*_CITY_NAMES, " "]),
                notes=rng.choice([None, "", 'left at the door,\r\nsee "photo"']),
            )
        )
    replayed_events = [row for row in rows if "event_id" in row][:20]
    return [
        *({**row, "ingest_date": day(day_offset)} for row in rows),
        *(
            {**row, "ingest_date": day(_DAYS[-1] if day_offset == 9 else 9)}
            for row in replayed_events
        ),
    ]


def _corrupt_and_duplicate(rng: random.Random, row: dict) -> list[dict]:
    """Return one or more copies of the row, each with a chance of one corrupted field."""

    def make_variant() -> dict:
        field = rng.choice(row["entity"].fields)
        overrides = (
            {field.name: rng.choice(_EDGE_CASE_VALUES[field.type])}
            if rng.random() < 0.12
            else {}
        )
        return {**row, **overrides, "_source_file": rng.choice(["a.file", "b.file"])}

    return [make_variant() for _ in range(rng.choice([1] * 12 + [2, 2, 5]))]


def _write_archive(output_dir: Path, rng: random.Random, rows: list[dict]) -> None:
    """Write a three-day landing archive with malformed lines. The last day has no events."""
    tables = {"landing_master_lines": [], "landing_feed_lines": []}
    for entity in ENTITIES:
        for ingest_date in [day(0), day(1), day(2)][
            : 2 if entity.file_format == "jsonl" else 3
        ]:
            partition_rows = [
                row
                for row in rows
                if (row["entity"], row["ingest_date"]) == (entity, ingest_date)
            ]
            for name, file_rows in {
                "a b+c%41": partition_rows[::2],
                "second": partition_rows[1::2],
            }.items():
                lines = _add_malformed_lines(
                    rng, entity, feeds.to_landing_lines(entity, file_rows)
                )
                file_metadata = {
                    "file_name": name,
                    "entity": entity.name,
                    "ingest_date": ingest_date,
                }
                table_name = (
                    "landing_master_lines"
                    if entity in ENTITIES[:2]
                    else "landing_feed_lines"
                )
                tables[table_name] += [
                    {**file_metadata, "line_no": n, "line_text": text}
                    for n, text in enumerate(lines, 1)
                ]
    for name, lines in tables.items():
        rng.shuffle(lines)
        pq.write_table(pa.Table.from_pylist(lines), output_dir / f"{name}.parquet")


def _add_malformed_lines(rng: random.Random, entity, lines: list[str]) -> list[str]:
    if entity.file_format == "jsonl":
        record = lines[0]
        malformed = [
            record[:-9],
            f"{record} x",
            f"[{record}]",
            f"{record},{record}",
            "null",
            "{}",
            "  ",
        ]
        return [
            *lines,
            *malformed,
            '{"event_id": 12, "EVENT_TYPE": "x", "notes": true, "other": [1]}',
        ]
    header = lines[0]
    header_variant = rng.choice(
        [header, f"\ufeff{header}", ",".join(header.split(",")[::-1]), header.upper()]
    )
    leading_blanks = (
        [] if header_variant.startswith("\ufeff") else rng.choice([[], ["", "  "]])
    )
    return [
        *leading_blanks,
        header_variant,
        *lines[1:],
        "",
        header,
        "only,two",
        f"{lines[-1]},extra",
        ",,,",
        '"",x',
    ]


def _write_manifests(output_dir: Path, rng: random.Random, rows: list[dict]) -> None:
    early_rows = [row for row in rows if row["ingest_date"] <= day(3)]
    manifests = []
    for day_offset in [0, 0, 2, 3, 4, 7, 9]:
        errors = [
            {
                "entity": row["entity"].name if rng.random() < 0.95 else "unknown",
                "error_code": rng.choice(["E01", "E02", "E03", "E07", None]),
                "pk_value": rng.choice([row[row["entity"].key]] * 8 + [None, ""]),
                "field": "some field",
            }
            for row in rng.sample(early_rows, 40 * day_offset)
        ]
        body = json.dumps(
            {
                "ingest_date": str(day(day_offset)),
                "config": rng.choice([{}, {"error_rate": 0.02}]),
                "injected_error_count": len(errors) + (day_offset == 3),
                "errors": errors,
            },
            indent=2,
        )
        file_name = f"errors_manifest_{day(day_offset):%Y%m%d}_{len(manifests)}.json"
        body = body[:-30] if day_offset == 7 else body
        manifests.append(
            {"file_name": file_name, "ingest_date": day(day_offset), "body": body}
        )
    pq.write_table(
        pa.Table.from_pylist(manifests), output_dir / "error_manifests.parquet"
    )


def _write_corrections(output_dir: Path, rng: random.Random, rows: list[dict]) -> None:
    shipment_ids = [row[SHIPMENTS.key] for row in rows if row["entity"] == SHIPMENTS]
    shipment_ids += [max(shipment_ids, key=shipment_ids.count)] * (
        len(shipment_ids) // 2
    ) + [None, "", "unknown"] * 5
    statuses = [*STATUSES] * 4 + [None, "", "LOST", "lost "]
    corrections = [
        (
            correction_id,
            rng.choice(shipment_ids),
            rng.choice(statuses),
            day(rng.choice([*_DAYS, 4, 30])),
        )
        for correction_id in range(400)
    ]
    feeds.write_corrections(output_dir, corrections)
