"""Test publishing from the lake: the quality gate, KPI exports and contract versioning."""

from __future__ import annotations

import csv
import logging
from dataclasses import replace

import pytest

from tests import feeds
from tests.comparison import assert_same_rows
from tests.feeds import DAY, day, read_files, values
from waybill.entities import SHIPMENTS, Field
from waybill.plans.lake import FOLDERS, Lake
from waybill.plans.load import load_dates
from waybill.plans.rollout import contract_version_upgrade, with_entity_contract
from waybill.plans.star import FACT_SHIPMENTS
from waybill.plans.versions import IncompatibleContract, read_versioned, record_versions

DATES = [DAY, day(1), day(2)]


def build_cli_args(lake: Lake) -> list[str]:
    """Return a directory flag for each layer, plus an extra flag a job runner might append."""
    dir_args = [f"--{name}-dir={getattr(lake, f'{name}_dir')}" for name in FOLDERS]
    return [*dir_args, "--runner-attempt", "1"]


def test_partitions_with_different_contract_versions_read_as_one_table(lake, tmp_path):
    header, line = feeds.to_landing_lines(SHIPMENTS, [feeds.shipment()])
    for ingest_date in DATES:
        feeds.write_landing(tmp_path / "sent", feeds.make_valid_rows(ingest_date))
        lines = [
            header,
            line,
            f"{line},B",
            f"{line}, A",
            line.replace("SHP-1", "SHP-2") + ",",
        ]
        feeds.write_file(tmp_path / "sent", SHIPMENTS, ingest_date, lines)
    v2_df = contract_version_upgrade(
        lake.spark, str(tmp_path / "sent"), str(tmp_path / "lake")
    )
    assert values(v2_df, "contract_version", "shipment_id", "dock") == [
        *[(1, "SHP-1", None)] * 2,
        *[(1, "SHP-2", None)] * 2,
        (2, "SHP-1", " A"),
        (2, "SHP-2", None),
    ]
    v1_df = read_versioned(lake, SHIPMENTS)
    assert "dock" not in v1_df.columns
    assert_same_rows(v1_df.select(v2_df.columns[:-1]), v2_df.drop("dock"))


@pytest.mark.parametrize(
    "contract",
    [
        SHIPMENTS.next_version(Field("dock")),
        replace(SHIPMENTS, version=2, fields=SHIPMENTS.fields[:-1]),
        replace(
            SHIPMENTS,
            version=2,
            fields=(*SHIPMENTS.fields[:-1], Field("cost_eur", "int")),
        ),
        replace(SHIPMENTS, fields=(*SHIPMENTS.fields, Field("dock", required=False))),
    ],
)
def test_backward_incompatible_contract_is_rejected_before_writing(lake, contract):
    feeds.write_landing(lake.landing_dir, feeds.make_valid_rows(day(1)))
    record_versions(lake, [DAY])
    with pytest.raises(IncompatibleContract):
        load_dates(with_entity_contract(lake, contract), [day(1)])
    assert read_files(lake.raw_dir) == {}
