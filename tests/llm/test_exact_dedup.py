"""Tests for exact deduplication using content-defined chunking."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import documents, generate_text, save
from waybill.llm.blocks import span_bytes, to_utf8_buffers
from waybill.llm.exact_dedup import content_defined_chunks, find_exact_duplicates
from waybill.llm.queries import exact_deduplication
from waybill.llm.specifications import EXACT_DUPLICATES_SQL

LONG_TEXT = generate_text(150_000, "long")
TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a \r\n b",
        "A b",
        " a b",
        "a b ",
        "a b",
        "é" * 5000,
    ),
    *(
        LONG_TEXT,
        LONG_TEXT.replace(" ", "\n\n"),
        LONG_TEXT[:-1],
        "a" * 20_000,
        "a" * 20_001,
        "a" * 20_000,
    ),
    *(generate_text(30, number % 40) for number in range(100)),
]


@pytest.mark.parametrize("fingerprint_bits", [64, 2])
def test_duplicate_groups_match_sql_despite_fingerprint_collisions(
    spark, tmp_path, fingerprint_bits
):
    rows = list(enumerate(TEXTS))
    expected = run_sql(
        save(documents(spark, rows), tmp_path, "documents"), EXACT_DUPLICATES_SQL
    )
    docs = documents(spark, [*reversed(rows), rows[4], (None, "a b")])
    assert_same_rows(find_exact_duplicates(docs, 256, fingerprint_bits), expected)


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        exact_deduplication(spark, sample_dir),
        run_sql(sample_dir, EXACT_DUPLICATES_SQL),
    )


def test_insertion_changes_only_adjacent_chunks():
    def chunk_text(text: str) -> list[bytes]:
        return span_bytes(
            content_defined_chunks(*to_utf8_buffers(pa.array([text])), 256)
        ).to_pylist()

    before = chunk_text(LONG_TEXT)
    after = chunk_text(f"inserted {LONG_TEXT}")
    assert b"".join(before).decode() == LONG_TEXT
    assert len(set(after) - set(before)) <= 2 < len(before)
    assert max(map(len, before)) <= 8 * 256


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
