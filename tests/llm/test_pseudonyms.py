"""Tests for format-preserving pseudonymization. All PII and keys in this file are synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tests.llm.corpora import collect_by_id, documents, generate_text
from waybill.llm.pseudonyms import pseudonymize, restore
from waybill.llm.queries import pseudonymized_texts, read_table

KEY = "test key"


def passes_luhn(card: str) -> bool:
    digits = map(int, reversed(re.findall(r"\d", card)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97 == 1
    )


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


PII_CASES = [
    ("card", "4111111111111111", passes_luhn),
    ("card", "4111-1111-1111-1111", passes_luhn),
    ("card", "3782 822463 10005", passes_luhn),
    ("iban", "GB82 WEST 1234 5698 7654 32", passes_mod_97),
    ("iban", "DE89370400440532013000", passes_mod_97),
    (
        "ssn",
        "667-05-1120",
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    ),
    (
        "phone",
        "+1 (202) 555-0143",
        re.compile(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}").fullmatch,
    ),
    ("phone", "202.555.0143", re.compile(r"[2-9]\d\d\.[2-9]\d\d\.\d{4}").fullmatch),
    ("phone", "+44 20 7946 0958", re.compile(r"\+44 .*").fullmatch),
    ("ip_address", "192.0.20.255", ipaddress.IPv4Address),
    ("date", "2024-02-29", date.fromisoformat),
    ("date", "02/29/2024", lambda text: datetime.strptime(text, "%m/%d/%Y")),
    ("date", "29.02.2024", lambda text: datetime.strptime(text, "%d.%m.%Y")),
    (
        "email",
        "Jo.Doe+7@mail.example.com",
        re.compile(r".*@mail\.example\.com").fullmatch,
    ),
]


def test_pseudonyms_are_valid_consistent_key_dependent_and_reversible(spark):
    pii_values = [value for _, value, _ in PII_CASES]
    texts = [*pii_values, f"{generate_text(150_000, 'long')} é {' '.join(pii_values)}."]
    docs_df = documents(spark, enumerate(texts))
    *rows, combined_row = pseudonymize(docs_df, KEY).collect()
    for row, (pii_type, value, is_valid) in zip(rows, PII_CASES, strict=True):
        assert row.replaced == [pii_type] and row["new"] == row["row"] == "extra"
        assert (
            row.text != value and shape(row.text) == shape(value) and is_valid(row.text)
        )

    pseudonyms = [row.text for row in rows]
    assert combined_row.text == texts[-1].replace(
        " ".join(pii_values), " ".join(pseudonyms)
    )
    assert (
        pseudonyms[0] == pseudonyms[1].replace("-", "")
        and pseudonyms[6][-4:] == pseudonyms[7][-4:]
    )
    mapped_date = date.fromisoformat(pseudonyms[10])
    assert pseudonyms[11:13] == [f"{mapped_date:%m/%d/%Y}", f"{mapped_date:%d.%m.%Y}"]
    assert set(pseudonyms).isdisjoint(
        collect_by_id(pseudonymize(docs_df, "other key"), "text").values()
    )
    pseudonymized_df = documents(spark, enumerate([*pseudonyms, combined_row.text]))
    assert collect_by_id(restore(pseudonymized_df, KEY), "text") == dict(
        enumerate(texts)
    )


def test_mapping_is_a_permutation(spark):
    emails = [f"{n:03d}@example.com" for n in range(1000)]
    dates = [str(date(2099, 12, 31) - timedelta(73 * n)) for n in range(1000)]
    pseudonyms = collect_by_id(
        pseudonymize(documents(spark, enumerate(emails + dates)), KEY), "text"
    )
    assert sorted(pseudonyms[n] for n in range(1000)) == emails
    mapped_dates = {pseudonyms[n] for n in range(1000, 2000)}
    assert (
        len(mapped_dates) == 1000
        and "1900" < min(mapped_dates) < max(mapped_dates) < "2100"
    )


def test_text_without_valid_pii_is_unchanged(spark):
    texts = [
        *(
            None,
            "",
            "plain",
            "plain",
            "4111111111111112",
            "GB00 WEST 1234 5698 7654 32",
        ),
        *(
            "666-05-1120",
            "2023-02-29",
            "1850-01-01",
            "13/13/2020",
            "256.1.1.1",
            "1.2.3.4.5",
        ),
        *(
            "0.4111111111111111",
            "x4111111111111111",
            "version 4.0.",
            "7" * 100_000,
            "a@" * 50_000,
        ),
    ]
    result_df = pseudonymize(documents(spark, [(None, text) for text in texts]), KEY)
    assert result_df.select("text", "replaced").collect() == [
        (text, []) for text in texts
    ]
    assert pseudonymize(documents(spark, []), KEY).isEmpty()


def test_job_replaces_all_sample_pii_without_python_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    result_df = pseudonymized_texts(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)

    pii_pattern = re.compile(
        r"\b[2-6]\d{15}\b|\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\b(?:\d+\.){3}\d+"
    )
    after = collect_by_id(result_df, "text")
    before = collect_by_id(read_table(spark, sample_dir, "documents"), "text")
    pii_matches = [
        (doc_id, value)
        for doc_id, text in before.items()
        for value in pii_pattern.findall(text)
        if not value.isdigit() or passes_luhn(value)
    ]
    assert pii_matches and not [
        value for doc_id, value in pii_matches if value in after[doc_id]
    ]
    assert {n for n in before if before[n] != after[n]} == {
        doc_id for doc_id, _ in pii_matches
    }


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(documents(spark, []), "")
