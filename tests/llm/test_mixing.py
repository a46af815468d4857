"""Tests for mixing data sources using hierarchical token budgets."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id, documents
from waybill.llm.mixing import (
    WILDCARD,
    UNKNOWN,
    Mixture,
    allocate_leaf_budgets,
    mix_sources,
)
from waybill.operators.frames import create_literal_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
LEAVES = [
    ("web", "en", "a", 10_000),
    ("web", "en", "b", 50),
    ("web", "fr", "c", 10_000),
    ("books", "en", "d", 1000),
    ("books", "fr", "e", 20),
    ("spam", "en", "f", 10_000),
]
WEIGHTS = {("spam",): 0, (WILDCARD, "en"): 3, ("books", "en"): 1}


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (160, [30, 30, 20, 40, 40]),
        # A source's shortfall is reallocated within its language, a language's within its domain.
        (2000, [650, 100, 250, 960, 40]),
        # Budget moves to another domain only when an entire domain is exhausted.
        (10_040, [5900, 100, 2000, 2000, 40]),
        (10**6, [20_000, 100, 20_000, 2000, 40]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, total, expected
):
    leaves_df = create_literal_df(
        spark, LEAVES, "domain string, lang string, source string, tokens long"
    )
    budgets_df = allocate_leaf_budgets(leaves_df, Mixture(WEIGHTS, total_tokens=total))
    assert dict(budgets_df.select("source", "budget").collect()) == dict(
        zip("abcde", expected)
    )


def test_each_leaf_is_sampled_in_seeded_epoch_order_until_budget_is_met(spark):
    rng = random.Random(1)
    sources = ["hot"] * 500 + ["scarce"] * 60 + ["usual"] * 200
    token_counts = [rng.randint(1, 30) for _ in sources]
    rows = [
        (n, "word " * token_counts[n], "en", source) for n, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows, DOCS_SCHEMA)
    mixture = Mixture(total_tokens=7001, max_epochs=3, seed=5)
    actual = mix_sources(docs_df.repartition(3), mixture).collect()
    budgets = {row.source: row.leaf_budget for row in actual}
    assert sorted(budgets.values()) == [2333, 2334, 2334]

    hashes = [
        F.xxhash64(F.lit(5), F.lit(epoch).cast("long"), "doc_id") for epoch in range(3)
    ]
    hashes = collect_by_id(docs_df.withColumn("draws", F.array(*hashes)), "draws")
    expected, tokens_used = [], Counter()
    for epoch, _, n in sorted(
        (e, hashes[n][e] % 2**64, n) for n in hashes for e in range(3)
    ):
        if tokens_used[sources[n]] < budgets[sources[n]]:
            tokens_used[sources[n]] += token_counts[n]
            expected.append((n, epoch))
    assert sorted((row.doc_id, row.epoch) for row in actual) == sorted(expected)


def test_handles_edge_case_documents_and_empty_input(spark):
    rows = [
        *[(1, "a b", None, None)] * 2,
        (1, "a", "en", "shorter"),
        *((2, None, "en", "x"), (3, " ", "en", "x"), (None, "no id", "en", "x")),
        (4, "word\n" * 300_000, "en", "x"),
    ]
    mixture = Mixture(domains={"x": "web"}, total_tokens=10**7)
    assert sorted(
        mix_sources(documents(spark, rows, DOCS_SCHEMA), mixture).collect()
    ) == [
        *((1, UNKNOWN, UNKNOWN, UNKNOWN, epoch, 2, 4) for epoch in (0, 1)),
        *((4, "web", "en", "x", epoch, 300_000, 600_000) for epoch in (0, 1)),
    ]
    assert mix_sources(
        documents(spark, [], DOCS_SCHEMA), replace(mixture, total_tokens=None)
    ).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        Mixture({("web",): -1})
