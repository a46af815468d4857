"""Tests for the toxicity classifier and the quality ranker."""

from __future__ import annotations

import math
import os
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id, documents, generate_text, words
from waybill.llm.labelled import get_training_labels
from waybill.llm.quality import (
    build_preference_pairs,
    find_optimal_quantile,
    threshold_by_quantile,
    train_ranker,
)
from waybill.llm.queries import quality_scores, read_table, toxicity_scores
from waybill.llm.toxicity import drop_toxic, train_toxicity
from waybill.operators.frames import create_literal_df

LABELS_SCHEMA = "doc_id long, label int"
PAIRS_SCHEMA = "winner_id long, loser_id long"
STRENGTHS_SCHEMA = "doc_id long, strength double"


@pytest.mark.parametrize(
    ("job", "column", "threshold"),
    [(toxicity_scores, "toxic", 0.5), (quality_scores, "quality", 0.3)],
)
def test_held_out_accuracy(spark, job, column, threshold):
    # Smaller scale factors have too few held-out toxic documents to measure accuracy.
    corpus_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    true_labels = collect_by_id(read_table(spark, corpus_dir, "labels"), column)
    rows = job(spark, corpus_dir).collect()
    assert len(rows) == read_table(spark, corpus_dir, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    eval_pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    for label in (0, 1):
        is_correct = [
            predicted == label for actual, predicted in eval_pairs if actual == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
    assert sum(actual == predicted for actual, predicted in eval_pairs) >= 0.98 * len(
        eval_pairs
    )


def test_training_labels_exclude_held_out_documents(spark):
    labels_df = get_training_labels(
        spark.range(100).selectExpr("id AS doc_id", "1 AS toxic"), "toxic"
    )
    assert set(collect_by_id(labels_df, "label")) == {
        n for n in range(100) if zlib.crc32(b"%d" % n) % 5
    }


def test_toxicity_model_handles_unseen_suffixes_and_edge_cases(spark):
    # The toxic term is synthetic.
    rows = [
        (n, generate_text(30, n) + f" zqxwv{generate_text(1, -n)}" * 2 * (n % 3 == 0))
        for n in range(150)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(150)]
    edge_case_labels = [labels[0], (1, 1), (150, 0), (151, None), (None, 1), (999, 1)]
    train_df = documents(spark, [*rows, rows[0], (150, None), (151, "")])
    model = train_toxicity(
        train_df, documents(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )

    clean_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(30, "new")),
        (3, generate_text(30, "new")),
        (None, "é"),
    ]
    toxic_rows = [
        (4, "ZQXWVish\nzqxwving"),
        (5, generate_text(150_000, "long") + " zqxwvs zqxwved"),
    ]
    docs = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert filtered_df.select("doc_id", "text").collect() == clean_rows


def test_toxicity_model_learns_stem_repeated_in_few_documents(spark):
    # The toxic terms are synthetic.
    def make_toxic_text(stem: str, count: int, seed: object) -> str:
        return "".join(f" {stem}{suffix[:2]}" for suffix in words(count, (stem, seed)))

    toxic_texts = [make_toxic_text("jyxqz", 8, n) for n in range(3)] + [
        make_toxic_text("zqxwv", 2, n) for n in range(37)
    ]
    rows = [
        (n, generate_text(30, n) + toxic_text)
        for n, toxic_text in enumerate(toxic_texts + [""] * 110)
    ]
    labels = [(n, int(n < len(toxic_texts))) for n, _ in rows]
    model = train_toxicity(
        documents(spark, rows), documents(spark, labels, LABELS_SCHEMA)
    )

    docs = documents(
        spark,
        [
            (1, generate_text(30, "new")),
            (2, generate_text(30, "new") + make_toxic_text("jyxqz", 5, -1)),
        ],
    )
    assert list(collect_by_id(drop_toxic(docs, model), "text")) == [1]


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 3), ([(1, 1), (2, 1)], 3 / 5)])
def test_toxicity_model_falls_back_to_prior_when_a_class_is_missing(
    spark, labels, share
):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = train_toxicity(
        docs.limit(len(labels)), create_literal_df(spark, labels, LABELS_SCHEMA)
    )
    assert [
        row[0] for row in docs.select(model.score(F.col("text"))).collect()
    ] == pytest.approx([share, share])
    assert drop_toxic(documents(spark, []), model).isEmpty()


def test_ranker_learns_quality_order_from_adjacent_pairs(spark):
    def make_noisy_text(noise_level: int, seed: int) -> str:
        return generate_text(100 - 15 * noise_level, seed) + " ###" * 15 * noise_level

    rows = [(n, make_noisy_text(n % 5, n)) for n in range(100)]
    pairs = [(n, n + 1) for n in range(100) if n % 5 < 4] + [
        (0, 1),
        (0, None),
        (0, 999),
        (5, 100),
    ]
    train_df = documents(spark, [*rows, rows[0], (100, None)])
    ranker = train_ranker(train_df, documents(spark, pairs, PAIRS_SCHEMA))

    texts = [
        *(make_noisy_text(noise_level, -1) for noise_level in range(5)),
        None,
        "",
        "### " * 400_000,
    ]
    scores_df = documents(spark, enumerate(texts)).select(
        ranker.strength(F.col("text"))
    )
    *level_scores, null_score, empty_score, noise_score = (
        row[0] for row in scores_df.collect()
    )
    assert level_scores == sorted(level_scores, reverse=True)
    assert (
        null_score == empty_score
        and math.isfinite(empty_score)
        and noise_score < level_scores[-1]
    )


def test_ranker_weights_are_zero_without_training_pairs(spark):
    pairs_df = build_preference_pairs(
        create_literal_df(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    )
    assert set(train_ranker(documents(spark, []), pairs_df).weights) == {0}


def test_preference_pairs_are_bounded_and_cover_all_sampled_examples(spark):
    labels_df = spark.range(1000).selectExpr("id AS doc_id", "int(id >= 20) AS label")
    pairs = build_preference_pairs(labels_df, examples_per_label=50, rivals=3).collect()
    assert len(set(pairs)) == len(pairs) == 150
    assert {pair.loser_id for pair in pairs} == set(range(20))
    assert min(pair.winner_id for pair in pairs) >= 20


@pytest.mark.parametrize(
    ("quantile", "rejected"), [(0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (1, 9)]
)
def test_quantile_threshold_rejects_lowest_scores_without_splitting_ties(
    spark, quantile, rejected
):
    strengths = [-900.0, -1.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 900.0, None]
    result_df = threshold_by_quantile(
        documents(spark, enumerate(strengths), STRENGTHS_SCHEMA), quantile, 0.3
    )
    assert collect_by_id(result_df, "kept") == {n: n >= rejected for n in range(10)} | {
        10: None
    }


def test_optimal_quantile_includes_unlabelled_documents(spark):
    scores_df = create_literal_df(
        spark, [(n, float(n)) for n in range(100)], STRENGTHS_SCHEMA
    )
    labels = [(5, 0), (10, 0), (31, 1), (40, 1), (50, 0), (60, 1)]
    assert (
        find_optimal_quantile(
            scores_df, create_literal_df(spark, labels, LABELS_SCHEMA)
        )
        == 0.21
    )

    empty_df = scores_df.limit(0)
    assert (
        find_optimal_quantile(empty_df, create_literal_df(spark, labels, LABELS_SCHEMA))
        == 0
    )
    assert threshold_by_quantile(empty_df, 0.5).isEmpty()
