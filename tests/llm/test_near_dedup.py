"""Tests that the chosen-path join finds the same connected components as brute-force comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_broadcast_columns, run_sql
from tests.llm.corpora import documents, generate_text, words
from waybill.llm.chosen_path import (
    TILE_KEYS,
    ChosenPathForest,
    filter_mixed_nodes,
    filter_shared_nodes,
    assign_tiles,
)
from waybill.llm.near_dedup import find_near_duplicates
from waybill.llm.prefix_filter import build_prefix_nodes
from waybill.llm.queries import near_deduplication
from waybill.llm.shingles import compute_signatures
from waybill.llm.specifications import NEAR_DUPLICATES_SQL
from waybill.operators.frames import create_literal_df
from waybill.sources.scratch import materialize


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_edits(base_words: list[str], num_edits: int, seed: int) -> str:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(base_words)), num_edits),
            words(num_edits, seed),
        )
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(base_words))


def test_matches_brute_force_on_edge_cases_chains_and_borderline_pairs(spark):
    chain_words = words(400, "drift")
    boundary_words = words(104, "edge")
    long_words = words(150_000, "long")
    texts = [
        *(
            None,
            "",
            " \n",
            "",
            "one",
            "ONE\t",
            "one two",
            "one  two",
            "two one",
            "É",
            "é",
        ),
        *("so " * 5, "so " * 500, "so " * 4),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, 0, -10)),
        *(
            " ".join(boundary_words),
            " ".join(boundary_words[:84]),
            " ".join(boundary_words[21:]),
        ),
        *(
            " ".join(long_words),
            apply_edits(long_words, 500, 1),
            " ".join(long_words[:100_000]),
        ),
        *(generate_text(40, n % 10) for n in range(30)),
    ]
    rows = [*enumerate(texts), (4, "one"), (6, "one"), (None, "one")]
    assert sorted(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == brute_force_near_duplicates(texts, 5)


def test_branching_and_tiling_preserve_components_in_large_cluster(spark):
    base_words = words(120, "base")
    texts = [apply_edits(base_words, 1 + n % 12, n) for n in range(450)]
    forest = ChosenPathForest(leaf_size=40, max_strides=2)
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), 2, forest)
    expected = brute_force_near_duplicates(texts, 2)
    assert sorted(result_df.collect()) == expected
    assert 100 < sum(is_representative for *_, is_representative in expected) < 350


def test_finds_similar_pairs_when_many_documents_share_a_passage(spark):
    passage = words(80, "passage")
    variants = [" ".join(passage + words(20, n)) for n in range(300)]
    # Each variant's similarity is exactly the threshold with the bare passage, and lower with the rest.
    texts = [*variants, " ".join(passage)]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), 1, ChosenPathForest(leaf_size=2)
    )
    assert sorted(result_df.collect()) == brute_force_near_duplicates(texts, 1)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_prefix_filter_has_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    vocabulary = words(400, "vocabulary")
    sets = [
        set(rng.sample(vocabulary[n // 10 * 8 :][:10], rng.randint(1, 10)))
        for n in range(400)
    ]
    docs_df = create_literal_df(
        spark, enumerate(map(" ".join, sets)), "doc_id long, text string"
    )
    nodes = build_prefix_nodes(docs_df, 1, threshold, materialize).groupBy("node")
    members = nodes.agg(F.collect_list("doc_id")).collect()
    candidate_pairs = {
        pair for _, ids in members for pair in combinations(sorted(ids), 2)
    }
    all_pairs = list(combinations(range(len(sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in all_pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    assert similar_pairs and candidate_pairs >= similar_pairs
    assert len(candidate_pairs) < len(all_pairs) / 20


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        near_deduplication(spark, sample_dir), run_sql(sample_dir, NEAR_DUPLICATES_SQL)
    )


def test_forest_reaches_target_recall_at_threshold(spark):
    forest = ChosenPathForest(recall=0.9)
    num_pairs = 1000
    texts = [
        " ".join(words(100, n // 2)[: 100 - 20 * (n % 2)]) for n in range(2 * num_pairs)
    ]
    _, signatures = compute_signatures(pa.array(texts), 1, forest.seed)
    signatures_df = create_literal_df(
        spark, enumerate(map(bytes, signatures)), "doc_id long, signature binary"
    )
    num_matched = (
        filter_shared_nodes(forest.descend(forest.roots(signatures_df)))
        .select("pivot")
        .distinct()
        .count()
    )
    assert 0.9 <= num_matched / num_pairs <= 0.97
    assert forest.trees < ChosenPathForest().trees


def test_tiles_are_bounded_and_cover_all_cross_class_pairs(spark):
    members_df = spark.range(120).selectExpr(
        "1L AS node", "id AS doc_id", "least(id, 30) AS class_id"
    )
    tiles = (
        assign_tiles(filter_mixed_nodes(members_df), 10)
        .groupBy(*TILE_KEYS)
        .agg(F.collect_list("doc_id"))
        .collect()
    )
    candidate_pairs = {
        pair for *_, ids in tiles for pair in combinations(sorted(ids), 2)
    }
    assert candidate_pairs >= {(a, b) for a, b in combinations(range(120), 2) if a < 30}
    assert max(len(ids) for *_, ids in tiles) <= 40


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_invalid_recall():
    with pytest.raises(ValueError, match="recall"):
        ChosenPathForest(recall=1)


def test_does_not_broadcast_texts_or_exploded_rows(spark, written_plans):
    passage = generate_text(74, "passage")
    texts = [
        f"{passage} {generate_text(12, n // 2)} {generate_text(4, f'own {n}')}"
        for n in range(40)
    ]
    docs_df = materialize(
        create_literal_df(spark, enumerate(texts), "doc_id long, text string")
    )
    result_df = find_near_duplicates(docs_df, 1, ChosenPathForest(leaf_size=2))
    assert sorted(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        texts, 1
    )
    assert any("shingle#" in plan for plan in written_plans)
    assert not get_broadcast_columns(*written_plans) & {
        "node",
        "shingle",
        "signature",
        "text",
    }
