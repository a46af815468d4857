"""Test that spaced-seed matching finds the same benchmark overlaps as a brute-force search."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.corpora import documents, generate_text, words
from waybill.llm.decontamination import (
    OverlapTolerance,
    find_benchmark_overlaps,
    flag_contaminated,
)

ITEMS_SCHEMA = "item_id long, text string"


def substitute_words(original: list[str], positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(original)
    )


def brute_force_overlaps(doc: list[str], item: list[str]):
    for shift in range(-len(item), len(doc)):
        aligned_positions = range(max(0, -shift), min(len(item), len(doc) - shift))
        matches = [i for i in aligned_positions if item[i] == doc[i + shift]]
        windows = [
            (first, last)
            for first, last in zip(matches, matches[10:])
            if last - first < 13
        ]
        if windows:
            first, last = windows[0][0], windows[-1][1]
            yield first + shift, first, last - first + 1


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    items = [words(13, "exact"), words(300, "long"), words(40, "usual"), ["so"] * 20]
    texts = [
        substitute_words(items[0], positions)
        for k in (2, 3)
        for positions in combinations(range(13), k)
    ]
    for seed in range(60):
        item = rng.choice(items)
        excerpt = item[rng.randrange(len(item) // 2) :]
        positions = rng.sample(
            range(len(excerpt)), len(excerpt) // rng.choice([3, 5, 20])
        )
        texts.append(
            f"{generate_text(rng.randrange(200), seed)} {substitute_words(excerpt, positions)} end"
        )

    benchmark_df = documents(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    actual = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), benchmark_df
    ).collect()
    assert sorted(actual) == sorted(
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in brute_force_overlaps(text.split(), item)
    )
    assert {row.doc_id for row in actual if row.doc_id < 78 + 286} == set(range(78))


def test_flag_contaminated_handles_edge_case_documents_and_items(spark):
    item = ["été", *words(19, "item")]
    short_item = words(9, "short")
    items = [(1, " ".join(item))] * 2 + [
        (2, " ".join(short_item)),
        (3, "too short"),
        (4, None),
        (5, ""),
    ]
    rows = [
        *[(1, "“" + "”, \n".join(item).upper() + "…")] * 2,
        (2, f"{generate_text(200_000, 'long')} {' '.join(item)}"),
        (3, f"before {' '.join(short_item)} after"),
        (4, substitute_words(short_item, [8])),
        (5, " ".join(item[:10])),
        (6, " ".join(item[10:])),
        *(
            (7, "too short"),
            (8, None),
            (9, ""),
            (None, " ".join(item)),
            (10, generate_text(20, "no id")),
        ),
    ]
    benchmark_df = documents(
        spark, [*items, (None, generate_text(20, "no id"))], ITEMS_SCHEMA
    )
    assert sorted(
        flag_contaminated(documents(spark, rows), benchmark_df).collect()
    ) == [
        (1, True, [1], 20),
        (2, True, [1], 20),
        (3, True, [2], 9),
        *((doc_id, False, [], 0) for doc_id in range(4, 11)),
    ]


def test_empty_corpus_or_benchmark_returns_no_overlaps(spark):
    rows = [(1, generate_text(20, "some"))]
    assert find_benchmark_overlaps(
        documents(spark, rows), documents(spark, [], ITEMS_SCHEMA)
    ).isEmpty()
    assert flag_contaminated(
        documents(spark, []), documents(spark, rows, ITEMS_SCHEMA)
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        OverlapTolerance(substitutions=3)
