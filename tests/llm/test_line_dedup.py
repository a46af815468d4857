"""Tests for line-level chunk deduplication."""

from __future__ import annotations

from tests.llm.corpora import collect_by_id, documents, generate_text
from waybill.llm.line_dedup import remove_repeated_chunks


def lines(count: int, seed: str) -> list[str]:
    return [generate_text(4, (seed, i)) for i in range(count)]


def test_removes_duplicate_passages_and_preserves_other_content(spark):
    passage = lines(3, "passage")
    paragraph = generate_text(51, "paragraph")
    filler = lines(30_000, "long")
    cases = {
        1: (["first", paragraph, "unique", "footer"], []),
        2: (["a", "b", *passage, "c", "footer"], [2, 3, 4]),
        3: ([passage[0], "d", passage[1], "e"], []),
        4: (["f", paragraph, "", "g"], [1]),
        5: (["x", "", "y", "h", "x", "", "y"], [4, 5, 6]),
        6: (["x", "y", "i", "X", "", "y"], []),
        7: ([*filler, *passage], [30_000, 30_001, 30_002]),
        8: (["", " ", ""], []),
        0: (passage, []),
    }
    rows = [(doc_id, "\n".join(doc_lines)) for doc_id, (doc_lines, _) in cases.items()]
    edge_case_rows = [rows[1], rows[2], (9, None), (10, ""), (None, rows[-1][1])]
    docs = documents(spark, [*rows, *edge_case_rows])
    deduped_df = remove_repeated_chunks(docs)
    assert deduped_df.columns == [*docs.columns, "removed_lines"]

    actual_rows = deduped_df.collect()
    assert len(actual_rows) == len(rows) + len(edge_case_rows)
    for row in actual_rows:
        assert row["row"] == row["removed"] == "extra"
        if row.doc_id in cases:
            doc_lines, expected_removed = cases[row.doc_id]
            assert row.removed_lines == expected_removed
            assert row.text == "\n".join(
                line for i, line in enumerate(doc_lines) if i not in expected_removed
            )
        else:
            assert (row.doc_id, row.text) in edge_case_rows and row.removed_lines == []


def test_chunk_boundaries_are_independent_of_passage_offset(spark):
    passage = lines(60, "passage")
    filler = lines(20, "others")
    # Every line is duplicated, so only the rolling hash determines chunk boundaries.
    texts = [
        passage,
        filler[::-1],
        *(filler[n : 2 * n] + passage[n:] for n in range(1, 8)),
    ]
    deduped_df = remove_repeated_chunks(
        documents(spark, enumerate(map("\n".join, texts)))
    )
    remaining_lines = {
        doc_id: set(text.split("\n"))
        for doc_id, text in collect_by_id(deduped_df, "text").items()
    }
    assert remaining_lines[0] == set(passage)
    assert all(remaining_lines[n + 1].isdisjoint(passage[n + 6 :]) for n in range(1, 8))


def make_long_passage(seed: int) -> list[str]:
    """Generate three lines totalling over 50 words; the first or last may be a single word."""
    word_counts = [(17, 17, 17), (40, 11, 1), (1, 11, 40)][seed % 3]
    return [
        generate_text(word_count, (seed, i)) for i, word_count in enumerate(word_counts)
    ]


def get_removed_lines(spark, texts: list[list[str]], **options) -> dict[int, list[int]]:
    docs = documents(spark, enumerate(map("\n".join, texts)))
    return collect_by_id(remove_repeated_chunks(docs, **options), "removed_lines")


def test_removes_entire_long_passage_next_to_common_footer(spark):
    originals = [[f"a{n}", *make_long_passage(n), f"b{n}"] for n in range(30)]
    texts_with_footer = [[f"c{n}", *make_long_passage(n), "footer"] for n in range(30)]
    removed = get_removed_lines(spark, originals + texts_with_footer)
    assert removed == {n: [] if n < 30 else [1, 2, 3] for n in range(60)}


def test_removes_entire_long_passage_when_original_document_is_duplicated(spark):
    originals = [[f"a{n}", "", *make_long_passage(n), "", f"b{n}"] for n in range(30)]
    texts_with_passage = [[f"c{n}", *make_long_passage(n), f"d{n}"] for n in range(30)]
    removed = get_removed_lines(spark, originals + originals + texts_with_passage)
    assert removed == {n: [[], list(range(7)), [1, 2, 3]][n // 30] for n in range(90)}


def test_keeps_first_occurrence_of_self_overlapping_long_passage(spark):
    assert get_removed_lines(spark, [[generate_text(10, "refrain")] * 20]) == {
        0: list(range(6, 20))
    }


def test_keep_first_false_removes_all_copies_of_frequent_long_passages(spark):
    texts = [[*make_long_passage(n // 3), f"footer{n % 3}"] for n in range(5)]
    removed = get_removed_lines(spark, texts, min_copies=3, keep_first=False)
    assert removed == {n: [0, 1, 2] if n < 3 else [] for n in range(5)}


def test_keep_first_false_removes_all_copies_of_frequent_chunks(spark):
    rows = [(n, "very\ncommon") for n in range(300)] + [
        (n, "only\ntwice") for n in (300, 301)
    ]
    deduped_df = remove_repeated_chunks(
        documents(spark, rows), min_copies=3, keep_first=False
    )
    assert collect_by_id(deduped_df, "text") == {
        n: "" if n < 300 else text for n, text in rows
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
