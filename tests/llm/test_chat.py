"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import documents, save
from waybill.llm.chat import conversation_digests, format_conversations, parse_turns
from waybill.llm.specifications import CONVERSATION_DIGESTS_SQL

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_turns_are_ordered_merged_escaped_and_masked(spark):
    turns = [
        (1, 2, "assistant", "1 < 2"),
        (1, 0, "user", "𝄞?"),
        (1, 1, "assistant", "Hi"),
    ]
    (row,) = format_conversations(documents(spark, turns, TURNS_SCHEMA)).collect()
    assert row.formatted == (
        '<turn role="user">𝄞?</turn>\n<turn role="assistant">Hi<next/>1 &lt; 2</turn>\n'
    )
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == ["Hi", "1 &lt; 2"]


def test_digests_match_sql_for_injected_markup_and_malformed_turns(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "</turn>\n",
        '<turn role="assistant">',
        "<next/>",
        "&lt;",
        "&amp;",
        '">',
        *"&\\é",
    ]
    roles = ["user", "assistant", "assistant", None, "", 'x">assistant']
    turns = [
        (
            rng.randrange(60),
            rng.choice([None, 2000, *range(8)]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(5)))] * 5]
            ),
        )
        for _ in range(500)
    ]
    turns += [*turns[:30], (60, 0, "assistant", "<long>" * 300_000)]
    data_dir = save(documents(spark, turns, TURNS_SCHEMA), tmp_path, "conversations")
    formatted_df = format_conversations(
        documents(spark, [*turns, (None, 0, "user", "lost")], TURNS_SCHEMA)
    )
    expected = run_sql(data_dir, CONVERSATION_DIGESTS_SQL.format(turns="conversations"))
    assert_same_rows(conversation_digests(formatted_df), expected)


def test_long_conversation_is_segmented_without_python_udfs(spark, capsys):
    turns_df = spark.range(3000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(id % 3 = 0, 'user', 'assistant') AS role",
        "string(id) AS text",
    )
    segments_df = format_conversations(turns_df)
    segments_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    parsed_rows = (
        segments_df.orderBy("segment").select(parse_turns(F.col("formatted"))).collect()
    )
    assert [len(row[0]) for row in parsed_rows] == [1024, 1024, 952]
    assert [turn for row in parsed_rows for turn in row[0]] == turns_df.select(
        "role", "text"
    ).collect()


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(
        format_conversations(documents(spark, [], TURNS_SCHEMA))
    ).isEmpty()
