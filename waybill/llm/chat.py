"""Chat template formatting for fine-tuning, using only native Spark expressions.

The template is::

    <turn role="user">Hello</turn>
    <turn role="assistant">Hi.<next/>How can I help?</turn>

Consecutive turns with the same role are merged into one block, separated by ``<next/>``. In roles
and texts, ``&`` and ``<`` are escaped as ``&amp;`` and ``&lt;`` (roles also escape ``"`` as
``&quot;``). Every ``<`` in the output therefore starts a template marker, so input text cannot
inject markers and the formatting is reversible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.documents import let

_OPEN = '<turn role="'
_ROLE_END = '">'
_NEXT = "<next/>"
_CLOSE = "</turn>\n"
_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ('"', "&quot;"))

_MAX_TURN = 2**63 - 1


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 1024,
) -> DataFrame:
    """Apply the chat template to ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``segment``, the ``formatted`` text, and ``loss_spans``: the zero-based
    ``start`` and the ``length``, in code points, of each text from ``loss_roles``, excluding
    markers. Turn numbers start at 0. Each conversation is split into one row per ``segment_turns``
    turn numbers, so no task collects an unbounded conversation. Concatenating the segments in order
    also yields a valid formatted conversation.

    Null roles and texts are treated as empty, and texts are never truncated. Rows with the same
    turn number, including exact duplicates, are all kept and ordered by role and text. Rows with a
    null turn number go last, in a separate segment. Rows with a null ``conv_id`` are dropped. Other
    columns are ignored, and empty input produces empty output.
    """
    valid_turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    segment = F.expr(f"turn DIV {segment_turns:d}").alias("segment")
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "turns"
    )
    fragments = F.flatten(
        F.transform(_merged(F.col("turns")), lambda b: _render_fragments(b, loss_roles))
    )
    return (
        valid_turns.groupBy("conv_id", segment)
        .agg(sorted_turns)
        .select("conv_id", "segment", fragments.alias("pieces"))
        .select(
            "conv_id",
            "segment",
            F.array_join(F.col("pieces.text"), "").alias("formatted"),
            _loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original turns, as an array of ``role`` and ``text``."""

    def parse_block(parts: Column) -> Column:
        role = _unescape(F.substr(parts[0], F.lit(len(_OPEN) + 1)), _ROLE_ESCAPES)
        return F.transform(
            F.split(parts[1], _NEXT),
            lambda text: F.struct(
                role.alias("role"), _unescape(text, _TEXT_ESCAPES).alias("text")
            ),
        )

    blocks = F.array_remove(F.split(formatted, _CLOSE), "")
    return F.flatten(
        F.transform(
            blocks, lambda block: let(F.split(block, _ROLE_END, 2), parse_block)
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""
    texts = F.transform(
        loss_spans, lambda s: F.substring(formatted, s["start"] + 1, s["length"])
    )
    return _unescape(F.array_join(texts, ""), _TEXT_ESCAPES)


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute digests of :func:`format_conversations` output for auditing against the source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over all roles and texts, each followed
    by a newline; ``loss_chars`` and ``loss_sha256`` of the text covered by the loss mask; and
    ``formatted_chars``. SHA-256 digests cannot be merged across segments, so each conversation must
    fit in a single row.
    """
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", "formatted", "loss_spans"))
    )
    loss_texts = F.transform(
        "parts", lambda part: extract_loss_text(part["formatted"], part["loss_spans"])
    )
    return (
        segments.groupBy("conv_id")
        .agg(sorted_segments.alias("parts"))
        .select(
            "conv_id",
            F.array_join(F.col("parts.formatted"), "").alias("formatted"),
            F.array_join(loss_texts, "").alias("loss"),
        )
        .withColumn("turns", parse_turns(F.col("formatted")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def _merged(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into blocks of ``role`` and ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        extended = last.withField("texts", F.array_append(last["texts"], turn["text"]))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        merged = F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended)
        return F.when(last["role"] == turn["role"], merged).otherwise(
            F.array_append(blocks, new)
        )

    empty_blocks = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_blocks, append_turn)


def _render_fragments(block: Column, loss_roles: Sequence[str]) -> Column:
    """Render a block as ordered markers and escaped texts; ``learnt`` flags those in the loss."""

    def make_fragment(text: Column, in_loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(in_loss).alias("learnt"))

    header = F.concat(
        F.lit(_OPEN), _escape(block["role"], _ROLE_ESCAPES), F.lit(_ROLE_END)
    )
    turn_fragments = F.transform(
        block["texts"],
        lambda text, i: F.array(
            make_fragment(F.when(i == 0, header).otherwise(_NEXT)),
            make_fragment(
                _escape(text, _TEXT_ESCAPES), block["role"].isin(*loss_roles)
            ),
        ),
    )
    return F.array_append(F.flatten(turn_fragments), make_fragment(F.lit(_CLOSE)))


def _loss_spans(fragments: Column) -> Column:
    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        offset = acc["at"]
        spans = acc["spans"]
        length = F.length(fragment["text"])
        span = F.struct(offset.alias("start"), length.alias("length"))
        spans = F.when(fragment["learnt"], F.array_append(spans, span)).otherwise(spans)
        return F.struct((offset + length).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(fragments, initial, accumulate_spans, lambda acc: acc["spans"])


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _escape(text, [(escaped, plain) for plain, escaped in reversed(escapes)])
