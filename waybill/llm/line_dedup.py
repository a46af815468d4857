"""Deduplicate repeated passages using content-defined chunking over lines.

A line that is unique in the corpus cannot be part of a repeated passage, so only the runs between
unique lines are chunked. A rolling hash is computed over each pair of consecutive line hashes, and
the run is split at its local minima. Each boundary therefore depends on only four lines: a passage
gets the same chunks wherever it appears, with at least two lines per chunk and three on average.

Near the ends of a passage, however, boundaries depend on the adjacent repeated lines, so a passage
with few lines may share no chunk with its duplicate. A second pass therefore finds the shortest
spans above a word threshold that start or end at each line of a run. These spans cover a long
passage regardless of its context. Hashes only generate candidate chunks and spans; duplicates are
confirmed by exact comparison of their content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.llm.documents import (
    Stage,
    select_id_and_text,
    let,
    with_group_stats,
    workspace,
)
from waybill.operators.skew import build_lookup_table
from waybill.sources.scratch import materialize

# The text hash distinguishes rows with the same id.
_ROW_KEYS = ["doc_id", "text_hash"]
_SPAN_KEYS = [*_ROW_KEYS, "first_line"]

# Line number tables grow with the corpus, so they are never broadcast. A shuffle hash join avoids
# sorting the texts.
_SHUFFLE_HASH_HINT = "shuffle_hash"


def remove_repeated_chunks(
    docs: DataFrame,
    min_copies: int = 2,
    keep_first: bool = True,
    paragraph_words: int | None = 50,
) -> DataFrame:
    """Remove the chunks that occur at least ``min_copies`` times, within or across documents.

    With ``keep_first``, the first occurrence of each chunk is kept, ordered by id and then line. A
    repeated passage of more than ``paragraph_words`` words is removed entirely, regardless of its
    line count or context. Shorter passages are removed only where their chunks match, and shorter
    lines are never removed individually. Blank lines are ignored when chunking and are removed only
    from inside a chunk or passage.

    Returns all rows and columns, with ``text`` deduplicated and a ``removed_lines`` column
    (0-based) that overwrites any existing column of that name. Rows with null or empty text or a
    null id pass through unchanged. Rows with the same id and text count once and get the same
    result. Long texts are not truncated, and empty input produces empty output.
    """
    if min_copies < 2:
        raise ValueError("a repeated chunk has at least two copies")
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    with workspace(docs.sparkSession) as stage:
        with workspace(docs.sparkSession) as stage_temp:
            lines = stage(_find_repeated_lines(stage_temp(_hash_lines(texts))))
        removals = _compute_removals(
            _find_chunk_spans(lines), texts, min_copies, keep_first, stage
        )
        if paragraph_words is not None:
            spans = stage(_find_long_spans(lines, removals, paragraph_words))
            spans = _filter_candidate_spans(spans, min_copies, keep_first)
            removals = removals.unionByName(
                _compute_removals(spans, texts, min_copies, keep_first, stage)
            )
        removed_lines = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("removed")))
        )
        removals = materialize(
            removals.groupBy(*_ROW_KEYS).agg(removed_lines.alias("removed"))
        )
    return _drop_lines(docs, removals)


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line. ``rank`` indexes non-blank lines, ``line_no`` all lines."""

    def build_line_info(line: Column, line_no: Column) -> Column:
        line_info = F.struct(
            line_no.alias("line_no"),
            F.xxhash64(line).alias("line_hash"),
            F.regexp_count(line, F.lit(r"\S+")).alias("words"),
        )
        return F.when(line.rlike(r"\S"), line_info)

    lines = F.array_compact(F.transform(_split_lines("text"), build_line_info))
    return (
        texts.select(*_ROW_KEYS, lines.alias("lines"))
        .distinct()
        .select(*_ROW_KEYS, F.posexplode_outer("lines").alias("rank", "line"))
        .filter("rank IS NOT NULL")
        .select(*_ROW_KEYS, "rank", "line.*")
    )


def _find_repeated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that occur more than once. Consecutive lines share a ``run`` id."""
    counts = build_lookup_table(lines, ["line_hash"], F.count("*").alias("copies"))
    run_id = F.col("rank") - F.row_number().over(
        Window.partitionBy(*_ROW_KEYS).orderBy("rank")
    )
    return lines.join(counts.filter("copies > 1"), "line_hash", "left_semi").withColumn(
        "run", run_id
    )


def _find_chunk_spans(lines: DataFrame) -> DataFrame:
    """Return each chunk's ``first_line`` and ``last_line``. Windows never exceed one document."""
    run_window = Window.partitionBy(*_ROW_KEYS, "run").orderBy("rank")
    rotated_hash = F.shiftleft("line_hash", 1).bitwiseOR(
        F.shiftrightunsigned("line_hash", 63)
    )
    rolling_hash = F.lag(rotated_hash).over(run_window).bitwiseXOR(F.col("line_hash"))
    begins_chunk = (F.col("rolling") < F.lag("rolling").over(run_window)) & (
        F.col("rolling") < F.lead("rolling").over(run_window)
    )
    return (
        lines.withColumn("rolling", rolling_hash)
        .withColumn("begins_chunk", begins_chunk)
        .withColumn("chunk", F.count_if("begins_chunk").over(run_window))
        .groupBy(*_ROW_KEYS, "run", "chunk")
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .filter("first_line < last_line")
        .drop("run", "chunk")
    )


def _find_long_spans(
    lines: DataFrame, removals: DataFrame, word_threshold: int
) -> DataFrame:
    """Find the shortest spans of more than ``word_threshold`` words starting or ending at each line.

    Each span has a ``span_hash`` and an ``is_gone`` flag, which is true if ``removals`` already
    covers all its lines, including blank ones.
    """
    # Consecutive removed lines share a gap id.
    removed_lines = removals.select(
        *_ROW_KEYS, F.posexplode("removed").alias("nth", "line_no")
    )
    removed_lines = removed_lines.selectExpr(
        *_ROW_KEYS, "line_no", "line_no - nth AS gap"
    )
    run_window = Window.partitionBy(*_ROW_KEYS, "run")

    def build_span(frame: WindowSpec) -> Column:
        is_removed = F.first("gap").over(frame) == F.last("gap").over(frame)
        span_info = F.struct(
            F.min("line_no").over(frame).alias("first_line"),
            F.max("line_no").over(frame).alias("last_line"),
            F.xxhash64(F.collect_list("line_hash").over(frame)).alias("span_hash"),
            F.coalesce(is_removed, F.lit(False)).alias("is_gone"),
        )
        return F.when(F.sum("words").over(frame) > word_threshold, span_info)

    return (
        lines.join(
            removed_lines.hint(_SHUFFLE_HASH_HINT), [*_ROW_KEYS, "line_no"], "left"
        )
        .withColumn("end", F.sum("words").over(run_window.orderBy("rank")))
        .withColumn("start", F.col("end") - F.col("words"))
        .withColumn(
            "onward",
            build_span(run_window.orderBy("start").rangeBetween(0, word_threshold)),
        )
        .withColumn(
            "backward",
            build_span(run_window.orderBy("end").rangeBetween(-word_threshold, 0)),
        )
        .select(
            *_ROW_KEYS, "run", F.inline(F.array_compact(F.array("onward", "backward")))
        )
        # A span generated from both of its ends must count as a single occurrence.
        .distinct()
        .drop("run")
    )


def _filter_candidate_spans(
    spans: DataFrame, min_copies: int, keep_first: bool
) -> DataFrame:
    """Keep the spans whose hash could remove more lines, so only their content is shuffled."""
    position = F.struct(*_SPAN_KEYS)
    hash_stats = build_lookup_table(
        spans,
        ["span_hash"],
        F.count("*").alias("copies"),
        F.min(position).alias("first"),
        F.max(F.when(~F.col("is_gone"), position)).alias("last_left"),
    )
    is_deduplicated = (F.col("last_left") == F.col("first")) & keep_first
    is_candidate = (
        (F.col("copies") >= min_copies)
        & F.col("last_left").isNotNull()
        & ~is_deduplicated
    )
    return spans.join(
        hash_stats.filter(is_candidate).hint(_SHUFFLE_HASH_HINT),
        "span_hash",
        "left_semi",
    )


def _compute_removals(
    spans: DataFrame, texts: DataFrame, min_copies: int, keep_first: bool, stage: Stage
) -> DataFrame:
    """Compare spans by exact content and stage the ``removed`` lines of each affected row."""
    position = F.struct(*_SPAN_KEYS)
    first_position = F.col("group_first")
    start_line = F.col("first_line")
    if keep_first:
        # Within one text, a later occurrence can overlap the first, which must be kept intact.
        is_same_row = (first_position["doc_id"] == F.col("doc_id")) & (
            first_position["text_hash"] == F.col("text_hash")
        )
        line_after_first = (
            first_position["first_line"] + F.col("last_line") - F.col("first_line") + 1
        )
        start_line = F.greatest(start_line, F.when(is_same_row, line_after_first))
    with workspace(spans.sparkSession) as stage_temp:
        occurrences = with_group_stats(
            stage_temp(_with_content(spans, texts)), ["content"], position
        )
        is_retained = (first_position == position) & keep_first
        return stage(
            occurrences.filter((F.col("group_size") >= min_copies) & ~is_retained)
            .select(
                *_ROW_KEYS,
                F.explode(F.sequence(start_line, "last_line")).alias("line_no"),
            )
            .groupBy(*_ROW_KEYS)
            .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
        )


def _with_content(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per span, with its text in ``content``."""

    def add_content(lines: Column, span: Column) -> Column:
        span_lines = F.slice(
            lines, span["first_line"] + 1, span["last_line"] - span["first_line"] + 1
        )
        return span.withField("content", F.array_join(span_lines, "\n"))

    chunks = let(
        _split_lines("text"),
        lambda lines: F.transform("spans", lambda s: add_content(lines, s)),
    )
    span_list = F.collect_list(F.struct("first_line", "last_line")).alias("spans")
    spans_per_row = spans.groupBy(*_ROW_KEYS).agg(span_list)
    return texts.join(spans_per_row.hint(_SHUFFLE_HASH_HINT), _ROW_KEYS).select(
        *_ROW_KEYS, F.inline(chunks)
    )


def _drop_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
        )

    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    unchanged_text = F.when(F.col("removed").isNull(), F.col("row.text"))
    row = (
        F.col("row")
        .withField(
            "text",
            unchanged_text.otherwise(
                let(_split_lines("row.text"), join_remaining_lines)
            ),
        )
        .withField("removed_lines", F.coalesce("removed", F.array()))
    )
    joined = rows.join(removals.hint(_SHUFFLE_HASH_HINT), _ROW_KEYS, "left")
    return joined.select(row.alias("row")).select("row.*")
