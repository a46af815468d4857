"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries. A chunk is identified by its fingerprint, plus a
variant number if byte comparison detects a fingerprint collision. A text's *recipe* is its ordered
list of chunk identifiers, so two texts are equal if and only if their recipes are equal.

Chunk contents are shuffled once for comparison, and are deduplicated within each task first. All
later steps shuffle only recipes, which are less than 1% of the size of their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.blocks import (
    GOLDEN_RATIO_64,
    Spans,
    binary_array,
    sliding_uint64,
    is_space,
    list_array,
    sizes_to_offsets,
    parent_indices,
    local_positions,
    span_hashes,
    iter_text_blocks,
    to_utf8_buffers,
)
from waybill.llm.documents import Stage, select_id_and_text, with_group_stats, workspace
from waybill.sources.scratch import materialize

# Each chunk boundary is determined by the hash of this many preceding bytes.
_WINDOW_BYTES = 16

# Chunks may be smaller or larger than the mean chunk size by up to this factor.
_SPREAD = 8


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, fingerprint_bits: int = 64
) -> DataFrame:
    """Group documents whose texts are equal after collapsing ASCII whitespace runs to one space.

    Returns, for every document, ``doc_id``, ``keep_id`` (the minimum id in its group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalized text). The result does not
    depend on ``chunk_bytes`` (the mean chunk size) or ``fingerprint_bits``.

    Null texts are treated as empty, and empty texts are duplicates of each other. Texts are
    compared in full regardless of length. Rows with a null id are dropped, and rows with the same
    id and text count once. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    chunker = partial(_iter_chunked_blocks, chunk_bytes, fingerprint_bits)
    chunks = texts.mapInArrow(
        partial(_iter_chunk_batches, chunker),
        "doc_id long, digest binary, position long, fingerprint long, content binary",
    )
    recipes = texts.mapInArrow(
        partial(_iter_fingerprint_batches, chunker),
        "doc_id long, digest binary, fingerprints array<long>",
    )
    with workspace(docs.sparkSession) as stage:
        recipes = stage(_with_variants(recipes.distinct(), chunks, stage))
        groups = with_group_stats(
            recipes, ["fingerprints", "variants"], F.col("doc_id")
        )
        return materialize(
            groups.select(
                "doc_id",
                F.col("group_first").alias("keep_id"),
                "group_size",
                (F.col("doc_id") == F.col("group_first")).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"),
            )
        )


def _with_variants(recipes: DataFrame, chunks: DataFrame, stage: Stage) -> DataFrame:
    """Detect fingerprint collisions and add the ``variants`` that resolve them, in chunk order."""
    distinct_chunks = chunks.select("fingerprint", "content").distinct()
    collisions = stage(
        distinct_chunks.groupBy("fingerprint").count().filter("count > 1")
    )
    empty_variants = F.array().cast("array<int>")
    if collisions.isEmpty():
        return recipes.withColumn("variants", empty_variants)

    colliding_chunks = stage(
        chunks.join(collisions, "fingerprint", "left_semi").distinct()
    )
    variant_window = Window.partitionBy("fingerprint").orderBy("content")
    variant_lookup = colliding_chunks.select("fingerprint", "content").distinct()
    variant_lookup = variant_lookup.withColumn(
        "variant", F.row_number().over(variant_window)
    )
    sorted_variants = F.sort_array(F.collect_list(F.struct("position", "variant")))
    variants = (
        colliding_chunks.join(variant_lookup, ["fingerprint", "content"])
        .groupBy("doc_id", "digest")
        .agg(sorted_variants["variant"].alias("variants"))
    )
    return recipes.join(variants, ["doc_id", "digest"], "left").withColumn(
        "variants", F.coalesce("variants", empty_variants)
    )


def _iter_fingerprint_batches(
    cut, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, chunks, fingerprints in cut(batches):
        yield keys.append_column(
            "fingerprints", list_array(fingerprints, chunks.offsets)
        )


def _iter_chunk_batches(
    cut, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, chunks, fingerprints in cut(batches):
        content = binary_array(chunks.data, np.append(chunks.starts, len(chunks.data)))
        yield (
            keys.take(parent_indices(chunks.offsets))
            .append_column("position", pa.array(local_positions(chunks.offsets)))
            .append_column("fingerprint", pa.array(fingerprints))
            .append_column("content", content)
        )


def _iter_chunked_blocks(
    chunk_bytes: int, fingerprint_bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Spans, np.ndarray]]:
    """Yield each block's document keys (id and digest), chunks and chunk fingerprints."""
    for block in iter_text_blocks(batches):
        data, offsets = _collapse_whitespace(*to_utf8_buffers(block["text"]))
        digests = [
            hashlib.sha256(data[start:end]).digest() for start, end in pairwise(offsets)
        ]
        chunks = content_defined_chunks(data, offsets, chunk_bytes)
        fingerprints = (span_hashes(chunks) >> (64 - fingerprint_bits)).view(np.int64)
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "digest": digests}
        ), chunks, fingerprints


def _collapse_whitespace(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    space_mask = is_space(data)
    extra_spaces = np.setdiff1d(
        np.flatnonzero(space_mask[1:] & space_mask[:-1]) + 1, offsets
    )
    normalized = np.maximum(data, space_mask * np.uint8(0x20))
    return np.delete(normalized, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def content_defined_chunks(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> Spans:
    """Split texts where a sliding-window hash is below a threshold, so edits move few boundaries."""
    limbs = sliding_uint64(data) * GOLDEN_RATIO_64
    window_hashes = ((limbs[:-8] >> 29) + limbs[8:]) * GOLDEN_RATIO_64
    candidates = np.flatnonzero(window_hashes < (2**64 - 1) // chunk_bytes)
    text_end = offsets[np.searchsorted(offsets, candidates, "right")]
    candidates = candidates[candidates + _WINDOW_BYTES < text_end] + _WINDOW_BYTES

    boundaries = np.union1d(offsets, candidates)
    boundaries = np.union1d(
        offsets, boundaries[1:][np.diff(boundaries) >= chunk_bytes // _SPREAD]
    )
    max_size = chunk_bytes * _SPREAD
    chunk_counts = -(-np.diff(boundaries) // max_size)
    starts = np.repeat(boundaries[:-1], chunk_counts) + max_size * local_positions(
        sizes_to_offsets(chunk_counts)
    )
    ends = np.append(starts, len(data))[1:]
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))
