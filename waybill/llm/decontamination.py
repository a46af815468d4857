"""Benchmark decontamination using spaced seeds, tolerant of word substitutions.

A *seed* is the hash of the words selected by a mask such as ``1110100111``, where zeros mark
ignored positions. The masks are chosen so that, for any placement of the allowed substitutions in a
window, at least one mask avoids them all. Every overlap therefore shares a seed with its benchmark
item, so there are no false negatives.

The corpus is scanned once and never shuffled: tasks use a Bloom filter of the benchmark seeds to
emit only short *regions* around candidate matches. These are joined to the benchmark on seed, and
each candidate alignment is verified against the actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.blocks import (
    GOLDEN_RATIO_64,
    Spans,
    list_array,
    sizes_to_offsets,
    local_positions,
    run_offsets,
    span_bytes,
    span_hashes,
    split,
    iter_text_blocks,
    to_utf8_buffers,
)
from waybill.llm.documents import select_id_and_text, let, workspace
from waybill.sources.scratch import materialize

# Seeds are grouped into regions by start position, in buckets of this many words.
_REGION_WORDS = 128
_REGIONS_SCHEMA = """id long, n_words long, first_word long, words array<binary>,
    seeds array<struct<seed: long, position: long>>"""

# The Bloom filter uses about 2**8 bits per seed, capped at 2**28 bits (32 MiB). A saturated filter
# sends more false positives to the join, which is slower but does not affect the result.
_BLOOM_SLACK_BITS = 8
_MAX_BLOOM_BITS = 28

# Each seed sets one Bloom filter bit per bit field of its hash; the fields start at these offsets.
_BLOOM_HASH_SHIFTS = (36, 18, 0)


@dataclass(frozen=True)
class OverlapTolerance:
    """Overlap criteria: ``window`` aligned words with at most ``substitutions`` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in mask_offsets}
            for mask_offsets in self.cared
            for start in range(self.window - mask_offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask fits around substitutions at {substituted}")

    @property
    def cared(self) -> list[list[int]]:
        """The word offsets that must match, for each mask."""
        return [
            [offset for offset, flag in enumerate(mask) if flag == "1"]
            for mask in self.masks
        ]


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Find all overlaps between documents and benchmark items (``item_id``, ``text``).

    Returns one row per alignment: ``doc_id``, ``item_id``, ``doc_word`` and ``item_word``
    (zero-based start positions) and ``n_words``. Words are runs of letters and digits; case,
    whitespace and punctuation are ignored. Items shorter than the window must match in full with no
    substitutions. Items shorter than every mask are skipped, as they would match by chance.

    Null and empty texts never match, and texts are searched in full regardless of length. Rows with
    a null id are dropped, and duplicate rows count once. Other columns are ignored. The result is
    empty if either input is empty.
    """
    spark = docs.sparkSession
    extract = partial(_extract_regions, tolerance.window, tolerance.cared)
    with workspace(spark) as stage:
        items = select_id_and_text(benchmark, "item_id").distinct()
        items = stage(items.mapInArrow(partial(extract, None), _REGIONS_SCHEMA))
        bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(items))
        regions = stage(
            select_id_and_text(docs).mapInArrow(
                partial(extract, bloom_filter), _REGIONS_SCHEMA
            )
        )
        bloom_filter.unpersist()

        alignments = (
            _explode_seeds(regions, "doc")
            .join(_explode_seeds(items, "item"), "seed")
            .selectExpr(
                "doc_id",
                "doc_first",
                "item_id",
                "item_first",
                "doc_at - item_at AS shift",
            )
            .distinct()
            .join(_select_region_words(regions, "doc"), ["doc_id", "doc_first"])
            .join(_select_region_words(items, "item"), ["item_id", "item_first"])
        )
        overlaps = (
            alignments.select(
                "doc_id", "item_id", "shift", F.inline(_verify_windows(tolerance))
            )
            .groupBy("doc_id", "item_id", "shift")
            .agg(F.min("first").alias("item_word"), F.max("last").alias("last"))
        )
        return materialize(
            overlaps.selectExpr(
                "doc_id",
                "item_id",
                "item_word + shift AS doc_word",
                "item_word",
                "last - item_word + 1 AS n_words",
            )
        )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Summarize :func:`find_benchmark_overlaps` per ``doc_id``, including those with no overlap.

    Adds ``contaminated``, the sorted ``item_ids`` and the ``longest_overlap`` in words.
    """
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, tolerance)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("items"),
            F.max("n_words").alias("words"),
        )
    )
    return (
        select_id_and_text(docs)
        .select("doc_id")
        .distinct()
        .join(overlap_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("items").isNotNull().alias("contaminated"),
            F.coalesce("items", F.array()).alias("item_ids"),
            F.coalesce("words", F.lit(0)).alias("longest_overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Drop rows whose ``doc_id`` is in :func:`find_benchmark_overlaps`; keep the rest unchanged."""
    # Materialize the ids so Spark knows their size and, if small, avoids shuffling the corpus.
    contaminated = materialize(
        find_benchmark_overlaps(docs, benchmark, tolerance).select("doc_id").distinct()
    )
    return docs.join(
        contaminated, docs["doc_id"] == contaminated["doc_id"], "left_anti"
    )


def _explode_seeds(regions: DataFrame, prefix: str) -> DataFrame:
    seeds = regions.select("id", "first_word", F.inline("seeds"))
    return seeds.toDF(f"{prefix}_id", f"{prefix}_first", "seed", f"{prefix}_at")


def _select_region_words(regions: DataFrame, prefix: str) -> DataFrame:
    words = regions.select("id", "first_word", "words", "n_words")
    return words.toDF(
        *(f"{prefix}_{name}" for name in ("id", "first", "words", "length"))
    )


def _verify_windows(tolerance: OverlapTolerance) -> Column:
    """Return the ``first`` and ``last`` matching item positions of each window within tolerance."""
    offset = (F.col("item_first") + F.col("shift") - F.col("doc_first")).cast("int")
    short_item_length = F.when(
        F.col("item_length") < tolerance.window, F.col("item_length").cast("int")
    )
    min_matches = short_item_length.otherwise(
        tolerance.window - tolerance.substitutions
    )

    def get_match_position(word: Column, i: Column) -> Column:
        return F.when(word == F.get("doc_words", i + offset), F.col("item_first") + i)

    def make_window(matches: Column, i: Column) -> Column:
        return F.struct(
            matches[i].alias("first"), F.get(matches, i + min_matches - 1).alias("last")
        )

    match_positions = F.array_compact(F.transform("item_words", get_match_position))
    windows = let(
        match_positions,
        lambda matches: F.transform(matches, lambda _, i: make_window(matches, i)),
    )
    return F.filter(
        windows, lambda window: window["last"] - window["first"] < tolerance.window
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds, packed into 64-bit words."""
    seeds = items.select(F.explode("seeds.seed").alias("seed"))
    index_bits = min(seeds.count().bit_length() + _BLOOM_SLACK_BITS, _MAX_BLOOM_BITS)
    bit_indices = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(2**index_bits - 1)
        for shift in _BLOOM_HASH_SHIFTS
    ]
    nonzero_words = (
        seeds.select(F.explode(F.array(*bit_indices)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).cast("int").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(2**index_bits // 64, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, sieve: Broadcast | None) -> np.ndarray:
    """Return the indices of seeds that pass the Bloom filter ``sieve``, or all if it is None."""
    candidates = np.arange(len(seeds))
    for shift in _BLOOM_HASH_SHIFTS if sieve else ():
        bit = (seeds[candidates] >> shift) & (64 * len(sieve.value) - 1)
        candidates = candidates[
            (sieve.value[(bit >> 6).view(np.int64)] >> (bit & 63)) & 1 == 1
        ]
    return candidates


def _extract_regions(
    window: int,
    masks: list[list[int]],
    sieve: Broadcast | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = _split_normalized_words(block["text"])
        seed_starts, seeds = _find_candidate_seeds(words, masks, sieve)
        parents = np.searchsorted(words.offsets, seed_starts, "right") - 1
        positions = seed_starts - words.offsets[parents]

        runs = run_offsets(parents, positions // _REGION_WORDS)
        text_indices = parents[runs[:-1]]
        text_start = words.offsets[text_indices]
        text_end = words.offsets[text_indices + 1]
        start = np.maximum(seed_starts[runs[:-1]] - window, text_start)
        lengths = np.minimum(seed_starts[runs[1:] - 1] + window, text_end) - start
        word_offsets = sizes_to_offsets(lengths)
        region_words = span_bytes(
            words, np.repeat(start, lengths) + local_positions(word_offsets)
        )
        seed_structs = pa.StructArray.from_arrays(
            [seeds.view(np.int64), positions], ["seed", "position"]
        )
        yield pa.record_batch(
            {
                "id": block.column(0).take(text_indices),
                "n_words": text_end - text_start,
                "first_word": start - text_start,
                "words": list_array(region_words, word_offsets),
                "seeds": list_array(seed_structs, runs),
            }
        )


def _find_candidate_seeds(
    words: Spans, masks: list[list[int]], sieve: Broadcast | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of seeds that pass the Bloom filter, sorted by position."""
    num_words = len(words.starts)
    hashes = np.pad(span_hashes(words), (0, max(map(max, masks))))
    candidate_starts, candidate_seeds = [], []
    for mask_index, mask_offsets in enumerate(masks):
        seeds = np.full(num_words, mask_index, np.uint64)
        for offset in mask_offsets:
            seeds *= GOLDEN_RATIO_64
            seeds += hashes[offset : offset + num_words]
        starts = _probe_bloom_filter(seeds, sieve)
        starts = starts[
            starts + mask_offsets[-1]
            < words.offsets[np.searchsorted(words.offsets, starts, "right")]
        ]
        candidate_starts.append(starts)
        candidate_seeds.append(seeds[starts])
    starts = np.concatenate(candidate_starts)
    seeds = np.concatenate(candidate_seeds)
    order = np.argsort(starts, kind="stable")
    return starts[order], seeds[order]


def _split_normalized_words(texts: pa.Array) -> Spans:
    """Lowercase and tokenize texts on ASCII, Latin-1, general and CJK punctuation and spaces."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    token_mask = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # In UTF-8, U+0080-00BF begin with C2, U+2000-207F with E2 80 or E2 81, U+3000-303F with E3 80.
    latin = np.flatnonzero(data == 0xC2)
    wide = np.flatnonzero((data == 0xE2) | (data == 0xE3))
    wide = wide[
        (data[wide + 1] == 0x80) | ((data[wide + 1] == 0x81) & (data[wide] == 0xE2))
    ]
    token_mask[np.concatenate([latin, latin + 1, wide, wide + 1, wide + 2])] = False
    return split(data, offsets, token_mask)
