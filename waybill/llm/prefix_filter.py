"""Prefix filtering: group texts by rare shingles so that every similar pair shares a node.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
All sets are sorted in one global order, rarest shingle first. The intersection of two sets lies in
the suffixes that start at their first common shingle. For a similarity of at least ``t``, each
suffix must therefore cover at least ``t`` of its set, and ``2t / (1 + t)`` for the smaller set.
Frequent passages sort last, so they only group texts that have little other content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.blocks import list_array, iter_text_blocks
from waybill.llm.documents import Stage, shuffle_join, workspace
from waybill.llm.shingles import shingle_sets
from waybill.operators.skew import build_lookup_table

# Shingles map to the same node if their document sets agree on this many MinHash values.
_NAME_HASHES = 4


def build_prefix_nodes(
    texts: DataFrame, width: int, threshold: Fraction, stage: Stage
) -> DataFrame:
    """Stage (``node``, ``doc_id``) rows. Any two texts that meet the threshold share a node."""
    numerator, denominator = (
        F.lit(number).cast("long") for number in threshold.as_integer_ratio()
    )
    suffix_size = F.col("rest")
    set_size = F.col("size")
    with workspace(texts.sparkSession) as stage_temp:
        doc_shingles = texts.mapInArrow(
            partial(_iter_shingle_batches, width), "doc_id long, shingles array<long>"
        )
        prefixes = stage_temp(
            _find_shared_shingles(stage_temp(doc_shingles)).filter(
                suffix_size * denominator >= set_size * numerator
            )
        )
        # Shingles from one passage occur in mostly the same documents, which only need grouping once.
        node_id = F.xxhash64(
            *(F.min(F.xxhash64("doc_id", F.lit(n))) for n in range(_NAME_HASHES))
        )
        nodes = build_lookup_table(
            prefixes,
            ["shingle"],
            node_id.alias("node"),
            F.count("*").alias("members"),
            F.bool_or(
                suffix_size * (denominator + numerator) >= set_size * numerator * 2
            ).alias("suits_smaller"),
        )
        members = shuffle_join(
            prefixes, nodes.filter("members > 1 AND suits_smaller"), "shingle"
        )
        return stage(members.select("node", "doc_id").distinct())


def _find_shared_shingles(doc_shingles: DataFrame) -> DataFrame:
    """Return shingles found in multiple sets, with each set's ``size`` and suffix size (``rest``)."""
    with_size = doc_shingles.withColumn("size", F.size("shingles"))
    shingles = with_size.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    doc_frequencies = build_lookup_table(
        shingles, ["shingle"], F.count("*").alias("holders")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    shared_shingles = shuffle_join(
        shingles, doc_frequencies.filter("holders > 1"), "shingle"
    )
    return shared_shingles.withColumn(
        "rest", F.row_number().over(frequency_window)
    ).drop("holders")


def _iter_shingle_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        hashes, offsets = shingle_sets(block["text"], width)
        shingles = list_array(hashes.view(np.int64), offsets)
        yield pa.record_batch([block["doc_id"], shingles], ["doc_id", "shingles"])
