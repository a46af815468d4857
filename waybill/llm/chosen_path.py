"""Chosen-path trees over MinHash signatures, and tiling of their nodes for pairwise comparison.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node
hashes its path to sample ``1 / threshold`` signature positions on average, and routes each member
to one child per position, keyed by the member's MinHash value at that position. A pair at the
threshold therefore shares one node per level on average, while less similar pairs diverge quickly.

Node membership is stored as rows of ``node`` and ``doc_id``. Members already known to be linked
share a ``class_id``; those outside a node's largest class are counted as its ``outsiders``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.documents import shuffle_join
from waybill.llm.shingles import SIGNATURE_LENGTH
from waybill.operators.skew import build_lookup_table

TILE_KEYS = ["node", "low_block", "high_block"]


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of independent chosen-path trees, sized to meet a target recall.

    ``recall`` is the probability that a pair exactly at ``threshold`` shares a node after the first
    ``stride`` levels and passes the signature comparison. Nodes with more than ``leaf_size``
    outsiders are oversized, and are resolved with no further loss of recall. They may first descend
    up to ``max_strides`` strides, but only to find easy links early: any stride can separate a
    pair, so the recall guarantee relies only on the first.
    """

    threshold: float = 0.8
    recall: float = 0.99999
    stride: int = 4
    leaf_size: int = 512
    max_strides: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be from 0.5 to 1, and the recall between 0 and 1"
            )
        if min(self.stride, self.leaf_size, self.max_strides) < 1:
            raise ValueError(
                "the stride, the leaf size and the number of strides must be positive"
            )

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching signature positions for two sets to be compared."""
        cdf = accumulate(self._agreement_odds)
        return sum(prob <= (1 - self.recall) / 10 for prob in cdf)

    @cached_property
    def trees(self) -> int:
        """The minimum number of trees needed to meet the target recall."""
        cases = [
            (prob, 1 - self._survival(num_matches / SIGNATURE_LENGTH))
            for num_matches, prob in enumerate(self._agreement_odds)
            if num_matches >= self.min_agreement
        ]
        return next(
            num_trees
            for num_trees in count(1)
            if sum(prob * (1 - miss_prob**num_trees) for prob, miss_prob in cases)
            >= self.recall
        )

    def roots(self, signatures: DataFrame) -> DataFrame:
        """Assign each row to the root ``node`` of every tree."""
        members = signatures.withColumn(
            "node", F.explode(F.sequence(F.lit(1), F.lit(self.trees)))
        )
        return members.withColumn("node", F.xxhash64(F.lit(self.seed), "node"))

    def descend(self, members: DataFrame) -> DataFrame:
        """Route members down one stride by their ``signature``, without a shuffle."""
        uniform = F.shiftrightunsigned("node", 11) / 2.0**53
        draws = F.sequence(F.lit(1), F.floor(1 / self.threshold + uniform))
        position = F.pmod(F.xxhash64("node", "draw"), F.lit(SIGNATURE_LENGTH)).cast(
            "int"
        )
        child = F.xxhash64(
            "node", "draw", F.substring("signature", 2 * position + 1, 2)
        )
        for _ in range(self.stride):
            members = members.withColumn("draw", F.explode(draws)).withColumn(
                "node", child
            )
        return members.select("node", "doc_id")

    @cached_property
    def _agreement_odds(self) -> list[float]:
        """The binomial PMF of the number of matching positions, for a pair at the threshold."""
        p = self.threshold
        return [
            math.comb(SIGNATURE_LENGTH, k) * p**k * (1 - p) ** (SIGNATURE_LENGTH - k)
            for k in range(SIGNATURE_LENGTH + 1)
        ]

    def _survival(self, agreement: float) -> float:
        """Return the probability that a pair shares a node in a single tree after one stride."""
        draws, fractional_draws = divmod(1 / self.threshold, 1)
        survival = 1.0
        # All pairs pass through the same few roots, so conservatively assume no extra draw there.
        for extra_draw_prob in [fractional_draws] * (self.stride - 1) + [0]:
            child_survival = agreement * survival
            survival = 1 - (1 - child_survival) ** draws * (
                1 - extra_draw_prob * child_survival
            )
        return survival


def filter_shared_nodes(members: DataFrame) -> DataFrame:
    """Drop singleton nodes, and add each node's ``size`` and ``pivot`` (its minimum ``doc_id``)."""
    aggs = F.count("*").alias("size"), F.min("doc_id").alias("pivot")
    return shuffle_join(
        members, build_lookup_table(members, ["node"], *aggs).filter("size > 1"), "node"
    )


def filter_mixed_nodes(members: DataFrame) -> DataFrame:
    """Keep multi-class nodes, adding ``main_class`` and ``insiders``/``outsiders`` counts."""
    largest_class = F.min(F.struct(-F.col("count"), "class_id"))["class_id"]
    node_stats = build_lookup_table(
        members.groupBy("node", "class_id").count(),
        ["node"],
        largest_class.alias("main_class"),
        F.max("count").alias("insiders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return shuffle_join(members, node_stats.filter("outsiders > 0"), "node")


def assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign tiles so that each outsider shares one with every other member of its node.

    ``members`` is the output of :func:`filter_mixed_nodes`. Outsiders and insiders are hashed into
    blocks of about ``block_size`` rows. A tile, identified by ``TILE_KEYS``, is a pair of blocks of
    which at least one holds outsiders, so a small node yields one tile and a large node many.
    """
    outsider_blocks, insider_blocks = (
        F.ceil(F.col(side) / block_size) for side in ("outsiders", "insiders")
    )
    is_outsider = F.col("class_id") != F.col("main_class")
    block_id = F.when(is_outsider, _hash_to_block(outsider_blocks)).otherwise(
        outsider_blocks + _hash_to_block(insider_blocks)
    )
    last_partner = (
        F.when(is_outsider, outsider_blocks + insider_blocks).otherwise(outsider_blocks)
        - 1
    )
    return (
        members.withColumn("own", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
        .filter("own != partner")
        .select(
            "node",
            F.least("own", "partner").alias("low_block"),
            F.greatest("own", "partner").alias("high_block"),
            "main_class",
            "doc_id",
            "class_id",
        )
    )


def assign_pivot_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign tiles that link most near-duplicates at linear cost, before full node comparison.

    Each member from :func:`filter_shared_nodes` is assigned to the pivot it co-occurs with most
    often, provided they co-occur more than once. A pivot's members are hashed into tiles that also
    contain the pivot. Each member is hashed twice, so the tiles of a large group stay connected
    even if the pivot is an outlier.
    """
    pivot_assignments = (
        members.filter("doc_id != pivot")
        .repartition("doc_id")
        .groupBy("doc_id", "pivot")
        .agg(F.count("*").alias("meetings"), F.max("size").alias("size"))
        .filter("meetings > 1")
        .groupBy("doc_id")
        .agg(F.max(F.struct("meetings", "size", "pivot")).alias("best"))
    )
    num_blocks = F.ceil(F.col("best.size") / block_size)
    block_ids = F.array_distinct(
        F.array(_hash_to_block(num_blocks), _hash_to_block(num_blocks, salt=1))
    )
    return (
        pivot_assignments.withColumn("block", F.explode(block_ids))
        .selectExpr(
            "best.pivot AS node",
            "block AS low_block",
            "block AS high_block",
            "explode(array(doc_id, best.pivot)) AS doc_id",
        )
        .distinct()
    )


def _hash_to_block(num_blocks: Column, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), num_blocks)
