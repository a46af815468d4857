"""Mix data sources to target weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domains, languages and sources. Siblings split
their parent's budget by weight. A node that cannot fill its share within ``max_epochs`` epochs is
capped at its capacity, and the shortfall is redistributed to its siblings. It moves to the parent's
siblings only when those are exhausted too. Each leaf is then sampled in seeded random order, one
epoch at a time, until its budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.blocks import is_space, split, iter_text_blocks, to_utf8_buffers
from waybill.llm.documents import precedence, get_shuffle_partitions, workspace
from waybill.operators.ordering import SLICE, with_running_totals
from waybill.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")

# Matches any name in a weight path.
WILDCARD = "*"

# Placeholder for a missing domain, language or source.
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Mixture:
    """Configuration of the target data mixture.

    ``weights`` maps a node path, such as ``("web",)``, ``(WILDCARD, "en")`` or
    ``("web", "en", "forums")``, to its weight relative to its siblings. The matching path with the
    fewest wildcards takes precedence. The default weight is 1, and a weight of 0 excludes the node.
    ``domains`` maps sources to their domain; unmapped sources use ``default_domain``.
    ``total_tokens`` defaults to the token count of all documents that are not excluded.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = UNKNOWN
    total_tokens: int | None = None
    max_epochs: float = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            1 <= len(path) <= len(LEVELS) and w >= 0 for path, w in self.weights.items()
        ):
            raise ValueError(
                "a weight needs a path of one to three names and must not be negative"
            )
        if self.max_epochs <= 0 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "the epochs must be positive, and the total must not be negative"
            )

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at ``depth`` that each row belongs to."""
        paths = sorted(
            (p for p in self.weights if len(p) == depth),
            key=lambda p: p.count(WILDCARD),
        )
        cases = (
            F.when(_matches_path_prefix(path), float(self.weights[path]))
            for path in paths
        )
        return F.coalesce(*cases, F.lit(1.0))

    def domain(self, source: Column) -> Column:
        """Map a source to its domain."""
        sources_by_domain: dict[str, list[str]] = {}
        for name, domain in self.domains.items():
            sources_by_domain.setdefault(domain, []).append(name)
        cases = (
            F.when(source.isin(names), domain)
            for domain, names in sources_by_domain.items()
        )
        return F.coalesce(*cases, F.lit(self.default_domain))


def word_count(text: Column) -> Column:
    """Count the words in the full text, splitting on ASCII whitespace. Returns 0 for null."""

    @F.arrow_udf("long")
    def words(texts: pa.Array) -> pa.Array:
        counts = [np.zeros(0, np.int64)]
        for block in iter_text_blocks([pa.record_batch({"text": texts})]):
            data, offsets = to_utf8_buffers(block["text"])
            counts.append(np.diff(split(data, offsets, ~is_space(data)).offsets))
        return pa.array(np.concatenate(counts))

    return words(text)


def mix_sources(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Sample documents (``doc_id``, ``text``, ``lang``, ``source``) to match a target mixture.

    Returns one row per sampled document and epoch: ``doc_id``, the ``LEVELS`` columns, ``epoch``
    (0-based), ``n_tokens`` and ``leaf_budget``. ``tokens`` is a document's token count and defaults
    to :func:`word_count`. Documents are never truncated, so a leaf may exceed its budget by less
    than one document.

    A null language or source becomes ``UNKNOWN``. Documents with no tokens or a null id are never
    sampled; for duplicate ids, the longest text is used. The result is independent of row order and
    partitioning. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    tokens = word_count(F.col("text")) if tokens is None else tokens
    with workspace(spark) as stage:
        doc_tokens = stage(_count_doc_tokens(docs, mixture, tokens))
        leaves = stage(
            doc_tokens.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"))
        )
        budgets = stage(
            allocate_leaf_budgets(leaves, mixture).selectExpr(
                *LEVELS,
                "budget",
                "budget DIV tokens AS full_epochs",
                "budget % tokens AS rest",
            )
        )
        # Full epochs include every document, so order only matters in a leaf's last epoch.
        random_key = F.shiftrightunsigned(
            F.xxhash64(F.lit(mixture.seed), "full_epochs", "doc_id"), 1
        )
        slice_id = F.shiftright(
            F.shiftright("draw", 31) * get_shuffle_partitions(spark), 32
        )
        keyed_docs = stage(
            doc_tokens.join(budgets, list(LEVELS))
            .withColumn("draw", random_key)
            .withColumn(SLICE, slice_id)
        )
        ordered_docs = with_running_totals(
            keyed_docs, LEVELS, ["draw", "doc_id"], read=F.col("n_tokens")
        )
        num_epochs = F.expr("full_epochs + int(read - n_tokens < rest)")
        return materialize(
            ordered_docs.filter(num_epochs > 0).select(
                "doc_id",
                *LEVELS,
                F.explode(F.sequence(F.lit(0), (num_epochs - 1).cast("int"))).alias(
                    "epoch"
                ),
                "n_tokens",
                F.col("budget").alias("leaf_budget"),
            )
        )


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add an integer ``budget`` to materialized ``leaves`` (``LEVELS`` columns and ``tokens``).

    The budgets sum to the mixture's total or the leaves' total capacity, whichever is smaller.
    Leaves excluded by the mixture are dropped.
    """
    depths = range(1, len(LEVELS) + 1)
    leaves = leaves.filter(
        reduce(and_, (mixture.weight(depth) > 0 for depth in depths))
    )
    total_tokens = mixture.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0

    capacity = F.sum(F.floor(F.col("tokens") * mixture.max_epochs)).alias("capacity")
    budgets = None
    for depth in depths:
        *parent_cols, level_col = path_cols = LEVELS[:depth]
        nodes = leaves.groupBy(*path_cols).agg(
            F.sum("tokens").alias("tokens"), capacity
        )
        if budgets is None:
            nodes = nodes.withColumn("to_share", F.lit(total_tokens).cast("long"))
        else:
            nodes = nodes.join(
                budgets.select(*parent_cols, F.col("budget").alias("to_share")),
                parent_cols,
            )
        budgets = _allocate_sibling_budgets(
            nodes.withColumn("weight", mixture.weight(depth)), parent_cols, level_col
        )
    return budgets.select(*LEVELS, "tokens", "budget")


def _allocate_sibling_budgets(
    nodes: DataFrame, parent_cols: Sequence[str], level_col: str
) -> DataFrame:
    """Split each parent's budget by weighted water-filling, capping each child at its capacity."""
    saturation_level = F.col("capacity") / F.col("weight")
    sibling_window = Window.partitionBy(*parent_cols)
    running_window = sibling_window.orderBy(saturation_level, level_col)
    remaining_weight = F.sum("weight").over(sibling_window) - F.sum("weight").over(
        running_window
    )
    total_at_saturation = (
        F.sum("capacity").over(running_window) + saturation_level * remaining_weight
    )

    is_exhausted = F.col("exhausted")
    remaining_budget = F.col("to_share") - F.sum(
        is_exhausted.cast("int") * F.col("capacity")
    ).over(sibling_window)
    uncapped_weight = F.sum(F.when(~is_exhausted, F.col("weight"))).over(running_window)
    # Round the running sum rather than each share to keep the total exact.
    cumulative_fraction = F.col("open_weight") / F.max("open_weight").over(
        sibling_window
    )
    cumulative_budget = F.round(remaining_budget * cumulative_fraction).cast("long")
    share = F.col("so_far") - F.coalesce(F.lag("so_far").over(running_window), F.lit(0))
    return (
        nodes.withColumn("exhausted", total_at_saturation <= F.col("to_share"))
        .withColumn("open_weight", uncapped_weight)
        .withColumn("so_far", cumulative_budget)
        .withColumn("budget", F.least("capacity", F.when(~is_exhausted, share)))
    )


def _count_doc_tokens(docs: DataFrame, mixture: Mixture, tokens: Column) -> DataFrame:
    """Return the ``LEVELS`` columns and ``n_tokens`` for each document with at least one token."""
    rows = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        precedence(F.col("text")).alias("precedence"),
        *(F.coalesce(F.col(name), F.lit(UNKNOWN)).alias(name) for name in LEVELS[1:]),
        tokens.cast("long").alias("n_tokens"),
    )
    preferred_row = F.max(F.struct("precedence", "lang", "source", "n_tokens")).alias(
        "best"
    )
    return (
        rows.groupBy("doc_id")
        .agg(preferred_row)
        .select(
            "doc_id", mixture.domain(F.col("best.source")).alias("domain"), "best.*"
        )
        .drop("precedence")
        .filter("n_tokens > 0")
    )


def _matches_path_prefix(path: Sequence[str]) -> Column:
    conditions = (
        F.col(level) == name
        for level, name in zip(LEVELS, path, strict=False)
        if name != WILDCARD
    )
    return reduce(and_, conditions, F.lit(True))
