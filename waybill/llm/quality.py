"""Document quality ranking with a Bradley-Terry model.

A document's *strength* is a linear function of its features, and the odds that one document is
preferred to another are the exponential of their difference in strength. The weights are therefore
fitted by logistic regression, without an intercept, on pairwise feature differences. Pairs only
determine strength up to a constant, so the quality cutoff is a quantile over the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.documents import select_id_and_text, precedence, workspace
from waybill.llm.labelled import seeded_random_order, sample_by_label, get_valid_labels
from waybill.llm.text_features import FEATURES, text_features
from waybill.operators.ordering import assign_range_slices, with_running_totals


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranking model with one weight per entry in ``FEATURES``."""

    weights: tuple[float, ...]

    def strength(self, text: Column) -> Column:
        """Compute the strength of the full text, without truncation. Null is treated as empty."""
        terms = F.zip_with(
            text_features(text), F.lit(list(self.weights)), lambda x, w: x * w
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def build_preference_pairs(
    labels: DataFrame, examples_per_label: int = 5_000, rivals: int = 8, seed: int = 0
) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs from ``labels`` (``doc_id``, ``label``).

    Label 1 is preferred to label 0. At most ``examples_per_label`` documents are sampled per class.
    Each majority-class document is paired round-robin with up to ``rivals`` minority-class
    documents. Null and conflicting labels are ignored.
    """
    labels = get_valid_labels(labels)
    losers, winners = (
        sample_by_label(labels, label, examples_per_label, seed) for label in (0, 1)
    )
    n_losers = losers.count()
    n_winners = winners.count()
    row_index = (
        F.row_number().over(
            Window.partitionBy("label").orderBy(*seeded_random_order(seed))
        )
        - 1
    )
    indexed_dfs = [
        losers.select(F.col("doc_id").alias("loser_id"), row_index.alias("place")),
        winners.select(F.col("doc_id").alias("winner_id"), row_index.alias("place")),
    ]
    minority_df, majority_df = (
        indexed_dfs if n_losers <= n_winners else reversed(indexed_dfs)
    )
    pair_indices = F.sequence(
        F.col("place") * rivals, (F.col("place") + 1) * rivals - 1
    )
    join_keys = F.array_distinct(
        F.transform(pair_indices, lambda i: i % max(min(n_losers, n_winners), 1))
    )
    pairs = majority_df.withColumn("place", F.explode(join_keys)).join(
        F.broadcast(minority_df), "place"
    )
    return pairs.select("winner_id", "loser_id")


def train_ranker(
    docs: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 50_000,
    regularization: float = 1e-4,
    seed: int = 0,
) -> QualityRanker:
    """Train a ranker on at most ``max_pairs`` rows of ``pairs`` (``winner_id``, ``loser_id``).

    Duplicate pairs count once per occurrence. Pairs with a null id or a missing document are
    ignored, as are extra columns. For duplicate document ids, the longest text is used. If there
    are no usable pairs, all weights are zero.
    """
    spark = docs.sparkSession
    pairs = pairs.select("winner_id", "loser_id").dropna()
    sample_key = F.xxhash64("winner_id", "loser_id", F.lit(seed))
    with workspace(spark) as stage:
        pairs = stage(
            pairs.orderBy(sample_key, "winner_id", "loser_id").limit(max_pairs)
        )
        paired_ids = pairs.selectExpr("explode(array(winner_id, loser_id)) AS doc_id")
        examples = select_id_and_text(docs).join(
            F.broadcast(paired_ids), "doc_id", "left_semi"
        )
        features = F.max_by(text_features(F.col("text")), precedence(F.col("text")))
        features = F.broadcast(
            stage(examples.groupBy("doc_id").agg(features.alias("features")))
        )
        feature_diff = F.zip_with(
            "winner", "loser", lambda winner, loser: winner - loser
        )
        # Mirror each pair: the loss is symmetric, but logistic regression needs both classes.
        training_df = stage(
            pairs.join(features.toDF("winner_id", "winner"), "winner_id")
            .join(features.toDF("loser_id", "loser"), "loser_id")
            .select(feature_diff.alias("lead"))
            .selectExpr(
                "stack(2, 1, lead, 0, transform(lead, x -> -x)) AS (label, lead)"
            )
        )
        if training_df.isEmpty():
            return QualityRanker((0.0,) * len(FEATURES))
        regression = LogisticRegression(
            regParam=regularization, fitIntercept=False, maxIter=50
        )
        vectors = training_df.withColumn("features", array_to_vector("lead"))
        model = regression.fit(vectors.coalesce(spark.sparkContext.defaultParallelism))
    return QualityRanker(tuple(model.coefficients.toArray().tolist()))


def find_optimal_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Find the ``strength`` quantile whose cutoff misclassifies the fewest labelled documents.

    Ties are resolved by taking the midpoint, in strength, of the optimal cutoffs. Returns 0 if
    there are no labels. ``ranked`` (``doc_id``, ``strength``) must cover the whole corpus.
    """
    labelled = _select_strengths(ranked, "doc_id").join(
        get_valid_labels(labels), "doc_id", "left"
    )
    gain = F.coalesce(1 - 2 * F.col("label"), F.lit(0))
    cutoffs = _cumulative_sums(labelled, weaker=F.lit(1), gain=gain)
    ranges_by_gain = cutoffs.groupBy("gain").agg(F.min("strength"), F.max("strength"))
    best_gain, low, high = ranges_by_gain.orderBy(F.desc("gain")).first() or (
        0,
        None,
        None,
    )
    if best_gain <= 0:
        return 0.0
    next_strength = (
        ranked.filter(F.col("strength") > high).agg(F.min("strength")).first()[0]
    )
    midpoint = high if next_strength is None else (low + next_strength) / 2
    return (
        _select_strengths(ranked)
        .agg(F.avg((F.col("strength") <= midpoint).cast("int")))
        .first()[0]
    )


def threshold_by_quantile(
    ranked: DataFrame, quantile: float, pass_score: float = 0.5
) -> DataFrame:
    """Flag the bottom ``quantile`` of rows as rejected, adding or replacing ``score`` and ``kept``.

    The cutoff is exact and lies midway between the highest rejected and lowest kept strengths.
    Rows tied with the lowest kept row are also kept, and the top row is always kept. ``score`` is a
    logistic function of ``strength`` that equals ``pass_score`` at the cutoff. Null strengths yield
    null. ``ranked`` is scanned twice, so it should be materialised first.
    """
    if not (0 <= quantile <= 1 and 0 < pass_score < 1):
        raise ValueError(
            "the quantile must be from 0 to 1, and the pass score between 0 and 1"
        )
    counts = _cumulative_sums(_select_strengths(ranked), weaker=F.lit(1))
    n_to_reject = F.least(
        F.round(quantile * F.col("weaker_total")), F.col("weaker_total") - 1
    )
    is_rejected = F.col("weaker") <= n_to_reject
    low, high = (
        F.when(condition, F.col("strength"))
        for condition in (is_rejected, ~is_rejected)
    )
    cutoff = counts.agg(
        (F.coalesce(F.max(low), F.min(high) - 1) + F.min(high)) / 2
    ).first()[0]

    log_odds = (
        F.col("strength") - (cutoff or 0.0) + math.log(pass_score / (1 - pass_score))
    )
    score = 1 / (1 + F.exp(-log_odds))
    return ranked.withColumns({"score": score, "kept": score >= pass_score})


def _select_strengths(ranked: DataFrame, *extra_cols: str) -> DataFrame:
    return ranked.select("strength", *extra_cols).filter("strength IS NOT NULL")


def _cumulative_sums(df: DataFrame, **exprs: Column) -> DataFrame:
    """Compute each expression's inclusive running total per distinct strength, ascending."""
    sums = df.groupBy("strength").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    sliced = assign_range_slices(sums, "strength")
    return with_running_totals(
        sliced, [], ["strength"], **{name: F.col(name) for name in exprs}
    )
