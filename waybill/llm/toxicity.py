"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Each feature is ``log(1 + count)`` of an
n-gram, multiplied by the log ratio of its frequency in toxic and non-toxic documents. This biases
logistic regression towards the n-grams that naive Bayes finds informative, while letting the
training data override it. Character n-grams handle inflected and misspelt abuse, and counts are not
length-normalised, so abuse is not diluted in long texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from waybill.llm.blocks import (
    list_array,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
    count_pairs,
    iter_text_blocks,
)
from waybill.llm.documents import select_id_and_text, workspace
from waybill.llm.labelled import sample_by_label, get_valid_labels

# Maximum n-gram length in characters; the minimum is 3.
MAX_NGRAM_LENGTH = 8

# Chi-squared critical value for p = 1e-5 with one degree of freedom.
_G_TEST_THRESHOLD = 19.5

# N-grams found in fewer documents are treated as noise, however often those documents repeat them.
_MIN_DOC_FREQUENCY = 3

_HASH_FACTOR = np.uint32(0x9E3779B1)

# Scoring prefilters on this many leading hash bits, using a lookup table that fits in CPU cache.
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: sorted 32-bit hashes of the selected n-grams, their weights and intercept."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the full, untruncated text. Null counts as empty."""
        ngrams = self.ngrams
        weights = self.weights
        intercept = self.intercept

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = [np.zeros(0)]
            for block in iter_text_blocks([pa.record_batch({"text": texts})]):
                text_idx, feature_idx, values = _build_feature_matrix(
                    block["text"], ngrams
                )
                margins.append(
                    intercept
                    + np.bincount(text_idx, values * weights[feature_idx], len(block))
                )
            return pa.array(np.exp(-np.logaddexp(0, -np.concatenate(margins))))

        # Prevent Spark from running the UDF twice when a query filters on the score and selects it.
        return toxicity.asNondeterministic()(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 10_000,
    max_features: int = 8192,
    regularization: float = 1e-3,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity classifier from ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    At most ``examples_per_label`` documents are sampled per class. The model uses up to
    ``max_features`` n-grams, choosing those most significantly associated with the label.

    Null texts are treated as empty. Null labels, conflicting labels, labels of missing documents
    and extra columns are ignored, and rows are deduplicated. If either class is missing, the model
    always predicts the smoothed fraction of toxic examples, which is 1/3 with no examples at all.
    """
    spark = docs.sparkSession
    with workspace(spark) as stage:
        labels = stage(get_valid_labels(labels))
        clean, toxic = (
            sample_by_label(labels, label, examples_per_label, seed) for label in (0, 1)
        )
        examples = select_id_and_text(docs).join(
            F.broadcast(clean.union(toxic)), "doc_id"
        )
        n_partitions = spark.sparkContext.defaultParallelism
        examples = stage(examples.repartition(n_partitions, "doc_id").distinct())
        n_toxic, n_clean = examples.agg(
            *(F.count_if(F.col("label") == k) for k in (1, 0))
        ).first()

        ngrams, ratios = _log_count_ratios(
            stage(_aggregate_ngram_counts(examples)), max_features
        )
        if not len(ngrams):
            return ToxicityModel(
                ngrams, ratios, math.log((n_toxic + 1) / (n_clean + 2))
            )
        schema = StructType().add("label", "integer").add("features", VectorUDT())
        vectors = stage(
            examples.mapInArrow(partial(_build_sparse_vectors, ngrams, ratios), schema)
        )
        # Standardisation would undo the log-count ratio scaling.
        regression = LogisticRegression(
            regParam=regularization, standardization=False, maxIter=50
        )
        model = regression.fit(vectors.coalesce(n_partitions))
    return ToxicityModel(ngrams, model.coefficients.toArray() * ratios, model.intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row independently and return those below ``threshold``, unmodified."""
    return docs.where(model.score(F.col("text")) < threshold)


def _aggregate_ngram_counts(examples: DataFrame) -> DataFrame:
    """Sum document frequency (``texts``) and log-scaled ``toxic``/``clean`` counts per n-gram."""
    return (
        examples.mapInArrow(
            _count_ngrams, "ngram long, texts long, toxic long, clean long"
        )
        .groupBy("ngram")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "toxic", "clean")))
    )


def _log_count_ratios(
    counts: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top n-grams by G-test and return their sorted hashes and log-count ratios.

    The test uses counts rather than presence: a stem repeated in each of a few toxic texts is
    significant, whereas an n-gram that appears once in the same number of texts may be chance.
    """
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return np.zeros(0, np.uint32), np.zeros(0)
    toxic, clean = F.col("toxic"), F.col("clean")

    def deviance(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * (class_total / (total_toxic + total_clean))
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    g_statistic = deviance(toxic, total_toxic) + deviance(clean, total_clean)
    ratio = F.log((toxic + 1) / total_toxic) - F.log((clean + 1) / total_clean)
    selected = (
        counts.where(
            (F.col("texts") >= _MIN_DOC_FREQUENCY) & (g_statistic >= _G_TEST_THRESHOLD)
        )
        .orderBy(g_statistic.desc(), "ngram")
        .limit(max_features)
        .select("ngram", ratio.alias("ratio"))
        .toArrow()
        .sort_by("ngram")
    )
    return selected["ngram"].to_numpy().astype(np.uint32), selected["ratio"].to_numpy()


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts per block, log-scaling each text's count to its bit length."""
    for block in iter_text_blocks(batches):
        text_idx, hashes, counts = _extract_ngrams(
            block["text"], np.ones(2**_PREFILTER_BITS, bool)
        )
        _, log_counts = np.frexp(counts)
        # Pack the count and label into the low byte so a single sort groups all three by hash.
        packed = np.sort(
            hashes << 8 | log_counts << 1 | block["label"].to_numpy()[text_idx]
        )
        hashes, log_counts, labels = packed >> 8, (packed & 0xFF) >> 1, packed & 1
        runs = run_offsets(hashes)
        toxic, clean = (
            np.diff(sizes_to_offsets(log_counts * (labels == k))[runs]) for k in (1, 0)
        )
        yield pa.record_batch(
            {
                "ngram": hashes[runs[:-1]],
                "texts": np.diff(runs),
                "toxic": toxic,
                "clean": clean,
            }
        )


def _build_sparse_vectors(
    ngrams: np.ndarray, ratios: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each example's label and scaled features, in Spark's sparse ``VectorUDT`` layout."""
    vector_fields = list(to_arrow_type(VectorUDT()))
    for block in iter_text_blocks(batches):
        text_idx, feature_idx, values = _build_feature_matrix(block["text"], ngrams)
        offsets = np.searchsorted(text_idx, np.arange(len(block) + 1))
        arrays = [
            np.zeros(len(block), np.int8),
            np.full(len(block), len(ngrams), np.int32),
            list_array(feature_idx.astype(np.int32), offsets).cast(
                vector_fields[2].type
            ),
            list_array(values * ratios[feature_idx], offsets).cast(
                vector_fields[3].type
            ),
        ]
        features = pa.StructArray.from_arrays(arrays, fields=vector_fields)
        yield pa.record_batch({"label": block["label"], "features": features})


def _build_feature_matrix(
    texts: pa.Array, ngrams: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a sorted sparse COO matrix: text index, index into ``ngrams``, log-scaled count."""
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[ngrams >> (32 - _PREFILTER_BITS)] = True
    text_idx, hashes, counts = _extract_ngrams(texts, prefilter)
    feature_idx = np.searchsorted(ngrams[:-1], hashes.astype(np.uint32))
    in_vocab = ngrams[feature_idx] == hashes
    return text_idx[in_vocab], feature_idx[in_vocab], np.log1p(counts[in_vocab])


def _extract_ngrams(texts: pa.Array, prefilter: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the text indices, hashes and counts of the n-grams that pass ``prefilter``.

    Each n-gram lies within one lowercased word, but may include the leading and trailing space.
    """
    padded = [f" {text or ''} ".lower() for text in texts.to_pylist()]
    offsets = sizes_to_offsets(np.array([len(text) for text in padded]))
    # Treat line breaks and other control characters as spaces.
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), 0x20
    )
    is_word_char = code_points != 0x20
    hashes = (code_points[:-1] * _HASH_FACTOR + code_points[1:]) * _HASH_FACTOR
    in_word = np.ones(len(hashes), bool)
    text_indices = []
    matched_hashes = []
    for length in range(3, MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_FACTOR
        in_word = in_word[:-1] & is_word_char[length - 2 : -1]
        positions = np.flatnonzero(
            in_word & prefilter.take(hashes >> (32 - _PREFILTER_BITS))
        )
        text_indices.append(
            parent_indices(np.searchsorted(positions, offsets)).astype(np.int32)
        )
        matched_hashes.append(hashes[positions])
    return count_pairs(np.concatenate(text_indices), np.concatenate(matched_hashes))
