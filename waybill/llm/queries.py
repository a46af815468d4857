"""Jobs that run each corpus operator on a directory of tables with production parameters.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``). Some jobs
also need ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``) or ``benchmark.parquet``
(``item_id``, ``text``).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.decontamination import flag_contaminated
from waybill.llm.exact_dedup import find_exact_duplicates
from waybill.llm.labelled import is_held_out, get_training_labels
from waybill.llm.line_dedup import remove_repeated_chunks
from waybill.llm.mixing import WILDCARD, Mixture, mix_sources
from waybill.llm.near_dedup import find_near_duplicates
from waybill.llm.pseudonyms import pseudonymize
from waybill.llm.quality import (
    build_preference_pairs,
    find_optimal_quantile,
    threshold_by_quantile,
    train_ranker,
)
from waybill.llm.token_files import read_token_files, write_token_files
from waybill.llm.toxicity import ToxicityModel, train_toxicity
from waybill.sources.scratch import materialize, new_scratch_path

EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

# Spark redacts this value in its logs because the config key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.waybill.pseudonym.secret"
_DEMO_KEY = "rehearsal"

# Source numbers by domain; all other sources default to web.
_DOMAINS = {"news": range(10, 15), "books": range(15, 18), "reference": range(18, 20)}

MIXTURE = Mixture(
    weights={
        ("web",): 45,
        ("news",): 20,
        ("books",): 20,
        ("reference",): 15,
        (WILDCARD, "en"): 3,
    },
    domains={
        f"src{number}": domain
        for domain, numbers in _DOMAINS.items()
        for number in numbers
    },
    default_domain="web",
)

logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the training labels in ``data_dir``."""
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def write_and_audit_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files and read back each document's offset, length and CRC-32 of 32-bit ids."""
    output_path = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, output_path, EOS_TOKEN_ID)
    tokens_df = read_token_files(docs.sparkSession, output_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenise all documents into binary files and return one audit row per document."""
    return write_and_audit_tokens(read_table(spark, data_dir, "documents"), output_dir)


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages already seen in an earlier document and report the removed lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.size("removed_lines").alias("n_removed")
    return remove_repeated_chunks(docs).select(
        "doc_id", n_removed, "removed_lines", "text"
    )


def near_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def exact_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group after normalising whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split."""
    score = fit_toxicity_model(spark, data_dir).score(F.col("text")).alias("score")
    scored = read_table(spark, data_dir, "documents").select("doc_id", score)
    return scored.select(*_prediction_columns(TOXICITY_THRESHOLD))


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with pseudonyms, using the key in ``PSEUDONYM_SECRET_CONF``."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not key:
        logger.warning(
            "%s is not set; anyone can undo these pseudonyms", PSEUDONYM_SECRET_CONF
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize(docs, key or _DEMO_KEY)
    return pseudonymized.select(
        "doc_id", F.size("replaced").alias("n_replaced"), "replaced", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents by epoch to match ``MIXTURE``, with the corpus size as the token budget."""
    return mix_sources(read_table(spark, data_dir, "documents"), MIXTURE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a pairwise ranker fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    ranker = train_ranker(docs, build_preference_pairs(labels))
    ranked = materialize(
        docs.select("doc_id", ranker.strength(F.col("text")).alias("strength"))
    )
    scored = threshold_by_quantile(
        ranked, find_optimal_quantile(ranked, labels), QUALITY_THRESHOLD
    )
    return scored.select(*_prediction_columns(QUALITY_THRESHOLD), "strength")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def _prediction_columns(threshold: float) -> list[Column]:
    return [
        F.col("doc_id"),
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("score"),
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]
