"""Corpus preparation pipeline: filter, deduplicate, decontaminate, mix and tokenise documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory described in
:mod:`waybill.llm.queries`. All stages except the last preserve their input columns, regardless of
name. Null text is treated as empty, and long text is never truncated. The second stage drops null
ids and deduplicates by id. The fourth drops documents with no words and upsamples underrepresented
sources. Every stage supports empty input.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from waybill.llm.decontamination import drop_contaminated
from waybill.llm.documents import select_documents, workspace
from waybill.llm.mixing import mix_sources
from waybill.llm.near_dedup import find_near_duplicates
from waybill.llm.queries import (
    MIXTURE,
    TOXICITY_THRESHOLD,
    read_table,
    fit_toxicity_model,
    write_and_audit_tokens,
)
from waybill.llm.toxicity import drop_toxic
from waybill.sources.scratch import materialize, staging


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return select_documents(docs, find_near_duplicates(docs).filter("kept"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match the target mixture weights."""
    return select_documents(docs, mix_sources(docs, MIXTURE))


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return one audit row per document."""
    return write_and_audit_tokens(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``, materialising each stage's output.

    A stage's input is released as soon as its output is written, so the workspace holds at most two
    stage outputs at a time. Token files are written to ``output_dir``, which must be a new
    directory, or to the workspace by default.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_tokens) = STAGES
    with workspace(spark), ExitStack() as staging_stack:
        for _, transform in transform_stages:
            with staging_stack.pop_all():
                checkpoint = staging_stack.enter_context(staging(spark))
                docs = checkpoint(transform(spark, docs, sf_dir))
        return materialize(write_tokens(spark, docs, sf_dir, output_dir))
