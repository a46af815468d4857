"""Label validation, holdout splitting and sampling for training document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate classifiers."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def get_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id`` and ``label_column`` (as ``label``) for rows outside the holdout set."""
    training = labels.filter(~is_held_out(F.col("doc_id")))
    return training.select("doc_id", F.col(label_column).alias("label"))


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, other values and conflicts."""
    return (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def seeded_random_order(seed: int) -> list[Column]:
    """Return sort keys for a reproducible random ordering of documents."""
    return [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]


def sample_by_label(labels: DataFrame, label: int, size: int, seed: int) -> DataFrame:
    """Reproducibly sample up to ``size`` rows of :func:`get_valid_labels` with the given label."""
    return (
        labels.filter(F.col("label") == label)
        .orderBy(*seeded_random_order(seed))
        .limit(size)
    )
