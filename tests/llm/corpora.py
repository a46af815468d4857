"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.frames import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row count place salt score kept node digest content seed shift strength label features "
    "domain budget n_tokens n_words text_hash removed new turns pieces segment"
).split()


def words(count: int, seed: object) -> list[str]:
    """Generate random lowercase words that are unique with high probability."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("bcdfghklmnprstaeiou", k=rng.randint(6, 9)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: object) -> str:
    """Generate one line of space-separated random :func:`words`."""
    return " ".join(words(word_count, seed))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns to check for name collisions with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a documents DataFrame that always includes ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(create_literal_df(spark, rows, schema).coalesce(2))


def save(df: DataFrame, output_dir: Path, table_name: str) -> str:
    """Write a DataFrame as a Parquet file in ``output_dir`` and return the directory path."""
    pq.write_table(df.toArrow(), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def collect_by_id(df: DataFrame, column: str) -> dict:
    """Collect one column into a dict keyed by ``doc_id``."""
    return dict(df.select("doc_id", column).collect())
