"""A Bloom filter stored as a table, so that its size is not limited by any one machine's memory.

This is a blocked Bloom filter: all bits for a key fall in one 64-bit word (Putze et al., "Cache-,
Hash- and Space-Efficient Bloom Filters", 2007). It is built with a ``bit_or`` per word and probed
with a join on the word index. Both partition evenly because the index is a hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.sources import storage

# These settings give a false positive rate of about 1 in 600.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 6


@dataclass(frozen=True)
class BloomFilter:
    """A Parquet-backed Bloom filter that uses a few bytes per key and has no false negatives."""

    spark: SparkSession
    folder: str

    def build(self, keys: DataFrame, column: str, expected_keys: int) -> None:
        """Build the filter from ``column`` and write it to a new folder. Duplicates are allowed."""
        num_words = expected_keys // _KEYS_PER_WORD + 1
        filter_df = _build_filter_words(keys, [column], num_words).sortWithinPartitions(
            "word_no"
        )
        filter_df.write.option("compression", "zstd").parquet(
            f"{self.folder}/words={num_words}"
        )

    def certainly_absent(self, df: DataFrame, column: str) -> DataFrame:
        """Return rows whose key is definitely absent. False positives drop a few absent keys."""
        (num_words,) = map(
            int, storage.list_partition_values(self.spark, self.folder, "words")
        )
        filter_df = self.spark.read.schema("word_no long, bits long").parquet(
            self.folder
        )
        return df.join(filter_df, _might_contain([column], num_words), "left_anti")


def _build_filter_words(
    keys: DataFrame, columns: Sequence[str], num_words: int
) -> DataFrame:
    grouped_by_word = keys.groupBy(_word_index(columns, num_words).alias("word_no"))
    return grouped_by_word.agg(F.bit_or(_bit_mask(columns)).alias("bits"))


def _might_contain(columns: Sequence[str], num_words: int) -> Column:
    mask = _bit_mask(columns)
    return (F.col("word_no") == _word_index(columns, num_words)) & (
        F.col("bits").bitwiseAND(mask) == mask
    )


def _word_index(columns: Sequence[str], num_words: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(num_words))


def _bit_mask(columns: Sequence[str]) -> Column:
    hash_sql = f"xxhash64({', '.join(columns)}, 'bits')"
    bit_positions = (
        f"int(shiftright({hash_sql}, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
