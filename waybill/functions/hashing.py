"""Pseudo-random numbers hashed from row content, deterministic across retries and reordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)
