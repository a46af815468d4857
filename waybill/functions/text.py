"""Text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no SQL function for Unicode composition, but ships ICU for its collations.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_place_name(column: str) -> Column:
    """Normalize a place name to Unicode NFC, then trim and lowercase it.

    Accents are preserved, so comparisons stay accent-sensitive. Spark treats a Java call as
    non-deterministic; select this into a column before joining or grouping on it.
    """
    name = F.col(column)
    nfc_name = F.java_method(
        F.lit(_ICU_NORMALIZER), F.lit("compose"), name, F.lit(False)
    )
    has_non_ascii = F.octet_length(name) > F.length(name)
    return F.lower(F.trim(F.when(has_non_ascii, nfc_name).otherwise(name)))


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded file path reported by Spark, preserving plus signs."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)
