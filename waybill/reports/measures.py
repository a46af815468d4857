"""Shared fact table aggregates that keep metric definitions consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage rounded to one decimal, or null if ``denominator`` is 0."""
    return F.round(F.try_divide(numerator, denominator) * 100, 1)


def on_time_deliveries() -> Column:
    """Count rows delivered no later than planned."""
    return F.count_if("on_time").alias("on_time_deliveries")


def incidents() -> Column:
    """Count rows that are delayed, lost or returned."""
    return F.count_if("is_incident").alias("incidents")
