"""Control totals over all raw string fields, used to detect data lost or altered in a copy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.entities import Entity


def null_values(entity: Entity) -> Column:
    """Count null values across all fields."""
    return _sum_over_fields(entity, "int({} IS NULL)").alias("null_values")


def all_null_rows(entity: Entity) -> Column:
    """Count rows whose fields are all null."""
    return F.count_if(F.coalesce(*entity.field_names).isNull()).alias("all_null_rows")


def empty_values(entity: Entity) -> Column:
    """Count empty strings across all fields."""
    return _sum_over_fields(entity, "int({} <=> '')").alias("empty_values")


def value_chars(entity: Entity) -> Column:
    """Count Unicode code points across all field values."""
    return _sum_over_fields(entity, "coalesce(length({}), 0L)").alias("value_chars")


def _sum_over_fields(entity: Entity, expr_template: str) -> Column:
    return F.sum(
        F.expr(" + ".join(expr_template.format(name) for name in entity.field_names))
    )
