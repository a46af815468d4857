"""Validation rules derived from entity definitions, and their rejection reasons."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.entities import Entity, Field
from waybill.functions.parsing import in_list_sql, is_missing_sql

MISSING = "E01"
DUPLICATE = "E02"
BROKEN_REFERENCE = "E03"
OUT_OF_RANGE = "E04"
OUT_OF_ORDER = "E05"
VALUE_NOT_ALLOWED = "E06"
UNPARSEABLE = "E07"
CONVENTION_VIOLATION = "E08"

# The last part of a reason, '<code>:<field>:<label>'. Consumers of the quarantine match on these.
REASON_LABELS = {
    MISSING: "obligatorio_vacio",
    BROKEN_REFERENCE: "fk_rota",
    OUT_OF_RANGE: "fuera_de_rango",
    OUT_OF_ORDER: "incoherencia_temporal",
    VALUE_NOT_ALLOWED: "fuera_de_enum",
    UNPARSEABLE: "no_parseable",
    CONVENTION_VIOLATION: "fuera_de_convencion",
}

REASONS = "error_reasons"
REASON_SEPARATOR = ";"


@dataclass(frozen=True)
class ValidationOptions:
    """Overrides for standard validation; all are off by default.

    Attributes:
        enforce_conventions: Reject rows that violate a field's ``convention`` (code E08).
        reject_unparseable_optionals: Reject (E07) instead of nulling an unparseable optional value.
        accept_earlier_parents: Accept a foreign key if its parent was accepted on or before the
            row's ingest date, rather than on that date only.
    """

    enforce_conventions: bool = False
    reject_unparseable_optionals: bool = False
    accept_earlier_parents: bool = False


STANDARD_VALIDATION = ValidationOptions()
STRICT_VALIDATION = ValidationOptions(
    enforce_conventions=True, reject_unparseable_optionals=True
)


@dataclass(frozen=True)
class Rule:
    """A validation rule. ``broken`` is a SQL predicate that is true on violation; null passes."""

    code: str
    field: str
    broken: str

    @property
    def reason(self) -> str:
        return f"{self.code}:{self.field}:{REASON_LABELS[self.code]}"


def typed_column_name(field: Field) -> str:
    """Return the name of the column that holds a field's typed value during validation."""
    return field.name if field.type == "string" else f"_typed_{field.name}"


def parent_match_column_name(field: Field) -> str:
    """Return the name of the column that is null when a foreign key has no matching parent."""
    return f"_parent_{field.name}"


def build_row_rules(
    entity: Entity, options: ValidationOptions = STANDARD_VALIDATION
) -> list[Rule]:
    """Build an entity's row-level rules, in the order their reasons are reported."""
    builders = [
        _build_presence_rules,
        _build_allowed_value_rules,
        _build_range_rules,
        _build_time_order_rules,
        _build_convention_rules,
    ]
    return [
        rule
        for builder in builders
        for field in entity.fields
        for rule in builder(entity, field, options)
    ]


def build_foreign_key_rule(field: Field) -> Rule:
    """Build the rule that a non-null foreign key, even an empty string, must match a parent."""
    return Rule(
        BROKEN_REFERENCE,
        field.name,
        f"{field.name} IS NOT NULL AND {parent_match_column_name(field)} IS NULL",
    )


def first_reason() -> Column:
    """Return a row's first rejection reason."""
    return F.substring_index(REASONS, REASON_SEPARATOR, 1)


def has_only_foreign_key_errors() -> Column:
    """Return whether a row has only foreign key errors. Relies on these being listed last."""
    return F.col(REASONS).startswith(BROKEN_REFERENCE)


def has_error_code(code: Column) -> Column:
    """Return whether any of a row's rejection reasons has the given code."""
    return F.array_contains(F.regexp_extract_all(REASONS, F.lit(r"(E\d\d):")), code)


def is_quarantined() -> Column:
    """Return whether a row was rejected, as opposed to valid or removed as a duplicate."""
    return ~F.col(REASONS).isin("", DUPLICATE)


def _build_presence_rules(
    entity: Entity, field: Field, options: ValidationOptions
) -> Iterator[Rule]:
    if field.required:
        yield Rule(MISSING, field.name, is_missing_sql(field.name))
    if field.type != "string" and (
        field.required or options.reject_unparseable_optionals
    ):
        yield Rule(
            UNPARSEABLE,
            field.name,
            f"{field.name} != '' AND {typed_column_name(field)} IS NULL",
        )


def _build_allowed_value_rules(
    entity: Entity, field: Field, options: ValidationOptions
) -> Iterator[Rule]:
    if field.values:
        yield Rule(
            VALUE_NOT_ALLOWED,
            field.name,
            f"{field.name} NOT IN {in_list_sql(['', *field.values])}",
        )


def _build_range_rules(
    entity: Entity, field: Field, options: ValidationOptions
) -> Iterator[Rule]:
    bounds = {"<=": field.above, ">": field.at_most}
    predicates = [
        f"{typed_column_name(field)} {op} {bound}"
        for op, bound in bounds.items()
        if bound is not None
    ]
    if predicates:
        yield Rule(OUT_OF_RANGE, field.name, " OR ".join(predicates))


def _build_time_order_rules(
    entity: Entity, field: Field, options: ValidationOptions
) -> Iterator[Rule]:
    if field.after:
        earlier_col = typed_column_name(entity.field(field.after))
        yield Rule(
            OUT_OF_ORDER, field.name, f"{typed_column_name(field)} <= {earlier_col}"
        )


def _build_convention_rules(
    entity: Entity, field: Field, options: ValidationOptions
) -> Iterator[Rule]:
    if field.convention and options.enforce_conventions:
        convention_sql = field.convention_on(typed_column_name(field))
        yield Rule(
            CONVENTION_VIOLATION,
            field.name,
            f"{field.name} != '' AND NOT ({convention_sql})",
        )
