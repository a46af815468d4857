"""Audits of validation gaps and the impact of alternative validation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import (
    DELIVERY_EVENTS,
    ENTITIES,
    INGEST_DATE,
    SHIPMENTS,
    Entity,
    Field,
)
from waybill.functions.times import hours_between
from waybill.operators.frames import union_entity_reports
from waybill.operators.rules import (
    REASONS,
    STRICT_VALIDATION,
    ValidationOptions,
    build_row_rules,
    typed_column_name,
)
from waybill.operators.validation import none_broken_sql
from waybill.plans.lake import open_layers
from waybill.plans.star import join_same_day_parent


def documented_rules_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed rows violating each convention that standard validation does not enforce."""
    layers = open_layers(spark, data_dir)

    def audit_entity(entity: Entity) -> DataFrame:
        def build_metrics_sql(field: Field) -> str:
            is_violation = f"NOT ({field.convention_on(field.name)})"
            return f"""struct(
                '{field.name}' AS field_name, count(*) AS rows_checked,
                count_if({is_violation}) AS violations,
                min(CASE WHEN {is_violation} THEN {entity.key} END) AS first_key)"""

        metrics_sql = ", ".join(
            build_metrics_sql(field) for field in entity.fields if field.convention
        )
        metrics_df = layers.processed(entity).selectExpr(
            f"array({metrics_sql}) AS outcomes"
        )
        return metrics_df.selectExpr("inline(outcomes)")

    return union_entity_reports(audit_entity)


def strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows that strict validation would reject, directly or via a rejected parent."""
    layers = open_layers(spark, data_dir)
    standard_layers = layers.revalidated()
    strict_layers = layers.revalidated(STRICT_VALIDATION)

    def build_validation_flags(entity: Entity) -> DataFrame:
        is_valid = F.col(REASONS) == ""
        meets_strict_rules = F.expr(
            none_broken_sql(build_row_rules(entity, STRICT_VALIDATION))
        )
        return _select_condition_flags(
            standard_layers.judged(entity),
            valid=is_valid,
            lost_directly=is_valid & ~meets_strict_rules,
        ).unionByName(
            _select_condition_flags(strict_layers.judged(entity), strict=is_valid),
            allowMissingColumns=True,
        )

    return _totals(union_entity_reports(build_validation_flags)).selectExpr(
        "entity",
        INGEST_DATE,
        "valid AS valid_rows",
        "strict AS strict_valid_rows",
        "lost_directly",
        "valid - strict - lost_directly AS lost_by_cascade",
    )


def validate_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would pass if foreign keys could also match earlier valid parents."""
    layers = open_layers(spark, data_dir)
    standard_layers = layers.revalidated()
    lenient_layers = layers.revalidated(ValidationOptions(accept_earlier_parents=True))

    def build_validation_flags(entity: Entity) -> DataFrame:
        is_valid = F.col(REASONS) == ""
        return _select_condition_flags(
            lenient_layers.judged(entity), accepted=is_valid, rejected=~is_valid
        ).unionByName(
            _select_condition_flags(standard_layers.judged(entity), usual=is_valid),
            allowMissingColumns=True,
        )

    return _totals(union_entity_reports(build_validation_flags)).selectExpr(
        "entity",
        INGEST_DATE,
        "accepted AS accepted_rows",
        "rejected AS rejected_rows",
        "accepted - usual AS rescued_rows",
    )


def events_outside_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events that occur before their shipment's departure or after its delivery.

    Each event is compared with the shipment record from the same ingest date.
    """
    layers = open_layers(spark, data_dir)
    bounds = ("actual_departure_ts AS departed", "actual_delivery_ts AS delivered")
    events_df = layers.candidates(DELIVERY_EVENTS)
    before_departure = F.expr("event_ts < departed")
    after_delivery = F.expr("event_ts > delivered")
    violation = (
        F.when(F.col("departed").isNull(), "not_departed")
        .when(before_departure, "before_departure")
        .when(after_delivery, "after_delivery")
    )
    hours_outside = F.when(
        before_departure, hours_between("event_ts", "departed")
    ).when(F.col("departed").isNotNull(), hours_between("delivered", "event_ts"))
    return (
        join_same_day_parent(
            events_df, "shipment_id", layers.processed(SHIPMENTS), *bounds
        )
        .select(
            "event_id",
            INGEST_DATE,
            "shipment_id",
            "event_type",
            "event_ts",
            violation.alias("violation"),
            hours_outside.alias("hours_outside"),
        )
        .filter("violation IS NOT NULL")
    )


def silent_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-empty optional values in valid rows that failed to parse and became null."""
    layers = open_layers(spark, data_dir).revalidated()

    def get_optional_typed_fields(entity: Entity) -> list[Field]:
        return [
            field
            for field in entity.fields
            if not field.required and field.type != "string"
        ]

    def find_unparseable_values(entity: Entity) -> DataFrame:
        failure_conditions = {
            field.name: f"{field.name} != '' AND {typed_column_name(field)} IS NULL"
            for field in get_optional_typed_fields(entity)
        }
        stack_args = ", ".join(
            f"'{name}', CASE WHEN {condition} THEN {name} END"
            for name, condition in failure_conditions.items()
        )
        return (
            layers.valid(entity)
            .filter(" OR ".join(failure_conditions.values()))
            .selectExpr(
                INGEST_DATE,
                f"{entity.key} AS record_key",
                f"stack({len(failure_conditions)}, {stack_args}) AS (field_name, original_text)",
            )
            .filter("original_text IS NOT NULL")
        )

    return union_entity_reports(
        find_unparseable_values, filter(get_optional_typed_fields, ENTITIES)
    )


def _select_condition_flags(df: DataFrame, **conditions: Column) -> DataFrame:
    return df.select(
        INGEST_DATE, *(condition.alias(name) for name, condition in conditions.items())
    )


def _totals(flags_df: DataFrame) -> DataFrame:
    grouped = flags_df.groupBy("entity", INGEST_DATE)
    return grouped.agg(*(F.count_if(name).alias(name) for name in flags_df.columns[2:]))
