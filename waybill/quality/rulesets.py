"""Data quality rulesets that certify output tables independently of validation."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import (
    INCIDENT_STATUSES,
    INGEST_DATE,
    ORDERS,
    SERVICE_LEVELS,
    SHIPMENTS,
    STATUSES,
    Entity,
)
from waybill.functions.parsing import in_list_sql, parse_sql
from waybill.operators.checks import (
    Check,
    Unique,
    evaluate,
    is_complete,
    is_unique,
    values_above,
    values_in,
    with_quality_score,
)
from waybill.operators.dedup import latest_per_key
from waybill.operators.frames import union_entity_reports, union_with_label
from waybill.plans import star
from waybill.plans.lake import open_layers
from waybill.plans.layers import Layers
from waybill.sources.scratch import write_and_read_back

logger = logging.getLogger(__name__)

ORDER_RULES = (
    is_complete("order_id"),
    is_unique("order_id"),
    is_complete("customer_id"),
    is_complete("order_ts"),
    values_in("service_level", SERVICE_LEVELS),
    values_above("total_weight_kg", 0),
    values_above("num_packages", 0),
)

SHIPMENT_RULES = (
    is_complete("shipment_id"),
    is_unique("shipment_id"),
    is_complete("order_id"),
    is_complete("route_id"),
    values_in("status", STATUSES),
    values_above("cost_eur", 0),
)

RULESETS = {ORDERS: ORDER_RULES, SHIPMENTS: SHIPMENT_RULES}

STAR_INVARIANTS = {
    star.DIM_WAREHOUSE: (
        Unique("warehouse_key_unique", ("warehouse_id", INGEST_DATE)),
    ),
    star.DIM_ROUTE: (
        Unique("route_key_unique", ("route_id", INGEST_DATE)),
        Check("origin_city_filled", "origin_city IS NULL"),
    ),
    star.FACT_SHIPMENTS: (
        Check(
            "measures_need_delivery",
            "actual_delivery_ts IS NULL AND NOT (on_time IS NULL AND delivery_delay_hours IS NULL)",
        ),
        Check("on_time_matches_delay", "on_time != (delivery_delay_hours <= 0)"),
        Check(
            "incident_matches_status",
            f"is_incident AND (status IN {in_list_sql(INCIDENT_STATUSES)}) IS NOT TRUE",
        ),
        Check("keys_filled", "shipment_id IS NULL OR order_id IS NULL"),
    ),
}


def certify_layers(
    layers: Layers,
    entity: Entity,
    rules: Sequence[Check | Unique],
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate rules on an entity's 'raw', 'processed' and 'current' rows, and write the results.

    A layer is ``certified`` only if it passes every rule. Raw rows are parsed first, so missing and
    unparseable values are null. Uniqueness is checked across all dates: a key that is resent on a
    later date fails the check in the processed layer, but never among the current rows.
    """
    processed_df = layers.processed(entity)
    tables = {
        "raw": _read_typed_raw(layers, entity),
        "processed": processed_df,
        "current": latest_per_key(processed_df, [entity.key]),
    }
    results_df = union_with_label(
        "layer", {name: evaluate(df, rules) for name, df in tables.items()}
    )
    results_df = with_quality_score(
        results_df.withColumnRenamed("name", "rule_name"), "layer"
    )
    results_df = write_and_read_back(
        results_df.withColumn("certified", F.col("score") == 1), output_dir
    )
    for layer, certified in sorted(
        set(results_df.select("layer", "certified").collect())
    ):
        logger.info(
            "%s %s: %s",
            layer,
            entity.name,
            "certified" if certified else "not certified",
        )
    return results_df


def quality_ruleset_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check orders against ``ORDER_RULES``, before and after validation."""
    return certify_layers(
        open_layers(spark, data_dir), ORDERS, ORDER_RULES, output_dir
    ).drop("certified")


def quality_ruleset_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check shipments against ``SHIPMENT_RULES``, before and after validation."""
    layers = open_layers(spark, data_dir)
    return certify_layers(layers, SHIPMENTS, SHIPMENT_RULES, output_dir).drop(
        "certified"
    )


def daily_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ingest date separately against both rulesets, before and after validation.

    The raw scores show when a sender's data quality changed. Processed keys are unique within a
    date, so a processed score below 1 means that the lake's own data is corrupt for that date.
    """
    layers = open_layers(spark, data_dir)

    def evaluate_entity(entity: Entity) -> DataFrame:
        tables = {
            "raw": _read_typed_raw(layers, entity),
            "processed": layers.processed(entity),
        }
        evaluate_daily = partial(evaluate, checks=RULESETS[entity], by=[INGEST_DATE])
        return union_with_label(
            "layer", {name: evaluate_daily(df) for name, df in tables.items()}
        )

    results_df = union_entity_reports(evaluate_entity, RULESETS).withColumnRenamed(
        "name", "rule_name"
    )
    return with_quality_score(results_df, "entity", "layer", INGEST_DATE)


def find_star_schema_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check the three curated tables, keyed by name, against ``STAR_INVARIANTS``."""
    results_by_table = {
        name: evaluate(tables[name], checks) for name, checks in STAR_INVARIANTS.items()
    }
    return union_with_label("table_name", results_by_table).withColumnsRenamed(
        {"name": "check_name", "failing_rows": "violations"}
    )


def star_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_star_schema_violations` on the curated layer; no violations are expected."""
    return find_star_schema_violations(open_layers(spark, data_dir).curated())


def build_contract_checks(entity: Entity) -> list[Check | Unique]:
    """Build checks on an entity's typed, processed rows from its data contract."""
    checks = [Unique(f"unique:{entity.key}", (entity.key, INGEST_DATE))]
    for field in entity.fields:
        name = field.name
        if field.required:
            checks.append(is_complete(name))
        if field.values:
            checks.append(values_in(name, field.values))
        if field.above is not None:
            checks.append(values_above(name, field.above))
        if field.at_most is not None:
            checks.append(Check(f"limit:{name}", f"{name} > {field.at_most}"))
        if field.after:
            checks.append(Check(f"order:{name}", f"{name} <= {field.after}"))
    return checks


def processed_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the processed layer still meets the contract, e.g. after a replay or a repair."""
    layers = open_layers(spark, data_dir)
    results_df = union_entity_reports(
        lambda entity: evaluate(layers.processed(entity), build_contract_checks(entity))
    )
    return results_df.withColumnsRenamed(
        {"name": "check_name", "failing_rows": "violations"}
    )


def _read_typed_raw(layers: Layers, entity: Entity) -> DataFrame:
    parse_exprs = (
        f"{parse_sql(field.name, field.type)} AS {field.name}"
        for field in entity.fields
    )
    return layers.raw(entity).selectExpr(*parse_exprs, INGEST_DATE)
