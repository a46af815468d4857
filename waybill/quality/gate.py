"""The quality gate: only dates that pass every rule reach the curated layer."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from waybill.entities import INGEST_DATE, Entity
from waybill.operators.checks import evaluate
from waybill.plans.curate import curate_dates
from waybill.plans.journal import CURATE, HELD, LOAD, VALIDATE, InputNotReady
from waybill.plans.lake import Lake
from waybill.plans.reconcile import count_by_date
from waybill.plans.star import FACT_SHIPMENTS
from waybill.quality.rulesets import RULESETS
from waybill.session import map_concurrently
from waybill.sources.control_log import ControlLog

logger = logging.getLogger(__name__)

PUBLISHED = "published"

DECISION_SCHEMA = """
    ingest_date date, orders_score double, shipments_score double, failed_rules string,
    action string, fact_rows long"""


class GateDecision(NamedTuple):
    """Quality gate result for one date. Each score is the fraction of its ruleset that passed."""

    ingest_date: date
    orders_score: float
    shipments_score: float
    failed_rules: str | None
    action: str
    fact_rows: int


def get_rule_results_log(spark: SparkSession, log_dir: str) -> ControlLog:
    """Return the log of quality gate results, keyed by run, date, entity and rule."""
    schema = f"""
        run_id string, {INGEST_DATE} date, entity string, name string, rows_checked long,
        failing_rows long"""
    return ControlLog(spark, log_dir, schema, ("run_id", INGEST_DATE, "entity", "name"))


def run_quality_gate(
    lake: Lake, dates: Collection[date], results_dir: str
) -> list[GateDecision]:
    """Check the stored orders and shipments of each unpublished date, and curate those that pass.

    Dates are evaluated independently, and an empty table passes. A failing date is held without
    blocking the others and is marked for revalidation, so no other job publishes it as is.
    Published dates are skipped.

    Raises:
        InputNotReady: If a date's validation has not finished.
    """
    dates = _get_unpublished_dates(lake, dates)
    results_by_entity = map_concurrently(
        lake.spark, partial(_evaluate_rules_by_date, lake, dates), RULESETS
    )
    run_id = uuid.uuid4().hex
    get_rule_results_log(lake.spark, results_dir).append(
        {"run_id": run_id, "entity": entity.name, **result}
        for entity, results in results_by_entity.items()
        for result in results
    )

    failed_rules = {day: {entity: [] for entity in RULESETS} for day in dates}
    for entity, results in results_by_entity.items():
        for result in results:
            if result["failing_rows"]:
                failed_rules[result[INGEST_DATE]][entity].append(result["name"])
    failure_summaries = {
        day: ",".join(sorted(sum(failed_rules[day].values(), []))) or None
        for day in dates
    }
    for day in filter(failure_summaries.get, dates):
        logger.error("holding %s back: %s", day, failure_summaries[day])
        lake.journal.record(VALIDATE, HELD, [day], failure_summaries[day])
    if passing_dates := [day for day in dates if not failure_summaries[day]]:
        curate_dates(lake, passing_dates)

    fact_counts = count_by_date({"facts": lake.curated(FACT_SHIPMENTS).read(dates)})[
        "facts"
    ]
    return [
        GateDecision(
            day,
            *(
                1 - len(failed_rules[day][entity]) / len(rules)
                for entity, rules in RULESETS.items()
            ),
            failure_summaries[day],
            HELD if failure_summaries[day] else PUBLISHED,
            fact_counts[day],
        )
        for day in dates
    ]


def _get_unpublished_dates(lake: Lake, dates: Collection[date]) -> list[date]:
    due_stages = lake.journal.due_stages()
    held_dates = {
        entry[INGEST_DATE]
        for entry in lake.journal.latest().collect()
        if entry.status == HELD
    }
    pending_dates = sorted({day for day in dates if due_stages.get(day, LOAD)})
    if unvalidated_dates := [
        str(day)
        for day in pending_dates
        if due_stages.get(day) != CURATE and day not in held_dates
    ]:
        raise InputNotReady(
            f"the gate has no validated rows for {', '.join(unvalidated_dates)}"
        )
    return pending_dates


def _evaluate_rules_by_date(
    lake: Lake, dates: list[date], entity: Entity
) -> list[dict]:
    """Return one result per date and rule, including dates with no rows."""
    results_df = evaluate(
        lake.processed(entity).read(dates), RULESETS[entity], by=[INGEST_DATE]
    )
    counts = {(row[INGEST_DATE], row["name"]): row[2:] for row in results_df.collect()}
    return [
        dict(
            zip(
                results_df.columns,
                (day, rule.name, *counts.get((day, rule.name), (0, 0))),
                strict=True,
            )
        )
        for day in dates
        for rule in RULESETS[entity]
    ]
