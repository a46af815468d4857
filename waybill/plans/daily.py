"""Orchestrate the load, validate and curate stages for daily runs, restarts and backfills."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE, WAREHOUSES, Entity
from waybill.operators.rules import STANDARD_VALIDATION, ValidationOptions
from waybill.plans.curate import STAR_ENTITIES, curate_dates, compute_curated_totals
from waybill.plans.journal import (
    CURATE,
    FAILED,
    NEXT_STAGE,
    LOAD,
    STAGES,
    SUCCEEDED,
    VALIDATE,
    InputNotReady,
)
from waybill.plans.lake import Lake
from waybill.plans.load import list_landing_dates, load_dates, restore_lake_from_archive
from waybill.plans.star import SOURCE_ENTITIES
from waybill.plans.validate import validate_dates
from waybill.sources.dated_table import DatedTable, folder_dates
from waybill.sources.landing import IncompleteDelivery, missing_entities
from waybill.sources.raw import list_ingest_dates

logger = logging.getLogger(__name__)

_ROW_COUNT_COLUMNS = (
    "raw_rows",
    "duplicates_removed",
    "quarantined_rows",
    "valid_rows",
)


def require_input(lake: Lake, stage: str, dates: Collection[date]) -> None:
    """Raise :class:`InputNotReady` unless a stage can run standalone for all the given dates.

    A stage overwrites its date partitions from whatever input exists. Without this check it could
    publish partial input, or empty a valid partition whose input has expired.
    """
    pending_stages = lake.journal.due_stages()
    if stage == LOAD:
        input_dates = list_landing_dates(lake)
    elif stage == VALIDATE:
        input_dates = list_ingest_dates(lake.spark, lake.raw_dir, lake.entities)
    else:
        input_dates = [
            *pending_stages,
            *folder_dates(lake.spark, lake.processed(WAREHOUSES).folder),
        ]
    upstream_stages = STAGES[: STAGES.index(stage)]
    blocked_dates = [
        str(day)
        for day in sorted(dates)
        if day not in input_dates or pending_stages.get(day) in upstream_stages
    ]
    if blocked_dates:
        raise InputNotReady(
            f"{stage} has no finished input for {', '.join(blocked_dates)}"
        )


def run_date(lake: Lake, day: date, **kwargs) -> bool:
    """Process one date from landing files to the star schema, and return whether it succeeded."""
    return not run_dates(lake, [day], **kwargs)


def run_dates(
    lake: Lake,
    dates: Collection[date],
    *,
    resume: bool = False,
    batch_id: str | None = None,
    options: ValidationOptions = STANDARD_VALIDATION,
) -> dict[date, str]:
    """Process dates from landing files to the star schema. A date stops at its first failed stage.

    Each stage reads only the completed output of the previous stage, and processes all pending
    dates in one batch. A failure on one date does not block the others.

    Args:
        resume: Resume each date from the stage recorded in the journal, and skip completed dates.
            Stages overwrite whole date partitions, so rerunning an interrupted stage is safe.

    Returns:
        The stage at which each unfinished date failed; empty if all succeeded.
    """
    stages = {
        LOAD: partial(load_dates, lake, batch_id=batch_id),
        VALIDATE: partial(validate_dates, lake, options=options),
        CURATE: partial(curate_dates, lake),
    }
    recorded_stages = lake.journal.due_stages() if resume else {}
    pending_stages = {day: recorded_stages.get(day, LOAD) for day in sorted(dates)}
    for stage, run_stage in stages.items():
        ready_dates = [
            day
            for day, pending_stage in pending_stages.items()
            if pending_stage == stage
        ]
        if stage == LOAD:
            ready_dates = [
                day for day in ready_dates if _check_landing_complete(lake, day)
            ]
        for day in _run_isolating_failures(run_stage, ready_dates):
            pending_stages[day] = NEXT_STAGE[stage]
    return {day: stage for day, stage in pending_stages.items() if stage}


def backfill(
    lake: Lake, options: ValidationOptions = STANDARD_VALIDATION
) -> list[date]:
    """Backfill the dates that have raw rows but no complete curated output, and return them.

    Completed dates are skipped unless one of their curated partitions has gone missing. Dates whose
    load failed are also skipped: their raw data may be partial, so they need a daily run.
    """
    pending_stages = lake.journal.due_stages()
    pending_stages |= _find_stages_to_rerun(
        lake, {day for day in pending_stages if pending_stages[day] is None}
    )
    raw_dates = list_ingest_dates(lake.spark, lake.raw_dir, lake.entities)
    dates_to_validate = [
        day for day in raw_dates if pending_stages.get(day, VALIDATE) == VALIDATE
    ]
    dates_to_curate = [
        day
        for day in raw_dates
        if pending_stages.get(day, VALIDATE) in (VALIDATE, CURATE)
    ]
    if dates_to_validate:
        validate_dates(lake, dates_to_validate, options)
    if dates_to_curate:
        curate_dates(lake, dates_to_curate)
    return dates_to_curate


def summarize_run_results(lake: Lake, dates: Collection[date]) -> DataFrame:
    """Return each date's recorded status and failed stage, plus its metrics if it succeeded."""
    is_complete = (F.col("stage") == CURATE) & (F.col("status") == SUCCEEDED)
    counts = lake.counts.latest().groupBy(INGEST_DATE)
    counts = counts.agg(*(F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS))
    metrics = counts.join(compute_curated_totals(lake, dates), INGEST_DATE)
    return (
        lake.journal.latest()
        .filter(F.col(INGEST_DATE).isin(list(dates)))
        .join(metrics, INGEST_DATE, "left")
        .select(
            INGEST_DATE,
            F.when(is_complete, SUCCEEDED).otherwise(FAILED).alias("status"),
            F.when(~is_complete, F.col("stage")).alias("failed_stage"),
            *(
                F.when(is_complete, F.col(name)).alias(name)
                for name in metrics.columns[1:]
            ),
        )
    )


def daily_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every date in a landing archive through all stages, and report each date's outcome."""
    lake = restore_lake_from_archive(spark, data_dir, output_dir)
    dates = list_landing_dates(lake)
    run_dates(lake, dates)
    return summarize_run_results(lake, dates)


def _find_stages_to_rerun(lake: Lake, completed_dates: set[date]) -> dict[date, str]:
    """Return the stage to rerun for each completed date missing an expected curated partition."""
    non_empty_partitions = (
        lake.counts.latest()
        .filter("valid_rows > 0")
        .select("entity", INGEST_DATE)
        .collect()
    )

    def find_missing_dates(table: DatedTable, entity: Entity) -> set[date]:
        expected_dates = completed_dates.intersection(
            day for name, day in non_empty_partitions if name == entity.name
        )
        return expected_dates.difference(folder_dates(lake.spark, table.folder))

    sources = SOURCE_ENTITIES.items()
    missing_curated = {
        day
        for name, entity in sources
        for day in find_missing_dates(lake.curated(name), entity)
    }
    missing_processed = {
        day
        for entity in STAR_ENTITIES
        for day in find_missing_dates(lake.processed(entity), entity)
    }
    return {
        day: VALIDATE if day in missing_processed else CURATE for day in missing_curated
    }


def _check_landing_complete(lake: Lake, day: date) -> bool:
    """Return whether all entities have landed for a date. If not, record its load as failed."""
    missing = missing_entities(lake.spark, lake.landing_dir, day, lake.entities)
    if missing:
        message = str(IncompleteDelivery(day, missing))
        logger.error(message)
        lake.journal.record(LOAD, FAILED, [day], message)
    return not missing


def _run_isolating_failures(
    run_stage: Callable[[list[date]], object], dates: list[date]
) -> list[date]:
    """Run a stage and return the dates that succeeded, bisecting the batch to isolate failures."""
    if not dates:
        return []
    try:
        run_stage(dates)
    except Exception:
        logger.exception("stage failed for %s", ", ".join(map(str, dates)))
    else:
        return dates
    middle = len(dates) // 2
    return (
        _run_isolating_failures(run_stage, dates[:middle])
        + _run_isolating_failures(run_stage, dates[middle:])
        if middle
        else []
    )
