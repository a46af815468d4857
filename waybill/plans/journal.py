"""Pipeline progress per ingest date, persisted in the lake so that any later run can resume."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.entities import INGEST_DATE
from waybill.sources.control_log import ControlLog

LOAD = "landing_to_raw"
VALIDATE = "raw_to_processed"
CURATE = "processed_to_curated"
STAGES = (LOAD, VALIDATE, CURATE)
NEXT_STAGE = {LOAD: VALIDATE, VALIDATE: CURATE, CURATE: None}

STARTED = "started"
SUCCEEDED = "succeeded"
FAILED = "failed"
HELD = "held"


class InputNotReady(RuntimeError):
    """Raised when a job's input is missing or still being written."""


class RunJournal:
    """Tracks the latest stage and status of each ingest date.

    Only the latest entry is used. Rerunning a stage therefore marks downstream stages as pending,
    and a date is recognized as complete even if it has no rows in some layer.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{INGEST_DATE} date, stage string, status string, detail string"
        self._log = ControlLog(spark, folder, schema, (INGEST_DATE,))

    def record(
        self,
        stage: str,
        status: str,
        dates: Collection[date],
        detail: str | None = None,
    ) -> None:
        """Record the status of a stage for the given dates."""
        self._log.append(
            {INGEST_DATE: day, "stage": stage, "status": status, "detail": detail}
            for day in dates
        )

    @contextmanager
    def running(self, stage: str, dates: Collection[date]) -> Iterator[None]:
        """Record a stage's start, and its success or failure when the block exits."""
        self.record(stage, STARTED, dates)
        try:
            yield
        except Exception as error:
            self.record(stage, FAILED, dates, str(error).partition("\n")[0])
            raise
        self.record(stage, SUCCEEDED, dates)

    def latest(self) -> DataFrame:
        """Return each date's latest entry: ``ingest_date``, ``stage``, ``status``, ``detail``."""
        return self._log.latest()

    def due_stages(self) -> dict[date, str | None]:
        """Map each recorded date to the next stage to run, or None if the date is complete."""
        return {
            row[INGEST_DATE]: (
                NEXT_STAGE[row.stage] if row.status == SUCCEEDED else row.stage
            )
            for row in self.latest().collect()
        }
