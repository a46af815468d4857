"""Helpers for evaluating a model against a baseline, using the last week as a holdout set."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import SparkSession

from waybill.sources.control_log import ControlLog

logger = logging.getLogger(__name__)

HELD_OUT_DAYS = 7


def get_holdout_start_date(last_date: date | None) -> date:
    """Return the start of the holdout period ending on the latest ingest date, or today if None."""
    return (last_date or date.today()) - timedelta(days=HELD_OUT_DAYS - 1)


def get_metrics_log(spark: SparkSession, model_dir: str) -> ControlLog:
    """Return the holdout metrics log, with ``model`` and ``baseline`` values per ``metric``."""
    schema = "metric string, model double, baseline double"
    return ControlLog(spark, f"{model_dir}/quality", schema, ("metric",))


def log_model_metrics(
    spark: SparkSession,
    model_dir: str,
    metrics: Mapping[str, tuple[float | None, float | None]],
) -> None:
    """Log and store each metric's value for the model and for the baseline."""
    records = [
        {"metric": metric, "model": model, "baseline": baseline}
        for metric, (model, baseline) in metrics.items()
    ]
    logger.info("held-out quality: %s", records)
    get_metrics_log(spark, model_dir).append(records)
