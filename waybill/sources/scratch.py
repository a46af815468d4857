"""Per-run scratch space in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet rather than cached on executors, so they survive
executor loss and Spark has accurate size statistics when it plans the next join. Each run creates
its own directory and never deletes anything outside it.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from waybill.session import is_local
from waybill.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_dirs: dict[tuple[str, str], str] = {}
_scratch_dirs_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp dir."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the run's scratch directory, which is deleted on application exit."""
    return f"{_get_or_create_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write a DataFrame to scratch space and read it back, truncating its lineage.

    Setting ``partition_by`` enables partition pruning for later filters on that column.
    """
    return write_and_read_back(rows, None, partition_by)


def write_and_read_back(
    rows: DataFrame, path: str | None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new directory (in scratch space by default) and read it back."""
    path = path or new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_path` and delete it when the context exits."""
    temp_dir = new_scratch_path(spark, "stage")
    try:
        yield temp_dir
    finally:
        _delete_dir(spark, temp_dir)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` variant with results bound to ``spark`` and deleted on exit."""
    with temporary_folder(spark) as staging_dir:

        def stage(rows: DataFrame) -> DataFrame:
            path = f"{staging_dir}/{uuid.uuid4().hex[:12]}"
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield stage


def make_iterative_materializer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`materialize` variant for loops; each call deletes the previous result."""
    previous_path = None

    def materialize_step(rows: DataFrame) -> DataFrame:
        nonlocal previous_path
        path = new_scratch_path(spark, "step")
        result = write_and_read_back(rows, path)
        if previous_path:
            _delete_dir(spark, previous_path)
        previous_path = path
        return result

    return materialize_step


def _delete_dir(spark: SparkSession, directory: str) -> None:
    filesystem, hadoop_path = storage.resolve(spark, directory)
    filesystem.delete(hadoop_path, True)


def _get_or_create_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _scratch_dirs_lock:
        if run_key not in _scratch_dirs:
            scratch_dir = storage.qualify_path(
                spark, f"{checkpoint_dir}/waybill-{uuid.uuid4().hex}"
            )
            filesystem, hadoop_path = storage.resolve(spark, scratch_dir)
            filesystem.mkdirs(hadoop_path)
            filesystem.deleteOnExit(hadoop_path)
            _scratch_dirs[run_key] = scratch_dir
        return _scratch_dirs[run_key]
