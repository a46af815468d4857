"""List, write and copy named files in executor tasks.

Spark's writers generate their own file names and its readers skip empty files, so these helpers
are needed to deliver files under their original names. Contents are streamed rather than loaded
into memory. Each file is written to a hidden temporary path and then renamed, so failed or retried
tasks never expose a partial file. ``object_key`` is always a path relative to a root directory.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.sources import storage
from waybill.sources.scratch import temporary_folder

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 20
_CHUNKS_PER_PART = 100_000
_LISTING_SCHEMA = pa.schema([("object_key", pa.string()), ("size_bytes", pa.int64())])


def list_files(folders: DataFrame, root: str) -> DataFrame:
    """Return ``object_key`` and ``size_bytes`` for non-hidden files in each relative ``folder``."""
    task = partial(_list_task, storage.qualify_path(folders.sparkSession, root))
    return folders.select("folder").mapInArrow(
        task, "object_key string, size_bytes long"
    )


def find_files(files: DataFrame, root: str) -> DataFrame:
    """Return ``object_key`` and ``size_bytes`` for files that exist, without directory listings."""
    spark = files.sparkSession
    keys_df = files.select("object_key").repartition(
        spark.sparkContext.defaultParallelism
    )
    task = partial(_find_task, storage.qualify_path(spark, root))
    return keys_df.mapInArrow(task, "object_key string, size_bytes long")


def write_files(
    chunks: DataFrame, root: str, chunks_per_part: int = _CHUNKS_PER_PART
) -> None:
    """Write one UTF-8 file per ``object_key`` from its ``text`` chunks, ordered by ``position``.

    Positions are 1-based. A file with more than ``chunks_per_part`` chunks is split into parts that
    are sorted and written in parallel, so only the final concatenation runs in a single task.
    """
    if chunks.filter(F.col("position") > chunks_per_part).isEmpty():
        _write_single_part_files(chunks, root)
        return
    part_no = F.expr(f"(position - 1) DIV {chunks_per_part}")
    part_key = F.format_string("%s/%019d", "object_key", part_no)
    files = chunks.groupBy("object_key").agg(
        F.sort_array(F.collect_set(part_key)).alias("parts")
    )
    with temporary_folder(chunks.sparkSession) as parts_root:
        _write_single_part_files(chunks.withColumn("object_key", part_key), parts_root)
        _concatenate_files(files, parts_root, root)


def copy_files(files: DataFrame, source_root: str, target_root: str) -> None:
    """Copy each ``object_key`` from ``source_root`` to ``target_root``, byte for byte."""
    _concatenate_files(
        files.withColumn("parts", F.array("object_key")), source_root, target_root
    )


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified directory. Runs on executors."""
    return fs.FileSystem.from_uri(quote(root, safe=":/@="))


@contextmanager
def drafted(filesystem: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temp file that is renamed to ``path`` on success. Runs on executors."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        yield out
    filesystem.move(temp_path, path)


def _write_single_part_files(chunks: DataFrame, root: str) -> None:
    sorted_chunks = chunks.repartition("object_key").sortWithinPartitions(
        "object_key", "position"
    )
    task = partial(_write_task, storage.qualify_path(chunks.sparkSession, root))
    _run_arrow_task(
        sorted_chunks.select("object_key", F.col("text").cast("binary")), task
    )


def _concatenate_files(files: DataFrame, source_root: str, target_root: str) -> None:
    spark = files.sparkSession
    task = partial(
        _copy_task,
        storage.qualify_path(spark, source_root),
        storage.qualify_path(spark, target_root),
    )
    # Repartition explicitly: the file list is tiny relative to its I/O, so it would get one task.
    parts_df = files.select("object_key", "parts").repartition(
        spark.sparkContext.defaultParallelism
    )
    _run_arrow_task(parts_df, task)


def _run_arrow_task(df: DataFrame, task) -> None:
    df.mapInArrow(task, "unused int").write.format("noop").mode("append").save()


def _list_task(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = resolve_filesystem(root)
    for (folder,) in _rows(batches):
        file_infos = filesystem.get_file_info(
            fs.FileSelector(f"{base}/{folder}", allow_not_found=True)
        )
        visible_files = [
            {"object_key": f"{folder}/{info.base_name}", "size_bytes": info.size}
            for info in file_infos
            if info.is_file and not info.base_name.startswith(("_", "."))
        ]
        yield pa.RecordBatch.from_pylist(visible_files, _LISTING_SCHEMA)


def _find_task(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = resolve_filesystem(root)
    for batch in batches:
        keys = batch["object_key"].to_pylist()
        file_infos = filesystem.get_file_info([f"{base}/{key}" for key in keys])
        existing_files = [
            {"object_key": key, "size_bytes": info.size}
            for key, info in zip(keys, file_infos, strict=True)
            if info.is_file
        ]
        yield pa.RecordBatch.from_pylist(existing_files, _LISTING_SCHEMA)


def _write_task(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = resolve_filesystem(root)
    for object_key, blocks in groupby(_iter_file_blocks(batches), key=itemgetter(0)):
        _write_file_atomically(
            filesystem, base, object_key, (block for _, block in blocks)
        )
    return iter(())


def _iter_file_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield each file's concatenated chunks per batch, using Arrow to avoid a per-chunk loop."""
    for batch in batches:
        keys, chunks = batch.columns
        runs = pc.run_end_encode(keys)
        chunks_by_file = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], chunks
        )
        blocks = pc.binary_join(chunks_by_file, pa.scalar(b"", chunks.type))
        yield from zip(runs.values.to_pylist(), blocks.to_pylist(), strict=True)


def _copy_task(
    source_root: str, target_root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    source_fs, source_base = resolve_filesystem(source_root)
    target_fs, target_base = resolve_filesystem(target_root)

    def read_parts(parts: list[str]) -> Iterator[bytes]:
        for part in parts:
            with source_fs.open_input_stream(
                f"{source_base}/{part}", compression=None
            ) as stream:
                yield from iter(partial(stream.read, _BUFFER_BYTES), b"")

    for object_key, parts in _rows(batches):
        _write_file_atomically(target_fs, target_base, object_key, read_parts(parts))
    return iter(())


def _write_file_atomically(
    filesystem: fs.FileSystem, base: str, object_key: str, data: Iterable[bytes]
) -> None:
    if ".." in object_key.split("/"):
        raise ValueError(f"{object_key!r} points outside its folder")
    with drafted(filesystem, f"{base}/{object_key}") as out:
        for chunk in data:
            out.write(chunk)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)
