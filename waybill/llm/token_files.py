"""Read and write a tokenised corpus as flat binary files that a trainer can memory-map.

The output directory contains shards of consecutive documents, sorted by ascending id. All numbers
are little-endian, and the binary files have no header:

=================  ==============================================================================
``<shard>.tokens``   the token ids of all documents, as unsigned integers of ``id_bytes`` bytes
``<shard>.offsets``  unsigned 64-bit: each document's token offset in the shard, then the total
``<shard>.docs``     signed 64-bit: the id of each document
``manifest``         Parquet: ``shard``, ``id_bytes``, ``n_docs``, ``n_tokens``, and their prefix
                     sums ``doc_base`` and ``token_base``
=================  ==============================================================================

A document's global offset is its shard's base plus its local offset, so shards are written
independently and texts are tokenised once. Task retries are idempotent: they write the same bytes
to the same paths. The manifest is written last and marks the directory as complete.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waybill.llm.blocks import binary_array, list_array, run_offsets, iter_text_blocks
from waybill.llm.documents import select_id_and_text, get_shuffle_partitions, workspace
from waybill.llm.tokenizing import Encoder, get_token_dtype
from waybill.sources import storage
from waybill.sources.files import resolve_filesystem, drafted

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Use larger blocks than the default, because each distinct word is looked up once per block.
_ENCODED_BYTES = 4 << 20

_DOCS_PER_READ = 4096
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shards: int | None = None,
    parse_special_tokens: bool = False,
) -> DataFrame:
    """Tokenise documents into ``folder``, appending ``end_id`` to each, and return the manifest.

    ``tokenizer_file`` only needs to exist on the driver. It defaults to ``DEFAULT_TOKENIZER`` in
    the directory given by the ``TOKENIZER_DIR`` environment variable. Special token strings are
    encoded as plain text unless ``parse_special_tokens`` is set. Spark chooses the number of
    ``shards`` if none is given. Raises ``FileExistsError`` if ``folder`` already exists.

    A null or empty text yields only ``end_id``, and texts are never truncated. Rows with a null id
    are dropped. Rows with duplicate ids are all written, ordered by text. Extra columns are
    ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    tokenizer_file = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = get_token_dtype(Tokenizer.from_str(tokenizer_json), end_id)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (tokenizer_json, dtype, parse_special_tokens)
    )

    texts = select_id_and_text(docs)
    partitioned = texts.repartitionByRange(*([shards] if shards else []), "doc_id")
    shard_stats = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(
            _write_shard,
            storage.qualify_path(spark, folder),
            tokenizer_broadcast,
            end_id,
        ),
        "shard string, n_docs long, n_tokens long",
    )
    shard_window = Window.orderBy("shard")
    with workspace(spark) as stage:
        stage(shard_stats).select(
            "shard",
            F.lit(dtype.itemsize).alias("id_bytes"),
            "n_docs",
            "n_tokens",
            (F.sum("n_docs").over(shard_window) - F.col("n_docs")).alias("doc_base"),
            (F.sum("n_tokens").over(shard_window) - F.col("n_tokens")).alias(
                "token_base"
            ),
        ).write.parquet(f"{folder}/manifest")
    tokenizer_broadcast.unpersist()
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, binary data of little-endian unsigned 32-bit integers.
    """
    ranges = spark.read.parquet(f"{folder}/manifest").select(
        "shard",
        "id_bytes",
        "token_base",
        "n_docs",
        F.explode(
            F.sequence(F.lit(0), F.col("n_docs") - 1, F.lit(_DOCS_PER_READ))
        ).alias("first"),
    )
    return ranges.repartition(get_shuffle_partitions(spark)).mapInArrow(
        partial(_read_ranges, storage.qualify_path(spark, folder), packed),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


def _write_shard(
    folder: str, tokenizer: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = iter_text_blocks(batches, _ENCODED_BYTES)
    if (first_block := next(blocks, None)) is None:
        return
    encoder = Encoder(*tokenizer.value)
    filesystem, base_path = resolve_filesystem(folder)
    shard = f"shard-{TaskContext.get().partitionId():010d}"
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(drafted(filesystem, f"{base_path}/{shard}.{kind}"))
            for kind in ("tokens", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for block in chain([first_block], blocks):
            ids, offsets = encoder.encode(block["text"])
            tokens_file.write(np.insert(ids, offsets[1:], end_id))
            offsets_file.write(
                (n_tokens + offsets + np.arange(len(offsets)))[1:].astype("<u8")
            )
            docs_file.write(block["doc_id"].to_numpy().astype("<i8"))
            n_docs += len(block)
            n_tokens += len(ids) + len(block)
    yield pa.record_batch(
        {"shard": [shard], "n_docs": [n_docs], "n_tokens": [n_tokens]}
    )


def _read_ranges(
    folder: str, packed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        filesystem = fs.LocalFileSystem(use_mmap=True)
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        read = partial(_read_numbers, filesystem, f"{base_path}/{row['shard']}")
        start = row["first"]
        end = min(row["first"] + _DOCS_PER_READ, row["n_docs"])
        doc_ids = read("docs", "<i8", start, end)
        offsets = read("offsets", "<u8", start, end + 1).astype(np.int64)
        for low, high in pairwise(run_offsets(offsets[1:] // _TOKENS_PER_BATCH)):
            bounds = offsets[low : high + 1]
            ids = read("tokens", f"<u{row['id_bytes']}", bounds[0], bounds[-1]).astype(
                "<i4"
            )
            local_offsets = bounds - bounds[0]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[low:high],
                    "start": row["token_base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": (
                        binary_array(ids, 4 * local_offsets)
                        if packed
                        else list_array(ids, local_offsets)
                    ),
                }
            )


def _read_numbers(
    filesystem: fs.FileSystem, shard: str, kind: str, dtype: str, start: int, end: int
) -> np.ndarray:
    """Read elements ``[start, end)`` of a shard file: memory-mapped if local, fetched if remote."""
    itemsize = np.dtype(dtype).itemsize
    with filesystem.open_input_file(f"{shard}.{kind}") as file:
        file.seek(start * itemsize)
        return np.frombuffer(
            file.read_buffer((end - start) * itemsize), dtype, end - start
        )
