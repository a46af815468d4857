"""Vectorized array operations on blocks of texts, for use inside Spark tasks.

Each task splits its Arrow batches into blocks of about one megabyte, so memory usage depends on the
longest text rather than the partition size. Items from multiple texts are stored in one flat array;
``offsets`` holds the start index of each text's items, followed by the total item count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64


class Spans(NamedTuple):
    """Sorted, non-overlapping, non-empty byte ranges of a block, such as its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        block_ids = np.cumsum(sizes + _ROW_BYTES) // block_bytes
        for start, end in pairwise(run_offsets(block_ids)):
            yield batch.slice(start, end - start)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of the texts, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split(data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray) -> Spans:
    """Split each text into maximal runs of bytes where ``token_mask`` is true."""
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    continues_token = ~is_text_start
    continues_token[1:-1] &= token_mask[1:] & token_mask[:-1]
    starts = np.flatnonzero(token_mask & ~continues_token[:-1])
    ends = np.flatnonzero(token_mask & ~continues_token[1:]) + 1
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def span_bytes(spans: Spans, indices: np.ndarray | None = None) -> pa.Array:
    """Return the bytes of the spans at ``indices``, or of all spans by default."""
    boundaries = np.append(np.column_stack([spans.starts, spans.ends]), len(spans.data))
    indices = np.arange(len(spans.starts)) if indices is None else indices
    return binary_array(spans.data, boundaries).take(2 * indices)


def span_hashes(spans: Spans) -> np.ndarray:
    """Compute a 64-bit hash of each span's full contents, reading eight bytes at a time."""
    lengths = spans.ends - spans.starts
    limb_counts = (lengths + 7) >> 3
    offsets = sizes_to_offsets(limb_counts)
    positions = local_positions(offsets)
    values = sliding_uint64(spans.data)[
        np.repeat(spans.starts, limb_counts) + 8 * positions
    ]
    values[offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    sums = sizes_to_offsets(
        splitmix64_finalize(values + positions.view(np.uint64) * GOLDEN_RATIO_64),
        np.uint64,
    )
    return splitmix64_finalize(np.diff(sums[offsets]) + lengths.view(np.uint64))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte position, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the prefix sums of ``sizes``, starting at 0 and ending with the total."""
    return np.cumulative_sum(sizes, dtype=dtype, include_initial=True)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive items that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each item within its text."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def count_pairs(
    parents: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct (parent, value) pairs and their counts. Values must be below 2**32."""
    pairs = np.sort(parents.astype(np.int64) << 32 | values.astype(np.int64))
    runs = run_offsets(pairs)
    distinct = pairs[runs[:-1]]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(runs)
