"""MinHash signatures and exact Jaccard comparison for word shingle sets.

Texts are split into words on ASCII whitespace, with only A-Z lowercased. A text's shingle set
contains its distinct sequences of ``width`` words. A shorter text yields a single shingle of all
its words, and a blank text yields none.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.blocks import (
    GOLDEN_RATIO_64,
    Spans,
    is_space,
    sizes_to_offsets,
    parent_indices,
    local_positions,
    run_offsets,
    splitmix64_finalize,
    span_bytes,
    span_hashes,
    split,
    count_pairs,
    to_utf8_buffers,
)

# Number of 16-bit MinHash values per signature.
SIGNATURE_LENGTH = 128


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles and the per-text offsets."""
    words = _split_words(texts)
    hashes, offsets = _build_shingles(
        span_hashes(words), words.offsets, width, _hash_pairs
    )
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        hashes[start:end].sort()
    distinct_idx = run_offsets(parent_indices(offsets), hashes)[:-1]
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def compute_signatures(
    texts: pa.Array, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set size and MinHash signature (``SIGNATURE_LENGTH`` values)."""
    hashes, offsets = shingle_sets(texts, width)
    hashes32 = (hashes >> 32).astype(np.uint32)

    sizes = np.diff(offsets)
    non_empty_idx = np.flatnonzero(sizes)
    signatures = np.zeros((len(texts), SIGNATURE_LENGTH), np.uint16)
    permutations = np.random.default_rng(seed).integers(
        2**32, size=(SIGNATURE_LENGTH, 2), dtype=np.uint32
    )
    permuted = np.empty_like(hashes32)
    for position, (multiplier, increment) in enumerate(permutations):
        np.multiply(hashes32, multiplier | 1, out=permuted)
        permuted += increment
        min_hashes = np.minimum.reduceat(permuted, offsets[non_empty_idx])
        signatures[non_empty_idx, position] = (min_hashes * GOLDEN_RATIO_64) >> 48
    return sizes, signatures


def merge_similar_classes(
    texts: pa.Array, class_ids: np.ndarray, width: int, threshold: Fraction
) -> np.ndarray:
    """Merge the classes of any two texts whose Jaccard similarity is at least ``threshold``.

    Returns the minimum class id in each text's connected component. Shingles are dictionary-encoded
    rather than hashed, so the comparison is exact. Pairs within a class need no comparison, so a
    cluster of near-duplicates takes a single pass.
    """
    words = _split_words(texts)
    encoded, offsets = _build_shingles(
        _dictionary_encode(span_bytes(words)), words.offsets, width, _encode_pairs
    )
    text_idx, shingle_ids, _ = count_pairs(parent_indices(offsets), encoded)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    sizes = np.diff(offsets)
    vocab_size = int(shingle_ids.max()) + 1

    class_ids = class_ids.copy()
    unvisited = np.ones(len(texts), bool)
    while True:
        # Every pair left to compare has a member outside the largest class, so probe only those.
        labels, counts = np.unique(class_ids[unvisited], return_counts=True)
        if len(labels) == 1:
            return class_ids
        probe = np.flatnonzero(unvisited & (class_ids != labels[counts.argmax()]))[0]
        unvisited[probe] = False
        in_probe = np.zeros(vocab_size, np.int32)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = 1
        intersection = np.add.reduceat(
            in_probe[shingle_ids], offsets[:-1], dtype=np.int32
        ).astype(np.int64)
        union = sizes + sizes[probe] - intersection
        matched_ids = class_ids[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        class_ids[np.isin(class_ids, matched_ids)] = matched_ids.min()


def _split_words(texts: pa.Array) -> Spans:
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    return split(data, offsets, ~is_space(data))


def _build_shingles(
    words: np.ndarray,
    offsets: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each sliding window of words to one value, zero-padding texts that are too short."""
    word_counts = np.diff(offsets)
    shingle_offsets = sizes_to_offsets(
        np.maximum(word_counts - width + 1, word_counts > 0)
    )
    text_idx = parent_indices(shingle_offsets)
    starts = offsets[text_idx] + local_positions(shingle_offsets)
    text_ends = offsets[text_idx + 1]
    padded = np.pad(words, (0, width))
    shingles = padded[starts]
    for step in range(1, width):
        shingles = combine(
            shingles, padded[starts + step] * (starts + step < text_ends)
        )
    return shingles, shingle_offsets


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64_finalize(left * GOLDEN_RATIO_64 + right)


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _dictionary_encode(pa.array(left << 32 | right))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Map each distinct value to an integer id, starting at 1."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
