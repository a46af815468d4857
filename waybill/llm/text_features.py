"""Surface-level text features for quality filtering in any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.llm.blocks import (
    Spans,
    is_space,
    list_array,
    parent_indices,
    span_hashes,
    split,
    count_pairs,
    iter_text_blocks,
    to_utf8_buffers,
)

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}

FEATURES = (
    *_CHARACTER_CLASSES,
    "one_byte_words",
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_words",
    "commonest_word",
    "repeated_lines",
    "commonest_line",
    "brevity",
)

# Added to every denominator to avoid extreme ratios for very short texts.
_SMOOTHING = 20


def text_features(text: Column) -> Column:
    """Compute a full text's ``FEATURES`` as an array of ratios in [0, 1]. Null counts as empty."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})])
        values = np.concatenate(
            [np.zeros(0), *(_compute_features(b["text"]).ravel() for b in blocks)]
        )
        return list_array(values, len(FEATURES) * np.arange(len(texts) + 1))

    return features(text)


def _compute_features(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffers(texts)
    words = split(data, offsets, ~is_space(data))
    lines = split(data, offsets, data != ord("\n"))
    hashes = span_hashes(words)
    text_idx = parent_indices(words.offsets)
    lengths = words.ends - words.starts
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    word_masks = (
        lengths == 1,
        (lengths > 1) & (lengths <= 3),
        lengths > 20,
        repeats_previous,
    )

    word_counts = [
        np.bincount(text_idx[mask], minlength=len(texts)) for mask in word_masks
    ]
    groups = [
        (_character_counts(data, offsets), offsets),
        ([*word_counts, *_repetition_counts(words, hashes)], words.offsets),
        (_repetition_counts(lines, span_hashes(lines)), lines.offsets),
        ([np.full(len(texts), _SMOOTHING)], words.offsets),
    ]
    return np.column_stack(
        [
            count / (np.diff(bounds) + _SMOOTHING)
            for counts, bounds in groups
            for count in counts
        ]
    )


def _character_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    histograms = np.bincount(
        parent_indices(offsets) << 8 | data, minlength=(len(offsets) - 1) << 8
    )
    histograms = histograms.reshape(-1, 256)
    return np.array(
        [
            histograms[:, list(chars.encode())].sum(1)
            for chars in _CHARACTER_CLASSES.values()
        ]
    )


def _repetition_counts(spans: Spans, hashes: np.ndarray) -> list[np.ndarray]:
    """Return each text's duplicate span count and the repeat count of its most frequent span."""
    n_texts = len(spans.offsets) - 1
    text_idx, _, counts = count_pairs(parent_indices(spans.offsets), hashes >> 32)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_idx, counts - 1)
    return [np.bincount(text_idx, counts - 1, n_texts), max_repeats]
