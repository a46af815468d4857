"""Encode blocks of texts with the ``tokenizers`` library inside Spark tasks."""

from __future__ import annotations

import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from waybill.llm.blocks import binary_array, sizes_to_offsets, to_utf8_buffers

# The per-task cache of words and their token ids is cleared when its estimated size exceeds this.
_MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 130

_WORDS_PER_CALL = 512

# A word ends before a space or line feed, and before a full stop or comma that follows a letter.
_WORD_END = re.compile(r"[ \n.,]")

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def get_token_dtype(tokenizer: Tokenizer, end_id: int) -> np.dtype:
    """Return the smallest little-endian unsigned dtype (16 or 32 bits) that fits every token id."""
    return np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    )


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    Byte-level BPE never merges across words, and most words in a corpus recur. For these
    tokenizers, each distinct word is encoded once per task and then cached, which is several times
    faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(
        self, tokenizer_json: str, dtype: np.dtype, parse_special_tokens: bool
    ) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not parse_special_tokens
        self._dtype = dtype
        self._by_words = _can_encode_by_word(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_words:
            ids = self._ids(texts.to_pylist())
            sizes = np.array([len(token_ids) for token_ids in ids])
            return np.fromiter(chain.from_iterable(ids), self._dtype), sizes_to_offsets(
                sizes
            )

        data, offsets = to_utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._look_up(words.dictionary.to_numpy(False).tolist()), pa.binary()
        )
        ids, word_offsets = to_utf8_buffers(encoded.take(words.indices))
        text_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)] // self._dtype.itemsize
        )
        return ids.view(self._dtype), text_offsets

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Return packed token ids for the given distinct words, encoding and caching any misses."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        packed_ids = list(map(self._known.get, words))
        miss_idx = [i for i, ids in enumerate(packed_ids) if ids is None]
        uncached = [words[i] for i in miss_idx]
        for i, word, ids in zip(
            miss_idx, uncached, self._encode_words(uncached), strict=True
        ):
            packed_ids[i] = self._known[word] = ids
        return packed_ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode() for word in words]
        chunks = [
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        ]
        ids = np.fromiter(
            chain.from_iterable(self._ids(chunks, is_pretokenized=True)), self._dtype
        )
        # Tokens cover each word byte for byte, so cumulative lengths locate its first token.
        word_offsets = sizes_to_offsets(
            np.array([len(word) for word in words], np.int64)
        )
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        packed = ids.tobytes()
        self._known_bytes += (
            len(packed) + int(word_offsets[-1]) + _CACHE_ENTRY_BYTES * len(words)
        )
        return [
            packed[a:b]
            for a, b in pairwise((id_offsets * self._dtype.itemsize).tolist())
        ]

    def _ids(self, inputs: list, is_pretokenized: bool = False) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return [
            encode([seq], is_pretokenized, add_special_tokens=False)[0].ids
            for seq in inputs
        ]


def _can_encode_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            added_token.content.isascii()
            and not _WORD_END.search(added_token.content)
            and not (
                added_token.lstrip or added_token.rstrip or added_token.single_word
            )
            for added_token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level regex always splits, plus all text boundaries."""
    prev_byte, byte = data[:-1], data[1:]
    after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((byte == ord(" ")) | (byte == ord("\n"))) & (prev_byte > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (prev_byte >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[1:-1] |= ((byte == ord(".")) | (byte == ord(","))) & after_letter
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
