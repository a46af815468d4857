"""Test the shared array operations against plain Python equivalents."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from waybill.llm import blocks

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\x00é𝄞", max_size=40), min_size=2, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_are_split_within_texts_and_hashed_by_content(texts):
    data, offsets = blocks.to_utf8_buffers(pa.array(texts, pa.string())[1:])
    word_spans = blocks.split(data, offsets, ~blocks.is_space(data))
    expected = [(text or "").encode().split() for text in texts[1:]]
    word_bytes = blocks.span_bytes(word_spans)
    assert blocks.list_array(word_bytes, word_spans.offsets).to_pylist() == expected

    hashes = blocks.span_hashes(word_spans).tolist()
    word_hash_pairs = set(zip(word_bytes.to_pylist(), hashes, strict=True))
    assert len(word_hash_pairs) == len(set(hashes)) == len(set(word_bytes.to_pylist()))


def test_text_blocks_preserve_rows_and_have_bounded_size():
    batch = pa.record_batch(
        {"text": ["x" * 100] * 50 + ["y" * 5000, None] + [""] * 200}
    )
    text_blocks = list(
        blocks.iter_text_blocks([batch, batch.slice(0, 0)], block_bytes=1000)
    )
    assert pa.concat_batches(text_blocks) == batch
    assert max(len(block) for block in text_blocks) <= 16
