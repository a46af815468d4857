"""Tests that token files contain exactly the token IDs produced by tokenizing each full text."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_text
from waybill.llm.queries import EOS_TOKEN_ID, read_table, token_output
from waybill.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from waybill.llm.tokenizing import Encoder

SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [*SPACES, *"      \n\n..,,'aZé7!𝄞᠎", "'s", "'ll", "the", "<|endoftext|>"]


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def make_reference_encoder(
    name: str = DEFAULT_TOKENIZER, parse_special_tokens: bool = False
):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = not parse_special_tokens
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("parse_special_tokens", [False, True])
def test_per_word_encoding_matches_full_text_encoding(parse_special_tokens):
    encoder = Encoder(
        tokenizer_file().read_text("utf-8"), np.dtype("<u2"), parse_special_tokens
    )
    reference_encoder = make_reference_encoder(
        parse_special_tokens=parse_special_tokens
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
            map(reference_encoder, texts)
        )

    assert_matches_reference()


@pytest.mark.parametrize(
    ("name", "end_id", "id_bytes"),
    [(DEFAULT_TOKENIZER, 2, 2), ("word_bpe_49k.json", 70_000, 4)],
)
def test_token_files_can_be_memory_mapped_and_read_back(
    spark, tmp_path, name, end_id, id_bytes
):
    rows = [(-5, None), (0, ""), (1, "a tie"), (1, "b tie"), (1, "b tie")]
    rows += [
        (2, generate_text(30_000, "long")),
        *((n, f"text {n}") for n in range(3, 9000)),
    ]
    output_dir = tmp_path / "tokens"
    docs_df = documents(spark, [*reversed(rows), (None, "no id")])
    manifest_df = write_token_files(
        docs_df, str(output_dir), end_id, str(tokenizer_file(name)), shards=2
    )

    reference_encoder = make_reference_encoder(name)
    expected = [[*reference_encoder(text), end_id] for _, text in rows]
    starts = [0, *accumulate(map(len, expected))]
    assert manifest_df.count() == 2
    for shard in manifest_df.collect():
        doc_slice = slice(shard.doc_base, shard.doc_base + shard.n_docs)
        ids = np.memmap(output_dir / f"{shard.shard}.tokens", f"<u{id_bytes}", "r")
        offsets = np.memmap(output_dir / f"{shard.shard}.offsets", "<u8", "r").tolist()
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == expected[doc_slice]
        assert [shard.token_base + offset for offset in offsets[:-1]] == starts[
            doc_slice
        ]

    assert sorted(read_token_files(spark, str(output_dir)).collect()) == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), end_id)


def test_job_outputs_every_sample_document(spark, sample_dir):
    reference_encoder = make_reference_encoder()
    start = 0
    expected = []
    for row in read_table(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = np.array([*reference_encoder(row.text), EOS_TOKEN_ID], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_output(spark, sample_dir).collect()) == expected


def test_empty_input_produces_empty_manifest(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
