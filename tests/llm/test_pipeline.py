"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import get_broadcast_columns, get_physical_plan
from tests.llm.corpora import documents, generate_text, save
from waybill.llm.token_files import read_token_files
from waybill.operators.frames import create_literal_df
from waybill.sources import storage
from waybill.sources.scratch import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_TEXT = generate_text(30, "item")

# "zqxwv" is a synthetic placeholder for a toxic term.
TOXIC_DOCS = [
    (n, f"{generate_text(40, n)} zqxwv zqxwv", "en", "src0") for n in range(40)
]
CLEAN_DOCS = [
    (n, generate_text(100, n), "en", "src0" if n > 45 else "src15")
    for n in range(40, 140)
]
NEAR_DUPLICATE_DOC = (200, generate_text(99, 50), "en", "src0")
CONTAMINATED_DOC = (201, f"{generate_text(50, 'leak')} {BENCHMARK_TEXT}", "en", "src0")
BLANK_DOCS = [(202, None, None, None), (203, "", "en", "src0")]
LONG_DOC = (204, generate_text(20_000, "long"), None, None)
NULL_ID_DOC = (None, generate_text(50, "no id"), "en", "src0")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n < len(TOXIC_DOCS))) for n in range(140)]
    save(documents(spark, labels, "doc_id long, toxic int"), data_dir, "labels")
    save(
        documents(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"),
        data_dir,
        "benchmark",
    )
    rows = [
        *TOXIC_DOCS,
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        NEAR_DUPLICATE_DOC,
        CONTAMINATED_DOC,
        *BLANK_DOCS,
        LONG_DOC,
        NULL_ID_DOC,
    ]
    return save(documents(spark, rows, DOCS_SCHEMA), data_dir, "documents")


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *preprocessing_stages, (_, tokenize) = corpus_pipeline.STAGES
    schema, stage_outputs = docs_df.schema, {}
    for name, stage in preprocessing_stages:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.schema == schema
        stage_outputs[name] = Counter(row[:4] for row in docs_df.collect())

    valid_docs = [*CLEAN_DOCS, *BLANK_DOCS, LONG_DOC]
    assert stage_outputs["toxicity"] == Counter(
        [*valid_docs, CONTAMINATED_DOC, NEAR_DUPLICATE_DOC, CLEAN_DOCS[0], NULL_ID_DOC]
    )
    assert stage_outputs["near_dedup"] == Counter([*valid_docs, CONTAMINATED_DOC])
    assert stage_outputs["decontamination"] == Counter(valid_docs)
    assert set(stage_outputs["mixing"]) <= {*CLEAN_DOCS, LONG_DOC}
    assert [
        stage_outputs["mixing"][row] for row in CLEAN_DOCS if row[3] == "src15"
    ] == [2] * 6

    tokenized_rows = tokenize(spark, docs_df, corpus_dir).orderBy("start").collect()
    assert [row.doc_id for row in tokenized_rows] == sorted(
        row[0] for row in stage_outputs["mixing"].elements()
    )


def test_intermediate_output_is_deleted_after_next_stage_is_materialized(
    spark, corpus_dir, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def spy_stage(spark, docs_df, *_):
        input_paths.append(docs_df.inputFiles()[0])
        exists_by_stage.append([storage.exists(spark, path) for path in input_paths])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("watch", spy_stage)] * 4)
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [storage.exists(spark, path) for path in input_paths] == [
        True,
        False,
        False,
        False,
    ]
    assert result_df.count() == spark.read.parquet(input_paths[0]).count()


def test_empty_corpus_produces_empty_token_files(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        save(
            spark.read.parquet(f"{corpus_dir}/{name}.parquet").limit(0), tmp_path, name
        )
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens")).isEmpty()
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()


def test_removes_near_duplicates_without_broadcasting_documents(spark, written_plans):
    duplicates = [(n, NEAR_DUPLICATE_DOC[1], "en", "src0") for n in range(200, 3000)]
    docs_df = materialize(
        create_literal_df(spark, [CLEAN_DOCS[10], *duplicates], DOCS_SCHEMA).coalesce(1)
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, docs_df, "")
    assert list(map(tuple, deduplicated_df.collect())) == [CLEAN_DOCS[10]]
    assert not get_broadcast_columns(get_physical_plan(deduplicated_df))
    assert not get_broadcast_columns(*written_plans) & {"node", "signature", "text"}
