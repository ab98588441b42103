"""Tests for the corpus pipeline on documents with injected defects. The toxic word is made up."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    table,
    add_extra_columns,
)
from tests.llm.plain import library_encoding
from tests.support.compare import assert_same_rows
from tests.support.faults import stop_before_publishing
from weekone.llm.pipeline import tokenize
from weekone.scratch import materialize

FOOTER = prose(8, 1000)
ITEM = prose(30, 1001)
ARTICLE = prose(200, 1002)


def make_document(doc_id: int | None, text: str | None) -> tuple:
    source = None if doc_id is None else f"site {doc_id % 20}"
    return doc_id, text, "en", source, text and len(text) or 0


CLEAN_DOCS = [make_document(n, prose(40, n)) for n in range(200, 400)]
TOXIC_DOCS = [make_document(n, f"{prose(40, n)} grubnak") for n in range(100, 140)]
DOCS_WITH_FOOTER = [
    make_document(n, f"{prose(40, n)}\n{FOOTER}") for n in range(40, 60)
]
SYNDICATED_DOCS = [make_document(n, prose(90, 1003)) for n in range(60, 80)]
NEAR_DUPLICATE_DOCS = [
    make_document(n, replace_random_words(ARTICLE, 1, n)) for n in range(80, 84)
]
CONTAMINATED_DOCS = [make_document(90, f"{prose(50, 90)} {ITEM}")]
EDGE_CASE_DOCS = [
    *(make_document(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (None, "no id", None, None, None),
]

RAW_DOCS = [
    *CLEAN_DOCS,
    CLEAN_DOCS[0],
    *TOXIC_DOCS,
    *DOCS_WITH_FOOTER,
    *SYNDICATED_DOCS,
    *NEAR_DUPLICATE_DOCS,
    *CONTAMINATED_DOCS,
    *EDGE_CASE_DOCS,
]
FOOTER_DEDUPED_DOCS = [
    DOCS_WITH_FOOTER[0],
    *(make_document(n, prose(40, n)) for n in range(41, 60)),
]
EXPECTED_DOCS = [
    *CLEAN_DOCS,
    *FOOTER_DEDUPED_DOCS,
    SYNDICATED_DOCS[0],
    NEAR_DUPLICATE_DOCS[0],
    *EDGE_CASE_DOCS,
]
EXPECTED_DOCS_BY_STAGE = [
    [row for row in RAW_DOCS if row not in TOXIC_DOCS],
    [*EXPECTED_DOCS, *CONTAMINATED_DOCS, *NEAR_DUPLICATE_DOCS[1:], CLEAN_DOCS[0]],
    [*EXPECTED_DOCS, *CONTAMINATED_DOCS],
    EXPECTED_DOCS,
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (row[0], int(row in TOXIC_DOCS)) for row in (CLEAN_DOCS + TOXIC_DOCS)[::2]
    ]
    table(spark, RAW_DOCS, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = table(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_its_defects_and_preserves_extra_columns(spark, corpus_dir):
    extra_columns = ("row", "score", "removed_lines", "document", "kept", "token_ids")
    documents_df = add_extra_columns(
        table(spark, RAW_DOCS, DOCUMENTS_SCHEMA), *extra_columns
    )
    input_dtypes = documents_df.dtypes

    for (_, stage), expected in zip(corpus_pipeline.STAGES, EXPECTED_DOCS_BY_STAGE):
        documents_df = materialize(stage(spark, documents_df, corpus_dir))

        assert documents_df.dtypes == input_dtypes
        assert_same_rows(documents_df, [(*row, *extra_columns) for row in expected])
    assert tokenize(spark, documents_df, corpus_dir).count() == len(EXPECTED_DOCS)


def test_run_tokenizes_retained_documents(spark, corpus_dir):
    tokens_df = corpus_pipeline.run(spark, corpus_dir).select("doc_id", "token_ids")

    encode = library_encoding().encode_ordinary
    assert_same_rows(
        tokens_df, [(row[0], encode(row[1] or "")) for row in EXPECTED_DOCS]
    )


def test_interrupted_run_resumes_after_completed_stages(
    spark, corpus_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_drop_stage(doc_id: int) -> tuple:
        def stage(spark, documents_df, sf_dir):
            started_stages.append(doc_id)
            return documents_df.where(~documents_df.doc_id.eqNullSafe(doc_id))

        return f"without_{doc_id}", stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_drop_stage(40)])
    corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    corpus_pipeline.STAGES.append(make_drop_stage(41))
    with stop_before_publishing(tmp_path):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))

    result_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))

    assert started_stages == [40, 41, 41]
    assert_same_rows(result_df, [row for row in RAW_DOCS if row[0] not in (40, 41)])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, corpus_dir, stage):
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), corpus_dir).count() == 0
