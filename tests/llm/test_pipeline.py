"""Tests for the corpus pipeline. All documents are synthetic."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from quotewright.llm.queries import WORD_TOKENIZER
from quotewright.llm.workspace import stored, workspace
from tests.frames import make_df, rows_of
from tests.llm.corpus import load_reference_tokenizer, generate_words

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
ESSAY = " ".join(generate_words("essay", 200))
ITEM = " ".join(generate_words("item", 20))
FOOTER = "\nabout us\nterms\ncontact"
TEXTS = {
    1: ESSAY,
    2: "first page" + FOOTER,
    3: "12345 !!!",
    4: None,
    5: "",
    6: "second page" + FOOTER,
    7: FOOTER,
    8: ESSAY + " with an afterthought",
    9: f"It is said that {ITEM}, and so on.",
    10: " ".join(generate_words("long", 100_000)),
    None: "a text without an id",
}
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "lang_pred",
    "kept_text",
    "n_lines",
    "variant",
    "original",
    "component_id",
    "ids",
    "n_tokens",
]


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "item_id BIGINT, text STRING", [(1, ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_filters_rows_and_preserves_schema(spark, folder):
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text) or None)
        for doc_id, text in TEXTS.items()
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]]).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
    input_dtypes = docs.dtypes
    expected_ids_by_stage = [
        [1, 1, 2, 6, 7, 8, 9, 10],
        [1, 1, 2, 6, 8, 9, 10],
        [1, 2, 6, 9, 10],
        [1, 2, 6, 10],
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = stored(stage(spark, docs, folder))
        assert (docs.dtypes, rows_of(docs, "doc_id")) == (
            input_dtypes,
            [None, *expected],
        )
    assert rows_of(docs.filter("doc_id = 6")) == [
        (6, "second page", "en", None, 11, *["mine"] * len(CONFLICTING_COLUMNS))
    ]
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected = [
        (doc_id, tokenizer.encode(text).ids)
        for doc_id, text in rows_of(docs, "doc_id", "text")
    ]
    assert (
        rows_of(corpus_pipeline.tokenize(spark, docs, folder), "doc_id", "ids")
        == expected
    )


def test_language_filter_without_labels_drops_only_texts_without_letters(spark, folder):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": TEXTS[doc_id]} for doc_id in (1, 3, 4)],
    )
    assert rows_of(
        corpus_pipeline.keep_known_languages(spark, docs, folder), "doc_id"
    ) == [1]


def test_pipeline_handles_empty_corpus(spark, folder):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert (result.columns, result.count()) == (["doc_id", "n_tokens", "ids"], 0)


def test_workspace_deletes_tables_and_restores_config_on_failure(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    with pytest.raises(PySparkException, match="lost task"), workspace(spark) as store:
        data_file = Path(urlparse(store(spark.range(1)).inputFiles()[0]).path)
        assert data_file.exists()
        store(spark.range(1).selectExpr("int(raise_error('lost task')) AS id"))
    assert not data_file.parents[1].exists()
    assert spark.conf.get(config_key) == original_value
