"""Tests for the predefined text queries on sample data."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from quotewright.llm import queries, reference_sql
from tests.comparison import assert_same_rows
from tests.frames import rows_of
from tests.llm.corpus import load_reference_tokenizer


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, reference_sql.REPEATED_PASSAGES_SQL),
        (queries.near_duplicates, reference_sql.NEAR_DUPLICATES_SQL),
        (queries.repeated_line_windows, reference_sql.REPEATED_LINE_WINDOWS_SQL),
    ],
    ids=["passages", "near duplicates", "lines"],
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, medium_data).toArrow(), connection.sql(sql).to_arrow_table()
        )


@pytest.mark.parametrize("query", [queries.rule_quality, queries.perplexity_quality])
def test_quality_predictions_agree_with_labels(spark, medium_data, query):
    kept_by_id = dict(rows_of(query(spark, medium_data), "doc_id", "kept"))
    labels = read_column_by_id(medium_data, "labels", "quality")
    bad_keep_rate, good_keep_rate = (
        np.mean([kept_by_id[doc_id] for doc_id in labels if labels[doc_id] == label])
        for label in (0, 1)
    )
    assert bad_keep_rate < 0.1 and good_keep_rate > 0.95


def test_language_id_is_accurate_on_held_out_documents(spark, medium_data):
    languages = read_column_by_id(medium_data, "documents", "lang")
    rows = queries.document_languages(spark, medium_data).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_similarity_is_one_iff_document_contains_benchmark_item(spark, medium_data):
    def read_normalized_texts(table_name):
        texts = read_column_by_id(medium_data, table_name, "text")
        return {
            key: f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "
            for key, text in texts.items()
        }

    items = read_normalized_texts("benchmark").values()
    contaminated_ids = [
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    ]
    exact_matches_df = queries.benchmark_contamination(spark, medium_data).filter(
        "similarity = 1"
    )
    assert contaminated_ids and rows_of(exact_matches_df, "doc_id") == contaminated_ids


def test_token_digests_match_reference_tokenizer(spark, small_data):
    word_tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    byte_tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    expected_round_trips = []
    expected_index = []
    start = 0
    for doc_id, text in read_column_by_id(small_data, "documents", "text").items():
        ids = word_tokenizer.encode(text, add_special_tokens=False).ids
        outputs = (
            np.array(ids, "<u4"),
            word_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_round_trips.append(
            (doc_id, len(ids), *(sha256(output).hexdigest() for output in outputs))
        )
        ids = np.array(
            [*byte_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected_index.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows_of(queries.bpe_round_trip(spark, small_data)) == expected_round_trips
    assert rows_of(queries.token_store_index(spark, small_data)) == expected_index
