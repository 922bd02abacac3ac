"""Contract tests for all document operators: edge-case rows, conflicting column names and empty input."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit

from quotewright.llm import bpe
from quotewright.llm.decontamination import flag_contamination
from quotewright.llm.jaccard_join import near_duplicate_groups
from quotewright.llm.language_id import fit_language_identifier, identify_languages
from quotewright.llm.line_dedup import remove_repeated_lines
from quotewright.llm.perplexity_filter import filter_by_perplexity
from quotewright.llm.quality_rules import (
    fit_label_model,
    classify_quality,
    with_quality_signals,
)
from quotewright.llm.queries import WORD_TOKENIZER
from quotewright.llm.substring_dedup import remove_repeated_spans
from tests.frames import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words

# Column names that the operators use internally, and names that need quoting.
PASSTHROUGH_COLUMNS = [
    "variant",
    "original",
    "digest",
    "size",
    "spans",
    "starts",
    "owner",
    "level",
    "_right_doc_id",
    "___",
    "a.b",
]


def judged_by_rules(docs):
    signals = with_quality_signals(docs)
    return classify_quality(signals, fit_label_model(signals))


def searched_for_own_rows(docs):
    return flag_contamination(
        docs, docs.filter("doc_id < 10").selectExpr("doc_id AS item_id", "text")
    )


# Maps each test case to an operator and one of its output columns.
OPERATORS = {
    "decontamination": (searched_for_own_rows, "similarity"),
    "quality rules": (judged_by_rules, "n_words"),
    "language": (
        lambda docs: identify_languages(docs, fit_language_identifier(docs)),
        "score",
    ),
    "substrings": (remove_repeated_spans, "n_removed"),
    "perplexity": (lambda docs: filter_by_perplexity(docs, docs), "perplexity"),
    "near duplicates": (near_duplicate_groups, "n_shingles"),
    "byte pairs": (lambda docs: bpe.encode(docs, WORD_TOKENIZER), "n_tokens"),
    "lines": (remove_repeated_lines, "n_lines"),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = "\n".join(
        " ".join(generate_words(line_number, 10)) for line_number in range(16_000)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (3, "x"),
        (3, "another text"),
        (None, "no id"),
        *[(None, None)] * 2,
    ]
    docs = documents(spark, rows).withColumn(
        "lang", expr("if(doc_id % 2 = 0, 'xx', NULL)")
    )
    return docs.withColumns({name: lit(name) for name in PASSTHROUGH_COLUMNS})


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_input_rows_and_columns_and_adds_output_column(odd_docs, name):
    operator, output_column = OPERATORS[name]
    result_df = operator(odd_docs.withColumn(output_column.upper(), lit("stale")))
    assert [column.lower() for column in result_df.columns].count(output_column) == 1
    input_columns = [f"`{column}`" for column in odd_docs.columns]
    rows = rows_of(result_df, *input_columns, output_column)
    assert [row[:-1] for row in rows] == rows_of(odd_docs, *input_columns)
    assert all(isinstance(row[-1], int | float) for row in rows)
    assert len(set(rows)) == len({row[:-1] for row in rows})


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, output_column = OPERATORS[name]
    assert (
        operator(documents(spark, []).withColumn("lang", lit("xx")))
        .select("doc_id", output_column)
        .collect()
        == []
    )
