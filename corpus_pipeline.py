"""Turn raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and consumes the previous stage's
output. All but the last preserve the schema of ``docs``, including extra columns. Every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, struct, when

from quotewright.llm import bpe
from quotewright.llm.decontamination import drop_contaminated
from quotewright.llm.documents import WHITESPACE_CHARS
from quotewright.llm.jaccard_join import drop_near_duplicates
from quotewright.llm.language_id import fit_language_identifier, identify_languages
from quotewright.llm.line_dedup import remove_repeated_lines
from quotewright.llm.queries import WORD_TOKENIZER, read_documents, read_text_table
from quotewright.llm.workspace import stored, workspace

MIN_LANGUAGE_SCORE = 0.5


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id, the text and a ``row`` struct that protects the input columns from being overwritten."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose top language scores at least ``MIN_LANGUAGE_SCORE``, using a model fit on labelled rows.

    Null texts and texts without letters are dropped. If no row has a ``lang`` label, all other rows are kept.
    """
    model = fit_language_identifier(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        identify_languages(_wrap_rows(docs), model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line spans that duplicate an earlier span, and update ``n_chars``.

    Documents left blank by the removal are dropped. Rows with no removed lines, such as those with a null id or text,
    pass through unchanged.
    """
    is_unchanged = col("n_removed_lines") == 0
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    deduped_df = remove_repeated_lines(_wrap_rows(docs)).filter(
        is_unchanged | (btrim("kept_text", lit(WHITESPACE_CHARS)) != "")
    )
    return deduped_df.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of each set of rows with equal id and text.

    Blank texts and rows without an id belong to no group.
    """
    return drop_near_duplicates(docs, shingle=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and short texts are kept."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the token ``ids`` for each row. Null or blank text gives an empty array."""
    return bpe.encode(docs.select("doc_id", "text"), WORD_TOKENIZER, packed=False).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
