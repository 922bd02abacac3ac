"""Queries that run the text operators on the tables in a data directory, using the production settings.

Each query returns one row per document. Where an operator outputs text or a list of ids, the query returns its
digest, which is enough to audit a run or compare two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_replace, sha2, trim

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
from quotewright.llm.substring_dedup import remove_repeated_spans
from quotewright.llm.token_files import read_tokens, write_tokens
from quotewright.llm.workspace import stored
from quotewright.runtime import new_scratch_dir, repartition_for_parallelism
from quotewright.sources.inputs import table_path
from quotewright.sources.paths import stored_bytes

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# Spark's default minimum input split size.
_BYTES_PER_TASK = 4 << 20


def read_text_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``benchmark``, ``labels`` or ``conversations`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning it if it is too small to use all cores, since text processing is CPU-heavy."""
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    has_enough_splits = (
        stored_bytes(spark, path)
        >= _BYTES_PER_TASK * spark.sparkContext.defaultParallelism
    )
    return docs if has_enough_splits else repartition_for_parallelism(docs, "doc_id")


def _select_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text", *extra_columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, which items match, and their coverage."""
    return flag_contamination(
        _select_documents(spark, data_dir),
        read_text_table(spark, data_dir, "benchmark"),
    ).drop("text")


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, the rules that voted against it, and the label model's prediction."""
    signals = stored(
        with_quality_signals(_select_documents(spark, data_dir)).drop("text")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    classified = classify_quality(signals, fit_label_model(signals))
    return classified.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "quality_probability",
        "objections",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the ids are held out of training to measure accuracy."""
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    docs = _select_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = fit_language_identifier(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages, returning word counts and a digest of the whitespace-normalised remaining text."""
    normalized_text = trim(
        regexp_replace(
            "kept_text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    deduplicated = remove_repeated_spans(_select_documents(spark, data_dir), window=50)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on documents labelled good, and flag those within their language's cutoff."""
    labels = (
        read_text_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return filter_by_perplexity(
        _select_documents(spark, data_dir, "lang"), labels.filter("quality = 1")
    ).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 4-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicate_groups(
        _select_documents(spark, data_dir), shingle=4, threshold=0.85
    ).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-level BPE token count, with digests of the token ids and the decoded text."""
    encoded = bpe.encode(
        _select_documents(spark, data_dir), WORD_TOKENIZER, with_decoded=True
    )
    digest_exprs = [
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    ]
    return encoded.selectExpr("doc_id", "n_tokens", *digest_exprs)


def repeated_line_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 3-line windows, returning each document's remaining text and the number of lines removed."""
    return remove_repeated_lines(_select_documents(spark, data_dir), window=3).drop(
        "text"
    )


def token_store_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, and read back each document's offset, length and checksum."""
    path = new_scratch_dir(spark)
    write_tokens(
        _select_documents(spark, data_dir), path, BYTE_TOKENIZER, END_OF_DOCUMENT
    )
    return read_tokens(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
