"""Identify languages with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.llm.documents import map_column, set_default_arrow_batch_size
from quotewright.llm.words import (
    filter_ragged,
    counts_to_offsets,
    row_sums,
    slices_by_bytes,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
# The model takes 128 MB at this limit. Training with more languages raises an error.
MAX_LANGUAGES = 256

_SLICE_BYTES = 1 << 18
# An odd multiplier near 2**32 divided by the golden ratio, for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEPARATOR = np.uint32(ord(" "))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: the languages, their log priors, and a language-by-feature matrix of log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _build_alphabet_table() -> np.ndarray:
    """Build a lookup table that maps letters to themselves and all other code points to the separator."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, _SEPARATOR)


def _sparse_features(
    texts: pa.Array, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams ending at each character, one row per n-gram length, and the offsets of each text.

    Texts are lowercased, and each run of non-letters is collapsed to one separator. A text's first n-grams are
    left-padded with separators, so its features do not depend on the rest of the batch. A text with no letters has no
    features.
    """
    padded = [
        f"{' ' * MAX_NGRAM_LENGTH}{text.decode(errors='replace')} ".lower()
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    code_points = alphabet.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    offsets = counts_to_offsets(np.array([len(text) for text in padded]))
    is_letter = code_points != _SEPARATOR
    code_points, offsets = filter_ragged(
        code_points, offsets, is_letter | np.roll(is_letter, 1)
    )
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    features = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.intp)
    prefix_hashes = np.zeros_like(code_points)
    padding_hash = np.zeros(1, np.uint32)
    for row in features:
        ngram_hashes = _extend_hashes(prefix_hashes, code_points)
        padding_hash = _extend_hashes(padding_hash, _SEPARATOR)
        row[:] = ngram_hashes >> (32 - FEATURE_BITS)
        prefix_hashes = np.roll(ngram_hashes, 1)
        prefix_hashes[text_starts] = padding_hash
    return features, offsets


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return (hashes + code_points) * _HASH_MULTIPLIER


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alphabet = _build_alphabet_table()
    counts_by_language = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_language.setdefault(
                language, np.zeros(1 << FEATURE_BITS, np.int64)
            )
            for rows in slices_by_bytes(texts, _SLICE_BYTES):
                counts += np.bincount(
                    _sparse_features(texts[rows], alphabet)[0].ravel(),
                    minlength=len(counts),
                )
    for language, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "n": counts[feature_ids],
            }
        )


def fit_language_identifier(
    docs: DataFrame, smoothing: float = 0.1
) -> LanguageIdentifier:
    """Train a model on all rows with non-null ``text`` and ``lang``. If there are none, the model has no languages."""
    set_default_arrow_batch_size(docs.sparkSession)
    labelled = docs.selectExpr("string(lang) AS lang", "string(text) AS text").dropna()
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.full((len(doc_counts), 1 << FEATURE_BITS), smoothing)
    language_indices = pc.index_in(
        totals["lang"], pa.array(doc_counts, pa.string())
    ).to_numpy()
    counts[language_indices, totals["feature"].to_numpy()] += totals["n"].to_numpy()
    n_docs = np.array(list(doc_counts.values()))
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageIdentifier(
        list(doc_counts), np.log(n_docs / n_docs.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

    Only ``text`` is read. A text that is null or has no letters gets ``und`` and a score of 0, as does every text
    if the model has no languages. Ties are broken alphabetically.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = np.array([UNDETERMINED, *model.languages], object)
    log_priors = model.log_priors

    def kernel(batches: Iterator[pa.Array]) -> Iterator[list]:
        alphabet = _build_alphabet_table()
        for features, offsets in (
            _sparse_features(batch, alphabet) for batch in batches
        ):
            is_classifiable = (np.diff(offsets) > 0) & (len(log_priors) > 0)
            log_scores = [np.where(is_classifiable, -np.inf, 1.0)]
            for log_prior, weights in zip(log_priors, broadcast_log_probs.value):
                log_scores.append(
                    log_prior
                    + row_sums(weights.take(features).sum(axis=0), offsets, np.float64)
                )
            unnormalized_probs = np.exp(log_scores - np.max(log_scores, axis=0))
            yield [
                pa.array(labels[unnormalized_probs.argmax(axis=0)]),
                is_classifiable / unnormalized_probs.sum(axis=0),
            ]

    return map_column(
        docs, kernel, "lang_pred string, score double", slice_bytes=_SLICE_BYTES
    )
