"""Tests for quality rules, the Kneser-Ney model and language identification. All texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quotewright.llm import kneser_ney, language_id
from quotewright.llm.perplexity_filter import filter_by_perplexity
from quotewright.llm.quality_rules import (
    Rule,
    fit_label_model,
    classify_quality,
    with_quality_signals,
)
from quotewright.llm.words import Words
from tests.frames import make_df, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, split_words

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated = {
        start + i
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_quality_signals_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(["a ", "a ", "é#", "\n", " ", "<b>\r\n"], k=n))
            for n in range(120)
        ),
    ] * 2
    signals = with_quality_signals(documents(spark, enumerate(texts)))
    actual = rows_of(
        signals,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == [
        (n, *reference_quality_counts(text)) for n, text in enumerate(texts)
    ]


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random(20_000) < 0.75, 1, -1)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
        * (rng.random((20_000, 5)) < 0.7)
    )
    signals = make_df(spark, "cast_votes ARRAY<BIGINT>", [(row,) for row in votes])
    model = fit_label_model(
        signals,
        [
            Rule(f"r{i}", f"cast_votes[{i}] < 0", f"cast_votes[{i}] > 0")
            for i in range(5)
        ],
    )
    assert [model.good_share, *model.accuracies().values()] == pytest.approx(
        [0.75, *accuracies], abs=0.02
    )


def test_posterior_overrides_single_negative_vote_but_not_base_check(spark):
    texts = [
        " ".join(generate_words(n, size)) for n, size in enumerate([9, 10, *[60] * 60])
    ]
    texts += ["$$$ ".join(generate_words(n, 60)) for n in range(8)] + [
        " ".join(generate_words("twice", 30) * 2),
        None,
    ]
    signals = with_quality_signals(documents(spark, enumerate(texts)))
    rows = classify_quality(signals, fit_label_model(signals)).sort("doc_id").collect()
    assert [row.kept for row in rows] == [False] + [True] * 61 + [False] * 10
    assert [row.doc_id for row in rows if row.base_failed] == [0, 70, 71]
    assert rows[1].objections == ["length"]


class ReferenceKneserNey:
    """Textbook recursive Kneser-Ney model, using the same hashed vocabulary as the model under test."""

    def __init__(self, texts):
        counts = {3: Counter(ngram for text in texts for ngram in self.trigrams(text))}
        counts[2] = Counter(ngram[1:] for ngram in counts[3])
        counts[1] = Counter(ngram[1:] for ngram in counts[2])
        self.after, self.discounts = defaultdict(dict), {}
        for order, ngrams in counts.items():
            n = Counter(ngrams.values())
            self.discounts[order] = [
                0,
                *(
                    c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                    for c in (1, 2, 3)
                ),
            ]
            for ngram, count in ngrams.items():
                self.after[ngram[:-1]][ngram[-1]] = count

    @staticmethod
    def trigrams(text):
        ids = [
            "start",
            "start",
            *kneser_ney.word_ids(Words(pa.array([text or ""]))).tolist(),
            "end",
        ]
        return list(zip(ids, ids[1:], ids[2:]))

    def probability(self, ngram):
        if not ngram:
            return 1 / kneser_ney.VOCAB_SIZE
        lower_order_prob = self.probability(ngram[1:])
        next_word_counts = self.after.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        count, discount_mass = next_word_counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text):
        return math.exp(
            -np.mean(
                [math.log(self.probability(ngram)) for ngram in self.trigrams(text)]
            )
        )


def generate_zipf_text(language, seed, n_words=60):
    """Generate text in a synthetic language whose word frequencies follow Zipf's law."""
    return " ".join(
        random.Random(seed).choices(
            generate_words(language, 1500), 1 / np.arange(1, 1501) ** 1.3, k=n_words
        )
    )


def test_sharded_perplexities_match_reference(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_SHARD", 12_000)
    monkeypatch.setattr(kneser_ney, "LOOKUPS_PER_COPY", 400)
    training = [generate_zipf_text("en", n) for n in range(120)]
    texts = [
        *training[:3],
        *(generate_zipf_text("en", n) for n in range(200, 215)),
        *EDGE_CASE_TEXTS,
        "the " * 1500,
    ]
    model = kneser_ney.train_kneser_ney(documents(spark, enumerate(training)))
    result = kneser_ney.compute_perplexities(
        documents(spark, [*enumerate(texts), (0, texts[0])]), model, passes=2
    )
    reference = ReferenceKneserNey(training)
    assert model.n_shards > 3
    assert rows_of(result, "doc_id", "n_tokens", "perplexity") == [
        (
            n,
            len(split_words(text)) + 1,
            pytest.approx(reference.perplexity(text), rel=1e-5),
        )
        for n, text in enumerate(texts)
    ]


def test_grouped_shard_perplexities_match_reference(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_SHARD", 400)
    training = [generate_zipf_text("en", n) for n in range(120)]
    texts = [training[0], generate_zipf_text("en", 200, 3000), "the " * 1500, None]
    model = kneser_ney.train_kneser_ney(documents(spark, enumerate(training)))
    result = kneser_ney.compute_perplexities(
        documents(spark, enumerate(texts)), model, passes=1
    )
    reference = ReferenceKneserNey(training)
    assert model.n_shards > 80 and [
        kneser_ney._choose_group_count(n, 72) for n in (3, 500, 900)
    ] == [3, 72, 144]
    assert rows_of(result, "doc_id", "perplexity") == [
        (n, pytest.approx(reference.perplexity(text), rel=1e-5))
        for n, text in enumerate(texts)
    ]


def test_partial_scores_aggregate_to_one_row_per_document(monkeypatch):
    monkeypatch.setattr(kneser_ney, "_RECORDS_PER_BATCH", 3)
    batch = kneser_ney.pack_by_shard(
        np.zeros(4, int),
        owner=np.arange(4),
        sum=np.full(4, -0.5),
        n_tokens=np.full(4, 2),
    )
    totals = pa.Table.from_batches(kneser_ney._sum_partial_scores(iter([batch] * 50)))
    assert totals.to_pylist() == [
        {"owner": n, "log_probability": -25, "n_tokens": 100} for n in range(4)
    ]


def test_perplexity_cutoff_is_per_language(spark):
    clean = [
        (n, generate_zipf_text(lang, n), lang)
        for n, lang in enumerate(["en"] * 200 + ["rare"] * 40)
    ]
    noisy = [
        (1000 + n, " ".join(generate_words(n, 60)), lang)
        for n, lang in enumerate(["en"] * 30 + ["rare"] * 6)
    ]
    docs = make_df(
        spark,
        LABELLED_SCHEMA,
        [*clean, *noisy, (2000, None, "en"), (2001, " ", "blank")],
    )
    rows = filter_by_perplexity(
        docs, docs.filter("doc_id BETWEEN 60 AND 203")
    ).collect()
    cutoffs = {row.lang: row.cutoff for row in rows}
    assert cutoffs["rare"] > 2 * cutoffs["en"] and cutoffs["blank"] is None
    assert not any(row.kept for row in rows if row.doc_id >= 1000)
    assert np.mean([row.kept for row in rows if row.doc_id < 1000]) > 0.96


def test_perplexity_filter_keeps_non_blank_texts_without_trusted_data(spark):
    docs = make_df(
        spark,
        LABELLED_SCHEMA,
        [
            (1, "some words", "en"),
            (2, "more of them", "en"),
            (None, "x", None),
            (3, "", "en"),
        ],
    )
    assert rows_of(
        filter_by_perplexity(docs, docs.limit(0)).filter("kept"), "doc_id"
    ) == [None, 1, 2]


def test_language_id_uses_full_text_and_requires_a_letter(spark):
    training = [
        (0, "the cat and the dog " * 5, "en"),
        (1, "кот и собака там " * 5, "ru"),
        (2, None, "xx"),
        (3, "und", None),
    ]
    model = language_id.fit_language_identifier(
        make_df(spark, LABELLED_SCHEMA, training)
    )
    cases = {
        "THE DOG!": "en",
        "the cat " * 500 + "собака " * 60_000: "ru",
        "12 ² -- 😀": "und",
        "": "und",
        None: "und",
    }
    rows = language_id.identify_languages(
        documents(spark, enumerate(cases)), model
    ).collect()
    assert (
        model.languages == ["en", "ru"]
        and {row.text: row.lang_pred for row in rows} == cases
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.99 < row.score <= 1
        for row in rows
    )


def test_features_are_independent_of_batching():
    alphabet = language_id._build_alphabet_table()
    texts = EDGE_CASE_TEXTS[1:]
    batched, _ = language_id._sparse_features(pa.array(texts), alphabet)
    unbatched = [
        language_id._sparse_features(pa.array([text]), alphabet)[0] for text in texts
    ]
    np.testing.assert_array_equal(batched, np.hstack(unbatched))


def test_language_identifier_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        language_id.fit_language_identifier(
            spark.range(300).selectExpr("id AS lang", "'text' AS text")
        )
