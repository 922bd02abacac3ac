"""Tests for substring, line and near-duplicate deduplication against brute-force references."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quotewright import runtime
from quotewright.llm import jaccard_join, substring_dedup
from quotewright.llm.components import connected_components
from quotewright.llm.line_dedup import remove_repeated_lines
from quotewright.llm.words import Words
from quotewright.llm.workspace import workspace
from tests.frames import make_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)


def with_edge_case_rows(texts):
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], -3))
    return [*rows, rows[5], (rows[0][0], rows[1][1]), (None, rows[0][1])]


def reference_span_dedup(rows, window):
    def build_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in build_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(build_ngrams(words))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {start + i for start in starts for i in range(window)}
        yield (doc_id, text), [word for i, word in enumerate(words) if i not in removed]


@pytest.mark.parametrize("window", [6, 50])
def test_substring_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    passages = [generate_words(n, window + n - 1) for n in (0, 1, 2, 90)] + [
        ["la"] * 70,
        ["tick", "tock"] * 40,
    ]
    texts = []
    for _ in range(60):
        fragments = [
            apply_random_edits(passage, rng, rng.choice([0, 0, 1, 3]))
            for passage in rng.sample(passages, 2)
        ]
        texts.append(
            rng.choice([" ", "\n", " \t "]).join(
                [*fragments[0], *rng.choices("ab", k=rng.randrange(20)), *fragments[1]]
            )
        )
    rows = with_edge_case_rows([*texts, *texts[:4]])
    expected = dict(reference_span_dedup(rows, window))
    actual = substring_dedup.remove_repeated_spans(
        documents(spark, rows), window
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected_words = expected[row.doc_id, row.text]
        n_words = len(split_words(row.text))
        assert (split_words(row.kept_text), row.n_words, row.n_removed) == (
            expected_words,
            n_words,
            n_words - len(expected_words),
        )
        assert row.n_removed or row.kept_text == (row.text or "")


def test_long_repeated_passage_yields_single_span_with_source(spark):
    passage = generate_words("passage", 30_000)
    rows = [
        (n, " ".join([*generate_words(n, 7 * n), *passage, *generate_words(-n, 3)]))
        for n in (1, 2, 3)
    ]
    spans = substring_dedup.repeated_spans(documents(spark, rows)).drop("variant")
    assert rows_of(spans) == [(2, 14, 30_000, 1, 7), (3, 21, 30_000, 1, 7)]


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        Words, "hash_spans", lambda _, starts, ends: (ends - starts).astype(np.uint64)
    )
    docs = documents(
        spark, [(1, "a bb ccc dddd"), (2, "w xx yyy zzzz"), (3, "a bb ccc  dddd")]
    )
    assert rows_of(substring_dedup.repeated_spans(docs, window=3), "doc_id") == [3]


def test_line_dedup_removes_later_windows_and_merges_overlaps(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd"),
        (1, "a\nb\nc\ntied", "a\nb\nc\ntied"),
        (2, "new\n a \n\nb\r\nc\nd\n\nend\n", "new\n\nend\n"),
        (3, "a\nb\nother\nc\nd", "a\nb\nother\nc\nd"),
        *[(4, "x\ny\nz\nmid\nx\ny\nz\nb\nc\nd\nlast\na\nb\nc", "x\ny\nz\nmid\nlast")]
        * 2,
        (5, "b\nc\nd", ""),
        (6, "ab\nc\nd", "ab\nc\nd"),
        (7, "\n\n\n\n", "\n\n\n\n"),
        (8, None, ""),
        (None, "a\nb\nc", "a\nb\nc"),
    ]
    actual = remove_repeated_lines(
        documents(spark, [case[:2] for case in cases])
    ).collect()
    assert sorted(
        ((row.doc_id, row.text, row.kept_text) for row in actual), key=str
    ) == sorted(cases, key=str)
    counts = {row.doc_id: (row.n_lines, row.n_removed_lines) for row in actual}
    assert [counts[doc_id] for doc_id in (2, 4, 5, 8)] == [
        (9, 5),
        (14, 9),
        (3, 3),
        (0, 0),
    ]


def build_shingles(text, size):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def links_of(rows, size, threshold):
    shingles = {
        row: build_shingles(row[1], size)
        for row in rows
        if row[0] is not None and split_words(row[1])
    }
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(shingles, 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def generate_near_duplicates(rng):
    """Generate an original with variants, variants of an omitted original, a chain of edits, and very short texts."""
    original = generate_words("original", 120)
    omitted = generate_words("lost", 90)
    chain = [generate_words("chain", 100)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], rng, 1))
    texts = [original, [word.upper() for word in original], *chain]
    texts += [
        apply_random_edits(source, rng, rng.randint(1, 4))
        for source in (original, omitted)
        for _ in range(40)
    ]
    texts += [rng.choices("aAb", k=rng.randint(1, 14)) for _ in range(80)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("size", "threshold"), [(4, 0.85), (5, 0.8), (2, 0.5)])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, size, threshold):
    monkeypatch.setattr(jaccard_join, "TILE", 7)
    rows = with_edge_case_rows(generate_near_duplicates(random.Random(size)))
    groups = {row: {row} for row in rows}
    for a, b in links_of(rows, size, threshold):
        groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    actual = jaccard_join.near_duplicate_groups(
        documents(spark, rows), size, threshold
    ).collect()
    assert len(actual) == len(rows)
    for doc_id, text, n_shingles, component_id in actual:
        assert (n_shingles, component_id) == (
            len(build_shingles(text, size)),
            min(member_id for member_id, _ in groups[doc_id, text]),
        )


def test_similar_pairs_match_brute_force_with_exact_duplicates_collapsed(spark):
    rows = list(enumerate(generate_near_duplicates(random.Random(0))))
    first_id_by_shingles = {}
    canonical_ids = {
        doc_id: first_id_by_shingles.setdefault(
            frozenset(build_shingles(text, 5)), doc_id
        )
        for doc_id, text in rows
    }
    expected = [
        (a, b, pytest.approx(float(similarity)))
        for ((a, _), (b, _)), similarity in links_of(rows, 5, 0.8).items()
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]
    assert rows_of(jaccard_join.find_similar_pairs(documents(spark, rows))) == expected


def test_prefix_extends_over_rare_shingles_only(spark):
    common = list(range(100))
    rare = list(range(100, 200))
    shingle_sets = [
        *[rare] * 2,
        *[[*range(200, 222), *common[22:]]] * 2,
        *[common] * 200,
    ]
    rows = [
        (set_id, len(shingles), shingles)
        for set_id, shingles in enumerate(shingle_sets)
    ]
    candidates_df = make_df(
        spark, "set_id BIGINT, size BIGINT, shingles ARRAY<BIGINT>", rows
    )
    with workspace(spark) as store:
        ranked_df = jaccard_join._JaccardJoin(5, Fraction(4, 5), store).ranked_sets(
            candidates_df
        )
        assert rows_of(
            ranked_df.filter("set_id IN (0, 2)"), "set_id", "matches", "prefix"
        ) == [(0, 4, 24), (2, 2, 22)]


def test_drop_near_duplicates_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = generate_words("inclusive", 20)
    other_words = generate_words("exclusive", 19)
    texts = [
        " ".join(part) for part in (words, words[:17], other_words, other_words[:16])
    ]
    rows = [*enumerate(texts), (0, texts[0]), (7, None), (8, ""), (None, texts[0])]
    deduped_df = jaccard_join.drop_near_duplicates(
        documents(spark, rows), shingle=1, threshold=0.85
    )
    assert (deduped_df.columns, rows_of(deduped_df, "doc_id")) == (
        ["doc_id", "text"],
        [None, 0, 2, 3, 7, 8],
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(450, 550)),
        (900, 900),
    ]
    with workspace(spark) as store:
        actual = rows_of(
            connected_components(make_df(spark, "a BIGINT, b BIGINT", edges), store)
        )
    assert actual == [
        *((node, 0) for node in range(1, 200)),
        *((node, 450) for node in range(451, 550)),
    ]


def test_texts_without_repeats_skip_shuffle_when_spans_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 2)
    rows = [
        (1, "a b c d e f"),
        (2, "a b c x d e f"),
        (2, "y z"),
        (3, None),
        (None, "a b c"),
    ]
    deduped_df = substring_dedup.remove_repeated_spans(
        documents(spark, [*rows, rows[1]]), window=3
    )
    assert (
        "LeftAnti, BuildRight"
        in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows_of(deduped_df, "doc_id", "n_removed") == [
        (None, 0),
        (1, 0),
        (2, 0),
        (2, 6),
        (2, 6),
        (3, 0),
    ]
