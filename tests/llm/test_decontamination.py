from __future__ import annotations

import random
import re

import pytest

from quotewright import runtime
from quotewright.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    hamming_join,
    with_fingerprint,
)
from tests.frames import make_df, rows_of
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    capture_write_plans,
    generate_words,
)


def benchmark(spark, items):
    return make_df(
        spark,
        "item_id BIGINT, text STRING",
        [(item_id, words and " ".join(words)) for item_id, words in items],
    )


def embed_in_random_text(words, seed):
    return " ".join(
        [
            *generate_words((seed, "before"), 30),
            *words,
            *generate_words((seed, "after"), 30),
        ]
    )


def test_flags_only_contaminated_documents_regardless_of_formatting(spark, monkeypatch):
    short = generate_words("short", 5)
    medium = generate_words("medium", 54)
    long = generate_words("long", 700)
    null_id_words = generate_words("nameless", 20)
    items = [
        (1, short),
        (2, medium),
        (2, medium),
        (3, long),
        (4, None),
        (5, short[:4]),
        (None, null_id_words),
    ]
    cases = [
        (" ".join(short), [1], 1),
        (embed_in_random_text(medium, 1).upper().replace(" ", ",\n"), [2], 1),
        (embed_in_random_text([*medium[:20], "changed", *medium[21:]], 2), [2], 0.9),
        (" ".join(medium[:49]), [2], 0.9),
        (embed_in_random_text(long[200:350], 3), [3], 1),
        (embed_in_random_text(medium + short, 4), [1, 2], 1),
        (embed_in_random_text(null_id_words, 5), [], 1),
        (embed_in_random_text(medium[:30], 6), [], 0),
        (
            embed_in_random_text(medium[:30], 7)
            + " "
            + embed_in_random_text(medium[24:], 8),
            [],
            0,
        ),
        (embed_in_random_text(medium[::-1] + short[:4], 9), [], 0),
        (None, [], 0),
        ("", [], 0),
    ]
    docs = documents(spark, enumerate(text for text, _, _ in cases))
    plans = capture_write_plans(monkeypatch)
    flagged_df = flag_contamination(docs, benchmark(spark, items))
    expected = [
        (n, similarity > 0, ids, pytest.approx(similarity))
        for n, (_, ids, similarity) in enumerate(cases)
    ]
    assert (
        rows_of(flagged_df, "doc_id", "contaminated", "item_ids", "similarity")
        == expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join(plans) + get_physical_plan(flagged_df),
    )


def test_shared_template_is_not_contamination_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    template = generate_words("template", 40)
    items = [(n, template + generate_words(n, 6)) for n in range(30)]
    clean = embed_in_random_text(template + generate_words("other", 6), 1)
    contaminated = embed_in_random_text(items[7][1], 2)
    docs = documents(
        spark,
        [(1, clean), (1, clean), (1, contaminated), (None, contaminated), (None, None)],
    )
    assert rows_of(drop_contaminated(docs, benchmark(spark, items))) == [
        (None, None),
        (1, clean),
        (1, clean),
    ]


def test_recall_is_high_at_similarity_threshold(spark):
    items = [(n, generate_words(n, 29)) for n in range(200)]
    docs = documents(
        spark,
        [
            (n, embed_in_random_text([*words[:14], "changed", *words[15:]], n))
            for n, words in items
        ],
    )
    assert (
        flag_contamination(docs, benchmark(spark, items))
        .where("item_ids = array(doc_id)")
        .count()
        >= 190
    )


def test_fingerprint_is_bitwise_weighted_majority(spark):
    rng = random.Random(0)
    feature_sets = [
        [rng.getrandbits(63) | 255 for _ in range(64)],
        *([rng.getrandbits(63) | 1 for _ in range(n)] for n in (1, 2, 9)),
    ]
    features_df = make_df(
        spark,
        "features ARRAY<BIGINT>, weight BIGINT",
        [(s, sum(f & 255 for f in s)) for s in feature_sets],
    )
    for row in (
        with_fingerprint(features_df)
        .selectExpr("*", "transform(features, f -> xxhash64(f)) AS hashes")
        .collect()
    ):
        for bit in range(64):
            votes = sum(
                feature & 255
                for feature, hashed in zip(row.features, row.hashes)
                if hashed >> bit & 1
            )
            assert row.fingerprint >> bit & 1 == (2 * votes > row.weight)


@pytest.mark.parametrize("radius", [0, 6, 15])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    probes = {
        value ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for value in indexed * 3
        for n in range(radius + 3)
    }

    def make_fingerprint_df(values):
        return make_df(
            spark,
            "size INT, fingerprint BIGINT",
            [(1, value - 2**63) for value in values],
        )

    expected = sorted(
        (a - 2**63, b - 2**63)
        for a in probes
        for b in indexed
        if (a ^ b).bit_count() <= radius
    )
    assert (
        rows_of(
            hamming_join(
                make_fingerprint_df(probes), make_fingerprint_df(indexed), radius
            ),
            "fingerprint",
            "indexed_fingerprint",
        )
        == expected
    )
