from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quotewright.llm.words import Words, split_by_size
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

TEXTS_STRATEGY = st.lists(
    st.text("aab é\n\t\x00😀", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
@example(EDGE_CASE_TEXTS[1:])
@example(
    ["abcdefgh12345678 12345678abcdefgh abcdefgh12345678 abcdefgh1234567 abcdefgh"]
)
def test_hashes_are_equal_iff_words_or_ngrams_are_equal(texts):
    words = Words(pa.array(["cut off", *texts])[1:])
    expected_words = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    starts, _ = words.windows(2)
    bigrams = [tuple(expected_words[start : start + 2]) for start in starts]
    for values, hashes in (
        (expected_words, words.hashes),
        (bigrams, words.hash_runs(starts, 2)),
    ):
        assert (
            len(set(values))
            == len(set(hashes))
            == len(set(zip(values, hashes, strict=True)))
        )


def test_removing_word_strips_only_its_own_whitespace():
    words = Words(pa.array([" a  b\nc ", "", "  d\te"]))
    assert words.without(np.array([0, 1, 1, 1, 0], bool)).to_pylist() == [
        " a  ",
        "",
        "  e",
    ]


def test_split_by_size_covers_all_rows_and_ends_slice_at_oversized_row():
    assert split_by_size(np.array([4, 4, 50, 1, 1]), 10) == [slice(0, 3), slice(3, 5)]
    assert split_by_size(np.array([], int), 10) == []
