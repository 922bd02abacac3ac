"""Tests for trie encoding and the token store, using round trips and the ``tokenizers`` library as a reference."""

from __future__ import annotations

import json
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, pre_tokenizers

from quotewright.llm import bpe, token_files, tokenizing
from quotewright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from quotewright.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from tests.frames import make_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_words,
)

FRAGMENTS = [*"ab.,!-'sÉ1 \n\t  ́\x1fΣ", " ", " the", "ing", "<|endoftext|>"]


def generate_random_texts(n):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(n)]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer = load_reference_tokenizer(name)
    vocab_text = " ".join(tokenizer.get_vocab()).replace("</w>", "").replace("Ġ", "")
    encoded_df = bpe.encode(
        documents(
            spark,
            enumerate([*EDGE_CASE_TEXTS, vocab_text, *generate_random_texts(3000)]),
        ),
        name,
    )
    for row in bpe.decode(encoded_df, name).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (len(ids), ids)
        assert row.decoded_text == tokenizer.decode(ids, skip_special_tokens=False)


def test_decode_skips_unknown_ids(spark):
    ids_df = make_df(
        spark,
        "ids BINARY",
        [(np.array([320, 2**32 - 1, 321], "<u4").tobytes(),), (None,)],
    )
    assert rows_of(bpe.decode(ids_df, WORD_TOKENIZER), "decoded_text") == [
        "",
        "a</w> b</w>",
    ]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) <= 6:
            merges.append(pair)
            tokens.append("".join(pair))
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    words = [
        "",
        "?",
        "a?b",
        *(
            "".join(letters)
            for n in range(1, 11)
            for letters in product("ab", repeat=n)
        ),
    ]
    actual = bpe.TrieEncoder(json.loads(tokenizer.to_str())["model"]).encode(words)
    assert actual == {word: tokenizer.encode(word).ids for word in words}


def test_trie_encoder_rejects_unsupported_models():
    vocabulary = {"a": 0, "aa": 1, "aaa": 2}
    for model in (
        {"type": "WordPiece"},
        {"type": "BPE", "vocab": vocabulary, "merges": ["aa a", "a a"]},
    ):
        with pytest.raises(ValueError):
            bpe.TrieEncoder(model)


@pytest.mark.parametrize("looks_across_words", [False, True])
def test_cache_eviction_and_whole_text_fallback_preserve_token_ids(
    monkeypatch, looks_across_words
):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_WORDS", 40)
    monkeypatch.setattr(tokenizing, "WORDS_PER_CALL", 7)
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=not looks_across_words
    )

    def reference_encode(texts):
        return tokenizing.to_ragged_array(
            [tokenizer.encode(text).ids for text in texts]
        )

    encoder = tokenizing.WordwiseEncoder(tokenizer, reference_encode)
    texts = generate_random_texts(60)
    for batch in ([""], texts[:40], texts[20:], texts[:5]):
        np.testing.assert_equal(
            encoder.encode(pa.array(batch)), reference_encode(batch)
        )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 300_000), min_size=1, max_size=60),
    st.integers(1, 1100),
)
def test_block_encoding_round_trips(pattern, length):
    ids = np.resize(pattern, length)
    np.testing.assert_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize(
    ("ids", "most_bits"),
    [
        (np.random.default_rng(0).geometric(0.5, 100_000), 2.3),
        (np.resize(np.arange(31), 100_000), 0.4),
        (
            np.resize(
                [step * i % 31 for step in range(1, 7) for i in range(31)], 100_000
            ),
            0.6,
        ),
        (np.zeros(100_000, int), 0.2),
        (np.random.default_rng(0).permutation(BLOCK_IDS), 29),
    ],
    ids=["order 0", "order 1", "order 2", "constant", "all distinct"],
)
def test_bits_per_token_within_bound_for_each_context_order(ids, most_bits):
    block = encode_block(ids)
    assert 8 * len(block) / len(ids) < most_bits
    np.testing.assert_equal(decode_block(block), ids)


def test_decode_block_detects_corruption_at_any_offset():
    block = encode_block(np.arange(50) * 300 % 7001)
    # Deliberately corrupt the block by flipping one bit at each byte offset.
    flipped = [
        block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for corrupted in [b"", block[:-1], *flipped]:
        with pytest.raises(ValueError, match="damaged"):
            decode_block(corrupted)


def test_token_store_contains_all_rows_ordered_by_doc_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 5000)
    monkeypatch.setattr(token_files, "BLOCK_IDS", 30_000)
    tokenizer, texts = load_reference_tokenizer(BYTE_TOKENIZER), [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 20_000)),
        "#",
        *generate_random_texts(2000),
    ]
    rows = [(None, "first"), *enumerate(texts, -5), *[(9000, "twice")] * 2]
    docs = documents(spark, random.Random(0).sample(rows, len(rows))).selectExpr(
        "*", "0 AS part", "'x' AS variant"
    )
    token_files.write_tokens(docs, str(tmp_path), BYTE_TOKENIZER, end_id=2, n_parts=3)
    expected, start = [], 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((start, doc_id, len(ids), ids))
        start += len(ids)
    tokens_df = token_files.read_tokens(spark, str(tmp_path), packed=False)
    assert rows_of(tokens_df, "start", "doc_id", "n_tokens", "ids") == expected


def test_empty_token_store_is_readable_and_not_overwritten(spark, tmp_path):
    token_files.write_tokens(
        documents(spark, []), str(tmp_path), BYTE_TOKENIZER, end_id=2
    )
    assert token_files.read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_tokens(
            documents(spark, [(1, "a")]), str(tmp_path), BYTE_TOKENIZER, end_id=2
        )
