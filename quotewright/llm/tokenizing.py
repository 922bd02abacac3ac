"""Shared helpers for the tokenization operators: tokenizer loading, packed ids, and cached per-word encoding."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quotewright.llm.words import (
    to_binary_array,
    to_list_array,
    in_ascii_range,
    is_space,
    text_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Texts are encoded in slices of this size. The word cache is re-indexed for every slice, so slices must not be small.
SLICE_BYTES = 8 << 20
# Keeps the cached words plus a slice's new words under 2**20, where Arrow's hash table would grow fourfold.
MAX_KNOWN_WORDS = 750_000
# A word and its ids take about 500 bytes as Python objects, so new words are converted from Arrow in batches of this size.
WORDS_PER_CALL = 2_000

RaggedArray = tuple[np.ndarray, np.ndarray]

_PROBE_TEXT = "It's  one, Two.\n\n three \t4.5 é,\u00a0 x... y.'s\r\nz-z! "


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` JSON file. A bare file name is resolved against ``TOKENIZER_DIR``."""
    path = Path(tokenizer_file)
    if not os.path.dirname(tokenizer_file):
        path = os.environ.get(TOKENIZER_DIR_ENV_VAR, "") / path
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism defaults to off so it does not compete with Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ids_field(packed: bool) -> str:
    """Return the DDL for the ``ids`` column: binary (little-endian uint32 values) if ``packed``, otherwise an array."""
    return f"ids {'binary' if packed else 'array<int>'}"


def ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build the Arrow array for the column declared by ``ids_field``."""
    return (
        to_binary_array(ids.astype("<u4", copy=False), 4 * offsets)
        if packed
        else to_list_array(ids.astype(np.int32), offsets)
    )


def to_ragged_array(id_lists: Iterable[list[int]]) -> RaggedArray:
    """Convert lists of ids to a ragged array. The lists are not retained, which reduces garbage collection overhead."""
    ids, offsets = array("I"), array("q", [0])
    for row_ids in id_lists:
        ids.fromlist(row_ids)
        offsets.append(len(ids))
    return np.asarray(ids), np.asarray(offsets)


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's offset into them.

    Splits occur before the last character of each whitespace run, also after it if it is a newline, and before
    punctuation (``!`` to ``/``) that follows an ASCII letter. Whitespace is not split when the next character might be
    non-ASCII whitespace (UTF-8 lead bytes C2 and E1 to E3) or the ``<`` of a special token.
    """
    data, offsets = text_bytes(texts)
    can_start_word = (
        (data > 32)
        & (data != ord("<"))
        & (data != 0xC2)
        & ~in_ascii_range(data, "\xe1", "\xe3")
    )
    can_start_word[offsets[offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space(data[:-1]) & can_start_word[1:]
    is_boundary[1:-1] |= (data[:-1] == ord("\n")) & can_start_word[1:]
    is_boundary[1:-1] |= in_ascii_range(data[1:], "!", "/") & in_ascii_range(
        data[:-1] | 32, "a", "z"
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def make_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalizes a text and splits it into the pre-tokens within which ``tokenizer`` merges."""
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    if tokenizer.pre_tokenizer is None:
        return lambda text: [normalize(text)]
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [piece for piece, _ in split(normalize(text))]


def supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Check that an edge-case probe text tokenizes identically as a whole and after ``split_into_words``."""
    probe = _PROBE_TEXT + "".join(
        f"\n\n{token.content} a"
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    words = split_into_words(pa.array([probe]))[0].cast(pa.string()).to_pylist()
    steps = (
        make_pre_tokenizer(tokenizer),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )
    return all(
        step(probe) == [piece for word in words for piece in step(word)]
        for step in steps
    )


class WordwiseEncoder:
    """Encodes texts word by word, calling ``encode_words`` only for words that are not cached.

    Falls back to encoding whole texts if the tokenizer depends on context across word boundaries.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode_words: Callable[[list[str]], RaggedArray]
    ):
        self._encode_words = encode_words
        self._by_word = supports_wordwise_encoding(tokenizer)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_unseen(self, words: pa.Array) -> pa.Array:
        """Return the ids of each word. Words are batched by common prefix, ignoring case and leading whitespace."""
        order = pc.sort_indices(
            pc.ascii_lower(pc.ascii_ltrim_whitespace(words.view(pa.string())))
        )
        encoded = [self._ids[:0]]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words.take(order[start : start + WORDS_PER_CALL]).to_pylist()
            encoded.append(
                to_list_array(
                    *self._encode_words(
                        [word.decode(errors="replace") for word in batch]
                    )
                )
            )
        return pa.concat_arrays(encoded).take(pc.sort_indices(order))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of all texts as a ragged array."""
        whole_texts = texts.cast(pa.binary()), np.arange(len(texts) + 1)
        words, offsets = split_into_words(texts) if self._by_word else whole_texts
        dict_encoded = (
            pa.chunked_array([self._words, words]).dictionary_encode().combine_chunks()
        )
        ids_by_word = pa.concat_arrays(
            [
                self._ids,
                self._encode_unseen(dict_encoded.dictionary[len(self._words) :]),
            ]
        )
        ids = ids_by_word.take(dict_encoded.indices[len(self._words) :])
        # Frequent words tend to appear early, so cache the first ones seen.
        n_cached = min(
            MAX_KNOWN_WORDS,
            np.searchsorted(text_bytes(dict_encoded.dictionary)[1], 2 * SLICE_BYTES),
        )
        self._words, self._ids = (
            dict_encoded.dictionary[:n_cached],
            ids_by_word[:n_cached],
        )
        pa.default_memory_pool().release_unused()
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)
