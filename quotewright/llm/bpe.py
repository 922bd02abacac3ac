"""Byte-pair encoding (BPE) by depth-first traversal of a trie of distinct words, plus decoding.

Removing the last token from a word's encoding gives the encoding of the remaining prefix. The only state needed per
prefix is therefore its last token. Each trie node derives its last token from those of its ancestors, so a prefix
shared by many words is encoded only once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from quotewright.llm.documents import map_column
from quotewright.llm.tokenizing import (
    SLICE_BYTES,
    RaggedArray,
    WordwiseEncoder,
    to_ragged_array,
    ids_column,
    ids_field,
    load_tokenizer,
    make_pre_tokenizer,
    broadcast_tokenizer,
)
from quotewright.llm.words import to_list_array, split_by_size, text_bytes

# Batch size per trie. Batching bounds memory, and sorting the words first preserves almost all prefix sharing.
WORDS_PER_TRIE = 20_000
_MAX_TRANSITIONS = 80_000
_IDS_PER_BATCH = 1 << 19
_SENTINEL = -1
_TOKEN_MATCH_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


class TrieEncoder:
    """Applies the merges of a ``tokenizers`` BPE model to a batch of words."""

    def __init__(self, model: dict):
        unsupported = [
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        ]
        if model.get("type") != "BPE" or any(
            model.get(option) for option in unsupported
        ):
            raise ValueError(f"the model must be BPE, without any of {unsupported}")
        self._vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        vocab_size = max(self._vocabulary.values()) + 1
        self._length = [1] * vocab_size
        self._rank = [_SENTINEL] * vocab_size
        self._right_part = [_SENTINEL] * vocab_size
        # Both dicts are keyed by ``left * vocab_size + right``, which uses less than half the memory of a tuple key.
        self._merges: dict[int, int] = {}
        self._transitions: dict[int, int] = {}
        merge_inputs: set[int] = set()
        for rank, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right, merged = (
                self._vocabulary[token] for token in (*pair, "".join(pair))
            )
            if merged in merge_inputs or self._rank[merged] != _SENTINEL:
                raise ValueError(
                    "each token must come from one merge, ahead of the merges that use it"
                )
            merge_inputs.update((left, right))
            self._merges[left * vocab_size + right] = merged
            self._length[merged] = self._length[left] + self._length[right]
            self._rank[merged], self._right_part[merged] = rank, right

    def _grown(self, prev_token: int, token: int) -> int:
        """Return the token that ``token`` merges into after a prefix ending in ``prev_token``, or ``_SENTINEL``.

        At earlier merge steps, the prefix ended in the right part of ``prev_token``, and before that in the right part
        of that token. ``token`` merges with the earliest of these it can before a merge within the prefix consumes it.
        """
        vocab_size = len(self._rank)
        best_merge, rank_limit = _SENTINEL, vocab_size
        while prev_token != _SENTINEL:
            merged = self._merges.get(prev_token * vocab_size + token)
            if merged is not None and self._rank[merged] < rank_limit:
                best_merge = merged
            prev_token, rank_limit = (
                self._right_part[prev_token],
                self._rank[prev_token],
            )
        return best_merge

    def _trie(self, words: Iterable[str]) -> dict:
        """Build a trie of nested dicts keyed by symbol id, skipping unknown symbols.

        The ``None`` key of a node holds the words that end there.
        """
        root, get_symbol_id = {}, self._vocabulary.get
        for word in words:
            node = root
            for symbol in map(
                get_symbol_id, [*word[:-1], word[-1] + self._suffix] if word else ()
            ):
                if symbol is not None:
                    node = node.get(symbol) or node.setdefault(symbol, {})
            node.setdefault(None, []).append(word)
        return root

    def _walk(self, root: dict) -> Iterator[tuple[str, list[int]]]:
        token_lengths = self._length
        vocab_size = len(self._length)
        transitions = self._transitions
        last_tokens, stack = [], [(0, _SENTINEL, root)]
        while stack:
            depth, token, node = stack.pop()
            start = depth - 1
            while start > 0:
                pair_key = last_tokens[start] * vocab_size + token
                if (merged := transitions.get(pair_key)) is None:
                    merged = transitions[pair_key] = self._grown(
                        last_tokens[start], token
                    )
                if merged == _SENTINEL:
                    break
                token = merged
                start = depth - token_lengths[merged]
            last_tokens[depth:] = [token]
            for symbol, child in node.items():
                if symbol is not None:
                    stack.append((depth + 1, symbol, child))
                    continue
                ids, end = [], depth
                while end:
                    ids.append(last_tokens[end])
                    end -= token_lengths[last_tokens[end]]
                ids.reverse()
                for word in child:
                    yield word, ids

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids of each distinct word."""
        encodings = {}
        for batch in batched(sorted(set(words)), WORDS_PER_TRIE):
            if len(self._transitions) > _MAX_TRANSITIONS:
                self._transitions.clear()
            encodings.update(self._walk(self._trie(batch)))
        return encodings


def _build_text_encoder(tokenizer_json: str) -> WordwiseEncoder:
    """Build an encoder that combines the tokenizer's normalizer and pre-tokenizer with ``TrieEncoder``."""
    tokenizer = load_tokenizer(tokenizer_json)
    config = json.loads(tokenizer_json)
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in _TOKEN_MATCH_FLAGS
    ):
        raise ValueError("added tokens must match literally")
    trie = TrieEncoder(config["model"])
    pre_tokenize = make_pre_tokenizer(tokenizer)
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    split_on_added = re.compile(
        f"({'|'.join(map(re.escape, sorted(added_ids, key=len, reverse=True))) or '(?!)'})"
    ).split

    def split_word(word: str) -> list[str | int]:
        return [
            piece
            for part in split_on_added(word)
            for piece in (
                [added_ids[part]] if part in added_ids else pre_tokenize(part)
            )
        ]

    def encode_words(words: list[str]) -> RaggedArray:
        pieces = list(map(split_word, words))
        ids = trie.encode(
            piece for word in pieces for piece in word if isinstance(piece, str)
        )
        ids.update({token: [token] for token in added_ids.values()})
        return to_ragged_array(
            [token for piece in word for token in ids[piece]] for word in pieces
        )

    return WordwiseEncoder(tokenizer, encode_words)


class _Decoder:
    """Decodes token ids in bulk, skipping unknown ids. Joins tokens with spaces if the tokenizer has no decoder."""

    def __init__(self, tokenizer: Tokenizer):
        self._unknown = max(tokenizer.get_vocab().values()) + 1
        self._decoder = tokenizer.decoder
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(self._unknown + 1)), pa.string()
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        tokens = self._tokens.take(np.minimum(ids, self._unknown))
        if tokens.null_count:
            tokens, offsets = tokens.drop_null(), np.searchsorted(
                np.flatnonzero(tokens.is_valid()), offsets
            )
        if self._decoder is None:
            return pc.binary_join(to_list_array(tokens, offsets), " ")
        return pa.array(
            (
                self._decoder.decode(tokens[start:end].to_pylist())
                for start, end in pairwise(offsets)
            ),
            pa.string(),
        )


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    packed: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and add ``n_tokens`` and ``ids``, matching the ``tokenizers`` library for the same file.

    Special tokens are not inserted, but any that appear in the text get their ids. There is no truncation or padding,
    and null or empty text has no ids. With ``packed``, ids are concatenated little-endian uint32 values; otherwise they
    are an array. ``with_decoded`` also adds the output of ``decode``, avoiding a second round trip to Python.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        encoder = _build_text_encoder(tokenizer_broadcast.value)
        decoders = (
            [_Decoder(load_tokenizer(tokenizer_broadcast.value))]
            if with_decoded
            else []
        )
        for all_ids, all_offsets in map(encoder.encode, batches):
            for rows in split_by_size(np.diff(all_offsets), _IDS_PER_BATCH):
                bounds = all_offsets[rows.start : rows.stop + 1]
                ids, offsets = all_ids[bounds[0] : bounds[-1]], bounds - bounds[0]
                yield [
                    np.diff(offsets),
                    ids_column(ids, offsets, packed),
                    *(d.decode(ids, offsets) for d in decoders),
                ]

    output_schema = f"n_tokens long, {ids_field(packed)}" + (
        ", decoded_text string" if with_decoded else ""
    )
    return map_column(docs, encode_batches, output_schema, slice_bytes=SLICE_BYTES)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the packed ``ids`` into ``decoded_text``, matching the ``tokenizers`` library with special tokens kept.

    Null ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    tokenizer_broadcast = broadcast_tokenizer(encoded.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        decoder = _Decoder(load_tokenizer(tokenizer_broadcast.value))
        for data, offsets in map(text_bytes, batches):
            yield [decoder.decode(data.view("<u4"), offsets // 4)]

    return map_column(encoded, decode_batches, "decoded_text string", col("ids"))
