"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict each id. Order 0 uses the id frequencies seen so far in the block. Order 1 predicts the id that
last followed the previous id, and order 2 the id that last followed the previous two. A linear mixture of the three
drives the arithmetic coder. A prediction's weight depends on its streak of consecutive hits, and the weights are
adapted online by expectation-maximisation. All state is reset for each block, and only integer arithmetic is used.

A block is split into *lanes* of consecutive ids. Each lane has its own coder, but the lanes share the models and
advance in lockstep, so each step encodes one id per lane with a few vectorised operations.

Encoded block layout:

- four little-endian 32-bit integers: the CRC-32 of the rest of the block, the CRC-32 of the ids, the number of ids,
  and the number of distinct ids;
- the sorted distinct ids, delta-encoded as bytes, followed by a 32-bit integer for each delta escaped with byte 255;
- one byte per lane with its number of 32-bit digits, followed by the digits of all lanes, big-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections import deque

import numpy as np

from quotewright.llm.words import counts_to_offsets

BLOCK_IDS = 1 << 20
IDS_PER_LANE = 256

_HEADER = "<III"
_LONG_GAP = 255
# The range stays between these two powers of two. It is renormalised by 32 bits when it drops below the lower bound.
_LOW_BITS, _HIGH_BITS = 24, 56
# Approximate total of the scaled counts, and maximum weight of a prediction. The mixture fits in the minimum range.
_COUNT_TOTAL, _MAX_WEIGHT = 1 << 16, 1 << 22
_ORDER2_BITS = 17
# Odd multipliers for hashing a pair of symbols into the order-2 table.
_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
_STREAK_BITS, _MAX_STREAK = 2, 3
# Steps at which counts and weights are refreshed. More frequent early on, when each id is most informative.
_REFRESH_STEPS = frozenset([0, 1, 2, 4, 8, 16, 32, 64, 128, 192])
_WEIGHT_SAMPLE_IDS = 4096


class _ContextPredictor:
    """Tracks the symbol that last followed each context, and its streak of consecutive hits."""

    def __init__(self, n_contexts: int, n_lanes: int):
        self.table = np.zeros(n_contexts, np.int32)
        self.context = np.zeros(n_lanes, np.intp)
        self.recent = deque(maxlen=1 + _WEIGHT_SAMPLE_IDS // n_lanes)

    def reweigh(self, count_total: int) -> None:
        """Re-estimate the weight of each streak length relative to the order-0 counts, using the recent symbols."""
        responsibilities = np.tile([[1 << 8], [8 << 8]], _MAX_STREAK + 1)
        if self.recent:
            streak, *component_freqs, total_freq = map(
                np.concatenate, zip(*self.recent)
            )
            for responsibility, freq in zip(responsibilities, component_freqs):
                np.add.at(
                    responsibility, streak, (freq.astype(np.int64) << 8) // total_freq
                )
        self.weights = np.minimum(
            count_total * responsibilities[0] // responsibilities[1], _MAX_WEIGHT
        ).astype(np.int32)

    def predict(self) -> None:
        entry = self.table.take(self.context)
        self.guess, self.streak = entry >> _STREAK_BITS, entry & _MAX_STREAK
        self.weight = self.weights.take(self.streak)

    def learn(self, symbol: np.ndarray, next_context: np.ndarray) -> np.ndarray:
        """Record ``symbol`` for the current context, and return the prediction's weight on a hit or 0 on a miss."""
        hit = self.guess == symbol
        self.table[self.context] = (
            symbol << _STREAK_BITS | np.minimum(self.streak + 1, _MAX_STREAK) * hit
        )
        self.context = next_context.astype(np.intp)
        return self.weight * hit


class _MixtureModel:
    """Mixes the three models over ``symbols[step, lane]``, the rank of each id among the block's distinct ids."""

    def __init__(self, symbols: np.ndarray, n_distinct: int):
        n_lanes = symbols.shape[1]
        self.symbols = symbols
        self.seen = np.zeros(n_distinct, np.int64)
        self.n_counted = 0
        self.one = _ContextPredictor(n_distinct, n_lanes)
        self.two = _ContextPredictor(1 << _ORDER2_BITS, n_lanes)
        self.previous = np.zeros(n_lanes, np.uint32)

    def _refresh(self, step: int) -> None:
        self.seen += np.bincount(
            self.symbols[self.n_counted : step].ravel(), minlength=len(self.seen)
        )
        self.counts, self.n_counted = (
            1 + self.seen * _COUNT_TOTAL // (self.seen.sum() + 1)
        ).astype(np.int32), step
        self.below = counts_to_offsets(self.counts).astype(np.int32)
        self.symbol_at = np.repeat(
            np.arange(len(self.seen), dtype=np.int32), self.counts
        )
        for predictor in (self.one, self.two):
            predictor.reweigh(len(self.symbol_at))

    def predict(self, step: int) -> np.ndarray:
        """Mix the predictions for ``step``, and return each lane's total frequency."""
        if step in _REFRESH_STEPS:
            self._refresh(step)
        self.one.predict()
        self.two.predict()
        return self.one.weight + self.two.weight + len(self.symbol_at)

    def locate(self, position: np.ndarray) -> np.ndarray:
        """Return the symbol whose cumulative frequency interval contains ``position``.

        Subtracting the prediction weights reduces this to a lookup in the order-0 table.
        """
        order1, order2 = self.one, self.two
        is_order2_first = order2.guess < order1.guess
        order1_offset = (
            position - self.below.take(order1.guess) - order2.weight * is_order2_first
        )
        order2_offset = (
            position - self.below.take(order2.guess) - order1.weight * ~is_order2_first
        )
        weight_below = np.minimum(
            np.maximum(order1_offset, 0), order1.weight
        ) + np.minimum(np.maximum(order2_offset, 0), order2.weight)
        return self.symbol_at.take(position - weight_below)

    def observe(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the models with ``symbol``, and return its cumulative frequency and frequency before the update."""
        order1 = self.one
        order2 = self.two
        index = symbol.astype(np.intp)
        current = symbol.view(np.uint32)
        cum_freq = (
            self.below.take(index)
            + order1.weight * (order1.guess < symbol)
            + order2.weight * (order2.guess < symbol)
        )
        pair_hash, self.previous = (
            current * _HASH_MULTIPLIERS[0] + self.previous * _HASH_MULTIPLIERS[1]
        ) >> (32 - _ORDER2_BITS), current
        order0_freq = self.counts.take(index)
        order1_freq = order1.learn(symbol, index)
        order2_freq = order2.learn(symbol, pair_hash)
        freq = order0_freq + order1_freq + order2_freq
        order1.recent.append((order1.streak, order1_freq, order0_freq, freq))
        order2.recent.append((order2.streak, order2_freq, order0_freq, freq))
        return cum_freq, freq


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return ``(n_steps, n_lanes)`` for a block of ``n_ids`` ids. The last lanes are padded."""
    n_lanes = -(-n_ids // IDS_PER_LANE)
    return -(-n_ids // n_lanes), n_lanes


def _encode_symbols(symbols: np.ndarray, n_distinct: int) -> bytes:
    model = _MixtureModel(symbols, n_distinct)
    n_lanes = symbols.shape[1]
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, 1 << _HIGH_BITS)
    digit_lanes, digits = [], []
    for step, symbol in enumerate(symbols):
        width //= model.predict(step)
        cum_freq, freq = model.observe(symbol)
        low += width * cum_freq
        width *= freq
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        renorm_low = low[renorm_lanes]
        digit_lanes.append(renorm_lanes)
        digits.append(renorm_low >> _LOW_BITS)
        low[renorm_lanes] = (renorm_low & (1 << _LOW_BITS) - 1) << 32
        width[renorm_lanes] <<= 32
    digit_lanes = np.concatenate([*digit_lanes, np.arange(n_lanes)]).astype(
        np.min_scalar_type(n_lanes)
    )
    digits = np.concatenate([*digits, -(-low >> _LOW_BITS)])[
        np.argsort(digit_lanes, kind="stable")
    ]
    # Propagate carries to the preceding digit. A lane's first digit never overflows, so carries stay within the lane.
    while (carries := digits >> 32).any():
        digits = (digits & 0xFFFFFFFF) + np.roll(carries, -1)
    return (
        np.bincount(digit_lanes).astype(np.uint8).tobytes()
        + digits.astype(">u4").tobytes()
    )


def _decode_symbols(encoded: bytes, n_ids: int, n_distinct: int) -> np.ndarray:
    symbols = np.zeros(_block_shape(n_ids), np.int32)
    model = _MixtureModel(symbols, n_distinct)
    n_lanes = symbols.shape[1]
    lane_offsets = counts_to_offsets(np.frombuffer(encoded, np.uint8, n_lanes))
    # Zero-pad each lane and shift by one byte, so its first two digits hold the initial 56-bit decoder state.
    padded = np.insert(
        np.frombuffer(encoded, ">u4", offset=n_lanes), np.repeat(lane_offsets[1:], 2), 0
    )
    digits = np.roll(padded.view(np.uint8), 1).view(">u4").astype(np.int64)
    cursor = lane_offsets[:-1] + 2 * np.arange(1, n_lanes + 1)
    value = digits[cursor - 2] << 32 | digits[cursor - 1]
    width = np.full(n_lanes, 1 << _HIGH_BITS)
    for step in range(len(symbols)):
        width //= model.predict(step)
        symbol = symbols[step] = model.locate((value // width).astype(np.int32))
        cum_freq, freq = model.observe(symbol)
        value -= width * cum_freq
        width *= freq
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        read_positions = cursor[renorm_lanes]
        value[renorm_lanes], cursor[renorm_lanes] = (
            value[renorm_lanes] << 32 | digits[read_positions],
            read_positions + 1,
        )
        width[renorm_lanes] <<= 32
    return symbols


def encode_block(ids: np.ndarray) -> bytes:
    """Encode a block of 1 to ``BLOCK_IDS`` token ids."""
    if not 0 < len(ids) <= BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {BLOCK_IDS} ids")
    is_present = np.bincount(ids) > 0
    deltas = np.diff(np.flatnonzero(is_present), prepend=0).astype("<u4")
    lanes = np.zeros(_block_shape(len(ids))[::-1], np.int32)
    lanes.ravel()[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    parts = [
        struct.pack(_HEADER, zlib.crc32(ids.astype("<u4")), len(ids), len(deltas)),
        np.minimum(deltas, _LONG_GAP).astype(np.uint8),
        deltas[deltas >= _LONG_GAP],
        _encode_symbols(lanes.T.copy(), len(deltas)),
    ]
    body = b"".join(parts)
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``ValueError`` if the bytes or the decoded ids fail their checksum."""
    body = block[4:]
    header_size = struct.calcsize(_HEADER)
    if len(body) < header_size or int.from_bytes(block[:4], "little") != zlib.crc32(
        body
    ):
        raise ValueError(
            "a block of token ids is damaged: its bytes fail their checksum"
        )
    checksum, n_ids, n_distinct = struct.unpack_from(_HEADER, body)
    deltas = np.frombuffer(body, np.uint8, n_distinct, header_size).astype("<u4")
    escaped_indices = np.flatnonzero(deltas == _LONG_GAP)
    deltas[escaped_indices] = np.frombuffer(
        body, "<u4", len(escaped_indices), header_size + n_distinct
    )
    symbols = _decode_symbols(
        body[header_size + n_distinct + 4 * len(escaped_indices) :], n_ids, n_distinct
    )
    ids = np.cumsum(deltas, dtype="<u4").take(symbols).T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise ValueError("a block of token ids is damaged: its ids fail their checksum")
    return ids
