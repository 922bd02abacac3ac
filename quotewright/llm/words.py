"""Vectorized word splitting and hashing on the byte buffers of Arrow arrays.

Words are delimited by ASCII whitespace (the space and characters 9 to 13). A ragged array is stored as flat values
and ``offsets``, as in Arrow: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays derived from one slice of text fit in the CPU caches.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(_GOLDEN_RATIO), -1, 1 << 64))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to offsets."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty_rows], dtype=dtype
    )
    return sums


def filter_ragged(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values selected by ``mask`` and the updated row offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    return list_array.flatten().to_numpy(), counts_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is under ``limit``."""
    starts = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // limit))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def slices_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split texts into contiguous slices of about ``limit`` bytes."""
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def batch_by_size(items: Iterable, size_fn: Callable, limit: int) -> Iterator[list]:
    """Group items into batches, yielding each batch as soon as its total size reaches ``limit``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 32) | (data - np.uint8(9) < 5)


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between the characters ``first`` and ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


class Words:
    """The words in an array of texts, with each word's byte span in ``data`` and its 64-bit hash."""

    def __init__(self, texts: pa.Array):
        terminated_bytes, self.text_offsets = text_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        self.data = np.concatenate([terminated_bytes, np.full(8, 32, np.uint8)])
        boundaries = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash non-empty spans of ``data`` in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            remaining = (end - start).view(np.uint64)
            return mix64(
                (uint64_view[start] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * _GOLDEN_RATIO
            )

        hashes = hash_chunk(starts, ends)
        long_spans = np.flatnonzero(ends - starts > 8)
        n_extra_chunks = (ends[long_spans] - starts[long_spans] - 1) >> 3
        span_idx = np.repeat(long_spans, n_extra_chunks)
        chunk_hashes = hash_chunk(
            starts[span_idx]
            + 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks),
            ends[span_idx],
        )
        np.add.at(hashes, span_idx, chunk_hashes)
        return hashes

    def hash_runs(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Hash word n-grams with a polynomial rolling hash, whose cost is independent of their lengths."""
        powers, inverses = (
            np.cumprod(np.full(len(self.hashes), base))
            for base in (_GOLDEN_RATIO, _GOLDEN_RATIO_INVERSE)
        )
        prefix_sums = np.cumulative_sum(self.hashes * powers, include_initial=True)
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverses[start_indices]
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of ``size`` words within a text, and the per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts_to_offsets(counts)

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts with the words in ``remove_mask`` and their trailing whitespace removed."""
        terminators = self.text_offsets[1:] - 1
        removed_idx = np.flatnonzero(remove_mask)
        next_starts = np.append(self.starts, len(self.data))[removed_idx + 1]
        ends = np.minimum(
            next_starts,
            terminators[np.searchsorted(terminators, self.starts[removed_idx])],
        )
        keep = np.ones(self.text_offsets[-1], bool)
        keep[
            concat_ranges(self.starts[removed_idx], ends - self.starts[removed_idx])
        ] = False
        keep[terminators] = False
        return to_binary_array(
            self.data[: len(keep)][keep],
            counts_to_offsets(row_sums(keep, self.text_offsets)),
        ).view(pa.string())
