"""Pack many small records into a few rows to reduce shuffle overhead.

A packet is a row with a ``shard`` and one binary column per field, holding the 64-bit values of all of a task's records
for that shard. Spark partitions, sorts and compresses packets at a fraction of the cost of one row per record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from quotewright.llm.words import to_binary_array, run_start_mask, text_bytes


def pack_by_shard(shards: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack records into one packet per shard, preserving their order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shard_starts = np.flatnonzero(run_start_mask(shards[order]))
    offsets = 8 * np.append(shard_starts, len(order))
    columns = {
        name: to_binary_array(values[order], offsets) for name, values in fields.items()
    }
    return pa.record_batch({"shard": shards[order[shard_starts]], **columns})


def unpack_fields(packets: Iterable[pa.RecordBatch], *fields: str) -> list[np.ndarray]:
    """Return one int64 array per field, concatenated across all ``packets``."""
    batches = list(packets)
    empty = np.empty(0, np.uint8)
    buffers_by_field = (
        [text_bytes(batch[name])[0] for batch in batches] for name in fields
    )
    return [
        np.concatenate([empty, *buffers]).view(np.int64) for buffers in buffers_by_field
    ]


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Lazily group a partition's batches by ``keys``. The rows must already be sorted by ``keys``."""

    def split_on_key_change() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_group_start = np.any(
                [
                    run_start_mask(batch[key].to_numpy(zero_copy_only=False))
                    for key in keys
                ],
                axis=0,
            )
            for start, end in pairwise([*np.flatnonzero(is_group_start), len(batch)]):
                yield batch[start:end]

    return groupby(
        split_on_key_change(),
        lambda chunk: tuple(chunk[key][0].as_py() for key in keys),
    )
