"""Collect per-snapshot row counts before quotes are shuffled.

The count scans only two columns and provides statistics that Spark cannot estimate: whether any snapshot is too
large for a single task, and whether there are few enough snapshots to broadcast their closes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from quotewright.functions.expressions import literal, aliased_columns
from quotewright.runtime import (
    broadcast_if_small,
    cached,
    partition_by_size,
    shuffle_width,
)
from quotewright.sources.schemas import BAR_KEY, SNAPSHOT_KEY

# A snapshot within both thresholds is too small to cause a straggler task, regardless of the partition count.
SKEW_ROW_THRESHOLD = 100_000
SKEW_SHARE_THRESHOLD = 0.1


def snapshot_sizes(quotes: DataFrame) -> DataFrame:
    """Return the row count of each snapshot as ``n_rows``."""
    return quotes.groupBy(*SNAPSHOT_KEY).agg(*aliased_columns(n_rows="count(*)"))


class SnapshotStats:
    """Statistics for partitioning and broadcast decisions, derived from ``snapshot_sizes``.

    ``sizes`` is read several times, so cache or persist it first.
    """

    def __init__(self, sizes: DataFrame):
        self.snapshots = sizes.selectExpr(*SNAPSHOT_KEY)
        avg_partition_rows = f"sum(n_rows) / {shuffle_width(sizes.sparkSession)}"
        threshold_expr = f"greatest({avg_partition_rows}, least({SKEW_ROW_THRESHOLD}, sum(n_rows) * {literal(SKEW_SHARE_THRESHOLD)}))"
        count_exprs = "count(*)", "coalesce(sum(n_rows), 0)", "coalesce(max(n_rows), 0)"
        totals = sizes.selectExpr(
            *count_exprs, "min(date)", "max(date)", threshold_expr
        )
        (
            self.n_snapshots,
            self.n_rows,
            max_snapshot_rows,
            self.first_date,
            self.last_date,
            skew_threshold,
        ) = totals.first()
        self.is_skewed = max_snapshot_rows > skew_threshold
        # Safe to broadcast: each hot snapshot exceeds the average partition size, so there are fewer than partitions.
        self.hot_snapshots = broadcast(
            sizes.filter(col("n_rows") > skew_threshold).selectExpr(*SNAPSHOT_KEY)
        )

    @property
    def spans_date(self) -> Column:
        """Predicate for a ``date`` between the first and last snapshot, inclusive. Filtering on it prunes the scan."""
        return col("date").between(self.first_date, self.last_date)

    def colocate(self, quotes: DataFrame) -> DataFrame:
        """Repartition quotes by snapshot key, unless the snapshot sizes are skewed.

        Downstream operations by contract, expiry or snapshot then need no further shuffle. Skewed quotes are
        returned unchanged, so that each operation can reduce them before shuffling on its own finer-grained key.
        """
        return (
            quotes
            if self.is_skewed
            else partition_by_size(quotes, self.n_rows, *SNAPSHOT_KEY)
        )

    def closes(self, bars: DataFrame) -> DataFrame:
        """Return at most one close per snapshot from clean bars, broadcast if small to avoid shuffling quotes."""
        snapshot_keys = broadcast_if_small(
            self.snapshots.toDF(*BAR_KEY), self.n_snapshots
        )
        bars_in_range = bars.filter(self.spans_date).selectExpr(*BAR_KEY, "close")
        return broadcast_if_small(
            bars_in_range.join(snapshot_keys, BAR_KEY, "left_semi"), self.n_snapshots
        )


@contextmanager
def take_census(quotes: DataFrame) -> Iterator[SnapshotStats]:
    """Yield ``SnapshotStats`` for ``quotes``, caching the snapshot sizes for the duration of the ``with`` block."""
    with cached(snapshot_sizes(quotes)) as sizes:
        yield SnapshotStats(sizes)
