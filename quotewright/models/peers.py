"""Find each symbol's most correlated peers with a random projection LSH forest (Bawa, Condie and Ganesan, 2005).

Returns are centred and normalised to unit length, so correlation is a dot product. Each tree sorts the symbols by a
hash code that encodes the nearest of a few random directions at each level, so correlated symbols tend to be close
together. The sorted symbols are split into equal-sized leaves and compared only within a leaf, regardless of data skew.

The number of trees doubles until new trees mostly return matches that were already found. All input sizes use the
same code path, with no sampling or broadcasting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quotewright.functions.batches import collect_arrays_by_key
from quotewright.functions.expressions import aliased_columns, over
from quotewright.runtime import (
    checkpoint,
    register_pickle_by_value,
    repartition_for_parallelism,
)
from quotewright.sources.schemas import SYMBOL_KEY

register_pickle_by_value(__name__)

N_PEERS = 5
WINDOW_DATES = 252
TARGET_RECALL = 0.95
LEAF_SIZE = 256
INITIAL_TREES = 4

_LEVELS, _DIRECTIONS = 8, 64


def _unit_vectors(returns: DataFrame, n_dates: int) -> DataFrame:
    latest_dates = (
        returns.selectExpr("date")
        .distinct()
        .sort("date", ascending=False)
        .limit(n_dates)
    )
    date_span = latest_dates.selectExpr(
        "named_struct('first', min(date), 'n', count(*))"
    )
    symbol_window = over(SYMBOL_KEY)
    normalized = (
        returns.withColumn("span", date_span.scalar())
        .where("date >= span.first")
        .selectExpr(
            "*",
            f"count(*) {symbol_window} AS n",
            f"avg(log_return) {symbol_window} AS mean",
            f"stddev_pop(log_return) {symbol_window} AS deviation",
        )
        .where("n = span.n AND deviation > 0")
        .selectExpr(
            "symbol", "date", "(log_return - mean) / deviation / sqrt(n) AS vector"
        )
    )
    return collect_arrays_by_key(normalized, SYMBOL_KEY, ["date", "vector"]).drop(
        "date"
    )


def _assign_leaves(
    vectors: DataFrame, n_symbols: int, trees: range, n_leaves: int
) -> DataFrame:
    """Assign each symbol a ``leaf`` in each of ``trees``. Leaf IDs are unique across these trees."""

    def compute_hash_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.stack(batch.vector)
            for tree in trees:
                directions = np.random.default_rng(tree).normal(
                    size=(_LEVELS, points.shape[1], _DIRECTIONS)
                )
                codes = _DIRECTIONS ** np.arange(_LEVELS) @ (
                    points @ directions
                ).argmax(axis=2)
                yield batch[SYMBOL_KEY].assign(tree=tree, code=codes)

    hashed = vectors.mapInPandas(
        compute_hash_codes, "symbol STRING, tree INT, code BIGINT"
    )
    position_exprs = (
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS id",
    )
    ordered = checkpoint(
        hashed.sort("tree", "code", "symbol").selectExpr("symbol", *position_exprs)
    )
    partition_stats = ordered.groupBy("part").agg(
        *aliased_columns(n="count(*)", first_id="min(id)")
    )
    # This window is unpartitioned, but its input has only one row per Spark partition.
    offsets = partition_stats.selectExpr(
        "part", "sum(n) OVER (ORDER BY part) - n - first_id AS shift"
    )
    return ordered.join(offsets, "part").selectExpr(
        "symbol", f"(id + shift) * {n_leaves} DIV {n_symbols} AS leaf"
    )


def _top_matches(matches: DataFrame, n_peers: int) -> DataFrame:
    """Return each symbol's top ``n_peers`` distinct matches, flagged as ``old``, ``new`` or both."""
    deduplicated = matches.groupBy("symbol", "peer").agg(
        *aliased_columns(correlation="max(correlation)", old="max(old)", new="max(new)")
    )
    ranked = deduplicated.selectExpr(
        "*", f"row_number() {over(SYMBOL_KEY, 'correlation DESC, peer')} AS peer_rank"
    )
    return ranked.where(f"peer_rank <= {n_peers}")


def _match_within_leaves(leaves: DataFrame, n_peers: int) -> DataFrame:
    def match_leaf(leaf):
        leaf = leaf.sort_values("symbol")
        points = np.stack(leaf.vector)
        symbols = leaf.symbol.to_numpy()
        # Round so that equal correlations tie consistently across leaves, regardless of summation order.
        scores = (points @ points.T).round(12).clip(-1, 1)
        np.fill_diagonal(scores, -np.inf)
        top_idx = np.argsort(-scores, axis=1, kind="stable")[
            :, : min(n_peers, len(leaf) - 1)
        ]
        query_idx = np.repeat(np.arange(len(leaf)), top_idx.shape[1])
        peer_idx = top_idx.ravel()
        return pd.DataFrame(
            {
                "symbol": symbols[query_idx],
                "peer": symbols[peer_idx],
                "correlation": scores[query_idx, peer_idx],
            }
        )

    return (
        repartition_for_parallelism(leaves, "leaf")
        .groupBy("leaf")
        .applyInPandas(match_leaf, "symbol STRING, peer STRING, correlation DOUBLE")
    )


def search_peers(
    returns: DataFrame,
    n_peers: int = N_PEERS,
    n_dates: int = WINDOW_DATES,
    recall: float = TARGET_RECALL,
    leaf_size: int = LEAF_SIZE,
) -> tuple[DataFrame, int]:
    """Return the result of ``correlated_peers`` and the number of comparisons made per symbol.

    The fraction of the new trees' top matches that the old trees did not find estimates the miss rate of half the
    forest. The miss rate of the whole forest is roughly its square.
    """
    vectors = checkpoint(_unit_vectors(returns, n_dates))
    n_symbols = max(1, vectors.count())
    n_leaves = math.ceil(n_symbols / max(leaf_size, 2 * n_peers + 2))

    def search_trees(trees: range) -> DataFrame:
        matches = _match_within_leaves(
            _assign_leaves(vectors, n_symbols, trees, n_leaves).join(vectors, "symbol"),
            n_peers,
        )
        return matches.selectExpr("*", "false AS old", "true AS new")

    best_matches = search_trees(range(INITIAL_TREES))
    n_trees = INITIAL_TREES
    miss_rate = 1.0
    while miss_rate**2 > 1 - recall:
        old_matches = best_matches.selectExpr(
            "symbol", "peer", "correlation", "true AS old", "false AS new"
        )
        best_matches = checkpoint(
            _top_matches(
                old_matches.union(search_trees(range(n_trees, 2 * n_trees))), n_peers
            )
        )
        n_trees = 2 * n_trees
        miss_rate = (
            best_matches.where("new")
            .selectExpr("coalesce(avg(int(NOT old)), 0)")
            .first()[0]
        )
    return best_matches.selectExpr(
        "symbol", "peer_rank", "peer", "correlation"
    ), n_trees * math.ceil(n_symbols / n_leaves)


def correlated_peers(returns: DataFrame, **kwargs: float) -> DataFrame:
    """Return the ranked peers of each symbol whose returns over the latest dates are complete and not constant.

    ``kwargs`` are passed to ``search_peers``. The correlations are exact, but the search is approximate: it finds
    roughly a fraction ``recall`` or more of the true peers.
    """
    return search_peers(returns, **kwargs)[0]
