"""Return correlations for specified pairs of symbols.

Joining returns to pairs would shuffle one row per pair and day. Instead, symbols are hashed into blocks and
the pairs between two blocks form a tile. Each symbol's return history is shuffled once per tile that needs
it, and a task never holds more than two blocks of histories.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quotewright.functions.batches import collect_arrays_by_key
from quotewright.functions.statistics import NOISE_FLOOR
from quotewright.runtime import (
    checkpoint,
    register_pickle_by_value,
    repartition_for_parallelism,
)
from quotewright.sources.schemas import SYMBOL_KEY

register_pickle_by_value(__name__)

MIN_OVERLAPPING_RETURNS = 20
SYMBOLS_PER_BLOCK = 256

_PAIR_KEY = ["symbol_a", "symbol_b"]


def _block(symbol_col: str, n_blocks: int) -> str:
    return f"pmod(xxhash64({symbol_col}), {n_blocks})"


def _correlate_tile(pairs: pd.DataFrame, histories: pd.DataFrame) -> pd.DataFrame:
    if histories.empty:
        return pairs[_PAIR_KEY].assign(n_returns=0, correlation=np.nan)
    # Build matrices with one row per symbol and one column per date span. Symbols without returns map to an
    # all-zero last row.
    row_idx = np.repeat(np.arange(len(histories)), histories.span.map(len))
    col_idx, _ = pd.factorize(np.concatenate(histories.span))
    returns, mask = np.zeros((2, len(histories) + 1, col_idx.max() + 1))
    returns[row_idx, col_idx], mask[row_idx, col_idx] = (
        np.concatenate(histories.log_return),
        1,
    )
    (rows_a, inverse_a), (rows_b, inverse_b) = (
        np.unique(
            pd.Index(histories.symbol).get_indexer(pairs[symbol_col]),
            return_inverse=True,
        )
        for symbol_col in _PAIR_KEY
    )

    def pairwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left[rows_a] @ right[rows_b].T)[inverse_a, inverse_b]

    n = pairwise_dot(mask, mask)
    sum_a = pairwise_dot(returns, mask)
    sum_b = pairwise_dot(mask, returns)
    divisor = np.maximum(n, 1)

    def centered_norm(sum_squares: np.ndarray, sums: np.ndarray) -> np.ndarray:
        centered_squares = sum_squares - sums**2 / divisor
        return np.sqrt(
            np.where(
                centered_squares > NOISE_FLOOR * sum_squares, centered_squares, np.nan
            )
        )

    norm_product = centered_norm(
        pairwise_dot(returns**2, mask), sum_a
    ) * centered_norm(pairwise_dot(mask, returns**2), sum_b)
    correlation = (
        pairwise_dot(returns, returns) - sum_a * sum_b / divisor
    ) / norm_product
    return pairs[_PAIR_KEY].assign(
        n_returns=n.astype(np.int64), correlation=correlation.clip(-1, 1)
    )


def pair_correlations(
    pairs: DataFrame,
    returns: DataFrame,
    n_blocks: int,
    min_returns: int = MIN_OVERLAPPING_RETURNS,
) -> DataFrame:
    """Count and correlate the returns that span the same dates for each distinct ``(symbol_a, symbol_b)``."""
    span_expr = (
        "shiftleft(bigint(unix_date(date)), 32) + datediff(date, prev_date) AS span"
    )
    tile_expr = f"{_block('symbol_a', n_blocks)} * {n_blocks} + {_block('symbol_b', n_blocks)} AS tile"
    tiled_pairs = pairs.selectExpr(*_PAIR_KEY).distinct().selectExpr("*", tile_expr)
    histories = (
        tiled_pairs.selectExpr(
            "tile AS wanted_by", "explode(array(symbol_a, symbol_b)) AS symbol"
        )
        .distinct()
        .join(
            collect_arrays_by_key(
                returns.selectExpr("*", span_expr), SYMBOL_KEY, ["span", "log_return"]
            ),
            "symbol",
        )
    )
    return (
        tiled_pairs.groupBy("tile")
        .cogroup(histories.groupBy("wanted_by"))
        .applyInPandas(
            _correlate_tile,
            "symbol_a STRING, symbol_b STRING, n_returns BIGINT, correlation DOUBLE",
        )
        .selectExpr(
            *_PAIR_KEY,
            "n_returns",
            f"if(n_returns >= {min_returns}, correlation, NULL) AS correlation",
        )
    )


def book_correlation_matrix(
    trades: DataFrame, returns: DataFrame, block_size: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Compute the correlation heatmap for each book, with one row per pair of underlyings.

    A book's output is inherently quadratic in its number of underlyings. Pairs are generated per block to
    spread a large book across tasks, and a pair held by several books is computed only once.
    """
    holdings = checkpoint(
        trades.selectExpr("book_id", "underlying AS symbol").distinct()
    )
    n_blocks = max(
        1,
        math.ceil(
            holdings.selectExpr("approx_count_distinct(symbol)").first()[0] / block_size
        ),
    )
    left = holdings.selectExpr(
        "book_id", "symbol AS symbol_a", f"{_block('symbol', n_blocks)} AS block"
    )
    right = (
        left.selectExpr("book_id", "block")
        .distinct()
        .join(holdings.toDF("book_id", "symbol_b"), "book_id")
    )
    book_pairs = (
        repartition_for_parallelism(left, "book_id", "block")
        .join(right, ["book_id", "block"])
        .where("symbol_a < symbol_b")
    )
    return book_pairs.join(
        pair_correlations(book_pairs, returns, n_blocks), _PAIR_KEY
    ).selectExpr("book_id", *_PAIR_KEY, "n_returns", "correlation")
