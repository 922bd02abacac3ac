"""Queries for index, market-wide, intra-book and peer correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotewright.models import peers
from quotewright.operators import correlation, pairs
from quotewright.plans.market import MarketData


def rolling_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling quarterly correlation and beta against every index.

    One row per symbol, index and day, over a window of the latest 63 paired returns. Days without an index close are
    skipped, not filled.
    """
    market = MarketData(spark, data_dir)
    return correlation.rolling_index_correlation(
        market.returns, market.table("index_levels")
    )


def stress_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's correlation with every index, separately for stressed and calm days.

    A day is stressed if the volatility index closes at 25 or above. One row per symbol and index, showing whether
    diversification holds under market stress.
    """
    market = MarketData(spark, data_dir)
    return correlation.stress_correlation(market.returns, market.table("index_levels"))


def correlation_regime_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market's monthly mean pairwise correlation and flag regime shifts.

    The mean is exact over all pairs of symbols with a complete month of data. A change of more than 0.1 in either
    direction is flagged as a shift in co-movement.
    """
    return correlation.correlation_regime_shifts(MarketData(spark, data_dir).returns)


def book_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the underlyings of each book.

    One row per book and pair, over all overlapping returns; the correlation is null with fewer than 20 observations.
    High values indicate hidden concentration risk.
    """
    market = MarketData(spark, data_dir)
    return pairs.book_correlation_matrix(market.table("option_trades"), market.returns)


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated peers over the last trading year.

    Peers serve as hedges and as proxies for missing data. The approximate nearest-neighbor search uses a random
    projection forest with a target recall of 95%. Reported correlations are always exact.
    """
    return peers.correlated_peers(MarketData(spark, data_dir).returns)
