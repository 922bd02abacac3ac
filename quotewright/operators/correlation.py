"""Return correlations between symbols and market indexes, and across symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.expressions import literal, aliased_columns, over
from quotewright.functions.statistics import correlation, with_trailing_comoments
from quotewright.functions.values import finite_or_null
from quotewright.runtime import broadcast_if_small

MARKET_SERIES = "EQUITY"
VOLATILITY_SERIES = "VOL"
STRESS_LEVEL = 25.0
CORRELATION_WINDOW = 63


def index_closes(index_levels: DataFrame) -> DataFrame:
    """Return the index closes that are finite and positive, as log returns require."""
    return index_levels.filter(f"{finite_or_null('close')} > 0").selectExpr(
        "series", "date", "close"
    )


def market_index(index_levels: DataFrame) -> DataFrame:
    """Return the levels of the broad equity index."""
    return index_levels.filter(f"series = '{MARKET_SERIES}'")


def volatility_index(index_levels: DataFrame) -> DataFrame:
    """Return the finite closes of the volatility index as ``vol_index``."""
    valid_levels = index_levels.filter(
        f"series = '{VOLATILITY_SERIES}' AND {finite_or_null('close')} IS NOT NULL"
    )
    return valid_levels.selectExpr("date", "close AS vol_index")


def with_market_return(returns: DataFrame, index_levels: DataFrame) -> DataFrame:
    """Add the equity index's log return from ``prev_date`` to ``date``, or null if either close is missing."""
    closes = index_closes(market_index(index_levels))
    return (
        returns.join(closes.selectExpr("date", "close AS later"), "date", "left")
        .join(
            closes.selectExpr("date AS prev_date", "close AS earlier"),
            "prev_date",
            "left",
        )
        .selectExpr(*returns.columns, "ln(later / earlier) AS market_return")
    )


def join_index_returns(returns: DataFrame, index_levels: DataFrame) -> DataFrame:
    """Join each return to every index with a close on both of its dates, adding ``index_return``.

    If the index closes are small enough to broadcast, the joined rows keep the partitioning of ``returns`` and need
    no shuffle.
    """
    closes = broadcast_if_small(index_closes(index_levels))
    return (
        returns.join(closes.selectExpr("series", "date", "close AS later"), "date")
        .join(
            closes.selectExpr("series", "date AS prev_date", "close AS earlier"),
            ["series", "prev_date"],
        )
        .selectExpr(*returns.columns, "series", "ln(later / earlier) AS index_return")
    )


def rolling_index_correlation(
    returns: DataFrame, index_levels: DataFrame, window: int = CORRELATION_WINDOW
) -> DataFrame:
    """Compute each symbol's rolling correlation and beta against each index over ``window`` paired returns."""
    paired_returns = join_index_returns(returns, index_levels)
    return (
        with_trailing_comoments(
            paired_returns, ["symbol", "series"], "index_return", "log_return", window
        )
        .filter(f"n_pairs = {window}")
        .selectExpr(
            "symbol",
            "series",
            "date",
            "try_divide(sxy, sqrt(sxx * syy)) AS correlation",
            "try_divide(sxy, sxx) AS beta",
        )
    )


def stress_correlation(
    returns: DataFrame,
    index_levels: DataFrame,
    stress_level: float = STRESS_LEVEL,
    min_pairs: int = 10,
) -> DataFrame:
    """Compare each symbol's correlation with each index on stressed (``vol_index >= stress_level``) and calm days."""
    stress_flags = volatility_index(index_levels).selectExpr(
        "date", f"vol_index >= {literal(stress_level)} AS stressed"
    )
    pivot_aggs = aliased_columns(
        n_stress="sum(if(stressed, n, 0))",
        n_calm="sum(if(stressed, 0, n))",
        stress_corr=f"max(if(stressed AND n >= {min_pairs}, correlation, NULL))",
        calm_corr=f"max(if(NOT stressed AND n >= {min_pairs}, correlation, NULL))",
    )
    return (
        join_index_returns(returns.join(stress_flags, "date"), index_levels)
        .groupBy("symbol", "series", "stressed")
        .agg(
            *aliased_columns(
                n="count(*)", correlation=correlation("index_return", "log_return")
            )
        )
        .groupBy("symbol", "series")
        .agg(*pivot_aggs)
        .selectExpr("*", "stress_corr - calm_corr AS corr_change")
    )


def correlation_regime_shifts(
    returns: DataFrame, min_dates: int = 10, shift_threshold: float = 0.1
) -> DataFrame:
    """Compute the exact monthly mean pairwise correlation of fully observed symbols, without a self-join.

    Each symbol's returns are centred and scaled to unit norm, so that a correlation is a dot product. The squared
    norm of the sum of ``n`` such vectors is ``n`` plus twice the sum of their pairwise correlations.
    """
    symbol_month_window = over(["symbol", "month"])
    # Group by return count so that only symbols with a return on every date of the month can be selected below.
    daily_totals = (
        returns.selectExpr(
            "symbol", "date", "trunc(date, 'month') AS month", "log_return"
        )
        .selectExpr(
            "month",
            "date",
            f"count(*) {symbol_month_window} AS n_returns",
            f"log_return - avg(log_return) {symbol_month_window} AS centred",
            f"stddev_pop(log_return) {symbol_month_window} AS deviation",
        )
        .selectExpr("*", "try_divide(centred, deviation * sqrt(n_returns)) AS scaled")
        .groupBy("month", "date", "n_returns")
        .agg(*aliased_columns(total="sum(scaled)", n_symbols="count(scaled)"))
    )
    monthly_totals = (
        daily_totals.selectExpr(
            "*",
            f"bit_count(bit_or(shiftleft(1L, day(date))) {over(['month'])}) AS n_dates",
        )
        .filter(f"n_returns = n_dates AND n_dates >= {min_dates} AND n_symbols >= 2")
        .groupBy("month")
        .agg(
            *aliased_columns(
                n_dates="count(*)",
                n_symbols="max(n_symbols)",
                squared_length="sum(total * total)",
            )
        )
    )
    mean_correlation = "(squared_length - n_symbols) / n_symbols / (n_symbols - 1)"
    return (
        monthly_totals.selectExpr(
            "month", "n_dates", "n_symbols", f"{mean_correlation} AS mean_correlation"
        )
        .selectExpr(
            "*",
            "mean_correlation - lag(mean_correlation) OVER (ORDER BY month) AS change",
        )
        .selectExpr(
            "*",
            f"coalesce(abs(change) > {literal(shift_threshold)}, false) AS is_shift",
        )
    )
