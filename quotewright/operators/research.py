"""Summary table for the daily research view, with one row per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.expressions import (
    CUMULATIVE_FRAME,
    literal,
    aliased_columns,
    over,
)
from quotewright.functions.statistics import annualized_volatility, correlation
from quotewright.operators.correlation import CORRELATION_WINDOW, with_market_return
from quotewright.operators.events import with_next_earnings
from quotewright.operators.volatility import EWMA_DECAY, with_regime
from quotewright.sources.schemas import SYMBOL_KEY


def _latest_implied_vol(returns: DataFrame, implied_vols: DataFrame) -> DataFrame:
    """Return each symbol's latest ``iv_30`` as of its last return date."""
    return (
        implied_vols.withColumnRenamed("underlying", "symbol")
        .join(
            returns.groupBy("symbol").agg(*aliased_columns(last_date="max(date)")),
            "symbol",
        )
        .filter("date <= last_date")
        .groupBy("symbol")
        .agg(*aliased_columns(iv_date="max(date)", iv_30="max_by(iv_30, date)"))
    )


def daily_research_table(
    returns: DataFrame,
    implied_vols: DataFrame,
    index_levels: DataFrame,
    earnings: DataFrame,
) -> DataFrame:
    """Return each symbol's volatility, regime, market correlation, IV spread and next earnings as of its last date.

    Implied volatility comes from the latest snapshot on or before that date. Unavailable metrics are null. Only
    the last date is needed, so the EWMA and the correlation use plain aggregates instead of running windows.
    """
    symbol_window = over(SYMBOL_KEY)
    cumulative_window = over(SYMBOL_KEY, "date", CUMULATIVE_FRAME)
    daily_metrics = with_regime(with_market_return(returns, index_levels)).selectExpr(
        "*",
        f"count(*) {symbol_window} - return_no AS age",
        f"count(market_return) {symbol_window} - count(market_return) {cumulative_window} AS later_pairs",
    )
    ewma_weight = f"if(return_no = 1, 1D, {literal(1 - EWMA_DECAY)}) * pow({literal(EWMA_DECAY)}, age)"
    is_recent_pair = f"market_return IS NOT NULL AND later_pairs < {CORRELATION_WINDOW}"
    recent_returns = [
        f"if({is_recent_pair}, {name}, NULL)"
        for name in ("market_return", "log_return")
    ]
    has_full_window = f"count_if({is_recent_pair}) = {CORRELATION_WINDOW} AND bool_or({is_recent_pair} AND age = 0)"
    latest_aggs = aliased_columns(
        date="max(date)",
        **{name: f"max_by({name}, date)" for name in ("price", "vol_21", "vol_63")},
        ewma_vol=annualized_volatility(f"sum({ewma_weight} * log_return * log_return)"),
        regime="max_by(regime, date)",
        equity_corr=f"if({has_full_window}, {correlation(*recent_returns)}, NULL)",
        iv_date="max(iv_date)",
        iv_30="max(iv_30)",
        iv_spread="max(if(date = iv_date, iv_30 - vol_21, NULL))",
    )
    latest_metrics = (
        daily_metrics.join(_latest_implied_vol(returns, implied_vols), "symbol", "left")
        .groupBy("symbol")
        .agg(*latest_aggs)
    )
    return with_next_earnings(latest_metrics, earnings)
