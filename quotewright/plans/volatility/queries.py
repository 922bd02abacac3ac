"""Queries for returns, volatility estimators, regimes and the daily research table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotewright.operators import volatility
from quotewright.plans.market import MarketData
from quotewright.sources.schemas import BAR_KEY


def adjusted_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns adjusted for splits and dividends.

    These are the base input for volatility analysis. One row per clean bar with a positive vendor-adjusted close,
    except each symbol's first. Returns span any bars without such a close, and outliers are not removed.
    """
    return MarketData(spark, data_dir).returns


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical volatility over rolling windows of 10, 21, 63 and 252 returns.

    One row per return. Each value is an annualised sample standard deviation and is null until its window is full.
    """
    volatility_df = volatility.with_rolling_volatility(
        MarketData(spark, data_dir).returns
    )
    return volatility_df.selectExpr(*BAR_KEY, *(f"vol_{n}" for n in volatility.WINDOWS))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EWMA volatility and express each return as a multiple of it.

    One row per return. The variance uses a daily decay factor of 0.94, so it reacts to a shock immediately and then
    decays smoothly, without the sudden drop seen when a shock leaves a rolling window.
    """
    return volatility.with_ewma_volatility(
        MarketData(spark, data_dir).returns
    ).selectExpr(*BAR_KEY, "ewma_vol", "shock")


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling one-month volatility from daily OHLC prices.

    One row per consistent clean bar, starting at each symbol's 21st. Only intraday price ratios are used, so the
    estimates are unaffected by splits but miss overnight moves.
    """
    return volatility.range_volatility(MarketData(spark, data_dir).bars)


def realized_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, jumps, downside share, skew and kurtosis per symbol and month.

    These metrics distinguish months with equal volatility: a single jump versus steady noise, or declines versus
    rallies. The shares and moments are null for a month with no price movement.
    """
    return volatility.realized_diagnostics(MarketData(spark, data_dir).returns)


def volatility_cone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's current volatility with its historical distribution.

    One row per symbol and window length, with exact quartiles. Use it as a benchmark for whether implied volatility
    at the same horizon is high or low.
    """
    return volatility.volatility_cone(MarketData(spark, data_dir).returns)


def volatility_regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each symbol's history into calm and turbulent volatility regimes.

    One row per regime period. A turbulent period starts when monthly volatility exceeds quarterly volatility by 25%
    and ends only when it is at or below quarterly volatility. This hysteresis prevents rapid regime switching.
    """
    return volatility.regime_spells(MarketData(spark, data_dir).returns)


def daily_research_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the daily research table with each symbol's latest metrics and return it.

    One row per symbol as of its last return, including delisted symbols: volatility, regime, market correlation,
    implied spread and next earnings. Unavailable values are null.
    """
    market = MarketData(spark, data_dir)
    market.lake.daily_research.replace_all(market.research)
    return market.lake.daily_research.read()
