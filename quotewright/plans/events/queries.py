"""Event-study queries for earnings and macro announcements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotewright.operators import events
from quotewright.plans.market import MarketData


def earnings_abnormal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-model abnormal returns from five days before to five days after each earnings announcement.

    One row per event and day. Day 0 is the first close after the announcement. The estimation window covers days
    -130 to -11; events with fewer than 60 returns in that window are excluded.
    """
    market = MarketData(spark, data_dir)
    earnings = market.table("earnings_events")
    index_levels = market.table("index_levels")
    return events.earnings_abnormal_returns(earnings, market.returns, index_levels)


def earnings_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility change and maximum drawdown after each earnings announcement.

    One row per event with ten returns before and after it. Drawdown is measured from the running peak, starting at
    the last close before the announcement.
    """
    market = MarketData(spark, data_dir)
    return events.earnings_drawdowns(market.table("earnings_events"), market.returns)


def earnings_iv_crush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the implied move, realized move and implied volatility drop for each earnings announcement.

    One row per event with option quotes on the preceding session, using the first expiry after the event. Shows
    whether a long or short straddle would have been profitable.
    """
    market = MarketData(spark, data_dir)
    return events.earnings_iv_crush(
        market.table("earnings_events"), market.returns, market.at_the_money
    )


def macro_event_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility before, on and after each type of macro announcement.

    One row per symbol and event type, pooled over events with five returns before and after. A ``vol_ratio`` well
    above 1 indicates that the symbol is sensitive to that event type.
    """
    market = MarketData(spark, data_dir)
    return events.macro_event_volatility(market.table("macro_events"), market.returns)


def cross_asset_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the magnitude and speed of symbol and index reactions to each type of macro announcement.

    One row per asset and event type. ``speed`` is the first day's share of the five-day sum of squared returns, so
    0.2 means no reaction and 1 means an immediate reaction.
    """
    market = MarketData(spark, data_dir)
    return events.cross_asset_reaction(
        market.table("macro_events"), market.returns, market.table("index_levels")
    )
