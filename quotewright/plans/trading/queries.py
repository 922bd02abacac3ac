"""Queries for positions, exposure, P&L, transaction costs and simple volatility strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotewright.operators import (
    books,
    events,
    pricing,
    quotes,
    round_trips,
    strategies,
    value_at_risk,
)
from quotewright.plans.market import MarketData
from quotewright.runtime import broadcast_if_small, checkpoint
from quotewright.sources.schemas import QUOTE_KEY


def _positions_and_greeks(
    market: MarketData, quotes_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    trades = market.table("option_trades")
    closes = books.filter_since_first_trade(market.traded_bars, trades)
    options = quotes.attach_spot(
        market.traded_quotes if quotes_df is None else quotes_df, closes
    )
    return books.open_positions(trades, market.calendar), pricing.option_greeks(
        options, market.table("bill_rates")
    )


def daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's end-of-day positions, marked at the latest usable quote.

    One row per book, contract and session with an open position, up to expiry or the last trade date. ``mark_date``
    shows how stale the quote is.
    """
    market = MarketData(spark, data_dir)
    return books.marked_positions(
        market.table("option_trades"), market.traded_quotes, market.calendar
    )


def book_greek_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's net Greeks and delta hedge per underlying and day.

    Positions without Greeks on that day are excluded from the totals and counted in ``n_unpriced``.
    ``rehedge_shares`` is the trade needed to rebalance the previous session's hedge.
    """
    market = MarketData(spark, data_dir)
    return books.greek_exposure(*_positions_and_greeks(market), market.calendar)


def greeks_pnl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each book's overnight P&L to delta, gamma, vega and theta.

    One row per book and session, covering positions priced on both days. A large ``unexplained`` residual indicates
    large moves, a stock split or bad marks. Fees and same-day trades are excluded.
    """
    market = MarketData(spark, data_dir)
    return books.pnl_attribution(*_positions_and_greeks(market), market.calendar)


def book_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's total overnight P&L (unhedged and delta-hedged), value at risk and drawdown.

    One row per book. P&L is mark-to-market, so it excludes fees, same-day trades and final settlement.
    ``n_unmarked`` counts the ``n_position_days`` that could not be valued and are excluded from the totals.
    """
    market = MarketData(spark, data_dir)
    trades = market.table("option_trades")
    splits = market.table("stock_splits")
    quotes_df = checkpoint(
        market.traded_quotes.selectExpr(*QUOTE_KEY, "bid", "ask", "implied_vol")
    )
    pnl = books.overnight_pnl(trades, quotes_df, splits, market.calendar)
    attribution = books.pnl_attribution(
        *_positions_and_greeks(market, quotes_df), market.calendar
    )
    return books.book_performance(pnl, attribution)


def book_historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's daily 99% historical value at risk and expected shortfall over a one-year lookback.

    One row per book and session. All positions are fully repriced under each historical day's joint moves, so the
    results capture both convexity and correlation between underlyings.
    """
    market = MarketData(spark, data_dir)
    return value_at_risk.historical_var(*_positions_and_greeks(market), market.returns)


def trade_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each book's closing trades to its opening trades in FIFO order, and include the remaining open lots.

    One row per matched pair, with its holding period and P&L net of fees, plus one row per open lot.
    """
    market = MarketData(spark, data_dir)
    return round_trips.trade_round_trips(
        market.table("option_trades"), market.table("stock_splits")
    )


def transaction_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fees and spread costs per book, strategy and month.

    ``slippage`` is the amount paid relative to that day's mid price, and ``half_spread_cost`` is what crossing the
    spread would have cost. Trades without a quote contribute only their fees.
    """
    market = MarketData(spark, data_dir)
    return books.transaction_costs(market.table("option_trades"), market.traded_quotes)


def straddle_expiry_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium and expiry payoff of each at-the-money straddle.

    One row per snapshot and settled expiry, priced long at the ask and short at the bid. Straddles that span a
    stock split are excluded because their strikes were adjusted.
    """
    market = MarketData(spark, data_dir)
    return strategies.straddle_expiry_returns(
        market.at_the_money, market.bars, market.table("stock_splits")
    )


def hedged_straddle_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each delta-hedged at-the-money straddle, long and short, net of hedging costs.

    One row per row of ``straddle_expiry_returns``. Directional exposure is hedged at the recorded closes, so the
    remaining P&L mostly reflects the difference between realised and implied volatility.
    """
    market = MarketData(spark, data_dir)
    reference_tables = market.table("stock_splits"), market.table("bill_rates")
    return strategies.hedged_straddles(
        market.at_the_money, market.bars, *reference_tables
    )


def calendar_spread_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price and Greeks of the call calendar spread for each pair of adjacent expiries.

    The spread sells the near call and buys the far call at the common strike closest to the spot. ``net_theta`` is
    its carry, and ``net_vega`` is its volatility exposure.
    """
    return strategies.calendar_spread_carry(MarketData(spark, data_dir).greeks)


def book_stress_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's daily P&L under large price and volatility shocks.

    One row per book, session and scenario. Positions are fully repriced because Greeks understate large moves.
    Positions without a price are counted in ``n_unpriced``.
    """
    return books.stress_scenarios(*_positions_and_greeks(MarketData(spark, data_dir)))


def book_earnings_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's stress P&L for earnings announcements at most a week away.

    One row per book, underlying and session. Positions are repriced under the symbol's largest previous earnings
    move, in either direction. The post-announcement drop in implied volatility is not modelled.
    """
    market = MarketData(spark, data_dir)
    earnings = events.upcoming_earnings(
        market.table("earnings_events"), market.traded_returns
    )
    upcoming = broadcast_if_small(
        checkpoint(
            books.filter_since_first_trade(earnings, market.table("option_trades"))
        )
    )
    quotes_df = market.traded_quotes_of(
        upcoming.selectExpr("symbol AS underlying", "date")
    )
    return books.earnings_stress(*_positions_and_greeks(market, quotes_df), upcoming)


def expiry_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's final P&L on each expired contract.

    One row per book and contract: the payoff at the expiry close, less the premium paid and fees. Contracts flagged
    ``spans_split`` settle on their adjusted terms.
    """
    market = MarketData(spark, data_dir)
    return books.expiry_settlements(
        market.table("option_trades"), market.bars, market.table("stock_splits")
    )
