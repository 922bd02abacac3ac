"""Costs and returns of simple volatility trading strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.black_scholes import with_black_scholes
from quotewright.functions.expressions import literal, aliased_columns, over
from quotewright.functions.joins import asof_join
from quotewright.operators.rates import with_rate_and_years
from quotewright.sources.schemas import BAR_KEY, EXPIRY_KEY, SNAPSHOT_KEY, SYMBOL_KEY

# Net delta threshold for rebalancing a hedge, and the transaction cost as a fraction of the share value traded.
HEDGE_BAND = 0.1
SHARE_TRADING_COST = 0.0005

_STRADDLE_COLUMNS = [*EXPIRY_KEY, "atm_strike", "cost", "credit", "payoff"]


def _settled_straddles(atm: DataFrame, bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Join straddles to the close at expiry. Exclude those that span a split, as strikes are not split-adjusted."""
    split_dates = (
        splits.filter("date IS NOT NULL")
        .selectExpr(*BAR_KEY, "date AS last_split")
        .distinct()
    )
    settlements = asof_join(
        bars.selectExpr(*BAR_KEY, "close"), split_dates, SYMBOL_KEY
    ).selectExpr("symbol AS underlying", "date AS expiry", "close", "last_split")
    return (
        atm.filter("straddle_ask IS NOT NULL")
        .join(settlements, ["underlying", "expiry"])
        .filter("last_split IS NULL OR last_split <= date")
        .selectExpr(
            "*",
            "straddle_ask AS cost",
            "straddle_bid AS credit",
            "abs(close - atm_strike) AS payoff",
        )
    )


def straddle_expiry_returns(
    atm: DataFrame, bars: DataFrame, splits: DataFrame
) -> DataFrame:
    """Compute returns of ATM straddles held to expiry with no split, bought at the ask or sold at the bid."""
    return_exprs = (
        "payoff / cost - 1 AS long_return",
        "1 - payoff / credit AS short_return",
    )
    return _settled_straddles(atm, bars, splits).selectExpr(
        *_STRADDLE_COLUMNS, *return_exprs
    )


def hedged_straddles(
    atm: DataFrame,
    bars: DataFrame,
    splits: DataFrame,
    bill_rates: DataFrame,
    hedge_band: float = HEDGE_BAND,
    trading_cost: float = SHARE_TRADING_COST,
) -> DataFrame:
    """Compute per-share P&L of settled straddles, delta-hedged whenever absolute net delta exceeds ``hedge_band``.

    Delta is computed at each close before expiry using the implied volatility at entry. Each straddle's closes, at most
    one per day, are then folded in date order to avoid look-ahead bias.
    """
    group_cols = [
        *(name for name in _STRADDLE_COLUMNS if name != "date"),
        "entry",
        "last_close",
    ]
    daily_closes = (
        _settled_straddles(atm, bars, splits)
        .withColumnsRenamed({"date": "entry", "close": "last_close"})
        .selectExpr(*group_cols, "atm_iv", "atm_strike AS strike", "'C' AS cp")
        .selectExpr("*", "explode(sequence(entry, expiry - 1)) AS date")
        .join(
            bars.filter("close > 0").selectExpr(
                "symbol AS underlying", "date", "close AS spot"
            ),
            SNAPSHOT_KEY,
        )
    )
    # Put delta is call delta minus 1, so straddle delta is 2 * call delta - 1.
    delta_path = "sort_array(collect_list(struct(date, spot, 2 * delta - 1 AS delta)))"
    proceeds = "(day.delta + hedge.shares) * day.spot"
    hedge_expr = f"""aggregate({delta_path}, struct(0D AS shares, 0L AS resets, 0D AS cash, 0D AS turnover), (hedge, day) -> if(
        abs(day.delta + hedge.shares) > {literal(hedge_band)},
        struct(-day.delta AS shares, hedge.resets + 1 AS resets, hedge.cash + {proceeds} AS cash,
               hedge.turnover + abs({proceeds}) AS turnover),
        hedge))"""
    return (
        with_black_scholes(with_rate_and_years(daily_closes, bill_rates), "atm_iv")
        .groupBy(*group_cols)
        .agg(*aliased_columns(hedge=hedge_expr))
        .selectExpr(
            "underlying",
            "entry AS date",
            "expiry",
            "atm_strike",
            "hedge.resets AS n_hedges",
            "hedge.cash + hedge.shares * last_close AS hedge_pnl",
            f"{literal(trading_cost)} * (hedge.turnover + abs(hedge.shares * last_close)) AS hedge_cost",
            "payoff - cost + hedge_pnl - hedge_cost AS long_pnl",
            "credit - payoff - hedge_pnl - hedge_cost AS short_pnl",
        )
    )


def calendar_spread_carry(greeks: DataFrame) -> DataFrame:
    """Compute the debit and exposures of long call calendars on adjacent expiries at the common strike nearest spot."""
    expiry_window = over([*SNAPSHOT_KEY, "strike"], "expiry")
    rank_window = over(EXPIRY_KEY, "far_expiry NULLS LAST, distance, strike")
    return (
        greeks.filter("cp = 'C'")
        .selectExpr(
            *EXPIRY_KEY,
            "strike",
            "abs(strike - spot) AS distance",
            f"lead(expiry) {expiry_window} AS far_expiry",
            f"lead(ask) {expiry_window} - bid AS debit",
            f"lead(implied_vol) {expiry_window} - implied_vol AS iv_gap",
            f"lead(theta) {expiry_window} - theta AS net_theta",
            f"lead(vega) {expiry_window} - vega AS net_vega",
        )
        .selectExpr("*", f"row_number() {rank_window} AS choice")
        .filter("choice = 1")
        .selectExpr("*", f"lead(expiry) {over(SNAPSHOT_KEY, 'expiry')} AS next_expiry")
        .filter("far_expiry = next_expiry")
        .selectExpr(
            *SNAPSHOT_KEY,
            "expiry AS near_expiry",
            "far_expiry",
            "strike",
            "debit",
            "iv_gap",
            "net_theta",
            "net_vega",
        )
    )
