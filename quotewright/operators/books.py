"""Positions, risk, P&L and transaction costs of option books.

The data is skewed: a few books account for most trades, and a few contracts appear in most books. Windows are
therefore partitioned by both book and contract, and quotes are only equi-joined to positions on contract and date.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from quotewright.functions.black_scholes import with_black_scholes
from quotewright.functions.calendar import TradingCalendar
from quotewright.functions.expressions import (
    CUMULATIVE_FRAME,
    columns,
    literal,
    aliased_columns,
    over,
)
from quotewright.functions.values import finite_or_null, clip_at_zero
from quotewright.operators.corporate_actions import daily_split_ratios
from quotewright.operators.quotes import MARK
from quotewright.operators.rates import DAYS_PER_YEAR
from quotewright.runtime import broadcast_if_small, checkpoint
from quotewright.sources.schemas import CONTRACT_KEY, QUOTE_KEY, SNAPSHOT_KEY

SHARES_PER_CONTRACT = 100
POSITION_SHARES = f"({SHARES_PER_CONTRACT}D * quantity)"
# Scenario name -> (spot multiplier, implied volatility multiplier).
SCENARIOS = {
    "crash": (0.8, 2.0),
    "sell_off": (0.95, 1.25),
    "volatility_up": (1.0, 1.5),
    "volatility_down": (1.0, 0.7),
    "rally": (1.1, 0.85),
}

POSITION_KEY = ["book_id", *CONTRACT_KEY]
_FINITE_PRICE_AND_FEE = [
    f"{finite_or_null(name)} AS {name}" for name in ("price", "fee")
]


def _distinct_trades(trades: DataFrame, *extra_exprs: str) -> DataFrame:
    return trades.selectExpr(
        "trade_id", *POSITION_KEY, "date(traded_at) AS date", "quantity", *extra_exprs
    ).distinct()


def _with_last_trade_day(df: DataFrame, trades: DataFrame) -> DataFrame:
    return df.withColumn(
        "last_trade_day", trades.selectExpr("date(max(traded_at))").scalar()
    )


def _forward_fill_sessions(
    changes: DataFrame, keys: list[str], calendar: TradingCalendar
) -> DataFrame:
    """Forward-fill each row to every ``session`` until the key's next row, the expiry or the last trade day."""
    last_day = (
        f"least(date_sub(lead(date) {over(keys, 'date')}, 1), expiry, last_trade_day)"
    )
    intervals = changes.selectExpr("*", f"{last_day} AS last_day")
    days = intervals.filter("date <= last_day").selectExpr(
        "*", "explode(sequence(0, datediff(last_day, date))) AS age"
    )
    sessions = days.selectExpr(
        "* EXCEPT (age)", "date_add(date, age) AS session"
    ).filter(calendar.is_session("session"))
    # Hint a sort-merge join: Spark estimates an exploded DataFrame at its input size and might broadcast it.
    return sessions.hint("merge")


def prefilter_traded_quotes(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Filter quotes to traded contracts before the shuffle, allowing rare false positives.

    Matching on a hash of the contract key keeps the lookup table small. Downstream joins match on the exact key.
    """
    contract_hash = f"xxhash64({', '.join(CONTRACT_KEY)})"
    traded_hashes = broadcast_if_small(
        checkpoint(trades.selectExpr(f"{contract_hash} AS traded").distinct())
    )
    return quotes.join(traded_hashes, F.expr(f"{contract_hash} = traded"), "left_semi")


def filter_traded_symbols(daily_df: DataFrame, trades: DataFrame) -> DataFrame:
    """Keep rows whose ``symbol`` is the underlying of at least one trade."""
    traded_symbols = broadcast_if_small(
        checkpoint(trades.selectExpr("underlying AS symbol").distinct())
    )
    return daily_df.join(traded_symbols, "symbol", "left_semi")


def filter_since_first_trade(daily_df: DataFrame, trades: DataFrame) -> DataFrame:
    """Keep rows whose ``date`` is on or after the first trade, since no position can exist earlier."""
    return daily_df.filter(
        col("date") >= trades.selectExpr("date(min(traded_at))").scalar()
    )


def open_positions(trades: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return the non-zero end-of-day positions per book, contract and session."""
    holdings = (
        _distinct_trades(trades)
        .groupBy(*POSITION_KEY, "date")
        .agg(*aliased_columns(traded="sum(quantity)"))
        .selectExpr(
            "*",
            f"sum(traded) {over(POSITION_KEY, 'date', CUMULATIVE_FRAME)} AS quantity",
        )
    )
    daily_holdings = _forward_fill_sessions(
        _with_last_trade_day(holdings, trades), POSITION_KEY, calendar
    )
    return daily_holdings.filter("quantity <> 0").selectExpr(
        *POSITION_KEY, "session AS date", "quantity"
    )


def _daily_marks(
    trades: DataFrame, quotes: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    quoted_marks = quotes.selectExpr(*QUOTE_KEY, f"{MARK} AS mark")
    filled_marks = _forward_fill_sessions(
        _with_last_trade_day(quoted_marks, trades), CONTRACT_KEY, calendar
    )
    return filled_marks.selectExpr(
        *CONTRACT_KEY, "session AS date", "mark", "date AS mark_date"
    )


def with_split_days(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``split_days``, the distinct dates of the underlying's reported splits, or null if it has none."""
    split_days = splits.groupBy(*aliased_columns(underlying="symbol")).agg(
        *aliased_columns(split_days="collect_set(date)")
    )
    return df.join(broadcast_if_small(split_days, splits.count()), "underlying", "left")


def has_split_between(start_date: str, end_date: str) -> str:
    """Build a SQL predicate that is true if any of ``split_days`` falls in ``(start_date, end_date]``."""
    return f"(exists(split_days, day -> day > {start_date} AND day <= {end_date}) <=> true)"


def marked_positions(
    trades: DataFrame, quotes: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Mark open positions to the contract's latest clean quote, however stale; the value is null if there is none."""
    return (
        open_positions(trades, calendar)
        .join(_daily_marks(trades, quotes, calendar), QUOTE_KEY, "left")
        .selectExpr(
            *POSITION_KEY,
            "date",
            "quantity",
            "mark",
            "mark_date",
            f"{POSITION_SHARES} * mark AS market_value",
        )
    )


def greek_exposure(
    positions: DataFrame, greeks: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Compute net Greeks, the delta hedge in shares and its daily change per book, underlying and date."""
    net_greeks = {
        f"net_{name}": f"coalesce(sum({POSITION_SHARES} * {name}), 0D)"
        for name in ("delta", "gamma", "vega", "theta")
    }
    date_window = over(["book_id", "underlying"], "date")
    prev_session_hedge = (
        f"if({calendar.next_session('prev_date')} = date, prev_hedge, 0D)"
    )
    return (
        positions.join(greeks, QUOTE_KEY, "left")
        .groupBy("book_id", "underlying", "date")
        .agg(
            *aliased_columns(
                n_positions="count(*)",
                n_unpriced="count_if(delta IS NULL)",
                **net_greeks,
            )
        )
        .selectExpr("*", "0 - net_delta AS hedge_shares")
        .selectExpr(
            "*",
            f"lag(date) {date_window} AS prev_date",
            f"lag(hedge_shares) {date_window} AS prev_hedge",
        )
        .selectExpr("*", f"hedge_shares - {prev_session_hedge} AS rehedge_shares")
        .drop("prev_date", "prev_hedge")
    )


def pnl_attribution(
    positions: DataFrame, greeks: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Attribute each book's overnight P&L to the previous session's Greeks, for contracts priced on both days."""
    date_window = over(CONTRACT_KEY, "date")
    moves = greeks.selectExpr(
        "*",
        f"lead(date) {date_window} AS next_date",
        *(
            f"lead({name}) {date_window} - {name} AS {name}_move"
            for name in ("mark", "spot", "implied_vol")
        ),
    ).filter(f"next_date = {calendar.next_session('date')}")
    pnl_per_share = {
        "pnl": "mark_move",
        "delta_pnl": "delta * spot_move",
        "gamma_pnl": "gamma * spot_move * spot_move / 2",
        "vega_pnl": "vega * implied_vol_move",
        "theta_pnl": f"theta * datediff(next_date, date) / {DAYS_PER_YEAR}",
    }
    return (
        positions.join(moves, QUOTE_KEY)
        .groupBy("book_id", "next_date")
        .agg(
            *aliased_columns(
                n_positions="count(*)",
                **{
                    name: f"sum({POSITION_SHARES} * {expr})"
                    for name, expr in pnl_per_share.items()
                },
            )
        )
        .withColumnRenamed("next_date", "date")
        .selectExpr(
            "*", "pnl - delta_pnl - gamma_pnl - vega_pnl - theta_pnl AS unexplained"
        )
    )


def overnight_pnl(
    trades: DataFrame, quotes: DataFrame, splits: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Compute mark-to-market P&L per book and session on the positions held at the previous close.

    Marks are forward-filled, so a move across unquoted days is recognised on the next quoted day. A position counts
    towards ``n_unmarked`` if it has no prior mark, or if a split between the two marks changed the contract terms.
    """
    date_window = over(CONTRACT_KEY, "date")
    moves = _daily_marks(trades, quotes, calendar).selectExpr(
        "*",
        f"lead(mark) {date_window} - mark AS move",
        f"lead(mark_date) {date_window} AS next_mark_date",
    )
    comparable_moves = with_split_days(moves, splits).filter(
        f"NOT {has_split_between('mark_date', 'next_mark_date')}"
    )
    positions = _with_last_trade_day(open_positions(trades, calendar), trades)
    return (
        positions.selectExpr("*", f"{calendar.next_session('date')} AS morning")
        .filter("morning <= least(expiry, last_trade_day)")
        .join(comparable_moves, QUOTE_KEY, "left")
        .groupBy("book_id", *aliased_columns(date="morning"))
        .agg(
            *aliased_columns(
                n_positions="count(*)",
                n_unmarked="count_if(move IS NULL)",
                pnl=f"coalesce(sum({POSITION_SHARES} * move), 0D)",
            )
        )
    )


def book_performance(
    daily_pnl: DataFrame, attribution: DataFrame, tail_probability: float = 0.05
) -> DataFrame:
    """Aggregate the output of ``overnight_pnl`` into P&L and risk metrics per book.

    Hedged metrics subtract the delta P&L from ``pnl_attribution``, assuming a zero-cost daily delta hedge.
    ``n_unhedged`` counts the position-days with no attributed delta. ``value_at_risk`` is the daily loss exceeded on
    a fraction ``tail_probability`` of days, and ``max_drawdown`` is the largest peak-to-trough drop in cumulative P&L.
    """
    cumulative_window = over(["book_id"], "date", CUMULATIVE_FRAME)
    hedges = attribution.selectExpr(
        "book_id", "date", "delta_pnl", "n_positions AS n_hedged"
    )
    performance_aggs = aliased_columns(
        n_days="count(*)",
        first_date="min(date)",
        last_date="max(date)",
        n_position_days="sum(n_positions)",
        n_unmarked="sum(n_unmarked)",
        n_unhedged="sum(n_positions - n_hedged)",
        total_pnl="sum(pnl)",
        hedged_pnl="sum(pnl - delta_pnl)",
        daily_deviation="stddev_samp(pnl)",
        hedged_deviation="stddev_samp(pnl - delta_pnl)",
        worst_pnl="min(pnl)",
        value_at_risk=f"-percentile(pnl, {literal(tail_probability)})",
        max_drawdown="max(peak - level)",
    )
    return (
        daily_pnl.join(hedges, ["book_id", "date"], "left")
        .fillna(0, ["delta_pnl", "n_hedged"])
        .selectExpr("*", f"sum(pnl) {cumulative_window} AS level")
        .selectExpr("*", f"greatest(0D, max(level) {cumulative_window}) AS peak")
        .groupBy("book_id")
        .agg(*performance_aggs)
    )


def transaction_costs(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Aggregate fees, slippage against the daily mark and half-spread cost per book, strategy and month."""
    cost_aggs = aliased_columns(
        n_trades="count(*)",
        n_contracts="sum(abs(quantity))",
        fees="coalesce(sum(fee), 0D)",
        n_quoted="count_if(is_quoted)",
        slippage=f"sum(if(is_quoted, {POSITION_SHARES} * (price - {MARK}), 0D))",
        half_spread_cost=f"sum(if(is_quoted, abs({POSITION_SHARES}) * (ask - bid) / 2, 0D))",
    )
    return (
        _distinct_trades(trades, "strategy", *_FINITE_PRICE_AND_FEE)
        .join(quotes, QUOTE_KEY, "left")
        .selectExpr(
            "*",
            "trunc(date, 'month') AS month",
            "price IS NOT NULL AND bid IS NOT NULL AS is_quoted",
        )
        .groupBy("book_id", "strategy", "month")
        .agg(*cost_aggs)
    )


def stress_scenarios(
    positions: DataFrame,
    greeks: DataFrame,
    scenarios: Mapping[str, tuple[float, float]] = SCENARIOS,
) -> DataFrame:
    """Compute stress P&L per book, date and scenario by full revaluation.

    Full revaluation is used because Greeks understate large moves. Each contract is repriced once per date and
    scenario, regardless of how many books hold it. Positions with no price on that date are counted in
    ``n_unpriced``, and ``pnl`` is null if all positions are unpriced.
    """
    shocks = ", ".join(
        f"struct({name!r} AS scenario, {literal(spot_factor)} * spot AS spot, {literal(vol_factor)} * implied_vol AS vol)"
        for name, (spot_factor, vol_factor) in scenarios.items()
    )
    shocked = greeks.join(
        positions.selectExpr(*QUOTE_KEY).distinct(), QUOTE_KEY, "left_semi"
    ).selectExpr(
        *QUOTE_KEY,
        "years",
        "rate",
        "model_price AS base_price",
        f"inline(array({shocks}))",
    )
    price_changes = with_black_scholes(shocked, "vol").selectExpr(
        *QUOTE_KEY, "scenario", "model_price - base_price AS gain"
    )
    return (
        positions.withColumn("scenario", explode(lit(list(scenarios))))
        .join(price_changes, [*QUOTE_KEY, "scenario"], "left")
        .groupBy("book_id", "date", "scenario")
        .agg(
            *aliased_columns(
                n_positions="count(*)",
                n_unpriced="count_if(gain IS NULL)",
                pnl=f"sum({POSITION_SHARES} * gain)",
            )
        )
    )


def earnings_stress(
    positions: DataFrame, greeks: DataFrame, upcoming_earnings: DataFrame
) -> DataFrame:
    """Compute P&L per book, underlying and date if the largest past earnings move recurred, up or down.

    Contracts that expire before the announcement are excluded, and only the spot is shocked. Positions with no price
    on that date are counted in ``n_unpriced``, and the P&L columns are null if all positions are unpriced.
    """
    earnings_columns = ["next_earnings", "n_past_moves", "largest_move"]
    pricing_inputs = greeks.selectExpr(
        *QUOTE_KEY, "spot", "years", "rate", "implied_vol", "model_price AS base_price"
    )
    shocked = (
        positions.join(
            upcoming_earnings.withColumnRenamed("symbol", "underlying"), SNAPSHOT_KEY
        )
        .filter("expiry >= next_earnings")
        .join(pricing_inputs, QUOTE_KEY, "left")
        .selectExpr("*", "explode(array(1, -1)) AS direction")
        .withColumns(columns(spot="spot * exp(direction * largest_move)"))
    )
    pnl_aggs = aliased_columns(
        n_positions="count_if(direction = 1)",
        n_unpriced="count_if(direction = 1 AND base_price IS NULL)",
        pnl_up=f"sum(if(direction = 1, {POSITION_SHARES} * (model_price - base_price), NULL))",
        pnl_down=f"sum(if(direction = -1, {POSITION_SHARES} * (model_price - base_price), NULL))",
    )
    return (
        with_black_scholes(shocked, "implied_vol")
        .groupBy("book_id", *SNAPSHOT_KEY, *earnings_columns)
        .agg(*pnl_aggs)
    )


def _sum_if_no_nulls(column: str) -> str:
    return f"if(count({column}) = count(*), sum({column}), NULL)"


def expiry_settlements(
    trades: DataFrame, bars: DataFrame, splits: DataFrame
) -> DataFrame:
    """Compute realised P&L per book and contract, for contracts that expired on or before the last trade day.

    Open positions settle at intrinsic value using the close on the expiry date. Splits preserve contract value, so
    that close is adjusted to the share basis of each trade date. P&L is null if the close is missing, a split ratio
    is not positive, or a trade has no finite price.
    """
    ratios_by_underlying = daily_split_ratios(splits).groupBy(
        *aliased_columns(underlying="symbol")
    )
    later_ratios = (
        "filter(ratios, split -> split.date > date AND split.date <= expiry).ratio"
    )
    factor = f"coalesce(aggregate({later_ratios}, 1D, (product, ratio) -> product * ratio), 1D)"
    intrinsic_value = clip_at_zero(
        "if(cp = 'C', 1, -1) * (close * if(factor > 0, factor, NULL) - strike)"
    )
    total_exprs = {
        "quantity": "sum(quantity)",
        "premium": _sum_if_no_nulls("premium"),
        "fees": "coalesce(sum(fees), 0D)",
    }
    return (
        _with_last_trade_day(_distinct_trades(trades, *_FINITE_PRICE_AND_FEE), trades)
        .filter("date <= expiry AND expiry <= last_trade_day")
        .join(
            ratios_by_underlying.agg(
                *aliased_columns(ratios="sort_array(collect_list(struct(date, ratio)))")
            ),
            "underlying",
            "left",
        )
        .selectExpr("*", f"{POSITION_SHARES} * price AS premium", "fee AS fees")
        .groupBy(*POSITION_KEY, *aliased_columns(factor=factor))
        .agg(*aliased_columns(**total_exprs))
        .join(
            bars.selectExpr("symbol AS underlying", "date AS expiry", "close"),
            ["underlying", "expiry"],
            "left",
        )
        .selectExpr(
            "*",
            f"if(quantity = 0, 0D, {POSITION_SHARES} * {intrinsic_value}) AS payout",
        )
        .groupBy(*POSITION_KEY)
        .agg(
            *aliased_columns(
                **total_exprs,
                payout=_sum_if_no_nulls("payout"),
                spans_split="bool_or(factor <> 1)",
            )
        )
        .selectExpr("*", "payout - premium - fees AS pnl")
    )
