"""Event studies around earnings and macro announcements.

An event's day 0 is the close-to-close return period in which it occurs. Each event is keyed by ``eve``, the
last date whose closing time is at or before the event, and each return is exploded to one row per ``eve``
date that it spans. Finding day 0 is then an equi-join instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.calendar import last_close_day
from quotewright.functions.expressions import CUMULATIVE_FRAME, aliased_columns, over
from quotewright.functions.joins import asof_join, join_daily_series
from quotewright.functions.statistics import (
    annualized_volatility,
    with_trailing_comoments,
)
from quotewright.operators.correlation import index_closes, with_market_return
from quotewright.operators.volatility import log_returns
from quotewright.sources.schemas import BAR_KEY, SYMBOL_KEY

# Market model estimation window, as offsets from day 0, and the minimum number of valid returns within it.
ESTIMATION_WINDOW = (-130, -11)
MIN_ESTIMATION_RETURNS = 60

_PRE_EVENT_DATE = f"{last_close_day('event_ts')} AS eve"


def _explode_pre_event_dates(returns: DataFrame) -> DataFrame:
    return returns.selectExpr(
        "*", "explode(sequence(prev_date, date_sub(date, 1))) AS eve"
    )


def _distinct_announcements(earnings: DataFrame) -> DataFrame:
    return (
        earnings.filter("event_ts IS NOT NULL")
        .selectExpr("event_id", "symbol", _PRE_EVENT_DATE)
        .distinct()
    )


def _event_day_returns(returns: DataFrame, earnings: DataFrame) -> DataFrame:
    """Return the day 0 returns, one row per symbol and ``eve`` even if several announcements share that key."""
    return _explode_pre_event_dates(returns).join(
        earnings.selectExpr("symbol", _PRE_EVENT_DATE).distinct(),
        ["symbol", "eve"],
        "left_semi",
    )


def _join_event_window(
    event_days: DataFrame, returns: DataFrame, reach: int
) -> DataFrame:
    """Join each row of ``event_days`` to the returns at offsets ``-reach`` through ``reach``."""
    return (
        event_days.selectExpr(
            "*", f"explode(sequence(-{reach}, {reach})) AS day_offset"
        )
        .selectExpr("* EXCEPT (return_no)", "return_no + day_offset AS return_no")
        .join(returns, ["symbol", "return_no"])
    )


def _macro_event_counts(macro_events: DataFrame) -> DataFrame:
    return (
        macro_events.selectExpr("kind", _PRE_EVENT_DATE)
        .groupBy("eve", "kind")
        .agg(*aliased_columns(n="count(*)"))
    )


def _sum_squared_returns(keys: list[str], start: int, end: int) -> str:
    return f"sum(log_return * log_return) {over(keys, 'date', f'ROWS BETWEEN {start} FOLLOWING AND {end} FOLLOWING')}"


def with_next_earnings(df: DataFrame, earnings: DataFrame) -> DataFrame:
    """Add ``next_earnings``, the date of the symbol's first announcement at or after the close of ``date``."""
    earnings_dates = (
        earnings.filter("event_ts IS NOT NULL")
        .selectExpr("symbol", "event_ts", f"{last_close_day('event_ts')} AS date")
        .groupBy(*BAR_KEY)
        .agg(*aliased_columns(next_earnings="date(min(event_ts))"))
    )
    return asof_join(df, earnings_dates, SYMBOL_KEY, direction="forward")


def with_next_macro_event(df: DataFrame, macro_events: DataFrame) -> DataFrame:
    """Add ``next_macro``, the date of the first macro announcement at or after the close of ``date``."""
    macro_dates = (
        macro_events.selectExpr("event_ts", f"{last_close_day('event_ts')} AS date")
        .groupBy("date")
        .agg(*aliased_columns(next_macro="date(min(event_ts))"))
    )
    return join_daily_series(df, macro_dates, "forward")


def upcoming_earnings(
    earnings: DataFrame, returns: DataFrame, within_days: int = 7
) -> DataFrame:
    """Return the dates up to ``within_days`` before an announcement, with the symbol's past earnings moves.

    ``largest_move`` is the largest absolute log return on the symbol's earlier announcements.
    """
    cumulative_window = over(SYMBOL_KEY, "date", CUMULATIVE_FRAME)
    past_moves = (
        _event_day_returns(returns, earnings)
        .selectExpr(*BAR_KEY, "abs(log_return) AS move")
        .distinct()
        .selectExpr(
            *BAR_KEY,
            f"count(*) {cumulative_window} AS n_past_moves",
            f"max(move) {cumulative_window} AS largest_move",
        )
    )
    days = with_next_earnings(returns.selectExpr(*BAR_KEY), earnings)
    pre_earnings_days = days.filter(f"datediff(next_earnings, date) <= {within_days}")
    return asof_join(pre_earnings_days, past_moves, SYMBOL_KEY).filter(
        "n_past_moves IS NOT NULL"
    )


def earnings_abnormal_returns(
    earnings: DataFrame, returns: DataFrame, index_levels: DataFrame, reach: int = 5
) -> DataFrame:
    """Compute abnormal returns around each announcement from a market model fitted over ``ESTIMATION_WINDOW``."""
    start_offset, end_offset = ESTIMATION_WINDOW
    paired_returns = with_market_return(returns, index_levels)
    symbol_window = over(SYMBOL_KEY, "date")
    market_models = (
        with_trailing_comoments(
            paired_returns,
            SYMBOL_KEY,
            "market_return",
            "log_return",
            end_offset - start_offset + 1,
        )
        .selectExpr(
            "*",
            f"if(n_pairs >= {MIN_ESTIMATION_RETURNS}, try_divide(sxy, sxx), NULL) AS slope",
        )
        .selectExpr(
            "*",
            f"lag(mean_y - slope * mean_x, {-end_offset}) {symbol_window} AS alpha",
            f"lag(slope, {-end_offset}) {symbol_window} AS beta",
        )
        .filter("beta IS NOT NULL")
    )
    event_days = _event_day_returns(market_models, earnings).selectExpr(
        "symbol", "eve", "return_no", "alpha", "beta"
    )
    cumulative_window = over(["symbol", "eve"], "day_offset", CUMULATIVE_FRAME)
    return (
        _join_event_window(event_days, paired_returns, reach)
        .filter("market_return IS NOT NULL")
        .selectExpr("*", "log_return - alpha - beta * market_return AS abnormal_return")
        .selectExpr(
            "*", f"sum(abnormal_return) {cumulative_window} AS cumulative_return"
        )
        .join(_distinct_announcements(earnings), ["symbol", "eve"])
        .selectExpr(
            "event_id",
            "day_offset",
            *BAR_KEY,
            "alpha",
            "beta",
            "abnormal_return",
            "cumulative_return",
        )
    )


def earnings_drawdowns(
    earnings: DataFrame, returns: DataFrame, reach: int = 10
) -> DataFrame:
    """Compute volatility before and after each announcement, and the maximum drawdown from day -1 onward."""
    running_peak = f"max(if(day_offset >= -1, price, NULL)) {over(['symbol', 'eve'], 'day_offset', CUMULATIVE_FRAME)}"
    event_aggs = aliased_columns(
        n_returns="count(*)",
        date="max(if(day_offset = 0, date, NULL))",
        pre_vol=annualized_volatility(
            "avg(if(day_offset < 0, log_return * log_return, NULL))"
        ),
        post_vol=annualized_volatility(
            "avg(if(day_offset > 0, log_return * log_return, NULL))"
        ),
        max_drawdown="max(drawdown)",
        trough_offset="min(if(drawdown > 0, struct(-drawdown, day_offset), NULL)).day_offset",
    )
    return (
        _join_event_window(
            _event_day_returns(returns, earnings).selectExpr(
                "symbol", "eve", "return_no"
            ),
            returns,
            reach,
        )
        .selectExpr(
            "*", f"if(day_offset >= 0, 1 - price / {running_peak}, NULL) AS drawdown"
        )
        .groupBy("symbol", "eve")
        .agg(*event_aggs)
        .filter(f"n_returns = {2 * reach + 1}")
        .join(_distinct_announcements(earnings), ["symbol", "eve"])
        .selectExpr(
            "event_id", *BAR_KEY, "pre_vol", "post_vol", "max_drawdown", "trough_offset"
        )
    )


def earnings_iv_crush(
    earnings: DataFrame, returns: DataFrame, atm: DataFrame
) -> DataFrame:
    """Compute the IV change and the implied and realized moves for each announcement.

    Uses the straddle with the nearest expiry after day 0 that was quoted before the announcement.
    """
    straddles = atm.withColumnsRenamed({"underlying": "symbol", "date": "quoted_on"})
    pre_post_aggs = aliased_columns(
        iv_before="max(if(quoted_on < date, atm_iv, NULL))",
        iv_after="max(if(quoted_on = date, atm_iv, NULL))",
        implied_move="max(if(quoted_on < date, (straddle_bid + straddle_ask) / 2 / spot, NULL))",
        log_return="max(log_return)",
    )
    return (
        _event_day_returns(returns, earnings)
        .selectExpr("*", "explode(array(prev_date, date)) AS quoted_on")
        .join(straddles, ["symbol", "quoted_on"])
        .filter("expiry > date")
        .groupBy(*BAR_KEY, "eve", "expiry")
        .agg(*pre_post_aggs)
        .filter("iv_before IS NOT NULL")
        .selectExpr(
            "*", f"row_number() {over(['symbol', 'eve'], 'expiry')} AS expiry_no"
        )
        .filter("expiry_no = 1")
        .join(_distinct_announcements(earnings), ["symbol", "eve"])
        .selectExpr(
            "event_id",
            *BAR_KEY,
            "expiry",
            "iv_before",
            "iv_after",
            "iv_after - iv_before AS iv_change",
            "implied_move",
            "abs(exp(log_return) - 1) AS realized_move",
        )
    )


def macro_event_volatility(
    macro_events: DataFrame, returns: DataFrame, reach: int = 5
) -> DataFrame:
    """Compute volatility before, on and after day 0 per symbol and event kind, pooled over complete windows."""
    windowed_returns = returns.selectExpr(
        "*",
        f"{_sum_squared_returns(SYMBOL_KEY, -reach, -1)} AS squares_before",
        f"{_sum_squared_returns(SYMBOL_KEY, 1, reach)} AS squares_after",
        f"lead(date, {reach}) {over(SYMBOL_KEY, 'date')} AS window_end",
    ).filter(f"return_no > {reach} AND window_end IS NOT NULL")
    pooled_aggs = aliased_columns(
        n_events="sum(n)",
        pre_vol=annualized_volatility(f"sum(n * squares_before) / sum(n) / {reach}"),
        event_vol=annualized_volatility("sum(n * log_return * log_return) / sum(n)"),
        post_vol=annualized_volatility(f"sum(n * squares_after) / sum(n) / {reach}"),
    )
    return (
        _explode_pre_event_dates(windowed_returns)
        .join(_macro_event_counts(macro_events), "eve")
        .groupBy("symbol", "kind")
        .agg(*pooled_aggs)
        .selectExpr("*", "if(pre_vol >= 1e-4, event_vol / pre_vol, NULL) AS vol_ratio")
    )


def cross_asset_reaction(
    macro_events: DataFrame, returns: DataFrame, index_levels: DataFrame, reach: int = 4
) -> DataFrame:
    """Summarize the day 0 returns of each symbol and index by event kind.

    ``speed`` is day 0's share of the squared returns from day 0 through day ``reach``.
    """
    asset_key = ["asset_type", "asset"]

    def build_windows(df: DataFrame, key: str, asset_type: str) -> DataFrame:
        return df.selectExpr(
            f"'{asset_type}' AS asset_type",
            f"{key} AS asset",
            "prev_date",
            "date",
            "log_return",
            f"{_sum_squared_returns([key], 0, reach)} AS squares",
            f"lead(date, {reach}) {over([key], 'date')} AS window_end",
        )

    index_returns = log_returns(
        index_closes(index_levels).withColumnRenamed("close", "price"), ["series"]
    )
    asset_returns = build_windows(returns, "symbol", "symbol").unionByName(
        build_windows(index_returns, "series", "index")
    )
    reaction_aggs = aliased_columns(
        n_events="sum(n)",
        mean_return="sum(n * log_return) / sum(n)",
        magnitude="sum(n * abs(log_return)) / sum(n)",
        speed="try_divide(sum(n * (log_return * log_return)), sum(n * squares))",
    )
    return (
        _explode_pre_event_dates(asset_returns.filter("window_end IS NOT NULL"))
        .join(_macro_event_counts(macro_events), "eve")
        .groupBy(*asset_key, "kind")
        .agg(*reaction_aggs)
    )
