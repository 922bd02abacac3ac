"""Detect anomalies in bars and quotes that pass cleaning, and repair bars that fail it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, product

from quotewright.functions.calendar import TradingCalendar
from quotewright.functions.expressions import (
    CUMULATIVE_FRAME,
    literal,
    aliased_columns,
    over,
)
from quotewright.functions.joins import asof_join
from quotewright.operators.bars import HAS_PRICES, IS_CONSISTENT
from quotewright.operators.corporate_actions import daily_split_ratios
from quotewright.operators.pricing import IS_PRICEABLE
from quotewright.sources.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    CONTRACT_KEY,
    PRICE_COLUMNS,
    QUOTE_KEY,
    SYMBOL_KEY,
)

MAX_FILLED_SESSIONS = 5

_BY_DATE = over(SYMBOL_KEY, "date")


def find_suspect_bars(bars: DataFrame, spike_factor: float = 3.0) -> DataFrame:
    """Return clean bars with implausible prices, one row per bar and ``fault``.

    A ``spike`` is a close that is above both adjacent closes, or below both, by a factor of at least
    ``spike_factor``. A split moves the price only once, so it is not flagged.
    """
    factor = literal(spike_factor)
    fault_conditions = {
        "not_positive": f"least({', '.join(PRICE_COLUMNS)}) <= 0",
        "outside_range": f"NOT {IS_CONSISTENT}",
        "spike": f"""close > 0 AND before > 0 AND after > 0
                     AND (close >= {factor} * greatest(before, after) OR {factor} * close <= least(before, after))""",
    }
    fault_exprs = ", ".join(
        f"if({condition}, '{fault}', NULL)"
        for fault, condition in fault_conditions.items()
    )
    return (
        bars.selectExpr(
            "*", f"lag(close) {_BY_DATE} AS before", f"lead(close) {_BY_DATE} AS after"
        )
        .selectExpr(*BAR_KEY, f"explode(array({fault_exprs})) AS fault", *PRICE_COLUMNS)
        .filter("fault IS NOT NULL")
    )


def find_stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Return runs of at least ``min_bars`` clean bars with the same close, which bias volatility estimates toward 0."""
    return (
        bars.selectExpr("*", f"NOT (close <=> lag(close) {_BY_DATE}) AS moved")
        .selectExpr(
            "*", f"count_if(moved) {over(SYMBOL_KEY, 'date', CUMULATIVE_FRAME)} AS run"
        )
        .groupBy("symbol", "run")
        .agg(
            *aliased_columns(
                start_date="min(date)",
                end_date="max(date)",
                n_bars="count(*)",
                close="max(close)",
            )
        )
        .filter(f"n_bars >= {min_bars}")
        .drop("run")
    )


def find_stale_quotes(options: DataFrame) -> DataFrame:
    """Return priceable quotes whose bid and ask are unchanged although intrinsic value moved by more than the spread.

    Such a quote passes every cleaning rule, but the vendor most likely carried it forward.
    """
    contract_window = over(CONTRACT_KEY, "date")
    return (
        options.filter(IS_PRICEABLE)
        .selectExpr(
            "*", "greatest(0D, if(cp = 'C', spot - strike, strike - spot)) AS intrinsic"
        )
        .selectExpr(
            *QUOTE_KEY,
            f"lag(date) {contract_window} AS prev_date",
            "bid",
            "ask",
            f"intrinsic - lag(intrinsic) {contract_window} AS intrinsic_move",
            f"bid = lag(bid) {contract_window} AND ask = lag(ask) {contract_window} AS is_unchanged",
        )
        .filter("is_unchanged AND abs(intrinsic_move) > ask - bid")
        .drop("is_unchanged")
    )


def reconcile_splits(
    bars: DataFrame, splits: DataFrame, tolerance: float = 0.15
) -> DataFrame:
    """Reconcile reported splits with those implied by the vendor's adjusted close.

    A split appears as a jump in ``close / adj_close``. Returns one row per bar with a reported split or a jump above
    ``tolerance`` in log terms. ``status`` is ``confirmed``, ``unreported``, ``not_in_prices`` or ``ratio_differs``.
    """
    valid_bars = bars.filter(f"adj_close > 0 AND low > 0 AND {IS_CONSISTENT}")
    implied_ratios = valid_bars.selectExpr(
        *BAR_KEY,
        f"lag(close / adj_close) {_BY_DATE} / (close / adj_close) AS implied_ratio",
    )
    bar_dates = valid_bars.selectExpr(*BAR_KEY, "date AS bar_date").join(
        splits, "symbol", "left_semi"
    )
    reported_ratios = (
        asof_join(
            daily_split_ratios(splits.filter("ratio > 0")),
            bar_dates,
            SYMBOL_KEY,
            direction="forward",
        )
        .groupBy("symbol", col("bar_date").alias("date"))
        .agg(product("ratio").alias("reported_ratio"))
    )
    no_implied_split = f"abs(ln(implied_ratio)) <= {literal(tolerance)}"
    status = f"""CASE WHEN reported_ratio IS NULL THEN 'unreported'
                      WHEN abs(ln(implied_ratio) - ln(reported_ratio)) <= {literal(tolerance)} THEN 'confirmed'
                      WHEN {no_implied_split} THEN 'not_in_prices' ELSE 'ratio_differs' END"""
    return (
        implied_ratios.join(reported_ratios, BAR_KEY, "left")
        .filter(
            f"implied_ratio IS NOT NULL AND (reported_ratio IS NOT NULL OR NOT {no_implied_split})"
        )
        .selectExpr("*", f"{status} AS status")
    )


def repair_bars(
    bars: DataFrame, calendar: TradingCalendar, max_gap: int = MAX_FILLED_SESSIONS
) -> DataFrame:
    """Deduplicate and forward-fill raw bars so that they pass cleaning, recording each change in ``repair``.

    For each session, keep the last ingested bar that has all prices (``deduplicated``). Sessions missing between two
    such bars get a flat bar at the previous close, with null volume (``filled``). A gap of more than ``max_gap``
    sessions more likely indicates a wrong date or a trading suspension, so it is left unfilled and reported in
    ``sessions_unfilled`` on the preceding bar.
    """
    latest_bar = f"max_by(struct({', '.join(BAR_VALUE_COLUMNS)}), if({HAS_PRICES}, ingest_seq, NULL))"
    return (
        bars.filter(calendar.is_session())
        .groupBy(*BAR_KEY)
        .agg(*aliased_columns(bar=latest_bar, n_rows="count(*)"))
        .filter("bar IS NOT NULL")
        .selectExpr(
            "*", f"coalesce(date_sub(lead(date) {_BY_DATE}, 1), date) AS last_day"
        )
        .selectExpr(
            "*", f"{calendar.count_sessions('date_add(date, 1)', 'last_day')} AS gap"
        )
        .selectExpr("*", f"if(gap > {max_gap}, date, last_day) AS last_filled")
        .selectExpr(
            "*", f"explode({calendar.sessions('date', 'last_filled')}) AS session"
        )
        .selectExpr(
            "symbol",
            "session AS date",
            *(
                f"if(session = date, bar.{name}, bar.close) AS {name}"
                for name in PRICE_COLUMNS
            ),
            "bar.adj_close",
            "if(session = date, bar.volume, NULL) AS volume",
            "CASE WHEN session > date THEN 'filled' WHEN n_rows > 1 THEN 'deduplicated' END AS repair",
            f"if(gap > {max_gap}, gap, 0L) AS sessions_unfilled",
        )
    )
