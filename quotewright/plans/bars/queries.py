"""Queries for trading calendars, bar validation, cleaning and corporate actions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.expressions import aliased_columns
from quotewright.operators import anomalies, bars, corporate_actions, sessions
from quotewright.plans.market import MarketData


def trading_calendar(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2026, 12, 31),
) -> DataFrame:
    """Return the numbered trading sessions of every exchange in a date range.

    A session is a weekday that is not listed as a closure. One row per exchange and session, including the previous
    session, to support trading-day arithmetic.
    """
    return sessions.trading_calendar(
        MarketData(spark, data_dir).table("exchange_closures"), start_date, end_date
    )


def bar_validation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each symbol's raw bars.

    One row per raw symbol, with its date range, a count per error type and the most severe error as ``status``.
    A symbol is included in the clean bars if and only if its status is ``ok``.
    """
    market = MarketData(spark, data_dir)
    return bars.validation_status(market.raw_bars, market.calendar)


def bar_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bar keys, which cause a symbol to be rejected, and flag conflicting values.

    One row per symbol and date that occurs more than once. Exact duplicates can be dropped safely; conflicting ones
    need review.
    """
    return bars.find_duplicate_bar_keys(MarketData(spark, data_dir).raw_bars)


def align_bars_to_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row for every session in each symbol's date range, with nulls for missing bars.

    Intended for consumers that can tolerate gaps. Missing values are not imputed, and symbols with duplicate dates
    are excluded because their bars are ambiguous.
    """
    market = MarketData(spark, data_dir)
    return bars.align_to_calendar(market.raw_bars, market.calendar)


def missing_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sessions on which each symbol is missing a required price.

    One row per symbol and price column with missing values, with the total count and the first eight dates to
    re-request from the vendor.
    """
    market = MarketData(spark, data_dir)
    return bars.missing_price_report(
        bars.align_to_calendar(market.raw_bars, market.calendar, only_incomplete=True)
    )


def validate_adj_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's first mismatches between adjusted close and close; ``example_no`` is 0 if there are none.

    Every raw row with both values is compared. Counts are per symbol and repeat on each of its example rows (up to
    eight). Mismatches are expected after splits and dividends, so this check is non-blocking.
    """
    checks = bars.validate_adj_close(
        MarketData(spark, data_dir).delivered_bars
    ).selectExpr("*", "inline_outer(examples)")
    example_cols = ["date", "close", "adj_close", "diff"]
    return checks.selectExpr(
        "symbol",
        "coalesce(example_no, 0) AS example_no",
        "n_compared",
        "n_mismatches",
        *example_cols,
    )


def split_adjust_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust clean bars for splits to the current share basis.

    Prices are divided by the product of all later split ratios, which removes the discontinuity at each split. One
    row per clean bar; volume is not adjusted.
    """
    market = MarketData(spark, data_dir)
    return corporate_actions.apply_corporate_actions(
        market.bars, market.table("stock_splits"), "backward"
    )


def split_adjust_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide clean bar prices by the cumulative split ratio up to each bar, matching legacy histories.

    One row per clean bar. This widens the discontinuity at a split instead of removing it, so use it only to
    reproduce legacy data.
    """
    market = MarketData(spark, data_dir)
    return corporate_actions.apply_corporate_actions(
        market.bars, market.table("stock_splits"), "forward"
    )


def snap_splits_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each split to the bar on which it takes effect in forward mode.

    One row per distinct valid split of a clean symbol. Shows splits that were moved off non-trading days and splits
    that map to the same bar, in which case only one is applied.
    """
    market = MarketData(spark, data_dir)
    return corporate_actions.snap_splits(market.bars, market.table("stock_splits"))


def dividend_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a total-return close and reconcile it with the vendor's adjusted close.

    One row per clean bar. ``vendor_ratio`` is constant while the two series agree, and changes where only one of
    them reflects a split or dividend.
    """
    market = MarketData(spark, data_dir)
    action_tables = market.table("stock_splits"), market.table("cash_dividends")
    return corporate_actions.dividend_adjusted_close(market.bars, *action_tables)


def reconcile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported splits with those implied by the vendor's adjusted close.

    One row per bar with a reported or implied split. A missing or incorrect ratio would corrupt every earlier
    adjusted price.
    """
    market = MarketData(spark, data_dir)
    return anomalies.reconcile_splits(market.bars, market.table("stock_splits"))


def repaired_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired bars for every symbol with prices, including rejected symbols, with each repair labeled.

    One row per symbol and session. Missing sessions are forward-filled from the previous close, which understates
    volatility; filter on ``repair`` to exclude them. Gaps longer than a week are not filled and are counted in
    ``sessions_unfilled`` on the preceding bar.
    """
    market = MarketData(spark, data_dir)
    return anomalies.repair_bars(market.raw_bars, market.calendar)
