"""Detect date gaps and extreme returns in price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.calendar import TradingCalendar
from quotewright.functions.expressions import (
    CUMULATIVE_FRAME,
    literal,
    aliased_columns,
    over,
)
from quotewright.functions.joins import asof_join
from quotewright.sources.schemas import BAR_KEY, SYMBOL_KEY

MAX_DAILY_RETURN = 0.2
N_GAP_EXAMPLES = 5
N_RETURN_EXAMPLES = 6

_DATE_WINDOW = over(SYMBOL_KEY, "date")
_CUMULATIVE_WINDOW = over(SYMBOL_KEY, "date", CUMULATIVE_FRAME)


def date_gaps(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find gaps of more than one calendar day between a symbol's dates, and count the missing sessions in each."""
    missing_sessions = calendar.count_sessions(
        "date_add(date_before, 1)", "date_sub(date_after, 1)"
    )
    return (
        bars.selectExpr(*BAR_KEY)
        .distinct()
        .selectExpr(
            "symbol", "date AS date_after", f"lag(date) {_DATE_WINDOW} AS date_before"
        )
        .selectExpr("*", "datediff(date_after, date_before) AS gap_days")
        .filter("gap_days > 1")
        .selectExpr("*", f"{missing_sessions} AS missing_sessions")
    )


def daily_returns(aligned_bars: DataFrame) -> DataFrame:
    """Compute simple close-to-close returns. Missing closes are forward-filled, giving a return of 0."""
    return (
        aligned_bars.selectExpr(
            *BAR_KEY,
            f"last(close, true) {_CUMULATIVE_WINDOW} AS filled_close",
            "close IS NULL AS was_filled",
        )
        .selectExpr("*", f"lag(filled_close) {_DATE_WINDOW} AS prev_close")
        .filter("prev_close IS NOT NULL")
        .selectExpr(
            *BAR_KEY,
            "filled_close",
            "was_filled",
            "try_divide(filled_close, prev_close) - 1 AS ret",
        )
    )


def is_extreme(threshold: float) -> str:
    """Build a SQL predicate for ``abs(ret) > threshold``. A move from a close of 0 has a null return but also matches."""
    return f"coalesce(abs(ret) > {literal(threshold)}, prev_close = 0 AND close <> 0, false)"


def with_return_flags(
    bars: DataFrame, threshold: float = MAX_DAILY_RETURN
) -> DataFrame:
    """Add the previous bar's date and close, the return ``ret`` and the ``is_extreme`` flag."""
    return (
        bars.selectExpr(
            "*",
            f"lag(date) {_DATE_WINDOW} AS prev_date",
            f"lag(close) {_DATE_WINDOW} AS prev_close",
        )
        .selectExpr("*", "try_divide(close, prev_close) - 1 AS ret")
        .selectExpr("*", f"{is_extreme(threshold)} AS is_extreme")
    )


def extreme_returns(
    bars: DataFrame, splits: DataFrame, threshold: float = MAX_DAILY_RETURN
) -> DataFrame:
    """Return clean bars whose absolute return exceeds ``threshold``, flagging any reported split since the prior bar."""
    extreme_moves = with_return_flags(
        bars.selectExpr(*BAR_KEY, "close"), threshold
    ).filter("is_extreme")
    split_days = (
        splits.filter("date IS NOT NULL")
        .selectExpr(*BAR_KEY, "date AS split_date")
        .distinct()
    )
    return asof_join(extreme_moves, split_days, SYMBOL_KEY).selectExpr(
        *BAR_KEY,
        "prev_close",
        "close",
        "ret",
        "coalesce(split_date > prev_date, false) AS has_split",
    )


def spot_continuity(
    bars: DataFrame,
    threshold: float = MAX_DAILY_RETURN,
    n_gap_examples: int = N_GAP_EXAMPLES,
    n_return_examples: int = N_RETURN_EXAMPLES,
) -> DataFrame:
    """Count all clean bars, date gaps and extreme returns per symbol, and collect the earliest examples.

    A gap is any interval of more than one calendar day, including weekends. Use ``date_gaps`` to distinguish
    missing sessions from market closures.
    """

    def collect_examples(fields: str, condition: str) -> str:
        return f"sort_array(collect_list(if({condition}, struct({fields}), NULL)))"

    summary_aggs = aliased_columns(
        n_rows="count(*)",
        n_holes="count_if(gap_days > 1)",
        holes_example=collect_examples(
            "date AS date_after, gap_days",
            f"gap_days > 1 AND hole_no <= {n_gap_examples}",
        ),
        n_extreme_returns="count_if(is_extreme)",
        extreme_examples=collect_examples(
            "date, ret", f"is_extreme AND move_no <= {n_return_examples}"
        ),
    )
    return (
        with_return_flags(bars, threshold)
        .selectExpr("*", "datediff(date, prev_date) AS gap_days")
        .selectExpr(
            "*",
            f"count_if(gap_days > 1) {_CUMULATIVE_WINDOW} AS hole_no",
            f"count_if(is_extreme) {_CUMULATIVE_WINDOW} AS move_no",
        )
        .groupBy("symbol")
        .agg(*summary_aggs)
    )
