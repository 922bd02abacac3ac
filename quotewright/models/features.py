"""Build the daily feature table used to train the forecasting models. Only the targets use future data."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from quotewright.functions.expressions import over
from quotewright.functions.joins import join_daily_series
from quotewright.functions.statistics import annualized_volatility, with_trailing_sums
from quotewright.operators.correlation import volatility_index
from quotewright.operators.events import with_next_earnings, with_next_macro_event
from quotewright.sources.schemas import BAR_KEY, SYMBOL_KEY

HORIZONS = (5, 21)
LAGS = (5, 22)


def _with_squared_return_sums(returns: DataFrame) -> DataFrame:
    return with_trailing_sums(
        returns, SYMBOL_KEY, {"squares": "log_return * log_return"}, LAGS
    )


def _target_exprs() -> Iterator[str]:
    window = over(SYMBOL_KEY, "date")
    for n in HORIZONS:
        yield f"{annualized_volatility(f'(lead(squares_total, {n}) {window} - squares_total) / {n}')} AS target_{n}"
        yield f"lead(date, {n}) {window} AS end_{n}"


def with_targets(returns: DataFrame) -> DataFrame:
    """Add ``target_<n>``, the volatility of the next ``n`` returns, and ``end_<n>``, the date it becomes known."""
    return _with_squared_return_sums(returns).selectExpr(
        *returns.columns, *_target_exprs()
    )


def realized_features(returns: DataFrame) -> DataFrame:
    """Add the targets and the realized volatility of the last 1, 5, 22 and all returns, starting at the 22nd return."""
    feature_exprs = [
        f"{annualized_volatility('log_return * log_return')} AS rv_1",
        *(f"{annualized_volatility(f'squares_{n} / {n}')} AS rv_{n}" for n in LAGS),
        f"{annualized_volatility('squares_total / return_no')} AS rv_all",
    ]
    features = _with_squared_return_sums(returns).selectExpr(
        *returns.columns, *feature_exprs, *_target_exprs()
    )
    return features.filter(f"return_no >= {max(LAGS)}")


def daily_inputs(
    returns: DataFrame,
    index_levels: DataFrame,
    earnings: DataFrame,
    macro_events: DataFrame,
) -> DataFrame:
    """Build the features common to all symbols: realized volatility, the volatility index and days to the next events."""
    features = realized_features(with_next_earnings(returns, earnings))
    return with_next_macro_event(
        join_daily_series(features, volatility_index(index_levels)), macro_events
    ).selectExpr(
        "*",
        "datediff(next_earnings, date) AS days_to_earnings",
        "datediff(next_macro, date) AS days_to_macro",
    )


def volatility_features(
    daily_features: DataFrame, implied_vols: DataFrame
) -> DataFrame:
    """Build the published feature table: ``daily_inputs`` plus the implied term structure where options are quoted."""
    term_structure = implied_vols.selectExpr(
        "underlying AS symbol", "date", "iv_30", "term_slope"
    )
    return daily_features.join(term_structure, BAR_KEY, "left").selectExpr(
        *BAR_KEY,
        "log_return",
        "rv_1",
        *(f"rv_{n}" for n in LAGS),
        "rv_all",
        "vol_index",
        "iv_30",
        "term_slope",
        "days_to_earnings",
        "days_to_macro",
        *(f"{name}_{n}" for n in HORIZONS for name in ("target", "end")),
    )
