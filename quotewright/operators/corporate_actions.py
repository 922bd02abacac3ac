"""Adjust clean bars for splits and cash dividends, and clean quotes for splits."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, product

from quotewright.functions.expressions import (
    CUMULATIVE_FRAME,
    columns,
    aliased_columns,
    over,
)
from quotewright.functions.joins import asof_join
from quotewright.functions.values import (
    conform_to_schema,
    finite_or_null,
    require_columns,
)
from quotewright.sources.schemas import (
    BAR_KEY,
    BARS,
    PRICE_COLUMNS,
    SNAPSHOT_KEY,
    SYMBOL_KEY,
)

Mode = Literal["backward", "forward"]


def valid_splits(splits: DataFrame) -> DataFrame:
    """Return deduplicated splits with a non-null date and a finite ratio (new shares per old share)."""
    require_columns(splits, [*BAR_KEY, "ratio"], "splits")
    return (
        splits.filter(f"date IS NOT NULL AND {finite_or_null('ratio')} IS NOT NULL")
        .selectExpr(*BAR_KEY, "ratio")
        .distinct()
    )


def daily_split_ratios(splits: DataFrame) -> DataFrame:
    """Return the product of the distinct split ratios per symbol and date."""
    return valid_splits(splits).groupBy(*BAR_KEY).agg(product("ratio").alias("ratio"))


def _union_bars_and_actions(bars: DataFrame, *actions: DataFrame) -> DataFrame:
    combined = bars.selectExpr("*", "true AS is_bar")
    for action in actions:
        combined = combined.unionByName(
            action.selectExpr("*", "false AS is_bar"), allowMissingColumns=True
        )
    return combined


def _product_of_later_values(value_expr: str) -> Column:
    """For each bar in a union of bars and actions, return the product of ``value_expr`` over strictly later dates."""
    date_desc_window = Window.partitionBy("symbol").orderBy(
        desc("date"), desc("is_bar")
    )
    return product(expr(f"coalesce({value_expr}, 1D)")).over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _map_split_dates_to_bars(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the split count, maximum ratio and matching bar date per symbol and split date."""
    daily_splits = (
        valid_splits(splits)
        .groupBy(*BAR_KEY)
        .agg(*aliased_columns(n_splits="count(*)", top_ratio="max(ratio)"))
    )
    candidate_bars = bars.selectExpr(*BAR_KEY).join(daily_splits, "symbol", "left_semi")
    bar_date = "if(is_bar, date, NULL)"
    next_bar_date = f"min({bar_date}) {over(SYMBOL_KEY, 'date DESC')}"
    return (
        _union_bars_and_actions(candidate_bars, daily_splits)
        .selectExpr(
            "*",
            f"coalesce({next_bar_date}, max({bar_date}) {over(SYMBOL_KEY)}) AS bar_date",
        )
        .filter("NOT is_bar AND bar_date IS NOT NULL")
    )


def snap_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Align each split to the first bar on or after its date, falling back to the last bar.

    If several splits map to the same bar, the latest is flagged as ``applied``, with ties broken by largest ratio.
    """
    bar_window = over(["symbol", "bar_date"])
    mapped_dates = _map_split_dates_to_bars(bars, splits).selectExpr(
        "*",
        f"sum(n_splits) {bar_window} AS n_on_bar",
        f"date = max(date) {bar_window} AS is_latest",
    )
    return (
        valid_splits(splits)
        .join(mapped_dates, BAR_KEY)
        .selectExpr(
            "symbol",
            "date AS split_date",
            "ratio",
            "bar_date",
            "date <> bar_date AS moved",
            "n_on_bar",
            "is_latest AND ratio = top_ratio AS applied",
        )
    )


def split_factor(
    bars: DataFrame, splits: DataFrame, mode: Mode = "backward"
) -> DataFrame:
    """Add ``factor``, the cumulative split divisor for each bar's prices, or null if the product of ratios is 0.

    ``backward`` multiplies all ratios dated after the bar, which adjusts history to the current share basis.
    ``forward`` multiplies the applied ratios up to and including the bar. This amplifies the price jump at a split
    instead of removing it, and exists only to reproduce histories that were adjusted that way.
    """
    if mode == "backward":
        factors = (
            _union_bars_and_actions(bars, daily_split_ratios(splits))
            .withColumn("factor", _product_of_later_values("ratio"))
            .filter("is_bar")
        )
    elif mode == "forward":
        applied_splits = (
            _map_split_dates_to_bars(bars, splits)
            .groupBy("symbol", "bar_date")
            .agg(*aliased_columns(ratio="max_by(top_ratio, date)"))
            .withColumnRenamed("bar_date", "date")
        )
        cumulative_window = Window.partitionBy("symbol").orderBy("date")
        cumulative_factors = applied_splits.select(
            *BAR_KEY, product("ratio").over(cumulative_window).alias("factor")
        )
        factors = asof_join(bars, cumulative_factors, SYMBOL_KEY).withColumns(
            columns(factor="coalesce(factor, 1D)")
        )
    else:
        raise ValueError(f"mode must be 'backward' or 'forward', not {mode!r}")
    return factors.selectExpr(*bars.columns, "nullif(factor, 0D) AS factor")


def apply_corporate_actions(
    bars: DataFrame, splits: DataFrame | None = None, mode: Mode = "backward"
) -> DataFrame:
    """Divide open, high, low and close by the split factor, leaving volume unadjusted.

    The vendor's ``adj_close`` is preserved for symbols with at least one non-null value. For other symbols it is
    populated with the split-adjusted close, provided that ``splits`` is given.
    """
    require_columns(bars, [*BAR_KEY, "close"], "bars")
    bars = conform_to_schema(bars, BARS)
    if splits is None:
        return bars.selectExpr(
            *BAR_KEY, "1D AS factor", *PRICE_COLUMNS, "adj_close", "volume"
        )
    return split_factor(bars, splits, mode).selectExpr(
        *BAR_KEY,
        "factor",
        *(f"{name} / factor AS {name}" for name in PRICE_COLUMNS),
        f"if(count(adj_close) {over(SYMBOL_KEY)} > 0, adj_close, close / factor) AS adj_close",
        "volume",
    )


def split_adjust_options(
    quotes: DataFrame, snapshots: DataFrame, splits: DataFrame
) -> DataFrame:
    """Adjust the quotes of the distinct ``snapshots`` to the current share basis, matching backward-adjusted bars.

    Strikes and prices are divided by the split factor. Volume and open interest are multiplied by it, so they
    can become fractional. ``listed_strike`` holds the unadjusted strike.
    """
    factors = split_factor(snapshots.selectExpr("underlying AS symbol", "date"), splits)
    return quotes.join(
        factors.withColumnRenamed("symbol", "underlying"), SNAPSHOT_KEY
    ).selectExpr(
        *SNAPSHOT_KEY,
        "expiry",
        "cp",
        "strike AS listed_strike",
        "factor",
        *(f"{name} / factor AS {name}" for name in ("strike", "bid", "ask", "mid")),
        *(f"{name} * factor AS {name}" for name in ("volume", "open_interest")),
    )


def dividend_adjusted_close(
    bars: DataFrame, splits: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Backward-adjust the close for splits and dividends, and compute the ratio of the vendor's ``adj_close`` to it.

    Each dividend scales all earlier closes by ``1 - dividend / previous close``. It is ignored if there is no
    previous close, or if it is greater than or equal to that close.
    """
    daily_dividends = (
        dividends.filter(f"date IS NOT NULL AND {finite_or_null('dividend')} > 0")
        .selectExpr(*BAR_KEY, "dividend")
        .distinct()
        .groupBy(*BAR_KEY)
        .agg(*aliased_columns(amount="sum(dividend)"))
    )
    factor_columns = {
        "split_factor": _product_of_later_values("ratio"),
        "dividend_factor": _product_of_later_values(
            "if(amount < last_close, 1 - amount / last_close, NULL)"
        ),
    }
    return (
        _union_bars_and_actions(bars, daily_split_ratios(splits), daily_dividends)
        .selectExpr(
            "*",
            f"last(close, true) {over(SYMBOL_KEY, 'date, is_bar', CUMULATIVE_FRAME)} AS last_close",
        )
        .withColumns(factor_columns)
        .filter("is_bar")
        .selectExpr(
            "*",
            "try_divide(close, split_factor) * dividend_factor AS total_return_close",
        )
        .selectExpr(
            *BAR_KEY,
            "dividend_factor",
            "total_return_close",
            "try_divide(adj_close, total_return_close) AS vendor_ratio",
        )
    )
