"""Realized volatility from cleaned bars.

All windows are partitioned by symbol and ordered by date, so chaining these operators requires only one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotewright.functions.expressions import (
    CUMULATIVE_FRAME,
    literal,
    aliased_columns,
    over,
)
from quotewright.functions.statistics import (
    NOISE_FLOOR,
    annualized_volatility,
    with_exponential_mean,
    with_trailing_sums,
)
from quotewright.operators.bars import IS_CONSISTENT
from quotewright.sources.schemas import BAR_KEY, SYMBOL_KEY

WINDOWS = (10, 21, 63, 252)
EWMA_DECAY = 0.94
HIGH_REGIME_RATIO = 1.25

_DATE_WINDOW = over(SYMBOL_KEY, "date")
_CUMULATIVE_WINDOW = over(SYMBOL_KEY, "date", CUMULATIVE_FRAME)


def log_returns(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute sequentially numbered log returns between consecutive positive ``price`` values for each key."""
    date_window = over(keys, "date")
    return (
        prices.filter("price > 0")
        .selectExpr(
            *keys,
            "date",
            f"row_number() {date_window} - 1 AS return_no",
            f"lag(date) {date_window} AS prev_date",
            "price",
            f"ln(price / lag(price) {date_window}) AS log_return",
        )
        .filter("return_no > 0")
    )


def adjusted_log_returns(bars: DataFrame) -> DataFrame:
    """Compute log returns of the vendor's adjusted close. Returns span any bars where it is missing."""
    return log_returns(bars.selectExpr(*BAR_KEY, "adj_close AS price"), SYMBOL_KEY)


def with_rolling_volatility(
    returns: DataFrame, window_sizes: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add ``vol_<n>``, the annualized sample standard deviation of the last ``n`` returns, null until ``n`` exist."""

    def volatility_expr(n: int) -> str:
        centered_sum_sq = f"(_rr_{n} - _r_{n} * _r_{n} / {n})"
        variance = f"if({centered_sum_sq} > {NOISE_FLOOR} * _rr_{n}, {centered_sum_sq}, 0D) / {n - 1}"
        return (
            f"if(return_no >= {n}, {annualized_volatility(variance)}, NULL) AS vol_{n}"
        )

    rolling_sums = with_trailing_sums(
        returns,
        SYMBOL_KEY,
        {"_r": "log_return", "_rr": "log_return * log_return"},
        window_sizes,
    )
    return rolling_sums.selectExpr(
        *returns.columns, *map(volatility_expr, window_sizes)
    )


def with_ewma_volatility(returns: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Add the exponentially weighted ``ewma_vol`` and ``shock``, the return divided by the prior daily volatility."""
    return with_exponential_mean(
        returns, SYMBOL_KEY, "log_return * log_return", decay, "variance"
    ).selectExpr(
        *returns.columns,
        f"{annualized_volatility('variance')} AS ewma_vol",
        f"try_divide(log_return, sqrt(lag(variance) {_DATE_WINDOW})) AS shock",
    )


def range_volatility(bars: DataFrame, window_size: int = 21) -> DataFrame:
    """Compute Parkinson (1980) and Garman-Klass (1980) volatility over a rolling window of consistent bars."""
    rolling_window = over(
        SYMBOL_KEY, "date", f"ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW"
    )
    variances = {
        "parkinson_vol": "span * span / (4 * ln(2))",
        "garman_klass_vol": "0.5D * span * span - (2 * ln(2) - 1) * drift * drift",
    }
    vol_exprs = (
        f"{annualized_volatility(f'avg({variance}) {rolling_window}')} AS {name}"
        for name, variance in variances.items()
    )
    return (
        bars.filter(f"low > 0 AND {IS_CONSISTENT}")
        .selectExpr(*BAR_KEY, "ln(high / low) AS span", "ln(close / open) AS drift")
        .selectExpr(*BAR_KEY, *vol_exprs, f"row_number() {_DATE_WINDOW} AS bar_no")
        .filter(f"bar_no >= {window_size}")
        .drop("bar_no")
    )


def realized_diagnostics(returns: DataFrame) -> DataFrame:
    """Compute volatility, jump share (via bipower variation), downside share, skew and kurtosis per symbol and month."""
    prev_return = (
        f"if(prev_date >= trunc(date, 'month'), lag(log_return) {_DATE_WINDOW}, NULL)"
    )
    monthly_aggs = aliased_columns(
        n_returns="count(*)",
        squares="sum(r * r)",
        cubes="sum(r * r * r)",
        fourths="sum(r * r * r * r)",
        downside="sum(if(r < 0, r * r, 0))",
        bipower="pi() / 2 * coalesce(sum(abs(r * neighbour)), 0)",
    )
    return (
        returns.selectExpr(
            "symbol",
            "trunc(date, 'month') AS month",
            "log_return AS r",
            f"{prev_return} AS neighbour",
        )
        .groupBy("symbol", "month")
        .agg(*monthly_aggs)
        .selectExpr(
            "symbol",
            "month",
            "n_returns",
            f"{annualized_volatility('squares / n_returns')} AS realized_vol",
            "1 - try_divide(least(bipower, squares), squares) AS jump_share",
            "try_divide(downside, squares) AS downside_share",
            "try_divide(sqrt(n_returns) * cubes, pow(squares, 1.5D)) AS realized_skew",
            "try_divide(n_returns * fourths, squares * squares) AS realized_kurtosis",
        )
    )


def volatility_cone(
    returns: DataFrame, window_sizes: Sequence[int] = WINDOWS
) -> DataFrame:
    """Compute the exact quartiles, min, max and latest value of rolling volatility per symbol and window size."""
    cone_structs = ", ".join(
        f"""struct({n} AS window_size, count(vol_{n}) AS n_values, max_by(vol_{n}, date) AS latest_vol,
                   percentile(vol_{n}, array(0D, 0.25D, 0.5D, 0.75D, 1D)) AS quantiles)"""
        for n in window_sizes
    )
    quantile_exprs = (
        f"quantiles[{i}] AS {name}"
        for i, name in enumerate(["min_vol", "p25", "p50", "p75", "max_vol"])
    )
    return (
        with_rolling_volatility(returns, window_sizes)
        .groupBy("symbol")
        .agg(*aliased_columns(cones=f"array({cone_structs})"))
        .selectExpr("symbol", "inline(cones)")
        .filter("n_values > 0")
        .selectExpr("symbol", "window_size", "n_values", *quantile_exprs, "latest_vol")
    )


def with_regime(returns: DataFrame, high_ratio: float = HIGH_REGIME_RATIO) -> DataFrame:
    """Add ``vol_21``, ``vol_63`` and a ``regime`` that is null until both are available.

    The regime switches to ``high`` when monthly volatility exceeds ``high_ratio`` times quarterly volatility, and back
    to ``calm`` only when it falls to the quarterly level or below. This hysteresis prevents rapid switching.
    """
    signal = f"CASE WHEN vol_21 > {literal(high_ratio)} * vol_63 THEN true WHEN vol_21 <= vol_63 THEN false END"
    regime = f"CASE WHEN vol_63 IS NULL THEN NULL WHEN last({signal}, true) {_CUMULATIVE_WINDOW} THEN 'high' ELSE 'calm' END"
    return with_rolling_volatility(returns, (21, 63)).selectExpr(
        "*", f"{regime} AS regime"
    )


def regime_spells(
    returns: DataFrame, high_ratio: float = HIGH_REGIME_RATIO
) -> DataFrame:
    """Return one row per consecutive run of a regime, with its date range, length and peak monthly volatility."""
    return (
        with_regime(returns, high_ratio)
        .filter("regime IS NOT NULL")
        .selectExpr("*", f"NOT (regime <=> lag(regime) {_DATE_WINDOW}) AS starts_spell")
        .selectExpr(
            "*", f"int(count_if(starts_spell) {_CUMULATIVE_WINDOW}) AS spell_no"
        )
        .groupBy("symbol", "spell_no", "regime")
        .agg(
            *aliased_columns(
                start_date="min(date)",
                end_date="max(date)",
                n_days="count(*)",
                peak_vol="max(vol_21)",
            )
        )
    )
