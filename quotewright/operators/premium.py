"""Comparisons of implied and realized volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.expressions import aliased_columns, over
from quotewright.functions.joins import asof_join
from quotewright.functions.statistics import SESSIONS_PER_YEAR, with_trailing_sums
from quotewright.operators.volatility import with_rolling_volatility
from quotewright.sources.schemas import SNAPSHOT_KEY, SYMBOL_KEY

RANK_DAYS = 365
# Number of trading sessions in the 30 calendar days covered by ``iv_30``.
PREMIUM_HORIZON = 21


def iv_rv_spread(implied_vols: DataFrame, returns: DataFrame) -> DataFrame:
    """Compare each snapshot's ``iv_30`` with 21-session realized volatility and compute its one-year IV rank."""
    realized_vols = with_rolling_volatility(returns, [21]).selectExpr(
        "symbol AS underlying", "date", "vol_21"
    )
    rank_window = over(
        ["underlying"],
        "unix_date(date)",
        f"RANGE BETWEEN {RANK_DAYS} PRECEDING AND CURRENT ROW",
    )
    return (
        implied_vols.selectExpr(
            *SNAPSHOT_KEY,
            "iv_30",
            f"min(iv_30) {rank_window} AS lo",
            f"max(iv_30) {rank_window} AS hi",
        )
        .join(realized_vols, SNAPSHOT_KEY, "left")
        .selectExpr(
            *SNAPSHOT_KEY,
            "iv_30",
            "vol_21",
            "iv_30 - vol_21 AS spread",
            "if(vol_21 >= 1e-4, iv_30 / vol_21, NULL) AS ratio",
            "if(hi - lo >= 1e-6, (iv_30 - lo) / (hi - lo), NULL) AS iv_rank",
        )
    )


def variance_risk_premium(implied_vols: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute ``iv_30`` squared minus the subsequent realized variance, averaged per underlying and month."""
    horizon = PREMIUM_HORIZON
    future_variance = with_trailing_sums(
        returns, SYMBOL_KEY, {"squares": "log_return * log_return"}, [horizon]
    ).selectExpr(
        "symbol AS underlying",
        "date",
        f"{SESSIONS_PER_YEAR} * lead(squares_{horizon}, {horizon - 1}) {over(SYMBOL_KEY, 'date')} / {horizon} AS realized",
    )
    implied_variance = implied_vols.selectExpr(
        *SNAPSHOT_KEY, "trunc(date, 'month') AS month", "iv_30 * iv_30 AS implied"
    )
    monthly_aggs = aliased_columns(
        n_days="count(*)",
        implied_variance="avg(implied)",
        realized_variance="avg(realized)",
        premium="avg(implied) - avg(realized)",
        positive_share="count_if(implied > realized) / count(*)",
    )
    return (
        asof_join(
            implied_variance,
            future_variance,
            ["underlying"],
            direction="forward",
            strict=True,
        )
        .filter("realized IS NOT NULL")
        .groupBy("underlying", "month")
        .agg(*monthly_aggs)
    )
