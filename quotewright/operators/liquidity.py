"""Monthly liquidity profiles of the raw quote feed, computed with mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.expressions import columns, aliased_columns
from quotewright.operators.quotes import (
    CLEAN_CP,
    IS_CALL_OR_PUT,
    MARK,
    IS_TWO_SIDED,
    IS_USABLE,
)

_GROUP_KEY = ["underlying", "month"]
# Aggregate per underlying and market-wide. Market-wide rows have a null underlying.
_GROUPING_SETS = [_GROUP_KEY, ["month"]]


def spread_quantiles(quotes: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of the relative bid-ask spread, with a rank error of about ``1 / accuracy``."""
    quantiles = f"percentile_approx(spread, array(0.5D, 0.9D, 0.99D), {accuracy})"
    return (
        quotes.filter(IS_TWO_SIDED)
        .selectExpr(
            "underlying",
            "trunc(date, 'month') AS month",
            f"(ask - bid) / {MARK} AS spread",
        )
        .groupingSets(_GROUPING_SETS, *_GROUP_KEY)
        .agg(*aliased_columns(n_quotes="count(*)", quantiles=quantiles))
        .selectExpr(
            *_GROUP_KEY,
            "n_quotes",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def contract_coverage(quotes: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate monthly distinct counts of listed contracts, and of those with a usable quote, using HyperLogLog.

    The default sketch has a standard error below 1%. Underlyings share no contracts, so their counts are additive.
    """

    def approx_distinct(expr: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({expr}, {sketch_bits}))"

    contract_hash = "xxhash64(expiry, cp, strike)"
    return (
        quotes.withColumns(columns(cp=CLEAN_CP, month="trunc(date, 'month')"))
        .filter(f"expiry IS NOT NULL AND strike IS NOT NULL AND {IS_CALL_OR_PUT}")
        .selectExpr(
            *_GROUP_KEY,
            f"{contract_hash} AS listed",
            f"if({IS_USABLE}, {contract_hash}, NULL) AS usable",
        )
        .groupBy(*_GROUP_KEY)
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                n_listed=approx_distinct("listed"),
                n_usable=approx_distinct("usable"),
            )
        )
        .groupingSets(_GROUPING_SETS, *_GROUP_KEY)
        .agg(
            *aliased_columns(
                n_rows="sum(n_rows)",
                n_listed="sum(n_listed)",
                n_usable="sum(least(n_usable, n_listed))",
            )
        )
    )
