"""Model-free forwards, dividend yields and variance implied by option prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.expressions import aliased_columns, over
from quotewright.operators.parity import pair_calls_puts
from quotewright.operators.quotes import IS_CALL_OR_PUT, MARK, attach_spot
from quotewright.operators.rates import with_rate_and_years
from quotewright.sources.schemas import EXPIRY_KEY

MIN_STRIP_STRIKES = 3

# Parity is evaluated at the strike with the smallest call-put price difference. Rounding keeps floating-point
# noise from breaking ties, which go to the lower strike.
_CLOSEST_PAIR_ORDER = "round(abs(gap), 6), strike"


def _paired_strikes(quotes: DataFrame) -> DataFrame:
    unexpired_quotes = quotes.filter(
        f"{IS_CALL_OR_PUT} AND expiry > date AND strike > 0"
    )
    return pair_calls_puts(unexpired_quotes, MARK).selectExpr(
        "*", "call_mid - put_mid AS gap"
    )


def implied_forward(
    quotes: DataFrame, bars: DataFrame, bill_rates: DataFrame
) -> DataFrame:
    """Compute each expiry's forward price from put-call parity, and the dividend yield implied by the spot."""
    closest_pairs = (
        _paired_strikes(quotes)
        .filter("is_pair")
        .selectExpr(
            "*", f"row_number() {over(EXPIRY_KEY, _CLOSEST_PAIR_ORDER)} AS closeness"
        )
        .filter("closeness = 1")
    )
    implied_yield = (
        "if(forward > 0 AND spot > 0, rate - ln(forward / spot) / years, NULL)"
    )
    return (
        attach_spot(with_rate_and_years(closest_pairs, bill_rates), bars)
        .selectExpr("*", "strike + exp(rate * years) * gap AS forward")
        .selectExpr(
            *EXPIRY_KEY, "strike", "forward", f"{implied_yield} AS implied_yield"
        )
    )


def model_free_variance(quotes: DataFrame, bill_rates: DataFrame) -> DataFrame:
    """Compute each expiry's implied variance from its strip of out-of-the-money options (Demeterfi et al., 1999).

    The strip switches from puts to calls at ``pivot_strike``, the highest paired strike at or below the forward.
    """
    expiry_window = over(EXPIRY_KEY)
    strike_window = over(EXPIRY_KEY, "strike")
    otm_price = """CASE WHEN strike < pivot_strike THEN put_mid WHEN strike > pivot_strike THEN call_mid
                    WHEN strike = pivot_strike THEN (call_mid + put_mid) / 2 END"""
    strip_aggs = aliased_columns(
        **{
            name: f"max({name})"
            for name in ("pivot_strike", "forward", "growth", "years")
        },
        n_strikes="count(*)",
        area="sum(coalesce((above - below) / 2, above - strike, strike - below) * price / strike / strike)",
    )
    variance = "(2 * growth * area - pow(forward / pivot_strike - 1, 2)) / years"
    return (
        with_rate_and_years(_paired_strikes(quotes), bill_rates)
        .selectExpr(
            "*",
            "exp(rate * years) AS growth",
            f"min(if(is_pair, struct({_CLOSEST_PAIR_ORDER}, gap), NULL)) {expiry_window} AS anchor",
        )
        .selectExpr("*", "anchor.strike + growth * anchor.gap AS forward")
        .selectExpr(
            "*",
            f"max(if(is_pair AND strike <= forward + 1e-6, strike, NULL)) {expiry_window} AS pivot_strike",
        )
        .selectExpr("*", f"{otm_price} AS price")
        .filter("price IS NOT NULL")
        .selectExpr(
            "*",
            f"lag(strike) {strike_window} AS below",
            f"lead(strike) {strike_window} AS above",
        )
        .groupBy(*EXPIRY_KEY)
        .agg(*strip_aggs)
        .filter(f"n_strikes >= {MIN_STRIP_STRIKES}")
        .selectExpr(
            *EXPIRY_KEY, "pivot_strike", "n_strikes", f"{variance} AS implied_variance"
        )
    )
