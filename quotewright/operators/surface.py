"""Implied volatility surface, term structure, skew and smile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotewright.functions.expressions import aliased_columns, over
from quotewright.functions.statistics import LeastSquares
from quotewright.operators.pricing import HAS_PLAUSIBLE_VOL, IS_PRICEABLE
from quotewright.sources.schemas import EXPIRY_KEY, SNAPSHOT_KEY

# Inclusive upper bound of each tenor bucket, in calendar days. A final open-ended bucket holds longer tenors.
TENOR_UPPER_BOUNDS = (7, 30, 60, 90, 180, 365)
MONEYNESS_BUCKETS_PER_UNIT = 20
MATURITIES = (30, 60, 90)
MIN_SMILE_QUOTES = 5


def filter_out_of_the_money(options: DataFrame) -> DataFrame:
    """Keep puts struck below spot and calls at or above it, the side of each strike with reliable implied volatility."""
    is_otm = "(cp = 'P' AND moneyness < 1 OR cp = 'C' AND moneyness >= 1)"
    return options.filter(
        f"expiry > date AND moneyness > 0 AND {HAS_PLAUSIBLE_VOL} AND {is_otm}"
    )


def iv_surface(options: DataFrame) -> DataFrame:
    """Compute mean and median implied volatility for each non-empty tenor and moneyness bucket."""
    tenor_bounds = zip((0, *TENOR_UPPER_BOUNDS), TENOR_UPPER_BOUNDS)
    cases = " ".join(
        f"WHEN datediff(expiry, date) <= {upper} THEN '{lower + 1}-{upper}'"
        for lower, upper in tenor_bounds
    )
    return (
        filter_out_of_the_money(options)
        .selectExpr(
            "*",
            f"CASE {cases} ELSE '{TENOR_UPPER_BOUNDS[-1] + 1}+' END AS tenor",
            f"floor(moneyness * {MONEYNESS_BUCKETS_PER_UNIT}) AS moneyness_bucket",
        )
        .groupBy(*SNAPSHOT_KEY, "tenor", "moneyness_bucket")
        .agg(
            *aliased_columns(
                n_quotes="count(*)",
                mean_iv="avg(implied_vol)",
                median_iv="median(implied_vol)",
            )
        )
    )


def at_the_money(options: DataFrame) -> DataFrame:
    """Select the strike nearest spot with a plausible implied volatility, per snapshot and expiry.

    Ties go to the lower strike. ``straddle_bid`` and ``straddle_ask`` sum the call and put quotes at that strike, and
    are null unless both are quoted.
    """
    strike_aggs = aliased_columns(
        spot="max(spot)",
        atm_iv=f"avg(if({HAS_PLAUSIBLE_VOL}, implied_vol, NULL))",
        straddle_bid="if(count(*) = 2, sum(bid), NULL)",
        straddle_ask="if(count(*) = 2, sum(ask), NULL)",
    )
    return (
        options.filter(IS_PRICEABLE)
        .groupBy(*EXPIRY_KEY, "strike")
        .agg(*strike_aggs)
        .filter("atm_iv IS NOT NULL")
        .selectExpr(
            "*",
            f"row_number() {over(EXPIRY_KEY, 'abs(strike - spot), strike')} AS nearness",
        )
        .filter("nearness = 1")
        .selectExpr(
            *EXPIRY_KEY,
            "datediff(expiry, date) AS days",
            "spot",
            "strike AS atm_strike",
            "atm_iv",
            "straddle_bid",
            "straddle_ask",
        )
    )


def term_structure(atm: DataFrame) -> DataFrame:
    """Return at-the-money volatility by expiry. A negative ``forward_variance`` indicates calendar arbitrage."""
    expiry_window = over(SNAPSHOT_KEY, "expiry")
    forward_variance = (
        f"(total - lag(total) {expiry_window}) / (days - lag(days) {expiry_window})"
    )
    return atm.selectExpr("*", "atm_iv * atm_iv * days AS total").selectExpr(
        *EXPIRY_KEY,
        "days",
        "spot",
        "atm_strike",
        "atm_iv",
        f"{forward_variance} AS forward_variance",
    )


def constant_maturity_iv(
    atm: DataFrame, maturities: Sequence[int] = MATURITIES
) -> DataFrame:
    """Compute ``iv_<days>`` per snapshot by linear interpolation in total variance, with flat extrapolation."""

    def interpolate_iv(n: int) -> str:
        near_var, far_var = (
            f"{side}_{n}.atm_iv * {side}_{n}.atm_iv * {side}_{n}.days"
            for side in ("near", "far")
        )
        total_var = f"{near_var} + ({far_var} - {near_var}) * ({n} - near_{n}.days) / (far_{n}.days - near_{n}.days)"
        return f"if(near_{n}.days < far_{n}.days, sqrt(({total_var}) / {n}), coalesce(near_{n}, far_{n}).atm_iv) AS iv_{n}"

    bracket_aggs = aliased_columns(
        n_expiries="count(*)",
        **{
            f"near_{n}": f"max(if(days <= {n}, struct(days, atm_iv), NULL))"
            for n in maturities
        },
        **{
            f"far_{n}": f"min(if(days >= {n}, struct(days, atm_iv), NULL))"
            for n in maturities
        },
    )
    return (
        atm.groupBy(*SNAPSHOT_KEY)
        .agg(*bracket_aggs)
        .selectExpr(*SNAPSHOT_KEY, "n_expiries", *map(interpolate_iv, maturities))
        .selectExpr("*", f"iv_{max(maturities)} - iv_{min(maturities)} AS term_slope")
    )


def delta_skew(greeks: DataFrame) -> DataFrame:
    """Compute the 25-delta risk reversal and butterfly for each expiry with both wings between 10 and 40 delta."""

    def nearest_option_expr(side: str, distance: str, condition: str = "true") -> str:
        return f"min(if(cp = '{side}' AND {condition}, struct({distance} AS distance, strike, implied_vol), NULL))"

    in_wing = "abs(delta) >= 0.1D AND abs(delta) <= 0.4D"
    leg_aggs = aliased_columns(
        call_wing=nearest_option_expr("C", "abs(delta - 0.25D)", in_wing),
        put_wing=nearest_option_expr("P", "abs(delta + 0.25D)", in_wing),
        atm_call=nearest_option_expr("C", "abs(strike - spot)"),
        atm_put=nearest_option_expr("P", "abs(strike - spot)"),
    )
    atm_iv = """if(atm_call.strike = atm_put.strike,
                   (atm_call.implied_vol + atm_put.implied_vol) / 2, least(atm_call, atm_put).implied_vol)"""
    return (
        greeks.groupBy(*EXPIRY_KEY)
        .agg(*leg_aggs)
        .filter("call_wing IS NOT NULL AND put_wing IS NOT NULL")
        .selectExpr(
            *EXPIRY_KEY,
            "call_wing.strike AS call_strike",
            "put_wing.strike AS put_strike",
            "call_wing.implied_vol AS call_iv",
            "put_wing.implied_vol AS put_iv",
            "call_wing.implied_vol - put_wing.implied_vol AS risk_reversal",
            f"(call_wing.implied_vol + put_wing.implied_vol) / 2 - {atm_iv} AS butterfly",
        )
    )


def smile_fit(options: DataFrame, min_quotes: int = MIN_SMILE_QUOTES) -> DataFrame:
    """Fit implied volatility as a least-squares quadratic in log moneyness, per snapshot and expiry."""
    regression = LeastSquares("implied_vol", ["k", "kk"])
    moments = (
        filter_out_of_the_money(options)
        .selectExpr(*EXPIRY_KEY, "implied_vol", "ln(moneyness) AS k")
        .selectExpr("*", "k * k AS kk")
        .groupBy(*EXPIRY_KEY)
        .agg(*aliased_columns(**regression.moments()))
    )
    return regression.solve(moments.filter(f"n >= {min_quotes}")).selectExpr(
        *EXPIRY_KEY,
        "n AS n_quotes",
        "intercept AS atm_level",
        "beta_k AS slope",
        "beta_kk AS curvature",
        "sqrt(residual_variance) AS rmse",
    )
