"""Greeks and implied volatility for unexpired contracts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from quotewright.functions.black_scholes import (
    TAIL_DENOMINATOR,
    TAIL_NUMERATOR,
    with_black_scholes,
)
from quotewright.operators.quotes import IS_CALL_OR_PUT, MARK
from quotewright.operators.rates import with_rate_and_years
from quotewright.runtime import register_pickle_by_value
from quotewright.sources.schemas import QUOTE_KEY

register_pickle_by_value(__name__)

MIN_VOL = 0.01
MAX_VOL = 5.0
# Implied volatility is not identifiable for a price within this tolerance of the model price at MIN_VOL.
PRICE_RESOLUTION = 1e-6

IS_PRICEABLE = f"{IS_CALL_OR_PUT} AND expiry > date AND strike > 0 AND spot > 0"
HAS_PLAUSIBLE_VOL = f"implied_vol >= {MIN_VOL}D AND implied_vol <= {MAX_VOL}D"

_MAX_ITERATIONS = 100
_VOL_TOLERANCE = 1e-12


def option_greeks(options: DataFrame, bill_rates: DataFrame) -> DataFrame:
    """Add ``years``, ``rate``, ``mark``, and the model price and Greeks at the vendor's implied volatility."""
    priceable_options = with_rate_and_years(
        options.where(f"{IS_PRICEABLE} AND {HAS_PLAUSIBLE_VOL}"), bill_rates
    )
    return with_black_scholes(
        priceable_options.selectExpr("*", f"{MARK} AS mark"), "implied_vol"
    )


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    abs_x = np.abs(x)
    tail = (
        np.exp(-x * x / 2)
        * np.polyval(TAIL_NUMERATOR, abs_x)
        / np.polyval(TAIL_DENOMINATOR, abs_x)
    )
    return np.where(x > 0, 1 - tail, tail)


def _time_value_and_vega(
    vol, min_price, max_price, sqrt_years
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Black-Scholes time value and vega, which are the same for a call and a put.

    ``min_price`` and ``max_price`` are the smaller and larger of the spot and the discounted strike.
    """
    total_vol = vol * sqrt_years
    d1 = np.log(min_price / max_price) / total_vol + total_vol / 2
    time_value = min_price * _normal_cdf(d1) - max_price * _normal_cdf(d1 - total_vol)
    return time_value, min_price * np.exp(-d1 * d1 / 2) * sqrt_years / np.sqrt(
        2 * np.pi
    )


def _solve_implied_vol(
    time_value: pd.Series, spot: pd.Series, discounted: pd.Series, years: pd.Series
) -> pd.Series:
    """Solve for each time value's implied volatility, returning -inf or +inf if it is outside the search range.

    Uses Newton's method on the log price with a bisection fallback. Only unconverged rows are iterated.
    """
    target = time_value.to_numpy()
    model_inputs = np.stack(
        [np.minimum(spot, discounted), np.maximum(spot, discounted), np.sqrt(years)]
    )
    below_range = (
        target <= _time_value_and_vega(MIN_VOL, *model_inputs)[0] + PRICE_RESOLUTION
    )
    above_range = target >= _time_value_and_vega(MAX_VOL, *model_inputs)[0]
    solved_vol = np.where(below_range, -np.inf, np.inf)
    active_idx = np.flatnonzero(~below_range & ~above_range)
    low, high, vol = (
        np.full(len(active_idx), initial) for initial in (MIN_VOL, MAX_VOL, 0.3)
    )
    for _ in range(_MAX_ITERATIONS):
        model_value, vega = _time_value_and_vega(vol, *model_inputs[:, active_idx])
        low, high = np.where(model_value < target[active_idx], (vol, high), (low, vol))
        with np.errstate(all="ignore"):
            newton_vol = (
                vol - np.log(model_value / target[active_idx]) * model_value / vega
            )
        solved_vol[active_idx] = np.where(
            (newton_vol >= low) & (newton_vol <= high), newton_vol, (low + high) / 2
        )
        unconverged = np.abs(solved_vol[active_idx] - vol) > _VOL_TOLERANCE
        if not unconverged.any():
            break
        active_idx, low, high = (
            active_idx[unconverged],
            low[unconverged],
            high[unconverged],
        )
        vol = solved_vol[active_idx]
    return pd.Series(solved_vol)


def solve_implied_vol(options: DataFrame, bill_rates: DataFrame) -> DataFrame:
    """Solve for each priceable contract's implied volatility from its mark, and return it with the vendor's value.

    Contracts with no solution in the search range are kept, with status ``below_range`` or ``above_range``.
    """
    implied_vol_udf = pandas_udf(_solve_implied_vol, "double")
    return (
        with_rate_and_years(options.where(IS_PRICEABLE), bill_rates)
        .selectExpr("*", f"{MARK} AS mark", "strike * exp(-rate * years) AS discounted")
        .selectExpr(
            "*",
            "mark - greatest(0D, if(cp = 'C', 1, -1) * (spot - discounted)) AS time_value",
        )
        .withColumn(
            "root", implied_vol_udf("time_value", "spot", "discounted", "years")
        )
        .selectExpr(
            *QUOTE_KEY,
            "mark",
            "implied_vol AS vendor_vol",
            f"""CASE WHEN root < {MIN_VOL}D THEN 'below_range' WHEN root > {MAX_VOL}D THEN 'above_range'
                     ELSE 'solved' END AS status""",
            f"if(root >= {MIN_VOL}D AND root <= {MAX_VOL}D, root, NULL) AS solved_vol",
        )
    )
