"""Black-Scholes (1973) pricing of European options, per share and without dividends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

# Hart's (1968) rational approximation of the normal tail, highest power first; accurate to about 1e-15.
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)

GREEKS = ["delta", "gamma", "vega", "theta", "rho"]


def _polynomial_sql(coefficients: tuple[float, ...], x: str) -> str:
    return reduce(
        lambda acc, c: f"({acc} * {x} + {c!r}D)",
        coefficients[1:],
        f"{coefficients[0]!r}D",
    )


def normal_cdf(x: str) -> str:
    """Return SQL for the standard normal CDF of a column, since Spark has no built-in for it."""
    abs_x = f"abs({x})"
    tail = f"exp(-{x} * {x} / 2) * {_polynomial_sql(TAIL_NUMERATOR, abs_x)} / {_polynomial_sql(TAIL_DENOMINATOR, abs_x)}"
    return f"abs(if({x} > 0, 1, 0) - {tail})"


def with_black_scholes(contracts_df: DataFrame, volatility: str) -> DataFrame:
    """Add ``model_price`` and the Greeks to rows with ``cp``, ``strike``, ``spot``, ``years`` and ``rate``.

    Vega and rho are per 1.00 of volatility and rate, and theta is per year.
    """
    return (
        contracts_df.selectExpr(
            "*",
            "if(cp = 'C', 1D, -1D) AS _sign",
            f"{volatility} * sqrt(years) AS _deviation",
            "strike * exp(-rate * years) AS _discounted",
        )
        .selectExpr(
            "*",
            "_sign * ((ln(spot / strike) + rate * years) / _deviation + _deviation / 2) AS _d1",
        )
        .selectExpr("*", "_d1 - _sign * _deviation AS _d2")
        .selectExpr(
            "*",
            f"_sign * {normal_cdf('_d1')} AS _shares",
            f"_sign * _discounted * {normal_cdf('_d2')} AS _loan",
            "exp(-_d1 * _d1 / 2) / sqrt(2 * pi()) AS _density",
        )
        .selectExpr(
            *contracts_df.columns,
            "spot * _shares - _loan AS model_price",
            "_shares AS delta",
            "_density / (spot * _deviation) AS gamma",
            "spot * _density * sqrt(years) AS vega",
            "-spot * _density * _deviation / (2 * years) - rate * _loan AS theta",
            "years * _loan AS rho",
        )
    )
