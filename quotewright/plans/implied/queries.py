"""Queries for Greeks, implied volatility, volatility surfaces, forwards and the variance risk premium."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.black_scholes import GREEKS
from quotewright.models import ssvi
from quotewright.operators import forwards, premium, pricing, quotes, surface
from quotewright.plans.market import MarketData
from quotewright.sources.schemas import QUOTE_KEY


def option_greeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model price and Greeks of every unexpired contract.

    One row per unexpired call or put with a spot price and a plausible vendor implied volatility. Values are per
    share, using European Black-Scholes with the latest bill rate and no dividends.
    """
    input_cols = ["spot", "years", "rate", "implied_vol", "mark"]
    return MarketData(spark, data_dir).greeks.selectExpr(
        *QUOTE_KEY, *input_cols, "model_price", *GREEKS
    )


def solve_implied_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the implied volatility of every unexpired contract from its quote.

    Vendor volatilities are often missing or inaccurate, so this inverts Black-Scholes at the bid-ask midpoint.
    Quotes with no solution between 1% and 500% are retained and flagged.
    """
    market = MarketData(spark, data_dir)
    return pricing.solve_implied_vol(market.options, market.table("bill_rates"))


def iv_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each snapshot's implied volatility on a tenor-by-moneyness grid.

    One row per non-empty cell, using only out-of-the-money quotes. Bucket width is 5% of spot, and bucket 20 starts
    at the money. No interpolation is applied.
    """
    return surface.iv_surface(MarketData(spark, data_dir).options)


def atm_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute at-the-money volatility by expiry and the forward variance between expiries.

    One row per snapshot and expiry, using the strike nearest the spot. Elevated forward variance indicates a
    priced-in event, and negative forward variance indicates calendar arbitrage.
    """
    return surface.term_structure(MarketData(spark, data_dir).at_the_money)


def constant_maturity_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate at-the-money volatility at 30, 60 and 90 days.

    Time to expiry shrinks daily for listed contracts; constant maturities are comparable across dates and
    underlyings. One row per snapshot, interpolated in total variance.
    """
    return MarketData(spark, data_dir).implied


def delta_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 25-delta risk reversal and butterfly for every expiry.

    The risk reversal is the volatility premium of calls over puts; the butterfly is the premium of the wings over
    at-the-money options. Each expiry requires a call and a put between 10 and 40 delta.
    """
    return surface.delta_skew(MarketData(spark, data_dir).greeks)


def smile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the level, slope and curvature of each expiry's volatility smile.

    Fits a quadratic in log moneyness to at least five out-of-the-money quotes. Outliers are not removed, so a large
    ``rmse`` suggests bad quotes.
    """
    return surface.smile_fit(MarketData(spark, data_dir).options)


def arbitrage_free_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate an arbitrage-free volatility surface per snapshot and return its parameters by quoted expiry.

    Unlike independently fitted smiles, the surface prices any strike and expiry consistently. Pass the result to
    ``ssvi.price_on_surface`` to price contracts; ``median_error`` measures the fit to the quotes.
    """
    market = MarketData(spark, data_dir)
    return ssvi.calibrate_surfaces(market.options, market.table("bill_rates"))


def unquoted_contract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price listed contracts that have no usable quote from the arbitrage-free surface.

    One row per unexpired, unquoted contract in a calibrated snapshot, with its volatility, model price and delta.
    Use it to mark untraded contracts to model.
    """
    market = MarketData(spark, data_dir)
    surfaces = ssvi.calibrate_surfaces(market.options, market.table("bill_rates"))
    return ssvi.price_on_surface(quotes.unquoted_contracts(market.raw_quotes), surfaces)


def iv_rv_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between implied and trailing realized volatility, with its trailing one-year rank.

    One row per snapshot. A positive ``spread`` means implied volatility exceeds the last month's realized
    volatility. Results are point-in-time: later snapshots never affect a row.
    """
    market = MarketData(spark, data_dir)
    return premium.iv_rv_spread(market.implied, market.returns)


def variance_risk_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute implied variance minus subsequent realized variance, per underlying and month.

    Each snapshot's 30-day implied variance is compared with the variance of its next 21 returns, so the most recent
    snapshots are excluded. The premium is the payoff of a short variance position.
    """
    market = MarketData(spark, data_dir)
    return premium.variance_risk_premium(market.implied, market.returns)


def implied_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each expiry's forward price and implied dividend yield.

    Uses put-call parity, including interest, at the strike with the smallest call-put price difference. An anomalous
    yield suggests a special dividend, a borrow fee or an incorrect spot price.
    """
    market = MarketData(spark, data_dir)
    return forwards.implied_forward(
        market.quotes, market.closes, market.table("bill_rates")
    )


def model_free_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each expiry's VIX-style model-free implied variance.

    All out-of-the-money prices for the expiry are weighted by strike spacing, so no spot price or pricing model is
    needed. Requires at least three strikes.
    """
    market = MarketData(spark, data_dir)
    return forwards.model_free_variance(market.quotes, market.table("bill_rates"))
