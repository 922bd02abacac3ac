"""Invariants that hold for any dataset: no look-ahead bias, no leakage between symbols, and totals that reconcile."""

from __future__ import annotations

import math
from datetime import date

import pytest

from quotewright.functions.expressions import literal, aliased_columns
from quotewright.models import features, garch, har
from quotewright.operators import chain_profile, correlation, volatility
from quotewright.plans.market import MarketData
from quotewright.runtime import checkpoint
from quotewright.sources.schemas import PRICE_COLUMNS, SNAPSHOT_KEY
from tests.comparison import assert_same_rows
from tests.frames import rows_of

CUTOFF = date(2025, 6, 30)
DAILY_ESTIMATORS = {
    "rolling": lambda returns, _: volatility.with_rolling_volatility(returns),
    "exponential": lambda returns, _: volatility.with_ewma_volatility(returns),
    "regime": lambda returns, _: volatility.with_regime(returns),
    "correlation": correlation.rolling_index_correlation,
    "har": lambda returns, _: har.har_walk_forward(
        features.realized_features(returns)
    ).select("symbol", "horizon", "date", "n_train", "forecast"),
    "garch": lambda returns, _: garch.garch_forecast(
        returns, garch.garch_fit(returns, CUTOFF), CUTOFF
    ).drop("actual"),
}


@pytest.fixture(scope="module")
def market(spark, awkward_data):
    return MarketData(spark, awkward_data)


@pytest.fixture(scope="module")
def returns(market):
    return checkpoint(market.returns)


@pytest.mark.parametrize("name", DAILY_ESTIMATORS)
def test_estimator_has_no_look_ahead_or_cross_symbol_leakage(market, returns, name):
    estimator = DAILY_ESTIMATORS[name]
    index_levels_df = market.table("index_levels")
    subset_filter = f"date <= {literal(date(2025, 9, 17))} AND symbol IN ('SPIKY', '')"
    full_data_estimates = (
        estimator(returns, index_levels_df).filter(subset_filter).toArrow()
    )
    assert full_data_estimates.num_rows > 100
    assert_same_rows(
        estimator(returns.filter(subset_filter), index_levels_df).toArrow(),
        full_data_estimates,
    )


def test_log_returns_sum_to_total_log_return(market, returns):
    bars_by_symbol = market.bars.filter("adj_close > 0").groupBy("symbol")
    total_returns_df = bars_by_symbol.agg(
        *aliased_columns(
            move="ln(max_by(adj_close, date) / min_by(adj_close, date))", n="count(*)"
        )
    )
    summed_returns_df = returns.groupBy("symbol").agg(
        *aliased_columns(move="sum(log_return)")
    )
    assert dict(rows_of(summed_returns_df)) == pytest.approx(
        dict(rows_of(total_returns_df.filter("n > 1"), "symbol", "move")), abs=1e-12
    )


def test_range_volatility_is_invariant_to_splits(market):
    scaled_df = market.bars.selectExpr(
        "symbol",
        "date",
        *(f"{name} * pow(2, month(date)) AS {name}" for name in PRICE_COLUMNS),
    )
    assert_same_rows(
        volatility.range_volatility(scaled_df).toArrow(),
        volatility.range_volatility(market.bars).toArrow(),
    )


def test_regime_spells_alternate_and_cover_all_classified_days(returns):
    spells = rows_of(
        volatility.regime_spells(returns), "symbol", "spell_no", "regime", "n_days"
    )
    assert all(
        prev[2] != curr[2]
        for prev, curr in zip(spells, spells[1:])
        if prev[0] == curr[0]
    )
    assert (
        sum(spell[3] for spell in spells) == returns.filter("return_no >= 63").count()
    )


def test_histogram_counts_each_contract_with_moneyness_once(market):
    totals_df = (
        chain_profile.moneyness_histogram(market.options)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*aliased_columns(n="sum(n_contracts)"))
    )
    assert rows_of(totals_df) == rows_of(
        market.options.filter("moneyness IS NOT NULL").groupBy(*SNAPSHOT_KEY).count()
    )


def test_greeks_and_model_prices_are_within_theoretical_bounds(market):
    for row in market.greeks.collect():
        sign = 1 if row.cp == "C" else -1
        discounted_strike = row.strike * math.exp(-row.rate * row.years)
        assert 0 <= sign * row.delta <= 1 and row.gamma >= 0 and row.vega >= 0
        assert row.model_price >= max(0, sign * (row.spot - discounted_strike)) - 1e-12
