"""Test option prices, implied volatility and the fitted surface against scalar reference formulas."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, time, timedelta

import numpy as np
import pytest

from quotewright.models import ssvi
from quotewright.operators import books, pricing, quotes
from quotewright.plans.implied import queries
from quotewright.plans.market import MarketData
from quotewright.plans.trading.queries import (
    book_earnings_stress,
    book_historical_var,
    book_stress_scenarios,
    hedged_straddle_backtest,
)
from quotewright.sources.schemas import QUOTE_KEY
from tests.comparison import run_reference_query, run_duckdb
from tests.frames import bar, make_df, jan_date, quote

HAS_PRICED_POSITIONS = "n_unpriced < n_positions"


def black_scholes(row, vol, spot_factor=1.0):
    sign = 1 if row["cp"] == "C" else -1
    spot = row["spot"] * spot_factor
    discounted_strike = row["strike"] * math.exp(-row["rate"] * row["years"])
    total_vol = vol * math.sqrt(row["years"])
    d1 = math.log(spot / discounted_strike) / total_vol + total_vol / 2
    cdf_d1, cdf_d2 = (
        math.erfc(-sign * d / math.sqrt(2)) / 2 for d in (d1, d1 - total_vol)
    )
    return sign * (spot * cdf_d1 - discounted_strike * cdf_d2)


def index_by_contract(table):
    return {tuple(row[name] for name in QUOTE_KEY): row for row in table.to_pylist()}


def make_options_at_spot_100(spark, rows):
    return quotes.derive_option_fields(
        make_df(spark, "raw_options", rows), make_df(spark, "raw_bars", [bar(2)])
    )


def test_prices_and_greeks_match_textbook_values(spark):
    rows = [
        quote(cp=cp, expiry=jan_date(2) + timedelta(365), implied_vol=0.2)
        for cp in "CP"
    ]
    greeks_df = pricing.option_greeks(
        make_options_at_spot_100(spark, rows),
        make_df(spark, "bill_rates", [(jan_date(1), 5.0)]),
    )
    call, put = (
        greeks_df.sort("cp")
        .select("model_price", "delta", "gamma", "vega", "theta", "rho")
        .collect()
    )
    assert list(call) == pytest.approx(
        [10.4506, 0.6368, 0.0188, 37.5240, -6.4140, 53.2325], abs=5e-5
    )
    assert list(put) == pytest.approx(
        [5.5735, -0.3632, 0.0188, 37.5240, -1.6579, -41.8905], abs=5e-5
    )


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_implied_vol_matches_bisection(request, spark, data):
    data_dir = request.getfixturevalue(data)
    live_quotes = {
        key: row
        for key, row in index_by_contract(
            run_reference_query("live_quotes", data_dir)
        ).items()
        if (row["spot"] or 0) > 0
    }
    solved = index_by_contract(queries.solve_implied_vol(spark, data_dir).toArrow())
    assert solved.keys() == live_quotes.keys()
    for key, row in live_quotes.items():
        low, high = 0.01, 5.0
        if row["mark"] <= black_scholes(row, low) + 1e-6:
            expected = ("below_range", None)
        elif row["mark"] >= black_scholes(row, high):
            expected = ("above_range", None)
        else:
            while high - low > 1e-11:
                midpoint = (low + high) / 2
                low, high = (
                    (midpoint, high)
                    if black_scholes(row, midpoint) < row["mark"]
                    else (low, midpoint)
                )
            expected = ("solved", pytest.approx(low, abs=1e-9))
        assert (solved[key]["status"], solved[key]["solved_vol"]) == expected
        assert (solved[key]["mark"], solved[key]["vendor_vol"]) == (
            row["mark"],
            row["implied_vol"],
        )


def test_solver_recovers_volatility_across_full_range(spark):
    rows = []
    for strike in (5, 60, 99, 100, 140, 2000):
        for days in (1, 30, 900):
            for vol in (0.011, 0.2, 1.5, 4.99, 6):
                price = black_scholes(
                    {
                        "cp": "C",
                        "spot": 100,
                        "strike": strike,
                        "rate": 0,
                        "years": days / 365,
                    },
                    vol,
                )
                if price > max(0, 100 - strike) + 1e-4:
                    terms = {"strike": strike, "expiry": jan_date(2) + timedelta(days)}
                    rows.append(quote(**terms, bid=price, ask=price, implied_vol=vol))
    for row in pricing.solve_implied_vol(
        make_options_at_spot_100(spark, rows), make_df(spark, "bill_rates", [])
    ).collect():
        expected = (
            ("above_range", None)
            if row.vendor_vol > 5
            else ("solved", pytest.approx(row.vendor_vol, rel=1e-8))
        )
        assert (row.status, row.solved_vol) == expected


def test_stress_scenarios_reprice_every_priced_position(spark, awkward_data):
    greeks = index_by_contract(run_reference_query("option_greeks", awkward_data))
    expected = defaultdict(float)
    for position in run_reference_query("daily_positions", awkward_data).to_pylist():
        if row := greeks.get(tuple(position[name] for name in QUOTE_KEY)):
            for scenario, (spot_factor, vol_factor) in books.SCENARIOS.items():
                price_change = (
                    black_scholes(row, vol_factor * row["implied_vol"], spot_factor)
                    - row["model_price"]
                )
                expected[position["book_id"], position["date"], scenario] += (
                    100 * position["quantity"] * price_change
                )
    actual = {
        row[:3]: row.pnl
        for row in book_stress_scenarios(spark, awkward_data)
        .filter(HAS_PRICED_POSITIONS)
        .collect()
    }
    assert actual == pytest.approx(dict(expected), abs=1e-6)


def test_earnings_stress_applies_largest_move_as_of_position_date(spark, awkward_data):
    greeks = index_by_contract(run_reference_query("option_greeks", awkward_data))
    expected = defaultdict(float)
    earnings_days = run_reference_query("earnings_days", awkward_data).to_pylist()
    schedule = run_duckdb(
        "FROM earnings_events WHERE event_ts IS NOT NULL", awkward_data
    ).to_pylist()
    for position in run_reference_query("daily_positions", awkward_data).to_pylist():
        symbol, day = position["underlying"], position["date"]
        row, close_ts = greeks.get(
            tuple(position[name] for name in QUOTE_KEY)
        ), datetime.combine(day, time(16))
        moves = [
            abs(event["log_return"])
            for event in earnings_days
            if event["symbol"] == symbol and event["date"] <= day
        ]
        upcoming_ts = [
            event["event_ts"]
            for event in schedule
            if event["symbol"] == symbol and event["event_ts"] >= close_ts
        ]
        if (
            row
            and moves
            and upcoming_ts
            and min(upcoming_ts).date() <= min(day + timedelta(7), position["expiry"])
        ):
            for pnl_col, move in (("pnl_up", max(moves)), ("pnl_down", -max(moves))):
                price_change = (
                    black_scholes(row, row["implied_vol"], math.exp(move))
                    - row["model_price"]
                )
                expected[position["book_id"], symbol, day, pnl_col] += (
                    100 * position["quantity"] * price_change
                )
    rows = (
        book_earnings_stress(spark, awkward_data).filter(HAS_PRICED_POSITIONS).collect()
    )
    actual = {
        (*row[:3], pnl_col): row[pnl_col]
        for row in rows
        for pnl_col in ("pnl_up", "pnl_down")
    }
    assert actual == pytest.approx(dict(expected), abs=1e-6)


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_value_at_risk_matches_full_revaluation_tail_losses(request, spark, data):
    data_dir = request.getfixturevalue(data)
    greeks = index_by_contract(run_reference_query("option_greeks", data_dir))
    holdings = defaultdict(list)
    returns = {
        (row["symbol"], row["date"]): row["log_return"]
        for row in run_reference_query("adjusted_log_returns", data_dir).to_pylist()
    }
    for position in run_reference_query("daily_positions", data_dir).to_pylist():
        contract = greeks.get(tuple(position[name] for name in QUOTE_KEY))
        holdings[position["book_id"], position["date"]].append(
            (position["quantity"], contract)
        )
    actual = book_historical_var(spark, data_dir).collect()
    days = sorted({day for _, day in returns})

    def compute_loss(quantity, row, day):
        shocked_price = black_scholes(
            row, row["implied_vol"], math.exp(returns.get((row["underlying"], day), 0))
        )
        return 100 * quantity * (row["model_price"] - shocked_price)

    assert sorted(row[:2] for row in actual) == sorted(holdings)
    for row in actual:
        scenarios, priced_lots = [day for day in days if day <= row.date][-252:], [
            lot for lot in holdings[row[:2]] if lot[1]
        ]
        tail_losses = sorted(
            sum(compute_loss(*lot, day) for lot in priced_lots) for day in scenarios
        )[-math.ceil(len(scenarios) / 100) :]
        assert row[2:5] == (
            len(holdings[row[:2]]),
            len(holdings[row[:2]]) - len(priced_lots),
            len(scenarios),
        )
        assert row[5:] == (
            pytest.approx((tail_losses[0], np.mean(tail_losses)), abs=1e-4)
            if priced_lots and tail_losses
            else (None, None)
        )


def test_calibration_recovers_ssvi_surface_despite_outliers(spark):
    def true_vol(strike, days, rho=-0.4, eta=0.8):
        theta = 0.09 * days / 365
        x = math.log(strike / 100) * eta / math.sqrt(theta * (1 + theta))
        return 0.3 * math.sqrt(
            (1 + rho * x + math.sqrt((x + rho) ** 2 + 1 - rho**2)) / 2
        )

    def make_contract(strike, days):
        terms = {
            "strike": strike,
            "expiry": jan_date(2) + timedelta(days),
            "cp": "P" if strike < 100 else "C",
        }
        return quote(**terms, implied_vol=true_vol(strike, days))

    rows = [
        make_contract(strike, days)
        for days in (30, 90, 400)
        for strike in range(70, 135, 5)
    ]
    rows[3]["implied_vol"], rows[20]["implied_vol"] = 4.0, 0.02
    surfaces_df = ssvi.calibrate_surfaces(
        make_options_at_spot_100(spark, rows), make_df(spark, "bill_rates", [])
    )
    unquoted_df = make_df(
        spark,
        "raw_options",
        [make_contract(k, days) for k in (82, 101, 118) for days in (20, 90, 200, 600)],
    )
    priced_rows = ssvi.price_on_surface(unquoted_df, surfaces_df).collect()
    assert len(priced_rows) == 12
    assert [row.surface_vol for row in priced_rows] == pytest.approx(
        [row.implied_vol for row in priced_rows], rel=0.02
    )


def test_outlier_quotes_do_not_bias_adjacent_strikes(spark):
    strikes = np.linspace(99, 101, 900)
    rows = [
        quote(strike=k, cp="P" if k < 100 else "C", implied_vol=0.3 if n % 10 else 4.0)
        for n, k in enumerate(strikes)
    ]
    (surface,) = ssvi.calibrate_surfaces(
        make_options_at_spot_100(spark, rows), make_df(spark, "bill_rates", [])
    ).collect()
    assert (surface.n_quotes, surface.atm_vol, surface.median_error) == pytest.approx(
        (900, 0.3, 0), abs=1e-3
    )


def test_surfaces_from_noisy_quotes_are_arbitrage_free(spark, awkward_data):
    surfaces_df = queries.arbitrage_free_surface(spark, awkward_data)
    n_strikes, days = 81, (1, 5, 17, 30, 64, 200, 900)
    grid_df = (
        surfaces_df.selectExpr("underlying", "date", "spot", "rate")
        .distinct()
        .selectExpr("*", f"explode(array{days}) AS days")
        .selectExpr("*", f"explode(sequence(1, {n_strikes})) AS step")
        .selectExpr(
            "*",
            "date_add(date, days) AS expiry",
            "spot * exp(rate * days / 365) * step / 40 AS strike",
        )
        .selectExpr("underlying", "date", "expiry", "'C' AS cp", "strike")
    )
    prices = (
        ssvi.price_on_surface(grid_df, surfaces_df)
        .toArrow()
        .sort_by([(name, "ascending") for name in QUOTE_KEY])
    )
    call_prices = prices["model_price"].to_numpy().reshape(-1, len(days), n_strikes)
    assert len(call_prices) > 30
    assert np.diff(call_prices, axis=2).max() < 1e-9
    assert np.diff(call_prices, n=2, axis=2).min() > -1e-9
    assert np.diff(call_prices, axis=1).min() > -1e-9


def test_surface_predicts_holdout_quotes(spark, medium_data):
    market = MarketData(spark, medium_data)
    holdout_filter = "pmod(xxhash64(ingest_seq), 5) = 0"
    surfaces_df = ssvi.calibrate_surfaces(
        market.options.filter(f"NOT {holdout_filter}"), market.table("bill_rates")
    )
    priced_df = ssvi.price_on_surface(
        market.quotes.filter(holdout_filter).filter(pricing.HAS_PLAUSIBLE_VOL),
        surfaces_df,
    )
    assert (
        priced_df.selectExpr("median(abs(surface_vol / implied_vol - 1))").first()[0]
        < 0.03
    )


def test_only_contracts_without_valid_quote_are_priced_from_surface(
    spark, awkward_data
):
    listed_keys, quoted_keys = (
        index_by_contract(run_reference_query(name, awkward_data)).keys()
        for name in ("judged_quotes", "winning_quotes")
    )
    calibrated_snapshots = {
        row[:2] for row in queries.arbitrage_free_surface(spark, awkward_data).collect()
    }
    expected = [
        (underlying, day, expiry, cp, strike)
        for underlying, day, expiry, cp, strike in listed_keys - quoted_keys
        if (underlying, day) in calibrated_snapshots
        and cp in ("C", "P")
        and expiry
        and expiry > day
        and (strike or 0) > 0
    ]
    assert sorted(
        row[:5]
        for row in queries.unquoted_contract_prices(spark, awkward_data).collect()
    ) == sorted(expected)
