"""Hand-calculated test cases for rules otherwise checked only against SQL implementing the same logic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from quotewright.operators import (
    anomalies,
    bars,
    chain_profile,
    continuity,
    corporate_actions,
    events,
    forwards,
    quotes,
    surface,
    vendor_bars,
    volatility,
)
from tests.frames import (
    jan_datetime,
    bar,
    make_df,
    jan_date,
    with_ingest_seq,
    make_bar_pull,
    quote,
    rows_of,
)


def history(spark, *rows):
    return make_df(spark, "raw_bars", with_ingest_seq(rows))


def chain(spark, *rows):
    return make_df(spark, "raw_options", with_ingest_seq(rows))


def splits(spark, *rows):
    return make_df(
        spark, "stock_splits", [("A", jan_date(day), ratio) for day, ratio in rows]
    )


@pytest.mark.parametrize(
    ("pull_day", "first", "last"),
    [(12, date(2023, 1, 12), jan_date(12)), (15, date(2023, 1, 16), jan_date(12))],
    ids=["both ends are sessions", "both ends are closed days"],
)
def test_lookback_spans_first_to_last_session_within_365_days(
    spark, calendar, pull_day, first, last
):
    bar_rows = [
        {"ts": datetime(2023, 1, 1, 23) + timedelta(n), "cells": ["1"] * 6}
        for n in range(400)
    ]
    pulls_df = make_df(
        spark,
        "vendor_bars",
        [make_bar_pull(1, {}, pulled_at=jan_datetime(pull_day, 8), bars=bar_rows)],
    )
    conformed_df = vendor_bars.conform_vendor_bars(
        vendor_bars.normalize_bar_columns(pulls_df), calendar
    )
    assert rows_of(conformed_df, "min(date)", "max(date)", "count(*)") == [
        (first, last, (last - first).days + 1)
    ]


def test_heatmap_breaks_tie_for_eighth_rank_by_earlier_expiry(spark):
    contract_counts = {10: 1, 11: 2, 12: 2, **dict.fromkeys(range(13, 20), 3)}
    rows = [
        quote(expiry=jan_date(day), strike=strike)
        for day, count in contract_counts.items()
        for strike in range(count)
    ]
    ranks = dict(
        rows_of(
            chain_profile.missing_mid_heatmap(chain(spark, *rows)),
            "day(expiry)",
            "expiry_rank",
        )
    )
    assert ranks == {11: 8, **{day: day - 12 for day in range(13, 20)}}


def test_daily_returns_forward_fills_missing_closes(spark):
    returns_df = continuity.daily_returns(
        history(
            spark, bar(2, None), bar(3, 80), bar(4, None), bar(5, None), bar(8, 100)
        )
    )
    assert rows_of(returns_df, "day(date)", "was_filled", "ret") == [
        (4, True, 0),
        (5, True, 0),
        (8, False, 0.25),
    ]


def test_splits_snap_to_next_or_last_bar_and_latest_per_bar_is_applied(spark):
    snapped_df = corporate_actions.snap_splits(
        history(spark, bar(5), bar(8), bar(9)),
        splits(spark, (5, 2.0), (6, 5.0), (7, 3.0), (7, 4.0), (20, 6.0)),
    )
    assert rows_of(
        snapped_df, "ratio", "day(bar_date)", "moved", "n_on_bar", "applied"
    ) == [
        (2, 5, False, 1, True),
        (3, 8, True, 3, False),
        (4, 8, True, 3, True),
        (5, 8, True, 3, False),
        (6, 9, True, 1, True),
    ]


def test_duplicate_bars_conflict_if_any_value_differs_or_is_null_in_one_row(spark):
    bars_df = history(
        spark, bar(2), bar(3), bar(3), bar(4), bar(4, 101), bar(5), bar(5, volume=None)
    )
    duplicates = rows_of(
        bars.find_duplicate_bar_keys(bars_df), "day(date)", "conflicting", "last_seq"
    )
    assert duplicates == [(3, False, 3), (4, True, 5), (5, True, 7)]


def test_reported_splits_are_reconciled_against_adjusted_close(spark):
    bars_df = history(
        spark,
        *(
            bar(day, close, adj_close=10.0)
            for day, close in {2: 120, 3: 60, 4: 30, 5: 30, 8: 10}.items()
        ),
    )
    reconciled_df = anomalies.reconcile_splits(
        bars_df, splits(spark, (3, 2.0), (5, 2.0), (6, 2.0))
    )
    assert rows_of(reconciled_df, "day(date)", "status") == [
        (3, "confirmed"),
        (4, "unreported"),
        (5, "not_in_prices"),
        (8, "ratio_differs"),
    ]


def test_price_spike_is_flagged_but_level_shift_is_not(spark):
    bars_df = history(
        spark, bar(2), bar(3, 300), bar(4), bar(5, 10), bar(8, 10, high=9.0), bar(9, 0)
    )
    assert rows_of(anomalies.find_suspect_bars(bars_df), "day(date)", "fault") == [
        (3, "spike"),
        (8, "outside_range"),
        (9, "not_positive"),
    ]


def test_stale_price_run_requires_five_consecutive_equal_closes(spark):
    bars_df = history(
        spark,
        *(bar(day, close) for day, close in enumerate([7] * 4 + [8] * 5 + [7], 1)),
    )
    assert rows_of(anomalies.find_stale_price_runs(bars_df)) == [
        ("A", jan_date(5), jan_date(9), 5, 8)
    ]


def test_unchanged_quote_is_stale_if_intrinsic_value_moves_more_than_spread(spark):
    quotes_df = chain(
        spark,
        *(quote(date=jan_date(day)) for day in (2, 3, 4)),
        quote(date=jan_date(5), bid=1.25),
    )
    options_df = quotes.attach_spot(
        quotes_df, history(spark, bar(2), bar(3, 100.5), bar(4, 101.25), bar(5, 110))
    )
    assert rows_of(
        anomalies.find_stale_quotes(options_df), "day(date)", "intrinsic_move"
    ) == [(4, 0.75)]


def test_snapshot_is_thin_below_half_of_usual_contract_count(spark):
    contract_counts = {2: 8, 3: 0, 4: 4, 5: 2}
    options_df = chain(
        spark,
        *(
            quote(date=jan_date(day), strike=strike)
            for day, count in contract_counts.items()
            for strike in range(count)
        ),
    )
    completeness_df = chain_profile.snapshot_completeness(
        options_df,
        make_df(
            spark,
            "underlying STRING, date DATE",
            [("A", jan_date(day)) for day in contract_counts],
        ),
    )
    assert rows_of(completeness_df, "day(date)", "usual_contracts", "status") == [
        (2, None, "ok"),
        (3, 8, "missing"),
        (4, 8, "ok"),
        (5, 6, "thin"),
    ]


def test_only_pre_split_quotes_are_adjusted(spark):
    options_df = chain(spark, quote(), quote(date=jan_date(3)))
    adjusted_df = corporate_actions.split_adjust_options(
        options_df, options_df.select("underlying", "date"), splits(spark, (3, 2.0))
    )
    assert rows_of(adjusted_df, "day(date)", "strike", "bid", "open_interest") == [
        (2, 50, 0.5, 20),
        (3, 100, 1, 10),
    ]


def test_repair_fills_five_session_gap_and_reports_longer_gaps(spark, calendar):
    repaired_df = anomalies.repair_bars(
        history(spark, bar(2), bar(10), bar(22), bar(3, date=date(2204, 1, 3))),
        calendar,
    )
    assert rows_of(repaired_df.filter("repair = 'filled'"), "day(date)") == [
        3,
        4,
        5,
        8,
        9,
    ]
    assert rows_of(
        repaired_df.filter("sessions_unfilled > 0"),
        "day(date)",
        "least(sessions_unfilled, 9999)",
    ) == [(10, 6), (22, 9999)]


def test_term_structure_interpolates_linearly_in_total_variance(spark):
    implied_vols = {(20, 99): 0.2, (20, 101): 0.9, (80, 100): 0.3}
    options_df = chain(
        spark,
        *(
            quote(expiry=jan_date(2) + timedelta(days), strike=k, implied_vol=vol)
            for (days, k), vol in implied_vols.items()
        ),
    )
    atm_df = surface.at_the_money(
        quotes.attach_spot(options_df, history(spark, bar(2)))
    )
    term_rows = rows_of(
        surface.term_structure(atm_df), "days", "atm_strike", "forward_variance"
    )
    assert term_rows == [(20, 99, None), (80, 100, pytest.approx((7.2 - 0.8) / 60))]
    (constant_maturity_ivs,) = rows_of(
        surface.constant_maturity_iv(atm_df, (10, 50, 90)), "iv_10", "iv_50", "iv_90"
    )
    assert constant_maturity_ivs == pytest.approx((0.2, math.sqrt(4 / 50), 0.3))


def test_implied_forward_and_variance_strip_use_closest_priced_call_put_pair(spark):
    marks_by_strike = {90: (13, 2), 100: (6, 4), 110: (1, 9)}
    contracts = [
        (k, cp, mark)
        for k, pair in marks_by_strike.items()
        for cp, mark in zip("CP", pair)
    ]
    options_df = chain(
        spark,
        *(
            quote(
                expiry=jan_date(2) + timedelta(365), strike=k, cp=cp, bid=mark, ask=mark
            )
            for k, cp, mark in contracts
        ),
    )
    rates_df = make_df(spark, "bill_rates", [(jan_date(1), 100 * math.log(1.5))])
    (forward_row,) = rows_of(
        forwards.implied_forward(options_df, history(spark, bar(2, 103)), rates_df),
        "strike",
        "forward",
        "implied_yield",
    )
    assert forward_row == pytest.approx((100, 103, math.log(1.5)))
    expected_variance = 2 * 1.5 * 10 * (2 / 90**2 + 5 / 100**2 + 1 / 110**2) - 0.03**2
    assert rows_of(
        forwards.model_free_variance(options_df, rates_df), "implied_variance"
    ) == [pytest.approx(expected_variance)]


def test_after_close_announcement_is_measured_on_next_session(spark):
    log_prices = {2: 0, 3: 0.01, 4: 0.04, 5: 0.02}
    returns_df = volatility.adjusted_log_returns(
        history(
            spark,
            *(bar(day, math.exp(log_price)) for day, log_price in log_prices.items()),
        )
    )
    event_vol_df = events.macro_event_volatility(
        make_df(spark, "macro_events", [(1, "jobs", jan_datetime(3, 16))]),
        returns_df,
        reach=1,
    )
    (vols,) = rows_of(
        event_vol_df,
        "pre_vol / sqrt(252)",
        "event_vol / sqrt(252)",
        "post_vol / sqrt(252)",
        "vol_ratio",
    )
    assert vols == pytest.approx((0.01, 0.03, 0.02, 3))
