"""Test quote cleaning and data quality checks on clean snapshots against hand-computed results."""

from __future__ import annotations

import pytest

from quotewright.operators import census, chain_profile, parity, quotes
from quotewright.plans.market import MarketData
from tests.comparison import assert_same_rows
from tests.frames import (
    INF,
    NAN,
    bar,
    make_df,
    jan_date,
    with_ingest_seq,
    quote,
    rows_of,
)

# Bid, ask, volume, open interest and the expected rejection reason (None for a valid row).
FILTER_CASES = [
    (1, 1.5, 5, 10, None),
    (0, 1.5, 5, 10, "bid_le_zero"),
    (NAN, 1.5, 5, 10, "bid_le_zero"),
    (1, 0, 5, 10, "ask_le_zero"),
    (1, INF, 5, 10, "ask_le_zero"),
    (2, 1.5, 5, 10, "bid_gt_ask"),
    (1, 1, 5, 10, None),
    (1, 1.5, 0, 0, "zero_vol_oi"),
    (1, 1.5, 0, 10, None),
    (1, 1.5, None, 0, "unknown_liquidity"),
    (1, 1.5, 0, None, "unknown_liquidity"),
    (1, 1.5, None, None, "unknown_liquidity"),
    (1, 1.5, 5, None, None),
]


def raw(spark, *rows):
    return make_df(spark, "raw_options", with_ingest_seq(rows))


def make_spot_bars_df(spark, *closes):
    return make_df(spark, "raw_bars", [bar(2, close) for close in closes])


@pytest.fixture
def filter_cases(spark):
    fields = ["bid", "ask", "volume", "open_interest"]
    return raw(
        spark,
        *(
            quote(strike=n, **dict(zip(fields, case)))
            for n, case in enumerate(FILTER_CASES)
        ),
    )


def test_filter_keeps_priced_liquid_quotes(filter_cases):
    assert rows_of(quotes.clean_quotes(filter_cases), "ingest_seq") == [1, 7, 9, 13]
    lenient_df = quotes.clean_quotes(filter_cases, keep_unknown_liquidity=True)
    assert rows_of(lenient_df, "ingest_seq") == [1, 7, 9, 10, 11, 12, 13]


def test_drop_report_counts_each_rule_independently(filter_cases):
    report_df = quotes.quote_drop_report(quotes.conform_quotes(filter_cases)).drop(
        "underlying", "date"
    )
    assert report_df.first().asDict() == {
        "initial": 13,
        "by_bid_le_zero": 2,
        "by_ask_le_zero": 2,
        "by_bid_gt_ask": 2,
        "by_zero_vol_oi": 1,
        "by_unknown_liquidity": 3,
        "kept": 4,
        "after": 4,
    }


def test_rejected_rows_keep_raw_values_and_report_first_failed_rule(filter_cases):
    rejected_df = quotes.rejected_quotes(filter_cases)
    expected_reasons = [
        (seq, case[-1]) for seq, case in enumerate(FILTER_CASES, 1) if case[-1]
    ]
    assert rows_of(rejected_df, "ingest_seq", "reason") == expected_reasons
    assert max(rows_of(rejected_df, "ask")) == INF


@pytest.mark.parametrize(("second_bid", "winner"), [(1.0, 2), (0.0, 3)])
def test_dedupe_keeps_first_valid_quote_with_max_open_interest(
    spark, second_bid, winner
):
    raw_df = raw(
        spark,
        quote(open_interest=10),
        quote(open_interest=50, cp=" c", bid=second_bid),
        quote(open_interest=50),
        quote(open_interest=None, cp="P"),
        quote(open_interest=99, strike=None),
    )
    assert rows_of(
        quotes.clean_quotes(raw_df), "cp", "ingest_seq", "open_interest"
    ) == [("C", winner, 50), ("P", 4, 0)]


@pytest.mark.parametrize(
    ("closes", "moneyness"), [([80], 1.25), ([0], None), ([], None)]
)
def test_moneyness_requires_spot_on_same_date(spark, closes, moneyness):
    options_df = quotes.derive_option_fields(
        raw(spark, quote(), quote(date=jan_date(3))), make_spot_bars_df(spark, *closes)
    )
    assert rows_of(options_df, "date", "moneyness") == [
        (jan_date(2), moneyness),
        (jan_date(3), None),
    ]


def test_column_aliases_and_derived_mid_apply_only_to_missing_columns(spark):
    with_aliases_df = raw(
        spark,
        quote(bid=1, ask=2, mid=None, implied_vol=None),
        quote(bid=None, ask=2, mid=9),
    ).selectExpr("*", "'77.0' AS openInterest", "0.5D AS impliedVolatility")
    columns = "ingest_seq", "mid", "open_interest", "implied_vol"
    assert rows_of(quotes.conform_quotes(with_aliases_df), *columns) == [
        (1, None, 10, None),
        (2, 9, 10, 0.3),
    ]
    vendor_only_df = with_aliases_df.drop("mid", "open_interest", "implied_vol")
    assert rows_of(quotes.conform_quotes(vendor_only_df), *columns) == [
        (1, 1.5, 77, 0.5),
        (2, 2, 77, 0.5),
    ]


def test_every_raw_row_is_kept_or_rejected_and_cleaning_is_idempotent(
    spark, awkward_data
):
    raw_df = MarketData(spark, awkward_data).table("raw_options")
    clean_df = quotes.clean_quotes(raw_df)
    output_seqs = rows_of(clean_df, "ingest_seq") + rows_of(
        quotes.rejected_quotes(raw_df), "ingest_seq"
    )
    assert sorted(output_seqs) == rows_of(raw_df, "ingest_seq")
    assert rows_of(quotes.clean_quotes(clean_df)) == rows_of(
        quotes.clean_quotes(raw_df.repartition(7))
    )


@pytest.mark.parametrize(("n_copies", "is_skewed"), [(0, False), (5000, True)])
def test_census_detects_skewed_snapshot(spark, monkeypatch, n_copies, is_skewed):
    monkeypatch.setattr(census, "shuffle_width", lambda _: 8)
    chains = [
        quote(date=jan_date(day), strike=strike)
        for day in range(2, 22)
        for strike in range(500)
    ]
    with census.take_census(raw(spark, *chains, *[quote()] * n_copies)) as stats:
        assert (stats.n_snapshots, stats.first_date, stats.last_date) == (
            20,
            jan_date(2),
            jan_date(21),
        )
        assert stats.is_skewed == is_skewed


@pytest.mark.parametrize("step", [quotes.clean_quotes, quotes.rejected_quotes])
def test_partitioning_by_snapshot_does_not_change_results(spark, awkward_data, step):
    raw_df = MarketData(spark, awkward_data).table("raw_options")
    with census.take_census(raw_df) as stats:
        stats.is_skewed = False
        assert_same_rows(step(raw_df, stats).toArrow(), step(raw_df).toArrow())


def test_both_dedupe_strategies_keep_same_rows(spark, awkward_data):
    signed_zeros_df = raw(
        spark,
        quote(strike=0.0),
        quote(strike=-0.0, open_interest=11),
        quote(strike=0.0),
    )
    candidates_df = quotes.candidate_quotes(
        MarketData(spark, awkward_data).table("raw_options").union(signed_zeros_df)
    )
    expected_seqs = rows_of(
        quotes.dedupe_max_open_interest(candidates_df), "ingest_seq"
    )
    deduped_df = quotes.dedupe_and_derive_fields(
        quotes.union_spot_rows(
            candidates_df, make_df(spark, "raw_bars", [bar(2), bar(3)])
        )
    )
    assert rows_of(deduped_df, "ingest_seq") == expected_seqs


@pytest.fixture
def ladder(spark):
    mids = {
        80: (21, 0.5),
        90: (11, 1),
        100: (3, 2.5),
        105: (1, None),
        110: (0.5, 10.75),
    }
    return raw(
        spark,
        *(
            quote(strike=k, cp=cp, mid=mid)
            for k, pair in mids.items()
            for cp, mid in zip("CP", pair)
        ),
    )


def test_parity_is_checked_near_spot_with_median_strike_fallback(spark, ladder):
    with_spot_df = parity.parity_residuals(ladder, make_spot_bars_df(spark, 100))
    assert rows_of(with_spot_df, "strike", "residual", "flagged") == [
        (90, 0, False),
        (100, 0.5, True),
        (110, -0.25, True),
    ]
    without_spot_df = parity.parity_residuals(ladder, make_spot_bars_df(spark))
    assert rows_of(without_spot_df, "strike", "atm", "residual") == [
        (90, 95, 5),
        (100, 95, 5.5),
    ]


def test_parity_summary_reports_skip_reason(spark, ladder):
    requested_df = make_df(
        spark,
        "underlying STRING, date DATE",
        [("A", jan_date(day)) for day in (2, 3, 4)],
    )
    quotes_df = ladder.union(raw(spark, quote(date=jan_date(3))))
    assert rows_of(
        parity.parity_summary(
            quotes_df, make_spot_bars_df(spark, 100), requested_df, n_examples=1
        ).drop("underlying")
    ) == [
        (jan_date(2), True, None, 2, [(jan_date(19), 100, 0.5)]),
        (jan_date(3), False, "no matching call-put pairs", None, []),
        (jan_date(4), False, "no options", None, []),
    ]


@pytest.mark.parametrize(
    ("values", "occupied"),
    [([0.5, 1, 1.5, None], [(0, 1), (30, 1), (59, 1)]), ([1, 1], [(30, 2)])],
)
def test_histogram_keeps_empty_bins_and_includes_maximum(spark, values, occupied):
    options_df = make_df(
        spark,
        "underlying STRING, date DATE, moneyness DOUBLE",
        [("A", jan_date(2), x) for x in values],
    )
    bins = rows_of(
        chain_profile.moneyness_histogram(options_df),
        "bin",
        "n_contracts",
        "bin_low",
        "bin_high",
    )
    assert [row[:2] for row in bins if row[1]] == occupied
    assert (len(bins), bins[0][2], bins[-1][3]) == (60, 0.5, 1.5)


@pytest.mark.parametrize(
    ("n_contracts", "buckets"),
    [
        (1, [1]),
        (4, [1, 10, 20, 30]),
        (42, sorted([*range(1, 31), 1, 3, 6, 9, 11, 14, 17, 20, 22, 25, 28, 30])),
    ],
)
def test_strike_buckets_are_right_closed_quantiles(spark, n_contracts, buckets):
    quotes_df = raw(spark, *(quote(strike=strike) for strike in range(n_contracts)))
    assert rows_of(chain_profile.strike_buckets(quotes_df), "bucket") == buckets
