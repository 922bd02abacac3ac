"""Tests for bar validation, corporate actions and continuity against hand-computed results."""

from __future__ import annotations

import pytest

from quotewright.operators import (
    anomalies,
    bars,
    continuity,
    corporate_actions,
    sessions,
)
from quotewright.operators.sessions import Selection
from quotewright.plans.market import MarketData
from tests.frames import NAN, bar, make_df, jan_date, with_ingest_seq, quote, rows_of


def raw(spark, *rows):
    return bars.conform_bars(make_df(spark, "raw_bars", with_ingest_seq(rows)))


def collect_by_date(df, column):
    return [value for _, value in rows_of(df, "date", column)]


def test_validation_rejects_only_symbols_with_invalid_bars(spark, calendar):
    bars_df = raw(
        spark,
        *(bar(day, symbol="ok", adj_close=None, volume=None) for day in (12, 13, 16)),
        *(bar(day, symbol="gap") for day in (2, 4)),
        *(bar(day, symbol="twice") for day in (5, 6, 6)),
        bar(2, symbol="nan", low=NAN),
        bar(15, symbol="holiday"),
    )
    assert dict(
        rows_of(bars.validation_status(bars_df, calendar), "symbol", "status")
    ) == {
        "ok": "ok",
        "gap": "missing_prices",
        "twice": "duplicate_dates",
        "nan": "missing_prices",
        "holiday": "no_sessions",
    }
    assert rows_of(bars.clean_bars(bars_df, calendar), "symbol", "date") == [
        ("ok", jan_date(12)),
        ("ok", jan_date(16)),
    ]


def test_alignment_drops_non_trading_days_and_reports_missing_sessions(spark, calendar):
    aligned_df = bars.align_to_calendar(
        raw(spark, *map(bar, (2, 3, 5, 6, 8))), calendar
    )
    assert rows_of(aligned_df, "day(date)", "has_bar") == [
        (2, True),
        (3, True),
        (4, False),
        (5, True),
        (8, True),
    ]
    assert rows_of(
        bars.missing_price_report(aligned_df), "price_column", "n_missing", "examples"
    ) == [(name, 1, "2024-01-04") for name in ("close", "high", "low", "open")]


def test_explicit_date_range_overrides_per_symbol_range(spark, calendar):
    bars_df = raw(
        spark,
        *map(bar, (2, 4, 5, 8, 9)),
        bar(5, symbol="young"),
        bar(8, symbol="young"),
        bar(2, symbol="gone"),
    )
    ranged_df = bars.with_date_range(bars_df, jan_date(4), jan_date(7))
    assert rows_of(bars.clean_bars(ranged_df, calendar), "symbol", "day(date)") == [
        ("A", 4),
        ("A", 5),
    ]
    missing_df = bars.align_to_calendar(ranged_df, calendar).filter("close IS NULL")
    assert rows_of(missing_df, "symbol", "day(date)") == [
        ("gone", 4),
        ("gone", 5),
        ("young", 4),
    ]


def test_missing_price_report_truncates_examples_but_not_counts(spark, calendar):
    report = bars.missing_price_report(
        bars.align_to_calendar(raw(spark, bar(2), bar(31)), calendar)
    ).first()
    assert (report.n_missing, len(report.examples.split(", ")), report.truncated) == (
        19,
        8,
        True,
    )


def test_validate_adj_close_ignores_rounding_and_reports_missing_column(spark):
    bars_df = raw(
        spark,
        *(
            bar(day, adj_close=x)
            for day, x in zip((2, 3, 4, 5), (100, 100.0000005, 99.5, None))
        ),
    )
    summary_columns = "present", "n_compared", "n_mismatches", "examples.diff"
    assert rows_of(bars.validate_adj_close(bars_df), *summary_columns) == [
        (True, 3, 1, [0.5])
    ]
    assert rows_of(
        bars.validate_adj_close(bars_df.drop("adj_close")), *summary_columns
    ) == [(False, 0, 0, [])]


@pytest.fixture
def around_a_split(spark):
    return raw(
        spark,
        *(
            bar(day, close, adj_close=None)
            for day, close in [(4, 100), (5, 102), (8, 51), (9, 52)]
        ),
    )


@pytest.mark.parametrize(
    ("splits", "mode", "closes"),
    [
        ([(6, 2)], "backward", [50, 51, 51, 52]),
        ([(6, 2)], "forward", [100, 102, 25.5, 26]),
        ([(20, 2)], "backward", [50, 51, 25.5, 26]),
        ([(20, 2)], "forward", [100, 102, 51, 26]),
        ([(6, 2), (6, 2), (8, 4)], "backward", [12.5, 12.75, 51, 52]),
        ([(6, 2), (8, 4)], "forward", [100, 102, 12.75, 13]),
        ([(5, 0), (8, NAN)], "backward", [None, 102, 51, 52]),
    ],
)
def test_splits_adjust_prices_and_fill_null_adj_close(
    spark, around_a_split, splits, mode, closes
):
    splits_df = make_df(
        spark, "stock_splits", [("A", jan_date(day), ratio) for day, ratio in splits]
    )
    adjusted_df = corporate_actions.apply_corporate_actions(
        around_a_split, splits_df, mode
    )
    assert collect_by_date(adjusted_df, "struct(close, adj_close, volume)") == [
        (close, close, 1000) for close in closes
    ]


def test_corporate_actions_are_noop_without_splits(around_a_split):
    result = corporate_actions.apply_corporate_actions(around_a_split)
    assert collect_by_date(result, "struct(close, adj_close)") == [
        (100, None),
        (102, None),
        (51, None),
        (52, None),
    ]


def test_corporate_actions_reject_missing_columns_and_invalid_mode(
    spark, around_a_split
):
    splits_df = make_df(spark, "stock_splits", [])
    with pytest.raises(ValueError, match="bars lack the columns: close"):
        corporate_actions.apply_corporate_actions(
            around_a_split.drop("close"), splits_df
        )
    with pytest.raises(ValueError, match="splits lack the columns: date, ratio"):
        corporate_actions.apply_corporate_actions(
            around_a_split, splits_df.select("symbol")
        )
    with pytest.raises(ValueError, match="sideways"):
        corporate_actions.apply_corporate_actions(around_a_split, splits_df, "sideways")


def test_dividend_adjustment_scales_history_using_previous_close(spark):
    dividends = [
        ("A", jan_date(4), 4.0),
        ("A", jan_date(4), 4.0),
        ("A", jan_date(4), 1.0),
        ("A", jan_date(2), 1.0),
        ("A", jan_date(3), 100.0),
    ]
    adjusted_df = corporate_actions.dividend_adjusted_close(
        raw(spark, bar(2), bar(3, 50), bar(4, 45)),
        make_df(spark, "stock_splits", [("A", jan_date(3), 2.0)]),
        make_df(spark, "cash_dividends", dividends),
    )
    assert collect_by_date(adjusted_df, "total_return_close") == pytest.approx(
        [45, 45, 45]
    )


def test_continuity_distinguishes_weekends_from_missing_sessions(spark, calendar):
    bars_df = raw(spark, bar(4, 100), bar(5, 125), bar(8, 125), bar(10, 93.75))
    gaps_df = continuity.date_gaps(bars_df, calendar)
    assert rows_of(gaps_df, "date_after", "gap_days", "missing_sessions") == [
        (jan_date(8), 3, 0),
        (jan_date(10), 2, 1),
    ]
    assert rows_of(continuity.spot_continuity(bars_df)) == [
        (
            "A",
            4,
            2,
            [(jan_date(8), 3), (jan_date(10), 2)],
            2,
            [(jan_date(5), 0.25), (jan_date(10), -0.25)],
        )
    ]


def test_move_from_zero_price_is_extreme_with_null_return(spark):
    returns_df = continuity.with_return_flags(
        raw(spark, bar(2, 0), bar(3, 0), bar(4, 5))
    )
    assert collect_by_date(returns_df, "struct(ret, is_extreme)") == [
        (None, False),
        (None, False),
        (None, True),
    ]


def test_clean_bars_is_idempotent_and_accepts_only_fully_repaired_histories(
    spark, awkward_data
):
    market = MarketData(spark, awkward_data)
    repaired_df = anomalies.repair_bars(market.raw_bars, market.calendar)
    gapless_df = repaired_df.join(
        repaired_df.filter("sessions_unfilled > 0").select("symbol"),
        "symbol",
        "left_anti",
    )
    all_filled_df = anomalies.repair_bars(
        market.raw_bars, market.calendar, max_gap=1000
    )
    for input_df, expected_df in (
        (market.bars, market.bars),
        (repaired_df, gapless_df),
        (all_filled_df, all_filled_df),
    ):
        cleaned_df = bars.clean_bars(bars.conform_bars(input_df), market.calendar)
        assert rows_of(cleaned_df) == rows_of(expected_df, *cleaned_df.columns)


@pytest.mark.parametrize(
    ("selection", "selected", "requested"),
    [
        (Selection(), [5, 6, 9], [5, 8, 9]),
        (Selection.on(jan_date(6)), [6], [6]),
        (Selection.today(jan_date(6)), [], []),
        (Selection.today(jan_date(8)), [], [8]),
        (Selection.between(jan_date(4), jan_date(8)), [5], [4, 5, 8]),
        (Selection.on(jan_date(5), "O'${x}"), [], [5]),
    ],
)
def test_snapshot_selection_returns_selected_and_requested_dates(
    spark, calendar, selection, selected, requested
):
    quotes_df = make_df(
        spark, "raw_options", [quote(date=jan_date(day)) for day in (5, 6, 9)]
    )
    assert rows_of(selection.select(quotes_df, calendar), "day(date)") == selected
    assert rows_of(selection.requested(quotes_df, calendar)) == [
        (selection.symbol or "A", jan_date(day)) for day in requested
    ]


def test_date_range_rejects_end_before_start(spark):
    with pytest.raises(ValueError, match="before it starts"):
        Selection.between(jan_date(5), jan_date(4))
    with pytest.raises(ValueError, match="before it starts"):
        sessions.trading_calendar(
            make_df(spark, "exchange_closures", []), jan_date(5), jan_date(4)
        )
