"""Hand-computed test cases for the event study operators."""

from __future__ import annotations

import pytest

from quotewright.operators import events, quotes, surface, volatility
from tests.frames import jan_datetime, bar, make_df, jan_date, quote, rows_of


@pytest.mark.parametrize(
    ("announced", "day_zero"),
    [
        (jan_datetime(4, 8), jan_date(4)),
        (jan_datetime(4, 15, 59, 59), jan_date(4)),
        (jan_datetime(4, 16), jan_date(5)),
        (jan_datetime(6, 12), jan_date(8)),
    ],
)
def test_event_date_is_first_close_after_announcement(spark, announced, day_zero):
    returns_df = volatility.adjusted_log_returns(
        make_df(spark, "raw_bars", [bar(day) for day in (2, 3, 4, 5, 8, 9)])
    )
    earnings_df = make_df(
        spark,
        "earnings_events",
        [(1, "A", announced), (1, "A", announced), (2, "A", None)],
    )
    assert rows_of(
        events.earnings_drawdowns(earnings_df, returns_df, reach=1), "event_id", "date"
    ) == [(1, day_zero)]


def test_drawdown_starts_at_pre_event_close_and_ends_at_first_trough(spark):
    closes = {2: 100, 3: 200, 4: 100, 5: 90, 8: 75, 9: 75}
    returns_df = volatility.adjusted_log_returns(
        make_df(spark, "raw_bars", [bar(*day_close) for day_close in closes.items()])
    )
    drawdowns_df = events.earnings_drawdowns(
        make_df(spark, "earnings_events", [(1, "A", jan_datetime(4))]),
        returns_df,
        reach=2,
    )
    assert rows_of(drawdowns_df, "max_drawdown", "trough_offset") == [(0.25, 1)]


def test_iv_crush_skips_bar_with_null_adjusted_close(spark):
    bars_df = make_df(spark, "raw_bars", [bar(2), bar(3, adj_close=None), bar(4, 110)])
    iv_by_day = {2: 0.75, 3: 0.5, 4: 0.25}
    quote_rows = [
        quote(date=jan_date(day), cp=cp, implied_vol=iv)
        for day, iv in iv_by_day.items()
        for cp in "CP"
    ]
    atm_df = surface.at_the_money(
        quotes.attach_spot(make_df(spark, "raw_options", quote_rows), bars_df)
    )
    earnings_df = make_df(spark, "earnings_events", [(1, "A", jan_datetime(2))])
    crush_df = events.earnings_iv_crush(
        earnings_df, volatility.adjusted_log_returns(bars_df), atm_df
    )
    assert rows_of(
        crush_df, "date", "iv_before", "iv_after", "implied_move", "realized_move"
    ) == [(jan_date(4), 0.75, 0.25, 0.025, pytest.approx(0.1))]
