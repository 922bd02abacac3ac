"""Hand-computed test cases for the amounts reported by the book operators. All trades are synthetic."""

from __future__ import annotations

import pytest

from quotewright.operators import books, pricing, quotes, round_trips
from tests.frames import jan_datetime, bar, make_df, jan_date, quote, rows_of


def make_trades_df(spark, *rows):
    """Build a trades DataFrame from (day, quantity, price[, overrides]) tuples, with every record duplicated."""
    defaults = {
        "book_id": 1,
        "underlying": "A",
        "expiry": jan_date(19),
        "cp": "C",
        "strike": 100.0,
        "fee": 0.0,
    }
    records = [
        {
            **defaults,
            "trade_id": n,
            "traded_at": jan_datetime(day, 10),
            "quantity": quantity,
            "price": price,
            **dict(*overrides),
        }
        for n, (day, quantity, price, *overrides) in enumerate(rows, 1)
    ]
    return make_df(spark, "option_trades", records * 2)


def splits(spark, *rows):
    return make_df(
        spark, "stock_splits", [("A", jan_date(day), ratio) for day, ratio in rows]
    )


def make_marks_df(spark, marks_by_day):
    return make_df(
        spark,
        "raw_options",
        [
            quote(date=jan_date(day), bid=mark - 0.5, ask=mark + 0.5)
            for day, mark in marks_by_day.items()
        ],
    )


def compute_greeks(spark, quotes_df):
    bars_df = make_df(spark, "raw_bars", [bar(day) for day in range(2, 12)])
    return pricing.option_greeks(
        quotes.attach_spot(quotes_df, bars_df), make_df(spark, "bill_rates", [])
    )


@pytest.mark.parametrize(
    ("close", "ratio", "payout"), [(200, 1.5, 0), (180, 1.5, 2000), (180, 0.0, None)]
)
def test_put_held_through_split_settles_on_adjusted_terms(spark, close, ratio, payout):
    trades_df = make_trades_df(
        spark, (2, 2, 11.0, {"cp": "P", "strike": 280.0, "fee": 3.0}), (22, 1, 1.0)
    )
    settlements_df = books.expiry_settlements(
        trades_df,
        make_df(spark, "raw_bars", [bar(19, close)]),
        splits(spark, (2, 7.0), (3, ratio)),
    )
    assert rows_of(settlements_df, "spans_split", "payout", "pnl") == [
        (True, payout, None if payout is None else payout - 2203)
    ]


@pytest.mark.parametrize(
    ("split_days", "wanted"),
    [([], (4, 1, 400, -200, 200)), ([(4, 2.0)], (4, 2, -200, -200, 200))],
)
def test_pnl_includes_move_across_unquoted_day_but_not_across_split(
    spark, calendar, split_days, wanted
):
    trades_df = make_trades_df(spark, (2, 2, 1.0), (8, -2, 4.0))
    quotes_df = make_marks_df(spark, {3: 2.0, 5: 5.0, 8: 4.0})
    attribution_df = books.pnl_attribution(
        books.open_positions(trades_df, calendar),
        compute_greeks(spark, quotes_df),
        calendar,
    )
    performance_df = books.book_performance(
        books.overnight_pnl(trades_df, quotes_df, splits(spark, *split_days), calendar),
        attribution_df,
    )
    assert rows_of(
        performance_df,
        "n_position_days",
        "n_unmarked",
        "total_pnl",
        "worst_pnl",
        "max_drawdown",
    ) == [wanted]


def test_risk_reports_include_books_without_priced_positions(spark, calendar):
    positions_df = books.open_positions(
        make_trades_df(spark, (2, 1, 1.0), (2, 1, 1.0, {"book_id": 2, "strike": 7.0})),
        calendar,
    )
    greeks_df = compute_greeks(spark, make_marks_df(spark, {2: 2.0}))
    schema = "symbol STRING, date DATE, next_earnings DATE, n_past_moves INT, largest_move DOUBLE"
    earnings_stress_df = books.earnings_stress(
        positions_df,
        greeks_df,
        make_df(spark, schema, [("A", jan_date(2), jan_date(4), 1, 0.1)]),
    )
    scenarios_df = books.stress_scenarios(
        positions_df, greeks_df, {"rally": (1.1, 1.0)}
    )
    for report_df, pnl_col in ((earnings_stress_df, "pnl_up"), (scenarios_df, "pnl")):
        assert rows_of(
            report_df, "book_id", "n_positions", "n_unpriced", f"{pnl_col} > 0"
        ) == [
            (1, 1, 0, True),
            (2, 1, 1, None),
        ]
    assert rows_of(
        books.greek_exposure(positions_df, greeks_df, calendar),
        "n_unpriced",
        "round(hedge_shares)",
    ) == [(0, -51), (1, 0)]


def test_marks_are_forward_filled_until_position_closes(spark, calendar):
    marked_df = books.marked_positions(
        make_trades_df(spark, (4, 3, 1.0), (8, -1, 1.0), (9, -2, 1.0)),
        make_marks_df(spark, {5: 2.0}),
        calendar,
    )
    assert rows_of(marked_df, "day(date)", "day(mark_date)", "market_value") == [
        (4, None, None),
        (5, 5, 600),
        (8, 5, 400),
    ]


def test_transaction_costs_use_same_day_mid_price(spark):
    costs_df = books.transaction_costs(
        make_trades_df(spark, (2, 2, 2.25), (2, -1, 1.5), (3, 4, 9.0, {"fee": 2.0})),
        make_marks_df(spark, {2: 2.0}),
    )
    assert rows_of(
        costs_df, "n_contracts", "fees", "n_quoted", "slippage", "half_spread_cost"
    ) == [(7, 2, 2, 100, 150)]


def test_lots_close_fifo_and_reversal_opens_new_lot(spark):
    trades_df = make_trades_df(
        spark,
        (2, 3, 1.0, {"fee": 3.0}),
        (3, 2, 2.0),
        (3, 0, 5.0),
        (4, -4, 3.0, {"fee": 8.0}),
        (8, -3, 4.0),
        (9, 1, 1.0),
    )
    round_trips_df = round_trips.trade_round_trips(trades_df, splits(spark, (8, 2.0)))
    assert rows_of(
        round_trips_df,
        "open_trade_id",
        "close_trade_id",
        "quantity",
        "days_held",
        "spans_split",
        "fees",
        "pnl",
    ) == [
        (1, 4, 3, 2, False, 9, 591),
        (2, 4, 1, 1, False, 2, 98),
        (2, 5, 1, 5, True, 0, None),
        (5, None, -1, None, None, 0, None),
        (5, 6, -1, 1, False, 0, 300),
    ]
