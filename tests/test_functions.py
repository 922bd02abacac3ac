from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException

from quotewright.functions import values
from quotewright.functions.black_scholes import normal_cdf
from quotewright.functions.calendar import MAX_CLOSURES, TradingCalendar
from quotewright.functions.expressions import aliased_columns
from quotewright.functions.holidays import nyse_calendar
from quotewright.functions.joins import asof_join, join_daily_series
from quotewright.functions.statistics import (
    LeastSquares,
    with_exponential_mean,
    with_trailing_comoments,
)
from tests.frames import INF, NAN, jan_datetime, make_df, jan_date, rows_of


def evaluate_expression(spark, expression, data_type, inputs):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(x,) for x in inputs])
        .selectExpr(expression)
        .collect()
    ]


def series(spark, schema, *arrays):
    days = (date(1980, 1, 1) + timedelta(n) for n in range(len(arrays[0])))
    return make_df(
        spark,
        f"key INT, date DATE, {schema}",
        [(1, *row) for row in zip(days, *arrays)],
    )


# The malformed strings in these tests are synthetic.
def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1.5": 1.5,
        " 2 ": 2.0,
        "2.4e5": 240000.0,
        "+.5": 0.5,
        "7.": 7.0,
        "-3": -3.0,
    }
    invalid = [
        None,
        "",
        "n/a",
        "NaN",
        "inf",
        "1e999",
        "12K",
        "1,204.50",
        "1d",
        "0x1p3",
        "1 2",
        ".",
    ]
    assert evaluate_expression(
        spark, values.parse_number("x"), "STRING", [*valid, *invalid]
    ) == [*valid.values(), *[None] * len(invalid)]


def test_parse_count_is_exact_and_never_truncates(spark):
    cases = {
        "12.0": 12,
        "2.4e5": 240000,
        str(2**53 + 1): 2**53 + 1,
        "1830.5": None,
        "1e30": None,
        str(2**63): None,
    }
    assert evaluate_expression(spark, values.parse_count("x"), "STRING", cases) == list(
        cases.values()
    )


def test_parse_iso_date_is_strict(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        "2024",
        "2024-01-05 10:00",
        "2024-01-05\n",
        "0000-01-01",
    ]
    assert evaluate_expression(spark, values.parse_iso_date("x"), "STRING", inputs) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_conform_to_schema_casts_adds_and_drops_columns(spark):
    rows = [
        (jan_datetime(2), "n/a", 2.5, NAN, 1),
        (jan_datetime(3), "1.5", 3.0, -INF, 1),
    ]
    raw_df = make_df(
        spark,
        "date TIMESTAMP_NTZ, open STRING, volume DOUBLE, low DOUBLE, extra INT",
        rows,
    )
    schema = {
        "date": "DATE",
        "open": "DOUBLE",
        "low": "DOUBLE",
        "close": "DOUBLE",
        "volume": "BIGINT",
    }
    assert rows_of(values.conform_to_schema(raw_df, schema)) == [
        (jan_date(2), None, None, None, None),
        (jan_date(3), 1.5, None, None, 3),
    ]


def test_normal_cdf_is_accurate_in_extreme_tails(spark):
    points = [*np.linspace(-12, 12, 961), -1e6, 1e6]
    expected = [math.erfc(-x / math.sqrt(2)) / 2 for x in points]
    assert evaluate_expression(
        spark, normal_cdf("x"), "DOUBLE", points
    ) == pytest.approx(expected, abs=2e-15, rel=0)


@pytest.mark.parametrize(
    ("first", "last", "n_sessions"),
    [
        (date(2024, 1, 1), date(2024, 1, 10), 7),
        (date(2024, 12, 27), date(2025, 12, 24), 249),
        (date(2001, 1, 1), date(2001, 12, 31), 248),
        (date(2021, 12, 24), date(2022, 1, 3), 6),
    ],
)
def test_nyse_calendar_matches_known_session_counts(first, last, n_sessions):
    calendar = nyse_calendar()
    assert (
        sum(first + timedelta(n) in calendar for n in range((last - first).days + 1))
        == n_sessions
    )


def test_nyse_calendar_matches_closure_table(spark, small_data):
    table_calendar = TradingCalendar.from_table(
        spark.read.parquet(f"{small_data}/exchange_closures.parquet")
    )
    assert nyse_calendar(2022, 2029).closures == table_calendar.closures


@pytest.mark.parametrize("day", [date(1994, 12, 26), date(2041, 12, 25)])
def test_nyse_calendar_rejects_out_of_range_dates(spark, day):
    calendar = nyse_calendar()
    with pytest.raises(ValueError, match=str(day)):
        assert day in calendar
    for expression in (calendar.is_session("x"), calendar.count_sessions("x", "x")):
        assert evaluate_expression(
            spark, expression, "DATE", [date(1995, 1, 1), date(2040, 12, 31)]
        ) == [0, 1]
        with pytest.raises(PySparkException, match=f"but not {day}"):
            evaluate_expression(spark, expression, "DATE", [day])


def test_calendar_rejects_unsupported_years_and_too_many_closures(spark):
    with pytest.raises(ValueError, match="1995"):
        nyse_calendar(1990)
    oversized_df = spark.range(2 * MAX_CLOSURES).selectExpr(
        "'NYSE' AS exchange", "date_from_unix_date(int(id)) AS date"
    )
    with pytest.raises(ValueError, match="more than"):
        TradingCalendar.from_table(oversized_df)


@pytest.mark.parametrize("closed", [[], [-6, 0, 1, 4, 5, 6, 7, 8, 9, 11]])
def test_calendar_expressions_match_brute_force(spark, closed):
    days = [date(1970, 1, 1) + timedelta(n) for n in range(-10, 40)]
    calendar = TradingCalendar(days[10 + n] for n in closed)
    ranges_df = make_df(
        spark, "a DATE, b DATE", [(a, b) for a in days[:25] for b in days[:25]]
    )
    expressions = (
        calendar.sessions("a", "b"),
        calendar.count_sessions("a", "b"),
        calendar.next_session("a"),
    )
    for a, b, sessions, n_sessions, next_session in ranges_df.selectExpr(
        "a", "b", *expressions
    ).collect():
        expected = [day for day in days if a <= day <= b and day in calendar]
        assert (sessions or [], n_sessions) == (expected, len(expected))
        assert next_session == next(day for day in days if day > a and day in calendar)


@pytest.mark.parametrize(
    ("direction", "strict", "found"),
    [
        ("backward", False, [None, 2, 2, None, None]),
        ("backward", True, [None, None, 2, 2, None]),
        ("forward", False, [2, 2, None, None, 9]),
        ("forward", True, [2, None, None, 9, 9]),
    ],
)
def test_asof_join_matches_nearest_row_even_if_value_is_null(
    spark, direction, strict, found
):
    left_df = make_df(
        spark, "key INT, date DATE", [(1, jan_date(day)) for day in range(1, 6)]
    )
    right_rows = [
        (1, jan_date(2), 2),
        (1, jan_date(4), None),
        (1, jan_date(9), 9),
        (2, jan_date(1), 0),
    ]
    right_df = make_df(spark, "key INT, date DATE, x INT", right_rows)
    joined_df = asof_join(
        left_df, right_df, ["key"], direction=direction, strict=strict
    )
    assert [x for _, x in rows_of(joined_df, "date", "x")] == found


@pytest.mark.parametrize(
    ("direction", "found"),
    [("backward", [None, 2, 2, 4, 4]), ("forward", [2, 2, 4, 4, None])],
)
def test_join_daily_series_extrapolates_in_one_direction_only(spark, direction, found):
    facts_df = make_df(
        spark, "date DATE", [(jan_date(day),) for day in (1, 2, 3, 4, 31)]
    )
    series_df = make_df(spark, "date DATE, x INT", [(jan_date(2), 2), (jan_date(4), 4)])
    assert [
        x
        for _, x in rows_of(
            join_daily_series(facts_df, series_df, direction), "date", "x"
        )
    ] == found


@pytest.mark.parametrize(("decay", "length"), [(0.94, 20_000), (0.1, 800)])
def test_exponential_mean_matches_recursion_on_long_series(spark, decay, length):
    squares = np.random.default_rng(0).normal(0, 0.02, length) ** 2
    expected = [squares[0]]
    for square in squares[1:]:
        expected.append(decay * expected[-1] + (1 - decay) * square)
    means_df = with_exponential_mean(
        series(spark, "x DOUBLE", squares), ["key"], "x", decay, "mean"
    )
    assert [mean for _, mean in rows_of(means_df, "date", "mean")] == pytest.approx(
        expected, rel=1e-11, abs=0
    )


def test_constant_window_after_volatile_values_has_zero_variance(spark):
    x = np.concatenate([np.random.default_rng(0).normal(0, 3, 500), np.full(30, 0.013)])
    moments_df = with_trailing_comoments(
        series(spark, "x DOUBLE, y DOUBLE", x, x[::-1]), ["key"], "x", "y", 20
    )
    _, sxx, syy = rows_of(moments_df, "date", "sxx", "syy")[-1]
    assert (sxx, syy) == (0, pytest.approx(20 * x[:20].var()))


def test_least_squares_matches_numpy_and_detects_collinearity(spark):
    a, b, c, y = np.random.default_rng(0).normal(1, 1, (4, 50))
    regression = LeastSquares("y", ["a", "b", "c"])

    def fit(third_regressor):
        df = series(
            spark, "a DOUBLE, b DOUBLE, c DOUBLE, y DOUBLE", a, b, third_regressor, y
        )
        return regression.solve(
            regression.moments_from_sums(df.agg(*aliased_columns(**regression.sums())))
        ).first()

    expected, residuals, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(50), a, b, c]), y
    )
    actual = fit(c)
    assert [
        actual.intercept,
        actual.beta_a,
        actual.beta_b,
        actual.beta_c,
    ] == pytest.approx(expected)
    assert actual.is_unique and actual.residual_variance == pytest.approx(
        residuals[0] / 50
    )
    assert not fit(0.3 * a - b).is_unique
    assert not fit(np.full(50, 0.7)).is_unique
