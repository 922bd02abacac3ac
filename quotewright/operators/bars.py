"""Validate daily bars against the exchange calendar.

Raw bars may contain any number of duplicates per date, so they are only aggregated or filtered here. Clean bars
have one row per symbol and session, which makes windows partitioned by symbol safe downstream.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from quotewright.functions.calendar import TradingCalendar
from quotewright.functions.expressions import literal, aliased_columns, over
from quotewright.functions.values import conform_to_schema, require_columns
from quotewright.runtime import broadcast_if_small, checkpoint
from quotewright.sources.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    BARS,
    PRICE_COLUMNS,
    RAW_BARS,
    SYMBOL_KEY,
)

ADJ_CLOSE_TOLERANCE = 1e-6
N_EXAMPLES = 8

DateRange = tuple[date, date]

HAS_PRICES = " AND ".join(f"{name} IS NOT NULL" for name in PRICE_COLUMNS)
IS_CONSISTENT = "(least(open, close) >= low AND greatest(open, close) <= high)"


def conform_bars(bars: DataFrame) -> DataFrame:
    """Conform bars to the raw schema, casting timestamps to dates and setting invalid or missing values to null."""
    require_columns(bars, BAR_KEY, "bars")
    return conform_to_schema(bars, RAW_BARS)


def in_date_range(date_range: DateRange | None) -> str:
    """Return a SQL predicate for ``date`` being within ``date_range``, inclusive. Always true if the range is None."""
    if date_range is None:
        return "true"
    start_date, end_date = date_range
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    return f"(date >= {literal(start_date)} AND date <= {literal(end_date)})"


def with_date_range(bars: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Make cleaning and alignment use ``start_date`` to ``end_date`` instead of each symbol's own date range.

    Bars outside the range are dropped, and a bar with null values is added for each boundary date a symbol is missing.
    """
    bars_in_range = bars.filter(in_date_range((start_date, end_date)))
    boundary_dates = f"array({', '.join(map(literal, {start_date, end_date}))})"
    expected_keys = (
        bars.selectExpr("symbol")
        .distinct()
        .selectExpr("symbol", f"explode({boundary_dates}) AS date")
    )
    existing_keys = (
        bars.filter(f"array_contains({boundary_dates}, date)")
        .selectExpr(*BAR_KEY)
        .distinct()
    )
    return bars_in_range.unionByName(
        expected_keys.join(existing_keys, BAR_KEY, "left_anti"),
        allowMissingColumns=True,
    )


def find_duplicate_bar_keys(bars: DataFrame) -> DataFrame:
    """Return duplicate (symbol, date) keys and whether their rows have conflicting values."""
    has_conflict = " OR ".join(
        f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in BAR_VALUE_COLUMNS
    )
    return (
        bars.groupBy(*BAR_KEY)
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                conflicting=f"coalesce({has_conflict}, false)",
                last_seq="max(ingest_seq)",
            )
        )
        .filter("n_rows > 1")
    )


def validate_symbols(
    bars: DataFrame, calendar: TradingCalendar, date_range: DateRange | None = None
) -> DataFrame:
    """Return each symbol's date bounds, data quality metrics and ``status`` (its most severe failure, or ``ok``).

    A symbol must be complete over ``date_range``, which defaults to its own range. Duplicate dates fail validation
    even outside that range. Distinct dates are counted with 64-bit bitmaps, so the result is exact without shuffling
    one row per bar.
    """
    bound_aggs = {
        "first_date": ("min", "date"),
        "last_date": ("max", "date"),
        "first_session": ("min", "if(is_due, date, NULL)"),
        "last_session": ("max", "if(is_due, date, NULL)"),
    }
    count_aggs = {
        "raw_rows": "count(*)",
        "closed_day_rows": "count_if(NOT is_session)",
        "n_dates": "bit_count(bit_or(bit))",
        "complete_sessions": f"bit_count(bit_or(if(is_due AND {HAS_PRICES}, bit, 0L)))",
    }
    start_expr, end_expr = (
        map(literal, date_range) if date_range else ("first_date", "last_date")
    )
    status = """CASE WHEN n_sessions = 0 THEN 'no_sessions' WHEN NOT unique_dates THEN 'duplicate_dates'
                     WHEN complete_sessions < n_sessions THEN 'missing_prices' ELSE 'ok' END"""
    return (
        bars.selectExpr(
            "*",
            f"{calendar.is_session()} AS is_session",
            f"is_session AND {in_date_range(date_range)} AS is_due",
            "shiftright(unix_date(date), 6) AS word",
            "shiftleft(1L, unix_date(date) & 63) AS bit",
        )
        .groupBy("symbol", "word")
        .agg(
            *aliased_columns(
                **{
                    name: f"{agg_fn}({date_expr})"
                    for name, (agg_fn, date_expr) in bound_aggs.items()
                },
                **count_aggs,
            )
        )
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                **{
                    name: f"{agg_fn}({name})"
                    for name, (agg_fn, _) in bound_aggs.items()
                }
            ),
            *aliased_columns(**{name: f"sum({name})" for name in count_aggs}),
        )
        .selectExpr(
            "*",
            "raw_rows = n_dates AS unique_dates",
            f"{calendar.count_sessions(start_expr, end_expr)} AS n_sessions",
        )
        .selectExpr("*", f"{status} AS status")
    )


def _filter_by_symbols(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the bars of the materialised ``symbols``. If small enough to broadcast, they are applied in the scan stage."""
    return bars.join(
        broadcast_if_small(symbols.selectExpr("symbol")), "symbol", "left_semi"
    )


def _select_symbols_where(
    condition: str, bars: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    return checkpoint(
        validate_symbols(bars, calendar).filter(condition).selectExpr("symbol")
    )


def validation_status(
    bars: DataFrame, calendar: TradingCalendar, date_range: DateRange | None = None
) -> DataFrame:
    """Return a validation report per symbol. Duplicate dates are counted in a second pass over the affected symbols."""
    validation_results = checkpoint(validate_symbols(bars, calendar, date_range))
    duplicates = find_duplicate_bar_keys(
        _filter_by_symbols(bars, validation_results.filter("NOT unique_dates"))
    )
    return validation_results.join(
        duplicates.groupBy("symbol").agg(*aliased_columns(n_repeated="count(*)")),
        "symbol",
        "left",
    ).selectExpr(
        "symbol",
        "first_date",
        "last_date",
        "raw_rows",
        "n_sessions",
        "coalesce(n_repeated, 0L) AS duplicate_dates",
        "closed_day_rows",
        "n_sessions - complete_sessions AS incomplete_sessions",
        "status",
        "if(status = 'ok', first_session, NULL) AS min_date",
        "if(status = 'ok', last_session, NULL) AS max_date",
    )


def filter_session_bars(
    bars: DataFrame, symbols: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return the bars of the cached or stored ``symbols``, excluding non-trading days."""
    return _filter_by_symbols(bars.filter(calendar.is_session()), symbols).selectExpr(
        *BARS
    )


def clean_bars(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return one unmodified bar per session for each symbol with no duplicate dates or missing prices in its range.

    All other symbols are dropped entirely. Validation runs eagerly, while the returned bars are evaluated lazily.
    """
    return filter_session_bars(
        bars, _select_symbols_where("status = 'ok'", bars, calendar), calendar
    )


def align_to_calendar(
    bars: DataFrame, calendar: TradingCalendar, only_incomplete: bool = False
) -> DataFrame:
    """Return one row per session in each symbol's date range, with nulls where there is no bar.

    Symbols with duplicate dates are dropped. With ``only_incomplete``, only symbols with missing prices are kept.
    """
    symbols = _select_symbols_where(
        "status = 'missing_prices'" if only_incomplete else "unique_dates",
        bars,
        calendar,
    )
    return _fill_missing_sessions(_filter_by_symbols(bars, symbols), calendar)


def _fill_missing_sessions(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    return (
        bars.selectExpr(
            "*",
            f"coalesce(datediff(lead(date) {over(SYMBOL_KEY, 'date')}, date), 1) AS days_to_next",
        )
        .selectExpr("*", "explode(sequence(0, days_to_next - 1)) AS age")
        .selectExpr(
            "symbol",
            "date_add(date, age) AS date",
            "age = 0 AS has_bar",
            *(f"if(age = 0, {name}, NULL) AS {name}" for name in BAR_VALUE_COLUMNS),
        )
        .filter(calendar.is_session())
    )


def missing_price_report(
    aligned_bars: DataFrame, n_examples: int = N_EXAMPLES
) -> DataFrame:
    """Count the sessions with a null value per symbol and price column, and list the first ``n_examples`` dates."""
    null_column_exprs = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in PRICE_COLUMNS
    )
    group_key = ["symbol", "price_column"]
    examples = f"array_join(CAST(sort_array(collect_list(if(nth <= {n_examples}, date, NULL))) AS ARRAY<STRING>), ', ')"
    return (
        aligned_bars.filter(f"NOT ({HAS_PRICES})")
        .selectExpr(
            *BAR_KEY,
            f"explode(array_compact(array({null_column_exprs}))) AS price_column",
        )
        .selectExpr("*", f"row_number() {over(group_key, 'date')} AS nth")
        .groupBy(*group_key)
        .agg(
            *aliased_columns(
                n_missing="count(*)",
                examples=examples,
                truncated=f"count(*) > {n_examples}",
            )
        )
    )


def with_error_messages(
    validation_results: DataFrame,
    bars: DataFrame,
    calendar: TradingCalendar,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Add ``error`` to a ``validation_status`` report, with one line per price column that has missing dates."""
    incomplete_bars = _filter_by_symbols(
        bars, validation_results.filter("status = 'missing_prices'")
    )
    examples = "examples || if(truncated, '...', '')"
    error_line = f"format_string('%s: %d missing (examples: %s)', price_column, n_missing, {examples})"
    column_position = (
        f"array_position(array({', '.join(map(repr, PRICE_COLUMNS))}), price_column)"
    )
    errors = (
        missing_price_report(
            _fill_missing_sessions(
                (
                    with_date_range(incomplete_bars, *date_range)
                    if date_range
                    else incomplete_bars
                ),
                calendar,
            )
        )
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                error=rf"array_join(sort_array(collect_list(struct({column_position}, {error_line} AS line))).line, '\n')"
            )
        )
    )
    return validation_results.join(errors, "symbol", "left")


def validate_adj_close(
    bars: DataFrame,
    tolerance: float = ADJ_CLOSE_TOLERANCE,
    n_examples: int = N_EXAMPLES,
) -> DataFrame:
    """Compare the vendor's adjusted close with the close, returning one row per symbol with its first mismatches.

    Expects bars as read from the source, so that ``present`` shows whether any of the symbol's files has the column.
    """
    require_columns(bars, BAR_KEY, "bars")
    has_column = (
        "has_adj_close"
        if "has_adj_close" in bars.columns
        else "adj_close" in bars.columns
    )
    compared = conform_to_schema(
        bars, RAW_BARS, [f"{has_column} AS present"]
    ).selectExpr("*", "abs(adj_close - close) AS diff")
    is_mismatch = f"diff > {literal(tolerance)}"
    summary_aggs = aliased_columns(
        present="bool_or(present)",
        n_compared="count(diff)",
        n_mismatches=f"count_if({is_mismatch})",
    )
    counts = compared.groupBy("symbol").agg(*summary_aggs)
    examples = (
        compared.filter(is_mismatch)
        .selectExpr(
            "*", f"row_number() {over(SYMBOL_KEY, 'date, ingest_seq')} AS example_no"
        )
        .filter(f"example_no <= {n_examples}")
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                examples="sort_array(collect_list(struct(example_no, date, close, adj_close, diff)))"
            )
        )
    )
    return counts.join(examples, "symbol", "left").selectExpr(
        "symbol",
        "present",
        "n_compared",
        "n_mismatches",
        "coalesce(examples, array()) AS examples",
    )
