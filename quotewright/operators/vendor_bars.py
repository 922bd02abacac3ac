"""Parse raw vendor bar downloads. Each download, or pull, is one row holding a header and lines of string cells."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quotewright.functions.calendar import TradingCalendar
from quotewright.functions.expressions import aliased_columns, over
from quotewright.functions.values import parse_count, parse_number, strip
from quotewright.sources.schemas import (
    BAR_ALIASES,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    PRICE_COLUMNS,
    SYMBOL_KEY,
)

LOOKBACK_DAYS = 365
REQUIRED_COLUMNS = [*PRICE_COLUMNS, "volume"]

_NEWEST_FIRST = "pulled_at DESC, pull_id DESC"


def normalize_bar_columns(
    pulls: DataFrame, aliases: Mapping[str, str] = BAR_ALIASES
) -> DataFrame:
    """Locate the standard columns in each header, ignoring case, surrounding whitespace and any second header level.

    Adds ``<column>_at``, the 1-based position of the first match or null, and the pull's ``status``: ``empty``,
    ``missing_columns`` or ``ok``.
    """
    alias_cases = "".join(
        f"WHEN {alias!r} THEN {name!r} " for alias, name in aliases.items()
    )
    names_expr = f"transform(header, entry -> lower({strip('entry.name')}))"
    if alias_cases:
        names_expr = (
            f"transform({names_expr}, name -> CASE name {alias_cases} ELSE name END)"
        )
    missing_expr = (
        f"array_except(array({', '.join(map(repr, REQUIRED_COLUMNS))}), names)"
    )
    return pulls.selectExpr("*", f"{names_expr} AS names").selectExpr(
        "pull_id",
        "symbol",
        "pulled_at",
        "bars",
        *(
            f"int(nullif(array_position(names, '{name}'), 0)) AS {name}_at"
            for name in BAR_VALUE_COLUMNS
        ),
        f"array_join({missing_expr}, ',') AS missing",
        f"CASE WHEN size(bars) = 0 THEN 'empty' WHEN size({missing_expr}) > 0 THEN 'missing_columns' ELSE 'ok' END AS status",
    )


def invalid_pulls(pulls: DataFrame) -> DataFrame:
    """Return the normalized pulls that lack required columns, with the missing column names."""
    return (
        pulls.filter("status = 'missing_columns'")
        .selectExpr("pull_id", "symbol", "pulled_at", "missing")
        .distinct()
    )


def latest_valid_pulls(pulls: DataFrame) -> DataFrame:
    """Return the latest valid normalized pull for each symbol. Empty pulls count as valid."""
    return (
        pulls.filter("status <> 'missing_columns'")
        .selectExpr("*", f"row_number() {over(SYMBOL_KEY, _NEWEST_FIRST)} AS recency")
        .filter("recency = 1")
        .drop("recency")
    )


def with_lookback_window(
    pulls: DataFrame, calendar: TradingCalendar, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Add the first and last session in the range from ``lookback_days`` before the pull date through the pull date."""
    sessions_expr = calendar.sessions(
        f"date_sub(date(pulled_at), {lookback_days})", "date(pulled_at)"
    )
    return (
        pulls.selectExpr("*", f"{sessions_expr} AS sessions")
        .selectExpr(
            "*",
            "array_min(sessions) AS window_start",
            "array_max(sessions) AS window_end",
        )
        .drop("sessions")
    )


def conform_vendor_bars(
    pulls: DataFrame, calendar: TradingCalendar, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Explode normalized pulls into one typed bar per line within the lookback window.

    Duplicate dates and non-trading days are left for the cleaning step. ``adj_close`` falls back to the close only
    when the header has no adjusted close column.
    """
    col_positions = {
        **{name: f"{name}_at" for name in BAR_VALUE_COLUMNS},
        "adj_close": "coalesce(adj_close_at, close_at)",
    }
    pull_cols = ["pull_id", "pulled_at", "symbol"]
    return (
        with_lookback_window(pulls.filter("status = 'ok'"), calendar, lookback_days)
        .selectExpr("*", "posexplode(bars) AS (position, bar)")
        .filter("date(bar.ts) >= window_start AND date(bar.ts) <= window_end")
        .selectExpr(
            *pull_cols,
            "position + 1 AS line",
            "date(bar.ts) AS date",
            *(
                f"get(bar.cells, {position} - 1) AS {name}"
                for name, position in col_positions.items()
            ),
        )
        .selectExpr(
            *pull_cols,
            "line",
            "date",
            *(
                f"{parse_number(name)} AS {name}"
                for name in [*PRICE_COLUMNS, "adj_close"]
            ),
            f"{parse_count('volume')} AS volume",
        )
    )


def audit_pulls(pulls: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Report each distinct normalized pull's schema status, line counts and whether it is the latest valid pull."""
    has_null_price = " OR ".join(
        f"{parse_number(f'get(bar.cells, {name}_at - 1)')} IS NULL"
        for name in PRICE_COLUMNS
    )
    bars_in_window = "filter(bars, bar -> date(bar.ts) >= window_start AND date(bar.ts) <= window_end)"
    current_pulls = latest_valid_pulls(pulls).selectExpr(
        "pull_id", "true AS is_current"
    )
    return (
        with_lookback_window(pulls, calendar)
        .selectExpr("*", f"{bars_in_window} AS usable")
        .selectExpr(
            "pull_id",
            "symbol",
            "status",
            "bigint(size(bars)) AS n_lines",
            "if(status = 'missing_columns', missing, NULL) AS missing",
            "if(status = 'ok', adj_close_at IS NULL, NULL) AS adj_from_close",
            "if(status = 'ok', bigint(size(usable)), NULL) AS n_in_window",
            f"if(status = 'ok', bigint(size(filter(usable, bar -> {has_null_price}))), NULL) AS n_null_prices",
        )
        .distinct()
        .join(current_pulls, "pull_id", "left")
        .fillna(False, ["is_current"])
    )


def daily_bars_per_pull(pulls: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return one bar per distinct normalized pull and date, in the schema that ``merge_history`` expects.

    If a pull contains duplicate dates, keep the last line for each.
    """
    return (
        conform_vendor_bars(pulls.dropDuplicates(["pull_id"]), calendar)
        .selectExpr(
            "*", f"row_number() {over(['pull_id', 'date'], 'line DESC')} AS from_end"
        )
        .filter("from_end = 1")
        .selectExpr(
            *BAR_KEY,
            *BAR_VALUE_COLUMNS,
            "pull_id",
            "pulled_at",
            "1L AS n_pulls",
            "close AS min_close",
            "close AS max_close",
        )
    )


def merge_history(daily_bars: DataFrame) -> DataFrame:
    """Merge bars across pulls into one row per symbol and date, taking all bar values from the latest pull.

    The output schema matches the input, so a stored history can be merged incrementally with new batches in any
    order.
    """
    latest_bar = f"max_by(struct({', '.join(BAR_VALUE_COLUMNS)}, pull_id, pulled_at), struct(pulled_at, pull_id))"
    return (
        daily_bars.groupBy(*BAR_KEY)
        .agg(
            *aliased_columns(
                newest=latest_bar,
                n_pulls="sum(n_pulls)",
                min_close="min(min_close)",
                max_close="max(max_close)",
            )
        )
        .selectExpr(*BAR_KEY, "newest.*", "n_pulls", "min_close", "max_close")
    )
