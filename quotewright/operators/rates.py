"""Short-term interest rates, forward-filled over days with no published rate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewright.functions.calendar import TradingCalendar
from quotewright.functions.expressions import columns
from quotewright.functions.joins import join_daily_series
from quotewright.functions.values import finite_or_null

DAYS_PER_YEAR = 365


def _known_rates(bill_rates: DataFrame) -> DataFrame:
    return bill_rates.filter(f"{finite_or_null('rate_pct')} IS NOT NULL").selectExpr(
        "date", "rate_pct / 100 AS rate"
    )


def clean_rates(bill_rates: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Forward-fill the rate, as a decimal, to each session in the date range of ``bill_rates`` and add ``stale_days``."""
    date_range = bill_rates.selectExpr(
        "min(date) AS first_date", "max(date) AS last_date"
    )
    sessions = date_range.selectExpr(
        f"explode({calendar.sessions('first_date', 'last_date')}) AS date"
    )
    known_rates = _known_rates(bill_rates).selectExpr("*", "date AS rate_date")
    return join_daily_series(sessions, known_rates).selectExpr(
        "*", "datediff(date, rate_date) AS stale_days"
    )


def with_rate_and_years(contracts: DataFrame, bill_rates: DataFrame) -> DataFrame:
    """Add the ``years`` from ``date`` to ``expiry`` and the latest ``rate`` as of ``date``, defaulting to 0."""
    return join_daily_series(contracts, _known_rates(bill_rates)).withColumns(
        columns(
            rate="coalesce(rate, 0D)", years=f"datediff(expiry, date) / {DAYS_PER_YEAR}"
        )
    )
