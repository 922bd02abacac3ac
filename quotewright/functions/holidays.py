"""Rule-based New York Stock Exchange holiday calendar, for use when no closure table is available."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from dateutil.easter import easter
from dateutil.relativedelta import MO, TH, relativedelta

from quotewright.functions.calendar import TradingCalendar

FIRST_YEAR = 1995

# Unscheduled full-day closures: the September 2001 attacks, a hurricane and national days of mourning.
UNSCHEDULED_CLOSURES = (
    "2001-09-11",
    "2001-09-12",
    "2001-09-13",
    "2001-09-14",
    "2004-06-11",
    "2007-01-02",
    "2012-10-29",
    "2012-10-30",
    "2018-12-05",
    "2025-01-09",
)


def _observed_date(day: date) -> date:
    """Shift a Saturday holiday to the preceding Friday and a Sunday holiday to the following Monday."""
    return day + timedelta({5: -1, 6: 1}.get(day.weekday(), 0))


def _holidays(year: int) -> Iterator[date]:
    new_year = date(year, 1, 1)
    yield max(new_year, _observed_date(new_year))
    if year >= 1998:
        yield new_year + relativedelta(weekday=MO(3))
    yield date(year, 2, 1) + relativedelta(weekday=MO(3))
    yield easter(year) - timedelta(2)
    yield date(year, 5, 31) + relativedelta(weekday=MO(-1))
    if year >= 2022:
        yield _observed_date(date(year, 6, 19))
    yield _observed_date(date(year, 7, 4))
    yield date(year, 9, 1) + relativedelta(weekday=MO(1))
    yield date(year, 11, 1) + relativedelta(weekday=TH(4))
    yield _observed_date(date(year, 12, 25))


def nyse_calendar(
    first_year: int = FIRST_YEAR, last_year: int = 2040
) -> TradingCalendar:
    """Build the NYSE calendar for the given years. Out-of-range dates raise, and half days count as sessions."""
    if first_year < FIRST_YEAR:
        raise ValueError(f"the holiday rules hold from {FIRST_YEAR} on")
    years = range(first_year, last_year + 1)
    unscheduled = [
        day
        for day in map(date.fromisoformat, UNSCHEDULED_CLOSURES)
        if day.year in years
    ]
    closures = [*unscheduled, *(day for year in years for day in _holidays(year))]
    return TradingCalendar(
        closures, span=(date(first_year, 1, 1), date(last_year, 12, 31))
    )
