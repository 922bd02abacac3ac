"""An exchange's trading sessions as column expressions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotewright.functions.expressions import literal

DEFAULT_EXCHANGE = "NYSE"
CLOSING_HOUR = 16
# An exchange closes on about ten weekdays a year, so this is room for two thousand years.
MAX_CLOSURES = 20_000

_EPOCH = date(1970, 1, 1)


def last_close_day(timestamp: str) -> str:
    """The latest day whose closing time is not after the wall-clock ``timestamp``."""
    return f"CAST({timestamp} - INTERVAL {CLOSING_HOUR} HOURS AS DATE)"


def _cumulative_weekdays(day: str) -> str:
    return f"(floor((unix_date({day}) + 3) / 7) * 5 + least(weekday({day}) + 1, 5))"


class TradingCalendar:
    """Sessions are the Mondays to Fridays that are not closures.

    The closures become constants of the plan. Testing a date is therefore a set lookup that needs no
    join, prunes partitions, and works inside streams. If the closures are known only within a ``span`` of two dates,
    a question about any other date fails the query.
    """

    def __init__(self, closures: Iterable[date], span: tuple[date, date] | None = None):
        self.span = span
        self.closures = frozenset(day for day in closures if day.weekday() < 5)
        self._day_numbers = ", ".join(
            str((day - _EPOCH).days) for day in sorted(self.closures)
        )

    @classmethod
    def from_table(
        cls, closures: DataFrame, exchange: str = DEFAULT_EXCHANGE
    ) -> TradingCalendar:
        """Load one exchange from a table of ``(exchange, date)``."""
        days = (
            closures.filter(col("exchange") == exchange)
            .filter("weekday(date) < 5")
            .selectExpr("date")
        )
        rows = days.distinct().take(MAX_CLOSURES + 1)
        if len(rows) > MAX_CLOSURES:
            raise ValueError(
                f"{exchange} lists more than {MAX_CLOSURES} closed weekdays"
            )
        return cls(row.date for row in rows)

    def __contains__(self, day: date) -> bool:
        if self.span and not self.span[0] <= day <= self.span[1]:
            raise ValueError(f"{self._refusal()}{day}")
        return day.weekday() < 5 and day not in self.closures

    def _refusal(self) -> str:
        return "the calendar covers {} to {}, but not ".format(*self.span)

    def _checked(self, day: str) -> str:
        if self.span is None:
            return day
        first, last = map(literal, self.span)
        return f"if({day} < {first} OR {day} > {last}, raise_error('{self._refusal()}' || {day}), {day})"

    def is_session(self, day: str = "date") -> str:
        """True on a session."""
        is_open = (
            f" AND unix_date({day}) NOT IN ({self._day_numbers})"
            if self.closures
            else ""
        )
        return f"(weekday({self._checked(day)}) < 5{is_open})"

    def sessions(self, first: str, last: str) -> str:
        """The array of sessions from ``first`` to ``last``, inclusive; null if ``last`` is earlier."""
        days = f"if({first} <= {last}, sequence({first}, {last}), NULL)"
        return f"filter({days}, _day -> {self.is_session('_day')})"

    def count_sessions(self, first: str, last: str) -> str:
        """The number of sessions from ``first`` to ``last``, inclusive, without listing them."""
        eve = f"date_sub({self._checked(first)}, 1)"
        weekdays = f"({_cumulative_weekdays(self._checked(last))} - {_cumulative_weekdays(eve)})"
        closed = f"""size(filter(CAST(array({self._day_numbers}) AS ARRAY<INT>),
                                 _day -> _day >= unix_date({first}) AND _day <= unix_date({last})))"""
        return f"if({weekdays} > 0, {weekdays} - {closed}, 0L)"

    def next_session(self, day: str) -> str:
        """The first session after ``day``."""
        skips = defaultdict(list)
        for closed in sorted(
            {
                closure - timedelta(back)
                for closure in self.closures
                for back in range(3)
            }
        ):
            skips[self._days_until_open(closed)].append(str((closed - _EPOCH).days))
        morrow = self._checked(f"date_add({day}, 1)")
        holidays = (
            f"WHEN unix_date({morrow}) IN ({', '.join(days)}) THEN {n}"
            for n, days in skips.items()
            if n
        )
        skip = f"CASE {' '.join(holidays)} WHEN weekday({morrow}) >= 5 THEN 7 - weekday({morrow}) ELSE 0 END"
        return self._checked(f"date_add({morrow}, {skip})")

    def _days_until_open(self, day: date) -> int:
        opening = day
        while opening.weekday() >= 5 or opening in self.closures:
            opening += timedelta(1)
        return (opening - day).days
