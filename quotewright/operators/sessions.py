"""Exchange trading sessions and filters that select which snapshots a job processes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotewright.functions.calendar import TradingCalendar
from quotewright.functions.expressions import literal, over


def trading_calendar(
    closures: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return numbered sessions for each exchange in ``closures`` from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    date_window = over(["exchange"], "date")
    return (
        closures.selectExpr("exchange")
        .distinct()
        .selectExpr(
            "exchange",
            f"explode(sequence({literal(start_date)}, {literal(end_date)})) AS date",
        )
        .filter("weekday(date) < 5")
        .join(closures, ["exchange", "date"], "left_anti")
        .selectExpr(
            "*",
            f"row_number() {date_window} AS session_no",
            f"lag(date) {date_window} AS previous_session",
        )
    )


def filter_symbol(
    df: DataFrame, symbol: str | None, symbol_col: str = "symbol"
) -> DataFrame:
    """Filter to one symbol, or return all rows if ``symbol`` is None."""
    return df if symbol is None else df.filter(col(symbol_col) == symbol)


@dataclass(frozen=True)
class Selection:
    """Symbol and date filters for the snapshots a job processes. Defaults to all symbols and dates in the input."""

    symbol: str | None = None
    first: date | None = None
    last: date | None = None
    sessions_only: bool = False

    def __post_init__(self) -> None:
        if (self.first is None) != (self.last is None):
            raise ValueError("a range needs both a first and a last date")
        if self.first is not None and self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def on(cls, snapshot_date: date, symbol: str | None = None) -> Selection:
        """Select a single date, whether or not the exchange was open."""
        return cls(symbol, snapshot_date, snapshot_date)

    @classmethod
    def between(
        cls, start_date: date, end_date: date, symbol: str | None = None
    ) -> Selection:
        """Select the trading sessions in an inclusive date range."""
        return cls(symbol, start_date, end_date, sessions_only=True)

    @classmethod
    def today(cls, today: date, symbol: str | None = None) -> Selection:
        """Select the given date if it is a trading session; otherwise the selection is empty."""
        return cls.between(today, today, symbol)

    def select(
        self,
        df: DataFrame,
        calendar: TradingCalendar,
        date_col: str = "date",
        symbol_col: str = "underlying",
    ) -> DataFrame:
        """Filter ``df`` on ``date_col`` and ``symbol_col``. The predicates are pushed down to prune the scan."""
        df = filter_symbol(df, self.symbol, symbol_col)
        if self.first is not None:
            df = df.filter(
                f"{date_col} >= {literal(self.first)} AND {date_col} <= {literal(self.last)}"
            )
        return df.filter(calendar.is_session(date_col)) if self.sessions_only else df

    def requested(self, quotes: DataFrame, calendar: TradingCalendar) -> DataFrame:
        """Return the expected snapshot keys, whether or not ``quotes`` has rows for them.

        If no symbol is set, use every underlying in ``quotes``. If no date range is set, use all sessions between
        the earliest and latest dates in ``quotes``.
        """
        if self.symbol is None:
            underlyings = quotes.selectExpr("underlying").distinct()
        else:
            underlyings = quotes.sparkSession.sql(
                "SELECT :symbol AS underlying", {"symbol": self.symbol}
            )
        if self.first is None:
            date_range = quotes.selectExpr(
                "named_struct('first', min(date), 'last', max(date))"
            )
            underlyings = underlyings.withColumn("span", date_range.scalar())
            dates_expr = calendar.sessions("span.first", "span.last")
        elif self.sessions_only:
            dates_expr = calendar.sessions(literal(self.first), literal(self.last))
        else:
            dates_expr = f"sequence({literal(self.first)}, {literal(self.last)})"
        return underlyings.selectExpr("underlying", f"explode({dates_expr}) AS date")


ALL_SNAPSHOTS = Selection()
ALL_SESSIONS = Selection(sessions_only=True)
