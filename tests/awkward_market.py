"""Generate a small market dataset with many edge cases.

All data is synthetic, including the deliberately corrupted numbers and JSON.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta

from tests.frames import BAR_HEADER, INF, NAN, make_option_record, make_chain_response

MARKET_CLOSURES = [
    date(2024, 7, 4),
    date(2025, 7, 4),
    date(2025, 11, 6),
    date(2025, 11, 7),
    date(2025, 11, 10),
]
HEALTHY_SYMBOLS = ["0000007", "^A/B", "a=b %2F", "", "Ünï", "\U0001f4c8", "Ａ", "SPIKY"]
UNDERLYINGS = [*HEALTHY_SYMBOLS[:5], "ZEROS", "TWICE", "NOBARS"]
EXPIRIES = [
    date(2025, 10, 30) + timedelta(days)
    for days in (0, 5, 14, 22, 30, 34, 60, 95, 200, 420)
]
STRIKES = [80.0, 90.0, 95.0, 97.5, 100.0, 102.5, 105.0, 110.0, 125.0]
FIELD_NAME_VARIANTS = [
    "impliedVolatility",
    "implied_volatility",
    "impliedVol",
    "impliedVols",
    "ImpliedVol",
    "open_interest",
]
NON_RECORD_PAYLOADS = ['{"error": 1}', "[1]", "[{}, null]", '[""]', "[[]]", "null"]
MALFORMED_JSON_PAYLOADS = [
    '[{"strike": 1',
    '[{"strike": "1',
    "<html></html>",
    "",
    "[{}] x",
    "[{'a': 1}]",
]


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def _trading_sessions(start: date, end: date) -> list[date]:
    return [
        day
        for day in _date_range(start, end)
        if day.weekday() < 5 and day not in MARKET_CLOSURES
    ]


SESSIONS = _trading_sessions(date(2024, 3, 1), date(2025, 12, 31))
QUOTE_DAYS = _date_range(date(2025, 10, 29), date(2025, 11, 13))


class _MarketDataGenerator(random.Random):
    def rarely(self, default, *edge_cases, share: float = 0.06):
        return self.choice(edge_cases) if self.random() < share else default

    def moment(self, day: date) -> datetime:
        time_of_day = self.choice(
            [time(0), time(8, 30), time(15, 59, 59, 999999), time(16), time(23, 59)]
        )
        return datetime.combine(day, time_of_day)

    def sequenced(self, rows: list[dict]) -> list[dict]:
        return [
            {**row, "ingest_seq": seq}
            for row, seq in zip(rows, self.sample(range(-(2**61), 2**61), len(rows)))
        ]

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5)

    def history(
        self, symbol: str, days: list[date], close_fn=None, adjusted=None
    ) -> list[dict]:
        rows, log_level = [], 0.0
        for i, day in enumerate(days):
            log_level = 0.9 * log_level + self.gauss(
                0, 0.03 if i // 40 % 3 == 0 else 0.01
            )
            price = round(100 * math.exp(log_level), 1)
            price = close_fn(i, price) if close_fn else price
            adj_close = adjusted(i, price) if adjusted else price
            prices = {
                "open": price + 0.1,
                "high": price + 1,
                "low": price + self.rarely(-1, 2),
                "close": price,
            }
            volume = self.rarely(i, None)
            rows.append(
                {
                    "symbol": symbol,
                    "date": day,
                    **prices,
                    "adj_close": adj_close,
                    "volume": volume,
                }
            )
        return rows

    def raw_bars(self) -> list[dict]:
        def inject_invalid_prices(_, price):
            return self.rarely(price * 0.98, None, NAN, INF, 0.0, -1.0, share=0.02)

        def inject_spikes_and_flat_period(i, price):
            return 10 * price if i in (30, 90) else 100.0 if 100 < i < 200 else price

        saturday = date(2025, 11, 8)
        histories = [
            *(self.history(symbol, SESSIONS) for symbol in HEALTHY_SYMBOLS[:3]),
            self.history(
                HEALTHY_SYMBOLS[3],
                [*SESSIONS, saturday],
                adjusted=inject_invalid_prices,
            ),
            self.history(
                HEALTHY_SYMBOLS[4], SESSIONS[50:-35], adjusted=inject_invalid_prices
            ),
            *(self.history(symbol, SESSIONS[60:]) for symbol in HEALTHY_SYMBOLS[5:7]),
            self.history("SPIKY", SESSIONS, inject_spikes_and_flat_period),
            self.history("FLAT", SESSIONS, lambda i, price: 50.0),
            self.history("SEESAW", SESSIONS[:230], lambda i, price: 2.0 ** (i % 2)),
            self.history("DOUBLING", SESSIONS[:60], lambda i, price: 2.0**i),
            self.history(
                "ZEROS",
                SESSIONS[-80:],
                lambda i, price: [0.0, 0.0, price, -price, price][i % 5],
            ),
            self.history("NOADJ", SESSIONS[-80:], adjusted=lambda i, price: None),
            self.history("TWICE", SESSIONS[-60:] + [SESSIONS[-1]] * 2000),
            self.history("TWICE_CLOSED", [*SESSIONS[-60:], saturday, saturday]),
            self.history(
                "GAPPY",
                SESSIONS[-90::2],
                lambda i, price: self.rarely(price, NAN, INF, share=0.2),
            ),
            self.history("LATE_START", [saturday, *SESSIONS[-5:]]),
            self.history("WEEKEND", [saturday]),
            self.history("ONE", SESSIONS[-1:]),
            self.history("ANCIENT", _date_range(date(1969, 12, 20), date(1970, 1, 11))),
            self.history(
                "UNPRICED",
                _trading_sessions(date(2031, 12, 20), date(2032, 1, 9)),
                lambda i, price: NAN,
            ),
        ]
        return self.sequenced([row for history in histories for row in history])

    def quote(
        self, underlying: str, day: date, expiry: date, cp: str, strike: float
    ) -> dict:
        bid = (
            max(0, 100 - strike if cp == "C" else strike - 100) + self.randint(1, 8) / 4
        )
        arrival_time = datetime.combine(
            day + timedelta(self.rarely(0, 1, 9, share=0.15)), time(16, 55)
        )
        return {
            "underlying": underlying,
            "date": day,
            "expiry": self.rarely(expiry, None),
            "cp": self.rarely(
                cp, cp.lower(), f" {cp}\t", f"{cp}　", "", None, "Put", share=0.15
            ),
            "strike": self.rarely(strike, None, NAN, INF, 0.0, -5.0, share=0.03),
            "bid": self.rarely(bid, None, NAN, -INF, 0.0, -1.0),
            "ask": self.rarely(bid + 0.25, None, INF, bid, bid - 0.25),
            "mid": self.rarely(bid + 0.125, None, NAN, INF),
            "volume": self.choice([None, 0, 3, 7, -1]),
            "open_interest": self.choice([None, 0, 10, 10, 20, -4]),
            "implied_vol": self.rarely(
                round(self.uniform(0.2, 0.4), 3), None, NAN, 0.001, 0.01, 5.0, 7.0
            ),
            "received_at": arrival_time
            + timedelta(microseconds=self.choice([0, 0, 600_000_000, 600_000_001])),
        }

    def raw_options(self) -> list[dict]:
        rows = [
            self.quote(underlying, day, expiry, cp, strike)
            for underlying in UNDERLYINGS
            for day in self.sample(QUOTE_DAYS, 12)
            for expiry in self.sample(EXPIRIES, self.choice([1, 4, 5, 10]))
            for strike in self.sample(STRIKES, self.choice([1, 3, 9]))
            for cp in "CP" * self.choice([1, 1, 2])
        ]
        hot_key_quotes = [
            self.quote(HEALTHY_SYMBOLS[0], QUOTE_DAYS[0], EXPIRIES[4], "C", 100.0)
            for _ in range(len(rows) // 2)
        ]
        unusable_quote = {
            **self.quote("ALL_BAD", QUOTE_DAYS[1], EXPIRIES[2], "C", 100.0),
            "bid": 0.0,
        }
        return self.sequenced([*rows, *hot_key_quotes, unusable_quote])

    def number_text(self, value: float) -> str | None:
        edge_cases = [
            None,
            "",
            "n/a",
            "NaN",
            "inf",
            "1d",
            "0x1p3",
            "1,204.5",
            "1e999",
            " 12.0 ",
            "+.5",
            "7.",
            "2.4E2",
            "-3",
        ]
        return self.rarely(str(value), *edge_cases, share=0.04)

    def vendor_bars(self) -> list[dict]:
        headers = [
            BAR_HEADER,
            ["VOLUME", " close\t", "Close", " low", "HIGH", "open", None],
            ["open", "high", "low", "close", "Adjusted Close", "adj_close", "volume"],
            ["Open", "Hi", "Last", "Volume"],
            [],
        ]
        rows = []
        for pull_id in range(40):
            is_well_formed = pull_id < 3
            header = BAR_HEADER if is_well_formed else self.choice(headers)
            pull_day = (
                QUOTE_DAYS[-1] if is_well_formed else self.choice(QUOTE_DAYS[8:12])
            )
            bar_rows = [
                {"ts": self.moment(day), "cells": ["100"] * 6} for day in QUOTE_DAYS
            ]
            if not is_well_formed:
                days = self.choices(
                    [*QUOTE_DAYS, *(day - timedelta(365) for day in QUOTE_DAYS)],
                    k=self.rarely(25, 0),
                )
                cells_per_day = (
                    [self.number_text(self.randint(99, 101)) for _ in header]
                    for _ in days
                )
                bar_rows = [
                    self.rarely(
                        {
                            "ts": self.rarely(self.moment(day), None),
                            "cells": self.rarely(cells, None, cells[:2]),
                        },
                        None,
                    )
                    for day, cells in zip(days, cells_per_day)
                ]
            symbol = (
                HEALTHY_SYMBOLS[pull_id] if is_well_formed else self.choice(UNDERLYINGS)
            )
            header_fields = [
                name and {"name": name, "sub": self.choice([None, symbol])}
                for name in header
            ]
            rows.append(
                (
                    pull_id,
                    symbol,
                    datetime.combine(pull_day, time(18)),
                    header_fields,
                    bar_rows,
                )
            )
        return self.with_copies(rows)

    def side(self) -> object:
        extra_keys = self.sample(FIELD_NAME_VARIANTS, self.randint(0, 3))
        records = []
        for strike in self.choices(
            [90, 95.0, "100", "1e2", 105, None], k=self.randint(0, 8)
        ):
            bid = self.number_text(self.randint(0, 2))
            fields = make_option_record(
                strike, bid=bid, **{key: self.randint(1, 4) for key in extra_keys}
            )
            edge_cases = (None, True, [1], {"raw": 1}, 2.5, 1e30, "12.0")
            records.append(
                {
                    key: self.rarely(value, *edge_cases)
                    for key, value in fields.items()
                    if self.random() > 0.1
                }
            )
        return self.rarely(
            records,
            None,
            " [ ] ",
            *NON_RECORD_PAYLOADS,
            *MALFORMED_JSON_PAYLOADS,
            share=0.2,
        )

    def vendor_chains(self) -> list[dict]:
        rows = []
        for response_id in self.sample(range(-(2**61), 2**61), 240):
            day = self.choice(QUOTE_DAYS[:9])
            expiry = self.rarely(
                self.choice(EXPIRIES[3:5]).isoformat(),
                None,
                "",
                "2025-02-30",
                "2025-1-5",
                "weekly",
            )
            metadata = {
                "underlying": self.choice(UNDERLYINGS),
                "trade_date": day,
                "expiry": expiry,
            }
            pulled_at = datetime.combine(day, time(self.choice([17, 18])))
            rows.append(
                make_chain_response(
                    response_id,
                    self.side(),
                    self.side(),
                    pulled_at=pulled_at,
                    **metadata,
                )
            )
        return self.with_copies(rows)

    def actions(self, *values: float | None) -> list[tuple]:
        days = [
            None,
            date(2020, 1, 1),
            date(2026, 6, 1),
            SESSIONS[0],
            SESSIONS[-1],
            *QUOTE_DAYS[7:],
            *SESSIONS[::90],
        ]
        symbols = [*HEALTHY_SYMBOLS[2:], "ZEROS", "NOADJ", "ONE", "TWICE", "NOBARS"]
        return self.with_copies(
            [
                (self.choice(symbols), self.choice(days), self.choice(values))
                for _ in range(110)
            ]
        )

    def earnings_events(self) -> list[tuple]:
        days = [
            *self.sample(_date_range(date(2024, 1, 1), date(2026, 2, 1)), 90),
            *QUOTE_DAYS * 5,
        ]
        symbols = [*HEALTHY_SYMBOLS, "FLAT", "SEESAW", "NOBARS"]
        events = [
            (event_id, self.choice(symbols), self.rarely(self.moment(day), None))
            for event_id, day in enumerate(days)
        ]
        return self.with_copies(events)

    def option_trades(self) -> list[tuple]:
        trades = [
            (
                *(
                    trade_id,
                    self.choice([1, 1, 1, 2, 3, trade_id]),
                    self.moment(self.choice(QUOTE_DAYS)),
                ),
                *(
                    self.choice(["single", "Single", None]),
                    self.choice([*UNDERLYINGS, *HEALTHY_SYMBOLS, "FLAT", "DOUBLING"]),
                ),
                *(
                    self.choice(EXPIRIES[1:5]),
                    self.choice("CP"),
                    self.choice([95.0, 100.0]),
                    self.randint(-2, 2),
                ),
                *(self.rarely(2.5, NAN, INF), self.rarely(0.65, None, NAN)),
            )
            for trade_id in range(600)
        ]
        return self.with_copies(trades)

    def index_levels(self) -> list[tuple]:
        return [
            (
                series,
                day,
                self.rarely(
                    round(base_level * (1 + amplitude * self.random())),
                    None,
                    NAN,
                    INF,
                    0,
                    -1,
                    share=0.03,
                ),
            )
            for series, base_level, amplitude in [
                ("EQUITY", 4000, 0.02),
                ("VOL", 20, 0.4),
                ("PEGGED", 100, 0),
            ]
            for day in _date_range(SESSIONS[30], SESSIONS[-8])
            if self.random() < (0.98 if day.weekday() < 5 else 0.05)
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Return generated rows for every input table, keyed by table name."""
    generator = _MarketDataGenerator(seed)
    macro_days = generator.choices(
        _date_range(date(2024, 6, 1), date(2025, 12, 10))[::9], k=50
    )
    return {
        "raw_bars": generator.raw_bars(),
        "raw_options": generator.raw_options(),
        "vendor_bars": generator.vendor_bars(),
        "vendor_chains": generator.vendor_chains(),
        "stock_splits": generator.actions(
            2.0, 2.0, 3.0, 3.0, 0.5, 0.5, 1.05, -2.0, 0.0, None, NAN, INF
        ),
        "cash_dividends": generator.actions(
            0.25, 0.5, 1.0, 60.0, 500.0, 0.0, -1.0, None, NAN, INF
        ),
        "earnings_events": generator.earnings_events(),
        "option_trades": generator.option_trades(),
        "exchange_closures": [
            *(
                ("NYSE", day, None)
                for day in [*MARKET_CLOSURES, MARKET_CLOSURES[0], date(2025, 11, 8)]
            ),
            ("nyse", date(2025, 11, 12), "holiday"),
        ],
        "bill_rates": list(zip(QUOTE_DAYS[1:12:2], [None, 4.0, NAN, -0.5, INF, 3.5])),
        "index_levels": generator.index_levels(),
        "macro_events": [
            (event_id, generator.choice(["jobs", "Jobs"]), generator.moment(day))
            for event_id, day in enumerate(macro_days)
        ],
    }
