"""Keys and column types of the tables that the library reads and writes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

SYMBOL_KEY = ["symbol"]
BAR_KEY = ["symbol", "date"]
SNAPSHOT_KEY = ["underlying", "date"]
EXPIRY_KEY = [*SNAPSHOT_KEY, "expiry"]
QUOTE_KEY = [*EXPIRY_KEY, "cp", "strike"]
CONTRACT_KEY = ["underlying", "expiry", "cp", "strike"]
# The quote key columns in the sort order used by the lake zones.
STORED_QUOTE_KEY = ["date", *CONTRACT_KEY]

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUE_COLUMNS = [*PRICE_COLUMNS, "adj_close", "volume"]
QUOTE_VALUE_COLUMNS = ["bid", "ask", "mid", "volume", "open_interest", "implied_vol"]

BARS = {
    "symbol": "STRING",
    "date": "DATE",
    **dict.fromkeys([*PRICE_COLUMNS, "adj_close"], "DOUBLE"),
    "volume": "BIGINT",
}
RAW_BARS = {"ingest_seq": "BIGINT", **BARS}

_QUOTE_FIELDS = {
    "date": "DATE",
    "expiry": "DATE",
    "strike": "DOUBLE",
    "cp": "STRING",
    "bid": "DOUBLE",
    "ask": "DOUBLE",
    "mid": "DOUBLE",
    "volume": "BIGINT",
    "open_interest": "BIGINT",
    "implied_vol": "DOUBLE",
}
QUOTES = {**_QUOTE_FIELDS, "underlying": "STRING"}
CLEAN_QUOTES = {**_QUOTE_FIELDS, "moneyness": "DOUBLE", "underlying": "STRING"}
RAW_OPTIONS = {"ingest_seq": "BIGINT", **QUOTES, "received_at": "TIMESTAMP_NTZ"}

# Vendor column names mapped to their canonical names. Bar aliases are matched in lower case.
BAR_ALIASES = {"adj close": "adj_close", "adjusted close": "adj_close"}
QUOTE_ALIASES = {"openInterest": "open_interest", "impliedVolatility": "implied_vol"}

INPUT_TABLES: Mapping[str, Schema] = {
    "raw_options": RAW_OPTIONS,
    "raw_bars": RAW_BARS,
    "vendor_bars": {
        "pull_id": "BIGINT",
        "symbol": "STRING",
        "pulled_at": "TIMESTAMP_NTZ",
        "header": "ARRAY<STRUCT<name: STRING, sub: STRING>>",
        "bars": "ARRAY<STRUCT<ts: TIMESTAMP_NTZ, cells: ARRAY<STRING>>>",
    },
    "vendor_chains": {
        "response_id": "BIGINT",
        "underlying": "STRING",
        "trade_date": "DATE",
        "pulled_at": "TIMESTAMP_NTZ",
        "expiry": "STRING",
        "calls": "STRING",
        "puts": "STRING",
    },
    "stock_splits": {"symbol": "STRING", "date": "DATE", "ratio": "DOUBLE"},
    "cash_dividends": {"symbol": "STRING", "date": "DATE", "dividend": "DOUBLE"},
    "earnings_events": {
        "event_id": "BIGINT",
        "symbol": "STRING",
        "event_ts": "TIMESTAMP_NTZ",
    },
    "option_trades": {
        "trade_id": "BIGINT",
        "book_id": "BIGINT",
        "traded_at": "TIMESTAMP_NTZ",
        "strategy": "STRING",
        "underlying": "STRING",
        "expiry": "DATE",
        "cp": "STRING",
        "strike": "DOUBLE",
        "quantity": "BIGINT",
        "price": "DOUBLE",
        "fee": "DOUBLE",
    },
    "exchange_closures": {"exchange": "STRING", "date": "DATE", "reason": "STRING"},
    "bill_rates": {"date": "DATE", "rate_pct": "DOUBLE"},
    "index_levels": {"series": "STRING", "date": "DATE", "close": "DOUBLE"},
    "macro_events": {
        "event_id": "BIGINT",
        "kind": "STRING",
        "event_ts": "TIMESTAMP_NTZ",
    },
}


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
        .limit(0)
    )
