"""Helpers for building small DataFrames and input files. All test rows are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotewright.sources.schemas import INPUT_TABLES, to_ddl

NAN, INF = float("nan"), float("inf")
BAR_HEADER = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]


def jan_date(day: int) -> date:
    """Return a date in January 2024. The month starts on a Monday."""
    return date(2024, 1, day)


def jan_datetime(
    day: int, hour: int = 17, minute: int = 0, second: int = 0
) -> datetime:
    return datetime(2024, 1, day, hour, minute, second)


def _to_arrow_table(schema: str, rows: Sequence) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Sequence) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    schema = to_ddl(INPUT_TABLES[schema]) if schema in INPUT_TABLES else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_table(data_dir: Path, name: str, rows: Sequence, n_files: int = 1) -> None:
    """Append ``rows`` to an input table as ``n_files`` Parquet files."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for part in range(n_files):
        pq.write_table(
            _to_arrow_table(to_ddl(INPUT_TABLES[name]), rows[part::n_files]),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )


def rows_of(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows, nulls first: plain values if exactly one column is given, otherwise tuples."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def with_ingest_seq(rows: Sequence[dict], start: int = 1) -> list[dict]:
    """Default each row's ``ingest_seq`` to its position, counting from ``start``."""
    return [{"ingest_seq": seq, **row} for seq, row in enumerate(rows, start)]


def bar(day: int, close: float | None = 100.0, symbol: str = "A", **changes) -> dict:
    prices = dict.fromkeys(["open", "high", "low", "close", "adj_close"], close)
    return {
        "symbol": symbol,
        "date": jan_date(day),
        **prices,
        "volume": 1000,
        **changes,
    }


def quote(**changes) -> dict:
    key_fields = {
        "underlying": "A",
        "date": jan_date(2),
        "expiry": jan_date(19),
        "cp": "C",
        "strike": 100.0,
    }
    value_fields = {
        "bid": 1.0,
        "ask": 1.5,
        "mid": 1.25,
        "volume": 5,
        "open_interest": 10,
        "implied_vol": 0.3,
    }
    return {**key_fields, **value_fields, "received_at": jan_datetime(2), **changes}


def make_bar_pull(
    pull_id: int,
    closes: Mapping[int, object],
    symbol: str = "A",
    header: Sequence = BAR_HEADER,
    **changes,
) -> dict:
    """Build a vendor bar pull. ``closes`` maps each day to a list of cells or to one value used for every cell."""
    bar_rows = [
        {
            "ts": jan_datetime(day, 0),
            "cells": cells if isinstance(cells, list) else [str(cells)] * len(header),
        }
        for day, cells in closes.items()
    ]
    header_fields = [{"name": name, "sub": None} for name in header]
    return {
        "pull_id": pull_id,
        "symbol": symbol,
        "pulled_at": jan_datetime(12),
        "header": header_fields,
        "bars": bar_rows,
        **changes,
    }


def make_option_record(strike: object = 100, **changes) -> dict:
    return {
        "strike": strike,
        "bid": 1,
        "ask": 2,
        "volume": 5,
        "openInterest": 10,
        **changes,
    }


def make_chain_response(
    response_id: int, calls: object = None, puts: object = None, **changes
) -> dict:
    """Build an option chain response. ``calls`` and ``puts`` are each a list of records or a raw vendor payload."""
    sides = {"calls": calls, "puts": puts}
    payloads = {
        name: json.dumps(side) if isinstance(side, list) else side
        for name, side in sides.items()
    }
    metadata = {
        "response_id": response_id,
        "underlying": "A",
        "trade_date": jan_date(2),
        "pulled_at": jan_datetime(2),
    }
    return {**metadata, "expiry": "2024-01-19", **payloads, **changes}
