"""Tests for raw tables with schema drift or corrupt files. All files are synthetic and any corruption is deliberate."""

from __future__ import annotations

import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from quotewright.operators.bars import validate_adj_close
from quotewright.plans.catalog import all_queries
from quotewright.sources import inputs
from quotewright.sources.raw_files import QUOTE_FORMAT, RawFiles
from quotewright.streaming.quotes import start_quote_quality
from tests.frames import bar, jan_date, with_ingest_seq, quote, rows_of


def write(path, rows, start=1, without=(), **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(with_ingest_seq(rows, start)).drop_columns(list(without)),
        path,
        **options,
    )


def corrupt_column_chunk(path, row_group, column):
    footer = pq.read_metadata(path)
    content = bytearray(path.read_bytes())
    chunk = footer.row_group(row_group).column(footer.schema.names.index(column))
    start = chunk.dictionary_page_offset
    size = chunk.total_compressed_size
    content[start : start + size] = b"\xff" * size
    path.write_bytes(content)


@pytest.mark.parametrize("name", ["0 first", "z last"])
def test_missing_column_in_bar_file_does_not_affect_other_files(spark, tmp_path, name):
    write(tmp_path / "middle.parquet", [bar(2, adj_close=90.0)])
    write(
        tmp_path / f"{name}.parquet", [bar(2, symbol="B")], without=["adj_close", "low"]
    )
    bars_df = inputs.scan_bars(spark, str(tmp_path))
    assert rows_of(bars_df, "symbol", "low", "adj_close") == [
        ("A", 100, 90),
        ("B", None, None),
    ]
    assert rows_of(validate_adj_close(bars_df), "symbol", "present", "n_compared") == [
        ("A", True, 1),
        ("B", False, 0),
    ]


def test_mismatched_types_are_coerced_losslessly(spark, tmp_path):
    partition_dir = tmp_path / "date=2024-01-02"
    write(partition_dir / "1.parquet", [quote()], without=["date"])
    write(
        partition_dir / "2.parquet",
        [quote(volume=3e15), quote(volume=1.5), quote(volume=float("nan"))],
        2,
        ["date"],
    )
    write(
        partition_dir / "3.parquet",
        [quote(bid=repr(0.1 + 0.2), openInterest=7.0), quote(bid="n/a")],
        5,
        ["mid", "open_interest"],
    )
    pd.DataFrame(
        [quote(ingest_seq=7, expiry=pd.Timestamp("2024-01-19"), mid=None)]
    ).to_parquet(partition_dir / "4.parquet")
    quotes_df = inputs.scan_option_snapshots(spark, str(tmp_path))
    assert rows_of(
        quotes_df, "ingest_seq", "bid", "mid", "volume", "open_interest"
    ) == [
        (1, 1, 1.25, 5, 10),
        (2, 1, 1.25, 3 * 10**15, 10),
        (3, 1, 1.25, None, 10),
        (4, 1, 1.25, None, 10),
        (5, 0.1 + 0.2, 0.9, 5, 7),
        (6, None, 1.5, 5, None),
        (7, 1, None, 5, 10),
    ]
    assert set(rows_of(quotes_df, "date", "expiry", "received_at")) == {
        (jan_date(2), jan_date(19), quote()["received_at"])
    }


def test_files_with_schema_drift_are_validated_and_parsed_once(spark, tmp_path):
    write(tmp_path / "regular.parquet", [quote()])
    write(tmp_path / "unlike.parquet", [quote(bid="0.5", ask=float("inf"))], 2)
    raw_files = RawFiles(spark, QUOTE_FORMAT, [str(tmp_path)])
    assert raw_files.verdicts.inputFiles() == []
    assert "RLIKE" not in raw_files.rows._jdf.queryExecution().executedPlan().toString()
    assert rows_of(raw_files.verdicts, "status", "n_rows") == [("ok", 1)] * 2
    assert rows_of(raw_files.rows, "ingest_seq", "bid", "ask") == [
        (1, 1, 1.5),
        (2, 0.5, None),
    ]
