"""Tests for lake tables and zones, input readers and the shared working directory."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from quotewright import runtime
from quotewright.functions.values import conform_to_schema
from quotewright.sources import files, inputs
from quotewright.sources.lake import Lake
from quotewright.sources.tables import PartitionedTable
from tests.frames import bar, make_df, jan_date, quote, rows_of, write_table

SNAPSHOTS_SCHEMA = "underlying STRING, date DATE"
EDGE_CASE_SYMBOLS = [
    "0000007",
    "^A/B",
    "a=b %2F",
    "..",
    "",
    "__HIVE_DEFAULT_PARTITION__",
    "Ünï",
]


def publish(lake, rows, snapshots):
    conformed_df = conform_to_schema(
        make_df(lake.spark, "raw_options", rows), lake.clean_options.table.schema
    )
    lake.clean_options.publish(
        conformed_df,
        make_df(
            lake.spark,
            SNAPSHOTS_SCHEMA,
            [(symbol, jan_date(day)) for symbol, day in snapshots],
        ),
    )


def list_data_files(table, pattern="**/part-*"):
    return sorted(Path(table.path).glob(pattern))


@pytest.mark.parametrize("snapshot_buckets", [1, 3])
def test_publish_overwrites_or_clears_only_given_snapshots(
    spark, tmp_path, snapshot_buckets
):
    lake = Lake(
        spark, str(tmp_path / "a lake 100%25"), snapshot_buckets=snapshot_buckets
    )
    zone = lake.clean_options
    snapshots = [("A", 2), ("B", 2), ("C", 2), ("A", 3), ("A", 4)]
    publish(
        lake,
        [quote(underlying=symbol, date=jan_date(day)) for symbol, day in snapshots],
        snapshots,
    )
    untouched_files = list_data_files(zone.table, "date=2024-01-04/**/part-*")

    publish(
        lake, [quote(strike=1.0), quote(strike=2.0)], [("A", 2), ("B", 2), ("A", 3)]
    )

    stored_rows = rows_of(zone.read(), "day(date)", "underlying", "strike")
    assert stored_rows == [(2, "A", 1), (2, "A", 2), (2, "C", 100), (4, "A", 100)]
    manifest_counts = rows_of(
        zone.manifests.read(), "day(date)", "underlying", "n_rows"
    )
    assert manifest_counts == [
        (2, "A", 2),
        (2, "B", 0),
        (2, "C", 1),
        (3, "A", 0),
        (4, "A", 1),
    ]
    assert (
        untouched_files
        and list_data_files(zone.table, "date=2024-01-04/**/part-*") == untouched_files
    )
    assert zone.audit().isEmpty()


def test_symbols_round_trip_and_files_are_sorted(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), snapshot_buckets=1)
    rows = [
        quote(underlying=symbol, cp=cp, strike=k)
        for symbol in EDGE_CASE_SYMBOLS
        for k in (9, 1, 5)
        for cp in "PC"
    ]
    publish(lake, rows, [(symbol, 2) for symbol in EDGE_CASE_SYMBOLS])
    file_rows = [
        row
        for path in list_data_files(lake.clean_options.table)
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    input_keys, stored_keys = (
        [(row["underlying"], row["cp"], row["strike"]) for row in records]
        for records in (rows, file_rows)
    )
    assert stored_keys == sorted(input_keys)
    assert rows_of(lake.clean_options.manifests.read(), "underlying") == sorted(
        EDGE_CASE_SYMBOLS
    )


def test_manifest_is_plain_json_with_iso_dates_and_explicit_nulls(lake):
    publish(lake, [], [("A", 2)])
    (path,) = list_data_files(lake.clean_options.manifests)
    columns = "date expiry strike cp bid ask mid volume open_interest implied_vol moneyness underlying".split()
    stats = {"n_rows": 0, "n_with_moneyness": 0, "mean_moneyness": None}
    assert json.loads(path.read_text()) == {
        "underlying": "A",
        "date": "2024-01-02",
        "cols": columns,
        **stats,
    }


def test_replace_all_clears_partitions_missing_from_input(spark, lake):
    for year in (2023, 2024):
        lake.clean_rates.replace_all(
            conform_to_schema(
                make_df(spark, "date DATE", [(date(year, 5, 1),)]),
                lake.clean_rates.schema,
            )
        )
    assert rows_of(lake.clean_rates.read(), "date") == [date(2024, 5, 1)]


def test_failed_upsert_leaves_table_unchanged(spark, lake):
    table = lake.clean_bars.table
    table.upsert(make_df(spark, "raw_bars", [bar(2)]), ["symbol"])
    failing_df = table.read().selectExpr(
        "* EXCEPT (close)", "double(raise_error('lost task')) AS close"
    )
    with pytest.raises(PySparkException, match="lost task"):
        table.upsert(failing_df, ["symbol"])
    assert rows_of(table.read(), "symbol", "close") == [("A", 100)]


def test_next_write_recovers_interrupted_partition_overwrite(lake, monkeypatch):
    table = lake.clean_options.table
    snapshots = [(symbol, 2) for symbol in "ABCDEFGH"]
    publish(lake, [quote(underlying=symbol) for symbol, _ in snapshots], snapshots)

    def clear_partitions_and_fail(self, partitioned_df):
        for partition_dir in self._folders_of(partitioned_df):
            self._write_nothing(f"{self.path}/{partition_dir}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_write", clear_partitions_and_fail)
        publish(lake, [quote(strike=1.0)], [("A", 2)])
    assert table.read().count() < 7
    publish(lake, [quote(strike=2.0)], [("A", 2)])
    table.finish_interrupted_write()
    assert rows_of(table.read(), "strike") == [2, *[100] * 7]


def test_cleared_partition_is_empty_for_plain_parquet_reader(spark, lake):
    publish(lake, [quote(), quote(date=jan_date(3))], [("A", 2), ("A", 3)])
    publish(lake, [], [("A", 2)])
    assert rows_of(spark.read.parquet(lake.clean_options.table.path), "date") == [
        jan_date(3)
    ]


def test_publish_rejects_rows_outside_target_partitions(lake):
    publish(lake, [quote()], [("A", 2)])
    with pytest.raises(
        PySparkException, match="no key covers the rows for date=2024-01-02"
    ):
        publish(lake, [quote(underlying="B")], [("B", 3)])
    assert rows_of(lake.clean_options.read(), "underlying") == ["A"]


def test_bucket_count_mismatch_allows_reads_but_rejects_writes(spark, lake):
    bars_df = make_df(spark, "raw_bars", [bar(2)])
    lake.clean_bars.table.upsert(bars_df, ["symbol"])
    mismatched_zone = Lake(spark, lake.root, symbol_buckets=5).clean_bars
    assert mismatched_zone.read().count() == 1
    with pytest.raises(ValueError, match="bucket_of_2"):
        mismatched_zone.table.upsert(bars_df, ["symbol"])


def test_audit_detects_rows_without_manifest(spark, lake):
    lake.clean_bars.table.upsert(make_df(spark, "raw_bars", [bar(2)]), ["symbol"])
    assert rows_of(lake.clean_bars.audit()) == [("A", 1, None)]


def test_missing_bars_raise_but_missing_or_corrupt_quotes_read_as_empty(
    spark, tmp_path
):
    path = tmp_path / "raw_options.parquet"
    with pytest.raises(FileNotFoundError):
        inputs.scan_bars(spark, str(tmp_path / "raw_bars.parquet"))
    assert inputs.scan_option_snapshots(spark, str(path)).isEmpty()
    path.mkdir()
    # Synthetic test file, deliberately corrupt.
    (path / "0.parquet").write_text("this is no Parquet file")
    assert inputs.scan_option_snapshots(spark, str(path)).isEmpty()
    write_table(tmp_path, "raw_options", [quote()])
    assert rows_of(inputs.scan_option_snapshots(spark, str(path)), "bid") == [1]


def test_vendor_column_aliases_and_derived_mid_apply_per_file(spark, tmp_path):
    vendor_cols = {
        "bid": [1.0],
        "ask": [2.0],
        "openInterest": [7],
        "impliedVolatility": [0.5],
    }
    shared_cols = {"underlying": ["A"], "date": [jan_date(2)], **vendor_cols}
    pd.DataFrame({"ingest_seq": [3], **vendor_cols}).to_parquet(tmp_path / "3.parquet")
    standard_cols = {
        name: pd.array([None], dtype)
        for name, dtype in [("mid", "Float64"), ("open_interest", "Int64")]
    }
    pd.DataFrame({"ingest_seq": [1], **shared_cols}).to_parquet(tmp_path / "1.parquet")
    pd.DataFrame(
        {"ingest_seq": [2], **shared_cols, **standard_cols, "implied_vol": [0.3]}
    ).to_parquet(tmp_path / "2.parquet")
    quotes_df = inputs.scan_option_snapshots(spark, str(tmp_path))
    actual = rows_of(quotes_df, "ingest_seq", "mid", "open_interest", "implied_vol")
    assert actual == [(1, 1.5, 7, 0.5), (2, None, None, 0.3)]


def test_bar_reader_handles_mixed_formats_and_headers(spark, tmp_path):
    header = pd.MultiIndex.from_product([["Close", " Adj Close", "Volume"], ["007"]])
    date_index = pd.DatetimeIndex(["2024-01-02 23:30"], tz="America/New_York")
    pd.DataFrame([[0.1 + 0.2, 1.5, 12.0]], date_index, header).to_parquet(
        tmp_path / "007.parquet"
    )
    (tmp_path / "^A B.C.csv").write_text("Date,CLOSE,volume\n2024-01-03,n/a,1.5\n")
    pd.DataFrame().to_parquet(tmp_path / "EMPTY.parquet")
    (tmp_path / "007.parquet.meta.json").write_text("{}")
    assert rows_of(
        files.read_bar_files(spark, str(tmp_path)),
        "symbol",
        "date",
        "close",
        "adj_close",
        "volume",
    ) == [
        ("007", jan_date(2), 0.1 + 0.2, 1.5, 12),
        ("^A B.C", jan_date(3), None, None, None),
    ]


def test_snapshot_reader_resolves_columns_per_file(spark, tmp_path):
    standard_cols = {
        "underlying": ["B"],
        "bid": [1.0],
        "ask": [2.0],
        "mid": [None],
        "open_interest": [3],
    }
    pd.DataFrame({**standard_cols, "openInterest": [4]}).to_parquet(
        tmp_path / "2024-01-02.parquet"
    )
    (tmp_path / "2024-01-03.csv").write_text("bid,ask,openInterest\n1,2,7\n,2,8\n")
    # Synthetic test file, deliberately corrupt.
    (tmp_path / "2024-01-04.parquet").write_text("this is no Parquet file")
    quotes_df = files.read_snapshot_files(spark, str(tmp_path), underlying="A")
    assert rows_of(
        quotes_df, "day(date)", "ingest_seq", "underlying", "mid", "open_interest"
    ) == [
        (2, 1, "B", None, 3),
        (3, 1, "A", 1.5, 7),
        (3, 2, "A", 2, 8),
    ]


def test_scratch_dirs_are_unique_and_under_session_shared_dir(spark):
    session = spark.newSession()
    shared_dir = runtime.get_shared_dir(session)
    assert shared_dir == session.conf.get(
        runtime.CHECKPOINT_SETTING, shared_dir
    ).rstrip("/")
    first_dir = runtime.new_scratch_dir(session)
    second_dir = runtime.new_scratch_dir(session)
    assert first_dir != second_dir and first_dir.startswith(f"{shared_dir}/")


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
