"""Test that streams converge to the batch result despite out-of-order data, restarts and replayed batches."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from quotewright.sources.inputs import stream_table
from quotewright.streaming import bars, checks, parity, zones
from tests.frames import bar, make_df, with_ingest_seq, quote, rows_of, write_table

# Each stream's source table and the column that defines its normal arrival order.
FEEDS = {
    "stream_ingest_options": ("vendor_chains", "pulled_at"),
    "stream_clean_options": ("raw_options", "received_at"),
    "stream_quote_quality": ("raw_options", "received_at"),
    "stream_latest_quotes": ("raw_options", "received_at"),
    "stream_parity_alerts": ("raw_options", "received_at"),
    "stream_snapshot_checks": ("raw_options", "received_at"),
    "stream_return_alerts": ("raw_bars", "date"),
    "stream_ewma_volatility": ("raw_bars", "date"),
}


def split_into_batches(table, order_col):
    """Split a table into three batches, keeping half of the symbols in order and assigning other rows at random."""
    table = table.sort_by(order_col)
    _, symbol_ids = np.unique(
        table["symbol" if "symbol" in table.column_names else "underlying"],
        return_inverse=True,
    )
    ordered_batch_ids = np.arange(table.num_rows) * 3 // table.num_rows
    batch_ids = np.where(
        symbol_ids % 2,
        ordered_batch_ids,
        np.random.default_rng(0).integers(3, size=table.num_rows),
    )
    return [table.filter(batch_ids == batch_id) for batch_id in range(3)]


@pytest.mark.usefixtures("executors_may_be_lost")
def test_late_or_corrected_bar_retracts_alert(spark, calendar, lake):
    steps = [
        ([bar(2, 100), bar(4, 130), bar(5, 13)], [4, 5]),
        ([bar(3, 115), bar(5, 131)], []),
    ]
    for batch_id, (rows, expected_alert_days) in enumerate(steps):
        bars.merge_return_alerts(
            make_df(spark, "raw_bars", with_ingest_seq(rows, 10 * batch_id)),
            calendar,
            lake,
        )
        assert rows_of(lake.return_alerts.read(), "day(date)") == expected_alert_days


def test_bar_correction_reads_only_affected_bucket(spark, calendar, lake):
    history = [bar(day, symbol=symbol) for symbol in "ABCDEFGH" for day in (2, 3)]
    bars.merge_return_alerts(
        make_df(spark, "raw_bars", with_ingest_seq(history)), calendar, lake
    )
    files = Path(lake.standing_closes.path).glob("bucket*/*/part-*")
    (other_bucket_file,) = (
        path
        for path in files
        if "A" not in pq.ParquetFile(path).read()["symbol"].to_pylist()
    )
    other_bucket_file.write_text("corrupted on purpose")
    bars.merge_return_alerts(
        make_df(spark, "raw_bars", with_ingest_seq([bar(2, 50)], 99)), calendar, lake
    )
    assert rows_of(lake.return_alerts.read(), "symbol", "ret") == [("A", 1)]


def test_quotes_are_reprocessed_when_close_arrives_late(spark, lake, tmp_path):
    def run_streams(*closes):
        for start_stream in (parity.start_parity_alerts, zones.start_option_cleaning):
            start_stream(
                stream_table(spark, str(tmp_path), "raw_options"),
                lake,
                make_df(spark, "raw_bars", closes),
            ).awaitTermination()
        return rows_of(lake.parity_alerts.read(), "call_seq", "put_seq"), rows_of(
            lake.clean_options.read(), "moneyness"
        )

    write_table(
        tmp_path, "raw_options", with_ingest_seq([quote(mid=9.0), quote(cp="P")])
    )
    assert run_streams() == ([], [None, None])
    assert run_streams(bar(2)) == ([(1, 2)], [1, 1])
    write_table(tmp_path, "raw_options", with_ingest_seq([quote(cp="P")], 3))
    assert run_streams(bar(2)) == ([(1, 2), (1, 3)], [1, 1])


def test_late_and_corrected_closes_update_snapshot_checks(spark, calendar, lake):
    steps = [
        ([quote(mid=6.25), quote(cp="P"), quote(bid=0.0)], [], (3, 2, None, 1, 1)),
        ([], [bar(2, 105), bar(3)], (3, 2, 105, 1, 0)),
        ([quote()], [bar(2, 200)], (4, 2, 200, 0, 0)),
    ]
    for batch_id, (quotes, closes, expected) in enumerate(steps):
        batch_dfs = make_df(
            spark, "raw_options", with_ingest_seq(quotes, 10 * batch_id)
        ), make_df(spark, "raw_bars", with_ingest_seq(closes, 10 * batch_id))
        checks.merge_snapshot_checks(*batch_dfs, batch_id, calendar, lake)
        assert rows_of(
            lake.snapshot_checks.read(),
            "raw_rows",
            "total_rows",
            "spot",
            "n_pairs",
            "n_flags",
        ) == [expected]


def make_repeated_legs(spark, n_copies, mid_expr, is_new="true"):
    legs_df = parity.parity_legs(
        make_df(spark, "raw_options", [quote(), quote(cp="P")])
    )
    repeated_df = legs_df.selectExpr(
        "* EXCEPT (ingest_seq)",
        "100D AS atm",
        f"explode(sequence(1, {n_copies})) AS ingest_seq",
    )
    return repeated_df.selectExpr(
        "* EXCEPT (mid)", f"{mid_expr} AS mid", f"{is_new} AS is_new"
    )


@pytest.mark.parametrize("width", [8, 400])
def test_duplicate_prices_are_compared_once_and_only_violations_are_expanded(
    spark, monkeypatch, width
):
    monkeypatch.setattr(parity, "shuffle_width", lambda _: width)
    one_mispriced_put_df = make_repeated_legs(
        spark, 200_000, "if(cp = 'P' AND ingest_seq = 1, 9D, mid)"
    )
    assert parity.build_candidate_price_pairs(one_mispriced_put_df).count() == 2
    assert parity.find_parity_violations(one_mispriced_put_df).count() == 200_000


def test_hot_contract_is_split_across_tasks_and_old_pairs_are_skipped(
    spark, monkeypatch
):
    monkeypatch.setattr(parity, "PRICES_PER_TILE", 10)
    pairs_df = parity.build_candidate_price_pairs(
        make_repeated_legs(spark, 300, "double(ingest_seq)", is_new="ingest_seq > 100")
    )
    partition_sizes = rows_of(
        pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert (
        sum(partition_sizes) == 300**2 - 100**2
        and max(partition_sizes) < sum(partition_sizes) * 2 / 3
    )
