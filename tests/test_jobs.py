"""Tests for what the batch jobs write, overwrite and report. The malformed vendor payloads are synthetic."""

from __future__ import annotations
from itertools import product

import pyarrow.parquet as pq
import pytest

from quotewright.jobs import ingest, report
from quotewright.jobs.daily import DailyRun
from quotewright.operators import census
from quotewright.sources.tables import ManifestTable
from tests.frames import (
    jan_datetime,
    make_df,
    jan_date,
    with_ingest_seq,
    make_bar_pull,
    quote,
    make_option_record,
    make_chain_response,
    rows_of,
)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stop(*_):
    raise SimulatedCrash


def quotes(spark, *rows, start=1):
    return make_df(spark, "raw_options", with_ingest_seq(rows, start))


def bars(spark, *rows):
    return make_df(spark, "raw_bars", with_ingest_seq(rows))


def test_bar_ingestion_overwrites_only_symbols_with_parseable_pull(
    spark, calendar, lake
):
    initial_pulls = [
        make_bar_pull(n, {2: 10, 3: 11}, symbol) for n, symbol in enumerate("ABCD")
    ]
    ingest.ingest_bars(make_df(spark, "vendor_bars", initial_pulls), calendar, lake)
    later_pulls = [
        make_bar_pull(
            5,
            {4: ["12.0", "7", "1", "1", "1"]},
            "A",
            header=["VOLUME", " close\t", "open", "high", "low"],
        ),
        make_bar_pull(6, {}, "B", header=[]),
        make_bar_pull(7, {4: 12}, "C", header=["Open", "Close"]),
    ]
    ingest.ingest_bars(make_df(spark, "vendor_bars", later_pulls * 2), calendar, lake)

    assert rows_of(
        lake.raw_bars.read().filter("symbol = 'A'"), "date", "adj_close", "volume"
    ) == [(jan_date(4), 7, 12)]
    assert rows_of(lake.raw_bars.manifests.read(), "symbol", "n_rows") == [
        ("A", 1),
        ("B", 0),
        ("C", 2),
        ("D", 2),
    ]
    assert rows_of(lake.failed_pulls.read(), "pull_id", "missing") == [
        (7, "high,low,volume")
    ]
    assert lake.raw_bars.audit().isEmpty()


@pytest.mark.usefixtures("executors_may_be_lost")
def test_option_ingestion_preserves_arrival_order_and_keeps_data_after_empty_pull(
    spark, calendar, lake
):
    initial_responses = [
        make_chain_response(
            2, [make_option_record(100, bid=9), make_option_record(90)]
        ),
        make_chain_response(
            1,
            [make_option_record(110), make_option_record("100.0", bid="n/a")],
            [make_option_record(100)],
        ),
        make_chain_response(0, [make_option_record(50)], pulled_at=jan_datetime(2, 9)),
        make_chain_response(3, [make_option_record(70)], '[{"strike": 7'),
        make_chain_response(4, [make_option_record(60)], trade_date=jan_date(6)),
    ]
    ingest.ingest_options(
        make_df(spark, "vendor_chains", initial_responses), calendar, lake
    )
    unusable_responses = [
        make_chain_response(5, [], None, pulled_at=jan_datetime(3)),
        make_chain_response(
            6, [make_option_record()], expiry="soon", trade_date=jan_date(3)
        ),
    ]
    ingest.ingest_options(
        make_df(spark, "vendor_chains", unusable_responses), calendar, lake
    )

    stored_rows = [
        row[1:]
        for row in rows_of(lake.raw_options.read(), "ingest_seq", "cp", "strike", "mid")
    ]
    assert stored_rows == [
        ("C", 110, 1.5),
        ("C", 100, 2),
        ("P", 100, 1.5),
        ("C", 90, 1.5),
    ]
    assert rows_of(lake.raw_options.manifests.read(), "date", "n_rows") == [
        (jan_date(2), 4),
        (jan_date(3), 0),
    ]
    assert rows_of(lake.skipped_responses.read(), "response_id", "reason") == [
        (3, "bad_json"),
        (6, "bad_expiry"),
    ]


@pytest.mark.usefixtures("executors_may_be_lost")
def test_bar_history_handles_out_of_order_and_duplicate_pulls(spark, calendar, lake):
    old_pull = make_bar_pull(9, {2: 10, 3: 11, 4: 12})
    new_pull = make_bar_pull(1, {3: 11, 4: 13, 5: 14}, pulled_at=jan_datetime(13))
    for batch in (
        [new_pull],
        [old_pull, old_pull, new_pull],
        [old_pull, make_bar_pull(2, {}, pulled_at=jan_datetime(14))],
    ):
        ingest.merge_bar_pulls(make_df(spark, "vendor_bars", batch), calendar, lake)
    assert rows_of(
        ingest.read_bar_history(lake),
        "day(date)",
        "close",
        "pull_id",
        "n_pulls",
        "revised",
    ) == [
        (2, 10, 9, 1, False),
        (3, 11, 1, 2, False),
        (4, 13, 1, 2, True),
        (5, 14, 1, 1, False),
    ]


def test_daily_run_recovers_from_crash_at_every_stage(
    spark, calendar, lake, monkeypatch
):
    pulls_df = make_df(spark, "vendor_bars", [make_bar_pull(1, {2: 80, 3: 81})])
    responses = [
        make_chain_response(
            1,
            [make_option_record(80), make_option_record(120, bid=0)],
            [make_option_record(80, ask=5)],
        ),
        make_chain_response(2, [], underlying="B"),
    ]
    daily_run = DailyRun(
        pulls_df,
        make_df(spark, "vendor_chains", responses),
        calendar,
        lake,
        jan_datetime(12),
    )
    crashed_paths = []
    original_refresh = ManifestTable.refresh_manifests

    def crash_once_before_manifest_refresh(zone, keys):
        if zone.table.path not in crashed_paths:
            crashed_paths.append(zone.table.path)
            raise SimulatedCrash
        original_refresh(zone, keys)

    monkeypatch.setattr(
        ManifestTable, "refresh_manifests", crash_once_before_manifest_refresh
    )
    while len(crashed_paths) < 4:
        with pytest.raises(SimulatedCrash):
            daily_run.run()
    expected = [
        ("A", jan_date(2), "ok", 3, 2, 2, 80, 1, 1),
        ("B", jan_date(2), "empty_raw", 0, 0, 0, None, None, 0),
    ]
    assert rows_of(daily_run.run()) == expected
    assert all(zone.audit().isEmpty() for zone in lake.zones)
    monkeypatch.setattr(ManifestTable, "refresh_manifests", stop)
    assert rows_of(daily_run.run()) == expected
