from __future__ import annotations

import pytest

from quotewright.cli import main
from quotewright.plans.market import PUBLISHED_LAKE_SETTING
from quotewright.sources.lake import Lake
from tests.frames import (
    bar,
    jan_date,
    with_ingest_seq,
    make_bar_pull,
    quote,
    make_option_record,
    make_chain_response,
    rows_of,
    write_table,
)


@pytest.fixture
def lake(spark, tmp_path):
    yield Lake(spark, str(tmp_path / "lake"))
    spark.conf.unset(PUBLISHED_LAKE_SETTING)


def test_end_to_end_pipeline_for_single_symbol_and_date(spark, lake, tmp_path):
    write_table(
        tmp_path,
        "vendor_bars",
        [make_bar_pull(1, {2: 80}), make_bar_pull(2, {2: 5}, "B")],
    )
    responses = [
        make_chain_response(1, [make_option_record()]),
        make_chain_response(2, [make_option_record()], underlying="B"),
    ]
    write_table(
        tmp_path,
        "vendor_chains",
        [
            *responses,
            make_chain_response(3, [make_option_record()], trade_date=jan_date(3)),
        ],
    )
    path_args = ["--data", str(tmp_path), "--lake", lake.root]
    date_args = ["--date", "2024-01-02"]
    for command in (
        ["ingest-bars"],
        ["clean-bars"],
        ["ingest-options", *date_args],
        ["clean-options", *date_args],
    ):
        assert main([*command, *path_args, "--symbol", "A"]) == 0
    assert main(["report", *path_args]) == 0
    assert main(["audit", "--lake", lake.root]) == 0
    assert main(["query", "iv_surface", *path_args]) == 0
    assert (
        main(
            [
                "query",
                "open_interest_by_expiry",
                *path_args,
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )

    assert rows_of(lake.clean_options.read(), "underlying", "date", "moneyness") == [
        ("A", jan_date(2), 1.25)
    ]
    assert rows_of(lake.sanity_summary.read(), "spot", "options_counts.total_rows") == [
        (80, 1)
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "out")), "open_interest") == [10]


def test_query_accepts_date_parameters(spark, tmp_path):
    write_table(tmp_path, "exchange_closures", [("NYSE", jan_date(1), "holiday")])
    path_args = ["--data", str(tmp_path), "--out", str(tmp_path / "out")]
    date_args = ["--start=2024-01-01", "--end=2024-01-03"]
    assert main(["query", "trading_calendar", *path_args, *date_args]) == 0
    assert rows_of(spark.read.parquet(str(tmp_path / "out")), "date") == [
        jan_date(2),
        jan_date(3),
    ]


def test_imports_cleans_and_upserts_csv_archive(lake, tmp_path):
    # Both files contain synthetic data.
    for subdir, filename, content in [
        (
            "bars",
            "A.csv",
            "Date,Open,High,Low,Close,Volume\n2024-01-02,80,80,80,80,5\n",
        ),
        (
            "options",
            "2024-01-02.csv",
            "expiry,cp,strike,bid,ask,volume,openInterest\n2024-01-19,c,100,1,2,3,4\n",
        ),
    ]:
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / filename).write_text(content)
    write_table(tmp_path, "raw_options", with_ingest_seq([quote(bid=1.25)], start=2))
    for command in (
        [
            "import-files",
            "--bars",
            str(tmp_path / "bars"),
            "--options",
            str(tmp_path / "options"),
            "--symbol",
            "A",
        ],
        ["clean-bars"],
        ["clean-options"],
        ["merge-quotes", "--raw", str(tmp_path / "raw_options.parquet")],
        ["audit"],
    ):
        assert main([*command, "--lake", lake.root]) == 0
    assert rows_of(lake.clean_options.read(), "bid", "moneyness") == [(1.25, 1.25)]
    assert rows_of(
        lake.quote_changes.read(), "change", "old_bid", "old_open_interest"
    ) == [("updated", 1, 4)]


def test_stream_processes_available_data_and_terminates(lake, tmp_path):
    write_table(
        tmp_path,
        "raw_options",
        with_ingest_seq([quote(), quote(bid=0.0), quote(bid=9.0)]),
    )
    assert (
        main(["stream", "quote-quality", "--data", str(tmp_path), "--lake", lake.root])
        == 0
    )
    assert rows_of(lake.quote_quality.read(), "n_rows", "n_usable", "alert") == [
        (3, 1, True)
    ]


def test_date_range_and_thresholds_are_passed_to_jobs(lake, tmp_path):
    write_table(
        tmp_path,
        "raw_bars",
        with_ingest_seq([bar(2), bar(9, 90, adj_close=89.5), bar(10)]),
    )
    write_table(
        tmp_path,
        "raw_options",
        with_ingest_seq([quote(date=jan_date(10), volume=None, open_interest=None)]),
    )
    for command in (
        [
            "clean-bars",
            f"--raw={tmp_path}/raw_bars.parquet",
            "--start=2024-01-09",
            "--end=2024-01-10",
            "--profile=lenient",
        ],
        [
            "clean-options",
            f"--raw={tmp_path}/raw_options.parquet",
            "--keep-unknown-liquidity",
        ],
        ["report", "--max-daily-return=0.1"],
    ):
        assert main([*command, "--lake", lake.root]) == 0
    assert rows_of(lake.adj_close_checks.read(), "n_mismatches") == [0]
    assert rows_of(
        lake.sanity_summary.read(),
        "spot_continuity.n_extreme_returns",
        "options_counts.total_rows",
    ) == [(1, 1)]


def test_failures_return_exit_code_one(lake, tmp_path):
    write_table(tmp_path, "raw_bars", with_ingest_seq([bar(2), bar(2)]))
    assert main(["clean-bars", "--lake", lake.root]) == 1
    assert (
        main(
            [
                "clean-bars",
                "--lake",
                lake.root,
                "--raw",
                str(tmp_path / "raw_bars.parquet"),
                "--strict",
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["ingest-bars"],
        ["query", "nothing"],
        ["query", "date_gaps", "--data", "anywhere", "--cutoff", "2024-01-02"],
        ["report", "--date", "2024-01-02", "--today"],
        ["report", "--date", "soon"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_list_and_describe_print_query_info(capsys):
    assert main(["list"]) == 0
    assert "parity_report" in capsys.readouterr().out
    assert main(["describe", "parity_report"]) == 0
    assert "five cents" in capsys.readouterr().out
