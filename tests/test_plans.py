"""Tests for the physical plan properties required to scale to large inputs."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from quotewright import runtime
from quotewright.jobs import ingest
from quotewright.models.features import realized_features
from quotewright.operators import chain_profile, quotes, value_at_risk, volatility
from quotewright.operators.sessions import Selection
from quotewright.plans.catalog import all_queries
from quotewright.plans.market import MarketData
from tests.comparison import assert_same_rows, run_reference_query


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled and a time zone far from the exchange's."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="module")
def market(large, awkward_data):
    return MarketData(large, awkward_data)


def test_quote_scan_uses_predicate_pushdown_and_column_pruning(market):
    plan = get_physical_plan(chain_profile.open_interest_by_expiry(market.quotes))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "GreaterThan(bid,0.0)" in pushed_filters
        and "IsNotNull(strike)" in pushed_filters
        and "IsNotNull(expiry)" in pushed_filters
    )
    assert not re.search("mid|implied_vol|received_at", read_schema)


def test_skewed_quotes_are_partially_deduplicated_before_single_shuffle(market):
    _, pre_shuffle_plan = get_physical_plan(market.quotes).split(
        "Exchange hashpartitioning"
    )
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    "name",
    [
        "parity_residuals",
        "constant_maturity_iv",
        "missing_mid_heatmap",
        "moneyness_histogram",
        "smile_fit",
    ],
)
def test_unskewed_quotes_are_shuffled_once_per_query(large, small_data, name):
    assert (
        get_physical_plan(all_queries()[name](large, small_data)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of the latest write to each path."""
    plans, original_save = {}, DataFrameWriter.save

    def record_plan_and_save(writer, path, *args):
        plans[path] = get_physical_plan(writer._df)
        original_save(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "save", record_plan_and_save)
    return plans


def test_drop_report_does_not_shuffle_per_contract_counts(market):
    plan = get_physical_plan(quotes.quote_drop_report(market.raw_quotes))
    assert set(
        re.findall(r"HashAggregate\(keys=\[[^\]]*strike.*functions=(\[.*?\])", plan)
    ) == {"[]"}


def test_daily_run_writes_use_only_equi_joins_and_no_python_udfs(
    large, awkward_data, written
):
    all_queries()["vendor_to_report_run"](large, awkward_data)
    assert len(written) > 15 and not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow", "".join(written.values())
    )
    (raw_bars_plan,) = (
        plan
        for path, plan in written.items()
        if path.endswith("raw/bars") and "manifests" not in path
    )
    assert "Exchange" not in raw_bars_plan.partition("Generate")[0]


def test_rejected_symbols_are_filtered_before_shared_volatility_window_shuffle(market):
    features_df = realized_features(
        volatility.with_ewma_volatility(volatility.with_regime(market.returns))
    )
    _, pre_shuffle_plan = get_physical_plan(features_df).split(
        "Exchange hashpartitioning"
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)


def test_snapshot_selection_prunes_zone_partitions(market, lake):
    ingest.import_rows(market.table("raw_options"), lake.raw_options)
    raw_df = Selection.on(date(2025, 11, 3), "0000007").select(
        lake.raw_options.read(), market.calendar
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*2025-11-03",
        get_physical_plan(quotes.clean_quotes(raw_df)),
    )


def test_no_broadcast_above_row_limit(large, awkward_data, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 3)
    assert "Broadcast" not in get_physical_plan(
        all_queries()["book_greek_exposure"](large, awkward_data)
    )


@pytest.mark.parametrize(
    "name",
    [
        "book_greek_exposure",
        "volatility_features",
        "earnings_abnormal_returns",
        "rolling_index_correlation",
        "stream_parity_alerts",
    ],
)
def test_results_match_reference_without_broadcast(
    large, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 3)
    assert_same_rows(
        all_queries()[name](large, awkward_data).toArrow(),
        run_reference_query(name, awkward_data),
    )


def test_value_at_risk_does_not_shuffle_by_book_and_scenario_for_tiled_books(
    large, small_data, monkeypatch
):
    expected = all_queries()["book_historical_var"](large, small_data).toArrow()
    monkeypatch.setattr(value_at_risk, "POSITIONS_PER_TILE", 20)
    result_df = all_queries()["book_historical_var"](large, small_data)
    assert not re.search(
        r"hashpartitioning\(book_id[^)]*scenario", get_physical_plan(result_df)
    )
    assert expected["value_at_risk"].null_count < len(expected)
    assert_same_rows(result_df.toArrow(), expected)


def assert_tasks_scale_with_rows(
    session, data_dir, monkeypatch, query_name, table_name, key_pattern
):
    n_tasks = 2 * session.sparkContext.defaultParallelism
    monkeypatch.setattr(
        runtime,
        "ROWS_PER_TASK",
        MarketData(session, data_dir).table(table_name).count() // n_tasks + 1,
    )
    result_df = all_queries()[query_name](session, data_dir)
    assert set(
        re.findall(
            rf"Exchange hashpartitioning\({key_pattern}#\d+, (\d+)\), (\w+)",
            get_physical_plan(result_df),
        )
    ) == {(str(n_tasks), "REPARTITION_BY_NUM")}
    assert_same_rows(result_df.toArrow(), run_reference_query(query_name, data_dir))


def test_forecast_evaluation_tasks_scale_with_bar_count(large, small_data, monkeypatch):
    assert_tasks_scale_with_rows(
        large, small_data, monkeypatch, "forecast_evaluation", "raw_bars", "symbol"
    )


def test_quote_ranking_tasks_scale_with_quote_count(large, small_data, monkeypatch):
    snapshot_key_pattern = r"underlying#\d+, date"
    assert_tasks_scale_with_rows(
        large,
        small_data,
        monkeypatch,
        "missing_mid_heatmap",
        "raw_options",
        snapshot_key_pattern,
    )


def test_earnings_stress_filters_quotes_and_closes_before_shuffle(large, small_data):
    plan = get_physical_plan(all_queries()["book_earnings_stress"](large, small_data))
    pre_shuffle_plan = re.split("WindowGroupLimit.*Partial", plan)[1].partition(
        "FileScan"
    )[0]
    assert re.search(
        r"BroadcastHashJoin \[underlying#\d+, date#\d+\].*LeftSemi", pre_shuffle_plan
    )
    assert re.search(r"date#\d+ >= Subquery", plan)


def test_har_walk_forward_tasks_scale_with_bar_count(large, small_data, monkeypatch):
    assert_tasks_scale_with_rows(
        large, small_data, monkeypatch, "har_walk_forward", "raw_bars", "symbol"
    )


def test_book_performance_cleans_quotes_once_and_avoids_shuffle_join_on_underlying(
    large, small_data
):
    plan = get_physical_plan(all_queries()["book_performance"](large, small_data))
    assert "raw_options" not in plan
    assert not re.search(r"SortMergeJoin \[underlying#\d+\]", plan)
    assert "lambda _day" not in plan


def test_index_correlation_reuses_returns_partitioning(large, small_data, monkeypatch):
    assert (
        get_physical_plan(
            all_queries()["rolling_index_correlation"](large, small_data)
        ).count("Exchange hash")
        == 1
    )
    assert_tasks_scale_with_rows(
        large,
        small_data,
        monkeypatch,
        "rolling_index_correlation",
        "raw_bars",
        "symbol",
    )
