"""Validate fitted models and approximate queries against brute force, synthetic ground truth and held-out data."""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from quotewright.models import clusters, hidden_states, peers, pooled
from quotewright.operators import pairs
from quotewright.plans.correlation.queries import approx_correlated_peers
from quotewright.plans.forecasts import queries
from quotewright.plans.market import MarketData
from quotewright.plans.quality.queries import (
    approx_contract_coverage,
    approx_spread_quantiles,
)
from quotewright.runtime import checkpoint
from tests.comparison import assert_same_rows, run_reference_query
from tests.frames import make_df, rows_of

CUTOFF = queries.TRAINING_CUTOFF
PARAMETRIZE_DATA_SETS = pytest.mark.parametrize(
    "folder", ["awkward_data", "medium_data"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


def day(n):
    return date(2020, 1, 1) + timedelta(int(n))


def make_returns_df(spark, returns_by_symbol):
    rows = [
        (symbol, day(n + 1), day(n), r)
        for symbol, history in returns_by_symbol.items()
        for n, r in enumerate(history)
    ]
    return make_df(
        spark, "symbol STRING, date DATE, prev_date DATE, log_return DOUBLE", rows
    )


def compute_variance_path(returns, long_run_variance, alpha, beta, gamma):
    """Return the conditional variance of each return, followed by the one-step-ahead forecast."""
    path = [long_run_variance + 0 * alpha]
    for r in returns:
        path.append(
            long_run_variance * (1 - alpha - beta - gamma / 2)
            + (alpha + gamma * (r < 0)) * r * r
            + beta * path[-1]
        )
    return np.array(path)


def log_likelihood(returns, *coefficients):
    variances = compute_variance_path(returns, np.mean(returns**2), *coefficients)[
        :-1
    ].T
    return -0.5 * (np.log(2 * np.pi * variances) + returns**2 / variances).sum(axis=-1)


@PARAMETRIZE_DATA_SETS
def test_garch_fits_satisfy_constraints_and_match_grid_search_likelihood(spark, folder):
    returns = (
        run_reference_query("adjusted_log_returns", folder)
        .to_pandas()
        .sort_values("date")
    )
    train_returns = {
        symbol: rows.log_return.to_numpy()
        for symbol, rows in returns[returns.date <= CUTOFF].groupby("symbol")
    }
    eligible_symbols = [
        symbol for symbol, r in train_returns.items() if len(r) >= 250 and r.any()
    ]
    shock_coefficients = [
        0,
        0.005,
        0.01,
        0.02,
        0.04,
        0.07,
        0.1,
        0.15,
        0.22,
        0.3,
        0.45,
        0.7,
    ]
    grid = np.array(
        list(
            product(
                shock_coefficients,
                [0, 0.2, 0.4, 0.6, *(1 - np.geomspace(0.3, 0.001, 20))],
                shock_coefficients,
            )
        )
    ).T
    grid[1] -= grid[0] + grid[2] / 2
    fits = queries.garch_fit(spark, folder).collect()
    assert sorted(fit[:2] for fit in fits) == sorted(
        product(eligible_symbols, ["garch", "gjr"])
    )
    for fit in fits:
        r, persistence = train_returns[fit.symbol], fit.alpha + fit.beta + fit.gamma / 2
        assert min(fit.alpha, fit.beta, fit.gamma) >= 0 and persistence <= 0.999
        assert fit.model == "gjr" or fit.gamma == 0
        assert (fit.n_train, fit.omega) == (
            len(r),
            pytest.approx(np.mean(r**2) * (1 - persistence)),
        )
        assert fit.log_likelihood == pytest.approx(
            log_likelihood(r, fit.alpha, fit.beta, fit.gamma), abs=1e-7
        )
        candidates = grid[:, (grid[1] >= 0) & ((grid[2] == 0) | (fit.model == "gjr"))]
        assert fit.log_likelihood > log_likelihood(r, *candidates).max() - 0.5


def test_garch_forecasts_match_variance_recursion(spark, awkward_data):
    returns = (
        run_reference_query("adjusted_log_returns", awkward_data)
        .to_pandas()
        .sort_values("date")
    )
    targets = (
        run_reference_query("realized_features", awkward_data)
        .to_pandas()
        .set_index(["symbol", "date"])
        .sort_index()
    )
    forecasts = (
        queries.garch_forecast(spark, awkward_data).toPandas().sort_values("date")
    )
    assert forecasts.symbol.nunique() >= 6
    for (symbol, _, horizon), rows in forecasts.groupby(["symbol", "model", "horizon"]):
        history = returns[returns.symbol == symbol]
        after_cutoff = (history.date > CUTOFF).to_numpy()
        ((alpha, beta, gamma),) = (
            rows[["alpha", "beta", "gamma"]].drop_duplicates().to_numpy()
        )
        long_run_variance = np.mean(history.log_return[~after_cutoff] ** 2)
        excess_variance = (
            compute_variance_path(
                history.log_return, long_run_variance, alpha, beta, gamma
            )[1:][after_cutoff]
            - long_run_variance
        )
        weight = np.mean((alpha + beta + gamma / 2) ** np.arange(horizon))
        assert list(rows.date) == list(history.date[after_cutoff])
        np.testing.assert_allclose(
            rows.forecast,
            np.sqrt(252 * (long_run_variance + weight * excess_variance)),
            atol=1e-9,
        )
        np.testing.assert_allclose(
            rows.actual,
            targets.loc[symbol].loc[rows.date, f"target_{horizon}"],
            atol=1e-9,
        )


def area_under_curve(probability, is_spike):
    differences = probability[is_spike][:, None] - probability[~is_spike]
    return np.mean((np.sign(differences) + 1) / 2)


def test_pooled_forecast_beats_ols_baseline_out_of_sample(spark, medium_data):
    rows = (
        run_reference_query("realized_features", medium_data)
        .to_pandas()
        .dropna(subset="target_5")
        .assign(one=1.0)
    )
    feature_cols = ["one", "rv_1", "rv_5", "rv_22"]
    train = rows[rows.end_5 <= CUTOFF]
    test = rows[rows.date > CUTOFF]
    baseline_errors = (
        test[feature_cols] @ np.linalg.lstsq(train[feature_cols], train.target_5)[0]
        - test.target_5
    )
    forecasts_df = queries.volatility_model_forecast(spark, medium_data)
    joined = forecasts_df.toPandas().merge(
        test, on=["symbol", "date"], how="outer", validate="1:1"
    )
    errors = joined.forecast - joined.target_5
    np.testing.assert_allclose(joined.actual, joined.target_5, atol=1e-9)
    assert joined.forecast.min() >= 0 and np.mean(errors**2) < np.mean(
        baseline_errors**2
    )
    metrics = list(pooled.evaluate_forecasts(forecasts_df).first())
    assert metrics == pytest.approx(
        [len(test), math.sqrt(np.mean(errors**2)), errors.mean()]
    )


def test_spike_signal_exceeds_auc_threshold_out_of_sample(spark, medium_data):
    signals_df = queries.volatility_spike_signal(spark, medium_data)
    for scored_df in (
        signals_df,
        signals_df.selectExpr("round(probability, 1) AS probability", "is_spike"),
    ):
        rows = scored_df.toPandas()
        auc = area_under_curve(rows.probability.to_numpy(), rows.is_spike.to_numpy())
        assert auc > 0.7 and rows.probability.between(0, 1).all()
        assert list(pooled.evaluate_signals(scored_df).first()) == pytest.approx(
            [len(rows), auc]
        )


@pytest.mark.parametrize("model", [pooled.volatility_forecast, pooled.spike_signal])
def test_pooled_models_ignore_future_targets_and_partitioning(
    spark, awkward_data, model
):
    features_df = checkpoint(MarketData(spark, awkward_data).daily_inputs)
    perturbed_df = features_df.repartition(5).selectExpr(
        "* EXCEPT (target_5)", f"target_5 * if(end_5 > '{CUTOFF}', 9, 1) target_5"
    )
    expected, actual = (
        [row[:3] for row in rows_of(model(df, CUTOFF))]
        for df in (features_df, perturbed_df)
    )
    assert expected == actual


def test_forecasts_do_not_saturate_on_extreme_inputs(spark, awkward_data):
    features_df = checkpoint(MarketData(spark, awkward_data).daily_inputs)
    feature_cols = ("rv_1", "rv_5", "rv_22", "rv_all")
    extreme_dfs = [
        features_df.withColumns(
            {
                name: expr(f"if(date > '{CUTOFF}', {level}, {name})")
                for name in feature_cols
            }
        )
        for level in (2, 4)
    ]
    lower, higher = (
        pooled.volatility_forecast(df, CUTOFF).selectExpr("avg(forecast)").first()[0]
        for df in extreme_dfs
    )
    assert higher > 1.2 * lower


def test_outlook_matches_backtested_models_given_same_training_data(
    spark, awkward_data
):
    features_df = checkpoint(MarketData(spark, awkward_data).daily_inputs)
    as_of_date = "DATE '2025-09-17'"
    masked_target = f"if(end_5 <= '{CUTOFF}', target_5, NULL) AS target_5"
    outlook_df = pooled.volatility_outlook(
        features_df.where(f"date <= {as_of_date}").selectExpr(
            "* EXCEPT (target_5)", masked_target
        )
    )
    scored_df = pooled.volatility_forecast(features_df, CUTOFF).join(
        pooled.spike_signal(features_df, CUTOFF), ["symbol", "date"]
    )
    expected = rows_of(
        scored_df.where(f"date = {as_of_date}"), "symbol", "forecast", "probability"
    )
    assert len(expected) > 5
    assert (
        rows_of(
            outlook_df.where(f"date = {as_of_date}"),
            "symbol",
            "forecast",
            "spike_probability",
        )
        == expected
    )
    assert rows_of(outlook_df.where(f"date < {as_of_date}"), "symbol") == [
        "DOUBLING",
        "SEESAW",
    ]


@pytest.mark.parametrize("model", [pooled.volatility_forecast, pooled.spike_signal])
@pytest.mark.parametrize(
    "history", ["false", "symbol = 'FLAT'", "symbol = '0000007' AND return_no = 30"]
)
def test_pooled_models_handle_empty_or_degenerate_training_data(
    spark, awkward_data, model, history
):
    features_df = MarketData(spark, awkward_data).daily_inputs.where(
        f"date > '{CUTOFF}' OR {history}"
    )
    predictions = np.array(
        [row[2] for row in model(features_df, CUTOFF).collect()], dtype=float
    )
    assert (
        len(predictions) > 500
        and np.isfinite(predictions).all()
        and predictions.min() >= 0
    )


@PARAMETRIZE_DATA_SETS
def test_regime_clusters_are_stable_ordered_and_nearly_optimal(spark, folder):
    months = (
        run_reference_query("realized_diagnostics", folder)
        .to_pandas()
        .query("n_returns >= 15 and realized_vol > 0")
    )
    months = months.sort_values(["symbol", "month"]).assign(
        level=lambda rows: np.log(rows.realized_vol)
    )
    points = months[["level", "jump_share", "downside_share"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    actual = (
        queries.volatility_regime_clusters(spark, folder)
        .toPandas()
        .sort_values(["symbol", "month"])
    )
    np.testing.assert_allclose(
        actual[["z_level", "z_jump", "z_downside"]], points, atol=1e-9
    )

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(centroids):
        for _ in range(30):
            centroids = compute_centroids(
                compute_squared_distances(centroids).argmin(axis=1)
            )
        return compute_squared_distances(centroids).min(axis=1).sum()

    regimes = actual.regime.to_numpy()
    best_cost = min(
        compute_kmeans_cost(
            np.random.default_rng(seed).choice(points, 4, replace=False)
        )
        for seed in range(60)
    )
    assert set(regimes) == {0, 1, 2, 3} and np.all(
        np.diff(compute_centroids(regimes)[:, 0]) > 0
    )
    assert (
        np.mean(
            compute_squared_distances(compute_centroids(regimes)).argmin(axis=1)
            == regimes
        )
        >= 0.98
    )
    assert (
        (points - compute_centroids(regimes)[regimes]) ** 2
    ).sum() <= 1.03 * best_cost


@pytest.mark.parametrize(
    ("levels", "regimes"),
    [
        ([0.2, 0.2], [0, 0]),
        ([0.1, 0.1, 0.1, 0.5], [0, 0, 0, 1]),
        ([0.1, 0.10001, 0.10002, 9], [0, 1, 2, 3]),
    ],
)
def test_regime_count_equals_distinct_points_up_to_four(spark, levels, regimes):
    schema = "symbol STRING, month DATE, n_returns INT, realized_vol DOUBLE, jump_share DOUBLE, downside_share DOUBLE"
    months_df = make_df(
        spark,
        schema,
        [("A", day(n), 20, level, 0.1, 0.3) for n, level in enumerate(levels)],
    )
    assert [
        regime
        for _, regime in rows_of(
            clusters.volatility_regime_clusters(months_df), "month", "regime"
        )
    ] == regimes


def test_hidden_regime_model_recovers_simulated_regimes(spark):
    rng = np.random.default_rng(0)
    is_stressed = np.arange(1000) % 100 >= 75
    market_returns = rng.normal(0, np.where(is_stressed, 0.02, 0.007))
    stock_returns = market_returns + rng.normal(0, np.where(is_stressed, 0.02, 0.01))
    closes = 100 * np.exp(np.cumsum([0, *market_returns]))
    index_levels_df = make_df(
        spark,
        "index_levels",
        [("EQUITY", day(n), close) for n, close in enumerate(closes) if n % 17],
    )
    returns_by_symbol = {
        "LONG": stock_returns,
        "HALF": stock_returns[:500],
        "BRIEF": stock_returns[:30],
        "FLAT": np.zeros(100),
    }
    rows = (
        hidden_states.hidden_regime_model(
            make_returns_df(spark, returns_by_symbol), index_levels_df
        )
        .toPandas()
        .sort_values("date")
    )
    expected_counts = {
        ("LONG", "ok"): 1000,
        ("HALF", "ok"): 500,
        ("BRIEF", "short_history"): 30,
        ("FLAT", "never_moves"): 100,
    }
    assert rows.value_counts(["symbol", "status"]).to_dict() == expected_counts
    assert rows.state.isna().equals(rows.symbol == "FLAT")
    for _, symbol_rows in rows[rows.status == "ok"].groupby("symbol"):
        true_states = is_stressed[: len(symbol_rows)]
        params = symbol_rows.iloc[0]
        assert np.mean((symbol_rows.state == "stress") == true_states) > 0.96
        assert np.mean((symbol_rows.filtered_probability > 0.5) == true_states) > 0.92
        true_vols = math.sqrt(252) * np.hypot([0.007, 0.02], [0.01, 0.02])
        assert [params.calm_vol, params.stress_vol] == pytest.approx(
            true_vols, rel=0.12
        )
        assert [params.calm_to_stress, params.stress_to_calm] == pytest.approx(
            [1 / 75, 1 / 25], rel=0.4
        )


def test_hidden_regime_model_reports_not_converged_at_max_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(hidden_states, "MAX_ITERATIONS", 2)
    returns_df = make_returns_df(
        spark, {"A": np.random.default_rng(0).normal(size=100)}
    )
    result_df = hidden_states.hidden_regime_model(
        returns_df, make_df(spark, "index_levels", [])
    )
    assert set(rows_of(result_df, "status")) == {"not_converged"}


def true_peer_fraction(actual_peers, returns):
    correlations = returns.corr()
    assert actual_peers.groupby("symbol").peer.nunique().to_dict() == dict.fromkeys(
        returns, min(5, returns.shape[1] - 1)
    )
    hits = []
    for symbol, rows in actual_peers.sort_values("peer_rank").groupby("symbol"):
        exact_correlations = correlations[symbol].drop(symbol)
        np.testing.assert_allclose(
            rows.correlation, exact_correlations[rows.peer], atol=1e-9
        )
        assert (
            list(rows.peer_rank) == list(range(1, len(rows) + 1))
            and rows.correlation.is_monotonic_decreasing
        )
        hits += list(rows.correlation >= exact_correlations.nlargest(5).min() - 1e-9)
    return np.mean(hits)


@PARAMETRIZE_DATA_SETS
def test_peer_search_is_exact_for_small_universe(spark, folder):
    returns = run_reference_query("adjusted_log_returns", folder).to_pandas()
    window = (
        returns.pivot(index="date", columns="symbol", values="log_return")
        .tail(252)
        .dropna(axis=1)
    )
    assert (
        true_peer_fraction(
            approx_correlated_peers(spark, folder).toPandas(),
            window.loc[:, window.std() > 0],
        )
        == 1
    )


@pytest.mark.parametrize("market", ["sectors", "noise", "one third copies"])
def test_peer_search_maintains_recall_across_correlation_structures(spark, market):
    rng = np.random.default_rng(0)
    returns = rng.normal(size=(60, 900))
    if market == "sectors":
        returns += 1.5 * np.repeat(rng.normal(size=(60, 30)), 30, axis=1)
    elif market == "one third copies":
        returns[:, :300] = returns[:, :1]
    returns = pd.DataFrame(returns).add_prefix("S")
    actual_peers = peers.correlated_peers(
        make_returns_df(spark, returns), leaf_size=40
    ).toPandas()
    assert true_peer_fraction(actual_peers, returns) > 0.92


def test_fraction_of_pairs_compared_decreases_with_universe_size(spark):
    rng = np.random.default_rng(0)
    compared_fractions = []
    for n_sectors in (25, 200):
        sector_returns = np.repeat(rng.normal(size=(30, n_sectors)), 10, axis=1)
        returns = pd.DataFrame(
            2 * sector_returns + rng.normal(size=sector_returns.shape)
        ).add_prefix("S")
        peers_df, n_compared = peers.search_peers(
            make_returns_df(spark, returns), leaf_size=20
        )
        assert true_peer_fraction(peers_df.toPandas(), returns) > 0.92
        compared_fractions.append(n_compared / returns.shape[1])
    assert (
        compared_fractions[1] < compared_fractions[0] * 0.6
        and compared_fractions[1] < 0.35
    )


def test_book_correlations_are_independent_of_block_size(spark, awkward_data):
    market = MarketData(spark, awkward_data)
    matrix_df = pairs.book_correlation_matrix(
        market.table("option_trades"), market.returns, block_size=2
    )
    assert_same_rows(
        matrix_df.toArrow(),
        run_reference_query("book_correlation_matrix", awkward_data),
    )


def group_by_month(quotes):
    """Group quotes by (underlying, month), adding a market-wide rollup for each month under (None, month)."""
    months = quotes.date.map(lambda quote_date: quote_date.replace(day=1))
    market_rollup = {(None, month): rows for month, rows in quotes.groupby(months)}
    return {**dict(list(quotes.groupby(["underlying", months]))), **market_rollup}


@PARAMETRIZE_DATA_SETS
def test_approx_spread_quantiles_are_within_rank_tolerance(spark, folder):
    groups = group_by_month(
        run_reference_query("judged_quotes", folder)
        .to_pandas()
        .query("bid > 0 and ask >= bid")
    )
    actual = approx_spread_quantiles(spark, folder).collect()
    assert len(actual) == len(groups)
    for row in actual:
        spreads = np.sort(
            groups[row.underlying, row.month].eval("(ask - bid) / ((ask + bid) / 2)")
        )
        n = len(spreads)
        assert row.n_quotes == n
        for q, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = max(1, math.floor((q - 0.002) * n))
            max_rank = min(n, math.ceil((q + 0.002) * n) + 1)
            assert spreads[min_rank - 1] <= estimate <= spreads[max_rank - 1]


@PARAMETRIZE_DATA_SETS
def test_approx_distinct_contract_counts_are_within_tolerance(spark, folder):
    quotes = (
        run_reference_query("judged_quotes", folder)
        .to_pandas()
        .dropna(subset=["expiry", "strike"])
        .query("cp in ('C', 'P')")
    )
    groups = group_by_month(quotes)
    contract_key = ["underlying", "expiry", "cp", "strike"]
    actual = approx_contract_coverage(spark, folder).collect()
    assert len(actual) == len(groups)
    for row in actual:
        rows = groups[row.underlying, row.month]
        exact_counts = [
            len(subset.drop_duplicates(contract_key))
            for subset in (rows, rows[rows.usable])
        ]
        assert (row.n_rows, [row.n_listed, row.n_usable]) == (
            len(rows),
            pytest.approx(exact_counts, rel=0.03),
        )
