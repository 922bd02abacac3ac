"""Run every query on three datasets and compare it with its DuckDB reference SQL, where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotewright.plans.catalog import all_queries, has_sql
from tests.comparison import assert_same_rows, run_reference_query

QUERIES = all_queries()
DATA_SETS = ["awkward_data", "small_data", "empty_data"]
QUERIES_ENDING_IN_PYTHON_TASKS = {
    "arbitrage_free_surface",
    "book_correlation_matrix",
    "garch_fit",
    "garch_forecast",
    "hidden_regime_model",
    "solve_implied_vol",
    "unquoted_contract_prices",
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Map each selected test case to a future of its result rows and executed plan.

    Cases run concurrently because small queries leave most cores idle.
    """
    data_dirs = {data: request.getfixturevalue(data) for data in DATA_SETS}

    def run_query(name, data):
        result_df = QUERIES[name](spark, data_dirs[data])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (params["name"], params["data"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
@pytest.mark.parametrize("data", DATA_SETS)
def test_query_matches_reference_sql(request, outcomes, name, data):
    rows, _ = outcomes[name, data].result()
    assert_same_rows(rows, run_reference_query(name, request.getfixturevalue(data)))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_result_is_empty_iff_input_is_empty(outcomes, name, data):
    rows, _ = outcomes[name, data].result()
    assert (rows.num_rows > 0) == (data == "awkward_data")


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["awkward_data"])
def test_plan_has_only_equi_joins_and_no_row_wise_python_udfs(outcomes, name, data):
    _, plan = outcomes[name, data].result()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert ("InPandas" in plan or "ArrowEvalPython" in plan) == (
        name in QUERIES_ENDING_IN_PYTHON_TASKS
    )
