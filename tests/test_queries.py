"""Tests that queries with reference SQL match it on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from castmart.queries.listing import all_queries
from castmart.queries.statements import has_statement, get_statement
from tests.support import assert_matches_sql, large_data_paths, get_physical_plan

QUERIES = [query for query in all_queries().values() if has_statement(query)]


def compare(spark, query, data_dir):
    actual_df = query(spark, data_dir)
    plan = get_physical_plan(actual_df)
    assert_matches_sql(actual_df, get_statement(query), data_dir)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in plan


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Submit the selected comparisons for one dataset and yield their futures, keyed by query.

    The Spark jobs are small, so several run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    queries = [
        case["query"]
        for case in selected_cases
        if case.get("comparisons") == request.param
    ]
    code_path_context = (
        large_data_paths() if request.param == "awkward_dir" else nullcontext()
    )
    with code_path_context, ThreadPoolExecutor(5) as pool:
        yield {query: pool.submit(compare, spark, query, data_dir) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
