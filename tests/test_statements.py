"""Tests that every query with a reference SQL statement returns exactly the same result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from inspect import getfile
from pathlib import Path

import pytest

from playmart.registry import discover_queries
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    query
    for name, query in discover_queries().items()
    if (Path(getfile(query)).parent / "sql" / f"{name}.sql").exists()
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started(spark, request, folder):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    queries = dict.fromkeys(item.callspec.params["query"] for item in selected_tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {query: pool.submit(query, spark, folder) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(started, folder, query):
    result = started[query].result()
    assert_matches_sql(result, query.__name__, folder)

    plan = result._jdf.queryExecution().executedPlan().toString()
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert unscalable_operator not in plan
