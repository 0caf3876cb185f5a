"""Parity tests for every query that has reference SQL, on generated and hand-written edge-case tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from releasedesk.jobs import JobPool
from releasedesk.queries import sql
from releasedesk.queries.index import discover_queries
from tests.support import assert_matches_sql


@pytest.fixture(scope="module", params=["generated", "odd"])
def comparisons(request, spark, odd_dir) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle on small tables."""
    data_dir = (
        odd_dir
        if request.param == "odd"
        else str(request.getfixturevalue("data_root") / "sf0.01")
    )

    def compare_with_sql(query_name: str) -> None:
        assert_matches_sql(
            discover_queries()[query_name](spark, data_dir),
            sql.build_statement(query_name),
            data_dir,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = JobPool(spark, threads=4)
    yield {
        case["name"]: pool.submit(compare_with_sql, case["name"])
        for case in cases
        if case["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
