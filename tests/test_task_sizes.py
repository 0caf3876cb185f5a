"""Test that partition counts scale with row counts and that scan stages do no map-side aggregation."""

from __future__ import annotations

import re

import pytest

from releasedesk.operators import skew
from releasedesk.operators.merge import diff_rows
from releasedesk.queries import series, sql
from releasedesk.storage import scratch
from tests.landed import (
    EARLIER_FETCH_TIME,
    RUN_DAY_FETCH_TIME,
    make_monthly_points,
    write_landing,
)
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 10)
    monkeypatch.setattr(skew, "MAX_TASK_ROWS", 40)


@pytest.fixture
def data_dir(tmp_path):
    """Write a landing directory with 300 rows: 50 series of three points, each fetched twice."""
    values_by_fetch = {
        EARLIER_FETCH_TIME: [1.0, 2.0, 3.0],
        RUN_DAY_FETCH_TIME: [1.0, None, 4.0],
    }
    points = [
        row
        for code in range(50)
        for fetched_at in values_by_fetch
        for row in make_monthly_points(
            str(code), values_by_fetch[fetched_at], at=fetched_at
        )
    ]
    return write_landing(tmp_path, series_points=points)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_widths(plan: str) -> list[int]:
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", plan
        )
    ]


def groups_in_the_scan(plan: str) -> bool:
    return "Aggregate" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("count", "tasks"), [(0, 8), (301, 31), (5000, 200), (40_000, 1000)]
)
def test_partition_count_scales_with_row_count(spark, count, tasks):
    assert skew.estimate_partition_count(spark.range(count)) == tasks


@pytest.mark.parametrize("spread_by", [(), ("name", "id DIV 5")])
def test_diff_rows_uses_bounded_partition_sizes(spark, spread_by):
    old_df, new_df = (
        spark.range(start, start + 150).selectExpr("id", "string(NULL) AS name")
        for start in (0, 1)
    )
    diff_df = diff_rows(old_df, new_df, spread_by)
    assert shuffle_widths(get_executed_plan(diff_df)) == [
        30
    ] and not groups_in_the_scan(get_executed_plan(diff_df))
    assert collect_sorted_rows(diff_df) == [
        (0, None, "removed", 1),
        (150, None, "added", 1),
    ]


@pytest.mark.parametrize(
    "query", [series.series_month_sums, series.series_year_end_levels]
)
def test_resampling_uses_bounded_partition_sizes(spark, data_dir, query):
    resampled_df = query(spark, data_dir)
    assert shuffle_widths(get_executed_plan(resampled_df)) == [
        30,
        30,
    ] and not groups_in_the_scan(get_executed_plan(resampled_df))
    assert_matches_sql(resampled_df, sql.build_statement(query.__name__), data_dir)


def test_revision_detection_uses_bounded_partition_sizes(spark, data_dir, monkeypatch):
    def record_plan_and_store(df, folder):
        plans.append(get_executed_plan(df))
        return original_store(df, folder)

    plans, original_store = [], scratch._stored
    monkeypatch.setattr(scratch, "_stored", record_plan_and_store)
    revised_df = series.series_revisions(spark, data_dir)
    plans.append(get_executed_plan(revised_df))
    assert list(map(shuffle_widths, plans)) == [[30], [30]] and not any(
        map(groups_in_the_scan, plans)
    )
    assert_matches_sql(revised_df, sql.build_statement("series_revisions"), data_dir)
