"""Tests for the physical query plans used when tables are too large to broadcast."""

from __future__ import annotations

import inspect
import re
from functools import cache

import pytest

from releasedesk.queries.index import discover_queries

# These queries execute eagerly, so the returned plan is only a scan of the materialized result.
_EAGER_QUERIES = (
    "indicator_shared_series_groups",
    "fuel_history_user_sql",
    "report_post_texts",
)
LAZY_QUERIES = [
    name
    for name, query in discover_queries().items()
    if name not in _EAGER_QUERIES
    and "output_dir" not in inspect.signature(query).parameters
]


@pytest.fixture(scope="module")
def execution_of(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return cache(
        lambda name: discover_queries()[name](session, odd_dir)._jdf.queryExecution()
    )


@pytest.fixture(scope="module")
def plan_of(execution_of):
    return lambda name: execution_of(name).executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_quadratic_join_single_partition_exchange_or_python_udf(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Exchange SinglePartition|EvalPython|InPandas",
        plan,
    )
    # Broadcast hints are only used on bounded inputs: a capped list of skewed keys or a set of hash buckets.
    bounded_broadcast_pattern = r"BroadcastExchange.*\n(?:.*Filter \(?isnotnull.*\n)?.*(?:TakeOrderedAndProject|keys=\[wanted_bucket)"
    assert plan.count("BroadcastExchange") == len(
        re.findall(bounded_broadcast_pattern, plan)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stats_series_frame", 1),
        ("crime_monthly_counts", 1),
        ("fuel_gap_moving_average", 1),
        ("fuel_adjustment_zone_spells", 1),
        ("series_accumulated_change", 2),
        ("series_year_ago_change", 2),
        ("series_month_sums", 2),
        ("series_release_surprise", 2),
    ],
)
def test_operations_on_same_key_share_one_shuffle(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange hashpartitioning") == shuffles


def test_series_catalog_join_reuses_aggregation_shuffle(plan_of):
    plan = plan_of("indicator_frames")
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(series_code#\d+, (?:obs_date|lane)", plan
            )
        )
        == 3
    )
    assert not re.search("SortMergeJoin.*LeftSemi", plan)


@pytest.mark.parametrize(
    "name", ["series_period_changes", "indicator_frames", "survey_table_series"]
)
def test_fetches_are_partially_aggregated_before_shuffle(plan_of, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*partial_max(_by)?\(", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("survey_calendar_events", "EqualTo(kind,survey_calendar)"),
        ("fuel_combined_history", "GreaterThanOrEqual(gap_date,2025-04-11)"),
        ("report_crime_robbery", "GreaterThanOrEqual(ref_year,2022)"),
        ("chart_signed_bars", "EqualTo(chart_report,signed)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    ("name", "landmark"),
    [
        ("survey_table_series", "xgdvConsulta"),
        ("fuel_bulletin_figures", "blog"),
        ("vehicle_sheet_links", "et_pb_tab"),
        ("release_schedule", "metadados"),
        ("release_schedule", "horario"),
    ],
)
def test_page_is_parsed_once(execution_of, name, landmark):
    """Inspect the logical plan, because the physical plan does not print an aggregate's result expressions."""
    assert execution_of(name).optimizedPlan().toString().count(landmark) == 1
