"""Test time series operators on small datasets against hand-computed or brute-force results."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from releasedesk.operators import changes, wanted
from releasedesk.operators.latest import get_current_points
from releasedesk.operators.merge import coalesce_merge, upsert
from releasedesk.operators.revisions import find_revised_points
from releasedesk.operators.seasonal import score_latest_anomaly
from releasedesk.plans.fuel_history import compute_quantile_bands, query_history
from releasedesk.plans.series_health import estimate_fetch_coverage
from releasedesk.queries import series
from releasedesk.sources.landing import SCHEMAS
from tests.landed import (
    EARLIER_FETCH_TIME,
    RUN_DAY_FETCH_TIME,
    RUN_DAY,
    make_monthly_points,
    make_month_starts,
    write_landing,
)
from tests.support import assert_same_rows, collect_sorted_rows


def create_points_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["series_points"])


def collect_values_by_date(df, column):
    return [value for _, value in collect_sorted_rows(df, "obs_date", column)]


def test_current_points_use_latest_fetch_even_when_null(spark):
    fetches = (
        make_monthly_points("a", [1.0, 2.0, 3.0], at=EARLIER_FETCH_TIME)
        + make_monthly_points("a", [None, math.nan]) * 2
    )
    assert collect_values_by_date(
        get_current_points(create_points_df(spark, fetches)), "obs_value"
    ) == [1.0, None, None]


def test_period_changes_with_and_without_forward_fill(spark, tmp_path):
    data_dir = write_landing(
        tmp_path, series_points=make_monthly_points("a", [1.0, None, 4.0, 0.0, 2.0])
    )
    assert collect_values_by_date(
        series.series_period_changes(spark, data_dir), "change_1_pct"
    ) == [None, None, None, -100.0, None]
    assert collect_values_by_date(
        series.series_padded_changes(spark, data_dir), "change_1_pct"
    ) == [None, 0.0, 300.0, -100.0, None]


def test_rolling_sum_is_null_when_window_contains_null(spark, tmp_path):
    data_dir = write_landing(
        tmp_path,
        series_points=make_monthly_points("a", [1.0] * 4 + [None] + [1.0] * 13),
    )
    assert collect_values_by_date(
        series.series_accumulated_change(spark, data_dir), "sum_12"
    ) == [None] * 16 + [12.0, 12.0]


def test_year_over_year_change_compares_leap_day_with_february_28(spark, tmp_path):
    days = [
        date(2023, 2, 28),
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2025, 2, 28),
        date(2025, 3, 1),
    ]
    data_dir = write_landing(
        tmp_path,
        series_points=[
            ("a", day, n + 1.0, RUN_DAY_FETCH_TIME) for n, day in enumerate(days)
        ],
    )
    assert collect_values_by_date(
        series.series_year_ago_change(spark, data_dir), "year_ago_value"
    ) == [None, 1.0, 1.0, 2.0, None]


def test_empty_months_sum_to_zero_and_empty_years_have_null_level(spark, tmp_path):
    values = {date(2022, 11, 5): 10.0, date(2022, 12, 1): None, date(2024, 1, 9): 12.0}
    data_dir = write_landing(
        tmp_path,
        series_points=[("a", *point, RUN_DAY_FETCH_TIME) for point in values.items()],
    )
    totals = collect_sorted_rows(
        series.series_month_sums(spark, data_dir), "month_end", "month_total"
    )
    assert [total for _, total in totals] == [10.0] + [0.0] * 13 + [12.0]
    levels = collect_sorted_rows(
        series.series_year_end_levels(spark, data_dir), "year_end", "year_level"
    )
    assert dict(levels) == {
        date(2022, 12, 31): 10.0,
        date(2023, 12, 31): None,
        date(2024, 12, 31): 12.0,
    }


@pytest.mark.parametrize("periods", [1, 7, 12])
def test_block_sum_moving_average_matches_brute_force(spark, periods):
    values = [None if n == 17 else math.sin(n) * 10 ** (n % 4) for n in range(40)]
    points_df = create_points_df(spark, make_monthly_points("a", values))
    means_df = changes.with_moving_averages(
        points_df, {"obs_value": "mean"}, periods, changes.date_window(["series_code"])
    )
    windows = [values[max(0, end - periods) : end] for end in range(1, len(values) + 1)]
    expected = [
        sum(window) / periods if len(window) == periods and None not in window else None
        for window in windows
    ]
    assert collect_values_by_date(means_df, "mean") == pytest.approx(expected)


def test_coalesce_merge_updates_cells_and_upsert_replaces_rows(spark):
    schema = "day INT, a INT, b INT"
    stored_df = spark.createDataFrame([(1, 1, 2), (2, 3, 4)], schema)
    updates_df = spark.createDataFrame([(2, None, 9), (3, 5, 6)], schema)
    coalesced_df = coalesce_merge(stored_df, updates_df, ["day"])
    assert sorted(coalesced_df.collect()) == [
        (1, 1, 2, "stored"),
        (2, 3, 9, "mixed"),
        (3, 5, 6, "new"),
    ]
    upserted_df = upsert(stored_df, updates_df, ["day"])
    assert sorted(upserted_df.collect()) == [
        (1, 1, 2, "kept"),
        (2, None, 9, "updated"),
        (3, 5, 6, "inserted"),
    ]


@pytest.mark.parametrize(
    "buckets",
    [wanted.HASH_BUCKETS, 1],
    ids=["selective prefilter", "saturated prefilter"],
)
def test_revisions_match_brute_force(spark, monkeypatch, buckets):
    monkeypatch.setattr(wanted, "HASH_BUCKETS", buckets)
    rng = random.Random(1)
    fetches = [
        (
            code,
            month,
            rng.choice([1.0, 1.0, 1.0, 2.0, None, math.nan]),
            EARLIER_FETCH_TIME + timedelta(minutes=25 * poll),
        )
        for code, poll_count in (("busy", 150), ("quiet", 2))
        for month in make_month_starts(2)
        for poll in range(poll_count)
    ]
    histories = defaultdict(list)
    for code, month, value, fetched_at in fetches:
        if value in (1.0, 2.0):
            histories[code, month].append((value, fetched_at))
    expected = []
    for point_key, history in histories.items():
        (first, _), (last, _) = history[0], history[-1]
        if revision_times := [
            fetched_at
            for (previous, _), (value, fetched_at) in zip(history, history[1:])
            if value != previous
        ]:
            expected.append(
                (
                    *point_key,
                    len(revision_times),
                    first,
                    last,
                    last - first,
                    revision_times[-1],
                )
            )

    revised_df = find_revised_points(create_points_df(spark, fetches + fetches[::3]))
    assert_same_rows(collect_sorted_rows(revised_df), expected)


def test_seasonal_fit_matches_least_squares_and_excludes_latest_value(spark):
    rng = np.random.default_rng(3)
    days = make_month_starts(61)
    design = np.array(
        [
            [day.year * 12 + day.month, *(day.month == month for month in range(1, 13))]
            for day in days
        ]
    )
    true_values = design @ np.array([0.5, *rng.normal(-12_000, 9, 12)])
    values = true_values + rng.normal(0, 1, len(days))
    anomalous_values = [*values[:-1], values[-1] + 40]
    rows = make_monthly_points("calm", values.tolist()) + make_monthly_points(
        "shocked", list(map(float, anomalous_values))
    )
    rows += make_monthly_points("short", [1.0] * 24) + make_monthly_points(
        "exact", true_values.tolist()
    )

    scores = {
        row.series_code: row
        for row in score_latest_anomaly(create_points_df(spark, rows)).collect()
    }
    weights = np.linalg.lstsq(design[:-1], values[:-1])[0]
    assert scores.keys() == {"calm", "shocked", "exact"}
    assert scores["calm"].expected == pytest.approx(design[-1] @ weights)
    assert scores["calm"].rmse == pytest.approx(
        np.sqrt(np.mean((values - design @ weights)[:-1] ** 2))
    )
    assert scores["shocked"].expected == pytest.approx(scores["calm"].expected)
    assert abs(scores["calm"].surprise) < 4 < 30 < scores["shocked"].surprise
    assert scores["exact"].surprise is None


def test_coverage_estimates_are_close_to_exact_counts(spark):
    codes_by_fetch = {
        datetime(2025, 3, 31, 23): range(0, 900),
        datetime(2025, 4, 1): range(3),
        RUN_DAY_FETCH_TIME: range(1, 6000),
    }
    rows = [
        (f"s{n}", month, None, fetched_at)
        for fetched_at, codes in codes_by_fetch.items()
        for n in codes
        for month in make_month_starts(2) * 2
    ]
    coverage = sorted(estimate_fetch_coverage(create_points_df(spark, rows)).collect())
    assert [row.row_count for row in coverage] == [3600, 12, 23_996]
    estimates = [count for row in coverage for count in row[2:]]
    assert estimates == pytest.approx(
        [900, 1800, 900, 3, 6, 3, 5999, 11_998, 6000], rel=0.05
    )


def test_quantile_band_rank_error_is_within_one_percent(spark):
    count = 20_000
    ranks = random.Random(2).sample(range(1, count + 1), count)
    rows = [(f"a{rank}", RUN_DAY, float(rank), None, math.nan, None) for rank in ranks]
    rows += [("odd", RUN_DAY, -math.inf, None, None, None)]
    (band,) = compute_quantile_bands(
        spark.createDataFrame(rows, SCHEMAS["fuel_gap"])
    ).collect()
    assert (band.fuel, band.area_count) == ("diesel_pct", count)
    assert [band.p05, band.p50, band.p95] == pytest.approx(
        [0.05 * count, 0.5 * count, 0.95 * count], abs=0.01 * count
    )


class TestCustomQuery:
    @pytest.fixture
    def history(self, spark):
        rows = [
            ("a", RUN_DAY, 1.0, 1.0, 1.0, 1.0),
            ("b", RUN_DAY, 0.0, math.nan, 2.0, 2.0),
        ]
        return spark.createDataFrame(rows, SCHEMAS["fuel_gap"])

    def test_default_query_returns_complete_rows(self, history):
        assert collect_sorted_rows(query_history(history), "area") == [("a",)]

    def test_drops_result_rows_with_nulls(self, history):
        statement = "WITH g AS (SELECT area || '{x}' AS name, diesel_brl FROM fuel_gap) SELECT * FROM g;"
        assert collect_sorted_rows(query_history(history, statement)) == [("a{x}", 1.0)]

    @pytest.mark.parametrize(
        "statement",
        [
            "SELECT nothing FROM fuel_gap",
            "DROP TABLE fuel_gap",
            "SELECT raise_error(area) FROM fuel_gap",
        ],
    )
    def test_failed_query_is_logged_and_returns_no_rows(
        self, history, statement, caplog
    ):
        assert query_history(history, statement).collect() == []
        assert "The statement on the fuel history failed" in caplog.text
