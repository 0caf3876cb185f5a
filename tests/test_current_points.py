"""Test that current points are shuffled to their series' salt buckets as one row per year."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import pytest

from releasedesk.operators.latest import get_current_points
from releasedesk.operators.skew import KeySalter
from releasedesk.sources.bank import build_bank_frames
from releasedesk.sources.landing import SCHEMAS, Landing
from tests.landed import (
    EARLIER_FETCH_TIME,
    LAST_MONTH,
    RUN_DAY_FETCH_TIME,
    make_monthly_points,
    add_row_ids,
    write_landing,
)
from tests.support import collect_sorted_rows

DAILY_DATES = [date(2023, 12, 25) + timedelta(days=offset) for offset in range(380)]
# Synthetic rows, some deliberately malformed.
EDGE_CASE_POINTS = [
    *(
        ("daily", day, float(day.toordinal()), EARLIER_FETCH_TIME)
        for day in DAILY_DATES
    ),
    *(("daily", day, -1.0, RUN_DAY_FETCH_TIME) for day in DAILY_DATES[::7]),
    *make_monthly_points("revised", [1.0, 2.0, 3.0, 4.0, 5.0], at=EARLIER_FETCH_TIME)
    * 2,
    *make_monthly_points("revised", [None, float("nan"), 6.0]) * 2,
    ("revised", None, 7.0, RUN_DAY_FETCH_TIME),
    ("revised", LAST_MONTH, 8.0, None),
    ("untimed", LAST_MONTH, 9.0, None),
    (None, LAST_MONTH, 10.0, RUN_DAY_FETCH_TIME),
    (None, None, None, None),
]


def iter_shuffle_row_counts(plan) -> Iterator[int]:
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    for index in range(plan.children().size()):
        yield from iter_shuffle_row_counts(plan.children().apply(index))


@pytest.mark.parametrize("rows", [EDGE_CASE_POINTS, []], ids=["odd", "empty"])
def test_each_salt_bucket_matches_unsalted_current_points(spark, rows):
    points_df = spark.createDataFrame(rows, SCHEMAS["series_points"])
    salter = KeySalter(
        spark.createDataFrame([("revised",)] * 5, "series_code STRING"),
        ["series_code"],
        lane_rows=2,
    )
    assert collect_sorted_rows(
        get_current_points(points_df, salter)
    ) == collect_sorted_rows(salter.copy(get_current_points(points_df)))


def test_bank_frames_shuffle_one_row_per_series_and_year(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    values = [float(i) for i in range(120)]
    points = [
        row
        for code in "ab"
        for row in make_monthly_points(code, values, last=date(2024, 12, 1))
    ]
    entry = ("e", "i", "s", ["a", "b"], ["A", "B"], 1.0, False, "lines", "rates")
    landing = Landing(
        session,
        write_landing(
            tmp_path, bank_catalog=add_row_ids([entry]), series_points=points
        ),
    )
    frames_df = build_bank_frames(landing["bank_catalog"], landing["series_points"])
    (frame_row,) = frames_df.collect()
    assert [series.obs_values for series in frame_row.series] == [values[::-1]] * 2
    assert (
        max(iter_shuffle_row_counts(frames_df._jdf.queryExecution().executedPlan()))
        == 2 * 10
    )
