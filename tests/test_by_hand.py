"""Test the schedule, catalog and fuel history audits against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from releasedesk.queries import calendars, checks, fuel, runs
from tests import landed
from tests.landed import (
    EARLIER_FETCH_TIME,
    LAST_MONTH,
    RUN_DAY_FETCH_TIME,
    RUN_DAY,
    add_row_ids,
    write_landing,
)
from tests.support import collect_sorted_rows

FEBRUARY = date(2025, 2, 1)


def april_date(day: int) -> date:
    return date(2025, 4, day)


@pytest.fixture(scope="module")
def desk(tmp_path_factory) -> str:
    """Write landing tables with a bank indicator due on 10 March and 10 April and a statistics indicator due on the run day."""
    bank_calendar = landed.bank_calendar(
        ("Nota", "2025-03-10", "fevereiro de 2025"),
        ("Nota", "2025-04-10", "março de 2025"),
    )
    stats_calendar = landed.stats_calendar(
        ("Preços", "16/04/2025", "3/2025"), ("Preços", "16/05/2025", "4/2025")
    )
    return write_landing(
        tmp_path_factory.mktemp("desk"),
        site_pages=add_row_ids(
            [
                ("bank_calendar", "Sul", RUN_DAY_FETCH_TIME, bank_calendar),
                ("stats_calendar", "Sul", RUN_DAY_FETCH_TIME, stats_calendar),
            ]
        ),
        bank_catalog=[
            (1, "Nota", "Juros", "s", ["a"], ["Total"], 1.0, False, "lines", "rates"),
            (
                2,
                "Outra",
                "Juros",
                "s",
                ["a", "b", None],
                ["x", "x"],
                1.0,
                False,
                "pie",
                "rates",
            ),
        ],
        stats_catalog=[
            (1, "Preços", "07", "1,2", "k1/d%202", "IPC", "s"),
            (2, "Preços", "08", "3", "", "IPP", "s"),
        ],
        series_points=[
            ("a", FEBRUARY, 1.0, datetime(2025, 3, 11, 0, 0)),
            ("a", LAST_MONTH, None, datetime(2025, 4, 10, 23, 59)),
        ],
        publication_log=[
            (date(2025, 3, 10), "other", "Juros", False),
            (april_date(10), "bank", "juros", True),
        ],
    )


def test_unlogged_release_needs_backfill_if_data_arrived_by_midnight(spark, desk):
    assert collect_sorted_rows(calendars.bank_release_backfill(spark, desk)) == [
        (1, date(2025, 3, 10), FEBRUARY, None, False, True, False),
        (1, april_date(10), LAST_MONTH, LAST_MONTH, True, False, True),
    ]


def test_unpublished_releases_report_days_overdue_and_last_logged_date(spark, desk):
    assert collect_sorted_rows(calendars.unpublished_releases(spark, desk)) == [
        ("bank", "Juros", april_date(10), 6, date(2025, 3, 10)),
        ("stats", "IPC", RUN_DAY, 0, None),
    ]


def test_catalog_validation_reports_every_error_per_entry(spark, desk):
    errors = [
        "list_mismatch",
        "repeated_label",
        "shared_indicator",
        "unknown_report",
        "unknown_series",
    ]
    expected = [*(("bank", 2, error) for error in errors), ("stats", 2, "incomplete")]
    assert collect_sorted_rows(checks.catalog_validation(spark, desk)) == expected


def test_stats_request_includes_table_variables_and_path(spark, desk):
    assert collect_sorted_rows(runs.daily_fetch_list(spark, desk)) == [
        ("stats", "07/1,2/k1/d%202", 1)
    ]


def test_release_is_rescheduled_only_if_date_is_replaced_in_area_calendar(
    spark, tmp_path
):
    fetches_by_area = {
        "added": ([10], [10, 24]),
        "dropped": ([10, 24], [10]),
        "moved": ([3, 10], [3, 8]),
        "new": ([], [20]),
    }
    pages = [
        (
            "bank_calendar",
            area,
            fetched_at,
            landed.bank_calendar(
                *(("Nota", str(april_date(day)), "março de 2025") for day in days)
            ),
        )
        for area, fetches in fetches_by_area.items()
        for fetched_at, days in zip((EARLIER_FETCH_TIME, RUN_DAY_FETCH_TIME), fetches)
    ]
    rescheduled_df = calendars.release_date_moves(
        spark, write_landing(tmp_path, site_pages=add_row_ids(pages))
    )
    assert collect_sorted_rows(rescheduled_df) == [
        ("bank", "moved", "Nota", LAST_MONTH, april_date(10), april_date(8), -2)
    ]


def test_adjustment_zone_streak_spans_missing_and_incomplete_days(spark, tmp_path):
    gaps = {1: -20.0, 2: None, 4: -25.0, 7: -19.9, 8: -21.0}
    history = [
        ("Sul", april_date(day), gap, 1.0, 0.0, 1.0) for day, gap in gaps.items()
    ]
    assert collect_sorted_rows(
        fuel.fuel_adjustment_zone_spells(
            spark, write_landing(tmp_path, fuel_gap=history)
        )
    ) == [
        ("Sul", "diesel_pct", april_date(1), april_date(4), 2, -25.0, False),
        ("Sul", "diesel_pct", april_date(8), april_date(8), 1, -21.0, True),
    ]


def test_correction_outside_lookback_window_is_flagged_late(spark, tmp_path):
    history = [("Sul", april_date(day), -3.0, 1.0, 2.0, 1.0) for day in (10, 11, 14)]
    bulletin_gaps = {10: "-4%", 11: "-5%", 14: "-3%"}
    pages = [
        (
            "Sul",
            april_date(day),
            RUN_DAY_FETCH_TIME,
            landed.make_fuel_bulletin(gap, "R$1", "2%", "R$1"),
        )
        for day, gap in bulletin_gaps.items()
    ]
    data_dir = write_landing(tmp_path, fuel_gap=history, fuel_pages=add_row_ids(pages))
    assert collect_sorted_rows(fuel.fuel_history_corrections(spark, data_dir)) == [
        ("Sul", april_date(10), "diesel_pct", -3.0, -4.0, True),
        ("Sul", april_date(11), "diesel_pct", -3.0, -5.0, False),
    ]
