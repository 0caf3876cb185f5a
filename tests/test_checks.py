"""Test the data quality checks on documents and values against known results. Pages and payloads are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from releasedesk.queries import checks
from tests import landed
from tests.landed import (
    EARLIER_FETCH_TIME,
    LAST_MONTH,
    RUN_DAY_FETCH_TIME,
    make_monthly_points,
    add_row_ids,
    write_landing,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_reports_outage_when_latest_fetch_is_invalid(spark, tmp_path):
    fetches = [
        ("healed", EARLIER_FETCH_TIME, None),
        ("healed", RUN_DAY_FETCH_TIME, "[]"),
        ("cut off", EARLIER_FETCH_TIME, "[]"),
        ("cut off", RUN_DAY_FETCH_TIME, "[]"),
        ("cut off", RUN_DAY_FETCH_TIME, '[{"V": '),
        ("never read", RUN_DAY_FETCH_TIME, ""),
    ]
    outages_df = checks.landed_document_outages(
        spark, write_landing(tmp_path, stats_payloads=add_row_ids(fetches))
    )
    assert collect_sorted_rows(
        outages_df, "document", "reason", "last_good_at", "fetches", "bad_fetches"
    ) == [
        ("cut off", "bad_json", RUN_DAY_FETCH_TIME, 3, 1),
        ("never read", "empty", None, 1, 1),
    ]


def test_unbalanced_totals_ignores_rounding_and_rows_with_missing_values(
    spark, tmp_path
):
    entry = (
        "e",
        "Crédito",
        "s",
        list("tab"),
        ["Total", "Livre", "Direcionado"],
        None,
        False,
        "funding",
        "credit",
    )
    points = [
        *make_monthly_points("t", [100.0, 100.0, 100.0, 0.0]),
        *make_monthly_points("a", [60.0, math.nan, 60.0, 1.0]),
        *make_monthly_points("b", [40.1, 40.0, 50.0, 1.0]),
    ]
    data_dir = write_landing(
        tmp_path, bank_catalog=add_row_ids([entry]), series_points=points * 2
    )
    assert_same_rows(
        collect_sorted_rows(
            checks.unbalanced_totals(spark, data_dir),
            "obs_date",
            "component_sum",
            "gap_pct",
        ),
        [(date(2025, 2, 1), 110.0, 10.0), (LAST_MONTH, 2.0, None)],
    )


def test_reports_revision_when_value_changes_after_publication_date(spark, tmp_path):
    end_of_day = datetime(2025, 4, 10, 23, 59)
    fetch_times = (
        end_of_day - timedelta(hours=9),
        end_of_day,
        end_of_day + timedelta(minutes=1),
        RUN_DAY_FETCH_TIME,
    )
    values_by_series = {
        "revised": [1.0, 2.0, 3.0],
        "withdrawn": [1.0, 1.0, math.nan],
        "came back": [1.0, 1.0, 5.0, 1.0],
        "same day": [1.0, 2.0],
        "late": [None, None, 4.0],
    }
    entries = [
        ("Nota", name, "s", [*values_by_series, "revised"], [], 1.0, False, None, None)
        for name in ("logged", "missed")
    ]
    calendar = landed.bank_calendar(("Nota", "2025-04-10", "março de 2025"))
    data_dir = write_landing(
        tmp_path,
        bank_catalog=add_row_ids(entries),
        site_pages=add_row_ids(
            [("bank_calendar", "Sul", RUN_DAY_FETCH_TIME, calendar)]
        ),
        series_points=[
            (code, LAST_MONTH, *fetch)
            for code, values in values_by_series.items()
            for fetch in zip(values, fetch_times)
        ],
        publication_log=[(end_of_day.date(), "bank", "logged", True)] * 2
        + [(RUN_DAY_FETCH_TIME.date(), "bank", "missed", True)],
    )
    revised_df = checks.bank_revised_publications(spark, data_dir)
    assert collect_sorted_rows(
        revised_df, "indicator", "series_code", "published_value", "current_value"
    ) == [
        ("logged", "revised", 2.0, 3.0),
        ("logged", "withdrawn", 1.0, None),
    ]
