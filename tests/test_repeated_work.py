"""Tests that jobs avoid redundant reads and recomputation, even with malformed input."""

from __future__ import annotations

from datetime import date

import pytest

from releasedesk.plans import release_run
from releasedesk.plans.outputs import OutputStore
from releasedesk.plans.publishers.vehicle import VehiclePublisher
from releasedesk.sources.landing import Landing
from releasedesk.sources.vehicle import build_workbook_frames
from tests import landed
from tests.landed import (
    LAST_MONTH,
    RUN_DAY_FETCH_TIME,
    RUN_DAY,
    add_row_ids,
    write_landing,
)
from tests.support import collect_sorted_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on the named callable and return a list that collects the arguments of each subsequent call."""

    def spy(*args):
        calls.append(args)
        return original(*args)

    calls, original = [], getattr(target, name)
    monkeypatch.setattr(target, name, spy)
    return calls


def make_vehicle_publisher(
    spark, path, workbook_areas, logged_indicators=()
) -> VehiclePublisher:
    """Build a publisher with three areas due for release on RUN_DAY, one of which has a null name."""
    home_page = landed.vehicle_home(f"{RUN_DAY:%d/%m/%Y}")
    pages = []
    for area in ("Sul", "Norte", None):
        links_page = landed.vehicle_links((landed.WORKBOOK_LINK_TEXT, str(area)))
        pages += [
            ("vehicle_home", area, RUN_DAY_FETCH_TIME, home_page),
            ("vehicle_links", area, RUN_DAY_FETCH_TIME, links_page),
        ]
    sheet_rows = [
        row
        for area in workbook_areas
        for row in landed.make_workbook_rows(area, {str(LAST_MONTH): range(1, 6)})
    ]
    log_rows = [(RUN_DAY, "vehicle", name, True) for name in logged_indicators]
    data_dir = write_landing(
        path,
        site_pages=add_row_ids(pages),
        vehicle_sheets=sheet_rows,
        publication_log=log_rows,
    )
    return VehiclePublisher(Landing(spark, data_dir), RUN_DAY)


@pytest.mark.parametrize(("areas", "charted"), [(["Sul"], 0), (["Norte", "Sul"], 1)])
def test_resumed_run_builds_charts_only_if_a_report_is_new(
    spark, folder, tmp_path, monkeypatch, areas, charted
):
    def fail_delivery(posts_df):
        raise InterruptedError

    outputs = OutputStore(folder)
    with pytest.raises(InterruptedError):
        release_run.run_publishers(
            [make_vehicle_publisher(spark, tmp_path / "early", ["Sul"])],
            outputs,
            fail_delivery,
        )
    chart_calls = record_calls(monkeypatch, release_run, "chart_points")
    pending_post_calls = record_calls(monkeypatch, release_run, "_waiting_posts")
    publisher = make_vehicle_publisher(spark, tmp_path / "late", areas)
    for _ in range(2):
        release_run.run_publishers([publisher], outputs)

    names = [f"{area}/veiculos" for area in areas]
    assert collect_sorted_rows(outputs.reconcile(RUN_DAY)) == [
        (name, 1, 1) for name in names
    ]
    assert collect_sorted_rows(
        outputs.chart_points.read().groupBy("indicator").count()
    ) == [(name, 4) for name in names]
    assert (len(chart_calls), len(pending_post_calls)) == (charted, 1)


def test_indicators_are_joined_to_log_once_before_loading_data(
    spark, folder, tmp_path, monkeypatch
):
    publisher = make_vehicle_publisher(
        spark, tmp_path / "landed", ["Norte", "Sul"], ["Sul/veiculos", None] * 2
    )
    load_calls = record_calls(monkeypatch, VehiclePublisher, "loaded")
    result = release_run.run_publishers([publisher], OutputStore(folder))
    expected = [
        (None, "error"),
        ("Norte/veiculos", "published"),
        ("Sul/veiculos", "already"),
    ]
    assert collect_sorted_rows(result.recorded, "indicator", "status") == expected
    assert [
        "Join" in get_physical_plan(indicators_df) for _, indicators_df in load_calls
    ] == [False]


def test_workbook_headers_and_months_are_read_in_one_scan(spark, tmp_path):
    def make_workbook(url, values_by_month, label=" A "):
        return landed.make_workbook_rows(
            url,
            {month: [value] * 5 for month, value in values_by_month.items()},
            [label, *[None] * 4],
        )

    # Synthetic workbooks; all but the first are deliberately malformed.
    march = {"2025-03-01": 1}
    sheet_rows = (
        make_workbook(
            "landed twice",
            {"2025-02-01": 2, "2025-03-01": 3, "Total": 9, "2025-03-01 00:00:00": 4},
        )
        * 2
    )
    sheet_rows += make_workbook("two headers", march) + make_workbook(
        "two headers", march, "B"
    )
    sheet_rows += (
        make_workbook(None, march)
        + make_workbook("no month", {"Total": 9})
        + make_workbook("no name", march, " ")
    )
    sheet_rows += make_workbook("no header", march)[2:] + [
        ("landed twice", None, "2025-01-01", *"123456")
    ]
    frames_df = build_workbook_frames(
        Landing(spark, write_landing(tmp_path, vehicle_sheets=sheet_rows))[
            "vehicle_sheets"
        ]
    )
    assert collect_sorted_rows(
        frames_df, "sheet_url", "dates", "series.label", "series.obs_values"
    ) == [
        ("landed twice", [LAST_MONTH, date(2025, 2, 1)], ["A"], [[4.0, 2.0]]),
        ("two headers", [LAST_MONTH], ["A"], [[1.0]]),
        ("two headers", [LAST_MONTH], ["B"], [[1.0]]),
    ]
    assert get_physical_plan(frames_df).count("FileScan") == 1
