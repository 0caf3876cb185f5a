"""Tests for release run outputs and exactly-once publishing across interruptions."""

from __future__ import annotations

import re
import shutil
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col, count_distinct, format_string

from releasedesk.plans.daily_run import run_daily, summarise_run
from releasedesk.plans.outputs import OutputStore
from releasedesk.plans.publishers.bank import BankPublisher
from releasedesk.plans.publishers.crime import CrimePublisher
from releasedesk.plans.publishers.fuel import FuelPublisher
from releasedesk.plans.release_run import run_publishers
from releasedesk.plans.reports import bank
from releasedesk.plans.reports.figures import labelled
from releasedesk.queries import charts, reports, runs, sql
from releasedesk.sources.fuel import BULLETIN_KEY, FIGURE_COLUMNS
from releasedesk.sources.landing import SCHEMAS, Landing
from releasedesk.storage.daily import DailyTable
from releasedesk.storage.folder import Folder
from releasedesk.storage.publication_log import PublicationLog
from releasedesk.storage.versioned import CsvSnapshot, KeyedTable
from tests import landed
from tests.landed import RUN_DAY_FETCH_TIME, RUN_DAY, add_row_ids, write_landing
from tests.odd_landing import CONFLICTING_NAME
from tests.support import (
    assert_same_rows,
    read_data_files,
    collect_sorted_rows,
    run_sql,
)


class SimulatedCrash(Exception):
    """Raised to simulate a run being killed."""


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory):
    """Return the outputs, result and delivered indicators of an uninterrupted daily run."""
    path = str(tmp_path_factory.mktemp("daily"))
    delivered = []
    result = run_daily(
        spark,
        odd_dir,
        path,
        RUN_DAY,
        lambda posts_df: delivered.extend(collect_sorted_rows(posts_df, "indicator")),
    )
    return OutputStore(Folder(spark, path)), result, delivered


def test_each_publication_has_one_report_one_delivery_and_one_log_row(
    odd_dir, finished
):
    outputs, _, delivered = finished
    published_sql = f"SELECT publisher, indicator FROM ({sql.build_statement('shared_log_outcomes')}) WHERE status = 'published'"
    expected = sorted(run_sql(odd_dir, published_sql)[1])
    assert {publisher for publisher, _ in expected} == {
        "survey",
        "stats",
        "bank",
        "fuel",
        "vehicle",
    }
    assert (
        collect_sorted_rows(outputs.reports.read(), "publisher", "indicator")
        == expected
    )
    assert delivered == sorted((indicator,) for _, indicator in expected)
    existing_log_rows = run_sql(odd_dir, "FROM publication_log")[1]
    assert_same_rows(
        collect_sorted_rows(outputs.log.read_all()),
        existing_log_rows + [(RUN_DAY, *key, True) for key in expected],
    )


def test_conflicting_indicator_name_is_published_by_first_publisher_only(finished):
    _, result, _ = finished
    statuses = {
        publisher: collect_sorted_rows(
            result.outcomes[publisher].filter(col("indicator") == CONFLICTING_NAME),
            "entry_id",
            "status",
        )
        for publisher in ("survey", "stats", "bank")
    }
    assert [[status for _, status in rows] for rows in statuses.values()] == [
        ["published", "already"],
        ["already"],
        ["already"],
    ]


def test_only_published_outcomes_have_a_body(finished):
    for outcomes_df in finished[1].outcomes.values():
        for status, body in collect_sorted_rows(outcomes_df, "status", "body"):
            assert (body is not None) == (status == "published")


def test_chart_points_cover_lookback_window_of_each_chart_kind(finished):
    points_df = finished[0].chart_points.read()
    date_counts = dict(
        collect_sorted_rows(
            points_df.groupBy("indicator").agg(count_distinct("obs_date"))
        )
    )
    expected = {
        "Fiscal": 13,
        "Atividade": 13,
        "Externo <&>": 24,
        "Moeda": 7,
        "Crédito": 13,
        "Juros": 61,
    }
    expected |= {
        CONFLICTING_NAME: 60,
        "Inflação": 13,
        "Sul/veiculos": 12,
        "Curta/diesel_pct": 7,
    }
    assert {name: date_counts[name] for name in expected} == expected
    assert (
        max(
            Counter(
                collect_sorted_rows(
                    points_df, "indicator", "panel", "series_no", "obs_date"
                )
            ).values()
        )
        == 1
    )


def test_fuel_history_upserts_bulletins_for_crawled_areas(odd_dir, finished):
    outputs = finished[0]
    columns = ", ".join([*BULLETIN_KEY, *FIGURE_COLUMNS])
    crawled_filter = "area IN ('Sul', 'Curta', 'Parada', 'Metade', 'Nova')"
    history_sql = f"""
        SELECT {columns} FROM ({sql.build_statement("fuel_late_window_upsert")}) WHERE {crawled_filter}
        UNION ALL SELECT {columns} FROM ({sql.build_statement("clean_fuel_days")}) WHERE NOT {crawled_filter}
    """
    assert_same_rows(
        collect_sorted_rows(outputs.fuel_history.read().drop("action")),
        run_sql(odd_dir, history_sql)[1],
    )

    snapshot_df = CsvSnapshot(
        outputs.folder / "fuel_snapshot", SCHEMAS["fuel_gap"]
    ).read()
    snapshot_sql = f"SELECT {columns} FROM ({sql.build_statement('fuel_combined_history')}) WHERE {crawled_filter} AND area != 'Parada'"
    assert_same_rows(
        collect_sorted_rows(snapshot_df), run_sql(odd_dir, snapshot_sql)[1]
    )


def test_rerun_publishes_nothing_and_only_appends_outcomes(spark, odd_dir, finished):
    folder = finished[0].folder
    files_before = read_data_files(folder.path)
    summary_df = summarise_run(spark, run_daily(spark, odd_dir, folder.path, RUN_DAY))
    assert {row.published for row in summary_df.collect()} == {0}
    assert read_data_files(folder.path) == files_before | read_data_files(
        (folder / f"outcomes/log_day={RUN_DAY}/run_no=2").path
    )
    outcomes_df = finished[0].outcomes.read()
    assert collect_sorted_rows(
        outcomes_df.filter("run_no = 1").drop("log_day", "run_no")
    ) == collect_sorted_rows(finished[1].recorded)
    assert outcomes_df.count() == 2 * finished[1].recorded.count()


@pytest.mark.parametrize(
    ("table", "write", "earlier_writes"),
    [
        (DailyTable, "append_day", 0),
        (DailyTable, "append_day", 1),
        (KeyedTable, "merge", 0),
        (PublicationLog, "record", 0),
    ],
    ids=[
        "before the chart points",
        "before the reports",
        "before the history",
        "before the log",
    ],
)
def test_interrupted_run_completes_on_restart(
    spark, odd_dir, finished, folder, monkeypatch, table, write, earlier_writes
):
    def run_fuel():
        run_publishers(
            [FuelPublisher(Landing(spark, odd_dir), RUN_DAY)], OutputStore(folder)
        )

    def write_or_crash(*args):
        if len(completed_writes) == earlier_writes:
            raise SimulatedCrash
        completed_writes.append(original_write(*args))

    original_write = getattr(table, write)
    completed_writes = []
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, write, write_or_crash)
        run_fuel()
    run_fuel()

    def collect_fuel_rows(outputs):
        output_dfs = (
            outputs.reports.read(),
            outputs.chart_points.read(),
            outputs.log.read_all(),
        )
        return [
            collect_sorted_rows(df.filter("publisher = 'fuel'")) for df in output_dfs
        ]

    for resumed_rows, baseline_rows in zip(
        collect_fuel_rows(OutputStore(folder)), collect_fuel_rows(finished[0])
    ):
        assert_same_rows(resumed_rows, baseline_rows)
    assert_same_rows(
        collect_sorted_rows(OutputStore(folder).fuel_history.read()),
        collect_sorted_rows(finished[0].fuel_history.read()),
    )


def test_resumed_run_skips_loading_data_for_stored_reports(
    spark, odd_dir, finished, folder, monkeypatch
):
    def fail_delivery(posts_df):
        raise SimulatedCrash

    def spy_loaded(publisher, indicators_df):
        requested_indicators.append(
            {name for (name,) in collect_sorted_rows(indicators_df, "indicator")}
        )
        return original_loaded(publisher, indicators_df)

    requested_indicators = []
    original_loaded = BankPublisher.loaded
    monkeypatch.setattr(BankPublisher, "loaded", spy_loaded)
    with pytest.raises(SimulatedCrash):
        run_daily(spark, odd_dir, folder.path, RUN_DAY, fail_delivery)
    resumed_result = run_daily(spark, odd_dir, folder.path, RUN_DAY)
    assert {"Moeda", "Juros"} <= requested_indicators[0] - requested_indicators[1]

    outputs, baseline_result, _ = finished
    assert collect_sorted_rows(resumed_result.recorded) == collect_sorted_rows(
        baseline_result.recorded
    )
    assert collect_sorted_rows(
        OutputStore(folder).reports.read()
    ) == collect_sorted_rows(outputs.reports.read())
    assert collect_sorted_rows(
        OutputStore(folder).log.read_all()
    ) == collect_sorted_rows(outputs.log.read_all())
    assert_same_rows(
        collect_sorted_rows(OutputStore(folder).chart_points.read()),
        collect_sorted_rows(outputs.chart_points.read()),
    )


def test_undelivered_post_stays_unlogged_and_is_retried(
    spark, odd_dir, finished, folder
):
    def run_fuel(deliver):
        run_publishers([publisher], outputs, deliver)
        return collect_sorted_rows(outputs.reconcile(RUN_DAY).filter("report_rows > 0"))

    publisher = FuelPublisher(Landing(spark, odd_dir), RUN_DAY)
    outputs = OutputStore(folder)
    undelivered_name = "Curta/diesel_pct"
    retried = []
    names = [
        name
        for (name,) in collect_sorted_rows(
            finished[0].reports.read().filter("publisher = 'fuel'"), "indicator"
        )
    ]
    first_run_rows = run_fuel(
        lambda posts_df: posts_df.filter(col("indicator") != undelivered_name)
    )
    second_run_rows = run_fuel(
        lambda posts_df: retried.extend(collect_sorted_rows(posts_df, "indicator"))
    )
    assert first_run_rows == [
        (name, int(name != undelivered_name), 1) for name in names
    ]
    assert retried == [(undelivered_name,)]
    assert second_run_rows == [(name, 1, 1) for name in names]


def test_unreadable_table_fails_only_its_own_publisher(
    spark, odd_dir, finished, tmp_path
):
    corrupt_dir = shutil.copytree(odd_dir, tmp_path / "broken")
    # Synthetic, deliberately corrupt file.
    Path(corrupt_dir, "series_points.parquet").write_text("not Parquet")
    result = run_daily(spark, str(corrupt_dir), str(tmp_path / "output"), RUN_DAY)
    summary, baseline_summary = (
        {row.publisher: row for row in summarise_run(spark, run_result).collect()}
        for run_result in (result, finished[1])
    )
    assert list(result.failures) == ["bank"]
    assert (summary.pop("bank").errors, baseline_summary.pop("bank").errors) == (1, 1)
    assert summary == baseline_summary


def test_empty_input_produces_five_zero_summaries_and_empty_log_partition(
    spark, folder, tmp_path
):
    summary_df = runs.daily_release_run(
        spark, write_landing(tmp_path / "empty"), RUN_DAY, folder.path
    )
    assert [row[1:] for row in summary_df.collect()] == [(0,) * 7] * 5
    assert OutputStore(folder).log.day_folder(RUN_DAY).exists()


def test_next_day_run_extends_stored_history(spark, folder, tmp_path):
    def run_for_day(day, gap):
        listing = (
            "fuel_listing",
            "Sul",
            RUN_DAY_FETCH_TIME,
            landed.fuel_listing(f"{day:%d/%m/%Y}"),
        )
        page = (
            "Sul",
            day,
            RUN_DAY_FETCH_TIME,
            landed.make_fuel_bulletin(f"{gap}%", "R$1", "2%", "R$1"),
        )
        data_dir = write_landing(
            tmp_path / str(day),
            site_pages=add_row_ids([listing]),
            fuel_pages=add_row_ids([page]),
        )
        return collect_sorted_rows(
            runs.fuel_gap_run(spark, data_dir, day, folder.path),
            "fuel",
            "gap_pct",
            "status",
        )[0]

    next_day = RUN_DAY + timedelta(days=1)
    assert run_for_day(RUN_DAY, -3) == ("diesel_pct", -3.0, "published")
    assert run_for_day(next_day, -4) == ("diesel_pct", -4.0, "published")
    points_df = (
        OutputStore(folder)
        .chart_points.read([next_day])
        .filter("indicator = 'Sul/diesel_pct'")
    )
    assert collect_sorted_rows(points_df, "obs_date", "obs_value") == [
        (RUN_DAY, -3.0),
        (next_day, -4.0),
    ]


def test_robbery_report_is_published_once_a_month_and_january_uses_december_data(
    spark, folder, tmp_path
):
    body = landed.make_crime_payload((landed.ROBBERY, range(1, 13)))
    payloads = [
        ("Sul", *scope, 2024, datetime(2025, 1, 9), body)
        for scope in (("ESTADO", 0), ("REGIÃO", 1))
    ]
    data_dir = write_landing(tmp_path / "landed", crime_payloads=add_row_ids(payloads))
    days = date(2025, 1, 10), date(2025, 1, 31), date(2025, 2, 1)
    statuses = [
        runs.crime_release_run(spark, data_dir, day, folder.path).first().status
        for day in days
    ]
    assert statuses == ["published", "already", "stale"]
    assert OutputStore(folder).chart_points.read().count() == 24


def test_truncated_log_file_is_ignored_and_edited_file_still_prevents_republishing(
    spark, odd_dir, folder
):
    log = OutputStore(folder).log
    log.day_folder(date(2025, 4, 2)).write_text(
        "edited.csv", "publisher,indicator,posted\r\ncrime,Sul/roubos,true\r\n"
    )
    # Synthetic, deliberately truncated file.
    log.day_folder(RUN_DAY).write_text(
        "cut.csv", "publisher,indicator,posted\ncrime,Nula/roubos,true\ncrime,Nor"
    )
    statuses = dict(
        collect_sorted_rows(
            runs.crime_release_run(spark, odd_dir, RUN_DAY, folder.path),
            "area",
            "status",
        )
    )
    assert (statuses["Sul"], statuses["Nula"]) == ("already", "published")
    areas = {
        row.request.split("/")[0]
        for row in runs.crime_fetch_list(spark, odd_dir, RUN_DAY, folder.path).collect()
    }
    assert areas == {
        area for area, status in statuses.items() if status in ("no_data", "stale")
    }


def test_fetch_list_excludes_published_indicators(spark, odd_dir, finished):
    def get_bulletin_requests(output_dir):
        return collect_sorted_rows(
            runs.daily_fetch_list(spark, odd_dir, RUN_DAY, output_dir).filter(
                "request LIKE 'Curta/%'"
            )
        )

    assert get_bulletin_requests(None) == [
        ("fuel", f"Curta/2025-04-{day}", 2) for day in (11, 14, 15, 16)
    ]
    assert get_bulletin_requests(finished[0].folder.path) == []


def test_vehicle_and_credit_posts_state_direction_of_each_change(finished):
    bodies = dict(collect_sorted_rows(finished[0].reports.read(), "indicator", "body"))
    assert (
        len(re.findall(r"alta de \+|queda de (?:-|N/A)", bodies["Sul/veiculos"])) == 10
    )
    assert len(re.findall(r"Alta de \+|Baixa de ", bodies["Crédito"])) == 4


def test_extreme_outlier_does_not_drop_charts_or_points(spark, folder, tmp_path):
    # Synthetic data with a deliberately extreme outlier.
    gaps = {"Sul": "99999999999%", "Norte": "-3%"}
    listings = [
        (
            "fuel_listing",
            area,
            RUN_DAY_FETCH_TIME,
            landed.fuel_listing(f"{RUN_DAY:%d/%m/%Y}"),
        )
        for area in gaps
    ]
    pages = [
        (
            area,
            RUN_DAY,
            RUN_DAY_FETCH_TIME,
            landed.make_fuel_bulletin(gap, "R$1", "2%", "R$1"),
        )
        for area, gap in gaps.items()
    ]
    history = [
        (area, day, 1.0, 1.0, 1.0, 1.0)
        for area in gaps
        for day in landed.make_weekdays(3)[:2]
    ]
    data_dir = write_landing(
        tmp_path,
        site_pages=add_row_ids(listings),
        fuel_pages=add_row_ids(pages),
        fuel_gap=history,
    )
    for images_df in (
        runs.daily_outbox(spark, data_dir, RUN_DAY, folder.path),
        charts.chart_images(spark, data_dir),
    ):
        lines = [
            ElementTree.fromstring(row.image).find(".//{*}path")
            for row in images_df.collect()
        ]
        assert [len(re.findall("[ML]", line.get("d"))) for line in lines] == [3] * 4


def test_monthly_and_daily_publishers_cannot_share_a_run(spark, odd_dir, folder):
    landing = Landing(spark, odd_dir)
    with pytest.raises(ValueError, match="how often"):
        run_publishers(
            [FuelPublisher(landing, RUN_DAY), CrimePublisher(landing, RUN_DAY)],
            OutputStore(folder),
        )


def test_caller_can_register_custom_report_kind(spark, folder, tmp_path):
    def build_level_report():
        level = labelled("Nível")["value"]
        return bank.ReportSpec(
            "🧪", headline=level, text=format_string("Nível: %.1f", level)
        )

    kinds = ("level", "percent", "other", None)
    entries = [
        ("e", f"Índice {kind}", "s", ["a"], ["Nível"], 2.0, False, "paired", kind)
        for kind in kinds
    ]
    points = landed.make_monthly_points("a", [1.0, 4.0])
    data_dir = write_landing(
        tmp_path / "landed", bank_catalog=add_row_ids(entries), series_points=points
    )
    reports_df = reports.reports_table_build(
        spark, data_dir, {**bank.REPORT_KINDS, "level": build_level_report}, folder.path
    )

    (_, level, level_body), (_, percent, percent_body) = collect_sorted_rows(
        reports_df, "entry_id", "headline", "body"
    )
    assert (level, level_body) == (
        8.0,
        "🧪 Índice level, referência 03/2025\n\nNível: 8.0\n\nFonte: banco central",
    )
    assert percent is None and percent_body.count("N/A") == 2
    assert collect_sorted_rows(
        bank.unknown_kinds_snapshot(folder / "unknown_kinds").read(), "entry_id"
    ) == [(3,), (4,)]
