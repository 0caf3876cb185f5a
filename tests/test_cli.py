"""Test the CLI in-process, using the shared test SparkSession."""

from __future__ import annotations

import pytest

from releasedesk.cli import main
from releasedesk.plans.outputs import OutputStore
from releasedesk.queries import sql
from tests.landed import RUN_DAY, make_monthly_points, write_table
from tests.support import assert_matches_sql, collect_sorted_rows


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "\nseries_month_sums: Every series summed by calendar month"
        in capsys.readouterr().out
    )


def test_query_uses_day_option_and_saves_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "saved")
    assert (
        main(
            [
                "query",
                "series_freshness",
                "--input",
                odd_dir,
                "--day",
                str(RUN_DAY),
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path),
        sql.build_statement("series_freshness"),
        odd_dir,
    )


def test_rejects_unknown_query(odd_dir):
    with pytest.raises(SystemExit):
        main(["query", "nothing", "--input", odd_dir])


def test_run_prints_summary_per_publisher_and_renders_charts(odd_dir, folder, capsys):
    assert (
        main(
            [
                "crime",
                "--input",
                odd_dir,
                "--output",
                folder.path,
                "--day",
                str(RUN_DAY),
                "--images",
            ]
        )
        == 0
    )
    expected_summary = "crime: 6 scheduled, 2 published, 1 already, 2 no_data, 1 stale, 0 errors, 0 not_due\n"
    assert capsys.readouterr().out == expected_summary
    assert collect_sorted_rows(OutputStore(folder).images.read(), "indicator") == [
        ("Nula/roubos",),
        ("Sul/roubos",),
    ]


def test_run_fails_when_publishers_cannot_start(folder, tmp_path, capsys):
    assert (
        main(["daily", "--input", str(tmp_path / "nowhere"), "--output", folder.path])
        == 1
    )
    assert capsys.readouterr().out.count("1 errors") == 5


def test_stream_processes_available_data_and_stops(odd_dir, folder, tmp_path):
    write_table(
        tmp_path / "inbox" / "a.parquet",
        "series_points",
        make_monthly_points("a", [1.0]),
    )
    arguments = [
        "--input",
        odd_dir,
        "--output",
        folder.path,
        "--inbox",
        str(tmp_path / "inbox"),
    ]
    assert main(["stream", "series-headlines", *arguments]) == 0
    assert (folder / "headlines").partition_values("version") == ["1"]
