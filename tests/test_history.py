"""Tests for point versioning and the observation change feed with duplicates, late data and interrupted runs."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from releasedesk.operators import revisions
from releasedesk.operators.revisions import find_revised_points
from releasedesk.plans.observations import ChangeFeed
from releasedesk.plans.series_store import VintageHistory
from releasedesk.queries import documents, sql
from releasedesk.sources.landing import SCHEMAS, Landing
from releasedesk.storage import scratch
from releasedesk.storage.files import no_rows
from releasedesk.storage.versioned import PartitionedTable
from tests.landed import (
    EARLIER_FETCH_TIME,
    LAST_MONTH,
    RUN_DAY_FETCH_TIME,
    RUN_DAY,
    make_monthly_points,
    make_month_starts,
    add_row_ids,
    write_landing,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_data_files,
    collect_sorted_rows,
    run_sql,
)


def timestamp_at_minute(minute: int) -> datetime:
    return EARLIER_FETCH_TIME + timedelta(minutes=minute)


def make_fetch_rows(values_by_minute: dict[int, float | None]) -> list[tuple]:
    return [
        ("a", LAST_MONTH, value, timestamp_at_minute(minute))
        for minute, value in values_by_minute.items()
    ]


def test_tracks_version_validity_within_and_across_hours_and_batches(spark, folder):
    vintages = VintageHistory(folder)

    def ingest_batch(values_by_minute: dict[int, float | None]) -> list[tuple]:
        vintages.take_in(
            spark.createDataFrame(
                make_fetch_rows(values_by_minute) * 2, SCHEMAS["series_points"]
            )
        )
        return collect_sorted_rows(
            vintages.read(), "version_no", "obs_value", "valid_from", "valid_to"
        )

    assert ingest_batch({0: 5.0, 70: 5.0}) == [(1, 5.0, timestamp_at_minute(0), None)]
    batch = {80: 5.0, 90: None, 100: float("nan"), 110: 5.0, 300: 5.0}
    expected = [
        (1, 5.0, timestamp_at_minute(0), timestamp_at_minute(90)),
        (2, None, timestamp_at_minute(90), timestamp_at_minute(110)),
        (3, 5.0, timestamp_at_minute(110), None),
    ]
    assert ingest_batch(batch) == ingest_batch(batch) == expected
    assert [
        collect_sorted_rows(vintages.as_of(timestamp_at_minute(n)), "version_no")
        for n in (-1, 89, 90)
    ] == [[], [(1,)], [(2,)]]
    assert ingest_batch({200: 7.0})[3:] == [
        (4, 7.0, timestamp_at_minute(200), timestamp_at_minute(300)),
        (5, 5.0, timestamp_at_minute(300), None),
    ]


def test_versioning_compacts_only_frequently_polled_series(spark, monkeypatch):
    def spy_stored(df, folder):
        materialized_dfs.append(original_stored(df, folder))
        return materialized_dfs[-1]

    materialized_dfs = []
    original_stored = scratch._stored
    monkeypatch.setattr(scratch, "_stored", spy_stored)
    monkeypatch.setattr(revisions, "POLLED_SERIES_ROWS", 20)
    polled_rows = make_fetch_rows(
        {
            0: 5.0,
            70: 5.0,
            80: 5.0,
            90: None,
            100: float("nan"),
            110: 5.0,
            300: 5.0,
            305: 5.0,
            310: 5.0,
        }
    )
    low_volume_rows = [("b", *fetch[1:]) for fetch in polled_rows]
    versions_df = revisions.build_point_versions(
        spark.createDataFrame(
            polled_rows * 3 + low_volume_rows * 2, SCHEMAS["series_points"]
        )
    )
    expected = [
        (
            1,
            5.0,
            timestamp_at_minute(0),
            timestamp_at_minute(90),
            timestamp_at_minute(80),
        ),
        (
            2,
            None,
            timestamp_at_minute(90),
            timestamp_at_minute(110),
            timestamp_at_minute(100),
        ),
        (3, 5.0, timestamp_at_minute(110), None, timestamp_at_minute(310)),
    ]
    assert collect_sorted_rows(versions_df) == [
        (code, LAST_MONTH, *version) for code in "ab" for version in expected
    ]
    assert {
        code
        for df in materialized_dfs
        for (code,) in collect_sorted_rows(df, "series_code")
    } == {"a"}


@pytest.mark.parametrize(("polled_rows", "first_scans"), [(3, 3), (1000, 2)])
def test_scans_initial_batch_at_most_three_times_and_later_batches_once(
    spark, folder, monkeypatch, polled_rows, first_scans
):
    def ingest_and_count_scans(values_by_minute: dict[int, float]) -> int:
        def count_scan(row):
            scan_count.add(int(row == rows[-1]))
            return row

        scan_count = spark.sparkContext.accumulator(0)
        rows = make_fetch_rows(values_by_minute)
        vintages.take_in(
            spark.sparkContext.parallelize(rows)
            .map(count_scan)
            .toDF(SCHEMAS["series_points"])
        )
        return scan_count.value

    monkeypatch.setattr(revisions, "POLLED_SERIES_ROWS", polled_rows)
    vintages = VintageHistory(folder)
    assert (
        ingest_and_count_scans({minute: float(minute // 8) for minute in range(16)})
        == first_scans
    )
    assert ingest_and_count_scans({20: 1.0, 21: 2.0}) == 1
    expected = [
        (0.0, timestamp_at_minute(0)),
        (1.0, timestamp_at_minute(8)),
        (2.0, timestamp_at_minute(21)),
    ]
    assert collect_sorted_rows(vintages.read(), "obs_value", "valid_from") == expected


@pytest.mark.parametrize("polled_rows", [3, 1000])
def test_vintage_history_handles_empty_batches_duplicates_and_null_codes(
    spark, folder, monkeypatch, polled_rows
):
    def ingest_batch(values_by_minute: dict[int, float | None]) -> None:
        rows = [
            (code, *fetch[1:])
            for code in (None, "a")
            for fetch in make_fetch_rows(values_by_minute)
        ]
        vintages.take_in(spark.createDataFrame(rows * 2, SCHEMAS["series_points"]))

    monkeypatch.setattr(revisions, "POLLED_SERIES_ROWS", polled_rows)
    vintages = VintageHistory(folder)
    ingest_batch({})
    assert not vintages.exists()
    ingest_batch({0: 5.0, 1: None})
    ingest_batch({2: float("inf"), 3: 6.0})
    files_before = read_data_files(folder.path)
    ingest_batch({})
    assert read_data_files(folder.path) == files_before
    expected = [
        (code, *version)
        for code in (None, "a")
        for version in ((1, 5.0), (2, None), (3, 6.0))
    ]
    assert (
        collect_sorted_rows(vintages.read(), "series_code", "version_no", "obs_value")
        == expected
    )
    assert revisions.build_point_versions(
        no_rows(spark, SCHEMAS["series_points"])
    ).isEmpty()


@pytest.mark.parametrize(
    "values, scans", [({0: 1.0, 5: 1.0, 60: 2.0}, 1), ({0: 1.0, 5: 2.0, 60: 2.0}, 2)]
)
def test_revisions_rescan_only_if_value_changed_within_an_hour(
    spark, tmp_path, monkeypatch, values, scans
):
    def spy_stored(df, folder):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_stored(df, folder)

    plans, original_stored = [], scratch._stored
    monkeypatch.setattr(scratch, "_stored", spy_stored)
    points_df = Landing(
        spark, write_landing(tmp_path, series_points=make_fetch_rows(values))
    )["series_points"]
    assert collect_sorted_rows(
        scratch.materialize_as_parquet(find_revised_points(points_df)),
        "revisions",
        "correction",
    ) == [(1, 1.0)]
    assert (
        sum(
            "FileScan" in line and "obs_value#" in line
            for plan in plans
            for line in plan.splitlines()
        )
        == scans
    )


def test_change_feed_emits_changes_exactly_once_across_failure_and_rerun(
    spark, folder, tmp_path, monkeypatch
):
    entry = ("e", None, "s", ["a"], ["MoM"], 1.0, False, "paired", "percent")
    points = make_monthly_points("a", [1.0, 2.0, 3.0], at=EARLIER_FETCH_TIME)
    points += make_monthly_points(
        "a", [1.0, None, 4.0, 5.0], last=date(2025, 4, 1), at=RUN_DAY_FETCH_TIME
    )
    data_dir = write_landing(
        tmp_path / "landed", bank_catalog=add_row_ids([entry] * 2), series_points=points
    )

    def replace_then_fail(*args):
        original_replace(*args)
        raise InterruptedError

    original_replace = PartitionedTable.replace
    feed = ChangeFeed(folder)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", replace_then_fail)
        documents.observations_change_feed(spark, data_dir, RUN_DAY, folder.path)
    assert Counter(collect_sorted_rows(feed.observations.read(), "obs_value")) == {
        (1.0,): 2,
        (2.0,): 2,
        (3.0,): 2,
    }
    assert feed.changes().isEmpty()

    february, march, april = make_month_starts(3, last=date(2025, 4, 1))
    changes = [
        (february, 2.0, "removed"),
        (march, 3.0, "removed"),
        (march, 4.0, "added"),
        (april, 5.0, "added"),
    ]
    expected = [("bank", None, "MoM", *change, 2) for change in changes]
    assert (
        collect_sorted_rows(
            documents.observations_change_feed(spark, data_dir, RUN_DAY, folder.path)
        )
        == expected
    )
    assert_matches_sql(
        feed.observations.read(), sql.build_statement("observations_load"), data_dir
    )
    files_before = read_data_files(folder.path)
    assert (
        collect_sorted_rows(
            documents.observations_change_feed(spark, data_dir, RUN_DAY, folder.path)
        )
        == expected
    )
    assert read_data_files(folder.path) == files_before


def test_change_feed_matches_diff_of_two_full_loads_for_all_publishers(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    load_sql = sql.build_statement("observations_load")
    fetched_tables = [
        table for table, schema in SCHEMAS.items() if "fetched_at" in schema
    ]
    cutoff_ctes = ", ".join(
        f"{table} AS (FROM main.{table} WHERE fetched_at < DATE '{RUN_DAY}')"
        for table in fetched_tables
    )
    old, new = (
        Counter(run_sql(data_dir, statement)[1])
        for statement in (f"WITH {cutoff_ctes} FROM ({load_sql})", load_sql)
    )
    differences = {"added": new - old, "removed": old - new}
    expected = [
        (*row, change, count)
        for change, row_counts in differences.items()
        for row, count in row_counts.items()
    ]
    assert len({row[0] for row in expected}) >= 4
    assert_same_rows(
        collect_sorted_rows(documents.observations_change_feed(spark, data_dir)),
        expected,
    )
