"""Test that tables lose no rows on repeated, out-of-order or interrupted writes."""

from __future__ import annotations

import csv
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, rand, when

from releasedesk.plans.fuel_history import export_snapshot
from releasedesk.plans.log_checks import (
    summarise_daily_activity,
    summarise_monthly_activity,
)
from releasedesk.plans.observations import load_observations, observations_table
from releasedesk.plans.quarantine import quarantine_table
from releasedesk.plans.series_store import current_points_table, merge_fetches
from releasedesk.queries.checks import landed_document_quarantine
from releasedesk.sources.catalogs import load_catalog_files
from releasedesk.sources.landing import SCHEMAS, Landing
from releasedesk.storage import scratch
from releasedesk.storage.daily import DailyTable
from releasedesk.storage.publication_log import PublicationLog
from releasedesk.storage.versioned import RETAINED_COMMITS, KeyedTable, PartitionedTable
from tests.landed import (
    EARLIER_FETCH_TIME,
    RUN_DAY_FETCH_TIME,
    RUN_DAY,
    make_monthly_points,
    make_weekdays,
    write_table,
)
from tests.support import assert_same_rows, read_data_files, collect_sorted_rows

EDGE_CASE_NAMES = [
    'a,"b"',
    " outer ",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#hash",
    "",
    None,
    "Açúcar 🧵",
]


def inject_failure(df, column):
    """Return a DataFrame that raises an error when ``column`` is evaluated."""
    return df.withColumn(
        column, when(rand() < 2, raise_error("stopped")).otherwise(col(column))
    )


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, folder):
        table = KeyedTable(
            folder,
            "key INT, value STRING, action STRING",
            part_by="key DIV 10",
            keys=["key"],
        )
        table.create(self.batch(spark, (1, "a"), (11, "b")))
        return table

    @staticmethod
    def batch(spark, *rows):
        return spark.createDataFrame(rows, "key INT, value STRING")

    def test_merge_rewrites_only_affected_partitions(self, spark, table):
        table.merge(self.batch(spark, (11, None), (12, "c")))
        assert collect_sorted_rows(table.read_with_actions()) == [
            (1, "a", "kept"),
            (11, None, "updated"),
            (12, "c", "inserted"),
        ]
        assert (table.folder / "version=2").partition_values("part") == ["1"]

    def test_failed_merge_leaves_table_unchanged_and_can_be_retried(self, spark, table):
        batch_df = self.batch(spark, (1, "new"))
        with pytest.raises(PySparkException, match="stopped"):
            table.merge(inject_failure(batch_df, "value"))
        assert collect_sorted_rows(table.read(), "key", "value") == [
            (1, "a"),
            (11, "b"),
        ]
        table.merge(batch_df)
        assert collect_sorted_rows(table.read(), "key", "value") == [
            (1, "new"),
            (11, "b"),
        ]

    def test_version_is_superseded_once_all_its_partitions_are_replaced(
        self, spark, table
    ):
        table.merge(self.batch(spark, (1, "x")))
        assert table.superseded() == []
        table.merge(self.batch(spark, (11, "y")))
        assert table.superseded() == [(table.folder / "version=1").path]

    def test_replace_rejects_rows_outside_target_partitions(self, spark, table):
        with pytest.raises(ValueError, match="not to be replaced"):
            table.replace(
                self.batch(spark, (11, "x")).withColumn("action", lit("kept")),
                parts=["0"],
            )
        assert table.read().count() == 2


def test_duplicate_and_stale_fetches_do_not_overwrite_current_points(spark, folder):
    table = current_points_table(folder)
    newer = make_monthly_points("a", [None, 2.0])
    older = make_monthly_points("a", [7.0, 8.0, 9.0], at=EARLIER_FETCH_TIME)
    for batch in (newer, older, newer, older):
        merge_fetches(table, spark.createDataFrame(batch, SCHEMAS["series_points"]))
    stored_rows = collect_sorted_rows(
        table.read(), "obs_date", "obs_value", "fetched_at"
    )
    assert_same_rows(stored_rows, [point[1:] for point in older[:1] + newer])


def test_reloading_one_publisher_leaves_other_partitions_untouched(
    spark, folder, odd_dir
):
    table = observations_table(folder)
    landing = Landing(spark, odd_dir)
    load_observations(landing, table, RUN_DAY, ["crime", "stats"])
    rows_before = collect_sorted_rows(table.read())
    stats_files = table.read(["stats"]).inputFiles()
    load_observations(landing, table, RUN_DAY, ["crime"])
    assert collect_sorted_rows(table.read()) == rows_before
    assert table.read(["stats"]).inputFiles() == stats_files


def test_observation_load_is_atomic_across_publishers(spark, folder, odd_dir, tmp_path):
    table = observations_table(folder)
    load_observations(Landing(spark, odd_dir), table, RUN_DAY, ["crime"])
    rows_before = collect_sorted_rows(table.read())
    write_table(tmp_path / "crime_payloads.parquet", "crime_payloads", [])
    with pytest.raises(PySparkException, match="stats_catalog"):
        load_observations(
            Landing(spark, str(tmp_path)), table, RUN_DAY, ["crime", "stats"]
        )
    assert collect_sorted_rows(table.read()) == rows_before != []
    load_observations(Landing(spark, str(tmp_path)), table, RUN_DAY, ["crime"])
    assert collect_sorted_rows(table.read()) == []


def test_quarantined_documents_are_stored_with_their_bodies(spark, folder, odd_dir):
    landed_document_quarantine(spark, odd_dir, folder.path)
    quarantine_df = quarantine_table(folder / "quarantine").read(
        ["stats_calendar", "fuel_listing"]
    )
    (empty_row,), (listing_row,) = (
        quarantine_df.filter(col("reason") == reason).collect()
        for reason in ("empty", "no_content")
    )
    assert (empty_row.body, listing_row.body[:9]) == ("", "<!DOCTYPE")


def test_snapshot_overwrites_previous_and_is_sorted_by_area_and_date(spark, folder):
    areas = [name for name in EDGE_CASE_NAMES if name is not None]
    rows = [
        (area, day, 0.1, -1e-7, 3.0, 1e22)
        for day in make_weekdays(5)[::-1]
        for area in areas
    ]
    history_df = spark.createDataFrame(rows, SCHEMAS["fuel_gap"])
    export_snapshot(history_df.limit(1), folder)
    snapshot = export_snapshot(history_df, folder)
    assert_same_rows(collect_sorted_rows(snapshot.read()), rows)
    for path in snapshot.read().inputFiles():
        with open(
            path.removeprefix("file://"), newline="", encoding="utf-8"
        ) as csv_file:
            header, *written_rows = csv.reader(csv_file)
        assert header == history_df.columns
        assert written_rows == sorted(written_rows)
    assert export_snapshot(history_df.limit(0), folder).read().collect() == []


class TestDailyTable:
    @pytest.fixture
    def table(self, folder):
        return DailyTable(
            folder, "log_day DATE, indicator STRING, point INT", keys=["indicator"]
        )

    @staticmethod
    def points(spark, *indicators):
        return spark.createDataFrame(
            [(name, n) for name in indicators for n in (1, 2)],
            "indicator STRING, point INT",
        )

    def test_appends_each_key_once_per_day(self, spark, table):
        table.append_day(RUN_DAY, self.points(spark, "a"))
        table.append_day(RUN_DAY, self.points(spark, "a", "b"))
        table.append_day(EARLIER_FETCH_TIME.date(), self.points(spark, "a"))
        assert collect_sorted_rows(table.read([RUN_DAY]), "indicator") == [
            ("a",),
            ("a",),
            ("b",),
            ("b",),
        ]
        assert table.read().count() == 6

    def test_staged_files_from_interrupted_write_are_never_committed(
        self, spark, table, tmp_path
    ):
        other_table = DailyTable(table.folder / "_elsewhere", table.schema, table.keys)
        other_table.append_day(RUN_DAY, self.points(spark, "a"))
        shutil.copytree(
            other_table.folder.path,
            Path(table.folder.path, "_temporary", "0", "task_1_0001_m_000000"),
        )
        table.append_day(RUN_DAY, self.points(spark, "a"))
        assert table.read().count() == 2


class TestPublicationLog:
    DAYS = (date(2025, 3, 31), date(2025, 4, 1), RUN_DAY)
    ROWS = [(day, "bank", name, None) for day in DAYS for name in EDGE_CASE_NAMES] + [
        (RUN_DAY, None, "x", False)
    ] * 2

    @pytest.fixture
    def log(self, spark, folder):
        log = PublicationLog(folder)
        log.create(spark.createDataFrame(self.ROWS, SCHEMAS["publication_log"]))
        return log

    @staticmethod
    def publications(spark, *indicators):
        return spark.createDataFrame(
            [("fuel", name) for name in indicators],
            "publisher STRING, indicator STRING",
        )

    def test_round_trip_preserves_special_characters_nulls_and_duplicates(self, log):
        assert_same_rows(collect_sorted_rows(log.read_all()), self.ROWS)

    def test_missing_day_is_created_as_header_only_file(self, log):
        missing_day = date(2025, 5, 1)
        assert collect_sorted_rows(
            summarise_daily_activity(log, [RUN_DAY, missing_day])
        ) == [(RUN_DAY, 11, 9, 0, False), (missing_day, 0, 0, 0, True)]
        assert list(read_data_files(log.day_folder(missing_day).path).values()) == [
            b"publisher,indicator,posted\n"
        ]

    def test_record_is_idempotent_and_append_only(self, spark, log):
        files_before = read_data_files(log.folder.path)
        for _ in range(2):
            log.record(RUN_DAY, self.publications(spark, "new", "new", "x", " outer "))
        assert_same_rows(
            collect_sorted_rows(log.read_all()),
            [*self.ROWS, (RUN_DAY, "fuel", "new", True)],
        )
        files_after = read_data_files(log.folder.path)
        assert files_before.items() <= files_after.items()
        assert all(
            f"log_day={RUN_DAY}" in path
            for path in files_after.keys() - files_before.keys()
        )

    def test_failed_batch_preserves_existing_rows(self, spark, log):
        with pytest.raises(Exception, match="stopped"):
            log.record(
                RUN_DAY, inject_failure(self.publications(spark, "new"), "publisher")
            )
        assert_same_rows(collect_sorted_rows(log.read_all()), self.ROWS)

    def test_corrupt_files_are_skipped_by_monthly_read_but_fail_daily_read(self, log):
        # Synthetic, deliberately unreadable files: an invalid gzip archive and a CSV with the wrong header.
        log.day_folder(RUN_DAY).write_text("broken.csv.gz", "not an archive")
        log.day_folder(RUN_DAY).write_text("foreign.csv", "a,b\n1,2\n")
        expected = [
            ("bank", name, 2, 2, date(2025, 4, 1), RUN_DAY) for name in EDGE_CASE_NAMES
        ]
        assert_same_rows(
            collect_sorted_rows(summarise_monthly_activity(log, RUN_DAY)),
            [*expected, (None, "x", 2, 1, RUN_DAY, RUN_DAY)],
        )
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            log.open_days([RUN_DAY]).collect()

    def test_truncated_files_are_skipped_and_logged(self, log, caplog):
        # Synthetic files, deliberately truncated: in a name, in a quoted name, in the last field, and before the header.
        prefix = "publisher,indicator,posted\nbank,lost,true\n"
        truncated_files = {
            "a.csv": f"{prefix}bank,na",
            "b c.csv": f'{prefix}bank,"na',
            "d.csv": f"{prefix}bank,x,tr",
            "e.csv": "",
        }
        for name, text in truncated_files.items():
            log.day_folder(RUN_DAY).write_text(name, text)
        assert_same_rows(
            collect_sorted_rows(log.read_month(RUN_DAY)),
            [row for row in self.ROWS if row[0].month == 4],
        )
        assert [
            path.rpartition("/")[2] for path in log.unreadable_files(RUN_DAY)
        ] == list(truncated_files)
        assert all(name in caplog.text for name in truncated_files)

    @pytest.mark.parametrize("mark", ["", "\ufeff"])
    def test_reads_crlf_file_with_or_without_bom(self, log, mark):
        day = date(2025, 6, 2)
        log.day_folder(day).write_text(
            "edited.csv",
            f'{mark}publisher,indicator,posted\r\nbank,"a,b",true\r\n,c,\r\n',
        )
        expected = [(day, None, "c", None), (day, "bank", "a,b", True)]
        assert (
            collect_sorted_rows(log.read_month(day))
            == collect_sorted_rows(log.open_days([day]))
            == expected
        )


def test_catalog_files_allow_missing_fields_and_string_encoded_lists(spark, tmp_path):
    files = {
        "bank.json": '[{"entry_id": 1, "event": "Ação", "series_ids": [4649, null, "07"], "multiplier": -1}]',
        "survey.json": '[{"entry_id": 2, "event": "Clima", "series_ids": "[\\"a\\",\\"b\\"]", "series_labels": ["x"]}]',
        "stats.csv": (
            'entry_id,event,table_code,variable_codes,request_path,indicator,subtitle\n3,"A ""b""",07,"1,2",\n'
        ),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    catalog_df = load_catalog_files(spark, *(str(tmp_path / name) for name in files))
    assert sorted(catalog_df.drop("subtitle", "is_raw").collect()) == [
        ("bank", 1, "Ação", None, None, ["4649", None, "07"], None, "4649,07", -1.0),
        ("stats", 3, 'A "b"', None, "07", ["1", "2"], None, "1,2", 1.0),
        ("survey", 2, "Clima", "Clima", None, ["a", "b"], ["x"], "a,b", 1.0),
    ]


def test_scratch_files_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.resolve_output_folder(spark, None).path.startswith(checkpoint_dir)
    materialized_df = scratch.materialize_as_parquet(
        spark.createDataFrame([(RUN_DAY_FETCH_TIME,)], "at TIMESTAMP_NTZ")
    )
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())
    assert materialized_df.collect() == [(RUN_DAY_FETCH_TIME,)]


def test_scratch_scope_deletes_intermediate_tables_but_keeps_result(spark):
    with scratch.scratch_scope(spark) as persist_result:
        intermediate_df = scratch.materialize_as_parquet(spark.range(3))
        result_df = persist_result(intermediate_df.filter("id > 0"))
    assert not any(
        Path(urlsplit(uri).path).exists() for uri in intermediate_df.inputFiles()
    )
    assert collect_sorted_rows(result_df) == [(1,), (2,)]


def test_expire_removes_only_versions_written_by_same_instance(spark, folder):
    previous_writer, current_writer = (
        PartitionedTable(folder, "id BIGINT", part_by="0") for _ in range(2)
    )
    for table in [previous_writer] + [current_writer] * (RETAINED_COMMITS + 3):
        table.replace(spark.range(1))
        table.expire()
    assert folder.partition_values("version") == ["1", "4", "5", "6", "7", "8"]


def test_cluster_without_checkpoint_dir_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=cluster_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.resolve_output_folder(session, None)
