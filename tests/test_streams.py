"""Test that streaming jobs produce the same tables regardless of input order, batching or failures."""

from __future__ import annotations

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from releasedesk.queries import sql
from releasedesk.sources.landing import Landing
from releasedesk.streaming.fuel_upsert import FuelUpsert
from releasedesk.streaming.job import StreamJob
from releasedesk.streaming.publish_once import PublishOnce
from releasedesk.streaming.release_readiness import ReleaseReadiness
from releasedesk.streaming.series_totals import FlowMonthTotals, SeriesHeadlines
from tests.landed import (
    EARLIER_FETCH_TIME,
    RUN_DAY_FETCH_TIME,
    make_monthly_points,
    write_landing,
    write_table,
)
from tests.support import (
    assert_matches_sql,
    read_data_files,
    collect_sorted_rows,
    run_sql,
)

JOBS = {
    "stream_publish_once": PublishOnce,
    "stream_fuel_upsert": FuelUpsert,
    "stream_series_headlines": SeriesHeadlines,
    "stream_flow_month_totals": FlowMonthTotals,
    "stream_release_readiness": ReleaseReadiness,
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_out_of_order_input_and_failure_before_commit(
    spark, odd_dir, folder, tmp_path, name
):
    job_cls = JOBS[name]
    input_dir = tmp_path / "inbox"
    rows = run_sql(odd_dir, f"FROM {job_cls.source}")[1]
    random.Random(4).shuffle(rows)
    for file_index in range(2):
        write_table(
            input_dir / f"{file_index}.parquet",
            job_cls.source,
            rows[file_index::2] + rows[:5],
        )

    class FailingJob(job_cls):
        def absorb(self, batch_df):
            super().absorb(batch_df)
            raise RuntimeError("stopped after the write")

    landing = Landing(spark, odd_dir)
    with pytest.raises(StreamingQueryException, match="stopped after the write"):
        FailingJob(landing, folder).start(
            str(input_dir), files_per_batch=1
        ).awaitTermination()
    resumed_query = job_cls(landing, folder).start(str(input_dir), files_per_batch=1)
    resumed_query.awaitTermination()

    assert [progress.batchId for progress in resumed_query.recentProgress] == [0, 1]
    assert_matches_sql(
        job_cls(landing, folder).result(), sql.build_statement(name), odd_dir
    )


def test_running_stream_updates_table_and_ignores_stale_fetch(
    spark, odd_dir, folder, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = SeriesHeadlines(Landing(spark, odd_dir), folder)
    query = job.start(str(input_dir), interval="100 milliseconds")
    batches = [
        make_monthly_points("a", [4.0]),
        make_monthly_points("a", [2.0, 9.0], at=EARLIER_FETCH_TIME),
    ]
    results = []
    try:
        for file_index, points in enumerate(batches):
            write_table(tmp_path / "arriving.parquet", "series_points", points)
            (tmp_path / "arriving.parquet").rename(input_dir / f"{file_index}.parquet")
            query.processAllAvailable()
            results += collect_sorted_rows(job.result(), "last_value", "mom_pct")
    finally:
        query.stop()
    assert results == [(4.0, None), (4.0, 100.0)]


def count_committed_batches(folder):
    return len(list(Path(folder.path, "checkpoint", "commits").glob("[0-9]*")))


def test_replay_splits_single_file_table_into_batches_and_is_idempotent(
    spark, odd_dir, folder
):
    first_result = collect_sorted_rows(
        SeriesHeadlines(Landing(spark, odd_dir), folder).replay()
    )
    assert count_committed_batches(folder / "replay") == 3
    assert (
        collect_sorted_rows(SeriesHeadlines(Landing(spark, odd_dir), folder).replay())
        == first_result
    )
    assert count_committed_batches(folder / "replay") == 3


@pytest.mark.parametrize("feed", [StreamJob.catch_up, StreamJob.replay])
def test_single_file_table_can_start_empty_and_grow(spark, folder, tmp_path, feed):
    for codes in ("", "a", "ab"):
        points = [point for code in codes for point in make_monthly_points(code, [1.0])]
        write_table(tmp_path / "series_points.parquet", "series_points", points)
        headlines_df = feed(SeriesHeadlines(Landing(spark, str(tmp_path)), folder))
        assert collect_sorted_rows(headlines_df, "series_code") == [
            (code,) for code in codes
        ]


def test_multi_file_table_is_streamed_in_place_including_late_files(
    spark, folder, tmp_path
):
    table_dir = tmp_path / "series_points.parquet"
    landing = Landing(spark, str(tmp_path))
    for code in "abc":
        write_table(
            table_dir / f"{code}.parquet",
            "series_points",
            make_monthly_points(code, [1.0]),
        )
    assert SeriesHeadlines(landing, folder).catch_up().count() == 3
    assert not (folder / "replay").exists()

    write_table(
        table_dir / "late.parquet", "series_points", make_monthly_points("late", [1.0])
    )
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(table_dir / "late.parquet", (one_year_ago, one_year_ago))
    assert SeriesHeadlines(landing, folder).catch_up().count() == 4
    assert count_committed_batches(folder) == 4


def count_stored_rows(paths):
    return sum(
        pq.read_metadata(path).num_rows for path in paths if path.endswith(".parquet")
    )


@pytest.mark.parametrize("feed", [StreamJob.catch_up, StreamJob.replay])
def test_overwritten_file_with_same_row_count_is_reprocessed(
    spark, folder, tmp_path, feed
):
    for value, fetched_at in ((1.0, EARLIER_FETCH_TIME), (9.0, RUN_DAY_FETCH_TIME)):
        write_table(
            tmp_path / "series_points.parquet",
            "series_points",
            make_monthly_points("a", [value], at=fetched_at),
        )
        assert collect_sorted_rows(
            feed(SeriesHeadlines(Landing(spark, str(tmp_path)), folder)), "last_value"
        ) == [(value,)]


def test_replay_copies_only_new_files(spark, folder, tmp_path):
    for code, count in (("a", 30), ("b", 2)):
        points = make_monthly_points(code, [1.0] * count)
        write_table(
            tmp_path / "series_points.parquet" / f"{code}.parquet",
            "series_points",
            points,
        )
        SeriesHeadlines(Landing(spark, str(tmp_path)), folder).replay(batches=1)
    assert count_stored_rows(read_data_files((folder / "replay/inbox").path)) == 32


def test_small_batch_is_read_once_writes_only_affected_series_and_cleans_up(
    spark, odd_dir, folder, tmp_path
):
    job = SeriesHeadlines(Landing(spark, odd_dir), folder)
    input_dir = tmp_path / "inbox"
    initial_points = [
        point
        for code in range(5000)
        for point in make_monthly_points(
            str(code), [code / 7, 1.0], at=EARLIER_FETCH_TIME
        )
    ]
    write_table(input_dir / "all.parquet", "series_points", initial_points)
    job.start(str(input_dir)).awaitTermination()
    files_before = read_data_files(job.headlines.folder.path)
    scratch_paths = set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*"))

    for code in range(9):
        write_table(
            input_dir / f"{code}.parquet",
            "series_points",
            make_monthly_points(str(code), [2.0]),
        )
    query = job.start(str(input_dir), files_per_batch=1)
    query.awaitTermination()

    files_after = read_data_files(job.headlines.folder.path)
    assert [progress.numInputRows for progress in query.recentProgress] == [1] * 9
    assert (
        files_before.items() <= files_after.items()
        and count_stored_rows(files_after.keys() - files_before.keys()) < 30
    )
    assert (
        job.headlines.current_version() > 10
        and len(job.headlines.folder.partition_values("version")) < 10
    )
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*")) == scratch_paths
    assert collect_sorted_rows(job.result().groupBy("last_value").count()) == [
        (1.0, 4991),
        (2.0, 9),
    ]


def test_backfill_loads_history_for_new_catalog_entry(spark, folder, tmp_path):
    landing = Landing(
        spark,
        write_landing(
            tmp_path / "landed", series_points=make_monthly_points("a", [5.0])
        ),
    )
    assert FlowMonthTotals(landing, folder).catch_up().isEmpty()
    entry = (1, "e", "Fluxo", "s", ["a"], ["x"], 1.0, False, "flow", "flow")
    write_table(tmp_path / "landed" / "bank_catalog.parquet", "bank_catalog", [entry])
    job = FlowMonthTotals(landing, folder)
    job.backfill(landing.folder("series_points").path)
    assert collect_sorted_rows(job.result(), "series_code", "month_total") == [
        ("a", 5.0)
    ]
