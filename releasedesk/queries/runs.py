"""Release runs. Each writes reports, chart points and the publication log to its output folder; see ``OutputStore``."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, lit

from releasedesk.operators.union import union_labelled
from releasedesk.plans.catch_up import run_catch_up
from releasedesk.plans.daily_run import (
    DAILY_PUBLISHERS,
    build_fetch_list,
    run_daily,
    summarise_run,
)
from releasedesk.plans.gallery import outbox
from releasedesk.plans.outputs import OutputStore
from releasedesk.plans.publishers.bank import BankPublisher
from releasedesk.plans.publishers.base import Publisher
from releasedesk.plans.publishers.crime import CrimePublisher
from releasedesk.plans.publishers.fuel import FuelPublisher
from releasedesk.plans.publishers.stats import StatsPublisher
from releasedesk.plans.publishers.survey import SurveyPublisher
from releasedesk.plans.publishers.vehicle import VehiclePublisher
from releasedesk.plans.release_run import run_publishers
from releasedesk.queries import DEFAULT_RUN_DAY
from releasedesk.sources.landing import Landing
from releasedesk.storage.scratch import resolve_output_folder


class SimulatedFailure(Exception):
    """Raised to interrupt a run when testing recovery."""


def _run_single_publisher(publisher: Publisher, output_dir: str | None) -> DataFrame:
    result = run_publishers(
        [publisher],
        OutputStore(resolve_output_folder(publisher.landing.spark, output_dir)),
        all_figures=True,
    )
    if result.failures:
        raise result.failures[publisher.name]
    return result.outcomes[publisher.name]


def bank_release_run(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the bank entries that are due and return their outcomes."""
    return _run_single_publisher(
        BankPublisher(Landing(spark, data_dir), run_day), output_dir
    )


def survey_release_run(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the surveys that are due and return their outcomes."""
    return _run_single_publisher(
        SurveyPublisher(Landing(spark, data_dir), run_day), output_dir
    )


def stats_release_run(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the statistics indicators that are due and return their outcomes."""
    return _run_single_publisher(
        StatsPublisher(Landing(spark, data_dir), run_day), output_dir
    )


def fuel_gap_run(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish both fuel reports for areas with a released bulletin, update the history and return the outcomes."""
    return _run_single_publisher(
        FuelPublisher(Landing(spark, data_dir), run_day), output_dir
    )


def vehicle_release_run(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the vehicle report for areas due on ``run_day`` and return each area's outcome."""
    return _run_single_publisher(
        VehiclePublisher(Landing(spark, data_dir), run_day), output_dir
    )


def crime_release_run(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the robbery report for areas not yet published this month and return each area's outcome."""
    return _run_single_publisher(
        CrimePublisher(Landing(spark, data_dir), run_day), output_dir
    )


def daily_release_run(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the five daily publishers against a shared log and return indicator counts by publisher and status."""
    return summarise_run(
        spark,
        run_daily(
            spark, data_dir, resolve_output_folder(spark, output_dir).path, run_day
        ),
    )


def missed_release_catch_up(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill missed releases that have not been superseded and return their outcomes."""
    missed, result = run_catch_up(
        Landing(spark, data_dir),
        OutputStore(resolve_output_folder(spark, output_dir)),
        run_day,
    )
    if result.failures:
        raise ExceptionGroup(
            "some publishers could not catch up", list(result.failures.values())
        )
    outcomes = union_labelled(result.outcomes, "publisher").drop(
        "indicator", "reference_date"
    )
    return missed.join(outcomes, ["publisher", "entry_id"]).select(
        "publisher",
        "entry_id",
        "indicator",
        "release_date",
        "reference_date",
        datediff(lit(run_day), "release_date").alias("days_late"),
        "last_date",
        "status",
        "body",
    )


def daily_fetch_list(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """List the series, tables, bulletins and workbooks to fetch for indicators that are due and not yet logged."""
    publishers = [
        publisher_cls(Landing(spark, data_dir), run_day)
        for publisher_cls in DAILY_PUBLISHERS
    ]
    return build_fetch_list(
        publishers, OutputStore(resolve_output_folder(spark, output_dir))
    )


def crime_fetch_list(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """List the years of crime counts to fetch for areas not yet published this month."""
    return build_fetch_list(
        [CrimePublisher(Landing(spark, data_dir), run_day)],
        OutputStore(resolve_output_folder(spark, output_dir)),
    )


def daily_outbox(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Execute the daily run and return every post published that day with its rendered chart."""
    folder = resolve_output_folder(spark, output_dir)
    run_daily(spark, data_dir, folder.path, run_day)
    return outbox(OutputStore(folder), run_day)


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Test recovery by failing a daily run between writing and logging its reports, then rerunning it twice.

    Returns the day's log rows and reports per indicator. Each new publication must have exactly one of each.
    """

    def fail_delivery(reports: DataFrame) -> None:
        raise SimulatedFailure

    folder = resolve_output_folder(spark, output_dir)
    with suppress(SimulatedFailure):
        run_daily(spark, data_dir, folder.path, run_day, deliver=fail_delivery)
    for _ in range(2):
        run_daily(spark, data_dir, folder.path, run_day)
    return OutputStore(folder).reconcile(run_day)
