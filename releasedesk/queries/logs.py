"""Queries for the publication log, stored as daily CSV files."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from releasedesk.plans.log_checks import (
    summarise_daily_activity,
    check_fuel_completeness,
)
from releasedesk.plans.schedule import get_all_releases
from releasedesk.queries import DEFAULT_RUN_DAY
from releasedesk.sources.landing import Landing
from releasedesk.storage.publication_log import PublicationLog
from releasedesk.storage.scratch import resolve_output_folder


def get_or_create_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> PublicationLog:
    """Return the log in the output directory, seeding it from the landed log if it does not exist."""
    log = PublicationLog(resolve_output_folder(spark, output_dir) / "log")
    if not log.exists():
        log.create(Landing(spark, data_dir)["publication_log"])
    return log


def log_day_files(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Open the daily logs from the start of the month through the day after the run day and count their records."""
    days = [
        run_day.replace(day=1) + timedelta(days=offset)
        for offset in range(run_day.day + 1)
    ]
    return summarise_daily_activity(
        get_or_create_log(spark, data_dir, output_dir), days
    )


def log_day_append(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Append the run day's scheduled releases that are not yet logged and return the full log."""
    log = get_or_create_log(spark, data_dir, output_dir)
    log.record(run_day, get_all_releases(Landing(spark, data_dir), on=run_day))
    return log.read_all()


def fuel_publication_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fuel publications per area and day to detect missing or duplicate fuels."""
    return check_fuel_completeness(Landing(spark, data_dir)["publication_log"])
