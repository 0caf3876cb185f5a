"""Queries for release calendars and schedules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from releasedesk.plans import schedule
from releasedesk.queries import DEFAULT_RUN_DAY
from releasedesk.sources.calendars import read_latest_events, with_flow_events
from releasedesk.sources.landing import Landing


def bank_calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct events from the bank's latest calendars, with their reference months."""
    return read_latest_events(Landing(spark, data_dir)["site_pages"], "bank").distinct()


def bank_derived_flow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the unlisted currency-flow releases, three business days after each external-sector release."""
    events = with_flow_events(
        read_latest_events(Landing(spark, data_dir)["site_pages"], "bank")
    )
    return (
        events.filter("derived")
        .select("event", "reference_date", "release_date")
        .distinct()
    )


def survey_calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct events from the latest survey calendars, adding the hour and date in run log format."""
    events = read_latest_events(
        Landing(spark, data_dir)["site_pages"], "survey"
    ).distinct()
    return events.selectExpr(
        "*",
        "CASE WHEN release_hour != '' THEN left(release_hour, 1) || ' ' || right(release_hour, 1) END AS hour_mark",
        "string(release_date) || 'T00:00:00' AS release_iso",
    )


def stats_calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct events from the statistics bureau's latest calendars."""
    return read_latest_events(
        Landing(spark, data_dir)["site_pages"], "stats"
    ).distinct()


def release_schedule(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return all releases of valid catalog entries, flagging those due on the run day."""
    return schedule.get_all_releases(Landing(spark, data_dir)).withColumn(
        "due", col("release_date") == run_day
    )


def release_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled, logged and pending releases per publisher and day."""
    landing = Landing(spark, data_dir)
    return schedule.count_releases_by_day(
        schedule.get_all_releases(landing), landing["publication_log"]
    )


def unpublished_releases(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find releases up to the run day that were not logged on their release date, with the days elapsed since."""
    landing = Landing(spark, data_dir)
    return schedule.find_unpublished_releases(
        schedule.get_all_releases(landing), landing["publication_log"], run_day
    )


def calendar_catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched calendar and catalog events, which the schedule silently drops."""
    return schedule.find_unmatched_events(Landing(spark, data_dir))


def release_date_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find releases that were postponed or brought forward after they were first announced."""
    return schedule.find_rescheduled_releases(Landing(spark, data_dir)["site_pages"])


def bank_release_backfill(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Evaluate past bank releases as of their release dates; ``owed`` flags those that were fresh but not logged."""
    return schedule.replay_bank_releases(Landing(spark, data_dir), run_day)
