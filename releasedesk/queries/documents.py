"""Queries that extract time series from landed payloads, pages and workbooks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from releasedesk.functions.dates import month_label
from releasedesk.functions.frames import ACCUMULATION_PERIODS
from releasedesk.operators.frames import explode_cells
from releasedesk.operators.latest import with_recency_rank
from releasedesk.plans.charts.points import BAR_MONTHS
from releasedesk.plans.observations import (
    ChangeFeed,
    load_observations,
    observations_table,
)
from releasedesk.queries import DEFAULT_RUN_DAY
from releasedesk.sources import crime, stats, survey, vehicle
from releasedesk.sources.catalogs import get_valid_entries
from releasedesk.sources.landing import PointInTimeLanding, Landing
from releasedesk.storage.scratch import resolve_output_folder


def stats_payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each statistics table's latest payload into typed records."""
    return stats.parse_payload_records(Landing(spark, data_dir)["stats_payloads"])


def stats_series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statistics table's monthly and 12-month measures, for complete months only."""
    return stats.extract_monthly_measures(Landing(spark, data_dir)["stats_payloads"])


def survey_table_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values by date and label from each valid survey entry's latest result table."""
    landing = Landing(spark, data_dir)
    frames = survey.build_survey_frames(
        get_valid_entries(landing, "survey"), landing["survey_pages"]
    )
    return explode_cells(frames).select(
        "entry_id", "obs_date", "label_pos", "label", "obs_value"
    )


def vehicle_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's next vehicle release date and the number of dates in its home page headings."""
    return vehicle.extract_release_dates(Landing(spark, data_dir)["site_pages"])


def vehicle_sheet_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's workbook URL and the number of distinct links on its download page."""
    return vehicle.extract_workbook_links(Landing(spark, data_dir)["site_pages"])


def vehicle_sheet_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values from all landed workbooks; ``recent`` flags the two years used in reports."""
    values = explode_cells(
        vehicle.build_workbook_frames(Landing(spark, data_dir)["vehicle_sheets"])
    )
    return values.selectExpr(
        "sheet_url",
        "obs_date",
        "label",
        "obs_value",
        f"back < {ACCUMULATION_PERIODS} AS recent",
    )


def crime_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case counts per group, released month and offence."""
    return crime.parse_monthly_counts(Landing(spark, data_dir)["crime_payloads"])


def crime_state_capital_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state and capital robbery counts; ``recent`` flags the latest month and the preceding two years."""
    return with_recency_rank(
        crime.build_robbery_series(Landing(spark, data_dir)["crime_payloads"]), ["area"]
    ).select(
        "area",
        "obs_date",
        "state_cases",
        "capital_cases",
        month_label(col("obs_date")).alias("month_label"),
        (col("recency") <= ACCUMULATION_PERIODS + 1).alias("recent"),
        (col("recency") <= BAR_MONTHS).alias("charted"),
    )


def observations_load(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a full load of all six publishers into ``observations`` and return that table."""
    table = observations_table(
        resolve_output_folder(spark, output_dir) / "observations"
    )
    load_observations(Landing(spark, data_dir), table, run_day)
    return table.read()


def observations_change_feed(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the run day's fetches into ``observations`` and return the rows added or removed that day.

    If the table does not exist, it is first bootstrapped from the data fetched before the run day.
    """
    feed = ChangeFeed(resolve_output_folder(spark, output_dir))
    if not feed.observations.exists():
        load_observations(
            PointInTimeLanding(spark, data_dir, run_day), feed.observations, run_day
        )
    feed.take_in(Landing(spark, data_dir), run_day)
    return (
        feed.changes().filter(col("run_day") == run_day).drop("run_day", "base_version")
    )
