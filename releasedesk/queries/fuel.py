"""Queries for fuel bulletins and the stored price gap history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from releasedesk.operators.latest import FETCH_ORDER, get_latest_fetches
from releasedesk.plans import fuel_history
from releasedesk.queries import DEFAULT_RUN_DAY
from releasedesk.sources.fuel import (
    BULLETIN_KEY,
    clean_history,
    filter_complete_days,
    parse_listing_dates,
    read_bulletins,
)
from releasedesk.sources.landing import Landing
from releasedesk.storage.scratch import resolve_output_folder, materialize_as_parquet

MONTHLY_EXTREMES_SQL = """
    SELECT area, trunc(gap_date, 'month') AS month_start, count(*) AS stored_days,
           min(diesel_pct) AS diesel_min, max(diesel_pct) AS diesel_max,
           min(gasolina_pct) AS gasolina_min, max(gasolina_pct) AS gasolina_max
    FROM fuel_gap
    GROUP BY area, month_start
"""


def fuel_listing_dates(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each area's latest listed bulletin date and whether it matches the run day."""
    listings = parse_listing_dates(Landing(spark, data_dir)["site_pages"])
    return listings.withColumn("is_today", col("listed_date").eqNullSafe(run_day))


def fuel_bulletin_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage and monetary gaps from each bulletin's latest fetch, even if that fetch failed."""
    return read_bulletins(
        get_latest_fetches(Landing(spark, data_dir)["fuel_pages"], BULLETIN_KEY)
    ).drop(*FETCH_ORDER)


def fuel_combined_history(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Combine the history with recent bulletins, falling back to stored values where a bulletin has none."""
    landing = Landing(spark, data_dir)
    bulletins = fuel_history.read_recent_bulletins(landing["fuel_pages"], run_day)
    return fuel_history.apply_bulletins_to_history(
        landing["fuel_gap"], bulletins, run_day
    )


def fuel_late_window_upsert(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    window_days: int = fuel_history.CORRECTION_WINDOW_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert recent bulletins into ``fuel_history``, seeded from the landed history if missing, and return it."""
    landing = Landing(spark, data_dir)
    table = fuel_history.history_table(
        resolve_output_folder(spark, output_dir) / "fuel_history"
    )
    if not table.exists():
        table.create(clean_history(landing["fuel_gap"]))
    table.merge(
        materialize_as_parquet(
            fuel_history.read_recent_bulletins(
                landing["fuel_pages"], run_day, window_days
            )
        )
    )
    return table.read_with_actions()


def fuel_history_corrections(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find stored figures later corrected by a bulletin, flagging corrections that arrived too late for a run."""
    landing = Landing(spark, data_dir)
    return fuel_history.find_corrected_figures(
        landing["fuel_gap"], landing["fuel_pages"], run_day
    )


def fuel_history_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the history's complete days as CSV to ``fuel_snapshot`` and return the exported rows."""
    history = filter_complete_days(Landing(spark, data_dir)["fuel_gap"])
    return fuel_history.export_snapshot(
        history, resolve_output_folder(spark, output_dir) / "fuel_snapshot"
    ).read()


def fuel_history_user_sql(
    spark: SparkSession, data_dir: str, statement: str | None = MONTHLY_EXTREMES_SQL
) -> DataFrame:
    """Run a user-supplied SELECT on ``fuel_gap``, excluding rows with nulls. Pass None to read the whole table."""
    return fuel_history.query_history(Landing(spark, data_dir)["fuel_gap"], statement)


def fuel_missing_business_days(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find missing business days whose bulletins must be refetched."""
    return fuel_history.find_missing_business_days(
        Landing(spark, data_dir)["fuel_gap"], run_day
    )


def fuel_gap_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's full price gap history with its one-year moving average."""
    averages = fuel_history.compute_moving_averages(
        Landing(spark, data_dir)["fuel_gap"]
    )
    return averages.select("area", "fuel", "gap_date", "gap_pct", "mean_252")


def fuel_adjustment_zone_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks in which a fuel's gap was wide enough to warrant a price adjustment."""
    return fuel_history.find_adjustment_streaks(Landing(spark, data_dir)["fuel_gap"])


def fuel_gap_quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily 5th, 50th and 95th gap percentiles across areas, to plot as a band behind an area's line."""
    return fuel_history.compute_quantile_bands(Landing(spark, data_dir)["fuel_gap"])
