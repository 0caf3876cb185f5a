"""Run each streaming job by replaying its entire landing table in several micro-batches.

Use a job's ``catch_up`` to stream a multi-file table without copying it, or its ``start`` to watch a live folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from releasedesk.sources.landing import Landing
from releasedesk.storage.scratch import resolve_output_folder
from releasedesk.streaming.fuel_upsert import FuelUpsert
from releasedesk.streaming.publish_once import PublishOnce
from releasedesk.streaming.release_readiness import ReleaseReadiness
from releasedesk.streaming.series_totals import FlowMonthTotals, SeriesHeadlines


def stream_publish_once(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all calendar polls and return the publication queue, deduplicated per day."""
    return PublishOnce(
        Landing(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).replay()


def stream_fuel_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all bulletins and on-time corrections, and return the fuel history with each row's source page."""
    return FuelUpsert(
        Landing(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).replay()


def stream_series_headlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all points and revisions, and return each series' latest value and changes."""
    return SeriesHeadlines(
        Landing(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).replay()


def stream_flow_month_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all points and revisions, and return the monthly totals of the flow series."""
    return FlowMonthTotals(
        Landing(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).replay()


def stream_release_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the time at which all series of each scheduled bank release had data for the announced period."""
    return ReleaseReadiness(
        Landing(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).replay()
