"""Entry point for the daily publication run."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, last_day, lit

from releasedesk.operators.skew import salted_lookup
from releasedesk.operators.union import union_labelled
from releasedesk.plans.outputs import OutputStore
from releasedesk.plans.publishers.bank import BankPublisher
from releasedesk.plans.publishers.base import (
    ALREADY_PUBLISHED,
    ERROR,
    NO_DATA,
    NOT_DUE,
    PUBLISHED,
    STALE,
    Publisher,
)
from releasedesk.plans.publishers.fuel import FuelPublisher
from releasedesk.plans.publishers.stats import StatsPublisher
from releasedesk.plans.publishers.survey import SurveyPublisher
from releasedesk.plans.publishers.vehicle import VehiclePublisher
from releasedesk.plans.release_run import DeliveryCallback, RunResult, run_publishers
from releasedesk.sources.catalogs import open_landing
from releasedesk.sources.landing import SCHEMAS
from releasedesk.storage.files import no_rows
from releasedesk.storage.folder import Folder

_logger = logging.getLogger(__name__)

# In order of precedence when publishers share an indicator. Crime is monthly and runs separately.
DAILY_PUBLISHERS = (
    SurveyPublisher,
    StatsPublisher,
    BankPublisher,
    FuelPublisher,
    VehiclePublisher,
)

_SUMMARY_STATUSES = {
    "published": PUBLISHED,
    "already": ALREADY_PUBLISHED,
    "no_data": NO_DATA,
    "stale": STALE,
    "errors": ERROR,
    "not_due": NOT_DUE,
}


def run_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_day: date,
    deliver: DeliveryCallback | None = None,
    catalog_dir: str | None = None,
) -> RunResult:
    """Publish the indicators due on ``run_day``. Safe to rerun on the same day, but not concurrently.

    If ``catalog_dir`` is set, its manually maintained files are reloaded and override the landed catalogs.
    """
    landing = open_landing(spark, input_dir, catalog_dir)
    publishers = [publisher_cls(landing, run_day) for publisher_cls in DAILY_PUBLISHERS]
    return run_publishers(publishers, OutputStore(Folder(spark, output_dir)), deliver)


def run_daily_and_get_outcomes(
    spark: SparkSession,
    input_dir: str,
    catalog_dir: str,
    output_dir: str,
    run_day: date,
) -> DataFrame:
    """Run the daily job with the catalogs in ``catalog_dir``, log a summary, and return the stored outcomes."""
    result = run_daily(spark, input_dir, output_dir, run_day, catalog_dir=catalog_dir)
    for line in format_summary_lines(spark, result):
        _logger.info(line)
    return result.recorded


def build_fetch_list(
    publishers: Sequence[Publisher], outputs: OutputStore
) -> DataFrame:
    """Return each distinct ``request`` to fetch before a run, with the number of ``indicators`` that depend on it.

    Indicators already in the publication log that a run writing to ``outputs`` would use are excluded.
    """

    def get_due_requests(publisher: Publisher) -> DataFrame:
        due_df = publisher.scheduled().filter(publisher.is_due())
        return due_df.select(
            "indicator", explode(publisher.requests()).alias("request")
        )

    requests_by_publisher = {
        publisher.name: get_due_requests(publisher) for publisher in publishers
    }
    requests_df = union_labelled(requests_by_publisher, "publisher").distinct()
    logged_df = _read_dedup_log(publishers[0], outputs).select("indicator").distinct()
    return (
        salted_lookup(
            requests_df, logged_df, ["indicator"], spread_by="request", how="left_anti"
        )
        .groupBy("publisher", "request")
        .agg(count("*").alias("indicators"))
    )


def summarise_run(spark: SparkSession, result: RunResult) -> DataFrame:
    """Count indicators by status, one row per publisher. A publisher that failed to run counts as one error."""
    # A null-status placeholder row keeps publishers with nothing scheduled in the result.
    publisher_names = lit([*result.outcomes, *result.failures])
    placeholders_df = spark.range(1, numPartitions=1).select(
        explode(publisher_names), lit(None)
    )
    counts = (
        count_if(col("status") == status).alias(name)
        for name, status in _SUMMARY_STATUSES.items()
    )
    statuses_df = result.recorded.select("publisher", "status").union(placeholders_df)
    return statuses_df.groupBy("publisher").agg(count("status").alias("total"), *counts)


def format_summary_lines(spark: SparkSession, result: RunResult) -> Iterator[str]:
    """Yield one line of status counts per publisher, then one line per failed indicator with its reason."""
    for row in sorted(summarise_run(spark, result).collect()):
        yield f"{row.publisher}: {row.total} scheduled, " + ", ".join(
            f"{row[name]} {name}" for name in _SUMMARY_STATUSES
        )
    errors_df = result.recorded.filter(col("status") == ERROR).orderBy(
        "publisher", "indicator", "entry_id"
    )
    for row in errors_df.toLocalIterator():
        yield f"error in {row.publisher}, {'all indicators' if row.indicator is None else row.indicator}: {row.reason}"


def _read_dedup_log(publisher: Publisher, outputs: OutputStore) -> DataFrame:
    """Read the log for the run day or its month, falling back to the landed log if none is stored yet."""
    landing = publisher.landing
    day = publisher.run_day
    if outputs.log.exists():
        return (
            outputs.log.read_month(day)
            if publisher.once_a_month
            else outputs.log.read_days(day, day)
        )
    if "publication_log" not in landing:
        return no_rows(landing.spark, SCHEMAS["publication_log"])
    start_date, end_date = (
        (day.replace(day=1), last_day(lit(day)))
        if publisher.once_a_month
        else (day, day)
    )
    return landing["publication_log"].filter(
        col("log_day").between(start_date, end_date)
    )
