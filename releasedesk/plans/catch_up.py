"""Publish releases that were missed on their scheduled date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from releasedesk.plans.outputs import OutputStore
from releasedesk.plans.publishers.bank import BankPublisher
from releasedesk.plans.publishers.stats import StatsPublisher
from releasedesk.plans.publishers.survey import SurveyPublisher
from releasedesk.plans.release_run import DeliveryCallback, RunResult, run_publishers
from releasedesk.plans.schedule import (
    get_all_releases,
    get_latest_releases,
    filter_unlogged_since_release,
)
from releasedesk.sources.landing import Landing
from releasedesk.storage.scratch import materialize_as_parquet


def run_catch_up(
    landing: Landing,
    outputs: OutputStore,
    run_day: date,
    deliver: DeliveryCallback | None = None,
) -> tuple[DataFrame, RunResult]:
    """Publish each entry's latest release if it was due before ``run_day`` and has not been logged since.

    Returns the missed releases and the run result. Published releases are logged on the run day, so they no
    longer count as missed. A release is skipped as stale if its data is for a later period or has not arrived yet.
    """
    overdue = materialize_as_parquet(
        get_latest_releases(get_all_releases(landing), run_day).filter(
            col("release_date") < run_day
        )
    )
    earliest_date = overdue.agg(F.min("release_date")).first()[0] or run_day
    log = outputs.started_log(landing).read_days(earliest_date, run_day)
    missed = materialize_as_parquet(filter_unlogged_since_release(overdue, log))

    publishers = [
        cls(landing, run_day, releases=missed)
        for cls in (SurveyPublisher, StatsPublisher, BankPublisher)
    ]
    return missed, run_publishers(publishers, outputs, deliver, all_figures=True)
