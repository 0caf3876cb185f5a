"""Output tables written by release runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from releasedesk.operators.union import union_labelled
from releasedesk.plans.charts.points import POINT_SCHEMA
from releasedesk.plans.fuel_history import history_table
from releasedesk.sources.landing import Landing
from releasedesk.storage.daily import DailyTable, RunTable
from releasedesk.storage.folder import Folder
from releasedesk.storage.publication_log import PublicationLog

_PUBLICATION_SCHEMA = "log_day DATE, publisher STRING, indicator STRING"
_OUTCOME_SCHEMA = "publisher STRING, entry_id BIGINT, indicator STRING, status STRING, reason STRING, body STRING"


class OutputStore:
    """All state persisted across runs and restarts."""

    def __init__(self, folder: Folder) -> None:
        def build_indicator_table(name: str, columns_ddl: str) -> DailyTable:
            return DailyTable(
                folder / name,
                f"{_PUBLICATION_SCHEMA}, {columns_ddl}",
                keys=["indicator"],
            )

        self.folder = folder
        self.log = PublicationLog(folder / "log")
        self.reports = build_indicator_table(
            "reports", "last_date DATE, title STRING, subtitle STRING, body STRING"
        )
        self.chart_points = build_indicator_table("chart_points", POINT_SCHEMA)
        self.images = build_indicator_table("images", "media_type STRING, image BINARY")
        self.fuel_history = history_table(folder / "fuel_history")
        self.outcomes = RunTable(folder / "outcomes", _OUTCOME_SCHEMA)

    def started_log(self, landing: Landing) -> PublicationLog:
        """Return the publication log, seeding it on the first run from the landed log if there is one."""
        if not self.log.exists() and "publication_log" in landing:
            self.log.create(landing["publication_log"])
        return self.log

    def reconcile(self, day: date) -> DataFrame:
        """Count the day's ``log_rows`` and ``report_rows`` per indicator to detect missing or duplicate records."""
        dfs_by_label = {
            "log_rows": self.log.open_days([day]),
            "report_rows": self.reports.read([day]),
        }
        return (
            union_labelled(
                {label: df.select("indicator") for label, df in dfs_by_label.items()},
                "counted_as",
            )
            .filter("indicator IS NOT NULL")
            .groupBy("indicator")
            .agg(
                *(
                    count_if(col("counted_as") == label).alias(label)
                    for label in dfs_by_label
                )
            )
        )
