"""Streaming job that builds a deduplicated publication queue from calendar polls."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from releasedesk.operators.skew import salted_lookup
from releasedesk.sources.calendars import read_event_history
from releasedesk.sources.catalogs import get_entry_events
from releasedesk.storage.daily import DailyTable
from releasedesk.storage.scratch import materialize_as_parquet
from releasedesk.streaming.job import StreamJob


class PublishOnce(StreamJob):
    """Enqueues an indicator once per release date, if a calendar fetched on that date lists the release."""

    source = "site_pages"

    @cached_property
    def queue(self) -> DailyTable:
        schema = "publisher STRING, log_day DATE, indicator STRING"
        return DailyTable(
            self.folder / "queue", schema, keys=["publisher", "indicator"]
        )

    def prepare(self) -> None:
        self._entries = materialize_as_parquet(get_entry_events(self.landing))

    def select(self, source_df: DataFrame) -> DataFrame:
        due_events_df = read_event_history(source_df).filter(
            "release_date = to_date(fetched_at)"
        )
        return due_events_df.selectExpr("publisher", "event", "release_date AS log_day")

    def absorb(self, batch_df: DataFrame) -> None:
        events_df = materialize_as_parquet(batch_df.distinct())
        log_days = [day for (day,) in events_df.select("log_day").distinct().collect()]
        due_entries_df = salted_lookup(
            self._entries, events_df, ["publisher", "event"], spread_by="entry_id"
        )
        published_df = (
            self.landing["publication_log"]
            .filter(col("log_day").isin(log_days))
            .select("log_day", "indicator")
        )
        candidates_df = due_entries_df.select(
            "publisher", "log_day", "indicator"
        ).distinct()
        self.queue.append_new(
            candidates_df.join(
                published_df.distinct(), ["log_day", "indicator"], "left_anti"
            ),
            log_days,
        )

    def result(self) -> DataFrame:
        return self.queue.read()
