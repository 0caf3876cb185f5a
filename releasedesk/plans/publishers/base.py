"""Base classes defining the steps that each publisher implements for a run."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from releasedesk.functions.frames import FRAME_COLUMNS
from releasedesk.operators.wanted import filter_by_keys
from releasedesk.plans.outputs import OutputStore
from releasedesk.plans.schedule import get_entry_releases
from releasedesk.sources.catalogs import get_valid_entries
from releasedesk.sources.landing import Landing

PUBLISHED = "published"
ALREADY_PUBLISHED = "already"
NO_DATA = "no_data"
STALE = "stale"
ERROR = "error"
NOT_DUE = "not_due"


def hold_status(status: str, reason: str) -> Column:
    return expr(f"struct('{status}' AS status, '{reason}' AS reason)")


def hold_if_stale(last_date: Column, expected_date: Column) -> Column:
    """Return null if ``last_date`` equals ``expected_date``, otherwise a stale status with the reason."""
    return (
        when(last_date.isNull(), hold_status(STALE, "no_rows"))
        .when(expected_date.isNull(), hold_status(STALE, "no_reference"))
        .when(last_date > expected_date, hold_status(STALE, "ahead"))
        .when(last_date < expected_date, hold_status(STALE, "behind"))
    )


@dataclass
class Publisher(ABC):
    """Base class for publishers. Each step processes all indicators at once, with rows identified by ``keys``."""

    name: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]
    # Columns reported for each indicator in addition to its status and text.
    outcome_columns: ClassVar[tuple[str, ...]]
    # Columns that ``chart_points`` needs in addition to the frame.
    chart_columns: ClassVar[tuple[str, ...]] = ()
    # Whether an indicator's publications are deduplicated per calendar month instead of per day.
    once_a_month: ClassVar[bool] = False

    landing: Landing
    run_day: date

    @abstractmethod
    def indicators(self) -> DataFrame:
        """Return all indicators, due or not, with ``keys``, ``indicator`` and the columns needed downstream."""

    def scheduled(self) -> DataFrame:
        """Return the indicators to evaluate on the run day."""
        return self.indicators()

    def is_due(self) -> Column:
        """Return whether a scheduled indicator is eligible for publication on the run day, without loading its data."""
        return lit(True)

    @abstractmethod
    def requests(self) -> Column:
        """Return the array of fetch requests for a due indicator, each starting with its landing table key."""

    @abstractmethod
    def frames(self, indicators_df: DataFrame) -> DataFrame:
        """Return the indicators that have data, each with its frame limited to the dates its post and chart need."""

    def loaded(self, indicators_df: DataFrame) -> DataFrame:
        """Load the indicators' ``keys``, frames and any other columns that ``hold`` needs."""
        return self.frames(indicators_df).select(*self.keys, *FRAME_COLUMNS)

    @abstractmethod
    def posts(self, frames_df: DataFrame) -> DataFrame:
        """Add ``last_date``, the figures, ``title``, ``subtitle`` and ``body`` (null if there is no frame)."""

    @abstractmethod
    def hold(self) -> Column:
        """Return the ``status`` and ``reason`` blocking a scheduled post, or null if it can be published."""

    def held_unless_today(self, status: str, day: Column) -> Column:
        return when(day.isNull(), hold_status(status, "no_date")).when(
            day != self.run_day, hold_status(status, "other_day")
        )

    @abstractmethod
    def chart_points(self, frames_df: DataFrame) -> DataFrame:
        """Return the chart points for each frame, keyed by ``publisher`` and ``indicator``."""

    def load_state(self, outputs: OutputStore) -> None:
        """Load any state the publisher persists between runs. Called at the start of a run."""

    def save_state(self, outputs: OutputStore, outcomes_df: DataFrame) -> None:
        """Persist state after the reports are stored and before they are logged. Must be idempotent."""


@dataclass
class CatalogPublisher(Publisher, ABC):
    """A publisher whose indicators are catalog entries scheduled by a release calendar.

    ``releases`` overrides the calendar, with one row from ``get_all_releases`` for each entry to treat as due.
    """

    keys = ("entry_id",)

    releases: DataFrame | None = field(default=None, kw_only=True)

    def indicators(self) -> DataFrame:
        return get_valid_entries(self.landing, self.name)

    def scheduled(self) -> DataFrame:
        if self.releases is None:
            return get_entry_releases(self.landing, self.name, on=self.run_day)
        publisher_releases_df = self.releases.filter(col("publisher") == self.name)
        return self.indicators().join(
            publisher_releases_df.select("entry_id", "release_date", "reference_date"),
            "entry_id",
        )

    @staticmethod
    def held_unless_announced_period() -> Column:
        return hold_if_stale(col("last_date"), col("reference_date"))


class DocumentPublisher(CatalogPublisher, ABC):
    """A catalog publisher that reads each entry's data from one landed document."""

    # Name and key column of the landing table that holds the documents.
    documents: ClassVar[tuple[str, str]]

    @abstractmethod
    def document_key(self) -> Column:
        """Return the join key that links an entry to its document."""

    def loaded(self, indicators_df: DataFrame) -> DataFrame:
        table_name, key_column = self.documents
        requested_df = indicators_df.select(
            "entry_id", self.document_key().alias(key_column)
        )
        fetched_df = self.landing[table_name].filter("body IS NOT NULL")
        matched_df = filter_by_keys(requested_df, fetched_df, [key_column]).selectExpr(
            "entry_id", "true AS fetched"
        )
        return matched_df.join(super().loaded(indicators_df), "entry_id", "left")

    def hold(self) -> Column:
        return (
            when(isnull("fetched"), hold_status(NO_DATA, "not_fetched"))
            .when(isnull("last_date"), hold_status(NO_DATA, "no_rows"))
            .otherwise(self.held_unless_announced_period())
        )
