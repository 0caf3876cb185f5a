"""Combine the time series of all six publishers into one long-format table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from releasedesk.functions.frames import ANNUAL_LABEL, MONTHLY_LABEL
from releasedesk.functions.numbers import finite
from releasedesk.functions.wording import lookup_option
from releasedesk.operators.frames import explode_cells
from releasedesk.operators.merge import diff_rows
from releasedesk.operators.union import union_all
from releasedesk.plans.fuel_history import (
    apply_bulletins_to_history,
    read_recent_bulletins,
)
from releasedesk.sources import bank, crime, fuel, stats, survey, vehicle
from releasedesk.sources.catalogs import get_valid_entries
from releasedesk.sources.landing import Landing
from releasedesk.storage.folder import Folder
from releasedesk.storage.scratch import materialize_as_parquet, scratch_scope
from releasedesk.storage.versioned import PartitionedTable


def _read_bank_observations(landing: Landing, run_day: date) -> DataFrame:
    return _explode_frames(
        bank.build_bank_frames(landing["bank_catalog"], landing["series_points"]),
        "indicator",
    )


def _read_survey_observations(landing: Landing, run_day: date) -> DataFrame:
    return _explode_frames(
        survey.build_survey_frames(
            get_valid_entries(landing, "survey"), landing["survey_pages"]
        ),
        "indicator",
    )


def _read_stats_observations(landing: Landing, run_day: date) -> DataFrame:
    observations_df = _explode_frames(
        stats.build_stats_frames(
            get_valid_entries(landing, "stats"), landing["stats_payloads"]
        ),
        "indicator",
    )
    series_by_label = {MONTHLY_LABEL: "monthly_pct", ANNUAL_LABEL: "annual_pct"}
    return observations_df.withColumn(
        "label", lookup_option(col("label"), series_by_label)
    )


def _read_fuel_observations(landing: Landing, run_day: date) -> DataFrame:
    history_df = apply_bulletins_to_history(
        landing["fuel_gap"],
        read_recent_bulletins(landing["fuel_pages"], run_day),
        run_day,
    )
    return history_df.unpivot(
        list(fuel.BULLETIN_KEY), list(fuel.FIGURE_COLUMNS), "label", "obs_value"
    )


def _read_vehicle_observations(landing: Landing, run_day: date) -> DataFrame:
    return _explode_frames(
        vehicle.build_area_frames(
            vehicle.extract_workbook_links(landing["site_pages"]),
            landing["vehicle_sheets"],
        ),
        "area",
    )


def _read_crime_observations(landing: Landing, run_day: date) -> DataFrame:
    robberies_df = crime.build_robbery_series(landing["crime_payloads"])
    return robberies_df.unpivot(
        ["area", "obs_date"], list(crime.SCOPES.values()), "label", "obs_value"
    )


def _explode_frames(frames_df: DataFrame, indicator_column: str) -> DataFrame:
    return explode_cells(frames_df).select(
        indicator_column, "obs_date", "label", "obs_value"
    )


# Each reader returns its columns in this order: indicator, date, series, value.
_READERS = {
    "bank": _read_bank_observations,
    "survey": _read_survey_observations,
    "stats": _read_stats_observations,
    "fuel": _read_fuel_observations,
    "vehicle": _read_vehicle_observations,
    "crime": _read_crime_observations,
}

_OBSERVATION_SCHEMA = (
    "publisher STRING, indicator STRING, series STRING, obs_date DATE, obs_value DOUBLE"
)
# Partition key for the diff: one year of one series is compared within a single task.
_SERIES_YEAR_KEY = ("indicator", "series", "year(obs_date)")


def observations_table(folder: Folder) -> PartitionedTable:
    return PartitionedTable(folder, _OBSERVATION_SCHEMA, part_by="publisher")


def load_observations(
    landing: Landing,
    table: PartitionedTable,
    run_day: date,
    publishers: Sequence[str] = tuple(_READERS),
    approve: Callable[[DataFrame], bool] | None = None,
) -> None:
    """Overwrite only the given publishers' partitions with all their finite, non-null observations."""

    def read_valid_observations(publisher: str) -> DataFrame:
        raw_df = _READERS[publisher](landing, run_day).toDF(
            "indicator", "obs_date", "series", "obs_value"
        )
        typed_df = raw_df.withColumns(
            {"publisher": lit(publisher), "obs_value": col("obs_value").cast("double")}
        )
        return typed_df.filter(finite(col("obs_value")).isNotNull())

    table.replace_each(
        {
            publisher: partial(read_valid_observations, publisher)
            for publisher in publishers
        },
        approve,
    )


class ChangeFeed:
    """The observations table and a change data feed of the rows each batch inserted or deleted.

    Changes are partitioned by the observations version they apply to and written before the new version is
    committed. They become visible only after that commit, and a retried batch overwrites them, so readers
    see every change exactly once regardless of where a batch fails.
    """

    def __init__(self, folder: Folder) -> None:
        self.observations = observations_table(folder / "observations")
        schema = f"{_OBSERVATION_SCHEMA}, change STRING, copies BIGINT, run_day DATE, base_version INT"
        self._changes = PartitionedTable(
            folder / "observation_changes", schema, part_by="base_version"
        )

    def take_in(self, landing: Landing, run_day: date) -> None:
        """Refresh the observations from the landed tables. Neither table is modified if there are no changes."""
        base_version = self.observations.current_version() or 0

        def diff_observations(publisher: str, new_df: DataFrame) -> DataFrame:
            return diff_rows(
                self.observations.read([publisher]),
                new_df.filter(new_df["publisher"] == publisher),
                _SERIES_YEAR_KEY,
            )

        def record_changes(new_df: DataFrame) -> bool:
            changes_df = materialize_as_parquet(
                union_all(
                    diff_observations(publisher, new_df) for publisher in _READERS
                )
            )
            if changes_df.isEmpty():
                return False
            batch_metadata = {
                "run_day": lit(run_day),
                "base_version": lit(base_version),
            }
            self._changes.replace(
                changes_df.withColumns(batch_metadata), [str(base_version)]
            )
            return True

        with scratch_scope(landing.spark):
            load_observations(
                landing, self.observations, run_day, approve=record_changes
            )

    def changes(self, since_version: int = 0) -> DataFrame:
        """Return the changes between ``since_version`` and the current version of the observations."""
        base_versions = range(since_version, self.observations.current_version() or 0)
        return self._changes.read(set(map(str, base_versions)))
