"""Landing zone tables and their schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from releasedesk.storage.folder import Folder

_FETCH_FIELDS = "fetched_at TIMESTAMP_NTZ, body STRING"
_SERIES_ARRAY_FIELDS = "series_ids ARRAY<STRING>, series_labels ARRAY<STRING>"

SCHEMAS = {
    "bank_catalog": (
        f"entry_id BIGINT, event STRING, indicator STRING, subtitle STRING, {_SERIES_ARRAY_FIELDS}, "
        "multiplier DOUBLE, is_raw BOOLEAN, chart_report STRING, text_report STRING"
    ),
    "survey_catalog": (
        f"entry_id BIGINT, event STRING, {_SERIES_ARRAY_FIELDS}, chart_title STRING, subtitle STRING, emojis STRING"
    ),
    "stats_catalog": (
        "entry_id BIGINT, event STRING, table_code STRING, variable_codes STRING, request_path STRING, "
        "indicator STRING, subtitle STRING"
    ),
    "site_pages": f"page_id BIGINT, kind STRING, area STRING, {_FETCH_FIELDS}",
    "stats_payloads": f"page_id BIGINT, table_code STRING, {_FETCH_FIELDS}",
    "survey_pages": f"page_id BIGINT, codes STRING, {_FETCH_FIELDS}",
    "fuel_pages": f"page_id BIGINT, area STRING, gap_date DATE, {_FETCH_FIELDS}",
    "crime_payloads": f"page_id BIGINT, area STRING, group_type STRING, group_no INT, ref_year INT, {_FETCH_FIELDS}",
    "series_points": "series_code STRING, obs_date DATE, obs_value DOUBLE, fetched_at TIMESTAMP_NTZ",
    "fuel_gap": (
        "area STRING, gap_date DATE, diesel_pct DOUBLE, diesel_brl DOUBLE, gasolina_pct DOUBLE, gasolina_brl DOUBLE"
    ),
    "vehicle_sheets": "sheet_url STRING, row_no INT, "
    + ", ".join(f"col_{letter} STRING" for letter in "abcdefg"),
    "publication_log": "log_day DATE, publisher STRING, indicator STRING, posted BOOLEAN",
}


@dataclass(frozen=True)
class Landing:
    """A landing zone that stores each table in ``SCHEMAS`` as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    path: str

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.folder(table_name).path
        )

    def __contains__(self, table_name: str) -> bool:
        return self.folder(table_name).exists()

    def folder(self, table_name: str) -> Folder:
        return Folder(self.spark, self.path) / f"{table_name}.parquet"


@dataclass(frozen=True)
class PointInTimeLanding(Landing):
    """The landing zone as of the start of ``day``. Tables without a ``fetched_at`` column are read in full."""

    day: date

    def __getitem__(self, table_name: str) -> DataFrame:
        df = super().__getitem__(table_name)
        return (
            df.filter(f"fetched_at < TIMESTAMP_NTZ '{self.day}'")
            if "fetched_at" in df.columns
            else df
        )
