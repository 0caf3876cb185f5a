"""The publication log, stored as CSV in ``month=yyyy-MM/log_day=yyyy-MM-dd`` partitions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    concat_ws,
    date_format,
    expr,
    isnull,
    lit,
    regexp_extract,
    spark_partition_id,
)

from releasedesk.storage.files import create_csv_reader, create_csv_writer, no_rows
from releasedesk.storage.folder import Folder

_logger = logging.getLogger(__name__)

_FILE_COLUMNS = ("publisher", "indicator", "posted")
_FILE_SCHEMA = "publisher STRING, indicator STRING, posted BOOLEAN"
# Names may contain line breaks, so files are not splittable and must be small enough for a single task.
_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class PublicationLog:
    """A daily log of publications. An indicator is logged for a day if any row names it, regardless of other columns.

    A file is *unreadable* if it has no header or contains a malformed row, for example after truncation. Readers
    that skip such a file ignore all of its rows and log a warning with its path.
    """

    folder: Folder

    def month_folder(self, day: date) -> Folder:
        return self.folder / f"month={day.isoformat()[:7]}"

    def day_folder(self, day: date) -> Folder:
        return self.month_folder(day) / f"log_day={day.isoformat()}"

    def exists(self) -> bool:
        return self.folder.exists()

    def create(self, df: DataFrame) -> None:
        """Initialize the log from historical rows."""
        # Range partitioning keeps each day in few files; the input partition ID splits days too large for one task.
        num_partitions = self.folder.spark.sparkContext.defaultParallelism
        with self.folder.built_aside() as staging_folder:
            _create_partitioned_writer(
                df.repartitionByRange(num_partitions, "log_day", spark_partition_id())
            ).save(staging_folder.path)

    def create_missing_days(self, days: Sequence[date]) -> list[date]:
        """Create a header-only file for each day that has no partition, and return those days."""
        missing_days = [day for day in days if not self.day_folder(day).exists()]
        for day in missing_days:
            self.day_folder(day).write_text(
                "opened.csv", ",".join(_FILE_COLUMNS) + "\n"
            )
        return missing_days

    def open_days(
        self, days: Sequence[date], skip_unreadable: bool = False
    ) -> DataFrame:
        """Read only the given days, creating an empty partition for any that are missing."""
        self.create_missing_days(days)
        return self._read([self.day_folder(day).path for day in days], skip_unreadable)

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range, skipping unreadable files. Missing partitions are not created."""
        start = start_date.isoformat()
        end = end_date.isoformat()
        months = (
            self.folder / f"month={m}"
            for m in self.folder.partition_values("month")
            if start[:7] <= m <= end
        )
        days = (
            (month, day)
            for month in months
            for day in month.partition_values("log_day")
            if start <= day <= end
        )
        return self._read(
            [(month / f"log_day={day}").path for month, day in days],
            skip_unreadable=True,
        )

    def read_month(self, day: date) -> DataFrame:
        """Read the month containing ``day``, skipping unreadable files."""
        return self._read_folder(self.month_folder(day), skip_unreadable=True)

    def read_all(self) -> DataFrame:
        return self._read_folder(self.folder, skip_unreadable=False)

    def unreadable_files(self, day: date) -> list[str]:
        """Return the paths of the files that ``read_month`` skips."""
        month = self.month_folder(day)
        return self._sound_and_unreadable([month.path])[1] if month.exists() else []

    def not_logged(self, day: date, publications: DataFrame) -> DataFrame:
        """Return the publications whose ``indicator`` is not yet logged for ``day``."""
        logged_indicators = (
            self.open_days([day], skip_unreadable=True).select("indicator").distinct()
        )
        return publications.join(logged_indicators, "indicator", "left_anti")

    def record(self, day: date, publications: DataFrame) -> None:
        """Append each distinct ``publisher`` and ``indicator`` pair whose indicator is not yet logged for ``day``.

        The write only adds new files to that day's partition, so an interruption at any point cannot
        affect existing rows.
        """
        new_df = self.not_logged(
            day, publications.select("publisher", "indicator").distinct()
        )
        _create_partitioned_writer(
            new_df.withColumns({"log_day": lit(day), "posted": lit(True)})
        ).mode("append").save(self.folder.path)

    def _read_folder(self, folder: Folder, skip_unreadable: bool) -> DataFrame:
        return self._read([folder.path] if folder.exists() else [], skip_unreadable)

    def _read(self, paths: list[str], skip_unreadable: bool) -> DataFrame:
        if paths and skip_unreadable:
            valid_paths, unreadable_paths = self._sound_and_unreadable(paths)
            for path in unreadable_paths:
                _logger.warning("Skipping the unreadable log file %s", path)
            paths = valid_paths if unreadable_paths else paths
        if not paths:
            return no_rows(self.folder.spark, f"log_day DATE, {_FILE_SCHEMA}")
        # Parse the day from the file path, because a single misplaced file breaks partition discovery.
        log_df = (
            create_csv_reader(self.folder.spark, _FILE_SCHEMA)
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        day = regexp_extract(
            "_metadata.file_path", r"/log_day=([^/]+)/[^/]+$", 1
        ).try_cast("date")
        return log_df.select(day.alias("log_day"), *_FILE_COLUMNS).filter(
            "log_day IS NOT NULL"
        )

    def _sound_and_unreadable(self, folders: list[str]) -> tuple[list[str], list[str]]:
        """Return the valid and unreadable file paths, checking every line as text. Empty files are unreadable."""
        reader = create_csv_reader(
            self.folder.spark,
            ", ".join(f"{name} STRING" for name in (*_FILE_COLUMNS, "malformed")),
        )
        lines = reader.options(
            header=False,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord="malformed",
            ignoreCorruptFiles=True,
            recursiveFileLookup=True,
        ).load(folders)
        # Spreadsheet applications prepend a byte order mark (BOM) to the header.
        is_header = concat_ws(",", *_FILE_COLUMNS).rlike(
            rf"(?i)\A\uFEFF?{','.join(_FILE_COLUMNS)}\z"
        )
        is_data_row = expr("nvl(lower(posted) IN ('true', 'false'), true)")
        is_valid_file = bool_or(is_header) & bool_and(
            isnull("malformed") & (is_header | is_data_row)
        )
        validation_results = (
            lines.groupBy("_metadata.file_path").agg(is_valid_file).collect()
        )
        valid_paths = {
            urlsplit(uri).path for uri, is_valid in validation_results if is_valid
        }
        file_validity = {
            unquote(uri): urlsplit(uri).path in valid_paths
            for uri in sorted(lines.inputFiles())
        }
        return [path for path in file_validity if file_validity[path]], [
            path for path in file_validity if not file_validity[path]
        ]


def _create_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    output_df = df.select(
        *_FILE_COLUMNS, date_format("log_day", "yyyy-MM").alias("month"), "log_day"
    )
    return (
        create_csv_writer(output_df)
        .option("maxRecordsPerFile", _ROWS_PER_FILE)
        .partitionBy("month", "log_day")
    )
