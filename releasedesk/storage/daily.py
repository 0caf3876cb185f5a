"""Append-only Parquet tables partitioned by ``log_day``."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from releasedesk.storage.files import no_rows, create_parquet_writer, read_parquet
from releasedesk.storage.folder import Folder


@dataclass(frozen=True)
class DailyTable:
    """A table with idempotent appends: the rows for each key are written at most once per day."""

    folder: Folder
    schema: str
    keys: Sequence[str]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (all by default) without listing files in other partitions."""
        stored_days = set(self.folder.partition_values("log_day"))
        selected_days = (
            stored_days
            if days is None
            else stored_days & {day.isoformat() for day in days}
        )
        empty_df = no_rows(self.folder.spark, self.schema)
        if not selected_days:
            return empty_df
        paths = [(self.folder / f"log_day={day}").path for day in sorted(selected_days)]
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*empty_df.columns)

    def append_new(self, df: DataFrame, days: Collection[date]) -> None:
        """Append rows whose key is not yet stored for their day. Every row's ``log_day`` must be in ``days``.

        Rows with the same key go into a single file, so an interrupted write stores all of them or none.
        """
        existing_df = self.read(days)
        join_keys = ["log_day", *self.keys]
        new_df = df.join(
            existing_df.select(*join_keys).distinct(), join_keys, "left_anti"
        ).select(*existing_df.columns)
        create_parquet_writer(new_df.repartition(*join_keys)).mode(
            "append"
        ).partitionBy("log_day").save(self.folder.path)

    def append_day(self, day: date, df: DataFrame) -> None:
        """Set ``log_day`` to ``day`` on every row and call ``append_new``."""
        self.append_new(df.withColumn("log_day", lit(day)), [day])


@dataclass(frozen=True)
class RunTable:
    """A table of every run's rows, partitioned by ``log_day`` and by ``run_no`` within each day."""

    folder: Folder
    schema: str

    def append(self, day: date, df: DataFrame) -> DataFrame:
        """Atomically write the rows as a new run and return them read back from storage."""
        run_folder = (
            self.folder
            / f"log_day={day}"
            / f"run_no={max(self._runs(str(day)), default=0) + 1}"
        )
        with run_folder.built_aside() as staging_folder:
            create_parquet_writer(
                df.select(*no_rows(self.folder.spark, self.schema).columns)
            ).save(staging_folder.path)
        return read_parquet(self.folder.spark, self.schema, [run_folder.path])

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read every completed run for the given days (all by default)."""
        selected_days = (
            self.folder.partition_values("log_day") if days is None else map(str, days)
        )
        paths = [
            (self.folder / f"log_day={day}/run_no={run}").path
            for day in selected_days
            for run in self._runs(day)
        ]
        schema = f"{self.schema}, log_day DATE, run_no INT"
        if not paths:
            return no_rows(self.folder.spark, schema)
        return (
            self.folder.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _runs(self, day: str) -> list[int]:
        return [
            int(run)
            for run in (self.folder / f"log_day={day}").partition_values("run_no")
            if run.isdigit()
        ]
