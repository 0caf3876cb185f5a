"""Streaming job that tracks when all data points for a bank release have arrived."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, size, to_date

from releasedesk.functions.numbers import finite
from releasedesk.operators.skew import salted_lookup
from releasedesk.operators.wanted import filter_by_keys
from releasedesk.plans.schedule import get_entry_releases
from releasedesk.sources.catalogs import distinct_codes, explode_entry_codes
from releasedesk.storage.scratch import materialize_as_parquet
from releasedesk.storage.versioned import PartitionedTable
from releasedesk.streaming.job import StreamJob

_EXPECTED_POINT_KEYS = ["series_code", "reference_date"]
_PERIOD_PARTITION_EXPR = "trunc(reference_date, 'month')"


class ReleaseReadiness(StreamJob):
    """Tracks the earliest delivery of each expected point and the releases whose points have all arrived.

    Both tables are partitioned by reference month, so a batch recomputes only the partitions it affects.
    """

    source = "series_points"

    @cached_property
    def deliveries(self) -> PartitionedTable:
        schema = "series_code STRING, reference_date DATE, delivered_at TIMESTAMP_NTZ"
        return PartitionedTable(
            self.folder / "deliveries", schema, part_by=_PERIOD_PARTITION_EXPR
        )

    @cached_property
    def ready(self) -> PartitionedTable:
        schema = "entry_id BIGINT, release_date DATE, reference_date DATE, ready_at TIMESTAMP_NTZ, delay_days INT"
        return PartitionedTable(
            self.folder / "ready", schema, part_by=_PERIOD_PARTITION_EXPR
        )

    def prepare(self) -> None:
        """Materialize the schedule with one row per release and series code."""
        releases_df = get_entry_releases(self.landing, "bank").filter(
            "reference_date IS NOT NULL"
        )
        code_count = size(distinct_codes()).alias("codes")
        self._awaited = materialize_as_parquet(
            explode_entry_codes(
                releases_df, "release_date", "reference_date", code_count
            )
        )

    def select(self, source_df: DataFrame) -> DataFrame:
        """Select finite observations for the scheduled reference dates.

        Each fetch repeats years of history, so the date filter is pushed down to the scan.
        """
        reference_dates = [
            day
            for (day,) in self._awaited.select("reference_date").distinct().collect()
        ]
        valid_df = source_df.filter(
            col("obs_date").isin(reference_dates) & finite(col("obs_value")).isNotNull()
        )
        return valid_df.selectExpr(
            "series_code", "obs_date AS reference_date", "fetched_at AS delivered_at"
        )

    def absorb(self, batch_df: DataFrame) -> None:
        deliveries_df = materialize_as_parquet(
            filter_by_keys(
                _get_earliest_deliveries(batch_df), self._awaited, _EXPECTED_POINT_KEYS
            )
        )
        partitions = self.deliveries.parts_of(deliveries_df)
        self.deliveries.replace(
            _get_earliest_deliveries(
                self.deliveries.read(partitions).unionByName(deliveries_df)
            ),
            partitions,
        )

        ready_releases_df = (
            salted_lookup(
                self._awaited,
                self.deliveries.read(partitions),
                _EXPECTED_POINT_KEYS,
                spread_by="entry_id",
            )
            .groupBy("entry_id", "release_date", "reference_date", "codes")
            .agg(F.max("delivered_at").alias("ready_at"), count("*").alias("delivered"))
            .filter("delivered = codes")
            .withColumn("delay_days", datediff(to_date("ready_at"), "release_date"))
        )
        self.ready.replace(ready_releases_df.drop("codes", "delivered"), partitions)
        self.deliveries.expire()
        self.ready.expire()

    def result(self) -> DataFrame:
        return self.ready.read()


def _get_earliest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.groupBy(*_EXPECTED_POINT_KEYS).agg(
        F.min("delivered_at").alias("delivered_at")
    )
