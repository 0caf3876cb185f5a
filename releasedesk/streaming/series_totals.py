"""Streaming jobs that aggregate fetched data points into per-series metrics.

Each row stores the few current points that its metrics are computed from. A revision replaces the matching
point and the metrics are recomputed, which avoids double counting and rescanning history. Each batch is
read once and aggregated to one row per key, regardless of how often a series was polled, and only those
keys are upserted.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, get, last_day

from releasedesk.functions.frames import (
    ACCUMULATION_PERIODS,
    accumulated_change,
    period_change,
    total,
)
from releasedesk.functions.numbers import snap_to_zero
from releasedesk.operators.latest import get_current_points
from releasedesk.operators.merge import merge_points, collect_point_lists
from releasedesk.operators.wanted import prefilter, filter_by_keys
from releasedesk.sources.catalogs import explode_entry_codes
from releasedesk.storage.scratch import materialize_as_parquet
from releasedesk.storage.versioned import LayeredTable
from releasedesk.streaming.job import StreamJob

_POINTS = (
    "points ARRAY<STRUCT<obs_date DATE, fetched_at TIMESTAMP_NTZ, obs_value DOUBLE>>"
)


class SeriesHeadlines(StreamJob):
    """Maintains each series' latest value, period-over-period change and twelve-period accumulated change.

    Observation dates are never deleted, so points older than the latest 24 can be safely discarded.
    """

    source = "series_points"

    @cached_property
    def headlines(self) -> LayeredTable:
        schema = f"series_code STRING, last_date DATE, last_value DOUBLE, mom_pct DOUBLE, yoy_pct DOUBLE, {_POINTS}"
        return LayeredTable(self.folder / "headlines", schema, keys=["series_code"])

    def absorb(self, batch_df: DataFrame) -> None:
        keys = self.headlines.keys
        updates_df = materialize_as_parquet(
            collect_point_lists(
                get_current_points(batch_df), keys, ACCUMULATION_PERIODS
            )
        )
        merged_df = merge_points(
            self.headlines.read(updates_df), updates_df, keys, ACCUMULATION_PERIODS
        )
        values = col("points.obs_value")
        metrics = {
            "last_date": get("points.obs_date", 0),
            "last_value": get(values, 0),
            "mom_pct": snap_to_zero(period_change(values)),
            "yoy_pct": snap_to_zero(accumulated_change(values)),
        }
        self.headlines.put(merged_df.withColumns(metrics))
        self.headlines.expire()

    def result(self) -> DataFrame:
        return self.headlines.read().drop("points")


class FlowMonthTotals(StreamJob):
    """Maintains monthly totals for the series referenced by flow entries in the bank catalog."""

    source = "series_points"

    @cached_property
    def totals(self) -> LayeredTable:
        schema = f"series_code STRING, month_end DATE, month_total DOUBLE, through_date DATE, {_POINTS}"
        return LayeredTable(
            self.folder / "month_totals", schema, keys=["series_code", "month_end"]
        )

    def absorb(self, batch_df: DataFrame) -> None:
        flow_codes_df = explode_entry_codes(
            self.landing["bank_catalog"].filter("text_report = 'flow'")
        )
        current_df = get_current_points(
            prefilter(batch_df, flow_codes_df, ["series_code"])
        )
        daily_df = filter_by_keys(
            current_df, flow_codes_df, ["series_code"]
        ).withColumn("month_end", last_day("obs_date"))
        updates_df = materialize_as_parquet(
            collect_point_lists(daily_df, self.totals.keys)
        )
        merged_df = merge_points(
            self.totals.read(updates_df), updates_df, self.totals.keys
        )
        month_total = total(array_compact("points.obs_value"))
        metrics = {
            "month_total": month_total,
            "through_date": get("points.obs_date", 0),
        }
        self.totals.put(merged_df.withColumns(metrics))
        self.totals.expire()

    def result(self) -> DataFrame:
        return self.totals.read().drop("points")
