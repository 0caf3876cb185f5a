"""Freshness and fetch coverage metrics for bank series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    to_date,
    trunc,
    when,
    xxhash64,
)

from releasedesk.functions.dates import month_number, previous_month
from releasedesk.functions.wording import trend_label

# 2^14 HyperLogLog registers give a standard error of 0.8% at 16 KB per sketch.
_SKETCH_BITS = 14


def check_freshness(current_points: DataFrame, run_day: date) -> DataFrame:
    """Return each series' date range, latest value and ``status`` relative to the month before the run day."""
    series_stats = current_points.groupBy("series_code").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        max_by("obs_value", "obs_date").alias("last_value"),
        count("*").alias("point_count"),
        count("obs_value").alias("value_count"),
    )
    months_behind = month_number(lit(previous_month(run_day))) - month_number(
        col("last_date")
    )
    freshness = trend_label(months_behind, up="stale", down="ahead", flat="fresh")
    return series_stats.withColumns(
        {
            "months_behind": months_behind,
            "status": when(col("value_count") == 0, "no_data").otherwise(freshness),
        }
    )


def estimate_fetch_coverage(points: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series, points and month-to-date series per fetch day.

    Only HyperLogLog sketches are shuffled, one per task and day. The month-to-date estimate merges the
    daily sketches, so the points are scanned once.
    """
    daily_sketches = points.groupBy(to_date("fetched_at").alias("fetch_day")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("series_code"), _SKETCH_BITS).alias("series"),
        hll_sketch_agg(xxhash64("series_code", "obs_date"), _SKETCH_BITS).alias(
            "points"
        ),
    )
    month_to_date_window = Window.partitionBy(trunc("fetch_day", "month")).orderBy(
        "fetch_day"
    )
    return daily_sketches.select(
        "fetch_day",
        "row_count",
        hll_sketch_estimate("series").alias("series_estimate"),
        hll_sketch_estimate("points").alias("point_estimate"),
        hll_sketch_estimate(hll_union_agg("series").over(month_to_date_window)).alias(
            "month_series_estimate"
        ),
    )
