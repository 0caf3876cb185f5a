"""Track revisions to a point's value across fetches.

Fetches must be sorted, and their number is unbounded, so a first scan aggregates them to one row per point and
hour. Raw fetches are re-read only for hours in which the value changed, and each of those hours is
deduplicated and sorted separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from releasedesk.functions.numbers import finite
from releasedesk.operators.latest import POINT_KEY
from releasedesk.operators.skew import find_skewed_keys, estimate_partition_count
from releasedesk.operators.wanted import prefilter
from releasedesk.storage.scratch import materialize_as_parquet

# Hot series threshold: a series with at most this many rows is sorted without pre-aggregation.
POLLED_SERIES_ROWS = 200_000

_POINT_HOUR_KEY = (*POINT_KEY, "hour")
_FETCH_COLUMNS = (*POINT_KEY, "fetched_at", "obs_value")


def find_revised_points(points: DataFrame) -> DataFrame:
    """Return the points whose value changed between consecutive fetches, ignoring null and non-finite values."""
    fetches = _with_hour(points.filter(finite(col("obs_value")).isNotNull()))
    point_window = Window.partitionBy(*POINT_KEY)
    is_revised = F.min("lowest").over(point_window) < F.max("highest").over(
        point_window
    )
    # Most hours have a single fetch, so map-side aggregation would buffer nearly every input row.
    num_partitions = estimate_partition_count(points)
    hourly_stats = _aggregate_by_hour(fetches.repartition(num_partitions, *POINT_KEY))
    hourly_stats = materialize_as_parquet(
        hourly_stats.withColumn("ever_moved", is_revised).filter("ever_moved")
    )

    intervals = _to_fetch_intervals(hourly_stats.filter("lowest = highest"), "lowest")
    changed_hour_fetches = _prefilter_fetches_by_hour(
        fetches, hourly_stats.filter("lowest < highest")
    )
    if changed_hour_fetches is not None:
        hourly_intervals = _merge_fetch_intervals(
            _to_fetch_intervals(changed_hour_fetches, "obs_value"), _POINT_HOUR_KEY
        )
        intervals = intervals.unionByName(hourly_intervals.filter("revisions > 0"))
    return _merge_fetch_intervals(
        intervals.repartition(num_partitions, *POINT_KEY), POINT_KEY
    ).selectExpr(
        *POINT_KEY,
        "revisions",
        "first_value",
        "last_value",
        "last_value - first_value AS correction",
        "revised_at",
    )


def build_point_versions(points: DataFrame) -> DataFrame:
    """Build each point's SCD Type 2 history, with one row per run of consecutive fetches with the same value.

    Null counts as a value. Each version has a ``version_no``, ``valid_from`` (its first fetch), ``confirmed_at``
    (its last fetch) and ``valid_to`` (the start of the next version, if any).

    Most points have a few fetches that are days apart, and those are sorted in a single shuffle. Only hot
    (frequently polled) series are pre-aggregated by hour.
    """
    fetches = points.withColumn("obs_value", finite(col("obs_value"))).select(
        *_FETCH_COLUMNS
    )
    hot_series, row_count = _get_hot_series_and_row_count(points)
    if hot_series:
        is_hot = col("series_code").isin(hot_series)
        # Materialize the hot series so that re-reading hours with a value change does not scan the other series.
        run_boundaries = _get_run_boundaries(
            _with_hour(materialize_as_parquet(fetches.filter(is_hot)))
        )
        fetches = fetches.filter(~is_hot | isnull("series_code")).unionByName(
            run_boundaries
        )

    fetch_window = Window.partitionBy(*POINT_KEY).orderBy("fetched_at")
    version_starts = (
        fetches.repartition(estimate_partition_count(points, row_count), *POINT_KEY)
        .select(
            "*",
            _differs_at_offset(-1, POINT_KEY).alias("is_start"),
            lag("fetched_at").over(fetch_window).alias("fetch_before"),
            F.max("fetched_at")
            .over(Window.partitionBy(*POINT_KEY))
            .alias("last_fetch"),
        )
        .filter("is_start")
    )
    return version_starts.select(
        *POINT_KEY,
        row_number().over(fetch_window).alias("version_no"),
        "obs_value",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(fetch_window).alias("valid_to"),
        coalesce(lead("fetch_before").over(fetch_window), "last_fetch").alias(
            "confirmed_at"
        ),
    )


def _get_hot_series_and_row_count(points: DataFrame) -> tuple[list[str], int]:
    """Return the hot series codes and the total row count, computed in a single scan.

    The total comes from the rollup's null-code row and is clamped to a minimum of ``POLLED_SERIES_ROWS``.
    """
    counts = points.rollup("series_code").count()
    skewed_keys = find_skewed_keys(
        counts, ["series_code", "count"], POLLED_SERIES_ROWS, tally="max(count)"
    ).collect()
    series_codes = [
        row["series_code"] for row in skewed_keys if row["series_code"] is not None
    ]
    return series_codes, max(
        (row["count"] for row in skewed_keys), default=POLLED_SERIES_ROWS
    )


def _get_run_boundaries(fetches: DataFrame) -> DataFrame:
    """Return the first and last fetch of each run of equal values, per point and hour."""
    has_null = expr("any(obs_value IS NULL) AS has_null")
    hourly_stats = materialize_as_parquet(
        _aggregate_by_hour(fetches, F.max("fetched_at").alias("until"), has_null)
    )
    has_changed = expr("lowest IS NOT NULL AND (lowest < highest OR has_null)")

    boundaries = hourly_stats.filter(~has_changed).selectExpr(
        *POINT_KEY,
        "explode(array_distinct(array(fetched_at, until))) AS fetched_at",
        "lowest AS obs_value",
    )
    changed_hour_fetches = _prefilter_fetches_by_hour(
        fetches, hourly_stats.filter(has_changed)
    )
    if changed_hour_fetches is not None:
        is_boundary = _differs_at_offset(-1, _POINT_HOUR_KEY) | _differs_at_offset(
            1, _POINT_HOUR_KEY
        )
        boundaries = boundaries.union(
            changed_hour_fetches.withColumn("is_end", is_boundary)
            .filter("is_end")
            .select(*_FETCH_COLUMNS)
        )
    return boundaries


def _with_hour(points: DataFrame) -> DataFrame:
    return points.withColumn(
        "hour", expr("unix_date(to_date(fetched_at)) * 24L + hour(fetched_at)")
    )


def _aggregate_by_hour(fetches: DataFrame, *extra_aggs: Column) -> DataFrame:
    first_fetch = F.min("fetched_at").alias("fetched_at")
    value_bounds = F.min("obs_value").alias("lowest"), F.max("obs_value").alias(
        "highest"
    )
    return fetches.groupBy(*_POINT_HOUR_KEY).agg(
        first_fetch, *value_bounds, *extra_aggs
    )


def _prefilter_fetches_by_hour(
    fetches: DataFrame, hours: DataFrame
) -> DataFrame | None:
    """Return the distinct fetches matching ``hours``, or None if ``hours`` is empty.

    The result may include a few false positives. Filtering on the overall time range enables file pruning.
    """
    min_hour, max_hour = hours.agg(F.min("hour"), F.max("hour")).first()
    if min_hour is None:
        return None
    start, end = (
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '{hour}' HOUR"
        for hour in (min_hour, max_hour + 1)
    )
    return prefilter(
        fetches.filter(f"fetched_at >= {start} AND fetched_at < {end}"),
        hours,
        _POINT_HOUR_KEY,
    ).distinct()


def _differs_at_offset(offset: int, keys: Sequence[str]) -> Column:
    """Return whether the fetch ``offset`` rows from the current one is missing or has a different value."""
    value = struct("obs_value")
    return (
        ~lead(value, offset)
        .over(Window.partitionBy(*keys).orderBy("fetched_at"))
        .eqNullSafe(value)
    )


def _to_fetch_intervals(df: DataFrame, value: str) -> DataFrame:
    """Convert each row to a fetch interval with a constant value and no revisions."""
    return df.selectExpr(
        *_POINT_HOUR_KEY,
        "fetched_at",
        f"{value} AS first_value",
        f"{value} AS last_value",
        "0L AS revisions",
        "CAST(NULL AS TIMESTAMP_NTZ) AS revised_at",
    )


def _merge_fetch_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's fetch intervals into one, counting a value change between adjacent intervals as a revision."""
    previous_value = lag("last_value").over(
        Window.partitionBy(*keys).orderBy("fetched_at")
    )
    return (
        intervals.withColumn("jumps", col("first_value") != previous_value)
        .groupBy(*keys)
        .agg(
            F.min("fetched_at").alias("fetched_at"),
            min_by("first_value", "fetched_at").alias("first_value"),
            max_by("last_value", "fetched_at").alias("last_value"),
            (F.sum("revisions") + count_if("jumps")).alias("revisions"),
            F.max(coalesce("revised_at", when(col("jumps"), col("fetched_at")))).alias(
                "revised_at"
            ),
        )
    )
