"""Queries over the bank's series: current values, changes, resampling and maintenance."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from releasedesk.functions.dates import month_label
from releasedesk.operators import changes, resample
from releasedesk.operators.frames import explode_cells
from releasedesk.operators.latest import (
    POINT_KEY,
    get_current_points,
    with_recency_rank,
)
from releasedesk.operators.revisions import find_revised_points
from releasedesk.operators.seasonal import score_latest_anomaly
from releasedesk.operators.skew import estimate_partition_count
from releasedesk.plans.charts.points import BAR_MONTHS
from releasedesk.plans.series_health import estimate_fetch_coverage, check_freshness
from releasedesk.plans.series_store import (
    VintageHistory,
    current_points_table,
    merge_fetches,
)
from releasedesk.queries import DEFAULT_RUN_DAY
from releasedesk.sources.bank import build_bank_frames, get_pct_change_rows
from releasedesk.sources.landing import Landing
from releasedesk.storage.scratch import resolve_output_folder

_SERIES_KEY = ["series_code"]


def _load_current_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_points(Landing(spark, data_dir)["series_points"]).drop(
        "fetched_at"
    )


def _resample_current_points(
    spark: SparkSession, data_dir: str, by_period: Callable[..., DataFrame]
) -> DataFrame:
    """Resample the current points in bounded-size partitions. Polled series are split by date to avoid skew."""
    points = Landing(spark, data_dir)["series_points"]
    num_partitions = estimate_partition_count(points)
    return by_period(
        get_current_points(points.repartition(num_partitions, *POINT_KEY)).drop(
            "fetched_at"
        ),
        _SERIES_KEY,
        num_partitions,
    )


def indicator_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank entry's labelled series, aligned on date and scaled by the entry's multiplier."""
    landing = Landing(spark, data_dir)
    frames = build_bank_frames(landing["bank_catalog"], landing["series_points"])
    return explode_cells(frames).select(
        "entry_id", "obs_date", "label", "label_pos", "obs_value"
    )


def raw_index_to_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly and twelve-month accumulated change for entries delivered as index levels."""
    landing = Landing(spark, data_dir)
    frames = build_bank_frames(
        landing["bank_catalog"].filter("is_raw"), landing["series_points"]
    )
    return get_pct_change_rows(frames).select(
        "entry_id", "obs_date", "mom_pct", "yoy_pct"
    )


def series_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's change at lags of one and twelve observations."""
    return changes.with_period_changes(
        _load_current_points(spark, data_dir),
        "obs_value",
        changes.date_window(_SERIES_KEY),
    )


def series_padded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same changes as ``series_period_changes`` after forward-filling nulls."""
    window = changes.date_window(_SERIES_KEY)
    filled = changes.forward_fill(col("obs_value"), window).alias("filled_value")
    return changes.with_period_changes(
        _load_current_points(spark, data_dir).select(*POINT_KEY, filled),
        "filled_value",
        window,
    )


def series_accumulated_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve-point rolling sum and its change from the preceding twelve points."""
    points = _load_current_points(spark, data_dir)
    return changes.with_accumulated_change(
        points, "obs_value", changes.date_window(_SERIES_KEY)
    ).drop("obs_value")


def series_year_ago_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's year-over-year change, matching by date so that gaps cannot shift the comparison."""
    return changes.with_year_ago_change(
        _load_current_points(spark, data_dir), _SERIES_KEY
    )


def series_month_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series summed by calendar month, without gaps."""
    return _resample_current_points(spark, data_dir, resample.month_sums)


def series_year_end_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' last non-null value per year, including years with no data."""
    return _resample_current_points(spark, data_dir, resample.year_end_levels)


def series_latest_points(
    spark: SparkSession, data_dir: str, count: int = BAR_MONTHS
) -> DataFrame:
    """Return the latest ``count`` points of each series, by default as many as a bar chart shows."""
    latest = with_recency_rank(
        _load_current_points(spark, data_dir), _SERIES_KEY
    ).filter(col("recency") <= count)
    return latest.select(
        *POINT_KEY,
        "obs_value",
        "recency",
        month_label(col("obs_date")).alias("month_label"),
    )


def series_freshness(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each series' date range and whether it is empty, behind, up to date or ahead."""
    return check_freshness(_load_current_points(spark, data_dir), run_day)


def series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that the source revised between fetches, with the size of each revision."""
    return find_revised_points(Landing(spark, data_dir)["series_points"])


def series_fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of series and points fetched each day."""
    return estimate_fetch_coverage(Landing(spark, data_dir)["series_points"])


def series_release_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each monthly series' latest value deviates from its trend and seasonality."""
    return score_latest_anomaly(_load_current_points(spark, data_dir))


def series_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert points fetched since the start of ``run_day``'s month into ``current_points`` and return that table.

    If the table does not exist yet, it is first built from the earlier fetches.
    """
    points = Landing(spark, data_dir)["series_points"]
    is_new = col("fetched_at") >= run_day.replace(day=1)
    table = current_points_table(
        resolve_output_folder(spark, output_dir) / "current_points"
    )
    if not table.exists():
        table.create(get_current_points(points.filter(~is_new)))
    merge_fetches(table, points.filter(is_new))
    return table.read_with_actions()


def series_vintage_history(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest points fetched since the start of ``run_day``'s month into ``vintages`` and return all point versions.

    If the table does not exist yet, it is first built from the earlier fetches.
    """
    points = Landing(spark, data_dir)["series_points"]
    is_new = col("fetched_at") >= run_day.replace(day=1)
    vintages = VintageHistory(resolve_output_folder(spark, output_dir) / "vintages")
    if not vintages.exists():
        vintages.take_in(points.filter(~is_new))
    vintages.take_in(points.filter(is_new))
    return vintages.read()
