"""Line charts and their axes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, concat, lit, posexplode, when

from releasedesk.functions.axes import even_ticks, month_ticks, value_ticks
from releasedesk.functions.frames import last_date
from releasedesk.functions.wording import fixed
from releasedesk.operators.frames import explode_cells, limit_to_latest_dates
from releasedesk.plans.charts.points import Mark, ChartStyle, to_chart_points
from releasedesk.plans.fuel_history import ADJUSTMENT_THRESHOLD_PCT
from releasedesk.plans.reports.fuel import fuel_title
from releasedesk.sources.fuel import unpivot_by_fuel

RATE_MONTHS = 61
INDEX_MONTHS = 60

_RATE_TICK_MONTHS = 4
_INDEX_TICK_COUNT = 30
_GAP_GRID_STEP = 5


def build_rate_lines(frames: DataFrame) -> DataFrame:
    """Build lines for the last five years of interest rates. Missing values leave a break in the line."""
    return _build_lines(
        limit_to_latest_dates(frames, RATE_MONTHS), decimals=2, unit="%"
    )


def build_index_lines(frames: DataFrame) -> DataFrame:
    """Build lines for the last five years of survey indexes."""
    return _build_lines(
        limit_to_latest_dates(frames, INDEX_MONTHS), decimals=2, unit=""
    )


def _build_lines(frames: DataFrame, decimals: int, unit: str) -> DataFrame:
    """Explode frames to one row per series and date, formatting each series' latest value as ``end_label``."""
    end_label = when(
        col("back") == 0, concat(fixed(col("obs_value"), decimals), lit(unit))
    )
    return explode_cells(frames).withColumn("end_label", end_label)


def rate_points(frames: DataFrame) -> DataFrame:
    return to_chart_points(
        build_rate_lines(frames), ChartStyle.RATE_LINES, [_labelled_line_mark()]
    )


def index_points(frames: DataFrame) -> DataFrame:
    return to_chart_points(
        build_index_lines(frames), ChartStyle.INDEX_LINES, [_labelled_line_mark()]
    )


def gap_points(frames: DataFrame) -> DataFrame:
    """Return chart points for a fuel's full price gap history as a single line."""
    mark = Mark("Defasagem no dia", col("obs_value"), col("end_label"))
    return to_chart_points(
        _build_lines(frames, decimals=0, unit="%"), ChartStyle.GAP_LINE, [mark]
    )


def _labelled_line_mark() -> Mark:
    return Mark(
        col("label"), col("obs_value"), col("end_label"), series_no=col("label_pos")
    )


def rate_ticks(first: Column, last: Column) -> Column:
    return month_ticks(first, last, every=_RATE_TICK_MONTHS)


def index_ticks(first: Column, last: Column) -> Column:
    return even_ticks(first, last, count=_INDEX_TICK_COUNT)


def build_date_ticks(frames: DataFrame, style: ChartStyle) -> DataFrame:
    """Return one row per date axis tick for each frame's rate or index chart."""
    months, tick_fn = (
        (RATE_MONTHS, rate_ticks)
        if style is ChartStyle.RATE_LINES
        else (INDEX_MONTHS, index_ticks)
    )
    first_date = array_min(F.slice("dates", 1, months))
    return frames.select(
        "*", posexplode(tick_fn(first_date, last_date())).alias("tick_no", "tick_date")
    )


def gap_grid_ticks(min_value: Column, max_value: Column) -> Column:
    return value_ticks(min_value, max_value, _GAP_GRID_STEP)


def build_gap_axes(history: DataFrame) -> DataFrame:
    """Return the date range, value ticks and lower bound of the adjustment band for each area and fuel."""
    return (
        unpivot_by_fuel(history)
        .groupBy("area", "fuel")
        .agg(
            fuel_title().alias("fuel_title"),
            F.min("gap_date").alias("first_date"),
            F.max("gap_date").alias("last_date"),
            gap_grid_ticks(F.min("gap_pct"), F.max("gap_pct")).alias("ticks"),
        )
        .selectExpr("*", f"least(ticks[0], {ADJUSTMENT_THRESHOLD_PCT}) AS band_bottom")
    )
