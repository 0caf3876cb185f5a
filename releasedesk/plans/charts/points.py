"""Chart points: the common schema used to store and render every chart type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from releasedesk.functions.structs import struct_of
from releasedesk.functions.wording import fixed

CHART_KEY = ("publisher", "indicator")
POINT_SCHEMA = (
    "style STRING, obs_date DATE, tick_label STRING, panel STRING, series STRING, series_no INT, "
    "obs_value DOUBLE, base DOUBLE, colour STRING, label STRING, label_y DOUBLE"
)

# The latest twelve months plus the same month of the previous year.
BAR_MONTHS = 13

_PALETTE = (
    "royalblue",
    "darkorange",
    "seagreen",
    "crimson",
    "purple",
    "teal",
    "saddlebrown",
    "slategray",
)


class ChartStyle(StrEnum):
    """The series layout and axes used by a chart."""

    GROUPED_BARS = "grouped_bars"
    STACKED_BARS = "stacked_bars"
    RATE_LINES = "rate_lines"
    INDEX_LINES = "index_lines"
    GAP_LINE = "gap_line"


BAR_STYLES = (ChartStyle.GROUPED_BARS.value, ChartStyle.STACKED_BARS.value)


@dataclass(frozen=True)
class Mark:
    """Column expressions that map a row of chart data to one series' point for that date.

    A bar extends from ``base`` to ``base + value``, with ``label`` placed at that end unless ``label_y``
    is set. By default, series are numbered and coloured in the order of the marks.
    """

    series: Column | str
    value: Column
    label: Column
    label_y: Column | None = None
    base: Column | None = None
    colour: Column | str | None = None
    series_no: Column | None = None


def bar_mark(
    series: Column | str, value_col: str, decimals: int, **options: Column | str
) -> Mark:
    """Create a mark that plots ``value_col`` and uses the formatted value as its label."""
    value = col(value_col)
    return Mark(series, value, fixed(value, decimals), **options)


def sign_colour(value: Column) -> Column:
    return when(value < 0, "firebrick").otherwise("mediumblue")


def to_chart_points(
    chart_df: DataFrame, style: ChartStyle, marks: Sequence[Mark]
) -> DataFrame:
    """Return one row per input row and mark, with the ``CHART_KEY`` and ``POINT_SCHEMA`` columns.

    ``chart_df`` must have the key columns and ``obs_date``. Optional ``tick_label``, ``panel`` and ``entry_id``
    columns are passed through. Line charts get no default ``tick_label``, as their ticks come from the date range.
    """
    input_cols = chart_df.columns
    tick_label = (
        "date_format(obs_date, 'MMM/yy')" if style in BAR_STYLES else "string(NULL)"
    )
    mark_structs = array(
        *(
            _mark_to_struct(mark, series_no)
            for series_no, mark in enumerate(marks, start=1)
        )
    )
    default_colour = f"elt(pmod(mark.series_no - 1, {len(_PALETTE)}) + 1, {', '.join(map(repr, _PALETTE))})"
    return chart_df.withColumn("mark", explode(mark_structs)).selectExpr(
        *CHART_KEY,
        *({"entry_id"} & set(input_cols)),
        f"'{style}' AS style",
        "obs_date",
        "tick_label" if "tick_label" in input_cols else f"{tick_label} AS tick_label",
        "panel" if "panel" in input_cols else "'' AS panel",
        "mark.series",
        "mark.series_no",
        "mark.obs_value",
        "mark.base",
        f"nvl(mark.colour, {default_colour}) AS colour",
        "mark.label",
        "nvl(mark.label_y, mark.base + mark.obs_value) AS label_y",
    )


def _mark_to_struct(mark: Mark, default_series_no: int) -> Column:
    return struct_of(
        series=mark.series,
        series_no=default_series_no if mark.series_no is None else mark.series_no,
        obs_value=mark.value,
        base=0.0 if mark.base is None else mark.base,
        colour=mark.colour,
        label=mark.label,
        label_y=mark.label_y,
    )
