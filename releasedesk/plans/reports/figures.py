"""Latest values and changes for each series in a frame, shared by all publishers' reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, transform

from releasedesk.functions.frames import (
    PERIODS_PER_YEAR,
    accumulated_change,
    last_date,
    period_change,
    array_index_of,
)
from releasedesk.functions.structs import struct_of


def with_figures(frames: DataFrame) -> DataFrame:
    """Add ``last_date`` and ``figures``, an array with one struct per series in the frame.

    ``value``, ``previous`` and ``twelve_back`` are the latest value and the values lagged by one and twelve
    periods. ``change_pct`` is the percent change from the previous value. ``accumulated_pct`` compares the sum of
    the last twelve values with the sum of the preceding twelve. Both columns are null for rows without a frame.
    """

    def build_figure(series: Column) -> Column:
        values = series["obs_values"]
        return struct_of(
            label_pos=series["label_pos"],
            label=series["label"],
            value=get(values, 0),
            previous=get(values, 1),
            twelve_back=get(values, PERIODS_PER_YEAR),
            change_pct=period_change(values),
            accumulated_pct=accumulated_change(values),
        )

    return frames.withColumns(
        {"last_date": last_date(), "figures": transform("series", build_figure)}
    )


def labelled(label: str | Column) -> Column:
    """Return the figures for the series with this label, or null if the frame has no such series."""
    return get("figures", array_index_of("figures.label", label))
