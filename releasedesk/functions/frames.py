"""Expressions over a *frame*: a single row that holds all time series of one indicator.

``dates`` lists the observation dates in descending order. ``series`` holds one struct of ``label_pos``, ``label``
and ``obs_values`` per series, with a value or null for every date. Dates are unique within a frame, so its size
is bounded by the date range, regardless of how often its sources were fetched.

Periods count entries in ``dates``, not calendar time; ``back`` is the offset from the latest date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    expr,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from releasedesk.functions.numbers import percent_change, snap_to_zero

FRAME_COLUMNS = ("dates", "series")

# The labels of an indicator's monthly and twelve-month series.
MONTHLY_LABEL = "MoM"
ANNUAL_LABEL = "YoY"

PERIODS_PER_YEAR = 12
# An accumulated change compares one year of periods with the year before it.
ACCUMULATION_PERIODS = 2 * PERIODS_PER_YEAR


def last_date() -> Column:
    return expr("get(dates, 0)")


def get_series_values(label: str | Column) -> Column:
    """Return the values of the series with this label, or null if it is missing."""
    return get("series.obs_values", array_index_of("series.label", label))


def first_series_values() -> Column:
    """Return the values of the frame's first series."""
    return expr("get(series.obs_values, 0)")


def value_at_date(values: Column, day: Column) -> Column:
    """Return the value for this exact date, with no fallback to nearby dates."""
    return get(values, array_index_of("dates", day))


def total(values: Column) -> Column:
    """Sum an array, returning null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value, snap_to_zero)


def sum_between_dates(values: Column, start_date: Column, end_date: Column) -> Column:
    """Sum the values in an inclusive date range, ignoring nulls and missing dates."""
    offset = size(F.filter("dates", lambda day: day > end_date))
    length = size(F.filter("dates", lambda day: day.between(start_date, end_date)))
    return total(array_compact(F.slice(values, offset + 1, length)))


def complete_window_sum(values: Column, periods: int, back: int | Column = 0) -> Column:
    """Sum the window of ``periods`` values ending at offset ``back``, or return null if any is missing."""
    return when(
        size(values) >= back + periods, total(F.slice(values, back + 1, periods))
    )


def period_change(values: Column, periods: int = 1, back: int | Column = 0) -> Column:
    """Return the percent change relative to the value ``periods`` observations earlier."""
    return percent_change(get(values, back), get(values, back + periods))


def accumulated_change(values: Column, back: int | Column = 0) -> Column:
    """Return the percent change of a twelve-period sum relative to the preceding twelve periods."""
    current, previous = (
        complete_window_sum(values, PERIODS_PER_YEAR, start)
        for start in (back, back + PERIODS_PER_YEAR)
    )
    return percent_change(current, previous)


def deduplicate_by_date(rows: Column) -> Column:
    """Sort structs whose first field is ``obs_date`` in descending order and keep the greatest one per date."""

    def keep_first_per_date(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda row, i: ~row["obs_date"].eqNullSafe(get(ordered, i - 1)["obs_date"]),
        )

    # A single-element array binds the sorted rows to a lambda variable, which avoids re-sorting for every element.
    return transform(array(sort_array(rows, asc=False)), keep_first_per_date)[0]


def array_index_of(array_col: str, item: Column | str) -> Column:
    """Return the item's zero-based index, or -1 if it is absent (for which ``get`` returns null)."""
    return array_position(array_col, item).cast("int") - 1
