"""Tick positions for chart axes, returned as ascending arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    date_add,
    date_sub,
    datediff,
    expr,
    floor,
    greatest,
    last_day,
    least,
    lit,
    log10,
    sequence,
    sort_array,
    transform,
    when,
)


def month_ticks(start_date: Column, end_date: Column, every: int) -> Column:
    """Return both endpoints and the month starts between them, at intervals of ``every`` months."""
    first_month_start = date_add(last_day(date_sub(start_date, 1)), 1)
    ticks = sequence(
        least(first_month_start, end_date), end_date, expr(f"INTERVAL {every} MONTH")
    )
    return sort_array(array_union(ticks, array(start_date, end_date)))


def even_ticks(start_date: Column, end_date: Column, count: int) -> Column:
    """Return ``count`` evenly spaced dates, rounded down and including both endpoints. Short ranges repeat dates."""
    span_days = datediff(end_date, start_date)
    return transform(
        sequence(lit(0), lit(count - 1)),
        lambda i: date_add(start_date, (i * span_days / (count - 1)).cast("int")),
    )


def value_ticks(lowest: Column, highest: Column, step: int) -> Column:
    """Return the shortest sequence of multiples of ``step`` that covers the range."""
    return sequence(floor(lowest / step) * step, ceil(highest / step) * step, lit(step))


def round_ticks(lowest: Column, highest: Column) -> Column:
    """Return a few ticks that cover the range at any scale, using a step of 1, 2 or 5 times a power of ten."""
    span = when(highest > lowest, highest - lowest).otherwise(
        greatest(F.abs(lowest), lit(1.0))
    )
    magnitude = F.pow(10.0, floor(log10(span)))
    step = magnitude * when(span > 4 * magnitude, 1.0).when(
        span > 1.6 * magnitude, 0.5
    ).otherwise(0.2)
    return transform(
        sequence(floor(lowest / step), ceil(highest / step)), lambda i: i * step
    )
