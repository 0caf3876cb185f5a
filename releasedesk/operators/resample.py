"""Resample series to a regular calendar frequency and fill the gaps.

The input has one row per key and ``obs_date``. A single shuffle by key serves both the aggregation and the
gap filling. ``tasks`` sets the partition count of that shuffle; if it is omitted, Spark chooses the count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    max_by,
    sequence,
    when,
    year,
    zeroifnull,
)

from releasedesk.functions.dates import month_end, month_number
from releasedesk.functions.numbers import snap_to_zero
from releasedesk.operators.changes import date_window


def fill_gaps(
    df: DataFrame, keys: Sequence[str], period_col: str, through: Column | None = None
) -> DataFrame:
    """Add a row of nulls for each period missing from a key, up to its last row or ``through``.

    Periods are integer day, month or year numbers, because Spark generates integer sequences much faster than date
    sequences. Each row is exploded into the periods up to the next row, which avoids joining a calendar table.
    """
    period = col(period_col)
    if through is not None:
        df = df.filter(period <= through)
    fill_end = coalesce(
        lead(period_col).over(date_window(keys, period_col)) - 1,
        period if through is None else through,
    )
    exploded = df.withColumn("until", fill_end).withColumn(
        "filled", explode(sequence(period, "until"))
    )
    value_cols = [name for name in df.columns if name not in (*keys, period_col)]
    return exploded.select(
        *keys,
        col("filled").alias(period_col),
        *(when(col("filled") == period, col(name)).alias(name) for name in value_cols),
    )


def month_sums(
    points: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Return ``month_total`` and ``value_count`` per key and ``month_end``; a month without values sums to zero."""
    monthly_totals = (
        _repartition_by_key(points, keys, tasks)
        .groupBy(*keys, month_number(col("obs_date")).alias("month"))
        .agg(
            F.sum("obs_value").alias("month_total"),
            count("obs_value").alias("value_count"),
        )
    )
    return fill_gaps(monthly_totals, keys, "month").select(
        *keys,
        month_end(col("month")).alias("month_end"),
        snap_to_zero(zeroifnull("month_total")).alias("month_total"),
        zeroifnull("value_count").alias("value_count"),
    )


def year_end_levels(
    points: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Return the latest non-null value and its date per key and ``year_end``; empty years are not forward-filled."""
    non_null_value_date = expr("CASE WHEN obs_value IS NOT NULL THEN obs_date END")
    yearly_levels = (
        _repartition_by_key(points, keys, tasks)
        .groupBy(*keys, year("obs_date").alias("year"))
        .agg(
            max_by("obs_value", non_null_value_date).alias("year_level"),
            F.max(non_null_value_date).alias("level_date"),
        )
    )
    return fill_gaps(yearly_levels, keys, "year").selectExpr(
        *keys, "make_date(year, 12, 31) AS year_end", "year_level", "level_date"
    )


def _repartition_by_key(
    points: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    return (
        points.repartition(*keys) if tasks is None else points.repartition(tasks, *keys)
    )
