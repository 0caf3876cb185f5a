"""Period-over-period changes and rolling aggregates. Unless noted otherwise, periods are rows, not calendar time."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, last, when, year

from releasedesk.functions.frames import PERIODS_PER_YEAR
from releasedesk.functions.numbers import percent_change, snap_to_zero


def date_window(keys: Sequence[str], date_col: str = "obs_date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(date_col)


def period_change(value: Column, periods: int, window: WindowSpec) -> Column:
    """Return the percent change from the value ``periods`` rows earlier."""
    return percent_change(value, lag(value, periods).over(window))


def forward_fill(value: Column, window: WindowSpec) -> Column:
    """Return the latest non-null value at or before the current row."""
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def rolling_sum(value: Column, periods: int, window: WindowSpec) -> Column:
    """Sum the current row and the ``periods - 1`` preceding rows; return null if any is missing or null."""
    rolling_window = window.rowsBetween(1 - periods, Window.currentRow)
    return when(
        count(value).over(rolling_window) == periods, F.sum(value).over(rolling_window)
    )


def with_period_changes(df: DataFrame, value_col: str, window: WindowSpec) -> DataFrame:
    """Add ``change_1_pct`` and ``change_12_pct``, the percent changes from one and twelve rows earlier."""
    return df.withColumns(
        {
            f"change_{periods}_pct": period_change(col(value_col), periods, window)
            for periods in (1, PERIODS_PER_YEAR)
        }
    )


def with_accumulated_change(
    df: DataFrame, value_col: str, window: WindowSpec
) -> DataFrame:
    """Add the rolling ``sum_12`` and ``accumulated_pct``, its percent change from twelve rows earlier."""
    summed = df.withColumn(
        "sum_12", snap_to_zero(rolling_sum(col(value_col), PERIODS_PER_YEAR, window))
    )
    return summed.withColumn(
        "accumulated_pct",
        snap_to_zero(period_change(col("sum_12"), PERIODS_PER_YEAR, window)),
    )


def with_moving_averages(
    df: DataFrame, output_names: Mapping[str, str], periods: int, window: WindowSpec
) -> DataFrame:
    """Add trailing moving averages over ``periods`` rows; ``output_names`` maps input columns to output columns.

    An average is null if any row in its window is missing or null. Spark recomputes a sliding window frame for
    every row. Adding a few short block sums instead takes 33 additions for 252 rows and, unlike a difference of
    running totals, does not accumulate rounding error.
    """
    block_size = min(
        size for size in range(math.isqrt(periods), periods + 1) if periods % size == 0
    )

    def sum_blocks(name: str) -> Column:
        return sum(
            (
                lag(name, offset).over(window)
                for offset in range(block_size, periods, block_size)
            ),
            col(name),
        )

    return (
        df.withColumns(
            {
                name: rolling_sum(col(column), block_size, window)
                for column, name in output_names.items()
            }
        )
        .withColumns({name: sum_blocks(name) for name in output_names.values()})
        .withColumns(
            {name: snap_to_zero(col(name) / periods) for name in output_names.values()}
        )
    )


def with_year_ago_change(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``year_ago_value``, the value exactly one calendar year earlier, and the year-over-year ``change_pct``.

    Encoded as yyyyMMdd, dates a year apart differ by 10000, so a range frame finds the earlier date without a
    self-join. 29 February uses an offset of 10001 to match the 28th.
    """
    month_day = expr("month(obs_date) * 100 + day(obs_date)")
    window = Window.partitionBy(*keys).orderBy(year("obs_date") * 10000 + month_day)
    same_day, day_before = (
        F.max("obs_value").over(window.rangeBetween(-offset, -offset))
        for offset in (10000, 10001)
    )
    with_year_ago = points.withColumn(
        "year_ago_value", when(month_day == 229, day_before).otherwise(same_day)
    )
    return with_year_ago.withColumn(
        "change_pct", percent_change(col("obs_value"), col("year_ago_value"))
    )
