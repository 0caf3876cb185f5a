"""Statistics bureau indicator report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, get, lit

from releasedesk.functions.frames import (
    ANNUAL_LABEL,
    MONTHLY_LABEL,
    last_date,
    get_series_values,
)
from releasedesk.functions.wording import fill, fixed
from releasedesk.plans.reports.posts import rise_or_fall


def with_latest_measures(frames: DataFrame) -> DataFrame:
    """Add ``last_date`` with its ``monthly_pct`` and ``annual_pct``."""
    monthly, annual = (
        get(get_series_values(label), 0) for label in (MONTHLY_LABEL, ANNUAL_LABEL)
    )
    return frames.withColumns(
        {"last_date": last_date(), "monthly_pct": monthly, "annual_pct": annual}
    )


def build_percent_lines(frames: DataFrame) -> DataFrame:
    """Return each entry's latest figures with a heading and a formatted line for each non-null figure."""
    return with_latest_measures(frames).select(
        "entry_id",
        "last_date",
        "monthly_pct",
        "annual_pct",
        fill("## {indicator}, referência {last_date:MM-yyyy}:").alias("heading"),
        _format_change_line(col("monthly_pct"), "mensal").alias("monthly_line"),
        _format_change_line(col("annual_pct"), "em 12 meses").alias("annual_line"),
    )


def _format_change_line(change: Column, period_label: str) -> Column:
    return concat(
        rise_or_fall(change), lit(" de "), fixed(change, 2), lit(f"% {period_label}.")
    )
