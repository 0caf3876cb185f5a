"""Fuel price gap report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, when

from releasedesk.functions.frames import (
    first_series_values,
    complete_window_sum,
    last_date,
)
from releasedesk.functions.numbers import snap_to_zero
from releasedesk.functions.wording import lookup_option, fill
from releasedesk.plans.fuel_history import BUSINESS_DAYS_PER_YEAR
from releasedesk.plans.reports.posts import format_post
from releasedesk.sources.fuel import FUEL_TITLES


def fuel_title() -> Column:
    return lookup_option(col("fuel"), FUEL_TITLES)


def gap_title() -> Column:
    return fill("Defasagem {fuel} em {area}", fuel=fuel_title())


def gap_colour(gap: Column) -> Column:
    return when(gap < 0, "red").otherwise("green")


def build_gap_reports(frames: DataFrame) -> DataFrame:
    """Add the latest gap, its one-year mean and the ``body`` to the output of ``build_gap_frames``."""
    gap = get(first_series_values(), 0)
    figures = {
        "last_date": last_date(),
        "gap_pct": gap,
        "whole_pct": gap.try_cast("bigint"),
        "mean_252": snap_to_zero(
            complete_window_sum(first_series_values(), BUSINESS_DAYS_PER_YEAR)
            / BUSINESS_DAYS_PER_YEAR
        ),
        "colour": gap_colour(gap),
    }
    symbol = lookup_option(col("colour"), {"red": "🔴", "green": "🟢"})
    text = fill("• No dia: {whole_pct}%\n• Média de um ano: {mean_252:.2f%}")
    return frames.withColumns(figures).withColumn(
        "body", format_post("fuel", symbol, gap_title(), text, period="dd/MM/yyyy")
    )
