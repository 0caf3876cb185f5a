"""Data quality checks for totals that differ from their components and for values revised after publication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, to_date

from releasedesk.functions.frames import get_series_values
from releasedesk.functions.numbers import finite, percent_change
from releasedesk.operators.frames import explode_dates, collect_latest_first
from releasedesk.operators.latest import POINT_KEY
from releasedesk.operators.skew import salted_lookup
from releasedesk.operators.union import union_labelled
from releasedesk.operators.wanted import prefilter
from releasedesk.plans.charts.bars import CREDIT_COMPONENTS, credit_component_label
from releasedesk.plans.reports.bank import TOTAL_LABEL
from releasedesk.plans.schedule import get_releases_with_log_status
from releasedesk.sources.bank import build_bank_frames
from releasedesk.sources.catalogs import explode_entry_codes
from releasedesk.sources.landing import Landing
from releasedesk.sources.vehicle import build_area_frames, extract_workbook_links
from releasedesk.storage.scratch import materialize_as_parquet

# Relative tolerance. Publishers round each figure independently, so components may not sum exactly to the total.
ROUNDING_TOLERANCE = 0.005

# Workbook columns for total registrations and its two components.
_REGISTRATIONS = (
    "Licenciamento Total",
    "Licenciamento Nacionais",
    "Licenciamento Importados",
)


def find_total_mismatches(
    landing: Landing, tolerance: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Return the dates on which a credit balance or vehicle registration total differs from the sum of its components.

    Posts show the total and both components together. This catches wrong catalog codes and shifted workbook columns.
    """
    entries_df = landing["bank_catalog"].filter(
        col("chart_report").isin(*CREDIT_COMPONENTS)
    )
    credit_df = build_bank_frames(entries_df, landing["series_points"])
    vehicles_df = build_area_frames(
        extract_workbook_links(landing["site_pages"]), landing["vehicle_sheets"]
    )
    sums_by_publisher = {
        "bank": _sum_components(
            credit_df, TOTAL_LABEL, credit_component_label(0), credit_component_label(1)
        ),
        "vehicle": _sum_components(
            vehicles_df.withColumnRenamed("area", "indicator"), *_REGISTRATIONS
        ),
    }
    total = col("total")
    component_sum = col("component_sum")
    return (
        union_labelled(sums_by_publisher, "publisher")
        .filter(F.abs(component_sum - total) > F.abs(total) * tolerance)
        .select("publisher", "entry_id", "indicator", "obs_date", total, component_sum)
        .withColumn("gap_pct", percent_change(component_sum, total))
    )


def _sum_components(
    frames_df: DataFrame,
    total_label: str,
    first_label: Column | str,
    second_label: Column | str,
) -> DataFrame:
    exploded_df = explode_dates(
        frames_df,
        total=get_series_values(total_label),
        one=get_series_values(first_label),
        other=get_series_values(second_label),
    )
    return exploded_df.withColumn("component_sum", col("one") + col("other"))


def find_revised_publications(landing: Landing) -> DataFrame:
    """Return logged bank releases whose reference-period value has changed since the end of the release day.

    The result has one row per release and series, with both values as supplied by the bank. ``current_value`` is
    null if the value was withdrawn. Only published points are read, deduplicated to the latest fetch per day.
    """
    releases_df = get_releases_with_log_status(landing, "bank").filter(
        "logged AND reference_date IS NOT NULL"
    )
    published_points_df = materialize_as_parquet(
        explode_entry_codes(
            releases_df, "indicator", "release_date", expr("reference_date AS obs_date")
        )
    )
    vintages_df = (
        prefilter(landing["series_points"], published_points_df, POINT_KEY)
        .groupBy(*POINT_KEY, to_date("fetched_at").alias("day"))
        .agg(finite(max_by("obs_value", "fetched_at")).alias("obs_value"))
        .groupBy(*POINT_KEY)
        .agg(collect_latest_first(struct("day", "obs_value")).alias("vintages"))
    )
    return (
        salted_lookup(published_points_df, vintages_df, POINT_KEY, spread_by="entry_id")
        .selectExpr(
            "entry_id",
            "indicator",
            "release_date",
            *POINT_KEY,
            "get(filter(vintages, vintage -> vintage.day <= release_date), 0).obs_value AS published_value",
            "vintages[0].obs_value AS current_value",
        )
        .filter(
            "published_value IS NOT NULL AND published_value IS DISTINCT FROM current_value"
        )
    )
