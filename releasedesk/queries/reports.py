"""Queries for each indicator's latest figures and report text, whether or not a release is due."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from releasedesk.functions.frames import ACCUMULATION_PERIODS, FRAME_COLUMNS
from releasedesk.plans.fuel_history import BUSINESS_DAYS_PER_YEAR
from releasedesk.plans.gallery import build_all_posts
from releasedesk.plans.reports import bank
from releasedesk.plans.reports.crime import build_robbery_reports
from releasedesk.plans.reports.fuel import build_gap_reports
from releasedesk.plans.reports.stats import build_percent_lines
from releasedesk.plans.reports.survey import build_confidence_reports
from releasedesk.plans.reports.vehicle import build_sector_reports
from releasedesk.queries import DEFAULT_RUN_DAY
from releasedesk.queries.fuel import fuel_combined_history
from releasedesk.sources.bank import build_bank_frames
from releasedesk.sources.catalogs import get_valid_entries
from releasedesk.sources.crime import build_robbery_frames
from releasedesk.sources.fuel import build_gap_frames
from releasedesk.sources.landing import Landing
from releasedesk.sources.stats import build_stats_frames
from releasedesk.sources.survey import build_survey_frames
from releasedesk.sources.vehicle import build_area_frames, extract_workbook_links
from releasedesk.storage.scratch import resolve_output_folder


def _build_bank_report(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    landing = Landing(spark, data_dir)
    return bank.build_detailed_report(
        landing["bank_catalog"], landing["series_points"], *kinds
    )


def _explode_report_lines(reports: DataFrame, *key_columns: str) -> DataFrame:
    """Explode ``lines`` into one row per report line, with the key columns, ``last_date`` and the line's figures."""
    lines = reports.selectExpr(
        key_columns[0], "last_date", "inline_outer(lines)"
    ).filter("line IS NOT NULL")
    return lines.selectExpr(*key_columns, f"* EXCEPT ({', '.join(key_columns)})")


def report_bank_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity indicator's latest monthly and 12-month change, with its direction."""
    return _build_bank_report(spark, data_dir, "percent")


def report_currency_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency flow's latest monthly and 12-month totals, labelled as inflow or outflow."""
    return _build_bank_report(spark, data_dir, "flow")


def report_money_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the money supply and its change over a month, over a year and since year-end 2022 and 2019."""
    return _build_bank_report(spark, data_dir, "money")


def report_interest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interest rate with its change in basis points over 1 and 12 periods."""
    return _build_bank_report(spark, data_dir, "rates")


def report_credit_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit balance component alongside the total, with its change over 1 and 12 periods."""
    return _build_bank_report(spark, data_dir, "credit")


def report_signed_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fiscal and external balances as signed monetary amounts."""
    return _build_bank_report(spark, data_dir, "fiscal", "external")


def reports_table_build(
    spark: SparkSession,
    data_dir: str,
    kinds: bank.ReportKinds = bank.REPORT_KINDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each bank entry's report to ``bank_reports`` and return that table.

    Entries whose report kind is not in ``kinds`` are written to ``unknown_kinds`` in the same directory.
    """
    landing = Landing(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    catalog = landing["bank_catalog"]
    table = bank.reports_table(folder / "bank_reports")
    entries = catalog.filter(col("text_report").isin(*kinds))
    frames = build_bank_frames(
        entries, landing["series_points"], bank.report_depth(kinds)
    )
    table.replace(bank.with_reports(frames, kinds))
    bank.unknown_kinds_snapshot(folder / "unknown_kinds").replace(
        bank.find_unknown_kind_entries(catalog, kinds)
    )
    return table.read()


def report_survey_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey index's monthly and 12-month accumulated change, with an up, down or flat trend."""
    landing = Landing(spark, data_dir)
    frames = build_survey_frames(
        get_valid_entries(landing, "survey"),
        landing["survey_pages"],
        ACCUMULATION_PERIODS,
    )
    return _explode_report_lines(
        build_confidence_reports(frames), "entry_id", "label_pos", "label"
    )


def report_stats_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statistics indicator's latest monthly and 12-month change as report text."""
    landing = Landing(spark, data_dir)
    return build_percent_lines(
        build_stats_frames(
            get_valid_entries(landing, "stats"), landing["stats_payloads"], depth=1
        )
    )


def report_vehicle_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in vehicle registrations, production and exports per area, in two sections."""
    landing = Landing(spark, data_dir)
    frames = build_area_frames(
        extract_workbook_links(landing["site_pages"]),
        landing["vehicle_sheets"],
        ACCUMULATION_PERIODS,
    )
    return _explode_report_lines(
        build_sector_reports(frames), "area", "line_no", "section", "caption"
    )


def report_crime_robbery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return robbery counts for each state and its capital, with monthly and 12-month accumulated change."""
    frames = build_robbery_frames(
        Landing(spark, data_dir)["crime_payloads"], ACCUMULATION_PERIODS
    )
    return _explode_report_lines(build_robbery_reports(frames), "area", "scope")


def report_fuel_gap(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each fuel's latest price gap and its one-year mean."""
    frames = build_gap_frames(
        fuel_combined_history(spark, data_dir, run_day), BUSINESS_DAYS_PER_YEAR
    )
    return build_gap_reports(frames).drop(*FRAME_COLUMNS)


def report_post_texts(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the final Portuguese post text for every indicator across all six publishers."""
    return build_all_posts(Landing(spark, data_dir), run_day)
