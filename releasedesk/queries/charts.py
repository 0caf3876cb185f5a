"""Queries for each indicator's chart data and rendered chart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from releasedesk.functions.frames import ACCUMULATION_PERIODS, FRAME_COLUMNS
from releasedesk.operators.union import union_labelled
from releasedesk.plans.charts import bars, lines
from releasedesk.plans.charts.points import BAR_MONTHS, ChartStyle
from releasedesk.plans.gallery import build_all_posts, gallery_table
from releasedesk.queries import DEFAULT_RUN_DAY
from releasedesk.queries.fuel import fuel_combined_history
from releasedesk.sources.bank import build_bank_frames
from releasedesk.sources.catalogs import get_valid_entries
from releasedesk.sources.landing import Landing
from releasedesk.sources.stats import build_stats_frames
from releasedesk.sources.survey import build_survey_frames
from releasedesk.sources.vehicle import build_area_frames, extract_workbook_links
from releasedesk.storage.scratch import resolve_output_folder

_ENTRY_FRAME_COLUMNS = ("entry_id", *FRAME_COLUMNS)


def _load_chart_frames(landing: Landing, *kinds: str, depth: int | None) -> DataFrame:
    entries = landing["bank_catalog"].filter(col("chart_report").isin(*kinds))
    return build_bank_frames(entries, landing["series_points"], depth)


def _load_line_frames(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Load the interest rate and survey index frames."""
    rates = _load_chart_frames(landing, "lines", depth=lines.RATE_MONTHS)
    indexes = build_survey_frames(
        get_valid_entries(landing, "survey"),
        landing["survey_pages"],
        lines.INDEX_MONTHS,
    )
    return rates.select(*_ENTRY_FRAME_COLUMNS), indexes.select(*_ENTRY_FRAME_COLUMNS)


def chart_fiscal_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 13 months of stacked primary result and interest bars, in monthly and 12-month panels."""
    stacked_bars = bars.build_fiscal_stacked_bars(
        _load_chart_frames(Landing(spark, data_dir), "stack", depth=BAR_MONTHS).select(
            *_ENTRY_FRAME_COLUMNS
        )
    )
    return stacked_bars.selectExpr(
        "entry_id", "obs_date", "panel", "* EXCEPT (entry_id, obs_date, panel)"
    )


def chart_paired_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 13 months of monthly and 12-month changes for bank and statistics indicators."""
    landing = Landing(spark, data_dir)
    # The oldest bar's accumulated change needs an additional two-year lookback.
    bank_frames = _load_chart_frames(
        landing, "paired", depth=BAR_MONTHS + ACCUMULATION_PERIODS
    )
    stats_frames = build_stats_frames(
        get_valid_entries(landing, "stats"), landing["stats_payloads"], BAR_MONTHS
    )
    frames = union_labelled(
        {"bank": bank_frames, "stats": stats_frames}, "publisher"
    ).select("publisher", "is_raw", *_ENTRY_FRAME_COLUMNS)
    return bars.build_paired_bars(frames).select(
        "publisher",
        "entry_id",
        "obs_date",
        "bar_no",
        "month_label",
        "mom_pct",
        "yoy_pct",
    )


def chart_flow_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily currency flows into 13 monthly bars coloured by sign."""
    monthly_bars = bars.build_flow_bars(
        _load_chart_frames(Landing(spark, data_dir), "flow", depth=bars.FLOW_DAYS)
    )
    return monthly_bars.select(
        "entry_id", "month_end", "month_total", "colour", "through_date"
    )


def chart_signed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two years of external balances as bars coloured by sign."""
    frames = _load_chart_frames(
        Landing(spark, data_dir), "signed", depth=bars.SIGNED_MONTHS
    )
    return bars.build_signed_bars(frames.select(*_ENTRY_FRAME_COLUMNS))


def chart_credit_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 13 months of credit balances as two stacked components, with totals and label heights."""
    frames = _load_chart_frames(
        Landing(spark, data_dir), *bars.CREDIT_COMPONENTS, depth=BAR_MONTHS
    )
    return bars.build_credit_stacked_bars(
        frames.select("chart_report", *_ENTRY_FRAME_COLUMNS)
    ).drop("chart_report")


def chart_money_year_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-end money supply since 2019."""
    return bars.build_year_end_money_bars(
        _load_chart_frames(Landing(spark, data_dir), "yearly", depth=None).select(
            *_ENTRY_FRAME_COLUMNS
        )
    )


def chart_line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five years of interest rates and survey indexes as lines, each labelled with its latest value."""
    rates, indexes = _load_line_frames(Landing(spark, data_dir))
    line_points = union_labelled(
        {
            "bank": lines.build_rate_lines(rates),
            "survey": lines.build_index_lines(indexes),
        },
        "publisher",
    )
    return line_points.select(
        "publisher",
        "entry_id",
        "label_pos",
        "obs_date",
        "label",
        "obs_value",
        "end_label",
    )


def chart_line_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ticks for each line chart: every four months for rates, 30 evenly spaced for surveys."""
    rates, indexes = _load_line_frames(Landing(spark, data_dir))
    ticks = {
        "bank": lines.build_date_ticks(rates, ChartStyle.RATE_LINES),
        "survey": lines.build_date_ticks(indexes, ChartStyle.INDEX_LINES),
    }
    return union_labelled(ticks, "publisher").drop(*FRAME_COLUMNS)


def chart_vehicle_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 12 months of vehicle production, exports and registrations per area, in thousands."""
    landing = Landing(spark, data_dir)
    frames = build_area_frames(
        extract_workbook_links(landing["site_pages"]),
        landing["vehicle_sheets"],
        bars.VEHICLE_MONTHS,
    )
    return bars.build_vehicle_bars(frames.select("area", *FRAME_COLUMNS))


def chart_fuel_gap_axis(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the date range, value grid and adjustment band for each fuel gap chart."""
    return lines.build_gap_axes(fuel_combined_history(spark, data_dir, run_day))


def chart_images(
    spark: SparkSession,
    data_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Render each indicator's chart as SVG, write it with its post to ``gallery`` and return that table."""
    table = gallery_table(resolve_output_folder(spark, output_dir) / "gallery")
    table.replace(build_all_posts(Landing(spark, data_dir), run_day, with_images=True))
    return table.read()
