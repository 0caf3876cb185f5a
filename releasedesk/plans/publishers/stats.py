"""Publisher for the statistics bureau."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, expr, lit, when

from releasedesk.plans.charts.bars import paired_points
from releasedesk.plans.charts.points import BAR_MONTHS
from releasedesk.plans.publishers.base import ERROR, DocumentPublisher, hold_status
from releasedesk.plans.reports.posts import format_change_sentences, format_post
from releasedesk.plans.reports.stats import with_latest_measures
from releasedesk.sources.stats import build_stats_frames


class StatsPublisher(DocumentPublisher):
    """Publishes an indicator once its table's latest period matches the announced one and has both measures."""

    name = "stats"
    outcome_columns = (
        "entry_id",
        "indicator",
        "reference_date",
        "last_date",
        "monthly_pct",
        "annual_pct",
    )
    documents = ("stats_payloads", "table_code")

    def document_key(self) -> Column:
        return col("table_code")

    def requests(self) -> Column:
        """Build the slash-separated request path from the table code, variable codes and path suffix."""
        return array(concat_ws("/", "table_code", "variable_codes", "request_path"))

    def frames(self, indicators: DataFrame) -> DataFrame:
        return build_stats_frames(
            indicators, self.landing["stats_payloads"], depth=BAR_MONTHS
        )

    def posts(self, frames: DataFrame) -> DataFrame:
        title = col("indicator")
        body = format_post(
            self.name,
            lit("📊"),
            title,
            format_change_sentences(col("monthly_pct"), col("annual_pct")),
        )
        return with_latest_measures(frames).withColumns({"title": title, "body": body})

    def hold(self) -> Column:
        is_measure_missing = expr("monthly_pct IS NULL OR annual_pct IS NULL")
        return coalesce(
            super().hold(),
            when(is_measure_missing, hold_status(ERROR, "missing_measure")),
        )

    def chart_points(self, frames: DataFrame) -> DataFrame:
        return paired_points(frames.withColumn("is_raw", lit(False)))
