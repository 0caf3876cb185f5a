"""Publisher for the survey institute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, get

from releasedesk.plans.charts.lines import INDEX_MONTHS, index_points
from releasedesk.plans.publishers.base import DocumentPublisher
from releasedesk.plans.reports.posts import format_post
from releasedesk.plans.reports.survey import build_confidence_reports
from releasedesk.sources.catalogs import request_codes
from releasedesk.sources.survey import build_survey_frames


class SurveyPublisher(DocumentPublisher):
    """Publishes a survey once its result table's latest period matches the one in the calendar title."""

    name = "survey"
    outcome_columns = (
        "entry_id",
        "indicator",
        "reference_date",
        "last_date",
        "mom_pct",
        "yoy_pct",
    )
    documents = ("survey_pages", "codes")

    def document_key(self) -> Column:
        return request_codes()

    def requests(self) -> Column:
        return array(request_codes())

    def frames(self, indicators: DataFrame) -> DataFrame:
        return build_survey_frames(
            indicators, self.landing["survey_pages"], depth=INDEX_MONTHS
        )

    def posts(self, frames: DataFrame) -> DataFrame:
        body = format_post(
            self.name, col("emojis"), col("indicator"), array_join("lines.line", "\n")
        )
        first_index_changes = {
            name: get(f"lines.{name}", 0) for name in ("mom_pct", "yoy_pct")
        }
        return build_confidence_reports(frames).withColumns(
            {**first_index_changes, "title": col("chart_title"), "body": body}
        )

    def chart_points(self, frames: DataFrame) -> DataFrame:
        return index_points(frames)
