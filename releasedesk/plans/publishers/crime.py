"""Publisher for robbery statistics from the public security office."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    get,
    isnull,
    lit,
    sequence,
    transform,
    when,
)

from releasedesk.functions.dates import previous_month
from releasedesk.functions.frames import ACCUMULATION_PERIODS
from releasedesk.functions.wording import fill
from releasedesk.plans.charts.bars import robbery_points
from releasedesk.plans.publishers.base import (
    NO_DATA,
    Publisher,
    hold_status,
    hold_if_stale,
)
from releasedesk.plans.reports.crime import build_robbery_reports
from releasedesk.plans.reports.posts import format_post
from releasedesk.sources.crime import FIRST_ROBBERY_YEAR, SCOPES, build_robbery_frames


class CrimePublisher(Publisher):
    """Publishes each area monthly, as soon as the previous month's counts arrive. There is no release calendar."""

    name = "crime"
    keys = ("area",)
    outcome_columns = ("area", "last_date", "state_cases", "capital_cases")
    once_a_month = True

    def indicators(self) -> DataFrame:
        return (
            self.landing["crime_payloads"]
            .selectExpr("area", "area || '/roubos' AS indicator")
            .distinct()
        )

    def requests(self) -> Column:
        years = sequence(lit(FIRST_ROBBERY_YEAR), lit(self.run_day.year))
        return transform(years, lambda year: concat_ws("/", "area", year))

    def frames(self, indicators_df: DataFrame) -> DataFrame:
        return indicators_df.join(
            build_robbery_frames(
                self.landing["crime_payloads"], depth=ACCUMULATION_PERIODS
            ),
            "area",
        )

    def posts(self, frames_df: DataFrame) -> DataFrame:
        title = fill("Roubos em {area}")
        case_counts = {
            column: get("lines.cases", index)
            for index, column in enumerate(SCOPES.values())
        }
        body = format_post(
            self.name, lit("🚨"), title, array_join("lines.line", "\n\n")
        )
        return build_robbery_reports(frames_df).withColumns(
            {
                **case_counts,
                "title": title,
                "subtitle": lit("casos por mês"),
                "body": body,
            }
        )

    def hold(self) -> Column:
        stale_status = hold_if_stale(
            col("last_date"), lit(previous_month(self.run_day))
        )
        return when(isnull("last_date"), hold_status(NO_DATA, "no_rows")).otherwise(
            stale_status
        )

    def chart_points(self, frames_df: DataFrame) -> DataFrame:
        return robbery_points(frames_df)
