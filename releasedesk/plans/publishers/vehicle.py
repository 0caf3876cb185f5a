"""Publisher for the vehicle manufacturers' association."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    size,
    trunc,
    when,
)

from releasedesk.functions.dates import previous_month
from releasedesk.functions.frames import ACCUMULATION_PERIODS
from releasedesk.functions.wording import fill
from releasedesk.plans.charts.bars import vehicle_points
from releasedesk.plans.publishers.base import (
    ERROR,
    NOT_DUE,
    Publisher,
    hold_status,
    hold_if_stale,
)
from releasedesk.plans.reports.figures import labelled
from releasedesk.plans.reports.posts import format_post
from releasedesk.plans.reports.vehicle import (
    SECTIONS,
    build_sector_reports,
    format_sector_text,
)
from releasedesk.sources.vehicle import (
    build_area_frames,
    extract_release_dates,
    extract_workbook_links,
)

_HEADLINE_LABEL = "Licenciamento Total"


class VehiclePublisher(Publisher):
    """Publishes an area on its home page's release date if its workbook has complete data for last month."""

    name = "vehicle"
    keys = ("area",)
    outcome_columns = (
        "area",
        "release_date",
        "sheet_url",
        "last_date",
        "mom_pct",
        "yoy_pct",
    )

    def indicators(self) -> DataFrame:
        return self._named(extract_workbook_links(self.landing["site_pages"]))

    def scheduled(self) -> DataFrame:
        pages = self.landing["site_pages"]
        return self._named(
            extract_release_dates(pages).join(
                extract_workbook_links(pages), "area", "left"
            )
        )

    def is_due(self) -> Column:
        return col("release_date").eqNullSafe(self.run_day)

    def requests(self) -> Column:
        return array_compact(array("sheet_url"))

    def frames(self, indicators: DataFrame) -> DataFrame:
        return build_area_frames(
            indicators, self.landing["vehicle_sheets"], depth=ACCUMULATION_PERIODS
        )

    def posts(self, frames: DataFrame) -> DataFrame:
        title = fill("Veículos em {area}")
        headline = labelled(_HEADLINE_LABEL)
        return build_sector_reports(frames).withColumns(
            {
                "mom_pct": headline["change_pct"],
                "yoy_pct": headline["accumulated_pct"],
                "title": title,
                "subtitle": lit("em milhares de unidades"),
                "body": format_post(self.name, lit("🚗"), title, format_sector_text()),
            }
        )

    def hold(self) -> Column:
        return coalesce(
            self.held_unless_today(NOT_DUE, col("release_date")),
            when(isnull("sheet_url"), hold_status(ERROR, "no_link")),
            when(isnull("last_date"), hold_status(ERROR, "no_rows")),
            hold_if_stale(
                trunc("last_date", "month"), lit(previous_month(self.run_day))
            ),
            when(size("lines") < len(SECTIONS), hold_status(ERROR, "missing_column")),
        )

    def chart_points(self, frames: DataFrame) -> DataFrame:
        return vehicle_points(frames)

    @staticmethod
    def _named(areas: DataFrame) -> DataFrame:
        return areas.withColumn("indicator", expr("area || '/veiculos'"))
