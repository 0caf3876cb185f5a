"""Publisher for the fuel importers' association, the only one whose history is stored here instead of at the source."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
    transform,
)

from releasedesk.functions.dates import is_business_day
from releasedesk.jobs import run_concurrently
from releasedesk.operators.wanted import prefilter, filter_by_keys
from releasedesk.plans.charts.lines import gap_points
from releasedesk.plans.fuel_history import (
    CORRECTION_WINDOW_DAYS,
    apply_bulletins_to_history,
    export_snapshot,
    upsert_changed_bulletins,
    read_recent_bulletins,
)
from releasedesk.plans.outputs import OutputStore
from releasedesk.plans.publishers.base import (
    NO_DATA,
    PUBLISHED,
    STALE,
    Publisher,
    hold_if_stale,
)
from releasedesk.plans.reports.fuel import build_gap_reports, gap_title
from releasedesk.sources.fuel import (
    FUEL_TITLES,
    clean_history,
    build_gap_frames,
    parse_listing_dates,
)
from releasedesk.storage.scratch import materialize_as_parquet


class FuelPublisher(Publisher):
    """Publishes both fuels for an area once its listing date and latest history date match the run day."""

    name = "fuel"
    keys = ("area", "fuel")
    outcome_columns = ("area", "fuel", "last_date", "gap_pct", "mean_252")

    def indicators(self) -> DataFrame:
        return self._per_fuel(
            self._history.select("area")
            .union(self._bulletins.select("area"))
            .distinct()
        )

    def scheduled(self) -> DataFrame:
        return self._per_fuel(
            parse_listing_dates(self.landing["site_pages"]).select(
                "area", "listed_date"
            )
        )

    def is_due(self) -> Column:
        return col("listed_date").eqNullSafe(self.run_day)

    def requests(self) -> Column:
        run_day = lit(self.run_day)
        business_days = F.filter(
            sequence(date_sub(run_day, CORRECTION_WINDOW_DAYS), run_day),
            is_business_day,
        )
        return transform(business_days, lambda day: concat_ws("/", "area", day))

    def frames(self, indicators_df: DataFrame) -> DataFrame:
        return indicators_df.join(
            build_gap_frames(prefilter(self._combined, indicators_df, ["area"])),
            list(self.keys),
        )

    def posts(self, frames_df: DataFrame) -> DataFrame:
        subtitle = lit("preço local sobre o de importação, em %")
        return build_gap_reports(frames_df).withColumns(
            {"title": gap_title(), "subtitle": subtitle}
        )

    def hold(self) -> Column:
        listing_status = self.held_unless_today(NO_DATA, col("listed_date"))
        return coalesce(
            listing_status, hold_if_stale(col("last_date"), lit(self.run_day))
        )

    def chart_points(self, frames_df: DataFrame) -> DataFrame:
        return gap_points(frames_df)

    def load_state(self, outputs: OutputStore) -> None:
        """Load the stored fuel history, seeding it from the landed history on the first run."""
        if not outputs.fuel_history.exists():
            outputs.fuel_history.create(clean_history(self._history))
        self._history = outputs.fuel_history.read()
        # Invalidate cached properties: data materialized by this instance's previous run was deleted when it ended.
        for property_name in ("_bulletins", "_combined"):
            vars(self).pop(property_name, None)

    def save_state(self, outputs: OutputStore, outcomes_df: DataFrame) -> None:
        """Export the history of the published areas and upsert the bulletins of the crawled areas."""
        published_df = outcomes_df.filter(col("status") == PUBLISHED)
        crawled_df = outcomes_df.filter(col("status").isin(PUBLISHED, STALE))

        def export_history() -> None:
            if not published_df.isEmpty():
                export_snapshot(
                    filter_by_keys(self._combined, published_df, ["area"]),
                    outputs.folder / "fuel_snapshot",
                )

        def upsert_bulletins() -> None:
            upsert_changed_bulletins(
                outputs.fuel_history,
                filter_by_keys(self._bulletins, crawled_df, ["area"]),
            )

        run_concurrently(self.landing.spark, [export_history, upsert_bulletins])

    @cached_property
    def _combined(self) -> DataFrame:
        return apply_bulletins_to_history(self._history, self._bulletins, self.run_day)

    @cached_property
    def _history(self) -> DataFrame:
        return self.landing["fuel_gap"]

    @cached_property
    def _bulletins(self) -> DataFrame:
        return materialize_as_parquet(
            read_recent_bulletins(self.landing["fuel_pages"], self.run_day)
        )

    @staticmethod
    def _per_fuel(areas_df: DataFrame) -> DataFrame:
        area_fuels_df = areas_df.withColumn("fuel", explode(lit(list(FUEL_TITLES))))
        return area_fuels_df.withColumn("indicator", expr("area || '/' || fuel"))
