"""Publisher for central bank indicators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, greatest, isnull, lit, when

from releasedesk.functions.frames import (
    ACCUMULATION_PERIODS,
    FRAME_COLUMNS,
    first_series_values,
)
from releasedesk.functions.wording import lookup_option
from releasedesk.operators.union import union_all
from releasedesk.plans.charts import bars, lines
from releasedesk.plans.charts.points import BAR_MONTHS
from releasedesk.plans.publishers.base import (
    ERROR,
    NO_DATA,
    CatalogPublisher,
    hold_status,
)
from releasedesk.plans.reports.bank import (
    REPORT_KINDS,
    ReportKinds,
    report_depth,
    with_reports,
)
from releasedesk.sources.bank import ALL_DATES, build_bank_frames_with_value_flag
from releasedesk.sources.catalogs import distinct_codes

# Maps ``chart_report`` values to the function that builds their chart points and the number of dates it reads.
CHART_KINDS: dict[tuple[str, ...], tuple[Callable[[DataFrame], DataFrame], int]] = {
    ("stack",): (bars.fiscal_points, BAR_MONTHS),
    ("paired",): (bars.paired_points, BAR_MONTHS + ACCUMULATION_PERIODS),
    ("signed",): (bars.signed_points, bars.SIGNED_MONTHS),
    ("yearly",): (bars.money_points, ALL_DATES),
    tuple(bars.CREDIT_COMPONENTS): (bars.credit_points, BAR_MONTHS),
    ("lines",): (lines.rate_points, lines.RATE_MONTHS),
    ("flow",): (bars.flow_points, bars.FLOW_DAYS),
}


def has_known_kinds(report_kinds: ReportKinds = REPORT_KINDS) -> Column:
    """Return whether an entry's report and chart kinds are both supported. Never null."""
    chart_kinds = [kind for kinds in CHART_KINDS for kind in kinds]
    return (
        col("text_report").isin(*report_kinds) & col("chart_report").isin(chart_kinds)
    ).eqNullSafe(True)


@dataclass
class BankPublisher(CatalogPublisher):
    """Publishes an entry once the latest date in its frame matches the calendar's reference period."""

    name = "bank"
    outcome_columns = (
        "entry_id",
        "indicator",
        "reference_date",
        "last_date",
        "last_value",
    )
    chart_columns = ("chart_report", "is_raw")

    report_kinds: ReportKinds = field(default_factory=lambda: REPORT_KINDS)

    def requests(self) -> Column:
        return distinct_codes()

    def frames(self, indicators_df: DataFrame) -> DataFrame:
        chart_depths = {
            kind: depth for kinds, (_, depth) in CHART_KINDS.items() for kind in kinds
        }
        depth = greatest(
            report_depth(self.report_kinds),
            lookup_option(col("chart_report"), chart_depths),
            lit(1),
        )
        return build_bank_frames_with_value_flag(
            indicators_df, self.landing["series_points"], depth
        )

    def loaded(self, indicators_df: DataFrame) -> DataFrame:
        return self.frames(indicators_df).select(
            *self.keys, *FRAME_COLUMNS, "has_values"
        )

    def posts(self, frames_df: DataFrame) -> DataFrame:
        return with_reports(frames_df, self.report_kinds).withColumns(
            {"title": col("indicator"), "last_value": get(first_series_values(), 0)}
        )

    def hold(self) -> Column:
        return coalesce(
            when(isnull("has_values"), hold_status(NO_DATA, "no_series")),
            when(~col("has_values"), hold_status(NO_DATA, "all_null")),
            self.held_unless_announced_period(),
            when(
                ~has_known_kinds(self.report_kinds),
                hold_status(ERROR, "unknown_report"),
            ),
        )

    def chart_points(self, frames_df: DataFrame) -> DataFrame:
        chart_kind = col("chart_report")
        return union_all(
            build_points(frames_df.filter(chart_kind.isin(*kinds)))
            for kinds, (build_points, _) in CHART_KINDS.items()
        )
