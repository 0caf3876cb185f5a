"""Robbery statistics report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import transform

from releasedesk.functions.structs import struct_of
from releasedesk.functions.wording import fill
from releasedesk.plans.reports.figures import with_figures
from releasedesk.plans.reports.posts import format_change_sentences, rise_or_fall


def build_robbery_reports(frames: DataFrame) -> DataFrame:
    """Add ``lines`` for the state and capital: case counts with their monthly and twelve-month accumulated changes."""
    return with_figures(frames).withColumn("lines", transform("figures", _scope_line))


def _scope_line(figure: Column) -> Column:
    scope = figure["label"]
    cases = figure["value"].try_cast("bigint")
    mom = figure["change_pct"]
    yoy = figure["accumulated_pct"]
    return struct_of(
        scope=scope,
        cases=cases,
        mom_pct=mom,
        yoy_pct=yoy,
        mom_direction=rise_or_fall(mom),
        yoy_direction=rise_or_fall(yoy),
        line=fill(
            "Casos ({scope}): {cases}\n{changes}",
            scope=scope,
            cases=cases,
            changes=format_change_sentences(mom, yoy),
        ),
    )
