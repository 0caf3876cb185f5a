"""Survey index report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import transform

from releasedesk.functions.numbers import snap_to_zero
from releasedesk.functions.structs import struct_of
from releasedesk.functions.wording import fill, trend_label
from releasedesk.plans.reports.figures import with_figures


def build_confidence_reports(frames: DataFrame) -> DataFrame:
    """Add ``lines``: each index's latest value with its monthly and twelve-month accumulated changes."""
    return with_figures(frames).withColumn("lines", transform("figures", _index_line))


def _index_line(figure: Column) -> Column:
    label = figure["label"]
    mom = snap_to_zero(figure["change_pct"])
    yoy = snap_to_zero(figure["accumulated_pct"])
    template = "{arrow} {label}: {mom:+.1f%} no mês, {yoy:+.1f%} em 12 meses"
    return struct_of(
        label_pos=figure["label_pos"],
        label=label,
        last_value=figure["value"],
        mom_pct=mom,
        yoy_pct=yoy,
        mom_trend=trend_label(mom),
        yoy_trend=trend_label(yoy),
        line=fill(
            template,
            arrow=trend_label(mom, "📈", "📉", "➡️"),
            label=label,
            mom=mom,
            yoy=yoy,
        ),
    )
