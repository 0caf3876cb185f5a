"""Vehicle sector report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    nullif,
    replace,
    transform,
    when,
)

from releasedesk.functions.structs import struct_of
from releasedesk.functions.wording import lookup_option, fill, format_change
from releasedesk.plans.reports.figures import labelled, with_figures

# Reported workbook columns mapped to their sections, in report order.
SECTIONS = {
    "Licenciamento Total": "Licenciamento",
    "Licenciamento Nacionais": "Licenciamento",
    "Licenciamento Importados": "Licenciamento",
    "Produção": "Indústria Nacional",
    "Exportação": "Indústria Nacional",
}


def build_sector_reports(frames: DataFrame) -> DataFrame:
    """Add ``lines``: the monthly and twelve-month changes for each reported column present in the workbook."""
    ordered_figures = transform(lit(list(SECTIONS)), labelled)
    lines = F.filter(
        transform(ordered_figures, _column_line),
        lambda line: line["section"].isNotNull(),
    )
    return with_figures(frames).withColumn("lines", lines)


def format_sector_text() -> Column:
    """Format the ``lines`` under their section headings, omitting empty sections."""

    def format_section(section: str) -> Column:
        section_lines = F.filter("lines", lambda line: line["section"] == section)
        return concat(
            lit(f"{section}:\n"),
            nullif(array_join(section_lines["line"], "\n"), lit("")),
        )

    return concat_ws("\n\n", *map(format_section, dict.fromkeys(SECTIONS.values())))


def _column_line(figure: Column, place: Column) -> Column:
    label = figure["label"]
    mom = figure["change_pct"]
    yoy = figure["accumulated_pct"]
    caption = replace(label, lit("Licenciamento "))
    return struct_of(
        line_no=place + 1,
        section=lookup_option(label, SECTIONS),
        caption=caption,
        mom_pct=mom,
        yoy_pct=yoy,
        mom_direction=_vehicle_direction_label(mom),
        yoy_direction=_vehicle_direction_label(yoy),
        line=fill(
            "• {caption}: {mom} no mês, {yoy} em 12 meses",
            caption=caption,
            mom=_format_change(mom),
            yoy=_format_change(yoy),
        ),
    )


def _format_change(change: Column) -> Column:
    return format_change(_vehicle_direction_label(change), change, decimals=1)


def _vehicle_direction_label(change: Column) -> Column:
    """Return the direction label. Unlike the other reports, this one treats zero change as an increase."""
    return when(change >= 0, "alta").otherwise("queda")
