"""Daily bulletins on the gap between local and import fuel prices, and their stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    expr,
    get,
    isnull,
    lit,
    regexp_extract_all,
    substring_index,
    try_element_at,
    when,
)

from releasedesk.functions.dates import parse_date
from releasedesk.functions.markup import Element, extract_text_nodes
from releasedesk.functions.numbers import finite, parse_prose_number
from releasedesk.operators.columns import with_columns_no_pushdown
from releasedesk.operators.frames import pack_frames
from releasedesk.sources.site_pages import get_latest_pages, visible_page_html

BULLETIN_KEY = ("area", "gap_date")
FIGURE_COLUMNS = ("diesel_pct", "diesel_brl", "gasolina_pct", "gasolina_brl")
# Published columns mapped to their display names in posts and charts.
FUEL_TITLES = {"diesel_pct": "DIESEL", "gasolina_pct": "GASOLINA"}

LISTING_TITLE = Element("h5", ("card-title",))
BULLETIN_CONTENT = Element("div", ("page-content", "blog-content"))

# Patterns that match the price gap in bulletin text, as a percentage and as an amount per litre.
_GAP_SENTENCE = "Defasagem média de"
_PERCENT_PATTERN = r"[+-]?[0-9]+(?:,[0-9]+)?%"
_AMOUNT_PATTERN = r"média de:?\n? ?([+\-–]?R\$[0-9]+(?:,[0-9]+)?)"


def parse_listing_dates(site_pages: DataFrame) -> DataFrame:
    """Parse the title and date of the latest bulletin listed for each area."""
    titles = get_latest_pages(site_pages, "fuel_listing").select(
        "area", get(LISTING_TITLE.texts(visible_page_html()), 0).alias("title")
    )
    return titles.withColumn(
        "listed_date", parse_date(substring_index("title", " - ", -1), "dd/MM/yyyy")
    )


def read_bulletins(pages: DataFrame) -> DataFrame:
    """Replace each page's body with its ``outcome`` and four parsed figures. Diesel appears first in the text.

    The outcome is ``failed`` for a null body and ``rejected`` for fewer than two amounts. Both yield null figures.
    """
    passthrough_columns = [name for name in pages.columns if name != "body"]
    gap_sentences = array_join(
        F.filter("runs", lambda text_node: text_node.startswith(_GAP_SENTENCE)), " "
    )
    extracted = with_columns_no_pushdown(
        pages.withColumn(
            "runs", extract_text_nodes(BULLETIN_CONTENT.first(visible_page_html()))
        ),
        percents=regexp_extract_all(gap_sentences, lit(_PERCENT_PATTERN), 0),
        amounts=regexp_extract_all(array_join("runs", ""), lit(_AMOUNT_PATTERN), 1),
    )
    is_valid = array_size("amounts") >= 2
    figures = {
        "diesel_pct": get("percents", 0),
        "diesel_brl": get("amounts", 0),
        "gasolina_pct": try_element_at("percents", lit(-1)),
        "gasolina_brl": get("amounts", 1),
    }
    return extracted.select(
        *passthrough_columns,
        when(isnull("body"), "failed")
        .when(is_valid, "ok")
        .otherwise("rejected")
        .alias("outcome"),
        *(
            when(is_valid, parse_prose_number(text)).alias(name)
            for name, text in figures.items()
        ),
    )


def clean_history(history: DataFrame) -> DataFrame:
    """Select the key and figure columns, replacing NaN and infinite values with null."""
    return history.select(
        *BULLETIN_KEY, *(finite(col(name)).alias(name) for name in FIGURE_COLUMNS)
    )


def has_all_figures() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in FIGURE_COLUMNS))


def filter_complete_days(history: DataFrame) -> DataFrame:
    """Clean the history and keep the days on which all four figures are non-null."""
    return clean_history(history).filter(has_all_figures())


def unpivot_by_fuel(history: DataFrame, **extra_templates: str) -> DataFrame:
    """Unpivot each row's figures into two rows with ``fuel`` and ``gap_pct`` columns.

    ``extra_templates`` maps additional output columns to per-fuel column name templates, e.g. ``mean="{fuel}_mean"``.
    """
    templates = {"gap_pct": "{fuel}", **extra_templates}
    columns_by_fuel = {
        fuel: [template.format(fuel=fuel) for template in templates.values()]
        for fuel in FUEL_TITLES
    }
    stack_args = ", ".join(
        f"'{fuel}', {', '.join(columns)}" for fuel, columns in columns_by_fuel.items()
    )
    stacked = history.selectExpr(
        "*",
        f"stack({len(columns_by_fuel)}, {stack_args}) AS (fuel, {', '.join(templates)})",
    )
    return stacked.drop(
        *FIGURE_COLUMNS,
        *(column for columns in columns_by_fuel.values() for column in columns),
    )


def build_gap_frames(history: DataFrame, depth: int | None = None) -> DataFrame:
    """Build one frame per ``area`` and ``fuel`` from a complete history, with the percentage gap as its only series."""
    area_frames = pack_frames(
        history, ["area"], {fuel: fuel for fuel in FUEL_TITLES}, "gap_date", depth
    )
    fuel_series = area_frames.selectExpr(
        "area", "dates", "explode_outer(series) AS own"
    )
    return fuel_series.selectExpr(
        "area", "own.label AS fuel", "dates", "array(own) AS series"
    )
