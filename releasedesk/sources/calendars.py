"""Parse release calendars into events with a release date and a reference month.

The ``read_*_calendars`` functions parse each page independently and keep ``area`` and ``fetched_at``, so
streaming jobs can use them too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    btrim,
    col,
    expr,
    inline,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    trim,
    when,
)

from releasedesk.functions.dates import (
    MONTH_NAMES,
    add_business_days,
    named_month,
    parse_date,
    parse_leading_date,
)
from releasedesk.functions.markup import Element, text_of
from releasedesk.functions.payloads import json_records
from releasedesk.functions.structs import struct_of
from releasedesk.operators.columns import with_columns_no_pushdown
from releasedesk.operators.union import union_labelled
from releasedesk.sources.site_pages import (
    get_latest_pages,
    visible_page_html,
    filter_pages_by_kind,
)

_PAGE_KEY = ("area", "fetched_at")
_EVENT_COLUMNS = (*_PAGE_KEY, "event", "release_date", "reference_date")

# JSON fields and HTML selectors for the three calendars.
_BANK_EVENT_FIELDS = "evento STRING, dataEvento STRING, descricao STRING"
SURVEY_LIST = Element("ul", ("calendario",))
_SURVEY_ITEMS = {
    "title": Element("div", ("views-field-title",)),
    "day": Element("div", ("views-field-field-divulgacao-data",)),
    "release_hour": Element("div", ("views-field-field-divulgacao-horario",)),
}
STATS_LIST = Element("ul", ("agenda--lista",))
_STATS_ITEMS = {
    "title": Element("div", ("agenda--lista__evento",)),
    "day": Element("div", ("agenda--lista__data",)),
    "period": Element("p", ("metadados--agenda",)),
}
_STATS_PERIOD_CAPTION = "Período de referência"

# Patterns that match a release's reference month in each calendar.
_BANK_PERIOD_PATTERN = rf"(?iu)(?:{'|'.join(MONTH_NAMES)}) de [0-9]{{4}}"
_SURVEY_PERIOD_PATTERN = r"(?<!\p{L})\p{L}++/[0-9]{4}"
_STATS_PERIOD_PATTERN = r": ([0-9]{1,2}/[0-9]{4})"

# The bank's calendar omits currency-flow releases, so each is derived from the preceding external-sector release.
EXTERNAL_SECTOR_EVENT = "Estatísticas do setor externo"
CURRENCY_FLOW_EVENT = "Fluxo Cambial"
CURRENCY_FLOW_DELAY = 3


def read_bank_calendars(pages: DataFrame) -> DataFrame:
    """Parse events from the bank's JSON calendars; ``reference_date`` is null if the description has no month."""
    items = with_columns_no_pushdown(
        pages.select(
            *_PAGE_KEY,
            inline(json_records(col("body"), _BANK_EVENT_FIELDS, ["conteudo"])),
        ),
        release_date=parse_leading_date(col("dataEvento")),
    )
    period = regexp_extract(text_of(col("descricao")), _BANK_PERIOD_PATTERN, 0)
    month = named_month(
        substring_index("period", " ", 1), substring("period", -4, 4), any_case=True
    )
    return (
        items.filter("evento IS NOT NULL AND release_date IS NOT NULL")
        .withColumn("period", period)
        .select(
            *_PAGE_KEY,
            col("evento").alias("event"),
            "release_date",
            month.alias("reference_date"),
        )
    )


def read_survey_calendars(pages: DataFrame) -> DataFrame:
    """Parse events from the survey institute's calendars, whose titles include the month, e.g. ``Março/2025``."""
    period = regexp_extract("title", _SURVEY_PERIOD_PATTERN, 0)
    events = with_columns_no_pushdown(
        _extract_dated_items(pages, SURVEY_LIST, _SURVEY_ITEMS),
        event=btrim(regexp_replace("title", _SURVEY_PERIOD_PATTERN, ""), lit(" -")),
        reference_date=named_month(
            substring_index(period, "/", 1), substring(period, -4, 4)
        ),
    )
    return events.filter("reference_date IS NOT NULL").select(
        *_EVENT_COLUMNS, "release_hour"
    )


def read_stats_calendars(pages: DataFrame) -> DataFrame:
    """Parse events from the statistics bureau's calendars."""
    events = with_columns_no_pushdown(
        _extract_dated_items(pages, STATS_LIST, _STATS_ITEMS),
        event=trim(substring_index("title", _STATS_PERIOD_CAPTION, 1)),
        reference_date=parse_date(
            regexp_extract("period", _STATS_PERIOD_PATTERN, 1), "M/yyyy"
        ),
    )
    return events.filter("reference_date IS NOT NULL").select(*_EVENT_COLUMNS)


CALENDAR_READERS = {
    "bank": read_bank_calendars,
    "survey": read_survey_calendars,
    "stats": read_stats_calendars,
}


def read_latest_events(site_pages: DataFrame, publisher: str) -> DataFrame:
    """Return the events in each area's latest calendar, without deduplicating across calendars."""
    return CALENDAR_READERS[publisher](
        get_latest_pages(site_pages, f"{publisher}_calendar")
    ).drop(*_PAGE_KEY)


def read_event_history(site_pages: DataFrame) -> DataFrame:
    """Return the events from every fetch of every calendar, labelled by ``publisher``."""
    events = {
        name: read(filter_pages_by_kind(site_pages, f"{name}_calendar"))
        for name, read in CALENDAR_READERS.items()
    }
    return union_labelled(events, "publisher")


def with_flow_events(bank_events: DataFrame) -> DataFrame:
    """Add a currency-flow release, flagged as ``derived``, for each external-sector release.

    Both rows are generated in a single pass because a union would parse every calendar twice.
    """
    event = col("event")
    release_date = col("release_date")
    original = expr("struct(event, release_date, reference_date, false AS derived)")
    derived = struct_of(
        event=overlay(event, lit(CURRENCY_FLOW_EVENT), 1, len(EXTERNAL_SECTOR_EVENT)),
        release_date=add_business_days(release_date, CURRENCY_FLOW_DELAY),
        reference_date=release_date,
        derived=True,
    )
    releases = when(
        event.startswith(EXTERNAL_SECTOR_EVENT), array(original, derived)
    ).otherwise(array(original))
    return bank_events.select(inline(releases))


def get_release_days(site_pages: DataFrame, publisher: str) -> DataFrame:
    """Return the latest reference date per event and release date, including derived events."""
    events = read_latest_events(site_pages, publisher)
    if publisher == "bank":
        events = with_flow_events(events)
    return events.groupBy("event", "release_date").agg(
        F.max("reference_date").alias("reference_date")
    )


def _extract_dated_items(
    pages: DataFrame, calendar: Element, fields: dict[str, Element]
) -> DataFrame:
    """Extract the text of ``fields`` from each page's first calendar, zipped by position up to the shortest list.

    The ``day`` field is parsed into ``release_date`` first, so that a date filter can drop the
    other items before their text is cleaned.
    """
    calendars = pages.select(
        *_PAGE_KEY, calendar.first(visible_page_html()).alias("list")
    )
    contents = (
        element.contents(col("list")).alias(name) for name, element in fields.items()
    )
    items = calendars.select(*_PAGE_KEY, inline(arrays_zip(*contents))).dropna(
        subset=list(fields)
    )
    day = col("day")
    dated_items = with_columns_no_pushdown(
        items.withColumn("day", text_of(day)),
        release_date=parse_date(day, "dd/MM/yyyy"),
    )
    text_columns = {name: text_of(col(name)) for name in fields if name != "day"}
    return dated_items.filter("release_date IS NOT NULL").withColumns(text_columns)
