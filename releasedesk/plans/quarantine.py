"""Validation and quarantine of landed documents that cannot be parsed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, expr, isnull, lit, when

from releasedesk.functions.payloads import is_json_document
from releasedesk.functions.wording import lookup_option
from releasedesk.operators.union import union_all
from releasedesk.sources import calendars, crime, fuel, survey, vehicle
from releasedesk.sources.landing import Landing
from releasedesk.sources.site_pages import visible_page_html
from releasedesk.storage.folder import Folder
from releasedesk.storage.versioned import PartitionedTable

_SITE_FEEDS = (
    "bank_calendar",
    "survey_calendar",
    "stats_calendar",
    "vehicle_home",
    "vehicle_links",
    "fuel_listing",
)
# Feeds with a dedicated table, mapped to their document key columns.
_TABLE_FEEDS = {
    "stats_payloads": ("table_code",),
    "survey_pages": ("codes",),
    "fuel_pages": fuel.BULLETIN_KEY,
    "crime_payloads": crime.PAYLOAD_KEY,
}

# The element that each HTML feed's parser requires. The other feeds are JSON.
_REQUIRED_ELEMENTS = {
    "survey_calendar": calendars.SURVEY_LIST,
    "stats_calendar": calendars.STATS_LIST,
    "vehicle_home": vehicle.HEADING,
    "vehicle_links": vehicle.DOWNLOAD_TAB,
    "fuel_listing": fuel.LISTING_TITLE,
    "survey_pages": survey.RESULT_TABLE,
    "fuel_pages": fuel.BULLETIN_CONTENT,
}


def quarantine_table(folder: Folder) -> PartitionedTable:
    schema = "feed STRING, document STRING, page_id BIGINT, fetched_at TIMESTAMP_NTZ, reason STRING, body STRING"
    return PartitionedTable(folder, schema, part_by="feed")


def find_invalid_documents(landing: Landing) -> DataFrame:
    """Return all current and historical fetches flagged ``failed``, ``empty``, ``bad_json`` or ``no_content``."""
    return _validate_all_fetches(landing).filter("reason IS NOT NULL")


def find_outages(landing: Landing) -> DataFrame:
    """Return documents whose latest fetch is invalid, with the time of the last valid one as ``last_good_at``.

    A transient failure clears on the next fetch. These documents are still failing, e.g. after a site template change.
    """
    return (
        _validate_all_fetches(landing)
        .groupBy("feed", "document")
        .agg(
            expr("max(struct(fetched_at, page_id, reason)) AS latest"),
            expr("max(fetched_at) FILTER (WHERE reason IS NULL) AS last_good_at"),
            count("*").alias("fetches"),
            count("reason").alias("bad_fetches"),
        )
        .filter("latest.reason IS NOT NULL")
        .select(
            "feed", "document", "latest.*", "last_good_at", "fetches", "bad_fetches"
        )
    )


def _validate_all_fetches(landing: Landing) -> DataFrame:
    site_pages = (
        landing["site_pages"]
        .withColumnRenamed("kind", "feed")
        .filter(col("feed").isin(*_SITE_FEEDS))
    )
    validated_tables = (
        _validate_fetches(
            landing[feed].withColumn("feed", lit(feed)), [feed], key_columns
        )
        for feed, key_columns in _TABLE_FEEDS.items()
    )
    return union_all(
        [_validate_fetches(site_pages, _SITE_FEEDS, ["area"]), *validated_tables]
    )


def _validate_fetches(
    fetches: DataFrame, feeds: Sequence[str], key_columns: Sequence[str]
) -> DataFrame:
    parse_error = lookup_option(
        col("feed"), {feed: _unreadable_reason(feed) for feed in feeds}
    )
    reason = (
        when(isnull("body"), "failed")
        .when(col("body") == "", "empty")
        .otherwise(parse_error)
    )
    document_key = concat_ws("/", *key_columns).alias("document")
    return fetches.select(
        "feed", document_key, "page_id", "fetched_at", reason.alias("reason"), "body"
    )


def _unreadable_reason(feed: str) -> Column:
    if feed in _REQUIRED_ELEMENTS:
        return when(
            ~_REQUIRED_ELEMENTS[feed].occurs_in(visible_page_html()), "no_content"
        )
    return when(~is_json_document(col("body")), "bad_json")
