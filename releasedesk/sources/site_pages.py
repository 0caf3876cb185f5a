"""Publisher web pages, ingested into a single table keyed by ``kind`` and ``area``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from releasedesk.functions.markup import strip_hidden_markup
from releasedesk.operators.latest import get_latest_documents


def filter_pages_by_kind(site_pages: DataFrame, kind: str) -> DataFrame:
    return site_pages.filter(col("kind") == kind).drop("kind")


def get_latest_pages(site_pages: DataFrame, kind: str) -> DataFrame:
    """Return the latest page of the given kind for each area."""
    return get_latest_documents(filter_pages_by_kind(site_pages, kind), ["area"])


def visible_page_html() -> Column:
    """Return the page's HTML with hidden markup removed."""
    return strip_hidden_markup(col("body"))
