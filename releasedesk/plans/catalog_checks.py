"""Validate catalogs and group entries that share series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    explode,
    expr,
    when,
)

from releasedesk.operators.components import find_component_roots
from releasedesk.operators.skew import salted_lookup
from releasedesk.operators.union import union_all, union_labelled
from releasedesk.plans.publishers.bank import has_known_kinds
from releasedesk.sources.catalogs import (
    CATALOG_PUBLISHERS,
    get_all_entries,
    explode_entry_codes,
    is_complete,
)
from releasedesk.sources.landing import Landing


def validate_catalogs(landing: Landing) -> DataFrame:
    """Return a ``(publisher, entry_id, fault)`` row per error that would make a run drop, skip or fail on an entry."""
    catalogs = {
        publisher: get_all_entries(landing, publisher)
        for publisher in CATALOG_PUBLISHERS
    }
    entry_errors = {
        publisher: _find_entry_errors(publisher, catalog)
        for publisher, catalog in catalogs.items()
    }
    indicators = {
        publisher: catalog.select("entry_id", "indicator")
        for publisher, catalog in catalogs.items()
    }
    return union_all(
        [
            union_labelled(entry_errors, "publisher"),
            _find_duplicate_indicators(
                union_labelled(indicators, "publisher").filter("indicator IS NOT NULL")
            ),
            _find_unknown_series(catalogs["bank"], landing["series_points"]),
        ]
    )


def _find_entry_errors(publisher: str, catalog: DataFrame) -> DataFrame:
    """Return the row-level validation errors for each entry."""
    checks: dict[str, Column] = {}
    if publisher == "bank":
        checks["unknown_report"] = ~has_known_kinds()
    else:
        checks["incomplete"] = ~is_complete(catalog)
    if "series_labels" in catalog.columns:
        labels = array_compact("series_labels")
        checks["list_mismatch"] = expr(
            "nvl(array_size(series_ids) != array_size(series_labels), true)"
        )
        checks["repeated_label"] = array_size(array_distinct(labels)) < array_size(
            labels
        )
    errors = array_compact(
        array(*(when(condition, error) for error, condition in checks.items()))
    )
    return catalog.select("entry_id", explode(errors).alias("fault"))


def _find_duplicate_indicators(indicators: DataFrame) -> DataFrame:
    """Flag all but the first entry per publisher and indicator. Joins on the entry ID, which is never skewed."""
    first_entries = indicators.groupBy("publisher", "indicator").agg(
        F.min("entry_id").alias("entry_id")
    )
    duplicates = indicators.join(first_entries, ["publisher", "entry_id"], "left_anti")
    return duplicates.selectExpr("publisher", "entry_id", "'shared_indicator' AS fault")


def _find_unknown_series(catalog: DataFrame, points: DataFrame) -> DataFrame:
    known = points.select("series_code").distinct()
    unknown = salted_lookup(
        explode_entry_codes(catalog),
        known,
        ["series_code"],
        spread_by="entry_id",
        how="left_anti",
    )
    return unknown.selectExpr(
        "'bank' AS publisher", "entry_id", "'unknown_series' AS fault"
    ).distinct()


def group_by_shared_series(catalog: DataFrame) -> DataFrame:
    """Group entries into connected components by shared series, using the lowest entry ID as the group ID.

    Each entry is linked only to the first entry that uses each of its codes. This gives the same components
    as linking every pair of entries that share a code, with only one edge per code reference in the catalog.
    """
    codes = explode_entry_codes(catalog)
    first_entries = codes.groupBy("series_code").agg(
        F.min("entry_id").alias("first_user")
    )
    edges = salted_lookup(codes, first_entries, ["series_code"], spread_by="entry_id")
    roots = find_component_roots(
        edges.selectExpr("entry_id AS node", "first_user AS neighbour")
    )
    code_counts = first_entries.groupBy(col("first_user").alias("entry_id")).agg(
        count("*").alias("own_codes")
    )
    members = (
        catalog.select("entry_id")
        .join(roots.withColumnRenamed("node", "entry_id"), "entry_id", "left")
        .join(code_counts, "entry_id", "left")
        .selectExpr(
            "entry_id",
            "nvl(root, entry_id) AS group_id",
            "nvl(own_codes, 0) AS own_codes",
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_entries"), F.sum("own_codes").alias("group_series")
    )
    return salted_lookup(members, groups, ["group_id"], spread_by="entry_id").select(
        "entry_id", "group_id", "group_entries", "group_series"
    )
