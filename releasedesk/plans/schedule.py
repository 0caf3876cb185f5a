"""Build release schedules from calendars and catalogs and reconcile them with the publication log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    expr,
    flatten,
    lit,
    struct,
    to_date,
)

from releasedesk.operators.skew import salted_join, salted_lookup
from releasedesk.operators.union import union_all, union_labelled
from releasedesk.sources.calendars import read_event_history, get_release_days
from releasedesk.sources.catalogs import (
    CATALOG_PUBLISHERS,
    get_all_entries,
    explode_entry_codes,
    get_entry_events,
    get_valid_entries,
)
from releasedesk.sources.landing import Landing


def get_entry_releases(
    landing: Landing, publisher: str, on: date | None = None
) -> DataFrame:
    """Return one row per valid entry and ``release_date`` for a publisher, including the ``reference_date``."""
    return _join_release_days(
        get_valid_entries(landing, publisher),
        get_release_days(landing["site_pages"], publisher),
        ["event"],
        on,
    )


def get_all_releases(landing: Landing, on: date | None = None) -> DataFrame:
    """Return each indicator's release dates and reference periods for all publishers with a calendar."""
    days_by_publisher = {
        publisher: get_release_days(landing["site_pages"], publisher)
        for publisher in CATALOG_PUBLISHERS
    }
    releases = _join_release_days(
        get_entry_events(landing),
        union_labelled(days_by_publisher, "publisher"),
        ["publisher", "event"],
        on,
    )
    return releases.select(
        "publisher", "entry_id", "release_date", "indicator", "reference_date"
    )


def _join_release_days(
    entries: DataFrame, release_days: DataFrame, join_keys: list[str], on: date | None
) -> DataFrame:
    filtered_days = (
        release_days if on is None else release_days.filter(col("release_date") == on)
    )
    return salted_lookup(entries, filtered_days, join_keys, spread_by="entry_id")


def get_latest_releases(releases: DataFrame, run_day: date) -> DataFrame:
    """Return each entry's latest ``get_all_releases`` row on or before the run day, which supersedes earlier ones."""
    latest = F.max(struct("release_date", "indicator", "reference_date")).alias(
        "latest"
    )
    past_releases = releases.filter(col("release_date") <= run_day)
    return (
        past_releases.groupBy("publisher", "entry_id")
        .agg(latest)
        .select("publisher", "entry_id", "latest.*")
    )


def filter_unlogged_since_release(releases: DataFrame, log: DataFrame) -> DataFrame:
    """Keep releases whose indicator has no log record on or after the release date."""
    last_logged = log.groupBy("indicator").agg(F.max("log_day").alias("last_logged"))
    joined = salted_lookup(
        releases, last_logged, ["indicator"], spread_by="entry_id", how="left"
    )
    return joined.filter("last_logged IS NULL OR last_logged < release_date").drop(
        "last_logged"
    )


def collect_logged_days(log: DataFrame) -> DataFrame:
    """Collect the distinct ``log_days`` per indicator. The array size is bounded by the number of calendar days."""
    return (
        log.filter("indicator IS NOT NULL")
        .groupBy("indicator")
        .agg(collect_set("log_day").alias("log_days"))
    )


_IS_LOGGED_EXPR = "nvl(array_contains(log_days, release_date), false)"


def get_releases_with_log_status(landing: Landing, publisher: str) -> DataFrame:
    """Return ``get_entry_releases`` with a ``logged`` flag, true if the indicator was logged on the release date."""
    releases = get_entry_releases(landing, publisher)
    log_days = collect_logged_days(landing["publication_log"])
    entries = get_valid_entries(landing, publisher)
    joined = salted_lookup(
        releases,
        log_days,
        ["indicator"],
        spread_by="entry_id",
        how="left",
        census=entries,
    )
    return joined.selectExpr("* EXCEPT (log_days)", f"{_IS_LOGGED_EXPR} AS logged")


def count_releases_by_day(releases: DataFrame, log: DataFrame) -> DataFrame:
    """Count scheduled, logged and pending releases per publisher and day."""
    return (
        releases.groupBy("publisher", "release_date", "indicator")
        .agg(count("*").alias("entries"))
        .join(collect_logged_days(log), "indicator", "left")
        .groupBy("publisher", "release_date")
        .agg(
            F.sum("entries").alias("scheduled"),
            count("*").alias("indicators"),
            expr(f"sum(if({_IS_LOGGED_EXPR}, entries, 0)) AS logged"),
        )
        .selectExpr(
            "*", "scheduled - logged AS pending", "scheduled = logged AS all_logged"
        )
    )


def find_unpublished_releases(
    releases: DataFrame, log: DataFrame, run_day: date
) -> DataFrame:
    """Find releases up to the run day that were not logged on their release date, with the previous logged day."""
    return (
        releases.filter(col("release_date") <= run_day)
        .select("publisher", "indicator", "release_date")
        .distinct()
        .join(collect_logged_days(log), "indicator", "left")
        .filter(f"NOT {_IS_LOGGED_EXPR}")
        .select(
            "publisher",
            "indicator",
            "release_date",
            datediff(lit(run_day), "release_date").alias("days_open"),
            expr(
                "array_max(filter(log_days, day -> day < release_date)) AS previous_log_day"
            ),
        )
    )


def find_unmatched_events(landing: Landing) -> DataFrame:
    """Find events that appear only in the calendar or only in the catalog, with their occurrence counts."""
    events_by_publisher = {
        publisher: union_all(
            [
                get_release_days(landing["site_pages"], publisher).selectExpr(
                    "event", "true AS in_calendar"
                ),
                get_all_entries(landing, publisher)
                .filter("event IS NOT NULL")
                .selectExpr("event", "false AS in_calendar"),
            ]
        )
        for publisher in CATALOG_PUBLISHERS
    }
    side_expr = "CASE WHEN every(in_calendar) THEN 'calendar_only' WHEN NOT any(in_calendar) THEN 'catalog_only' END"
    return (
        union_labelled(events_by_publisher, "publisher")
        .groupBy("publisher", "event")
        .agg(expr(side_expr).alias("side"), count("*").alias("occurrences"))
        .filter("side IS NOT NULL")
    )


def find_rescheduled_releases(site_pages: DataFrame) -> DataFrame:
    """Find release dates that changed between an area's earliest and latest calendar.

    A release is identified by its event and reference period, and only calendars that list it are compared. A date
    that was only added or only removed is ignored. Multiple removed and added dates are paired chronologically.
    """
    release_keys = ["publisher", "area", "event", "reference_date"]
    removed_expr = "array_sort(array_except(first_days, last_days))"
    added_expr = "array_sort(array_except(last_days, first_days))"
    return (
        read_event_history(site_pages)
        .filter("reference_date IS NOT NULL")
        .groupBy(*release_keys, "release_date")
        .agg(F.min("fetched_at").alias("since"), F.max("fetched_at").alias("until"))
        .groupBy(*release_keys)
        .agg(collect_list(struct("release_date", "since", "until")).alias("days"))
        .selectExpr(
            *release_keys,
            "filter(days, day -> day.since = array_min(days.since)).release_date AS first_days",
            "filter(days, day -> day.until = array_max(days.until)).release_date AS last_days",
        )
        .selectExpr(
            *release_keys,
            f"inline(arrays_zip({removed_expr}, {added_expr})) AS (first_announced, last_announced)",
        )
        .dropna(subset=["first_announced", "last_announced"])
        .withColumn("moved_days", datediff("last_announced", "first_announced"))
    )


def replay_bank_releases(landing: Landing, run_day: date) -> DataFrame:
    """Evaluate each past bank release using only the data fetched by the end of its release date.

    This is an as-of join. Each series is pre-aggregated to its latest observation date per fetch day,
    so a release joins to one small array per series instead of all its points.
    """
    catalog = get_valid_entries(landing, "bank")
    arrivals = (
        landing["series_points"]
        .groupBy("series_code", to_date("fetched_at").alias("fetch_day"))
        .agg(F.max("obs_date").alias("obs_date"))
        .groupBy("series_code")
        .agg(collect_list(struct("fetch_day", "obs_date")).alias("arrivals"))
    )
    entry_arrivals = (
        salted_join(
            explode_entry_codes(catalog),
            arrivals,
            ["series_code"],
            spread_by="entry_id",
        )
        .groupBy("entry_id")
        .agg(flatten(collect_list("arrivals")).alias("arrivals"))
    )
    return (
        get_releases_with_log_status(landing, "bank")
        .filter(col("release_date") <= run_day)
        .join(entry_arrivals, "entry_id", "left")
        .selectExpr(
            "entry_id",
            "release_date",
            "reference_date",
            "array_max(filter(arrivals, arrival -> arrival.fetch_day <= release_date).obs_date) AS known_date",
            "nvl(known_date = reference_date, false) AS fresh",
            "logged",
            "fresh AND NOT logged AS owed",
        )
    )
