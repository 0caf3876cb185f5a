"""Incremental updates and analytics for the fuel history.

The history has one row per area and day, so a window partitioned by area is bounded by the number of days.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    inline,
    lead,
    lit,
    percentile_approx,
    struct,
    unix_date,
)

from releasedesk.functions.dates import is_business_day
from releasedesk.operators.changes import date_window, with_moving_averages
from releasedesk.operators.latest import get_latest_fetches
from releasedesk.operators.merge import coalesce_merge
from releasedesk.operators.resample import fill_gaps
from releasedesk.sources.fuel import (
    BULLETIN_KEY,
    FIGURE_COLUMNS,
    FUEL_TITLES,
    unpivot_by_fuel,
    clean_history,
    filter_complete_days,
    has_all_figures,
    read_bulletins,
)
from releasedesk.sources.landing import SCHEMAS
from releasedesk.storage.folder import Folder
from releasedesk.storage.scratch import materialize_as_parquet
from releasedesk.storage.versioned import CsvSnapshot, KeyedTable

_logger = logging.getLogger(__name__)

# Bulletins can receive corrections for up to this many days.
CORRECTION_WINDOW_DAYS = 5
BUSINESS_DAYS_PER_YEAR = 252
# A price adjustment is expected when the gap is at or below this threshold.
ADJUSTMENT_THRESHOLD_PCT = -20

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Bounds the relative rank error of the approximate quantiles at 1/1000.
_QUANTILE_ACCURACY = 1000


def history_table(folder: Folder) -> KeyedTable:
    """Return the history table, partitioned by month so that a run's corrections rewrite at most two partitions."""
    schema = f"{SCHEMAS['fuel_gap']}, action STRING"
    return KeyedTable(
        folder, schema, part_by="trunc(gap_date, 'month')", keys=BULLETIN_KEY
    )


def _is_in_correction_window(run_day: date, window_days: int) -> Column:
    return col("gap_date").between(run_day - timedelta(days=window_days), run_day)


def read_recent_bulletins(
    pages_df: DataFrame, run_day: date, window_days: int = CORRECTION_WINDOW_DAYS
) -> DataFrame:
    """Read the figures for business days in the correction window. Failed fetches are kept with null figures."""
    recent_df = pages_df.filter(
        _is_in_correction_window(run_day, window_days)
        & is_business_day(col("gap_date"))
    )
    bulletins_df = read_bulletins(get_latest_fetches(recent_df, BULLETIN_KEY))
    return bulletins_df.filter("outcome != 'rejected'").select(
        *BULLETIN_KEY, *FIGURE_COLUMNS
    )


def apply_bulletins_to_history(
    history_df: DataFrame,
    bulletins_df: DataFrame,
    run_day: date,
    window_days: int = CORRECTION_WINDOW_DAYS,
) -> DataFrame:
    """Merge the output of ``read_recent_bulletins`` into the history column by column and return the complete days.

    Only days in the correction window are joined; the rest of the history passes through without a shuffle.
    """
    stored_df = filter_complete_days(history_df)
    is_recent = _is_in_correction_window(run_day, window_days)
    corrected_df = coalesce_merge(
        stored_df.filter(is_recent), bulletins_df, BULLETIN_KEY
    ).filter(has_all_figures())
    return corrected_df.unionByName(
        stored_df.filter(~is_recent).withColumn("origin", lit("stored"))
    )


def upsert_changed_bulletins(table: KeyedTable, bulletins_df: DataFrame) -> None:
    """Upsert new or changed bulletins. Nothing is written if there are none."""
    stored_df = table.read(table.parts_of(bulletins_df)).select(*bulletins_df.columns)
    table.merge(materialize_as_parquet(bulletins_df.subtract(stored_df)))


def find_corrected_figures(
    history_df: DataFrame, pages_df: DataFrame, run_day: date
) -> DataFrame:
    """Return the stored figures that differ from the latest fetch of their bulletin.

    ``too_late`` flags days before the correction window, which no run will update.
    """
    latest_df = read_bulletins(get_latest_fetches(pages_df, BULLETIN_KEY)).select(
        *BULLETIN_KEY, struct(*FIGURE_COLUMNS).alias("new")
    )
    stack_args = ", ".join(f"'{name}', {name}, new.{name}" for name in FIGURE_COLUMNS)
    return (
        clean_history(history_df)
        .join(latest_df, list(BULLETIN_KEY))
        .selectExpr(
            *BULLETIN_KEY,
            f"stack({len(FIGURE_COLUMNS)}, {stack_args}) AS (figure, stored_value, bulletin_value)",
        )
        .filter("stored_value != bulletin_value")
        .withColumn(
            "too_late",
            col("gap_date") < run_day - timedelta(days=CORRECTION_WINDOW_DAYS),
        )
    )


def export_snapshot(history_df: DataFrame, folder: Folder) -> CsvSnapshot:
    """Overwrite the CSV snapshot in ``folder``. All rows for an area go to the same file, sorted by date."""
    snapshot = CsvSnapshot(folder, SCHEMAS["fuel_gap"])
    snapshot.replace(
        history_df.select(*BULLETIN_KEY, *FIGURE_COLUMNS)
        .repartition("area")
        .sortWithinPartitions(*BULLETIN_KEY)
    )
    return snapshot


def query_history(history_df: DataFrame, statement: str | None = None) -> DataFrame:
    """Run a SELECT against ``fuel_gap``, or read the whole table if none is given, and drop rows containing nulls.

    A statement that fails during analysis or execution is logged and returns an empty DataFrame. It runs as a
    subquery with ``fuel_gap`` defined as a CTE, so it cannot modify tables or conflict with the session's views.
    """
    result_df = clean_history(history_df)
    if statement is None:
        return result_df.dropna()
    query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    try:
        result_df = history_df.sparkSession.sql(
            f"WITH fuel_gap AS (SELECT * FROM {{history}}) SELECT * FROM (\n{query}\n)",
            history=result_df,
        )
        return materialize_as_parquet(result_df.dropna())
    except (PySparkException, Py4JJavaError) as error:
        _logger.error("The statement on the fuel history failed: %s", error)
        return result_df.limit(0)


def compute_moving_averages(history_df: DataFrame) -> DataFrame:
    """Return the gap per fuel and complete day, with its moving average over the last 252 complete days."""
    mean_columns = {fuel: f"{fuel}_mean" for fuel in FUEL_TITLES}
    averages_df = with_moving_averages(
        filter_complete_days(history_df),
        mean_columns,
        BUSINESS_DAYS_PER_YEAR,
        date_window(["area"], "gap_date"),
    )
    return unpivot_by_fuel(averages_df, mean_252="{fuel}_mean")


def find_adjustment_streaks(history_df: DataFrame) -> DataFrame:
    """Return each streak of consecutive complete days with a fuel's gap at or below the adjustment threshold."""
    area_window = date_window(["area"], "gap_date")
    cumulative_window = area_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Gaps and islands: the running count of days above the threshold is constant within a streak.
    streak_ids = {
        f"{fuel}_spell": count_if(col(fuel) > ADJUSTMENT_THRESHOLD_PCT).over(
            cumulative_window
        )
        for fuel in FUEL_TITLES
    }
    labelled_df = filter_complete_days(history_df).withColumns(
        {**streak_ids, "is_latest": lead("gap_date").over(area_window).isNull()}
    )
    return (
        unpivot_by_fuel(labelled_df, spell="{fuel}_spell")
        .filter(col("gap_pct") <= ADJUSTMENT_THRESHOLD_PCT)
        .groupBy("area", "fuel", "spell")
        .agg(
            F.min("gap_date").alias("first_date"),
            F.max("gap_date").alias("last_date"),
            count("*").alias("spell_rows"),
            F.min("gap_pct").alias("lowest_pct"),
            bool_or("is_latest").alias("ongoing"),
        )
        .drop("spell")
    )


def find_missing_business_days(history_df: DataFrame, run_day: date) -> DataFrame:
    """Return the ``absent`` or ``incomplete`` business days since each area's first row."""
    stored_df = clean_history(history_df).select(
        "area", unix_date("gap_date").alias("day"), has_all_figures().alias("complete")
    )
    return (
        fill_gaps(stored_df, ["area"], "day", through=unix_date(lit(run_day)))
        .withColumn("gap_date", date_from_unix_date("day"))
        .filter(is_business_day(col("gap_date")) & expr("complete IS NOT TRUE"))
        .selectExpr(
            *BULLETIN_KEY,
            "if(complete IS NULL, 'absent', 'incomplete') AS reason",
            "date_format(gap_date, 'dd-MM-yyyy') AS request_day",
        )
    )


def compute_quantile_bands(history_df: DataFrame) -> DataFrame:
    """Compute approximate daily quantiles of each fuel's gap over all areas, using sketches merged across tasks."""
    bands = (
        struct(
            lit(fuel).alias("fuel"),
            count(fuel).alias("area_count"),
            percentile_approx(
                fuel, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for fuel in FUEL_TITLES
    )
    return (
        clean_history(history_df)
        .groupBy("gap_date")
        .agg(array(*bands).alias("bands"))
        .select("gap_date", inline("bands"))
        .filter("area_count > 0")
        .selectExpr(
            "gap_date",
            "fuel",
            "area_count",
            *(f"quantiles[{i}] {name}" for i, name in enumerate(_QUANTILES)),
        )
    )
