"""Activity summaries and completeness checks for the publication log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    zeroifnull,
)

from releasedesk.storage.publication_log import PublicationLog


def summarise_daily_activity(log: PublicationLog, days: Sequence[date]) -> DataFrame:
    """Return log counts per day. Missing log files are created, as in a run, and flagged in ``created``."""
    created_days = log.create_missing_days(days)
    count_exprs = {
        "log_rows": count("*"),
        "indicators": count_distinct("indicator"),
        "posted_rows": count_if("posted"),
    }
    counts_df = (
        log.open_days(days)
        .groupBy("log_day")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    days_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(days))).alias("log_day")
    )
    return days_df.join(counts_df, "log_day", "left").select(
        "log_day",
        *(zeroifnull(name).alias(name) for name in count_exprs),
        col("log_day").isin(created_days).alias("created"),
    )


def summarise_monthly_activity(log: PublicationLog, day: date) -> DataFrame:
    """Return the row count, distinct day count and date range per publisher and indicator for the month of ``day``."""
    return (
        log.read_month(day)
        .groupBy("publisher", "indicator")
        .agg(
            count("*").alias("log_rows"),
            # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
            F.expr(
                "bigint(bit_count(bit_or(shiftleft(1L, day(log_day))))) AS log_days"
            ),
            F.min("log_day").alias("first_day"),
            F.max("log_day").alias("last_day"),
        )
    )


def check_fuel_completeness(log_df: DataFrame) -> DataFrame:
    """For each area and day with a fuel publication, check that both fuels were published and flag duplicates."""
    return (
        log_df.filter(
            "endswith(indicator, '/diesel_pct') OR endswith(indicator, '/gasolina_pct')"
        )
        .selectExpr(
            "log_day",
            "substring_index(indicator, '/', -1) AS fuel",
            "left(indicator, length(indicator) - length(fuel) - 1) AS area",
        )
        .groupBy("area", "log_day")
        .agg(
            F.expr("count_if(fuel = 'diesel_pct') AS diesel_rows"),
            F.expr("count_if(fuel = 'gasolina_pct') AS gasolina_rows"),
        )
        .selectExpr(
            "*",
            "least(diesel_rows, gasolina_rows) > 0 AS all_published",
            "greatest(diesel_rows, gasolina_rows) > 1 AS repeated",
        )
    )
