"""Deduplicate the fetch history to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    expr,
    max_by,
    posexplode,
    row_number,
    struct,
    when,
)

from releasedesk.functions.numbers import finite
from releasedesk.operators.skew import KeySalter, get_shuffle_partitions

POINT_KEY = ("series_code", "obs_date")
FETCH_ORDER = ("fetched_at", "page_id")


def get_latest_fetches(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the latest ``fetched_at`` for each key, breaking ties by highest ``page_id``.

    Using an aggregate allows map-side partial aggregation, so each task shuffles a frequently polled
    document only once.
    """
    value_cols = [
        name for name in documents.columns if name not in (*keys, *FETCH_ORDER)
    ]
    return (
        documents.groupBy(*keys)
        .agg(F.max(struct(*FETCH_ORDER, *value_cols)).alias("fetch"))
        .select(*keys, "fetch.*")
    )


def get_latest_documents(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest fetch with a non-null body for each key, even if that body cannot be parsed."""
    return get_latest_fetches(documents.filter("body IS NOT NULL"), keys)


def get_current_points(points: DataFrame, salter: KeySalter | None = None) -> DataFrame:
    """Return the latest fetched value for each series and date, even if it is null.

    With ``salter``, points are replicated across their series' salt buckets and partitioned by the salted key. This
    needs a second shuffle, so each year's months are pivoted into one row for both shuffles, storing the series and
    date only once. This suits monthly and daily histories; a pivoted row with one point costs more than a plain row.
    """
    if salter is None:
        return points.groupBy(*POINT_KEY).agg(
            _latest_value(col("fetched_at")).alias("obs_value"),
            F.max("fetched_at").alias("fetched_at"),
        )
    # AQE sizes partitions by bytes, so with rows this compact it would assign too many points to each task.
    num_partitions = get_shuffle_partitions(points.sparkSession)
    return _unpivot_months(
        salter.copy(_pivot_months(points)).repartition(
            num_partitions, *salter.join_keys
        )
    )


def with_recency_rank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``recency``, the rank of ``obs_date`` within each key (1 is latest). Expects one row per key and date."""
    return df.withColumn(
        "recency",
        row_number().over(Window.partitionBy(*keys).orderBy(desc("obs_date"))),
    )


def _latest_value(fetched_at: Column) -> Column:
    return finite(max_by("obs_value", fetched_at))


def _pivot_months(points: DataFrame) -> DataFrame:
    """Pivot current points whose dates differ only by month into 12-element arrays, keyed by the January date.

    January has 31 days, so every date survives the round trip unchanged.
    """
    month_conditions = [col("month") == month for month in range(12)]
    fetch_times = [when(condition, col("fetched_at")) for condition in month_conditions]
    return (
        points.withColumn("month", expr("nvl(month(obs_date) - 1, 0)"))
        .withColumn("obs_date", expr("add_months(obs_date, -month)"))
        .groupBy(*POINT_KEY)
        .agg(
            array(*map(bool_or, month_conditions)).alias("has_points"),
            array(*map(_latest_value, fetch_times)).alias("obs_values"),
            array(*map(F.max, fetch_times)).alias("fetch_times"),
        )
    )


def _unpivot_months(pivoted: DataFrame) -> DataFrame:
    exploded = pivoted.select(
        "*", posexplode("has_points").alias("month", "has_point")
    ).filter("has_point")
    return exploded.selectExpr(
        "series_code",
        "add_months(obs_date, month) AS obs_date",
        "obs_values[month] AS obs_value",
        "fetch_times[month] AS fetched_at",
        "lane",
    )
