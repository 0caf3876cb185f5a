"""Strategies for merging new rows into stored rows. Merge keys, where used, must be unique on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from releasedesk.functions.frames import deduplicate_by_date
from releasedesk.operators.frames import collect_latest_first
from releasedesk.operators.skew import estimate_partition_count


def upsert(
    stored: DataFrame, new: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Upsert whole rows, including nulls, and add an ``action`` column: inserted, updated or kept.

    With ``order_by`` columns, a stored row is replaced only if it is not newer than the new row (nulls are oldest),
    so batches can be replayed or arrive out of order.
    """
    use_new = col("new").isNotNull()
    if order_by:
        stored_version, new_version = (
            struct(*(f"{side}.{name}" for name in order_by))
            for side in ("stored", "new")
        )
        use_new &= new_version >= stored_version
    return (
        _join_stored_and_new(stored, new, keys)
        .select(
            *keys,
            when(use_new, col("new")).otherwise(col("stored")).alias("winner"),
            expr(
                "CASE WHEN new IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted' ELSE 'updated' END action"
            ),
        )
        .select(*keys, "winner.*", "action")
    )


def coalesce_merge(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge column by column, preferring non-null new values, and add an ``origin``: new, stored or mixed."""
    value_cols = [name for name in new.columns if name not in keys]
    new_value_count = sum(
        col(f"new.{name}").isNotNull().cast("int") for name in value_cols
    )
    return _join_stored_and_new(stored, new, keys).select(
        *keys,
        *(coalesce(f"new.{name}", f"stored.{name}").alias(name) for name in value_cols),
        when(new_value_count == len(value_cols), "new")
        .when(new_value_count == 0, "stored")
        .otherwise("mixed")
        .alias("origin"),
    )


def collect_point_lists(
    current_points: DataFrame, keys: Sequence[str], depth: int | None = None
) -> DataFrame:
    """Collect each key's current points into a ``points`` array, latest date first, optionally limited to ``depth``."""
    point = struct("obs_date", "fetched_at", "obs_value")
    return current_points.groupBy(*keys).agg(
        collect_latest_first(point, depth).alias("points")
    )


def merge_points(
    stored: DataFrame, new: DataFrame, keys: Sequence[str], depth: int | None = None
) -> DataFrame:
    """Merge the stored and new ``collect_point_lists`` arrays for each key in ``new``.

    The latest fetch of each date is kept, whichever side it comes from.
    """
    merged = deduplicate_by_date(
        expr("flatten(array_compact(array(stored.points, new.points)))")
    )
    points = merged if depth is None else F.slice(merged, 1, depth)
    return _join_stored_and_new(stored, new, keys, "right").select(
        *keys, points.alias("points")
    )


def diff_rows(
    old: DataFrame, new: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct row whose count differs, with its ``change`` (added or removed) and number of ``copies``.

    Duplicates are allowed and comparison is null-safe. Matching rows only meet after the shuffle, so map-side
    aggregation is skipped. Rows are hash-partitioned by all columns or by the ``partition_by`` expressions; the
    shuffle is much smaller if those keep adjacent rows together.
    """
    signed_rows = old.selectExpr("*", "-1 AS surplus").unionByName(
        new.selectExpr("*", "1 AS surplus")
    )
    return (
        signed_rows.withColumn(
            "lane", F.hash(*(map(expr, partition_by) if partition_by else old.columns))
        )
        .repartition(estimate_partition_count(signed_rows), "lane")
        .groupBy("lane", *old.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .selectExpr(
            *old.columns,
            "if(surplus > 0, 'added', 'removed') AS change",
            "abs(surplus) AS copies",
        )
    )


def _join_stored_and_new(
    stored: DataFrame, new: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    values = struct(*(name for name in new.columns if name not in keys))
    return stored.select(*keys, values.alias("stored")).join(
        new.select(*keys, values.alias("new")), list(keys), how
    )
