"""Pack rows into frames and explode frames into rows. See ``functions.frames`` for the definition of a frame.

Once a series is packed into a frame, reports and charts are projections that need no further shuffle, and fanning
it out to the indicators that use it copies two arrays instead of one row per point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    ifnull,
    lit,
    posexplode,
    sort_array,
)

from releasedesk.functions.frames import FRAME_COLUMNS


def collect_latest_first(row_struct: Column, depth: int | None = None) -> Column:
    """Collect structs into an array sorted by date descending, optionally limited to the latest ``depth``.

    The date must be the struct's first field, with one struct per date.
    """
    sorted_rows = sort_array(collect_list(row_struct), asc=False)
    return sorted_rows if depth is None else F.slice(sorted_rows, 1, depth)


def pack_frames(
    df: DataFrame,
    keys: Sequence[str],
    labels: Mapping[str, str],
    date_col: str = "obs_date",
    depth: int | None = None,
) -> DataFrame:
    """Build one frame per key from one row per key and date; ``labels`` maps each label to its source column."""
    values_sql = ", ".join(f"double({column})" for column in labels.values())
    row_struct = expr(f"struct({date_col} AS obs_date, array({values_sql}) AS numbers)")
    tables = df.groupBy(*keys).agg(
        collect_latest_first(row_struct, depth).alias("table_rows")
    )
    return tables_to_frames(tables.withColumn("labels", lit(list(labels))))


def tables_to_frames(tables: DataFrame) -> DataFrame:
    """Convert ``table_rows`` (structs of ``obs_date`` and ``numbers``, latest first) and ``labels`` to a frame."""
    return tables.selectExpr(
        "* EXCEPT (table_rows, labels)",
        "table_rows.obs_date AS dates",
        """transform(labels, (label, i) -> struct(
            i + 1 AS label_pos, label, transform(table_rows, row -> get(row.numbers, i)) AS obs_values
        )) AS series""",
    )


def limit_to_latest_dates(frames: DataFrame, count: int | Column) -> DataFrame:
    """Truncate each frame to its latest ``count`` dates."""
    slice_sql = (
        "struct(s.label_pos, s.label, slice(s.obs_values, 1, depth) AS obs_values)"
    )
    return frames.withColumn("depth", lit(count)).selectExpr(
        "* EXCEPT (dates, series, depth)",
        "slice(dates, 1, depth) AS dates",
        f"transform(series, s -> {slice_sql}) AS series",
    )


def explode_series(frames: DataFrame) -> DataFrame:
    """Explode each frame into one row per series, with ``label_pos``, ``label``, ``obs_values`` and ``dates``."""
    # inline_outer stops Spark from evaluating every frame a second time just to check whether it is empty.
    return frames.selectExpr("* EXCEPT (series)", "inline_outer(series)").filter(
        "label_pos IS NOT NULL"
    )


def explode_cells(frames: DataFrame) -> DataFrame:
    """Explode each frame into one row per series and date.

    Each row has ``label_pos``, ``label``, ``back``, ``obs_date`` and ``obs_value``.
    """
    return explode_dates(explode_series(frames), obs_value=col("obs_values")).drop(
        "obs_values"
    )


def explode_dates(
    frames: DataFrame, count: int | None = None, **value_arrays: Column
) -> DataFrame:
    """Explode each frame into one row per date, optionally limited to the latest ``count`` dates.

    Each row has ``obs_date`` and ``back``, its zero-based position from the latest date. Each of ``value_arrays``
    must be aligned with the dates and becomes a column; a null array yields nulls.
    """
    arrays = {"obs_date": col("dates")} | {
        name: ifnull(array, F.array()) for name, array in value_arrays.items()
    }
    sliced = [
        (array if count is None else F.slice(array, 1, count)).alias(name)
        for name, array in arrays.items()
    ]
    exploded = frames.select(
        "*", posexplode(arrays_zip(*sliced)).alias("back", "date_row")
    )
    return exploded.select("*", "date_row.*").drop("date_row", *FRAME_COLUMNS)
