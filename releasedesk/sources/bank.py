"""Build one frame per catalog entry from the central bank's series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    expr,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from releasedesk.functions.frames import (
    ANNUAL_LABEL,
    MONTHLY_LABEL,
    accumulated_change,
    period_change,
    get_series_values,
)
from releasedesk.functions.numbers import finite, snap_to_zero
from releasedesk.functions.structs import struct_of
from releasedesk.operators.frames import (
    explode_dates,
    limit_to_latest_dates,
    collect_latest_first,
)
from releasedesk.operators.latest import get_current_points
from releasedesk.operators.skew import KeySalter
from releasedesk.operators.wanted import prefilter
from releasedesk.sources.catalogs import multiplier_or_default

# Effectively unlimited depth: larger than the number of days in the calendar.
ALL_DATES = 10_000_000

# Entry columns that the frame replaces; all other columns are passed through.
_FRAME_SPEC_COLUMNS = ("series_ids", "series_labels", "multiplier")

_LABEL_CODE_PAIRS_EXPR = """
    filter(
        transform(series_labels, (label, i) -> struct(i + 1 AS label_pos, label, get(series_ids, i) AS series_code)),
        pair -> pair.label IS NOT NULL AND pair.series_code IS NOT NULL
    )
"""
_LAST_PAIR_PER_LABEL_EXPR = """
    filter(pairs, pair -> NOT exists(pairs, later -> later.label = pair.label AND later.label_pos > pair.label_pos))
"""
# Most series already cover every date in their frame. For the rest, append the missing dates
# (arrays_zip pads their values with nulls) and re-sort.
_ALIGNED_SERIES_EXPR = """
    transform(parts, part -> struct(part.label_pos, part.label, if(
        size(part.own_dates) = size(dates),
        part.obs_values,
        sort_array(arrays_zip(part.own_dates || array_except(dates, part.own_dates), part.obs_values), false).obs_values
    ) AS obs_values))
"""


def build_bank_frames(
    entries: DataFrame, points: DataFrame, depth: int | Column | None = None
) -> DataFrame:
    """Build a frame of aligned, scaled current values for each entry whose series all have points.

    ``depth``, which may vary by entry, limits a frame to that many latest dates. Each series is truncated before
    alignment, which is safe because a date among a frame's latest is also among the latest of any series that has it.
    """
    return build_bank_frames_with_value_flag(entries, points, depth).drop("has_values")


def build_bank_frames_with_value_flag(
    entries: DataFrame, points: DataFrame, depth: int | Column | None = None
) -> DataFrame:
    """Like ``build_bank_frames``, but add ``has_values``: whether any value is non-null, even beyond ``depth``."""
    codes = entries.selectExpr("explode(series_ids) AS series_code")
    salter = KeySalter(codes, ["series_code"])
    latest_points = collect_latest_first(
        struct("obs_date", "obs_value"), depth if isinstance(depth, int) else None
    )
    histories = (
        get_current_points(prefilter(points, codes, ["series_code"]), salter)
        .groupBy(*salter.join_keys)
        .agg(latest_points.alias("points"), F.min(F.abs("obs_value")).alias("smallest"))
    )
    series_points = (
        F.slice("points", lit(1), depth) if isinstance(depth, Column) else col("points")
    )
    scaled = transform(
        series_points["obs_value"], lambda value: finite(value * col("multiplier"))
    )
    series = struct(
        "label_pos",
        "label",
        series_points["obs_date"].alias("own_dates"),
        scaled.alias("obs_values"),
    )
    passthrough_columns = [
        name
        for name in entries.columns
        if name not in ("entry_id", *_FRAME_SPEC_COLUMNS)
    ]
    frames = (
        salter.deal(_pair_labels_with_codes(entries), spread_by="entry_id")
        .join(histories, salter.join_keys)
        .groupBy("entry_id", "label_count")
        .agg(
            sort_array(collect_list(series)).alias("parts"),
            bool_or(finite(col("smallest") * col("multiplier")).isNotNull()).alias(
                "has_values"
            ),
            *(expr(f"any_value({name}) {name}") for name in passthrough_columns),
        )
        .filter("size(parts) <=> label_count")
        .withColumn(
            "dates", expr("sort_array(array_distinct(flatten(parts.own_dates)), false)")
        )
        .selectExpr(
            "entry_id",
            *passthrough_columns,
            "dates",
            f"{_ALIGNED_SERIES_EXPR} AS series",
            "has_values",
        )
    )
    return frames if depth is None else limit_to_latest_dates(frames, depth)


def pct_change_columns(offset: int | Column = 0) -> dict[str, Column]:
    """Return a frame's ``mom_pct`` and ``yoy_pct`` expressions at ``offset`` dates before its latest.

    Raw entries hold index levels, which are converted to the change from the previous date and the
    twelve-month accumulated change. All other entries already hold these percentages.
    """
    is_raw = col("is_raw")
    monthly = get_series_values(MONTHLY_LABEL)
    annual = get_series_values(ANNUAL_LABEL)
    return {
        "mom_pct": when(
            is_raw, snap_to_zero(period_change(monthly, back=offset))
        ).otherwise(get(monthly, offset)),
        "yoy_pct": when(
            is_raw, snap_to_zero(accumulated_change(annual, offset))
        ).otherwise(get(annual, offset)),
    }


def get_pct_change_rows(frames: DataFrame, count: int | None = None) -> DataFrame:
    """Return a row of ``pct_change_columns`` per frame date, or only the latest ``count``; see ``explode_dates``."""
    dates = col("dates") if count is None else F.slice("dates", 1, count)
    pct_changes = transform(
        dates, lambda _, offset: struct_of(**pct_change_columns(offset))
    )
    return (
        explode_dates(frames, count, percents=pct_changes)
        .select("*", "percents.*")
        .drop("percents")
    )


def _pair_labels_with_codes(entries: DataFrame) -> DataFrame:
    """Pair labels and codes by position, dropping pairs with a null and keeping the last pair per label."""
    return (
        entries.withColumns(
            {
                "multiplier": multiplier_or_default(),
                "pairs": expr(_LABEL_CODE_PAIRS_EXPR),
            }
        )
        .withColumn("pairs", expr(_LAST_PAIR_PER_LABEL_EXPR))
        .selectExpr(
            "* EXCEPT (pairs)", "size(pairs) AS label_count", "inline_outer(pairs)"
        )
    )
