"""Helpers for columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline

from releasedesk.functions.structs import struct_of


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Use this for expensive values, such as a parsed page, that a later filter or join references. Spark pushes a
    filter below a projection by inlining the expression, which would parse the page twice. It cannot do so through
    a generator, so the values are emitted by a single-row generator.
    """
    return df.select("*", inline(array(struct_of(**columns))))
