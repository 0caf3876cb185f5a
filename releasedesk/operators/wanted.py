"""Semi-join filters that restrict a large table to the keys in a smaller one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Caps the ``prefilter`` broadcast at this many integers, regardless of the number of keys.
HASH_BUCKETS = 2**22


def filter_by_keys(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose key is in ``wanted``. This may shuffle ``df``, so reduce its size first."""
    return df.join(wanted.select(*keys).distinct(), list(keys), "left_semi")


def prefilter(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose key is in ``wanted``, plus a few false positives, without shuffling ``df``.

    As in a Bloom filter, only the keys' hash buckets are broadcast, so unneeded raw fetches are dropped in
    the scan stage. More keys only raise the false positive rate. A later join must drop the false positives.
    """
    bucket_expr = f"pmod(hash({', '.join(keys)}), {HASH_BUCKETS})"
    buckets = wanted.selectExpr(f"{bucket_expr} AS wanted_bucket").distinct()
    return df.join(
        broadcast(buckets), expr(f"{bucket_expr} = wanted_bucket"), "left_semi"
    )
