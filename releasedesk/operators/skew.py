"""Salted joins for skewed keys.

Adaptive query execution (AQE) misses the two kinds of skew that occur here. It detects skew from a
partition's input size, but a widely used series fans a small input out into a huge output. It also
does not split a join whose other side was just aggregated by the same key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from releasedesk.storage.scratch import materialize_as_parquet

# Limits the size of the skewed-key broadcast. Any key beyond this limit holds under 0.1% of the
# rows and is joined without salting.
MAX_CROWDED_KEYS = 1024
# Maximum salt buckets per key. Limits both row replication and the number of tasks a key is spread over.
MAX_LANES = 4096

# Target rows per salt bucket: low when each row joins to a full history, high when it joins to one row.
FAN_OUT_ROWS_PER_SALT = 200
LOOKUP_ROWS_PER_SALT = 200_000
# Keys with fewer rows than this do not benefit from salting.
MIN_ROWS_PER_SALT = 128

# Target and maximum average row counts per task when grouping or sorting narrow rows.
TASK_ROWS = 1_000_000
MAX_TASK_ROWS = 4_000_000
# Up to this many partitions, Spark writes shuffle output without buffering the rows in memory first.
_STREAMING_PARTITIONS = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, count: int | None = None) -> int:
    """Return a partition count that uses every core and limits the rows per task.

    AQE sizes partitions by compressed bytes, so it can give one task many millions of highly compressible rows.
    Pass ``count`` if the row count is already known; otherwise ``df`` must be cheap to count.
    """
    count = df.count() if count is None else count
    streaming_partitions = min(math.ceil(count / TASK_ROWS), _STREAMING_PARTITIONS)
    return max(
        streaming_partitions,
        math.ceil(count / MAX_TASK_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def balanced_rows_per_salt(spark: SparkSession, total_rows: int) -> int:
    """Return the rows per salt bucket: half an average shuffle partition, but at least ``MIN_ROWS_PER_SALT``."""
    return max(total_rows // (2 * get_shuffle_partitions(spark)), MIN_ROWS_PER_SALT)


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], lane_rows: int, tally: str = "count(*)"
) -> DataFrame:
    """Return keys whose ``tally`` exceeds ``lane_rows`` and their salt counts (``lanes``), with a broadcast hint."""
    salt_counts = df.groupBy(*keys).agg(
        expr(f"least(ceil({tally} / {lane_rows}), {MAX_LANES}) AS lanes")
    )
    return broadcast(
        salt_counts.filter("lanes > 1")
        .orderBy(desc("lanes"), *keys)
        .limit(MAX_CROWDED_KEYS)
    )


class KeySalter:
    """Salts skewed keys only. Apply ``deal`` to one side and ``copy`` to the other, then join on ``join_keys``.

    Rows per key are counted in ``census`` with the aggregate expression ``tally``. The counts only affect
    how the work is distributed, never the join result.
    """

    def __init__(
        self,
        census: DataFrame,
        keys: Sequence[str],
        lane_rows: int = FAN_OUT_ROWS_PER_SALT,
        tally: str = "count(*)",
    ) -> None:
        self.join_keys = [*keys, "lane"]
        self._keys = list(keys)
        self._crowded = find_skewed_keys(census, keys, lane_rows, tally)

    def deal(self, skewed_df: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing the ``spread_by`` column."""
        return self._with_lane(skewed_df, f"pmod(xxhash64({spread_by}), nvl(lanes, 1))")

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._with_lane(lookup_df, "explode(sequence(0, nvl(lanes, 1) - 1))")

    def _with_lane(self, df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(self._crowded, self._keys, "left").selectExpr(
            "* EXCEPT (lanes)", f"{salt_expr} AS lane"
        )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    lane_rows: int = FAN_OUT_ROWS_PER_SALT,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join on ``keys``, salting skewed ones. ``census`` is a cheaper DataFrame than ``skewed_df`` to count keys in."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the shared rows that have no user")
    salter = KeySalter(skewed_df if census is None else census, keys, lane_rows)
    return (
        salter.deal(skewed_df, spread_by)
        .join(salter.copy(lookup_df), salter.join_keys, how)
        .drop("lane")
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Run ``salted_join`` against a lookup table with a few small rows per key."""
    return salted_join(
        df, lookup_df, keys, spread_by, how, LOOKUP_ROWS_PER_SALT, census
    )


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Add group-level columns to each row with an inner or left join, salting large groups.

    ``groups`` has one row per key, with that key's row count in ``df`` as ``members``. It is materialized once.
    """
    groups = materialize_as_parquet(groups)
    total_rows, max_group_size = groups.selectExpr(
        "nvl(sum(members), 0)", "nvl(max(members), 0)"
    ).first()
    rows_per_salt = balanced_rows_per_salt(df.sparkSession, total_rows)
    if max_group_size <= rows_per_salt:
        return df.join(groups, list(keys), how)
    salter = KeySalter(
        groups.filter(f"members > {rows_per_salt}"),
        keys,
        rows_per_salt,
        tally="sum(members)",
    )
    return (
        salter.deal(df, spread_by)
        .join(salter.copy(groups), salter.join_keys, how)
        .drop("lane")
    )
