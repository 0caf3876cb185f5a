"""Running totals and lookups over a global sort order, without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    lit,
    spark_partition_id,
    try_element_at,
    when,
)

from releasedesk.storage.scratch import materialize_as_parquet


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a column for each named integer expression in ``amounts``, holding its sum over all preceding rows.

    Rows are range-partitioned and each partition is summed in its own task; only per-partition totals are collected
    to the driver. Spark reads ``df`` twice to sample the range boundaries, so materialize expensive inputs first.
    """
    partitioned = materialize_as_parquet(
        df.repartitionByRange(*order_by).withColumn("stretch", spark_partition_id())
    )
    partition_sums = partitioned.groupBy("stretch").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    totals = {row.stretch: row for row in partition_sums.collect()}
    num_partitions = max(totals, default=0) + 1
    preceding_rows = (
        Window.partitionBy("stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def running_total(name: str) -> Column:
        offsets = accumulate(
            (totals[i][name] if i in totals else 0 for i in range(num_partitions)),
            initial=0,
        )
        return long_array(list(offsets))[col("stretch")] + coalesce(
            F.sum(amounts[name]).over(preceding_rows), lit(0)
        )

    with_totals = partitioned.repartitionById(num_partitions, "stretch").withColumns(
        {name: running_total(name) for name in amounts}
    )
    return with_totals.drop("stretch")


def long_array(values: Sequence[int]) -> Column:
    """Build a constant ``array<bigint>`` column, sent to the JVM as a single literal."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def bucket_index(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are at most ``value`` using binary search. Returns 0 for null."""
    bounds_array = long_array(bounds)
    strides = array(*(lit(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1)))

    def advance(count: Column, stride: Column) -> Column:
        return when(
            try_element_at(bounds_array, count + stride) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
