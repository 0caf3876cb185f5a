"""Tests that shards are contiguous, never split a group, and minimize the maximum shard size."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, desc, expr

from releasedesk.llm.ordering import bucket_index, with_running_totals
from releasedesk.llm.sharding import assign_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_sorted_rows


def compute_optimal_max_load(sizes: list[int], num_shards: int) -> int:
    @cache
    def minimize_max_load(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), minimize_max_load(end, remaining_shards - 1))
            for end in range(start + 1, len(sizes) + 1)
        )

    return minimize_max_load(0, num_shards)


def get_shard_loads(rows: list) -> Counter:
    """Return the total bytes per shard, asserting that each shard's slots are consecutive from zero."""
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return loads


@pytest.mark.parametrize(
    "seed, shards, page_rows", [(1, 7, 2), (2, 20, 512), (3, 1, 3)]
)
def test_max_shard_load_matches_optimal_contiguous_split(
    spark, seed, shards, page_rows
):
    rng = random.Random(seed)
    texts = ["x" * int(rng.paretovariate(1.1) * 20) for _ in range(120)]
    rows = assign_shards(
        documents(spark, texts), shards, group=expr("doc_id DIV 2"), page_rows=page_rows
    ).collect()
    shard_ids = [row.shard for row in sorted(rows)]
    assert shard_ids == sorted(shard_ids) and shard_ids[::2] == shard_ids[1::2]
    loads = get_shard_loads(rows)
    assert sorted(loads) == list(range(shards))
    group_sizes = [
        len(first) + len(second) + 32 for first, second in zip(texts[::2], texts[1::2])
    ]
    assert max(loads.values()) == compute_optimal_max_load(group_sizes, shards)


def test_skewed_group_gets_own_shard_and_other_shards_stay_balanced(spark):
    texts = ["the same text"] * 1000 + [f"text no. {i:04}" for i in range(2000)]
    rows = assign_shards(documents(spark, texts), 21).collect()
    (skewed_shard,) = {row.shard for row in rows if row.doc_id < 1000}
    loads = get_shard_loads(rows)
    assert loads.pop(skewed_shard) == 1000 * 29
    assert len(loads) == 20 and max(loads.values()) <= 106 * 29


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = assign_shards(documents(spark, EDGE_CASE_ROWS), 40).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert Counter(row[:3] for row in rows) == Counter(
        (i, len(text) + 16, zlib.crc32(text)) for i, text in encoded
    )
    assert (
        len(get_shard_loads(rows))
        == len({(row.text_crc32, row.shard) for row in rows})
        == len({t for _, t in encoded})
    )


def test_running_totals_accumulate_across_partitions(many_partitions):
    input_df = many_partitions.range(500).withColumn("amount", col("id") * 3)
    totals_df = with_running_totals(input_df, [desc("id")], before=col("amount"))
    assert collect_sorted_rows(totals_df, "id", "before") == [
        (i, 3 * sum(range(i + 1, 500))) for i in range(500)
    ]


def test_bucket_index_counts_bounds_less_than_or_equal_to_value(spark):
    buckets_df = spark.range(-1, 7).select(
        bucket_index([0, 2, 2, 5], col("id")), bucket_index([], col("id"))
    )
    assert [tuple(row) for row in buckets_df.collect()] == [
        (bucket, 0) for bucket in (0, 1, 1, 3, 3, 3, 4, 4)
    ]
