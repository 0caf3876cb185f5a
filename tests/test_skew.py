"""Test that a skewed key with a third of the rows is split across tasks without changing the result."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from releasedesk.operators import skew, wanted
from releasedesk.operators.components import find_component_roots
from releasedesk.operators.frames import explode_cells
from releasedesk.operators.skew import KeySalter, salted_join
from releasedesk.sources.bank import build_bank_frames
from releasedesk.sources.landing import SCHEMAS
from tests.landed import make_monthly_points, make_month_starts
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def users(spark):
    return spark.range(900).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, users, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (5000, "e")],
        "key BIGINT, value STRING",
    )
    joined_df = salted_join(
        users, lookup_df, ["key"], spread_by="id", how=how, lane_rows=10
    )
    assert_same_rows(
        collect_sorted_rows(joined_df),
        collect_sorted_rows(users.join(lookup_df, "key", how)),
    )


def test_salted_join_rejects_full_outer_join(users):
    with pytest.raises(ValueError, match="full"):
        salted_join(users, users, ["key"], spread_by="id", how="full")


def test_only_skewed_key_is_salted(users):
    salter = KeySalter(users, ["key"], lane_rows=30)
    group_sizes = (
        salter.deal(users, spread_by="id").groupBy(*salter.join_keys).count().collect()
    )
    assert max(row["count"] for row in group_sizes) < 60
    assert {row.key for row in group_sizes if row.lane > 0} == {0}


def test_keys_beyond_broadcast_limit_are_joined_unsalted(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CROWDED_KEYS", 2)
    monkeypatch.setattr(skew, "MAX_LANES", 3)
    skewed_df = spark.range(200).selectExpr("id", "id % 5 AS key")
    assert collect_sorted_rows(
        skew.find_skewed_keys(skewed_df, ["key"], lane_rows=4)
    ) == [(0, 3), (1, 3)]
    assert (
        salted_join(
            skewed_df, spark.range(5).toDF("key"), ["key"], spread_by="id", lane_rows=4
        ).count()
        == 200
    )


@pytest.mark.parametrize(
    ("buckets", "passing"), [(wanted.HASH_BUCKETS, range(10, 12)), (64, range(12, 400))]
)
def test_prefilter_has_no_false_negatives_regardless_of_bucket_count(
    spark, monkeypatch, buckets, passing
):
    monkeypatch.setattr(wanted, "HASH_BUCKETS", buckets)
    df = spark.range(1000).selectExpr("string(id) AS key")
    keys_df = spark.range(10).selectExpr("string(id) AS key")
    filtered_rows = collect_sorted_rows(
        wanted.prefilter(df, keys_df.union(keys_df), ["key"])
    )
    assert set(collect_sorted_rows(keys_df)) <= set(filtered_rows)
    assert len(filtered_rows) in passing


def test_every_entry_referencing_a_hot_series_gets_all_its_points(spark):
    entry_count = 3 * skew.FAN_OUT_ROWS_PER_SALT + 1
    entries = [
        (
            n,
            "e",
            "i",
            "s",
            ["hot", f"own{n % 2}"],
            ["A", "B"],
            float(n),
            False,
            "c",
            "t",
        )
        for n in range(entry_count)
    ]
    points = (
        make_monthly_points("hot", [1.0, 2.0]) * 50
        + make_monthly_points("own0", [5.0])
        + make_monthly_points("own1", [7.0] * 3)
    )
    frames_df = build_bank_frames(
        spark.createDataFrame(entries, SCHEMAS["bank_catalog"]),
        spark.createDataFrame(points, SCHEMAS["series_points"]),
    )
    hot_series_rows = collect_sorted_rows(
        explode_cells(frames_df).filter(col("label") == "A"),
        "entry_id",
        "obs_date",
        "obs_value",
    )
    january, february, march = make_month_starts(3)
    expected = [
        (n, day, n * value)
        for n in range(entry_count)
        for day, value in ((february, 1.0), (march, 2.0))
    ]
    assert_same_rows(
        hot_series_rows,
        expected + [(n, january, None) for n in range(1, entry_count, 2)],
    )


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((7, leaf) for leaf in range(300, 500)),
        (900, 900),
    ]
    edges += [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    roots_df = find_component_roots(
        spark.createDataFrame(edges * 2, "node BIGINT, neighbour BIGINT")
    )
    assert collect_sorted_rows(roots_df, "node", "root") == sorted(
        (node, find_root(node)) for node in parents
    )
