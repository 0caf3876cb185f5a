"""Tests that every candidate pair sharing a band is verified, with few redundant comparisons."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.accumulators import AddingAccumulatorParam

from releasedesk.llm.documents import row_key
from releasedesk.llm.linking import Verifier, assign_components
from tests.llm.corpus import documents


def test_non_matching_candidate_pairs_are_verified_at_most_twice(spark):
    rng, doc_count = random.Random(0), 80
    # All documents share the first band; each remaining band is shared by a random subset.
    bands = [
        (doc_id, [0, *rng.sample(range(1, 60), 25)]) for doc_id in range(doc_count)
    ]
    docs_df = documents(spark, [f"{doc_id:0100}" for doc_id in range(doc_count)])
    sketches_df = docs_df.join(
        spark.createDataFrame(bands, "doc_id BIGINT, bands ARRAY<BIGINT>"), "doc_id"
    )
    pair_counts = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    def record_candidate_pairs(texts, classes, sides):
        pairs = combinations(sorted(zip(texts.to_pylist(), sides)), 2)
        pair_counts.add(
            Counter(
                (left, right)
                for (left, left_side), (right, right_side) in pairs
                if left_side != right_side
            )
        )
        return np.arange(len(texts))

    sketches_df = sketches_df.select(
        row_key(docs_df), docs_df["text"].cast("binary").alias("digest"), "bands"
    )
    assert (
        assign_components(
            docs_df,
            sketches_df,
            Verifier(record_candidate_pairs, 1, "true"),
            block_bytes=1000,
        )
        .filter("kept")
        .count()
        == doc_count
    )
    assert len(pair_counts.value) == doc_count * (doc_count - 1) // 2
    assert max(pair_counts.value.values()) <= 2
