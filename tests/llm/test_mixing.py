"""Tests that source targets follow the weights up to the epoch cap and rounding preserves totals and expected values."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from releasedesk.llm.documents import row_key, apply_copy_counts
from releasedesk.llm.mixing import cycled_weights, mix_sources, named_weights
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.support import collect_sorted_rows


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate 150% of the total size using cycled weights 5, 2 and 1.

    Each source is capped at twice its size, and the excess is redistributed until no source exceeds its cap.
    """
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        weights, capped = {
            source: weights[source] for source in weights.keys() - newly_capped.keys()
        }, capped | newly_capped


def assert_mix_meets_targets(mixed_rows: list, input_rows: list[tuple]) -> None:
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    assert Counter((row.doc_id, row.size) for row in mixed_rows) == Counter(
        (r[0], len(split_words(r[1]))) for r in input_rows
    )
    for row in mixed_rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = compute_expected_targets(source_sizes)
    for row in mixed_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        assert abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source]


def test_sources_are_within_one_document_of_target_regardless_of_partitioning(
    many_partitions,
):
    rng = random.Random(5)
    sources = ["big"] * 5 + ["a", "B", "é", "😀", "￿", "z", "", None]
    rows = [
        (n, "w " * rng.randint(1, 40), "en", rng.choice(sources)) for n in range(3000)
    ]

    def run_mix(rows: list[tuple]) -> list:
        docs_df = documents(many_partitions, rows)
        return sorted(
            mix_sources(
                docs_df, cycled_weights([5, 2, 1]), volume=1.5, fan_in=12
            ).collect()
        )

    mixed_rows = run_mix(rows)
    assert_mix_meets_targets(mixed_rows, rows)
    assert run_mix(rows[::-1]) == mixed_rows


def test_expected_copy_count_is_independent_of_document_size(spark):
    rows = [
        (doc_id, "w " * size, "en", str(doc_id // 4))
        for doc_id, size in enumerate((1, 3, 9, 40) * 2500)
    ]
    mixed_df = mix_sources(
        documents(spark, rows), named_weights({}, others=1), volume=1.3, fan_in=2
    )
    avg_copies = collect_sorted_rows(mixed_df.groupBy("size").agg(avg("copies")))
    assert avg_copies == [
        (size, pytest.approx(1.3, abs=0.03)) for size in (1, 3, 9, 40)
    ]


def test_unweighted_source_is_excluded_and_others_are_capped_at_max_epochs(spark):
    rows = [
        (1, "a b", "en", "wanted"),
        (2, "a b c", "en", None),
        (3, "w " * 100, "en", "other"),
    ]
    mixed_df = mix_sources(
        documents(spark, rows), named_weights({"wanted": 3, None: 1}), max_epochs=3
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "target", "copies") == [
        (1, 6.0, 3),
        (2, 9.0, 3),
        (3, 0.0, 0),
    ]


def test_mixes_edge_case_rows_and_samples_duplicates_separately(spark):
    rows = EDGE_CASE_ROWS + [(9, "a b c", "en", "books")] * 9
    docs_df = documents(spark, rows)
    mixed_df = mix_sources(docs_df, cycled_weights([5, 2, 1]), volume=1.5)
    assert_mix_meets_targets(mixed_df.collect(), rows)
    expected_counts = Counter(
        row.doc_id for row in mixed_df.collect() for _ in range(row.copies)
    )
    assert 9 < expected_counts[9] < 18
    resampled_df = apply_copy_counts(docs_df, mixed_df)
    assert (
        resampled_df.columns == docs_df.columns
        and Counter(row.doc_id for row in resampled_df.collect()) == expected_counts
    )


def test_copy_counts_above_broadcast_limit_use_shuffle_join(
    many_partitions, monkeypatch
):
    monkeypatch.setattr("releasedesk.llm.documents.MAX_BROADCAST_ROWS", 1)
    docs_df = documents(many_partitions, ["a", "b", "c"])
    resampled_df = apply_copy_counts(
        docs_df, docs_df.select(row_key(docs_df), col("doc_id").alias("copies"))
    )
    assert collect_sorted_rows(resampled_df, "text") == [("b",), ("c",), ("c",)]
    assert (
        "Broadcast" not in resampled_df._jdf.queryExecution().executedPlan().toString()
    )
