"""Tests that min-max hashing finds the same near-duplicate groups as a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from releasedesk.llm import linking
from releasedesk.llm.near_dedup import (
    SimilarityRule,
    min_max_signatures,
    find_near_duplicates,
    shingle_sets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    generate_text,
    replace_random_words,
    split_words,
)
from tests.support import collect_sorted_rows


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, len(words) > 0))
    }


def assert_matches_brute_force(
    spark, texts: list[str], rule: SimilarityRule, **options
) -> list[int]:
    shingles = [get_shingles(text, rule.shingle_words) for text in texts]
    labels = find_connected_components(
        len(shingles),
        lambda a, b: bool(shingles[a])
        and 100 * len(shingles[a] & shingles[b])
        >= rule.percent * len(shingles[a] | shingles[b]),
    )
    result_df = find_near_duplicates(documents(spark, texts), rule, **options)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    return labels


@pytest.mark.parametrize(
    "rule", [SimilarityRule(), SimilarityRule(shingle_words=3, percent=85)]
)
def test_clusters_and_chains_near_threshold_match_brute_force(spark, rule):
    clusters = [
        replace_random_words(generate_text(n // 6, 150), n % 6, n) for n in range(120)
    ]
    chain = [
        " ".join(generate_text(99, 400).split()[start : start + 120])
        for start in range(0, 200, 7)
    ]
    short_texts = [
        "a b",
        "A\tB ",
        "b a",
        "a",
        "É",
        "é",
        "a b c",
        "a a a a a a a",
        "a a a a a a",
        None,
        "",
    ]
    labels = assert_matches_brute_force(
        spark, clusters + chain[::2] + chain[1::2] + short_texts, rule
    )
    assert (
        len(set(labels[120 : 120 + len(chain)])) == 1
        and 20 < len(set(labels[:120])) < 100
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in zip("aabb", (100, 85, 100, 84))
    ]
    assert assert_matches_brute_force(
        spark, texts, SimilarityRule(shingle_words=1, percent=85)
    ) == [0, 0, 2, 3]


def test_splitting_candidate_groups_into_blocks_preserves_components(many_partitions):
    passage = generate_text(0, 160)
    loose_cluster = [replace_random_words(passage, 1 + i % 4, i) for i in range(90)]
    shared_passage_texts = [
        f"{passage} {generate_text(1 + i // 2, 40)} {i}" for i in range(60)
    ]
    rule = SimilarityRule(shingle_words=3, percent=85)
    labels = assert_matches_brute_force(
        many_partitions, loose_cluster + shared_passage_texts, rule, block_bytes=10_000
    )
    assert 31 < len(set(labels)) < 100


def test_large_cluster_and_shared_passage_skip_cross_block_comparisons(
    spark, monkeypatch
):
    tile_counts = []
    original_tiles_across_blocks = linking._tiles_across_blocks

    def spy_tiles_across_blocks(assignments_df, block_bytes):
        tiles_df = original_tiles_across_blocks(assignments_df, block_bytes)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(linking, "_tiles_across_blocks", spy_tiles_across_blocks)
    near_duplicates = [
        replace_random_words(generate_text(0, 200), 1, seed) for seed in range(700)
    ]
    shared_passage_texts = [
        f"{generate_text(1, 100)} {generate_text(seed, 35)}" for seed in range(2, 1402)
    ]
    result_df = find_near_duplicates(
        documents(spark, near_duplicates + shared_passage_texts), block_bytes=100_000
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (doc_id, 0 if doc_id < 700 else doc_id) for doc_id in range(2100)
    ]
    assert tile_counts == [0]


def test_edge_case_rows_have_expected_components(spark):
    result_df = find_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id", "component_size", "kept"
    )[:-1] == [
        (None, 0, None, 1, True),
        (None, 26, None, 1, True),
        (None, 56, 1, 4, False),
        (-7, 1, -7, 1, True),
        (1, 36, 1, 1, True),
        (1, 56, 1, 4, False),
        (1, 56, 1, 4, True),
        (2, 56, 1, 4, False),
        (3, 0, 3, 1, True),
        (4, 0, 4, 1, True),
        (5, 0, 5, 1, True),
        (6, 1, 6, 1, True),
    ]


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    texts = [" ".join(map(str, range(start, start + 300))) for start in (0, 100)]
    signature_a, signature_b = min_max_signatures(
        shingle_sets(pa.array(texts), 1), permutations=20_000, seed=1
    )
    assert np.abs((signature_a == signature_b).mean(axis=0) - 0.5).max() < 0.015
