"""Tests that fingerprint similarity tracks edit distance and near-duplicate groups have no false positives."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from releasedesk.llm import fingerprints
from releasedesk.llm.edit_bands import EditBands, ngram_parity_profiles
from releasedesk.llm.fingerprints import (
    Embedding,
    find_edit_duplicates,
    fingerprint,
    estimate_similarity,
    compute_fingerprint_bits,
    is_within_edit_distance,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import collect_sorted_rows


def levenshtein(left, right) -> int:
    costs = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_item in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_item != right_item),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def apply_random_edits(text: str, count: int, seed: int) -> str:
    """Apply ``count`` random insertions, deletions or substitutions to ``text``."""
    rng = random.Random(seed)
    for _ in range(count):
        position = rng.randrange(len(text))
        insertion, delete_count = rng.choice([("#", 0), ("", 1), ("#", 1)])
        text = text[:position] + insertion + text[position + delete_count :]
    return text


@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(0, 12),
)
def test_edit_distance_check_matches_levenshtein(left, right, max_distance):
    assert is_within_edit_distance(np.array(left), np.array(right), max_distance) == (
        levenshtein(left, right) <= max_distance
    )


@given(
    st.lists(st.text("ab\x00ýþÿ😀", max_size=14), min_size=2, max_size=12),
    st.sampled_from([0, 126, 700]),
)
def test_batch_verification_matches_levenshtein(suffixes, prefix_length):
    pairs = list(combinations(range(len(suffixes)), 2))
    distances = np.array([levenshtein(suffixes[i], suffixes[j]) for i, j in pairs])
    texts, (left_indices, right_indices) = [
        "a" * prefix_length + suffix for suffix in suffixes
    ], np.array(pairs).T
    aligner = fingerprints._Aligner(
        [np.fromiter(map(ord, text), np.int32) for text in texts]
    )
    assert aligner.within(left_indices, right_indices, distances).all()
    assert not aligner.within(left_indices, right_indices, distances - 1).any()
    profiles = ngram_parity_profiles(texts, 4)
    assert (
        np.bitwise_count(profiles[left_indices] ^ profiles[right_indices]).sum(axis=1)
        <= 8 * distances
    ).all()


def test_fingerprint_is_independent_of_batching():
    texts = [
        generate_text(1, 300),
        "",
        "😀",
        generate_text(2, 5),
        "\x00" * 300,
        generate_text(3, 40),
    ]
    batched_bits = compute_fingerprint_bits(pa.array(texts), Embedding())
    individual_bits = np.concatenate(
        [compute_fingerprint_bits(pa.array([text]), Embedding()) for text in texts]
    )
    assert (batched_bits == individual_bits).all() and not batched_bits[1].any()
    assert len({bits.tobytes() for bits in batched_bits}) == len(texts)


def test_similarity_decreases_with_edits_and_covers_full_text(spark):
    pairs = []
    for seed in range(20):
        text, other = generate_text(seed, 1500), generate_text(100 + seed, 1500)
        half = len(text) // 2
        variants = [
            text,
            apply_random_edits(text, 2, seed),
            apply_random_edits(text, 30, seed),
            text[:half] + other[:half],
            other,
        ]
        pairs += [(kind, text, variant) for kind, variant in enumerate(variants)]
    pairs_df = spark.createDataFrame(pairs, "kind INT, first STRING, second STRING")
    fingerprints_df = pairs_df.withColumns(
        {name: fingerprint(col(name)) for name in ("first", "second")}
    )
    avg_similarity_df = fingerprints_df.groupBy("kind").agg(
        avg(estimate_similarity(col("first"), col("second")))
    )
    identical, few_edits, many_edits, half_replaced, unrelated = (
        mean for _, mean in collect_sorted_rows(avg_similarity_df)
    )
    assert identical == 1 and few_edits > 0.93 and few_edits > many_edits > 0.5
    assert 0.44 < half_replaced < 0.6 and unrelated < 0.12


def test_finds_near_duplicates_only_within_edit_threshold(spark):
    originals = [generate_text(seed, 300) for seed in range(150)]
    near_duplicates = [
        apply_random_edits(text, 1 + seed % 16, seed)
        for seed, text in enumerate(originals)
    ]
    # Exactly one edit over the threshold for the text's length.
    over_threshold = [
        text[: -(len(text) // 50 + 1)].ljust(len(text), "?") for text in originals
    ]
    labels = dict(
        collect_sorted_rows(
            find_edit_duplicates(
                documents(spark, originals + near_duplicates + over_threshold)
            ),
            "doc_id",
            "component_id",
        )
    )
    assert all(
        labels[doc_id] == doc_id and labels[doc_id + 300] == doc_id + 300
        for doc_id in range(150)
    )
    assert sum(labels[doc_id + 150] == doc_id for doc_id in range(150)) == 150


def test_finds_duplicates_with_timestamp_prefix_or_inserted_word(spark):
    # The timestamp and inserted word are synthetic test data.
    originals = [generate_text(seed, 200)[:1000] for seed in range(60)]
    with_timestamp = [f"2025-04-16 0930 {text}" for text in originals]
    with_inserted_word = [f"{text[:100]} meanwhile{text[100:]}" for text in originals]
    result_df = find_edit_duplicates(
        documents(spark, originals + with_timestamp + with_inserted_word)
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (doc_id, doc_id % 60) for doc_id in range(180)
    ]


@pytest.mark.parametrize("chars_per_edit", [2, 10, 50, 200])
def test_texts_at_threshold_share_band_despite_evenly_spaced_edits(chars_per_edit):
    bands = EditBands(chars_per_edit)
    for text in [generate_text(seed, 8 + 5 * seed) for seed in range(100)] + [
        "a" * 3000,
        "日本" * 700,
    ]:
        # Space the edits evenly so that they corrupt different n-grams.
        edited = "".join(
            char if position % chars_per_edit else "#"
            for position, char in enumerate(text, 1)
        )
        assert (bands.keys(text) == bands.keys(edited)).any()


def test_edit_threshold_scales_with_text_length(spark):
    text = generate_text(0, 20_000)
    # The licence header is synthetic test data.
    with_licence = (
        f"Free to copy and to change under the Example Licence, version 3.\n{text}"
    )
    texts = [
        text,
        replace_random_words(text, 5, 1),
        with_licence,
        replace_random_words(text, 600, 2),
    ]
    result_df = find_edit_duplicates(documents(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
    ]


def test_heavily_edited_duplicates_are_linked_across_blocks(spark):
    prefix, texts = generate_text(0, 3000), []
    for seed in range(1, 13):
        suffix = generate_text(seed, 150)
        texts += [
            f"{prefix} {suffix}",
            f"{prefix} {apply_random_edits(suffix, 100, seed)}",
        ]
    result_df = find_edit_duplicates(documents(spark, texts), block_bytes=50_000)
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (doc_id, doc_id - doc_id % 2) for doc_id in range(24)
    ]


def test_components_near_threshold_match_brute_force(spark):
    texts = [
        apply_random_edits(generate_text(0, 20), 1 + seed % 8, seed)
        for seed in range(30)
    ]

    def is_near_duplicate(i: int, j: int) -> bool:
        return (
            levenshtein(texts[i], texts[j]) <= max(len(texts[i]), len(texts[j])) // 25
        )

    result_df = find_edit_duplicates(documents(spark, texts), chars_per_edit=25)
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == list(
        enumerate(find_connected_components(len(texts), is_near_duplicate))
    )


def test_long_common_prefix_causes_no_false_matches_across_blocks(spark):
    texts = [
        f"{generate_text(0, 600)} {generate_text(1 + doc_id // 2, 70)}{doc_id % 2}"
        for doc_id in range(60)
    ]
    result_df = find_edit_duplicates(documents(spark, texts), block_bytes=30_000)
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (doc_id, doc_id - doc_id % 2) for doc_id in range(60)
    ]


def test_edge_case_rows_match_expected_components(spark):
    result_rows = find_edit_duplicates(documents(spark, EDGE_CASE_ROWS)).collect()
    assert len(result_rows) == len(EDGE_CASE_ROWS)
    duplicates = sorted(
        (row.component_id, row.kept) for row in result_rows if row.component_size > 1
    )
    assert duplicates == [(1, False)] * 3 + [(1, True)]
    assert {row.fingerprint for row in result_rows if row.doc_id in (3, 4)} == {
        "0" * 128
    }
