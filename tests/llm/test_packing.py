"""Tests that best-fit packing assigns each token exactly once and uses the shortest sequence length that fits."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from releasedesk.llm.packing import (
    pack_best_fit,
    pack_sequences,
    summarize_packing,
    training_costs,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.support import collect_sorted_rows

# The middle length is the cheapest per token.
COSTS = {8: 10.0, 16: 17.0, 32: 40.0}


def reference_best_fit(sizes: list[int]) -> list[tuple[int, int, int]]:
    capacities, loads, placements = [], [], []
    for size in sizes:
        if all(capacity - load < size for capacity, load in zip(capacities, loads)):
            capacities.append(16 if size <= 16 else 32)
            loads.append(0)
        _, best_index = min(
            (capacities[i] - loads[i], i)
            for i in range(len(loads))
            if capacities[i] - loads[i] >= size
        )
        placements.append((best_index, loads[best_index]))
        loads[best_index] += size
    return [
        (i, min(length for length in COSTS if length >= loads[i]), start)
        for i, start in placements
    ]


def assert_valid_packing(
    pieces: list, expected_counts: Counter, sequence_lengths: tuple[int, ...]
) -> None:
    """Assert that the packing is valid. ``expected_counts`` maps each ``(doc_id, size)`` to its input row count."""

    def assert_contiguous(starts_and_sizes: list[tuple[int, int]]) -> int:
        starts, sizes = zip(*sorted(starts_and_sizes))
        assert list(starts) == list(accumulate(sizes[:-1], initial=0))
        return sum(sizes)

    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id, piece.doc_size, piece["copy"]].append(
            (piece.piece_start, piece.piece_size)
        )
        assert (piece.sequence_id is None) == (piece.piece_size == 0)
        if piece.piece_size:
            by_sequence[piece.sequence_id, piece.sequence_length].append(
                (piece.sequence_start, piece.piece_size)
            )
    assert (
        Counter(
            (doc_id, assert_contiguous(spans))
            for (doc_id, *_), spans in by_document.items()
        )
        == expected_counts
    )
    assert all(
        len(spans) == 1
        for (_, size, _), spans in by_document.items()
        if size <= max(sequence_lengths)
    )
    assert len({sequence_id for sequence_id, _ in by_sequence}) == len(by_sequence)
    for (_, length), spans in by_sequence.items():
        assert length == min(
            candidate
            for candidate in sequence_lengths
            if candidate >= assert_contiguous(spans)
        )


@given(st.lists(st.integers(1, 32), max_size=40))
def test_best_fit_matches_linear_search_reference(sizes):
    sizes.sort(reverse=True)
    assert pack_best_fit(sizes, COSTS) == reference_best_fit(sizes)


def test_best_fit_opens_cheapest_length_per_token_then_shrinks_to_fit():
    assert pack_best_fit([20, 9, 7, 7, 6], COSTS) == [
        (0, 32, 0),
        (0, 32, 20),
        (1, 16, 0),
        (1, 16, 7),
        (2, 8, 0),
    ]


def test_multi_pool_packing_is_dense_and_independent_of_row_order(many_partitions):
    rng = random.Random(2)
    rows = [(n // 2, int(rng.paretovariate(1.2) * 2)) for n in range(4000)] + [
        (None, None),
        (-1, -5),
    ]

    def pack_rows(rows: list[tuple]):
        token_counts_df = many_partitions.createDataFrame(
            rows, "doc_id BIGINT, tokens INT"
        )
        return pack_sequences(
            token_counts_df, COSTS, size=col("tokens"), pool_pieces=500
        )

    packed_df = pack_rows(rows)
    assert_valid_packing(
        packed_df.collect(),
        Counter((doc_id, max(size or 0, 0)) for doc_id, size in rows),
        tuple(COSTS),
    )
    assert collect_sorted_rows(pack_rows(rows[::-1])) == collect_sorted_rows(packed_df)
    assert all(
        row.fill > 0.93
        for row in summarize_packing(packed_df).collect()
        if row.sequences > 20
    )


def test_packs_all_edge_case_rows(spark):
    pieces = pack_sequences(
        documents(spark, EDGE_CASE_ROWS), training_costs([128, 4096])
    ).collect()
    assert_valid_packing(
        pieces,
        Counter((row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS),
        (128, 4096),
    )
