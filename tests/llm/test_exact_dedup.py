"""Tests that block-based exact deduplication produces the same groups as direct text comparison."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql.functions import lit

from releasedesk.llm import exact_dedup
from releasedesk.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words


def compute_expected_groups(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (
            doc_id,
            min(members)[-1],
            len(members),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, members in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(members))
    )


def collect_duplicate_groups(spark, rows: list[tuple], **options) -> Counter:
    return Counter(
        map(
            tuple,
            find_exact_duplicates(documents(spark, rows), **options)
            .drop("row_key")
            .collect(),
        )
    )


def make_document_rows(texts: list[str]) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def test_edge_case_rows_match_expected_groups(spark):
    assert collect_duplicate_groups(spark, EDGE_CASE_ROWS) == compute_expected_groups(
        EDGE_CASE_ROWS
    )


def test_short_texts_over_two_letter_alphabet_do_not_collide(spark):
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("aé", repeat=length)
    ]
    rows = make_document_rows(
        texts + [" ".join(text) for text in texts[::3]] + texts[::5]
    )
    assert collect_duplicate_groups(
        spark, rows, block_bytes=3
    ) == compute_expected_groups(rows)


def test_identical_blocks_get_same_id_across_partitions(many_partitions):
    texts = ["same head, same tail"] * 1500 + [
        f"same head, {i // 2}" for i in range(3000)
    ]
    assert collect_duplicate_groups(
        many_partitions, make_document_rows(texts), block_bytes=9
    ) == compute_expected_groups(make_document_rows(texts))


def test_partition_key_collisions_do_not_merge_distinct_values(spark, monkeypatch):
    original_ranked = exact_dedup._ranked
    monkeypatch.setattr(
        exact_dedup, "_ranked", lambda rows, route: original_ranked(rows, lit(0))
    )
    rows = make_document_rows(["abcd", "ab cd", "cdab", "abab", "ab", "abcdab"])
    assert collect_duplicate_groups(
        spark, rows, block_bytes=2
    ) == compute_expected_groups(rows)
