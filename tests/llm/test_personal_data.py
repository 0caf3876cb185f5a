"""Tests for PII detection using pattern-matched seeds and context bootstrapping. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from releasedesk.llm.identifiers import find_identifier_spans
from releasedesk.llm.personal_data import (
    BootstrapRule,
    find_personal_data,
    find_mentions,
    redact_spans,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents

TEXT_FRAGMENTS = [
    "1",
    "4",
    "0",
    "25",
    "256",
    ".",
    "@",
    "a",
    " ",
    "-",
    "+",
    "(",
    ")",
    "é",
    "4111111111111111",
    "x.y",
    "1.2",
]


def find_reference_spans(text: str) -> list[tuple[int, int, str]]:
    """Find seed identifier spans with conventional regexes, which can take quadratic time."""

    def get_reversed_digits(match: str) -> list[int]:
        return [int(character) for character in reversed(match) if character.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(get_reversed_digits(match)) <= 19
            and is_luhn_valid(get_reversed_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(get_reversed_digits(match)) <= 15,
        ),
    }
    spans = [
        (*m.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_learned_spans(spark, texts: list[str], **options) -> dict[str, str]:
    results = find_personal_data(documents(spark, texts), **options).collect()
    return {
        texts[row.doc_id][span.start : span.end]: span.kind
        for row in results
        for span in row.spans
        if span.learned
    }


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_identifier_spans_match_reference_regexes(text):
    assert find_identifier_spans(text) == find_reference_spans(text)


def test_invalid_matches_are_not_retried_and_kinds_can_overlap():
    assert find_identifier_spans("999.1.1.1.1 and 7 4111 1111 1111 1111") == []
    assert find_identifier_spans("😀 10.0.0.1@a.b @c.d@e.f") == [
        (2, 14, "email"),
        (2, 10, "ip"),
        (16, 23, "email"),
    ]


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "a@", "@a.b", "+1 ", "@", "(", "a-", "1 ", "+1((((", "字1。"],
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_mentions(unit * 100_000 + "@ 5")
    assert time.process_time() - start_time < 3


PHONE_TEXTS = [
    *(f"Please call me on +49 30 5550 10{n:02} after lunch." for n in range(40)),
    *(
        f"Please call me on 030 555-20{n:02} after lunch.\nOur fax: 030 555-20{n:02}"
        for n in range(10)
    ),
    *(f"Our fax: +49 30 5550 30{n:02}" for n in range(6)),
    "Our fax: (089) 555 777",
    *(f"It was built on 2020-01-{n:02} by order 1234{n:02}." for n in range(1, 30)),
]


def test_bootstrapping_finds_unseen_numbers_and_learns_new_patterns_from_them(spark):
    local_numbers = {f"030 555-20{n:02}": "phone" for n in range(10)}
    assert (
        collect_learned_spans(spark, PHONE_TEXTS, rule=BootstrapRule(iterations=1))
        == local_numbers
    )
    assert collect_learned_spans(spark, PHONE_TEXTS) == local_numbers | {
        "(089) 555 777": "phone"
    }


def test_custom_seeds_bootstrap_new_kind_and_duplicates_add_no_evidence(
    many_partitions,
):
    patient_texts = [f"Seen today: patient no. PX-44{n:02}, stable." for n in range(12)]
    texts = [
        *patient_texts,
        "The file px-4411 is missing.",
        *["Dial +1 202 555 0100 now"] * 600,
        "Dial 555 0199 now",
    ]
    seed_rows = [("patient", f"PX-44{n:02}") for n in range(11)] + [
        (None, "x"),
        ("patient", None),
    ]
    seeds_df = many_partitions.createDataFrame(
        seed_rows, "kind STRING, instance STRING"
    )
    expected = [*(instance for _, instance in seed_rows[:11]), "PX-4411", "px-4411"]
    assert collect_learned_spans(
        many_partitions, texts, seeds=seeds_df
    ) == dict.fromkeys(expected, "patient")


def test_seeds_without_digits_match_in_any_context_and_bootstrap_patterns(spark):
    # All names and handles are synthetic.
    users = [f"kalo{letter}" for letter in "abcdefghijkl"]
    texts = [
        *(f"Signed in as {user} today" for user in users),
        "Ask KALOL, dear Mine Tura or @jo, not Mine Turasi.",
    ]
    seed_rows = [
        *(("user", user) for user in users[:11]),
        ("name", "mine tura"),
        ("handle", "@jo"),
    ]
    seeds_df = spark.createDataFrame(seed_rows, "kind STRING, instance STRING")
    expected = dict.fromkeys([*users, "KALOL"], "user") | {
        "Mine Tura": "name",
        "@jo": "handle",
    }
    assert collect_learned_spans(spark, texts, seeds=seeds_df) == expected


def test_preserves_edge_case_rows_and_scans_long_text_without_truncation(spark):
    long_text = f"{EDGE_CASE_ROWS[-1][1]} jo@example.org"
    rows = [*EDGE_CASE_ROWS, *[(None, long_text, None, None)] * 2]
    results = find_personal_data(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    spans = [tuple(span) for row in results for span in row.spans]
    assert spans == [(len(long_text) - 14, len(long_text), "email", False, 1.0)] * 2


def test_redaction_merges_overlapping_spans(spark):
    rows = [
        ("é 10.0.0.1@a.b!", [(2, 14, "email"), (2, 10, "ip")]),
        ("clean", []),
        (None, []),
    ]
    input_df = spark.createDataFrame(
        rows, "text STRING, spans ARRAY<STRUCT<start INT, end INT, kind STRING>>"
    )
    redacted_df = input_df.select(redact_spans(col("text"), col("spans")))
    assert [text for (text,) in redacted_df.collect()] == ["é [EMAIL]!", "clean", None]
