"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = "row_key row size copies kept name group node language digest each count block a.b".split()

_SYLLABLES = "ka lo mi ne tu ra si po de an ur el".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, word_count: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate random words of two to four syllables, about 10% of them followed by a full stop."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(word_count)
    )


def replace_random_words(text: str, count: int, seed: int) -> str:
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), count):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


# Covers nulls in every column, blank and very long texts, ties, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "web"),
    (1, generate_text(1, 60), "en", "web"),
    (1, generate_text(2, 40), "en", "web"),
    (2, generate_text(1, 60), None, None),
    (None, generate_text(1, 60), "en", "books"),
    (None, generate_text(3, 30), "en", "books"),
    (None, None, None, None),
    (3, None, "en", "web"),
    (4, "", "en", "web"),
    (5, " \t\r\n\v\f", "de", "blank"),
    (6, "Über 😀 ÄÖ x \x00", "de", "Ärger"),
    (-7, "one", "en", "web"),
    (2**62, generate_text(4, 30_000), "en", "books"),
]


def documents(spark: SparkSession, rows: Sequence[tuple | str | None]) -> DataFrame:
    """Create a documents DataFrame including ``CLASHING_COLUMNS``. Text-only rows use their index as ``doc_id``."""
    records = [
        row if isinstance(row, tuple) else (index, row, "en", "web")
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA).select(
        "*", *(lit("x").alias(n) for n in CLASHING_COLUMNS)
    )


def find_connected_components(
    node_count: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest index in its connected component, by brute force over all pairs."""
    labels = list(range(node_count))
    for i, j in combinations(range(node_count), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
