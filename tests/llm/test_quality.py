"""Tests that the sharded Kneser-Ney model matches a reference and the classifier separates held-out prose from junk."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from releasedesk.llm import kneser_ney
from releasedesk.llm.byte_grams import END, REPEAT_MARKERS, START, encode_symbol_stream
from releasedesk.llm.quality import classify_quality, trusted_ids
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_random_words,
    split_words,
)
from tests.support import collect_sorted_rows


def encode_with_padding(text: str | None, order: int) -> bytes:
    runs = ((word, len(list(run))) for word, run in groupby(split_words(text)))
    body = b"".join(
        b" " + word.encode() + REPEAT_MARKERS.ljust(n, REPEAT_MARKERS[-1:])[: n - 1]
        for word, n in runs
    )
    return bytes([START] * (order - 1)) + body + bytes([END])


def get_ngrams(text: str | None, order: int) -> list[bytes]:
    symbols = encode_with_padding(text, order)
    return [symbols[start : start + order] for start in range(len(symbols) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in get_ngrams(text, order))
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            self.discounts[n] = [
                0,
                *(self._discount(count_freqs, k) for k in (1, 2, 3)),
            ]
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    count if ngram[1:2] == bytes([START]) else 1
                )
            counts = lower_order_counts

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 255
        followers = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not followers:
            return self.probability(ngram[1:])
        count = followers.get(ngram[-1], 0)
        discounted_mass = sum(discounts[min(freq, 3)] for freq in followers.values())
        return (
            count
            - discounts[min(count, 3)]
            + discounted_mass * self.probability(ngram[1:])
        ) / sum(followers.values())

    def perplexity(self, text: str | None) -> float:
        ngrams = get_ngrams(text, self.order)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )

    @staticmethod
    def _discount(count_freqs: Counter, k: int) -> float:
        estimate = (
            k
            - (k + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[k + 1]
            / count_freqs[k]
            if count_freqs[1] and count_freqs[k]
            else 0
        )
        return estimate if 0.01 < estimate < k else kneser_ney.FALLBACK_DISCOUNTS[k - 1]


@settings(deadline=None)
@given(
    st.lists(st.text("a é\n", max_size=30), min_size=1, max_size=4), st.integers(1, 7)
)
def test_encodes_texts_with_repeat_markers(texts, order):
    assert encode_symbol_stream(pa.array(texts), order).tobytes() == b"".join(
        encode_with_padding(text, order) for text in texts
    )


def test_reference_probabilities_sum_to_one():
    model = ReferenceNgramModel([generate_text(seed, 50) for seed in range(9)], order=3)
    for context in (b"ka", b"zz", b"za", bytes([START, START])):
        assert sum(
            model.probability(context + bytes([symbol])) for symbol in range(255)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 5, 7])
def test_sharded_perplexities_match_reference_model(many_partitions, order):
    alphabets = {"en": "ka lo mi ne tu ra".split(), None: "ü ß 日 本 ж".split()}
    trusted_texts = {
        lang: [generate_text(seed, 80, alphabet) for seed in range(12)] + [""]
        for lang, alphabet in alphabets.items()
    }
    train_rows = [
        (0, text, lang, "web")
        for lang, texts in trusted_texts.items()
        for text in texts
    ]
    texts = [
        generate_text(seed, 30, alphabet)
        for seed in (0, 50)
        for alphabet in alphabets.values()
    ] + ["ka " * 12, "#!", None]
    eval_rows = [
        (doc_id, text, lang, "web")
        for doc_id, text in enumerate(texts)
        for lang in ("en", None, "unknown")
    ]

    model = kneser_ney.train(documents(many_partitions, train_rows), order)
    results = kneser_ney.compute_perplexities(
        documents(many_partitions, eval_rows), model, block_bytes=400
    ).collect()
    reference_models = {
        lang or "": ReferenceNgramModel(texts, order)
        for lang, texts in trusted_texts.items()
    }
    assert len(results) == len(eval_rows)
    for row in results:
        expected = (
            reference_models[row.language].perplexity(texts[row.row_key.doc_id])
            if row.language in reference_models
            else None
        )
        assert row.perplexity == (expected and pytest.approx(expected, rel=1e-5))


def test_keeps_only_clean_text_when_corpus_is_mostly_junk_and_near_duplicates(spark):
    clean_texts = [generate_text(seed, 150) for seed in range(199)] + [
        "kalo mine Zürich tura."
    ]
    near_duplicates = [
        replace_random_words(clean_texts[0], 1, seed) for seed in range(300)
    ]
    # Deliberately corrupt the text with all caps, symbols, separators and repeated words.
    corruptions = [
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w}###",
        lambda w: f"{w} |",
        lambda w: f"{w} {w} {w}",
    ]
    junk_texts = [
        " ".join(map(corruptions[seed % 4], generate_text(seed, 80).split()))
        for seed in range(400)
    ]
    trusted_df = spark.range(100).union(spark.range(200, 350)).toDF("doc_id")
    results = collect_sorted_rows(
        classify_quality(
            documents(spark, clean_texts + near_duplicates + junk_texts), trusted_df
        ),
        "doc_id",
        "kept",
        "percentile",
    )
    assert [kept for _, kept, _ in results] == [True] * 500 + [False] * 400
    assert max(
        percentile for *_, percentile in results[:199] + results[200:500]
    ) == pytest.approx(499 / 900)


def test_rejects_junk_in_languages_with_few_or_no_trusted_documents(spark):
    rows = [(seed, generate_text(seed, 150), "en", "web") for seed in range(40)]
    low_resource_alphabets = {f"small{i}": "ü ß 日 本 ж".split() for i in range(6)}
    rows += [
        (40 + seed, generate_text(seed, 150, alphabet), lang, "web")
        for lang, alphabet in low_resource_alphabets.items()
        for seed in (0, 1)
    ]
    rows.append((42, generate_text(42, 150), "single", "web"))
    clean_texts = {
        lang: generate_text(99, 150, alphabet)
        for lang, alphabet in low_resource_alphabets.items()
    }
    clean_texts |= dict.fromkeys(["single", "unlabelled", None], generate_text(99, 150))
    for lang, text in clean_texts.items():
        # The second text is deliberately corrupted.
        rows += [
            (100, text, lang, "web"),
            *[(101, text.upper().replace(" ", "### "), lang, "web")] * 2,
        ]
    classified_df = classify_quality(
        documents(spark, rows), spark.range(43).toDF("doc_id")
    ).filter("doc_id >= 100")
    expected = [
        (lang or "", doc_id, doc_id == 100)
        for lang in clean_texts
        for doc_id in (100, 101, 101)
    ]
    assert Counter(
        collect_sorted_rows(classified_df, "language", "doc_id", "kept")
    ) == Counter(expected)


def test_invalid_utf8_bytes_are_not_treated_as_markers(spark):
    # Deliberately invalid UTF-8: the text contains the END and START marker bytes.
    docs_df = spark.sql(
        "VALUES (1, string(X'61FEFF62'), 'en'), (2, 'a\ufffd\ufffdb', 'en') AS rows(doc_id, text, lang)"
    )
    corrupt_row, sanitized_row = collect_sorted_rows(
        kneser_ney.compute_perplexities(docs_df, kneser_ney.train(docs_df, 2)),
        "n_symbols",
        "perplexity",
    )
    assert corrupt_row == sanitized_row


def test_rejects_only_blank_documents_when_no_text_is_trusted(spark):
    results = classify_quality(
        documents(spark, EDGE_CASE_ROWS),
        spark.createDataFrame([(None,)], "doc_id BIGINT"),
    ).collect()
    assert Counter((row.doc_id, row.kept) for row in results) == Counter(
        (r[0], bool(split_words(r[1]))) for r in EDGE_CASE_ROWS
    )
    assert {(row.perplexity, row.perplexity_limit) for row in results} == {(None, None)}


def test_trusts_only_high_quality_non_toxic_documents(spark):
    rows = [(1, 1, 0), (2, 1, None), (3, 1, 1), (4, 0, 0), (5, None, 0)]
    assert collect_sorted_rows(
        trusted_ids(
            spark.createDataFrame(rows, "doc_id BIGINT, quality INT, toxic INT")
        )
    ) == [(1,), (2,)]
