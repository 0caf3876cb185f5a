"""Detect personal data (PII) by bootstrapping context patterns.

The seeds are the identifiers that ``identifiers`` matches by format. Every seed and every other candidate token
is an *instance*, and its surrounding words form its *patterns*. Two steps alternate on the bipartite graph of
patterns and instances (Agichtein and Gravano, DL 2000; Pantel and Pennacchiotti, ACL 2006): a pattern's
reliability for a kind is scored from its known instances of that kind, and an instance is accepted if a reliable
pattern extracts it. For example, "call me on" is learned from international phone numbers and then extracts local
ones, which in turn provide evidence for "fax:".
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    lower,
    sort_array,
    struct,
    transform,
)

from releasedesk.llm.batches import text_slices
from releasedesk.llm.documents import ROW_KEY_TYPE, row_key, sanitized_text
from releasedesk.llm.identifiers import KINDS, find_identifier_spans
from releasedesk.operators.skew import join_groups
from releasedesk.storage.scratch import materialize_as_parquet, scratch_scope

# Groups of digits, such as "(030) 1234-567", or a word with inner punctuation, such as "AB-1234" or "joe@host".
_TOKEN = re.compile(
    r"[+(]{0,2}[0-9]++(?:[ ()./-]{1,2}[0-9]++){1,7}(?![\w@])|\w++(?:[.%+/:@-]\w++)*+"
)
_DIGIT_OR_AT_SIGN = re.compile(r"[0-9@]")
_LETTER = re.compile(r"[^\W\d_]")
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_WORD = re.compile(r"\w+")
# Tokens outside this range are too short or too long to be identifiers, unless a seed shows otherwise.
_TOKEN_LENGTHS = range(6, 129)
# Context window for building patterns, in characters on each side of an instance.
_CONTEXT_CHARS = 40

_MENTION_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "kind": pa.string(),
    "instance": pa.string(),
    "patterns": pa.list_(pa.string()),
}
_SPAN_TYPE = (
    "STRUCT<start: INT, end: INT, kind: STRING, learned: BOOLEAN, confidence: DOUBLE>"
)


@dataclass(frozen=True)
class BootstrapRule:
    """Parameters for scoring and accepting patterns.

    A pattern's reliability is the summed confidence of its distinct instances of a kind, divided by the sum of its
    distinct instance count and the smoothing term ``doubt``. It must reach ``min_reliability``, which by default takes
    at least five seeds with no counterexample. An extracted instance's confidence is ``decay`` times the pattern's
    reliability, which limits semantic drift across ``iterations``.
    """

    iterations: int = 3
    min_reliability: float = 0.7
    doubt: float = 2.0
    decay: float = 0.95


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rule: BootstrapRule = BootstrapRule(),
) -> DataFrame:
    """Return ``row_key``, ``doc_id`` and ``spans`` for each row, with spans sorted by start, then by ``KINDS`` order.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, a ``confidence``, and is ``learned``
    unless it was matched by format alone. ``seeds`` can supply extra known identifiers as ``kind`` and ``instance``,
    including new kinds. Every occurrence of an accepted instance is marked, case-insensitively. If a seed does not
    look like an identifier (a name, for example), every substring in the corpus with the same shape becomes a
    candidate: the same number of words, with the same characters around and between them.

    Each instance counts once per pattern, so duplicate documents and rows add no evidence and all get the same
    spans. Null or empty texts have no spans. Ties between kinds go to the name that sorts last.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        scanned = materialize_as_parquet(
            _scan_mentions(docs, [] if seeds is None else _extra_seed_shapes(seeds))
        )
        mentions = scanned.selectExpr("row_key", "inline(mentions)")
        all_seeds = mentions.filter("kind IS NOT NULL").select("kind", "instance")
        if seeds is not None:
            all_seeds = all_seeds.union(
                seeds.dropna(subset=["kind", "instance"]).select(
                    "kind", lower("instance")
                )
            )
        accepted = bootstrap_instances(
            mentions.selectExpr("explode(patterns) AS pattern", "instance"),
            all_seeds,
            rule,
        )

        candidates = mentions.filter("kind IS NULL").select(
            "row_key", "start", "end", "instance"
        )
        mention_counts = (
            candidates.groupBy("instance")
            .agg(count("*").alias("members"))
            .join(accepted, "instance")
        )
        learned_spans = (
            join_groups(candidates, mention_counts, ["instance"], spread_by="row_key")
            .groupBy("row_key")
            .agg(
                expr(
                    f"collect_set(CAST((start, end, kind, true, confidence) AS {_SPAN_TYPE})) AS learned"
                )
            )
        )
        seed_span_sql = (
            f"CAST((seed.start, seed.end, seed.kind, false, 1) AS {_SPAN_TYPE})"
        )
        seed_spans = expr(
            f"transform(filter(mentions, mention -> mention.kind IS NOT NULL), seed -> {seed_span_sql})"
        )
        spans = concat("formal", coalesce("learned", array()))
        doc_spans = scanned.select("row_key", seed_spans.alias("formal")).join(
            materialize_as_parquet(learned_spans), "row_key", "left"
        )
        return persist_result(
            doc_spans.select(
                "row_key", "row_key.doc_id", _sort_spans(spans).alias("spans")
            )
        )


def bootstrap_instances(
    edges: DataFrame, seeds: DataFrame, rule: BootstrapRule
) -> DataFrame:
    """Return ``kind`` and ``confidence`` for each seed and each ``instance`` extracted by a reliable ``pattern``."""
    edges = materialize_as_parquet(edges.distinct())
    seeds = materialize_as_parquet(
        seeds.groupBy("instance").agg(
            F.max("kind").alias("kind"), lit(1.0).alias("confidence")
        )
    )
    instance_degrees = materialize_as_parquet(
        edges.groupBy("instance").agg(count("*").alias("members"))
    )
    pattern_degrees = materialize_as_parquet(
        edges.groupBy("pattern").agg(count("*").alias("members"))
    )
    accepted, discovered_count = seeds, 0
    for _ in range(rule.iterations):
        support = (
            join_groups(
                edges,
                accepted.join(instance_degrees, "instance"),
                ["instance"],
                spread_by="pattern",
            ).groupBy("pattern", "kind")
            # Sum as decimals so the result does not depend on row order.
            .agg(
                F.sum(col("confidence").cast("decimal(10,9)"))
                .cast("double")
                .alias("score")
            )
        )
        reliable_patterns = (
            _best_kind(support, "pattern")
            .join(pattern_degrees, "pattern")
            .withColumn("score", col("score") / (col("members") + rule.doubt))
            .filter(col("score") >= rule.min_reliability)
        )
        extracted = join_groups(
            edges, reliable_patterns, ["pattern"], spread_by="instance"
        )
        discovered = materialize_as_parquet(
            _best_kind(extracted, "instance")
            .join(seeds, "instance", "left_anti")
            .select("instance", "kind", (col("score") * rule.decay).alias("confidence"))
        )
        accepted = seeds.union(discovered)
        previous_count = discovered_count
        discovered_count = discovered.count()
        if discovered_count == previous_count:
            break
    return accepted


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with ``[KIND]``, merging overlapping spans. Null texts stay null."""

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [_redact(text, spans) if text and spans else text for text, spans in pairs],
            pa.string(),
        )

    return redact_batch(text, spans)


def find_mentions(
    text: str, shapes: Sequence[str] = ()
) -> list[tuple[int, int, str | None, str, list[str]]]:
    """Return ``(start, end, kind, instance, patterns)`` for each seed and candidate. Candidates have kind ``None``."""
    if not shapes and not _DIGIT_OR_AT_SIGN.search(text):
        return []
    spans: list[tuple[int, int, str | None]] = find_identifier_spans(text)
    seed_mask = bytearray(len(text))
    for start, end, _ in spans:
        seed_mask[start:end] = b"\x01" * (end - start)
    spans += [
        (start, end, None)
        for start, end in _find_candidate_spans(text)
        if seed_mask.find(1, start, end) < 0
    ]
    mentions = [
        (
            start,
            end,
            kind,
            text[start:end].lower(),
            _build_context_patterns(text, start, end),
        )
        for start, end, kind in spans
    ]
    return mentions + [
        (
            start,
            end,
            None,
            text[start:end].lower(),
            _build_context_patterns(text, start, end, f"<{shape}>"),
        )
        for shape in shapes
        for start, end in _find_shape_spans(text, shape)
        if seed_mask.find(0, start, end) >= 0
    ]


def _extra_seed_shapes(seeds: DataFrame) -> list[str]:
    """Return the shapes (each word replaced by ``w``) of seeds that would not otherwise be detected as mentions."""

    def get_shape(instance: str) -> str | None:
        is_mention = any(
            mention[:2] == (0, len(instance)) for mention in find_mentions(instance)
        )
        return None if is_mention else _WORD.sub("w", instance)

    @arrow_udf("string")
    def get_shapes(instances: pa.Array) -> pa.Array:
        return pa.array(map(get_shape, instances.to_pylist()), pa.string())

    shapes = (
        seeds.dropna(subset=["kind", "instance"])
        .select(get_shapes(col("instance").cast("string")))
        .distinct()
    )
    return sorted(shape for (shape,) in shapes.collect() if shape)


def _find_shape_spans(text: str, shape: str) -> Iterator[tuple[int, int]]:
    """Yield the span of every whole-word match of the shape, including overlapping matches."""
    shape_regex = r"\b\w++".join(map(re.escape, shape.split("w")))
    return (match.span(1) for match in re.finditer(f"(?=({shape_regex}))", text))


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of tokens with a digit or an at sign. Only words containing such a character are tokenised."""
    offset = 0
    while anchor := _DIGIT_OR_AT_SIGN.search(text, offset):
        word_start = max(text.rfind(" ", offset, anchor.start()), offset)
        token = next(
            (
                token
                for token in _TOKEN.finditer(text, word_start)
                if token.end() > anchor.start()
            ),
            None,
        )
        if token is None:
            return
        if len(token[0]) in _TOKEN_LENGTHS and _DIGIT_OR_AT_SIGN.search(token[0]):
            yield token.span()
        offset = token.end()


def _build_context_patterns(
    text: str, start: int, end: int, placeholder: str | None = None
) -> list[str]:
    """Build patterns of one or two context words around ``placeholder`` (by default the instance's coarse type)."""
    instance = text[start:end]
    placeholder = placeholder or (
        "<address>"
        if "@" in instance
        else "<code>" if _LETTER.search(instance) else "<number>"
    )
    before = _CONTEXT_WORD.findall(
        text[max(start - _CONTEXT_CHARS, 0) : start].lower()
    )[-2:]
    after = _CONTEXT_WORD.findall(text[end : end + _CONTEXT_CHARS].lower())[:2]
    return [
        " ".join([*before[len(before) - num_before :], placeholder, *after[:num_after]])
        for num_before, num_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if num_before <= len(before) and num_after <= len(after)
    ]


def _scan_mentions(docs: DataFrame, shapes: Sequence[str]) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use smaller slices when there are shapes, since each shape can produce a mention for every word.
        for batch in text_slices(batches, 2**22 // (1 + 8 * len(shapes)) or 1):
            mention_lists = (
                find_mentions(text, shapes) for text in batch["text"].to_pylist()
            )
            mentions = pa.array(mention_lists, pa.list_(pa.struct(_MENTION_FIELDS)))
            yield pa.record_batch({"row_key": batch["row_key"], "mentions": mentions})

    texts = docs.select(row_key(docs), sanitized_text())
    mention_type = "STRUCT<start: INT, end: INT, kind: STRING, instance: STRING, patterns: ARRAY<STRING>>"
    return texts.mapInArrow(
        scan_batches, f"row_key {ROW_KEY_TYPE}, mentions ARRAY<{mention_type}>"
    )


def _best_kind(scores: DataFrame, key: str) -> DataFrame:
    return (
        scores.groupBy(key)
        .agg(F.max(struct("score", "kind")).alias("best"))
        .select(key, "best.*")
    )


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            array_position(lit(list(KINDS)), span["kind"]),
            span.alias("span"),
        )

    return sort_array(transform(spans, add_sort_key))["span"]


def _redact(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
