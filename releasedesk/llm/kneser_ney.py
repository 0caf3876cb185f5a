"""An interpolated modified Kneser-Ney model per language (Chen and Goodman, 1998), as a table of any size.

The model is over the byte symbols of ``byte_grams``. The probability of a symbol after a context is the
discounted ``share`` of that n-gram plus the context's ``backoff`` weight times the probability after the
next shorter context, down to a uniform choice of byte.

The table is never broadcast or collected. For scoring, the corpus is hashed into blocks; each block's distinct
n-grams are joined with the table, which is sharded by n-gram, and the block gets back just the rows it needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from releasedesk.llm.batches import counts_to_offsets, text_slices
from releasedesk.llm.byte_grams import (
    ALPHABET_SIZE,
    END,
    MAX_ORDER,
    START,
    iter_ngram_batches,
    count_predicted_symbols,
    ngram_suffixes,
    encode_symbol_stream,
)
from releasedesk.llm.documents import ROW_KEY_TYPE, row_key, sanitized_text
from releasedesk.operators.skew import join_groups
from releasedesk.storage.scratch import materialize_as_parquet, scratch_scope

# Bytes of text that are spelt or scored at once.
_SLICE_BYTES = 2**21
# Bytes of trusted text whose counts are combined before they leave Python.
_COUNT_BATCH_BYTES = 2**24
# Surprisals are summed as whole multiples of this many nats, so a text's sum does not depend on its neighbours.
_NAT_UNIT = 2.0**-24
# What a row costs a block beside its text.
_ROW_BYTES = 64
# The discounts of counts of 1, 2 and more where the counts of counts give none, as with very little text.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` has the ``share`` and ``backoff`` of each ``language`` and ``gram``, and can be stored as it is."""

    table: DataFrame
    order: int
    pooled: bool = False


def language(pooled: bool = False) -> Column:
    """The key of a document's model. A null ``lang`` counts as the empty one, and so do all if ``pooled``."""
    return (lit("") if pooled else coalesce(col("lang").cast("string"), lit(""))).alias(
        "language"
    )


def train(trusted: DataFrame, order: int = 5, pooled: bool = False) -> LanguageModel:
    """Count every n-gram of the whole ``text`` of all trusted rows, by ``lang`` or ``pooled``. Nothing is pruned.

    Repeated rows count as often as they occur, and a null or blank text is just an end mark.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    with scratch_scope(trusted.sparkSession) as keep:
        levels = [
            materialize_as_parquet(_count_highest_order_ngrams(trusted, order, pooled))
        ]
        for lower in range(order - 1, 0, -1):
            levels.append(
                materialize_as_parquet(_continuation_counts(levels[-1], lower))
            )
        counts = reduce(DataFrame.union, levels)
        discounted = join_groups(
            counts, _estimate_discounts(counts), ["language", "n"], spread_by="gram"
        ).selectExpr(
            "language",
            "gram",
            "count",
            "shiftright(gram, 8) AS context",
            "discounts[least(count, 3) - 1] AS discount",
        )
        # A context has at most one row per byte.
        siblings = Window.partitionBy("language", "context")
        total = F.sum("count").over(siblings)
        estimates = discounted.select(
            "language",
            "gram",
            "context",
            ((col("count") - col("discount")) / total).alias("share"),
            (
                F.sum(col("discount").cast("decimal(10,9)"))
                .over(siblings)
                .cast("double")
                / total
            ).alias("backoff"),
        )
        both_roles = (
            "stack(2, gram, share, 1D, context, 0D, backoff) AS (gram, share, backoff)"
        )
        roles = estimates.selectExpr("language", both_roles)
        table = roles.groupBy("language", "gram").agg(
            F.max("share").cast("float").alias("share"),
            F.min("backoff").cast("float").alias("backoff"),
        )
        return LanguageModel(keep(table), order, pooled)


def compute_perplexities(
    docs: DataFrame, model: LanguageModel, block_bytes: int = 2**26
) -> DataFrame:
    """Give every row its ``row_key``, ``language``, ``n_symbols`` and ``perplexity`` per symbol.

    A null or blank text has one symbol, its end. A language without a model has the perplexity null.
    A task holds one block of about ``block_bytes`` of text, compressed, and the model rows for it. Every block
    asks for all common n-grams again, so smaller blocks make a larger join.
    """
    order = model.order

    def wanted_grams(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
        grams = _count_ngrams(_decode_chunks(chunks), order)["gram"].to_numpy()
        endings = [pd.unique(ngram_suffixes(grams, n)) for n in range(1, order + 1)]
        wanted = pd.unique(
            np.concatenate([*endings, *(pd.unique(level >> 8) for level in endings)])
        )
        return pa.table(
            [*(pa.repeat(part, len(wanted)) for part in key), wanted],
            names=["language", "block", "gram"],
        )

    def score(key: tuple[pa.Scalar, ...], chunks: pa.Table, rows: pa.Table) -> pa.Table:
        scorer = _Scorer(rows, order)
        symbols, nats = map(
            np.concatenate, zip(*map(scorer.surprisal_by_text, _decode_chunks(chunks)))
        )
        return pa.table(
            {
                "row_key": pc.list_flatten(chunks["row_keys"]),
                "language": pa.repeat(key[0], len(nats)),
                "n_symbols": symbols,
                "perplexity": (
                    np.exp(nats / symbols)
                    if len(rows)
                    else pa.nulls(len(nats), pa.float64())
                ),
            }
        )

    # Both uses of the blocks read the same shuffle.
    chunks = _encode_chunks(docs, order, block_bytes, model.pooled)
    blocks = chunks.repartition("language", "block").groupBy("language", "block")
    wanted = blocks.applyInArrow(
        wanted_grams, "language STRING, block BIGINT, gram BIGINT"
    )
    found = wanted.join(model.table.hint("merge"), ["language", "gram"]).groupBy(
        "language", "block"
    )
    schema = (
        f"row_key {ROW_KEY_TYPE}, language STRING, n_symbols BIGINT, perplexity DOUBLE"
    )
    return blocks.cogroup(found).applyInArrow(score, schema)


class _Scorer:
    """The interpolation over the model rows that one block asked for."""

    def __init__(self, rows: pa.Table, order: int) -> None:
        self._order = order
        self._grams = pd.Index(rows["gram"].to_numpy())
        # An n-gram that is not in the model has the index -1: no share, and all weight goes to the shorter context.
        self._shares = np.append(rows["share"].to_numpy(), 0.0)
        self._backoffs = np.append(rows["backoff"].to_numpy(), 1.0)

    def surprisal_by_text(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of predicted symbols of each text, and the sum of their negative log probabilities."""
        counts = count_predicted_symbols(stream, self._order)
        bounds = counts_to_offsets(counts)
        units = np.zeros(len(counts), np.int64)
        for window in iter_ngram_batches(stream, self._order):
            codes, grams = pd.factorize(window)
            surprisals = np.rint(
                -np.log(self._probability(grams, self._order)) / _NAT_UNIT
            ).astype(np.int64)
            units += np.diff(
                counts_to_offsets(surprisals[codes])[bounds.clip(0, len(window))]
            )
            bounds -= len(window)
        return counts, units * _NAT_UNIT

    def _probability(self, grams: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.full(len(grams), 1 / ALPHABET_SIZE)
        codes, shorter = pd.factorize(ngram_suffixes(grams, order - 1))
        backoffs = self._backoffs[self._grams.get_indexer(grams >> 8)]
        return (
            self._shares[self._grams.get_indexer(grams)]
            + backoffs * self._probability(shorter, order - 1)[codes]
        )


def _count_highest_order_ngrams(
    trusted: DataFrame, order: int, pooled: bool
) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _COUNT_BATCH_BYTES):
            batch = batch.sort_by("language")
            for start, end in pairwise(_group_boundaries(batch["language"])):
                name, parts = batch["language"][start], text_slices(
                    [batch[start:end]], _SLICE_BYTES
                )
                streams = (encode_symbol_stream(part["text"], order) for part in parts)
                counts = _count_ngrams(streams, order)
                yield from counts.add_column(
                    0, "language", pa.repeat(name, len(counts))
                ).to_batches()

    texts = trusted.select(language(pooled), sanitized_text())
    partial = texts.mapInArrow(count, "language STRING, gram BIGINT, count BIGINT")
    return partial.groupBy("language", "gram").agg(
        F.sum("count").alias("count"), lit(order).alias("n")
    )


def _continuation_counts(longer: DataFrame, order: int) -> DataFrame:
    """After how many different symbols each n-gram occurs. One at the start of a text keeps its plain count."""
    opens_text = expr(f"(shiftright(gram, {8 * (order - 1)}) & 255) = {START}")
    return longer.groupBy(
        "language", expr(f"(gram & {256**order - 1}) | {256**order} AS gram")
    ).agg(
        F.sum(when(opens_text, col("count")).otherwise(1)).alias("count"),
        lit(order).alias("n"),
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """The three ``discounts`` of each language and order, estimated from how many n-grams occur one to four times."""
    seen = counts.groupBy("language", "n").agg(
        F.count("*").alias("members"),
        *(expr(f"count_if(count = {k}) AS seen_{k}") for k in range(1, 5)),
    )

    def discount(k: int, fallback: float) -> Column:
        base = expr("try_divide(seen_1, seen_1 + 2 * seen_2)")
        estimate = k - (k + 1) * base * try_divide(f"seen_{k + 1}", f"seen_{k}")
        return when((estimate > 0.01) & (estimate < k), estimate).otherwise(fallback)

    discounts = array(
        *(discount(k, fallback) for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1))
    )
    return seen.select("language", "n", "members", discounts.alias("discounts"))


def _encode_chunks(
    docs: DataFrame, order: int, block_bytes: int, pooled: bool
) -> DataFrame:
    """The texts as compressed symbol streams, by ``language`` and a ``block`` that the row's key decides."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            batch = batch.sort_by([("language", "ascending"), ("block", "ascending")])
            bounds = _group_boundaries(batch["language"], batch["block"])
            stream = encode_symbol_stream(batch["text"], order)
            pieces = np.split(
                stream, np.flatnonzero(stream == END)[bounds[1:-1] - 1] + 1
            )
            yield pa.record_batch(
                {
                    "language": batch["language"].take(bounds[:-1]),
                    "block": batch["block"].take(bounds[:-1]),
                    "row_keys": pa.ListArray.from_arrays(bounds, batch["row_key"]),
                    "size": list(map(len, pieces)),
                    "stream": [
                        pa.compress(piece, "zstd", asbytes=True) for piece in pieces
                    ],
                }
            )

    texts = docs.select(row_key(docs), language(pooled), sanitized_text())
    sizes = F.count("*").alias("members"), F.sum(
        octet_length("text") + _ROW_BYTES
    ).alias("bytes")
    languages = texts.groupBy("language").agg(*sizes)
    block = pmod(xxhash64("row_key"), ceil(col("bytes") / block_bytes))
    return (
        join_groups(texts, languages, ["language"], spread_by="row_key")
        .select("row_key", "language", block.alias("block"), "text")
        .mapInArrow(
            spell,
            f"language STRING, block BIGINT, row_keys ARRAY<{ROW_KEY_TYPE}>, size BIGINT, stream BINARY",
        )
    )


def _decode_chunks(chunks: pa.Table) -> Iterator[np.ndarray]:
    """The chunks' symbols in order. Small chunks are joined, so the work per byte does not depend on their size."""
    parts, held = [], 0
    for stream, size in zip(chunks["stream"], chunks["size"].to_pylist()):
        if held >= _SLICE_BYTES:
            yield np.frombuffer(b"".join(parts), np.uint8)
            parts, held = [], 0
        parts.append(pa.decompress(stream.as_buffer(), size, "zstd"))
        held += size
    yield np.frombuffer(b"".join(parts), np.uint8)


def _group_boundaries(*keys: pa.Array) -> np.ndarray:
    """Where each run of rows with equal keys starts, and where the last one ends."""
    changes = reduce(
        pc.or_, (pc.not_equal(key[1:], key[:-1]) for key in keys)
    ).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate([[True], changes, [True]]))


def _count_ngrams(streams: Iterable[np.ndarray], order: int) -> pa.Table:
    """The ``count`` of each distinct ``gram``. Partial counts are merged as soon as they outgrow the merged ones."""
    parts: list[pa.Table] = []
    pending = 0
    for stream in streams:
        for window in iter_ngram_batches(stream, order):
            parts.append(
                pa.table(pc.value_counts(window).flatten(), names=["gram", "count"])
            )
            pending += len(parts[-1])
            if pending > max(len(parts[0]), 2**18):
                parts, pending = [_merge_counts(parts)], 0
    return _merge_counts(parts)


def _merge_counts(parts: list[pa.Table]) -> pa.Table:
    summed = (
        pa.concat_tables(parts)
        .group_by("gram", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"gram": summed["gram"], "count": summed["count_sum"]})
