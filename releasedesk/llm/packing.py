"""Pack documents into training sequences of several allowed lengths using variable-sized best-fit bin packing.

Documents are split only if they exceed the maximum sequence length. Pieces are hash-partitioned into pools, and
each pool is packed in one task with best-fit decreasing: a piece goes into the open sequence, of any length, with
the tightest fit. If none has room, a new one is opened at the sufficient length with the lowest cost per token.
Finally, each sequence shrinks to the cheapest length that fits (Friesen and Langston, SIAM J. Comput. 1986).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from releasedesk.llm.documents import sanitized_text, word_count
from releasedesk.storage.scratch import materialize_as_parquet

_PIECE_SCHEMA = "doc_id BIGINT, copy BIGINT, doc_size BIGINT, piece INT, piece_start BIGINT, piece_size INT"
_PLACEMENT_FIELDS = {
    "sequence_id": pa.int64(),
    "sequence_length": pa.int32(),
    "sequence_start": pa.int32(),
}


def training_costs(
    lengths: Sequence[int], overhead: float = 128, attention_length: float = 32_768
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens.

    The cost is a fixed overhead, the token count, and an attention term that equals it at ``attention_length``.
    """
    return {
        length: overhead + length * (1 + length / attention_length)
        for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float],
    size: Column | None = None,
    pool_pieces: int = 20_000,
) -> DataFrame:
    """Pack all tokens of all rows into sequences whose lengths are keys of ``costs``.

    ``size`` is a row's token count and defaults to its word count. Returns one row per piece: ``doc_id``, ``copy``,
    ``doc_size``, the ``piece`` index, ``piece_start`` (offset in the document), ``piece_size``, ``sequence_id``,
    ``sequence_length`` and ``sequence_start`` (offset in the sequence).

    Rows with the same id and size, such as copies of an upsampled document, are all packed, and ``copy``
    numbers them from 0. A row whose size is 0 or null yields one empty piece with no sequence. Ties in piece size
    are broken by hash, so the result does not depend on row order or partitioning.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "costs must name at least one sequence length, and only positive ones"
        )
    max_length, costs = max(costs), dict(costs)
    size = (
        word_count(sanitized_text())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    pieces = materialize_as_parquet(
        docs.select(col("doc_id").cast("long"), size.alias("doc_size"))
        .groupBy("doc_id", "doc_size")
        .count()
        .selectExpr("doc_id", "explode(sequence(0, count - 1)) AS copy", "doc_size")
        .selectExpr(
            "*",
            f"posexplode(sequence(0, greatest(doc_size - 1, 0), {max_length})) AS (piece, piece_start)",
        )
        .selectExpr(
            "*", f"int(least(doc_size - piece_start, {max_length})) AS piece_size"
        )
    )
    num_pools = max(math.ceil(pieces.count() / pool_pieces), 1)

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("piece_size", "descending"), ("ticket", "ascending")]
        ).drop_columns(["ticket", "pool"])
        placements = pack_best_fit(
            [size for size in pool["piece_size"].to_pylist() if size], costs
        )
        placements = [
            (sequence_id * num_pools + key[0].as_py(), length, start)
            for sequence_id, length, start in placements
        ]
        placements += [(None, None, None)] * (len(pool) - len(placements))
        for (name, dtype), values in zip(_PLACEMENT_FIELDS.items(), zip(*placements)):
            pool = pool.append_column(name, pa.array(values, dtype))
        return pool

    return (
        pieces.selectExpr(
            "*",
            "xxhash64(doc_id, copy, doc_size, piece) AS ticket",
            f"pmod(ticket, {num_pools}) AS pool",
        )
        .groupBy("pool")
        .applyInArrow(
            pack_pool,
            f"{_PIECE_SCHEMA}, sequence_id BIGINT, sequence_length INT, sequence_start INT",
        )
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return the sequence id, sequence length and start offset for each size. Sizes must be in descending order."""
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    by_cost_per_token = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    loads: list[int] = []
    open_sequences: list[tuple[int, int]] = []
    placements = []
    for size in sizes:
        best_fit_index = bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_index)
        else:
            free_space, sequence_id = next(
                length for length in by_cost_per_token if length >= size
            ), len(loads)
            loads.append(0)
        placements.append((sequence_id, loads[sequence_id]))
        loads[sequence_id] += size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence_id))
    lengths = [next(length for length in by_cost if length >= load) for load in loads]
    return [
        (sequence_id, lengths[sequence_id], start) for sequence_id, start in placements
    ]


def summarize_packing(packed: DataFrame) -> DataFrame:
    """Return the ``sequences`` and ``tokens`` counts and the ``fill`` ratio (0 to 1) per ``sequence_length``."""
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_length")
        .agg(
            count_if(col("sequence_start") == 0).alias("sequences"),
            F.sum("piece_size").alias("tokens"),
        )
        .withColumn("fill", col("tokens") / (col("sequences") * col("sequence_length")))
    )
