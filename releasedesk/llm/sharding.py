"""Shard documents by minimax contiguous partitioning.

Documents are sorted by group key and given cumulative byte offsets. A binary search finds the smallest capacity
at which a greedy pass, cutting only between groups, needs no more than the requested number of shards.

The search only needs the group boundaries near its cut points, so it loads them lazily. It assumes unfetched
ranges can be cut at any offset, fetches the pages of boundaries that contain its cut points, and repeats.
This relaxation can only lower the capacity, so the result is optimal once every cut point is a real boundary.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    expr,
    length,
    lit,
    sha2,
    sort_array,
    unhex,
)

from releasedesk.llm.documents import sanitized_text
from releasedesk.llm.ordering import bucket_index, long_array, with_running_totals
from releasedesk.storage.scratch import materialize_as_parquet, scratch_scope


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    record_overhead: int = 16,
    group: Column | None = None,
    page_rows: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and consecutive ``slot`` within the shard.

    The size is the text's UTF-8 byte length plus ``record_overhead``. Rows are range-partitioned by ``group``, so a
    group never spans shards. The default key is the SHA-256 of the text, which co-locates identical texts and
    randomises the corpus order. The split minimises the largest shard over all contiguous splits. A group over the
    capacity gets its own shard so it does not inflate the others. Shards are empty only if there are too few groups.

    A null text has zero bytes and checksum 0. Within a group, slots are ordered by ``doc_id``, nulls first; duplicate
    rows each get a slot. Each search pass fetches at most ``num_shards * page_rows`` boundaries.
    """
    if num_shards < 1 or record_overhead < 1:
        raise ValueError("shards and record_overhead must be at least 1")
    text_bytes = sanitized_text().cast("binary")
    doc_sizes = docs.select(
        "doc_id",
        (length(text_bytes).cast("long") + record_overhead).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        (unhex(sha2(text_bytes, 256)) if group is None else group).alias("group"),
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        sort_cols = ["group", "doc_id", "size", "text_crc32"]
        doc_offsets = materialize_as_parquet(
            with_running_totals(
                materialize_as_parquet(doc_sizes),
                sort_cols,
                start=col("size"),
                rank=lit(1),
            )
        )
        boundaries = _ShardBoundaries(doc_offsets, page_rows)
        cuts = _minimax_cuts(boundaries, num_shards)
        while boundaries.fetch_around(cuts):
            cuts = _minimax_cuts(boundaries, num_shards)
        first_ranks = long_array([boundaries.rank_at(cut) for cut in cuts])
        sharded = doc_offsets.withColumn("shard", bucket_index(cuts, col("start")) - 1)
        slot = col("rank") - first_ranks[col("shard")]
        return persist_result(
            sharded.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))
        )


class _ShardBoundaries:
    """Lazily fetched byte offsets at which a shard may start. Any offset is allowed until its page is fetched."""

    def __init__(self, doc_offsets: DataFrame, page_rows: int) -> None:
        groups = doc_offsets.groupBy("group").agg(
            F.min("start").alias("start"),
            F.min("rank").alias("rank"),
            expr("max(start + size) AS end"),
        )
        self._pages = materialize_as_parquet(
            groups.groupBy(expr(f"rank DIV {page_rows} AS page")).agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                sort_array(collect_list("start")).alias("starts"),
                sort_array(collect_list("rank")).alias("ranks"),
            )
        )
        self.total: int = self._pages.agg(F.max("end")).first()[0] or 0
        self._fetched: list[Row] = []

    def fetch_around(self, offsets: list[int]) -> bool:
        """Fetch the pages containing the given ascending offsets, and return whether any were not yet cached."""
        uncached = [offset for offset in offsets if self._page_at(offset) is None]
        if uncached:
            contains_offset = bucket_index(uncached, col("end") - 1) > bucket_index(
                uncached, col("start") - 1
            )
            self._fetched = sorted(
                self._fetched + self._pages.filter(contains_offset).collect(),
                key=lambda page: page.start,
            )
        return bool(uncached)

    def group_at(self, offset: int) -> tuple[int, int]:
        """Return the start and end of the group containing this byte offset."""
        page = self._page_at(offset)
        if page is None:
            return offset, offset + 1
        next_index = bisect_right(page.starts, offset)
        return page.starts[next_index - 1], (
            page.starts[next_index] if next_index < len(page.starts) else page.end
        )

    def rank_at(self, start: int) -> int:
        """Return the number of rows before the group that begins at ``start``."""
        page = self._page_at(start)
        return page.ranks[page.starts.index(start)]

    def _page_at(self, offset: int) -> Row | None:
        next_index = bisect_right(self._fetched, offset, key=lambda page: page.start)
        return (
            self._fetched[next_index - 1]
            if next_index and offset < self._fetched[next_index - 1].end
            else None
        )


def _minimax_cuts(boundaries: _ShardBoundaries, num_shards: int) -> list[int]:
    """Return the shard start offsets for the smallest feasible capacity."""
    low, high = 0, boundaries.total
    while high - low > 1:
        capacity = (low + high) // 2
        if len(_greedy_cuts(boundaries, capacity, num_shards + 1)) <= num_shards:
            high = capacity
        else:
            low = capacity
    return _split_largest_shards(
        boundaries, _greedy_cuts(boundaries, high, num_shards), num_shards
    )


def _greedy_cuts(
    boundaries: _ShardBoundaries, capacity: int, max_shards: int
) -> list[int]:
    """Greedily fill at most ``max_shards`` shards up to ``capacity``, and return their start offsets."""
    cuts, start = [], 0
    while start < boundaries.total and len(cuts) < max_shards:
        cuts.append(start)
        group_start, group_end = boundaries.group_at(start + capacity)
        start = group_start if group_start > start else group_end
    return cuts


def _split_largest_shards(
    boundaries: _ShardBoundaries, cuts: list[int], num_shards: int
) -> list[int]:
    """Split the largest shards near their midpoints until there are ``num_shards`` or none can be split."""
    while len(cuts) < num_shards:
        candidates = [
            (start - end, abs(2 * cut - start - end), cut)
            for start, end in pairwise([*cuts, boundaries.total])
            for cut in boundaries.group_at((start + end) // 2)
            if start < cut < end
        ]
        if not candidates:
            break
        cuts = sorted([*cuts, min(candidates)[-1]])
    return cuts
