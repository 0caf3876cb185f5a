"""Build connected components of verified near-duplicates from LSH sketches, without enumerating bucket pairs.

Documents with the same digest form one *node*. The smallest node in a band bucket is its *leader*, and the union
of a leader's buckets is its *candidate group*, so any two nodes that share a band also share a group. Each task
compares the texts of a group exactly and returns only a spanning forest of the matches. A cluster of
near-duplicates produces many overlapping groups, so a group almost contained in a larger one is merged into it.

A group too large for one task is hash-partitioned into blocks, and each block is compared internally and against
the leader. This resolves a single cluster of near-duplicates at linear cost. If the group still contains several
components, a shingle count (also linear) filters out nodes with too much unique content, such as those that
only share a long passage. The remaining nodes outside the group's largest component are compared with all
others, one pair of blocks per task. The block or block pair that a task verifies is called a *tile*.

A pair that shares a band is skipped only if it is already in the same component or provably cannot match.

In this module, ``seats`` holds group memberships, one row per (``leader``, ``node``), and the ``class`` column
identifies a node's component.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    length,
    monotonically_increasing_id,
    struct,
)

from releasedesk.llm.documents import row_key_sort_fields, row_key, sanitized_text
from releasedesk.llm.shingles import count_unshared_shingles
from releasedesk.operators.components import find_component_roots
from releasedesk.operators.skew import join_groups, get_shuffle_partitions
from releasedesk.operators.wanted import prefilter
from releasedesk.storage.scratch import materialize_as_parquet, scratch_scope

# Approximate block size limits, in bytes of text and in nodes. Whichever is reached first applies.
BLOCK_BYTES = 2**21
_BLOCK_NODES = 256
_TILE_KEY = ("leader", "tile")


@dataclass(frozen=True)
class Verifier:
    """The exact comparison used to verify candidates found by a sketch.

    ``connect`` takes texts, their known component ids and their tile sides, and returns labels that are equal for
    connected texts. It may skip pairs in the same component or on the same side. ``may_link`` is a SQL predicate
    that must hold for every text with a match. It can reference the text's counts of ``characters``, ``shingles``
    (of ``shingle_words`` words each), and shingles ``unshared`` with the matching text.
    """

    connect: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]
    shingle_words: int
    may_link: str


def assign_components(
    docs: DataFrame, sketches: DataFrame, verifier: Verifier, block_bytes: int
) -> DataFrame:
    """Add ``doc_id``, ``component_id``, ``component_size`` and ``kept`` to the document sketches.

    ``sketches`` must have ``row_key``, ``digest`` (null for rows that cannot match) and ``bands``; the last two
    are dropped. ``kept`` is true for one row per component: the one with the smallest id, nulls last.
    """
    with scratch_scope(docs.sparkSession) as keep_result:
        sketches = materialize_as_parquet(sketches)
        nodes = materialize_as_parquet(
            sketches.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("row_key").alias("row_key"), first("bands").alias("bands"))
            .sortWithinPartitions("digest")
            .withColumn("node", monotonically_increasing_id())
        )
        memberships = _merge_candidate_groups(_build_candidate_groups(nodes))
        candidates = materialize_as_parquet(
            nodes.join(memberships.select("node").distinct(), "node").select(
                "node", "row_key", "digest"
            )
        )
        texts = materialize_as_parquet(
            prefilter(
                docs.select(row_key(docs), sanitized_text()), candidates, ["row_key"]
            )
            .dropDuplicates(["row_key"])
            .join(candidates, "row_key")
            .selectExpr(
                "node",
                "text",
                f"greatest(octet_length(text), {block_bytes // _BLOCK_NODES}) AS weight",
            )
        )
        roots = _find_component_roots(memberships, texts, verifier, block_bytes)
        components = candidates.join(roots, "node", "left").selectExpr(
            "digest", "nvl(root, node) AS class"
        )
        return keep_result(_assign_classes_to_rows(sketches.drop("bands"), components))


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return a (``leader``, ``node``) row for every member of each candidate group, including the leader."""
    node_bands = nodes.selectExpr("node", "explode(bands) AS band")
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    shared_buckets = materialize_as_parquet(buckets.filter("members > 1"))
    memberships = join_groups(
        prefilter(node_bands, shared_buckets, ["band"]),
        shared_buckets,
        ["band"],
        spread_by="node",
    )
    return materialize_as_parquet(memberships.select("leader", "node").distinct())


def _merge_candidate_groups(seats: DataFrame) -> DataFrame:
    """Merge each candidate group into a larger one when doing so saves most of its pairwise comparisons.

    A node's ``home`` is the largest group it belongs to. A group's merge target is its nodes' most common ``home``.
    """
    group_sizes = seats.groupBy("leader").agg(count("*").alias("members"))
    largest_group = F.max(struct("members", "leader")).over(Window.partitionBy("node"))
    merge_targets = (
        join_groups(seats, group_sizes, ["leader"], spread_by="node")
        .withColumn("home", largest_group)
        .groupBy("leader", "members", "home")
        .agg(count("*").alias("shared"))
        .groupBy("leader", "members")
        .agg(F.max(struct("shared", "home")).alias("best"))
        .withColumn("added_pairs", expr("(members - best.shared) * best.home.members"))
        .selectExpr(
            "leader",
            "members",
            "if(8 * added_pairs <= members * members, best.home.leader, leader) AS host",
        )
    )
    with_targets = join_groups(seats, merge_targets, ["leader"], spread_by="node")
    return materialize_as_parquet(
        with_targets.selectExpr("host AS leader", "node").distinct()
    )


def _find_component_roots(
    seats: DataFrame, texts: DataFrame, verifier: Verifier, block_bytes: int
) -> DataFrame:
    """Map each matched non-root node to its root, the smallest node in its component."""
    group_sizes = (
        seats.join(texts.drop("text"), "node")
        .groupBy("leader")
        .agg(
            count("*").alias("members"),
            expr(
                f"{_block_count_sql('count(*)', 'sum(weight)', block_bytes)} AS blocks"
            ),
        )
    )
    seats = materialize_as_parquet(
        join_groups(seats, group_sizes, ["leader"], spread_by="node")
    )
    node_block_sql = "array(pmod(xxhash64(leader, node), blocks))"
    tiles = seats.selectExpr(
        "leader",
        f"explode(if(node = leader, sequence(0, blocks - 1), {node_block_sql})) AS tile",
        "node",
        "node AS class",
    )
    roots = find_component_roots(
        _verify_tiles(
            tiles.withColumn("side", col("node")).join(texts, "node"), verifier
        )
    )
    multi_block_members = seats.filter("blocks > 1")
    return (
        roots
        if multi_block_members.isEmpty()
        else _merge_roots_across_blocks(
            roots, multi_block_members, texts, verifier, block_bytes
        )
    )


def _merge_roots_across_blocks(
    roots: DataFrame,
    seats: DataFrame,
    texts: DataFrame,
    verifier: Verifier,
    block_bytes: int,
) -> DataFrame:
    """Return ``roots`` updated with the matches between different blocks of each candidate group."""
    seats = materialize_as_parquet(
        seats.join(roots, "node", "left").selectExpr(
            "leader", "node", "nvl(root, node) AS class"
        )
    )
    group_stats = seats.groupBy("leader").agg(
        expr("count(*) AS members"), expr("min(class) < max(class) AS mixed")
    )
    seats = materialize_as_parquet(
        join_groups(
            seats, group_stats.filter("mixed"), ["leader"], spread_by="node"
        ).select(seats.columns)
    )
    if seats.isEmpty():
        return roots
    texts = materialize_as_parquet(
        prefilter(texts, seats, ["node"]).join(
            seats.select("node", "class").distinct(), "node"
        )
    )
    text_sizes = texts.select("node", "weight", length("text").alias("characters"))
    candidates = (
        count_unshared_shingles(texts, verifier.shingle_words, block_bytes)
        .join(text_sizes, "node")
        .filter(verifier.may_link)
    )
    seats = materialize_as_parquet(
        seats.join(candidates.select("node", "weight"), "node")
    )
    tiles = _tiles_across_blocks(seats, block_bytes).join(
        texts.select("node", "text"), "node"
    )
    # Repartition explicitly: near-duplicates compress so well that Spark would coalesce all tiles into a few tasks.
    cross_block_edges = materialize_as_parquet(
        _verify_tiles(
            tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY),
            verifier,
        )
    )
    return (
        roots
        if cross_block_edges.isEmpty()
        else find_component_roots(cross_block_edges.union(roots))
    )


def _tiles_across_blocks(seats: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each block of ``stray`` nodes (outside the largest component by weight) with every block of its group."""
    component_sizes = seats.groupBy("leader", "class").agg(
        count("*").alias("nodes"), F.sum("weight").alias("weight")
    )
    group_stats = (
        component_sizes.groupBy("leader")
        .agg(
            F.sum("nodes").alias("members"),
            F.sum("weight").alias("weight"),
            F.max(struct("weight", "nodes", "class")).alias("main"),
        )
        .filter("members > main.nodes")
        .selectExpr(
            "leader",
            "members",
            "main.class AS main_class",
            f"{_block_count_sql('main.nodes', 'main.weight', block_bytes)} AS main_blocks",
            f"{_block_count_sql('members - main.nodes', 'weight - main.weight', block_bytes)} AS stray_blocks",
        )
    )
    block_assignments = join_groups(
        seats, group_stats, ["leader"], spread_by="node"
    ).selectExpr(
        "*",
        "class != main_class AS stray",
        "if(stray, pmod(xxhash64(node), stray_blocks), stray_blocks + pmod(xxhash64(node), main_blocks)) AS block",
    )
    block_pairs = block_assignments.selectExpr(
        "*",
        "explode(sequence(0, stray_blocks + if(stray, main_blocks, 0) - 1)) AS other",
    )
    tile_sql = "least(block, other) * (stray_blocks + main_blocks) + greatest(block, other) AS tile"
    # Pairs within a block only need comparing in the tile that pairs the block with itself.
    return block_pairs.selectExpr(
        "leader", tile_sql, "node", "class", "if(block = other, node, block) AS side"
    )


def _block_count_sql(node_count_sql: str, weight_sql: str, block_bytes: int) -> str:
    return f"least({node_count_sql}, ceil(({weight_sql}) / {block_bytes}))"


def _verify_tiles(tiles: DataFrame, verifier: Verifier) -> DataFrame:
    """Verify each tile in one task and emit an edge from each component to the smallest id it is connected to."""
    connect = verifier.connect

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        component_ids = tile["class"].to_numpy()
        labels = connect(
            tile["text"].combine_chunks(), component_ids, tile["side"].to_numpy()
        )
        min_id_by_label = np.full(len(component_ids), component_ids.max())
        np.minimum.at(min_id_by_label, labels, component_ids)
        needs_edge = min_id_by_label[labels] != component_ids
        return pa.table(
            {
                "node": component_ids[needs_edge],
                "neighbour": min_id_by_label[labels][needs_edge],
            }
        )

    tile_rows = tiles.select(*_TILE_KEY, "class", "side", "text")
    return tile_rows.groupBy(*_TILE_KEY).applyInArrow(
        find_spanning_edges, "node BIGINT, neighbour BIGINT"
    )


def _assign_classes_to_rows(sketches: DataFrame, components: DataFrame) -> DataFrame:
    """Join components back to rows by digest. Each unmatched digest or null-digest row forms its own component."""
    passthrough_cols = [name for name in sketches.columns if name != "digest"]
    digests = (
        sketches.groupBy("digest")
        .agg(count("*").alias("members"))
        .join(components, "digest", "left")
    )
    numbered_rows = (
        sketches.groupBy(*sketches.columns)
        .count()
        .selectExpr("*", "explode(sequence(1, count)) AS repeat")
    )
    labeled_rows = materialize_as_parquet(
        join_groups(
            numbered_rows.filter("digest IS NOT NULL"),
            digests,
            ["digest"],
            spread_by="row_key",
        ).selectExpr(
            *passthrough_cols, "repeat", "nvl(binary(string(class)), digest) AS family"
        )
    )
    component_stats = labeled_rows.groupBy("family").agg(
        count("*").alias("members"),
        F.min(struct(*row_key_sort_fields()))["row_key"].alias("keeper"),
    )
    component_rows = join_groups(
        labeled_rows, component_stats, ["family"], spread_by="row_key"
    ).selectExpr(
        *passthrough_cols,
        "row_key.doc_id",
        "keeper.doc_id AS component_id",
        "members AS component_size",
        "row_key = keeper AND repeat = 1 AS kept",
    )
    null_digest_rows = sketches.filter("digest IS NULL")
    return component_rows.union(
        null_digest_rows.selectExpr(
            *passthrough_cols,
            "row_key.doc_id",
            "row_key.doc_id AS component_id",
            "1L",
            "true",
        )
    )
