"""Compute 64-bit hashes of word shingles and count each document's unshared shingles."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from releasedesk.llm.batches import counts_to_offsets, split_words

# Odd multiplier for combining a sequence of 64-bit hashes: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sentinel for a shingle that occurs in more than one class. Real class ids are never negative.
_MULTIPLE_CLASSES = -1


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    # Zero-pad each text so that a short text still yields one shingle, which cannot run into the next text.
    hashes = np.insert(
        vocab_hashes[encoded.indices.to_numpy()],
        np.repeat(counts_to_offsets(word_counts)[1:], width),
        0,
    )
    shingles = np.zeros(len(hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (
            shingles + hashes[offset : offset + len(shingles)]
        ) * HASH_MULTIPLIER
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = counts_to_offsets(word_counts + width)[:-1]
    return [
        _sorted_unique(shingles[start:end])
        for start, end in zip(starts.tolist(), (starts + shingle_counts).tolist())
    ]


def count_unshared_shingles(
    nodes: DataFrame, width: int, block_bytes: int
) -> DataFrame:
    """For each ``node``, count the ``shingles`` in its ``text`` and those ``unshared`` with any other ``class``.

    Each block of nodes hash-partitions its distinct shingles into one list per shard, and the shards return the
    unshared ones. This limits skew: even a shingle present in every node is shuffled only once per block.
    """
    num_blocks = math.ceil(
        nodes.agg(F.sum(octet_length("text"))).first()[0] / block_bytes
    )

    def partition_shingles(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        node_shingles = shingle_sets(block["text"].combine_chunks(), width)
        classes = _map_shingles_to_classes(
            np.concatenate(node_shingles),
            np.repeat(block["class"].to_numpy(), list(map(len, node_shingles))),
        )
        classes = classes.iloc[np.argsort(classes.index % num_blocks)]
        shards, counts = np.unique(classes.index % num_blocks, return_counts=True)
        flat_cols = {"shingles": classes.index.to_numpy(), "owners": classes.to_numpy()}
        list_cols = {
            name: pa.ListArray.from_arrays(counts_to_offsets(counts), values)
            for name, values in flat_cols.items()
        }
        return pa.table(
            {"block": pa.repeat(key[0], len(shards)), "shard": shards, **list_cols}
        )

    def find_unshared(shard: pa.Table) -> pa.Table:
        shingles, classes = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("shingles", "owners")
        )
        is_unshared = (
            _map_shingles_to_classes(shingles, classes).reindex(shingles).to_numpy()
            != _MULTIPLE_CLASSES
        )
        offsets = counts_to_offsets(is_unshared)[
            counts_to_offsets(pc.list_value_length(shard["shingles"]).to_numpy())
        ]
        return pa.table(
            {
                "block": shard["block"],
                "unshared": pa.ListArray.from_arrays(offsets, shingles[is_unshared]),
            }
        )

    def count_per_node(block: pa.Table, unshared: pa.Table) -> pa.Table:
        node_shingles = shingle_sets(block["text"].combine_chunks(), width)
        shingle_counts = np.fromiter(map(len, node_shingles), np.int64)
        is_unshared = pd.Index(np.concatenate(node_shingles).view(np.int64)).isin(
            pc.list_flatten(unshared["unshared"]).to_numpy()
        )
        unshared_counts = np.diff(
            counts_to_offsets(is_unshared)[counts_to_offsets(shingle_counts)]
        )
        return pa.table(
            {
                "node": block["node"],
                "shingles": shingle_counts,
                "unshared": unshared_counts,
            }
        )

    blocks = nodes.selectExpr(
        f"pmod(xxhash64(node), {num_blocks}) AS block", "node", "class", "text"
    ).groupBy("block")
    sharded = blocks.applyInArrow(
        partition_shingles,
        "block BIGINT, shard BIGINT, shingles ARRAY<BIGINT>, owners ARRAY<BIGINT>",
    )
    unshared = sharded.groupBy("shard").applyInArrow(
        find_unshared, "block BIGINT, unshared ARRAY<BIGINT>"
    )
    return blocks.cogroup(unshared.groupBy("block")).applyInArrow(
        count_per_node, "node BIGINT, shingles BIGINT, unshared BIGINT"
    )


def _map_shingles_to_classes(shingles: np.ndarray, classes: np.ndarray) -> pd.Series:
    """Map each distinct shingle to its class, or to ``_MULTIPLE_CLASSES`` if it occurs in more than one."""
    class_range = (
        pd.Series(classes)
        .groupby(shingles.view(np.int64), sort=False)
        .agg(["min", "max"])
    )
    return class_range["min"].where(
        class_range["min"] == class_range["max"], _MULTIPLE_CLASSES
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
