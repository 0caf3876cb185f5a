"""Near-duplicate detection by min-max hashing (Ji et al., ICDM 2013).

A signature stores both the minimum and maximum shingle hash under each permutation. Each matches between two
sets with probability equal to their Jaccard similarity, so a signature of a given length needs half as many
permutations as MinHash. The two are also slightly anti-correlated, which lowers the variance. LSH banding
generates candidates, which ``linking`` verifies against the full shingle sets.

Shingles are compared by 64-bit hash, and identical sets are detected by a 128-bit digest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from releasedesk.llm.batches import counts_to_offsets, text_slices
from releasedesk.llm.documents import ROW_KEY_TYPE, row_key, sanitized_text
from releasedesk.llm.linking import BLOCK_BYTES, Verifier, assign_components
from releasedesk.llm.shingles import HASH_MULTIPLIER, shingle_sets

# Bytes of text per batch when permuting shingles, small enough to fit in the CPU cache.
_SLICE_BYTES = 2**19
# Number of cells of the text-by-shingle matrix to multiply at a time.
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityRule:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Each band holds the minima and maxima of ``band_permutations`` permutations. The number of bands is chosen for a
    false negative rate of about ``miss_rate`` at the threshold; the rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_permutations: int = 3
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )

    @property
    def bands(self) -> int:
        band_match_prob = (self.percent / 100) ** (2 * self.band_permutations)
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))
            if band_match_prob < 1
            else 1
        )


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents that match under ``rule``, directly or transitively, into connected components.

    Returns one row per input row: ``row_key``, ``n_shingles``, ``doc_id``, ``component_id`` (the smallest id in
    the component), ``component_size`` and ``kept``, which is true for exactly one row per component.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer words than the shingle size
    forms a single shingle. A null or blank text has no shingles and matches nothing, not even a duplicate row.
    A row with a null id is kept only if its component has no non-null id.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            sets = shingle_sets(batch["text"], rule.shingle_words)
            bands = _band_keys(
                min_max_signatures(
                    sets, rule.bands * rule.band_permutations, rule.seed
                ),
                rule.bands,
            )
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "bands": pa.ListArray.from_arrays(
                        np.arange(len(sets) + 1) * rule.bands, bands.ravel()
                    ),
                }
            )

    schema = (
        f"row_key {ROW_KEY_TYPE}, n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>"
    )
    sketches = docs.select(row_key(docs), sanitized_text()).mapInArrow(
        compute_sketches, schema
    )
    verifier = Verifier(
        connect=lambda texts, *_: _label_components(
            shingle_sets(texts, rule.shingle_words), rule.percent
        ),
        shingle_words=rule.shingle_words,
        may_link=f"100 * (shingles - unshared) >= {rule.percent} * shingles",
    )
    return assign_components(docs, sketches, verifier, block_bytes)


def min_max_signatures(
    sets: list[np.ndarray], permutations: int, seed: int
) -> np.ndarray:
    """Return each set's minimum and maximum under each permutation, with shape ``(len(sets), permutations, 2)``."""
    sizes = np.fromiter(map(len, sets), np.int64)
    elements = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = counts_to_offsets(sizes)[:-1][sizes > 0]
    # The elements are already hashes, so multiplying by a random odd number acts as a random permutation.
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=permutations, dtype=np.uint32)
        | 1
    )
    extrema = np.empty((permutations, 2, len(starts)), np.uint32)
    permuted = np.empty_like(elements)
    for multiplier, (min_hashes, max_hashes) in zip(multipliers, extrema):
        np.multiply(elements, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=min_hashes)
        np.maximum.reduceat(permuted, starts, out=max_hashes)
    signatures = np.zeros((len(sets), permutations, 2), np.uint32)
    signatures[sizes > 0] = extrema.transpose(2, 0, 1)
    return signatures


def _band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band's index and values into one bucket key per set and band."""
    keys = np.arange(num_bands, dtype=np.uint64) * HASH_MULTIPLIER
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = (keys ^ (keys >> np.uint64(29)) ^ values) * HASH_MULTIPLIER
    return keys.view(np.int64)


def _label_components(sets: list[np.ndarray], threshold_percent: int) -> np.ndarray:
    """Label each set with its component's smallest index, linking sets whose exact similarity meets the threshold."""
    sizes = np.fromiter(map(len, sets), np.int64)
    intersections = _intersection_sizes(sets, sizes)
    adjacency = 100 * intersections >= threshold_percent * (
        sizes[:, None] + sizes - intersections
    )
    labels = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets as the shared-shingle incidence matrix times its transpose."""
    codes, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    shared_count = int(is_shared.sum())
    step = max(_MATRIX_CELLS // len(sets), 1)
    for start, end in pairwise([*range(0, shared_count, step), shared_count]):
        in_range = (columns >= start) & (columns < end)
        matrix = np.zeros((len(sets), end - start), np.float32)
        matrix[rows[in_range], columns[in_range] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections
