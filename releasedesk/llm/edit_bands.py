"""MinHash LSH bands for finding texts within an edit distance threshold, however the edits are distributed.

One edit changes at most ``width`` character n-grams of length ``width``. With one edit per ``c`` characters of the
longer text, the two n-gram multisets therefore have a Jaccard similarity of at least ``(c - width) / (c + width)``,
regardless of text length. The number of bands is derived from that bound and the miss rate. Signatures use fast
similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from releasedesk.llm.shingles import HASH_MULTIPLIER

# Unrelated texts share few character n-grams of this length.
_MAX_WIDTH = 8
# MinHash values per band. Fewer would produce more false positives, and more would require more bands.
_MAX_ROWS = 6
_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class EditBands:
    """LSH banding with a false negative rate of about ``miss_rate`` for up to one edit per ``chars_per_edit``."""

    chars_per_edit: int
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.chars_per_edit < 2 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "chars_per_edit must be at least 2, and miss_rate between 0 and 1"
            )

    @property
    def width(self) -> int:
        return min(max(self.chars_per_edit // _MAX_ROWS, 1), _MAX_WIDTH)

    @property
    def rows(self) -> int:
        return min(self.chars_per_edit, _MAX_ROWS)

    @property
    def bands(self) -> int:
        similarity = (self.chars_per_edit - self.width) / (
            self.chars_per_edit + self.width
        )
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(similarity**self.rows))
        )

    def of(self, text: Column) -> Column:
        """Compute the band ``keys`` for a non-null text column."""

        @arrow_udf("array<bigint>")
        def band_keys(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.keys(value.as_py()) for value in texts], pa.list_(pa.int64())
            )

        return band_keys(text)

    def keys(self, text: str) -> np.ndarray:
        """Return one hash per band, computed over the whole text."""
        signature = _minhash_signature(
            _hash_ngram_occurrences(text, self.width), self.bands * self.rows
        )
        positional_hashes = _splitmix64_in_place(
            signature + np.arange(len(signature), dtype=np.uint64) * HASH_MULTIPLIER
        )
        return positional_hashes.reshape(-1, self.rows).sum(axis=1).view(np.int64)


def ngram_parity_profiles(texts: Sequence[str], width: int) -> np.ndarray:
    """Return a parity bit vector per text, packed into 64-bit words, in which each n-gram toggles one bit.

    The Hamming distance between two vectors is a lower bound on the number of n-grams their texts do not share.
    """
    num_bits = 64 * (sum(map(len, texts)) // (16 * len(texts)) + 2)
    indices = (
        ((_hash_ngram_occurrences(text, width) >> 32) * num_bits >> 32).view(np.int64)
        for text in texts
    )
    return np.array(
        [
            np.packbits(np.bincount(idx, minlength=num_bits).astype("u1") & 1)
            for idx in indices
        ]
    ).view("u8")


def _hash_ngram_occurrences(text: str, width: int) -> np.ndarray:
    """Hash the n-gram at each character and at the end of the text, numbering duplicates so each occurrence counts."""
    padded = np.frombuffer((text + "\0" * width).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    hashes = np.zeros(len(text) + 1, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    hashes.sort()
    duplicate_indices = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    hashes[duplicate_indices] += (
        duplicate_indices - hashes.searchsorted(hashes[duplicate_indices])
    ).view(np.uint64)
    return _splitmix64_in_place(hashes)


def _minhash_signature(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute a MinHash signature by binning hashes in rounds. Each bin keeps the minimum from its earliest round."""
    signature = np.full(num_bins, _EMPTY, np.uint64)
    rounds = np.arange(math.ceil(4 * num_bins / len(hashes)), dtype=np.uint64)[:, None]
    while signature.max() == _EMPTY:
        round_hashes = _splitmix64_in_place(hashes + rounds * HASH_MULTIPLIER)
        bins = ((round_hashes >> 32) * num_bins >> 32).view(np.int64)
        np.minimum.at(
            signature, bins.ravel(), (rounds << 32 | round_hashes & 0xFFFFFFFF).ravel()
        )
        rounds += len(rounds)
    return signature


def _splitmix64_in_place(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to the values in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values
