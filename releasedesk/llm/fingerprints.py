"""Document fingerprinting with a randomised edit-distance embedding.

A random walk scans a text from the start. At each step it emits the current character, and a random bit derived
from the step and that character decides whether it advances. All texts share the same randomness, so after an
edit two walks diverge until they realign on matching characters, and agree from then on. This embeds edit distance
into Hamming distance (Chakraborty, Goldenberg and Koucký, STOC 2016). A fingerprint is a sample of bits from
several walks. LSH bands of those bits generate near-duplicate candidates, which are verified by exact edit distance
(Zhang and Zhang, KDD 2017). Realignment takes a number of steps roughly quadratic in the offset, so these bands miss
many duplicates with an inserted word or line. The bands from ``edit_bands`` cover those cases.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    coalesce,
    concat,
    conv,
    length,
    lit,
    sequence,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from releasedesk.llm.batches import counts_to_offsets, text_ranges
from releasedesk.llm.documents import row_key, sanitized_text
from releasedesk.llm.edit_bands import EditBands, ngram_parity_profiles
from releasedesk.llm.linking import BLOCK_BYTES, Verifier, assign_components

# Bytes of text per vectorised batch. Larger batches amortise the fixed cost of each step.
_WALK_BATCH_BYTES = 28 * 2**20
# Steps per segment. Random multipliers are drawn once per segment, and finished texts are dropped after each one.
_SEGMENT_STEPS = 128
# Up to this many walks are advanced in a Python loop, which is faster than numpy calls at this size.
_FEW_HEADS = 24
# Weights for hashing the current character and the next three into a sampled bit. With only one character,
# walks over unrelated texts collide far too often.
_SAMPLE_HASH_WEIGHTS = np.array([1, 1_000_003, 998_244_353, 1_000_000_007], np.int32)
# Padding after each text, for walks that run past its end. Not a valid code point.
_END_SENTINEL = -1
# Hex digits per band. Each band comes from a single walk and overlaps the next band by half.
_BAND_DIGITS = 8
# Verification limits: total diagonals per batch, and characters compared at once (per diagonal and in total).
_BATCH_DIAGONALS = 2**15
_MAX_STRIDE = 2**12
_COMPARED_CHARS = 2**20
# Match extension: the number of single-character steps, then the initial length of the growing stride.
_SINGLE_STEPS = 4
_FIRST_STRIDE = 128
# Character n-gram size of the profiles used to prefilter pairs before alignment.
_PROFILE_WIDTH = 4


@dataclass(frozen=True)
class Embedding:
    """Parameters of the random embedding. Fingerprints are comparable only if their embeddings are equal."""

    walks: int = 4
    bits_per_walk: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if self.walks < 1 or self.bits_per_walk < 32 or self.bits_per_walk % 32:
            raise ValueError(
                "there must be a walk, and bits_per_walk must be a positive multiple of 32"
            )


def fingerprint(text: Column, embedding: Embedding = Embedding()) -> Column:
    """Return bits sampled from walks over the whole text as a hex string. Null and empty texts give all zeros.

    Equal texts have equal fingerprints. Time and memory are linear in the text length.
    """

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = []
        for start, end in text_ranges(
            texts,
            _WALK_BATCH_BYTES,
            row_cost=3 * embedding.walks * embedding.bits_per_walk,
        ):
            fingerprints += [
                bits.tobytes().hex()
                for bits in np.packbits(
                    compute_fingerprint_bits(texts[start:end], embedding), axis=1
                )
            ]
        return pa.array(fingerprints, pa.string())

    return fingerprint_udf(coalesce(text, lit("")))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of steps (0 to 1) at which the walks of two fingerprinted texts agree.

    Corrects for chance: steps at which the walks differ still produce the same bit half of the time.
    """

    def parse_word(hex_digits: Column, start: Column) -> Column:
        return conv(substring(hex_digits, start, 8), 16, 10).cast("long")

    hamming_distance = aggregate(
        sequence(lit(1), length(left), lit(8)),
        lit(0),
        lambda acc, start: acc
        + bit_count(parse_word(left, start).bitwiseXOR(parse_word(right, start))),
    )
    similarity = 1 - 2 * hamming_distance / (4 * length(left))
    return when(similarity < 0, 0.0).otherwise(similarity)


def find_edit_duplicates(
    docs: DataFrame,
    chars_per_edit: int = 50,
    embedding: Embedding = Embedding(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group near-duplicate documents into connected components by character edit distance.

    Two texts are linked if they share a band and differ by at most one edit per ``chars_per_edit`` characters of the
    longer text, regardless of length, so there are no false positives. A pair within that limit shares no band
    with a probability of at most about one in a million, wherever its edits occur.

    Returns one row per input row: ``row_key``, ``fingerprint``, ``doc_id``, ``component_id`` (the smallest ID in
    the component, nulls last), ``component_size`` and ``kept``, which is true for exactly one row per component.
    Equal texts and duplicate rows share a component. Null and empty texts are never linked.
    """
    digits_per_walk = embedding.bits_per_walk // 4
    band_starts = [
        walk * digits_per_walk + start + 1
        for walk in range(embedding.walks)
        for start in range(0, digits_per_walk - _BAND_DIGITS + 1, _BAND_DIGITS // 2)
    ]
    walk_bands = array(
        *(
            xxhash64(lit(pos), substring("fingerprint", pos, _BAND_DIGITS))
            for pos in band_starts
        )
    )
    sketches = docs.select(
        row_key(docs),
        fingerprint(sanitized_text(), embedding).alias("fingerprint"),
        when(sanitized_text() != "", unhex(sha2(sanitized_text(), 256))).alias(
            "digest"
        ),
        EditBands(chars_per_edit).of(sanitized_text()).alias("bands"),
    ).withColumn("bands", concat(walk_bands, "bands"))
    verifier = Verifier(
        connect=lambda texts, initial_labels, sides: _label_components(
            texts.to_pylist(), initial_labels, sides, chars_per_edit
        ),
        # An edit changes at most two adjacent words, and therefore at most three word bigrams.
        shingle_words=2,
        # The other text sets the limit if it is longer, and it can be longer by at most one character per edit.
        may_link=f"unshared <= 3 * (characters DIV {chars_per_edit - 1})",
    )
    return assign_components(docs, sketches, verifier, block_bytes)


def compute_fingerprint_bits(texts: pa.Array, embedding: Embedding) -> np.ndarray:
    """Run the walks over all texts in lockstep and return the final sampled bits for each text."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    starts = counts_to_offsets(lengths + _SEGMENT_STEPS + len(_SAMPLE_HASH_WEIGHTS))
    characters = np.full(starts[-1], _END_SENTINEL, np.int32)
    for start, text in zip(starts.tolist(), texts):
        code_points = _code_points(text.as_py())
        characters[start : start + len(code_points)] = code_points + 1

    longest_first = np.argsort(-lengths, kind="stable")
    ends = (starts[:-1] + lengths)[longest_first]
    cursors = np.tile(starts[:-1][longest_first], (embedding.walks, 1))
    # Indexed by (walk, slot, text): the cursor position and hash multiplier of each slot's latest sample.
    sample_positions = np.zeros(
        (embedding.walks, embedding.bits_per_walk, len(texts)), np.int64
    )
    sample_multipliers = np.zeros(sample_positions.shape, np.int32)
    schedule = _build_sampling_schedule(embedding)
    sampled_steps = sorted(schedule)
    rng = np.random.default_rng([embedding.seed, 1])
    step = 0
    while len(
        active := np.flatnonzero((cursors < ends[: cursors.shape[1]]).any(axis=0))
    ):
        count = active[-1] + 1
        cursors = np.minimum(cursors[:, :count], ends[:count])
        step_multipliers = _random_odd_multipliers(
            rng, (_SEGMENT_STEPS, embedding.walks, 1)
        )
        for stop in sampled_steps[
            bisect_left(sampled_steps, step) : bisect_left(
                sampled_steps, step + _SEGMENT_STEPS
            )
        ]:
            _advance_walks(characters, cursors, step_multipliers[: stop - step])
            step, step_multipliers = stop, step_multipliers[stop - step :]
            for walk, slot, multiplier in schedule[step]:
                in_bounds = cursors[walk] < ends[:count]
                np.copyto(
                    sample_positions[walk, slot, :count], cursors[walk], where=in_bounds
                )
                np.copyto(
                    sample_multipliers[walk, slot, :count], multiplier, where=in_bounds
                )
        _advance_walks(characters, cursors, step_multipliers)
        step += len(step_multipliers)
    ngram_hashes = sum(
        characters[offset:].take(sample_positions) * weight
        for offset, weight in enumerate(_SAMPLE_HASH_WEIGHTS)
    )
    return (
        (ngram_hashes * sample_multipliers < 0)
        .reshape(-1, len(texts))
        .T[np.argsort(longest_first)]
    )


def is_within_edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> bool:
    """Return whether the edit distance between two code point sequences is at most ``limit``."""
    return bool(
        _Aligner([left, right]).within(np.array([0]), np.array([1]), np.array([limit]))[
            0
        ]
    )


class _Aligner:
    """Ukkonen's furthest-reaching diagonal algorithm, vectorised with numpy over many sequence pairs."""

    def __init__(self, sequences: Sequence[np.ndarray]) -> None:
        self._lengths = np.fromiter(map(len, sequences), np.int64)
        self._starts = counts_to_offsets(self._lengths + 1)
        sentinel = int(max(seq.max(initial=0) for seq in sequences)) + 1
        self._left = np.full(
            self._starts[-1] + _MAX_STRIDE, sentinel, np.min_scalar_type(sentinel + 1)
        )
        for start, seq in zip(self._starts.tolist(), sequences):
            self._left[start : start + len(seq)] = seq
        # Each side uses a different sentinel that occurs in no sequence, so matches stop at sequence boundaries.
        self._right = self._left + (self._left == sentinel)
        self._windows = [
            sliding_window_view(side, _MAX_STRIDE) for side in (self._left, self._right)
        ]

    def within(
        self, left_idx: np.ndarray, right_idx: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return, for each pair of sequence indices, whether the edit distance is within that pair's limit."""
        length_diffs = self._lengths[right_idx] - self._lengths[left_idx]
        shorter = np.where(length_diffs < 0, right_idx, left_idx)
        longer = np.where(length_diffs < 0, left_idx, right_idx)
        length_diffs = np.abs(length_diffs)
        within_limit = np.zeros(len(limits), bool)
        # Batch pairs with similar limits and length differences, since they need the same diagonals.
        buckets = np.where(length_diffs <= limits, np.frexp(limits)[1], -1)
        for bucket in set(buckets.tolist()) - {-1}:
            pair_idx = np.flatnonzero(buckets == bucket)
            pair_idx = pair_idx[np.argsort(length_diffs[pair_idx], kind="stable")]
            batch_size = max(_BATCH_DIAGONALS >> bucket, 1)
            for start in range(0, len(pair_idx), batch_size):
                batch = pair_idx[start : start + batch_size]
                within_limit[batch] = self._aligned(
                    shorter[batch], longer[batch], limits[batch]
                )
        return within_limit

    def _aligned(
        self, shorter: np.ndarray, longer: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        centre = int(limits.max()) + 1
        diagonals = np.arange(-centre, centre + 1)[:, None]
        starts = self._starts[shorter]
        heights = self._lengths[shorter]
        widths = self._lengths[longer]
        ends = starts + heights
        length_diffs = widths - heights
        # Indexed by (diagonal, pair): furthest left-side position reached, its upper bound, and the right-side offset.
        furthest = starts - 1 - (diagonals != 0)
        max_positions = starts + np.minimum(heights, widths - diagonals)
        offsets = self._starts[longer] - starts + diagonals
        target_idx = (centre + length_diffs) * len(limits) + np.arange(len(limits))
        min_diagonal = int((length_diffs - limits).min())
        max_diagonal = int((length_diffs + limits).max())
        edit_counts = np.zeros(len(limits), np.int64)
        for edits in range(centre):
            # Only these diagonals can lie on a path within the limit.
            low = centre + max(-edits, min_diagonal + edits)
            high = centre + min(edits, max_diagonal - edits) + 1
            positions = np.maximum(furthest[low:high], furthest[low + 1 : high + 1])
            positions += 1
            np.maximum(positions, furthest[low - 1 : high - 1], out=positions)
            np.minimum(positions, max_positions[low:high], out=furthest[low:high])
            self._slide(furthest[low:high].reshape(-1), offsets[low:high].reshape(-1))
            unfinished = furthest.take(target_idx) < ends
            if not unfinished.any():
                break
            edit_counts += unfinished
        return edit_counts <= limits

    def _slide(self, positions: np.ndarray, offsets: np.ndarray) -> None:
        """Advance ``positions`` in place while both sides match. Most matches end within a character or two."""
        active = (
            self._left.take(positions, mode="clip")
            == self._right.take(positions + offsets, mode="clip")
        ).nonzero()[0]
        cursors = positions.take(active) + 1
        offsets = offsets.take(active)
        for _ in range(_SINGLE_STEPS if len(active) > _FEW_HEADS else 0):
            positions[active] = cursors
            matching = (
                self._left.take(cursors) == self._right.take(cursors + offsets)
            ).nonzero()[0]
            active = active.take(matching)
            cursors = cursors.take(matching) + 1
            offsets = offsets.take(matching)
        stride = _FIRST_STRIDE
        while len(active):
            mismatches = (
                self._windows[0][cursors, :stride]
                != self._windows[1][cursors + offsets, :stride]
            )
            mismatches[:, -1] = True
            match_lengths = mismatches.argmax(axis=1)
            positions[active] = cursors = cursors + match_lengths
            matching = (match_lengths == stride - 1).nonzero()[0]
            active = active.take(matching)
            cursors = cursors.take(matching)
            offsets = offsets.take(matching)
            stride = min(
                4 * stride,
                _MAX_STRIDE,
                _FIRST_STRIDE + _COMPARED_CHARS // (len(active) + 1),
            )


def _advance_walks(
    characters: np.ndarray, cursors: np.ndarray, step_multipliers: np.ndarray
) -> None:
    """Run one walk step per entry in ``step_multipliers``, updating ``cursors`` (indexed by walk and text) in place."""
    if cursors.size > min(len(step_multipliers), _FEW_HEADS):
        for multiplier in step_multipliers:
            hashes = characters.take(cursors)
            hashes *= multiplier
            cursors += hashes < 0
        return
    for (walk, text_idx), cursor in np.ndenumerate(cursors):
        lookahead = characters[cursor : cursor + len(step_multipliers)].tolist()
        offset = 0
        for multiplier in step_multipliers[:, walk, 0].tolist():
            offset += (lookahead[offset] * multiplier >> 31) & 1
        cursors[walk, text_idx] += offset


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _random_odd_multipliers(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    """Draw odd multipliers. Each defines a one-bit hash: the sign of its 32-bit product with a character."""
    return rng.integers(-(2**31), 2**31, shape, np.int32) | 1


def _build_sampling_schedule(
    embedding: Embedding,
) -> dict[int, list[tuple[int, int, np.int32]]]:
    """Map each step to the (walk, slot, hash multiplier) of every bit resampled at that step.

    Each slot is a size-one reservoir sample that step ``n`` replaces with probability ``1 / (n + 1)``. The sampled
    step is therefore uniform over a walk of any length, and walks of similar length tend to sample the same step.
    """
    rng = np.random.default_rng([embedding.seed, 0])
    schedule = defaultdict(list)
    slots = np.arange(embedding.walks * embedding.bits_per_walk)
    steps = np.zeros(len(slots))
    while len(slots):
        for slot, step, multiplier in zip(
            slots.tolist(), steps.tolist(), _random_odd_multipliers(rng, len(slots))
        ):
            schedule[int(step)].append(
                (*divmod(slot, embedding.bits_per_walk), multiplier)
            )
        steps = np.floor((steps + 1) / (1 - rng.random(len(slots))))
        slots = slots[steps < 2**33]
        steps = steps[steps < 2**33]
    return schedule


def _label_components(
    texts: Sequence[str],
    initial_labels: np.ndarray,
    sides: np.ndarray,
    chars_per_edit: int,
) -> np.ndarray:
    """Assign connected-component labels, comparing only texts with different ``sides`` values.

    An edit flips at most ``2 * _PROFILE_WIDTH`` bits of a text's profile, which prunes most pairs before alignment.
    """
    lengths = np.fromiter(map(len, texts), np.int64)
    profiles = ngram_parity_profiles(texts, _PROFILE_WIDTH)
    labels = np.unique(initial_labels, return_inverse=True)[1]
    candidates = [np.empty((4, 0), np.int64)]
    for right_idx in range(1, len(texts)):
        limits = np.maximum(lengths[:right_idx], lengths[right_idx]) // chars_per_edit
        is_eligible = (labels[:right_idx] != labels[right_idx]) & (
            sides[:right_idx] != sides[right_idx]
        )
        candidate_idx = np.flatnonzero(
            is_eligible & (np.abs(lengths[:right_idx] - lengths[right_idx]) <= limits)
        )
        profile_distances = np.bitwise_count(
            profiles[candidate_idx] ^ profiles[right_idx]
        ).sum(axis=1, dtype=np.int64)
        pairs = np.stack(
            [
                candidate_idx,
                np.full(len(candidate_idx), right_idx),
                limits[candidate_idx],
                profile_distances,
            ]
        )
        candidates.append(
            pairs[:, profile_distances <= 2 * _PROFILE_WIDTH * limits[candidate_idx]]
        )
    pairs = np.concatenate(candidates, axis=1)
    if not pairs.size:
        return labels
    # Verify the most similar pairs first, since merging their components makes most other checks redundant.
    pairs = pairs[:3, np.argsort(pairs[3])]
    aligner = _Aligner([_code_points(text) for text in texts])
    batch_size = len(texts)
    while pairs.size:
        batch = pairs[:, :batch_size]
        pairs = pairs[:, batch_size:]
        batch_size = 2 * batch_size
        for left_idx, right_idx in batch[:2, aligner.within(*batch)].T:
            labels[labels == labels[right_idx]] = labels[left_idx]
        pairs = pairs[:, labels[pairs[0]] != labels[pairs[1]]]
    return labels
