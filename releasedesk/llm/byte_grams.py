"""Encode texts as streams of byte symbols and their n-grams as integers.

A text is encoded as its UTF-8 words, each prefixed with a single space, between start and end markers. This needs
no vocabulary and works for any script. A consecutively repeated word is replaced by one marker that encodes the
repeat count, because a few bytes of context cannot detect whole-word repetition and would score it as normal prose.
All markers are bytes that never occur in UTF-8.

An n-gram is encoded as a base-256 integer with a leading 1 followed by its symbols, so no two n-grams collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from releasedesk.llm.batches import counts_to_offsets, split_words

START, END = 0xFF, 0xFE
# Markers for the first to eighth repeat of a word; later repeats reuse the last marker.
REPEAT_MARKERS = bytes(range(0xF6, 0xFE))
# Every byte except the start marker can be predicted.
ALPHABET_SIZE = 255
MAX_ORDER = 7

# Maximum number of n-grams materialized at once, regardless of text length.
_WINDOW_SIZE = 2**19


def encode_symbol_stream(texts: pa.Array, order: int) -> np.ndarray:
    """Encode texts as one symbol stream, wrapping each in ``order - 1`` start markers and one end marker."""
    words, counts = split_words(texts)
    words = words.cast(pa.binary())
    offsets = counts_to_offsets(counts)
    is_repeat = np.zeros(len(words) + 1, bool)
    is_repeat[1:-1] = pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    is_repeat[offsets] = False
    positions = np.arange(len(words))
    repeats = positions - np.maximum.accumulate(np.where(is_repeat[:-1], 0, positions))
    prefixes = pa.array([bytes([b]) for b in b" " + REPEAT_MARKERS]).take(
        np.minimum(repeats, len(REPEAT_MARKERS))
    )
    encoded_words = pc.binary_join_element_wise(
        prefixes, pc.if_else(is_repeat[:-1], b"", words), b""
    )
    bodies = pc.binary_join(pa.ListArray.from_arrays(offsets, encoded_words), b"")
    encoded_texts = pc.binary_join_element_wise(
        bytes([START] * (order - 1)), bodies, bytes([END]), b""
    )
    return np.frombuffer(
        b"".join(encoded_texts.to_numpy(zero_copy_only=False)), np.uint8
    )


def iter_ngram_batches(stream: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield bounded batches of the n-grams ending at each predicted symbol, in stream order."""
    padded = np.concatenate([np.zeros(7, np.uint8), stream])
    # Zero-copy view of the eight bytes ending at each symbol as a big-endian integer; the low bytes hold the n-gram.
    int64_view = np.ndarray(len(stream), ">i8", padded, strides=(1,))
    for start in range(0, len(stream), _WINDOW_SIZE):
        window = slice(start, start + _WINDOW_SIZE)
        yield ngram_suffixes(
            int64_view[window].astype(np.int64)[stream[window] != START], order
        )


def ngram_suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate each encoded n-gram to its last ``order`` symbols."""
    return ngrams & (256**order - 1) | 256**order


def count_predicted_symbols(stream: np.ndarray, order: int) -> np.ndarray:
    """Count the predicted symbols in each text, including its end marker."""
    return np.diff(np.flatnonzero(stream == END), prepend=-1) - (order - 1)
