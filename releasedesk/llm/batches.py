"""Arrow helpers for operators that process text on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_ranges(
    texts: pa.Array, target_bytes: int, row_cost: int = 64
) -> Iterator[tuple[int, int]]:
    """Group non-null texts into index ranges of about ``target_bytes``. An oversized text ends its range unsplit."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + row_cost
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(texts)])


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices that each contain about ``target_bytes`` of ``text``."""
    for batch in batches:
        for start, end in text_ranges(batch["text"], target_bytes):
            yield batch[start:end]
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    return words.filter(is_non_empty), np.bincount(text_indices, minlength=len(texts))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
