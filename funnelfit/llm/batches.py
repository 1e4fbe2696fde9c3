"""Array helpers for the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def split_by_size(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Consecutive index ranges whose sizes, without the last of each, sum to under ``most``."""
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    return list(
        pairwise([*np.flatnonzero(run_start_mask(before // most)).tolist(), len(sizes)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows to about ``most_bytes`` of text, which bounds working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_size(sizes, most_bytes):
            yield batch.slice(start, end - start)


def to_utf8_bytes(strings: pa.Array) -> list[bytes]:
    """Arrow strings as bytes, without decoding them."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All members of some integer ranges, each with the number of its range first."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return (
        owners,
        np.arange(len(owners)) + (starts - np.cumsum(counts) + counts)[owners],
    )


def to_int_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """One or more NumPy arrays as a column of ``array<int>``."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows, dtype=np.int32))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(words)), np.uint64, len(words)
    )
