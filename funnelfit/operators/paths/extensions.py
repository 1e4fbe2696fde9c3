"""Support counting for one-channel pattern extensions, without materializing projections."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

STEPS_PER_BLOCK = 250_000


def count_extensions(
    paths: DataFrame, patterns: Sequence[str], channels: Sequence[str]
) -> DataFrame:
    """Count ``paths`` and ``conversions`` per partition for each one-channel pattern extension.

    Each input row has those two counts and its channel sequence in ``rest``. Sequences, patterns
    and channels are all encoded as strings such as ``<SEO><Email>``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern_ids = {p: i for i, p in enumerate(patterns)}
        prefix_index = _build_prefix_index(patterns, channels)
        totals = np.zeros((len(patterns), len(channels), 2))
        for block in _blocks(batches):
            starts, suffix_offsets, weights = _positions(block, channels)
            stack = [("", starts)]
            while stack:
                prefix, offsets = stack.pop()
                next_offsets = suffix_offsets.take(offsets, 0)
                if prefix in pattern_ids:
                    totals[pattern_ids[prefix]] += (next_offsets > 0).T @ weights.take(
                        offsets, 0
                    )
                for c in prefix_index.get(prefix, ()):
                    if len(matches := next_offsets[:, c][next_offsets[:, c] > 0]):
                        stack.append((prefix + channels[c], matches))
        nonzero_idx = totals[..., 0].nonzero()
        extensions = pa.array(
            [patterns[i] + channels[c] for i, c in zip(*nonzero_idx)], pa.string()
        )
        yield pa.record_batch(
            [extensions, *totals[nonzero_idx].T.astype(np.int64)],
            ["pattern", *count_cols],
        )

    count_cols = "paths", "conversions"
    schema = "pattern string, paths bigint, conversions bigint"
    return paths.select("rest", *count_cols).mapInArrow(count_partition, schema)


def _build_prefix_index(
    patterns: Sequence[str], channels: Sequence[str]
) -> dict[str, set[int]]:
    """Map each pattern prefix to the indices of the channels that extend it."""
    prefix_index: dict[str, set[int]] = {}
    for pattern in patterns:
        while pattern:
            pattern, _, last_token = pattern.rpartition("<")
            prefix_index.setdefault(pattern, set()).add(
                channels.index(f"<{last_token}")
            )
    return prefix_index


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of roughly ``STEPS_PER_BLOCK`` steps without splitting a path."""
    for batch in batches:
        block_ids = (
            pc.count_substring(batch["rest"], ">").to_numpy().cumsum()
            // STEPS_PER_BLOCK
        )
        for _, offset, size in zip(
            *np.unique(block_ids, return_index=True, return_counts=True)
        ):
            yield batch.slice(offset, size)


def _positions(
    block: pa.RecordBatch, channels: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Flatten the paths and return their start offsets and two lookup tables indexed by offset.

    The first table holds the offset just past each channel's next occurrence in the same path, or
    0 if there is none. The second holds that path's ``paths`` and ``conversions`` counts.
    """
    # The empty string after a path's last step acts as its end-of-path sentinel.
    tokens = pc.split_pattern(block["rest"], ">")
    sizes = tokens.value_lengths().to_numpy()
    channel_tokens = pa.array([name[:-1] for name in channels])
    codes = pc.index_in(tokens.flatten(), channel_tokens).fill_null(-1).to_numpy()
    offsets = np.arange(len(codes))
    ends = np.repeat(sizes.cumsum() - 1, sizes)
    suffix_offsets = np.empty((len(codes), len(channels)), np.int32)
    for c in range(len(channels)):
        next_match = np.minimum.accumulate(np.where(codes == c, offsets, ends)[::-1])[
            ::-1
        ]
        suffix_offsets[:, c] = np.where(next_match < ends, next_match + 1, 0)
    counts = np.column_stack([block["paths"], block["conversions"]]).astype(float)
    return sizes.cumsum() - sizes, suffix_offsets, counts.repeat(sizes, 0)
