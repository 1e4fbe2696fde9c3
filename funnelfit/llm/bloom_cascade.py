"""Bloom filter cascade for exact membership within a known universe, at a few bytes per listed key.

The first filter contains the listed keys. The second contains the first filter's false positives in
the universe, the third the listed keys that match the second, and so on until none remain. A key is
listed if it matches an odd number of consecutive filters (Larisch et al., 2017, "CRLite").
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelfit.functions.hashing import splitmix64_mix
from funnelfit.plans.staging import materialize

# The size is capped because the cascade is broadcast to the tasks that probe it.
MAX_CASCADE_BYTES = 128 * 2**20

_KEY_COLUMNS = ["high", "low"]
# One hash function per later level would minimize size, but each extra level costs a data pass.
_MIN_HASHES = 5


def hashed_key(key_expr: str) -> str:
    """Return a SQL expression for the 128-bit hash of a key."""
    return f"struct(xxhash64({key_expr}) AS high, xxhash64(1, {key_expr}) AS low)"


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter defined by its bit array and hash function seeds."""

    bits: np.ndarray
    seeds: range

    def passing(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the indices of the keys whose bits are all set."""
        indices = np.arange(len(high))
        for seed in self.seeds:
            cells, masks = _cells(high[indices], low[indices], seed, len(self.bits))
            indices = indices[self.bits[cells] & masks != 0]
        return indices


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters. Lookups are exact only within the universe it was built for."""

    levels: tuple[BloomFilter, ...]

    def holds(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return a mask indicating whether each key is listed."""
        is_listed = np.zeros(len(high), bool)
        indices = np.arange(len(high))
        for level in self.levels:
            indices = indices[level.passing(high[indices], low[indices])]
            is_listed[indices] ^= True
        return is_listed

    def mark_listed(self, df: DataFrame) -> DataFrame:
        """Replace the hashed ``keys`` array with a ``listed`` flag, true if any key is listed."""
        broadcast_levels = df.sparkSession.sparkContext.broadcast(
            list(map(vars, self.levels))
        )

        def mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cascade = BloomCascade(
                tuple(BloomFilter(**level) for level in broadcast_levels.value)
            )
            for batch in batches:
                key_columns = batch["keys"].flatten().flatten()
                key_matches = cascade.holds(
                    *(column.to_numpy() for column in key_columns)
                )
                row_indices = np.arange(len(batch)).repeat(
                    batch["keys"].value_lengths().to_numpy()
                )
                is_listed = (
                    np.bincount(row_indices[key_matches], minlength=len(batch)) > 0
                )
                yield batch.drop_columns("keys").append_column(
                    "listed", pa.array(is_listed)
                )

        return df.mapInArrow(
            mark_batches, f"{df.drop('keys').schema.toDDL()}, listed boolean"
        )


def build_cascade(
    listed_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade | None:
    """Build a cascade from two tables of hashed keys. Return None if it would exceed ``max_bytes``.

    Duplicate keys are allowed. The universe is scanned, but only its keys that match the first
    filter are shuffled, and only the filter bits are collected to the driver.
    """
    levels = []
    included_df = materialize(listed_df.distinct(), "listed-keys")
    excluded_df = universe_df
    while n_keys := included_df.count():
        n_hashes = max(
            _MIN_HASHES, math.ceil(math.log2(1 + excluded_df.count() / n_keys))
        )
        n_cells = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        if 8 * n_cells + sum(level.bits.nbytes for level in levels) > max_bytes:
            return None
        first_seed = levels[-1].seeds.stop if levels else 0
        levels.append(
            _build_bloom_filter(
                included_df, n_cells, range(first_seed, first_seed + n_hashes)
            )
        )
        false_positives_df = _apply_bloom_filter(excluded_df, levels[-1])
        if excluded_df is universe_df:
            false_positives_df = false_positives_df.distinct().join(
                included_df, _KEY_COLUMNS, "anti"
            )
        included_df, excluded_df = (
            materialize(false_positives_df, "false-positives"),
            included_df,
        )
    return BloomCascade(tuple(levels))


def _cells(
    high: np.ndarray, low: np.ndarray, seed: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each key to the index of a 64-bit filter cell and a single-bit mask within it."""
    hashes = splitmix64_mix(
        high.view(np.uint64) ^ splitmix64_mix(low.view(np.uint64) + seed)
    )
    return ((hashes >> 6) % n_cells).view(np.int64), (
        np.uint64(1) << (hashes & 63)
    ).view(np.int64)


def _get_key_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch[column].to_numpy() for column in _KEY_COLUMNS]


def _build_bloom_filter(keys_df: DataFrame, n_cells: int, seeds: range) -> BloomFilter:
    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in seeds:
                yield pa.record_batch(
                    [*_cells(*_get_key_arrays(batch), seed, n_cells)], ["cell", "mask"]
                )

    masks_df = keys_df.mapInArrow(compute_bit_masks, "cell bigint, mask bigint")
    cells = masks_df.groupBy("cell").agg(F.bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(n_cells, np.int64)
    bits[cells["cell"].to_numpy()] = cells["mask"].to_numpy()
    return BloomFilter(bits, seeds)


def _apply_bloom_filter(keys_df: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    broadcast_filter = keys_df.sparkSession.sparkContext.broadcast(vars(bloom_filter))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_filter = BloomFilter(**broadcast_filter.value)
        return (
            batch.take(local_filter.passing(*_get_key_arrays(batch)))
            for batch in batches
        )

    return keys_df.mapInArrow(probe, "high bigint, low bigint")
