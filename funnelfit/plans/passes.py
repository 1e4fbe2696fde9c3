"""Multi-pass aggregation over a cached table, where each pass returns only a few sums."""

from __future__ import annotations

import copy
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelfit.functions.sql import aliased_columns

# Small enough for the arrays derived from a block to fit in the CPU cache.
ROWS_PER_BLOCK = 2500

# Above this many tasks, partial sums are merged on the executors before being collected.
MOST_TASKS_COLLECTED = 64

PackFn = Callable[[pa.RecordBatch], Any]
KeyedVectors = Iterable[tuple[int, np.ndarray]]
SummandsFn = Callable[[Iterator[Any]], KeyedVectors]


def pack_batches(
    batches: Iterable[pa.RecordBatch],
    pack_fn: PackFn,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> Iterator[Any]:
    """Pack Arrow batches into blocks of at most ``rows_per_block`` rows."""
    for batch in batches:
        for offset in range(0, batch.num_rows, rows_per_block):
            yield pack_fn(batch.slice(offset, rows_per_block))


def sum_vectors_by_key(rows: DataFrame, summands_fn: SummandsFn) -> DataFrame:
    """Sum by key the vectors that ``summands_fn`` yields from each partition's Arrow batches.

    Returns ``key`` and ``vector`` columns. Each vector element is aggregated separately, so a key
    emitted by every task does not become a hot key.
    """
    vector_expr = "sort_array(collect_list(struct(place, value))).value"
    return (
        _merge_partial_sums(_partial_sums(rows, summands_fn))
        .groupBy("key")
        .agg(*aliased_columns(vector=vector_expr))
    )


def iter_keyed_vectors(batches: Iterable[pa.RecordBatch]) -> KeyedVectors:
    """Yield ``(key, vector)`` pairs from Arrow batches of ``sum_vectors_by_key`` output."""
    for batch in batches:
        for key, vector in zip(batch["key"].to_pylist(), batch["vector"]):
            yield key, vector.values.to_numpy().copy()


def _partial_sums(rows: DataFrame, summands_fn: SummandsFn) -> DataFrame:
    """Sum vectors by key within each partition, returning one row per vector element."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for key, vector in summands_fn(batches):
            sums[key] = sums.get(key, 0.0) + vector
        for key, vector in sums.items():
            size = len(vector)
            yield pa.record_batch(
                {"key": np.full(size, key), "place": np.arange(size), "value": vector}
            )

    return rows.mapInArrow(sum_partition, "key bigint, place bigint, value double")


def _merge_partial_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("key", "place").agg(*aliased_columns(value="sum(value)"))


class CachedBlocks:
    """Rows packed once into blocks of NumPy arrays and cached on the executors.

    Each pass reads the prebuilt arrays instead of converting the rows again. The cache keeps its
    lineage, so blocks are recomputed if an executor is lost.
    """

    def __init__(
        self,
        rows: DataFrame,
        pack_fn: PackFn,
        max_partitions: int,
        rows_per_block: int = ROWS_PER_BLOCK,
        second_pack: PackFn | None = None,
    ):
        """``max_partitions`` is an upper bound on the number of partitions in ``rows``."""
        pack_fns = {"block": pack_fn} | ({"second": second_pack} if second_pack else {})

        def serialize_block(batch: pa.RecordBatch) -> pa.RecordBatch:
            payloads = [
                [pickle.dumps(f(batch), pickle.HIGHEST_PROTOCOL)]
                for f in pack_fns.values()
            ]
            return pa.record_batch(payloads, list(pack_fns))

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return pack_batches(batches, serialize_block, rows_per_block)

        self._tasks = max_partitions
        self._cache = rows.mapInArrow(
            serialize_partition, ", ".join(f"{name} binary" for name in pack_fns)
        ).persist()
        self._blocks = self._cache.select("block")

    def second(self) -> CachedBlocks:
        """Return a view of the blocks built by ``second_pack``. Each view reads only its own blocks."""
        view = copy.copy(self)
        view._blocks = self._cache.select("second")
        return view

    def total(
        self, summands_fn: SummandsFn, finalize_fn: SummandsFn | None = None
    ) -> dict[int, np.ndarray]:
        """Sum by key the vectors that ``summands_fn`` yields from each partition's blocks.

        For high-cardinality keys, pass ``finalize_fn`` to reduce the per-key sums to vectors for a
        few keys. It runs on the executors, and only the sums of its output are collected.
        """

        def compute_summands(batches: Iterator[pa.RecordBatch]) -> KeyedVectors:
            payloads = (payload for batch in batches for payload in batch.column(0))
            return summands_fn(
                pickle.loads(payload.as_buffer()) for payload in payloads
            )

        if finalize_fn:
            sums_df = sum_vectors_by_key(self._blocks, compute_summands)
            partial_sums_df = _partial_sums(
                sums_df, lambda batches: finalize_fn(iter_keyed_vectors(batches))
            )
        else:
            partial_sums_df = _partial_sums(self._blocks, compute_summands)
        if self._tasks > MOST_TASKS_COLLECTED:
            partial_sums_df = _merge_partial_sums(partial_sums_df)
        key_groups = partial_sums_df.toArrow().to_pandas().groupby("key")
        return {
            int(key): np.bincount(group["place"], group["value"])
            for key, group in key_groups
        }

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._cache.unpersist()
