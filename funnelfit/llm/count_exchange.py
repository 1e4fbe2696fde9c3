"""Aggregate hashed key counts across the corpus and return the totals to each key's senders.

Shuffling one row per key would move many times the corpus size. Instead, each sender packs its
distinct 64-bit keys and their local counts into one request block per hash range. Each range sums
its counts and returns the totals in request order, so responses do not need to include keys.

A sender partitions its keys at most ``FAN_OUT`` ways, which keeps blocks large at any corpus size.
When more ranges are needed, blocks pass through intermediate relay levels. Each relay merges the
blocks of about ``FAN_OUT`` senders, repartitions them, and later forwards the totals back. This
bounds the fan-in for a hot key to that many blocks, and the number of rows shuffled at each level
is proportional to the corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from funnelfit.llm.batches import run_start_mask

FAN_OUT = 1024

_BLOCK_SCHEMA = "sender bigint, hash_range bigint, small binary, large binary"
QUESTION_SCHEMA = f"{_BLOCK_SCHEMA}, keys binary"
_ANSWER_SCHEMA = f"{_BLOCK_SCHEMA}, n_counted bigint"
_GROUPS_PER_TASK = 4
_LARGE = 255


class KeyRuns:
    """Hashed keys grouped into runs of equal values by a stable ascending sort."""

    def __init__(self, keys: np.ndarray) -> None:
        # Sorting keys with their index packed into the low bits is much faster than argsort, and
        # leaves the input to the exact sort almost fully ordered.
        mask = np.uint64(2 ** len(keys).bit_length() - 1)
        approx_order = (
            np.sort(keys & ~mask | np.arange(len(keys), dtype=np.uint64)) & mask
        ).view(np.int64)
        exact_order = np.argsort(presorted_keys := keys[approx_order], kind="stable")
        self._order = approx_order[exact_order]
        sorted_keys = presorted_keys[exact_order]
        self._is_first = run_start_mask(sorted_keys)
        self._firsts = np.flatnonzero(self._is_first)
        self.distinct = sorted_keys[self._firsts]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the values for each distinct key."""
        return np.add.reduceat(values[self._order], self._firsts, dtype=np.int64)

    def spread(self, totals: np.ndarray) -> np.ndarray:
        """Scatter each distinct key's value to all of that key's original positions."""
        return self._unsorted(
            totals.repeat(np.diff(self._firsts, append=len(self._order)))
        )

    def counts_within(self, lengths: np.ndarray) -> np.ndarray:
        """Count each position's key within its own segment, given consecutive segment lengths."""
        segment_ids = np.arange(len(lengths), dtype=np.int32).repeat(lengths)[
            self._order
        ]
        run_starts = np.flatnonzero(self._is_first | run_start_mask(segment_ids))
        run_lengths = np.diff(run_starts, append=len(segment_ids))
        return self._unsorted(run_lengths.repeat(run_lengths))

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        result = np.empty_like(values)
        result[self._order] = values
        return result


@dataclass(frozen=True)
class Exchange:
    """A multi-level shuffle in which each level partitions the keys ``fan_out`` ways."""

    fan_out: int
    levels: int

    @staticmethod
    def over(num_ranges: int) -> Exchange:
        """Cover at least ``num_ranges`` hash ranges, minimising levels first and then fan-out."""
        levels = next(n for n in count(1) if FAN_OUT**n >= num_ranges)
        return Exchange(next(n for n in count(1) if n**levels >= num_ranges), levels)

    def ask(
        self, sender: int, keys: KeyRuns, counts: np.ndarray, level: int = 1
    ) -> pa.Table:
        """Build a sender's ``QUESTION_SCHEMA`` request rows from one count per key position."""
        hash_ranges = ((keys.distinct >> 32) * self.fan_out**level >> 32).view(np.int64)
        bounds = np.append(
            np.flatnonzero(run_start_mask(hash_ranges)), len(hash_ranges)
        )
        return pa.table(
            {
                "sender": np.full(len(bounds) - 1, sender),
                "hash_range": hash_ranges[bounds[:-1]],
                **_pack_counts(keys.sums(counts), bounds),
                "keys": _blocks(keys.distinct, bounds),
            }
        )

    def answered(self, requests: DataFrame, level: int = 1) -> DataFrame:
        """Return one response per request block.

        The ``n_counted`` column sums to the number of distinct keys with a non-zero total.
        """

        def aggregate_counts(blocks: pa.Table) -> pa.Table:
            keys = _unpack_keys(blocks)
            totals = keys.sums(_unpack_counts(blocks))
            return _build_responses(
                blocks, keys.spread(totals), np.count_nonzero(totals)
            )

        def relay_requests(blocks: pa.Table) -> pa.Table:
            node = blocks["node"][0].as_py()
            return self.ask(
                node, _unpack_keys(blocks), _unpack_counts(blocks), level + 1
            )

        def relay_responses(blocks: pa.Table, answers: pa.Table) -> pa.Table:
            totals = unpack_totals(_unpack_keys(blocks), answers)
            return _build_responses(
                blocks, totals, pc.sum(answers["n_counted"]).as_py()
            )

        def group_by_node(blocks: DataFrame, node_expr: str) -> GroupedData:
            num_partitions = choose_num_partitions(blocks, self.fan_out**self.levels)
            return partition_and_group(
                blocks.selectExpr("*", f"{node_expr} AS node"),
                "node",
                num_partitions,
                "node",
            )

        num_salts = self.fan_out ** (self.levels - level)
        grouped = group_by_node(
            requests, f"hash_range * {num_salts} + pmod(xxhash64(sender), {num_salts})"
        )
        if level == self.levels:
            return grouped.applyInArrow(aggregate_counts, _ANSWER_SCHEMA)
        responses = self.answered(
            grouped.applyInArrow(relay_requests, QUESTION_SCHEMA), level + 1
        )
        return grouped.cogroup(group_by_node(responses, "sender")).applyInArrow(
            relay_responses, _ANSWER_SCHEMA
        )


def unpack_totals(keys: KeyRuns, answers: pa.Table) -> np.ndarray:
    """Decode all responses to one sender into a total for each original key position."""
    return keys.spread(_unpack_counts(answers.sort_by("hash_range")))


def choose_num_partitions(rows: DataFrame, num_groups: int) -> int:
    """Choose enough partitions to use all cores and keep only a few groups in each partition."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(min(num_cores, num_groups), num_groups // _GROUPS_PER_TASK)


def partition_and_group(
    rows: DataFrame, partition_expr: str, num_partitions: int, key: str
) -> GroupedData:
    """Repartition using the SQL ``partition_expr`` as the partition id, then group by ``key``."""
    partitioned = rows.selectExpr(
        "*", f"int({partition_expr}) AS task"
    ).repartitionById(max(num_partitions, 1), "task")
    return partitioned.groupBy("task", key)


def _unpack_keys(blocks: pa.Table) -> KeyRuns:
    return KeyRuns(_concat_blocks(blocks["keys"], np.uint64))


def _build_responses(blocks: pa.Table, totals: np.ndarray, n_counted: int) -> pa.Table:
    """Pack each block's totals into a response row. Only the first row carries ``n_counted``."""
    bounds = np.append(0, np.cumsum(pc.binary_length(blocks["small"])))
    return pa.table(
        {
            "sender": blocks["sender"],
            "hash_range": blocks["hash_range"],
            **_pack_counts(totals, bounds),
            "n_counted": n_counted * (np.arange(len(blocks)) == 0),
        }
    )


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Encode counts as one byte each, storing the rare large values in an overflow column."""
    large_indices = np.flatnonzero(counts >= _LARGE)
    return {
        "small": _blocks(np.minimum(counts, _LARGE).astype(np.uint8), bounds),
        "large": _blocks(counts[large_indices], np.searchsorted(large_indices, bounds)),
    }


def _unpack_counts(blocks: pa.Table) -> np.ndarray:
    counts = _concat_blocks(blocks["small"], np.uint8).astype(np.int64)
    counts[counts == _LARGE] = _concat_blocks(blocks["large"], np.int64)
    return counts


def _blocks(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _concat_blocks(blocks: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blocks.to_numpy(zero_copy_only=False)), dtype)
