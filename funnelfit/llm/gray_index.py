"""Hamming-distance self-join of 64-bit fingerprints, using a hierarchical index in Gray order.

Adjacent fingerprints in Gray order share most of their leading bits. The index stores each shared
bit once, in the highest node whose fingerprints all agree on it. A search accumulates the Hamming
distance as it descends and prunes any subtree that exceeds the limit. Based on Tang et al. (2015),
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce".
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelfit.functions.sql import aliased_columns
from funnelfit.llm.batches import run_start_mask
from funnelfit.llm.components import contract_to_stars
from funnelfit.plans.staging import materialize

MIN_BLOCK_SIZE = 4096
MAX_BLOCKS = 2**20

GRAY_RANK = (
    "aggregate(array(1, 2, 4, 8, 16, 32), {}, (r, n) -> r ^ shiftrightunsigned(r, n))"
)

_FANOUT = 4
_PROBE_BATCH_SIZE = 1024


class GrayIndex:
    """A tree index over Gray-ordered entries, each a bit pattern and a mask of bits to compare."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None) -> None:
        masks = np.full(len(patterns), -1) if masks is None else masks
        self._levels = []
        while len(patterns) > 1:
            group_starts = np.arange(0, len(patterns), _FANOUT)
            shared_ones = np.bitwise_and.reduceat(patterns & masks, group_starts)
            shared_bits = shared_ones | np.bitwise_and.reduceat(
                ~patterns & masks, group_starts
            )
            self._levels.append(
                (patterns, masks & ~shared_bits.repeat(_FANOUT)[: len(masks)])
            )
            patterns, masks = shared_ones, shared_bits
        self._levels.append((patterns, masks))

    def search(
        self, probes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probes, entry indices) for all pairs within ``max_distance``."""
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            active = probes[start : start + _PROBE_BATCH_SIZE]
            nodes = np.zeros(len(active), np.intp)
            distances = np.zeros(len(active), np.uint8)
            for patterns, masks in reversed(self._levels):
                children = nodes[:, None] * _FANOUT + np.arange(_FANOUT)
                diff_bits = active[:, None] ^ patterns.take(children, mode="clip")
                diff_bits &= masks.take(children, mode="clip")
                totals = distances[:, None] + np.bitwise_count(
                    diff_bits.view(np.uint64)
                )
                matches = np.flatnonzero(
                    (totals <= max_distance) & (children < len(patterns))
                )
                active = active[matches // _FANOUT]
                nodes = children.take(matches)
                distances = totals.take(matches)
            yield active, nodes


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, min_block_size: int = MIN_BLOCK_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``max_distance``.

    The input must have a ``fingerprint`` column and should be materialised, as it is read several
    times. Distinct fingerprints are split into blocks in Gray order. A global index routes each
    fingerprint to the blocks that may contain a match, and a local index searches each block.
    The block size scales to produce at most about ``MAX_BLOCKS`` blocks, which limits the global
    index, the only data that is broadcast, to roughly 22 MB.
    """
    block_size = max(min_block_size, math.ceil(fingerprints.count() / MAX_BLOCKS))
    blocks = materialize(_build_gray_blocks(fingerprints, block_size), "gray-blocks")
    summary = blocks.select("block", "pattern", "mask").toArrow().sort_by("block")
    block_ids, patterns, masks = (column.to_numpy() for column in summary.columns)
    global_index = GrayIndex(patterns, masks)

    def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, members in zip(batch["block"].to_pylist(), batch["members"]):
                candidates = global_index.search(
                    members.values.to_numpy(), max_distance
                )
                probes, entries = map(np.concatenate, zip(*candidates))
                keep_mask = block_ids[entries] >= block_id
                yield _group_probes_by_block(
                    block_ids[entries[keep_mask]], probes[keep_mask]
                )

    def find_block_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, block in zip(batch["probes"], batch["members"]):
                members = block.values.to_numpy()
                for matched, entries in GrayIndex(members).search(
                    probes.values.to_numpy(), max_distance
                ):
                    yield pa.record_batch(
                        [*contract_to_stars(matched, members[entries])], ["a", "b"]
                    )

    members = blocks.select("block", "members")
    routed = members.mapInArrow(route_probes, "block bigint, probes array<bigint>")
    return routed.join(members.hint("merge"), "block").mapInArrow(
        find_block_edges, "a bigint, b bigint"
    )


def _build_gray_blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Group distinct fingerprints into Gray-ordered blocks and compute each block's shared bits."""
    return (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("fingerprint", f"{GRAY_RANK.format('fingerprint')} AS rank")
        .orderBy("rank")
        .selectExpr("*", f"monotonically_increasing_id() DIV {block_size} AS block")
        .groupBy("block")
        .agg(
            *aliased_columns(
                pattern="bit_and(fingerprint)",
                mask="bit_and(fingerprint) | ~bit_or(fingerprint)",
                members="sort_array(collect_list(struct(rank, fingerprint))).fingerprint",
            )
        )
    )


def _group_probes_by_block(block_ids: np.ndarray, probes: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(block_ids, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(block_ids[order]))
    probe_lists = pa.ListArray.from_arrays(
        np.append(run_starts, len(order)).astype(np.int32), probes[order]
    )
    return pa.record_batch(
        {"block": block_ids[order][run_starts], "probes": probe_lists}
    )
