"""Exact removal effects for Markov chains of any size, using block state elimination on Spark.

Transitions are kept in a DataFrame. Each round eliminates one block of states by adding, for every
route into and out of it, a direct transition with the total probability of passing through it.
Low-traffic channels are eliminated first to keep the matrix sparse. After the last block, ``chance``
holds the expected number of visits, with no limit on path length and no iterative solver whose
convergence could stall on cycles. A task holds at most four tiles, where a tile is the submatrix of
transitions from one block to another.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelfit.functions.sql import column_map, literal, aliased_columns
from funnelfit.plans.staging import materialize

START = "(start)"
CONVERSION = "(conversion)"
END = "(end)"

BLOCK_STATES = 1024

_TILE_CELLS = 2**22
_STEP_KEY = ["draw", "from_state", "to_state", "from_block", "to_block"]
_STEP_SCHEMA = "draw int, from_state string, to_state string, from_block int, to_block int, chance double"


def removal_effects(
    weights: DataFrame, counts: DataFrame, n_states: int, draws: int
) -> DataFrame:
    """Compute the ``removal_effect`` for each ``draw`` and ``channel``.

    The effect is the probability that a converting path visits the channel, or null if no path
    converts. ``weights`` has one ``weight`` per ``draw``, ``from_state`` and ``to_state``,
    proportional to the transition probability. ``counts`` has the outgoing ``transitions`` of
    roughly ``n_states`` states and only determines the elimination order.
    """
    last = max(1, math.ceil(n_states / BLOCK_STATES)) - 1
    parallelism = weights.sparkSession.sparkContext.defaultParallelism
    max_draws_per_batch = max(1, _TILE_CELLS // (min(n_states, BLOCK_STATES) + 3) ** 2)
    n_batches = max(min(draws, parallelism), math.ceil(draws / max_draws_per_batch))

    def apply_per_tile(
        rows: DataFrame, func: Callable, schema: str, *tile_cols: str
    ) -> DataFrame:
        keys = ["batch", *tile_cols]
        n_groups = n_batches * (last + 1) ** len(tile_cols)
        rows = rows.selectExpr("*", f"draw % {n_batches} AS batch")
        partitioned = rows.repartition(
            max(min(n_groups, parallelism), n_groups // 16), *keys
        )
        return partitioned.groupBy(*keys).applyInArrow(func, schema)

    prob_expr = "weight / sum(weight) OVER (PARTITION BY from_state, draw) AS chance"
    transitions = _assign_blocks(
        weights.selectExpr("draw", "from_state", "to_state", prob_expr), counts, last
    )
    for block in range(last):
        transitions = _eliminate_block(
            materialize(transitions, "chain-steps"), block, last, apply_per_tile
        )
    # Replicate the last block's internal transitions to every block; assign the rest to their lower block.
    min_block = "least(from_block, to_block)"
    block_expr = f"explode(sequence(IF({min_block} = {last}, 0, {min_block}), {min_block})) AS block"
    schema = "draw int, channel string, removal_effect double"
    return apply_per_tile(
        transitions.selectExpr("*", block_expr), _block_removal_effects, schema, "block"
    )


def _assign_blocks(transitions: DataFrame, counts: DataFrame, last: int) -> DataFrame:
    """Add ``from_block`` and ``to_block`` to each transition.

    The last block holds the highest-traffic channels, the start state and the absorbing states.
    """
    if not last:
        return transitions.withColumns(column_map(from_block="0", to_block="0"))
    states_by_traffic = (
        counts.where(f"from_state != {literal(START)}")
        .groupBy("from_state")
        .agg(*aliased_columns(traffic="sum(transitions)"))
        .repartitionByRange(last + 1, "traffic", "from_state")
        .selectExpr("from_state", "spark_partition_id() AS from_block")
    )
    state_blocks = materialize(states_by_traffic, "state-blocks")
    return (
        transitions.join(state_blocks, "from_state", "left")
        .join(state_blocks.toDF("to_state", "to_block"), "to_state", "left")
        .fillna(last, ["from_block", "to_block"])
    )


def _eliminate_block(
    transitions: DataFrame, block: int, last: int, apply_per_tile: Callable
) -> DataFrame:
    """Add all indirect transitions through ``block`` and drop tiles that are no longer needed."""

    def compute_exit_transitions(key: tuple, rows: pa.Table) -> pa.Table:
        """Compute outgoing transitions that first take one or more steps within the block."""
        internal, outgoing = _split_by_leg(rows)
        draws = internal["draw"].unique()
        states = _distinct_states(internal)
        targets = outgoing["to_state"].unique()
        one_step = _dense(internal, draws, states, states)
        probs = _expected_visits(one_step) @ (
            one_step @ _dense(outgoing, draws, states, targets)
        )
        return _to_sparse_table(probs, draws, states, targets, block, key[1].as_py())

    def multiply_tiles(key: tuple, rows: pa.Table) -> pa.Table:
        incoming, outgoing = _split_by_leg(rows)
        outgoing = outgoing.filter(
            pc.is_in(outgoing["from_state"], incoming["to_state"].unique())
        )
        incoming = incoming.filter(
            pc.is_in(incoming["to_state"], via := outgoing["from_state"].unique())
        )
        draws = incoming["draw"].unique()
        sources = incoming["from_state"].unique()
        targets = outgoing["to_state"].unique()
        probs = _dense(incoming, draws, sources, via) @ _dense(
            outgoing, draws, via, targets
        )
        return _to_sparse_table(
            probs, draws, sources, targets, key[1].as_py(), key[2].as_py()
        )

    def required_tile_predicate(source: str, target: str) -> str:
        return f"{source} = {target} OR greatest({source}, {target}) > {block}"

    def union_legs(first: DataFrame, second: DataFrame) -> DataFrame:
        second = second.selectExpr("*", "false AS is_first")
        return first.selectExpr("*", "true AS is_first").unionByName(second)

    all_blocks_expr = f"explode(sequence(0, {last}))"
    incoming, outgoing = transitions.where(f"to_block = {block}"), transitions.where(
        f"from_block = {block}"
    )
    internal = outgoing.where(f"to_block = {block}").selectExpr(
        "*", f"{all_blocks_expr} AS j"
    )
    tile_pairs = union_legs(internal, outgoing.selectExpr("*", "to_block AS j"))
    outgoing = outgoing.unionByName(
        apply_per_tile(tile_pairs, compute_exit_transitions, _STEP_SCHEMA, "j")
    )
    tile_pairs = union_legs(
        incoming.selectExpr("*", "from_block AS i", f"{all_blocks_expr} AS j"),
        outgoing.selectExpr("*", f"{all_blocks_expr} AS i", "to_block AS j"),
    )
    return (
        apply_per_tile(
            tile_pairs.where(required_tile_predicate("i", "j")),
            multiply_tiles,
            _STEP_SCHEMA,
            "i",
            "j",
        )
        .unionByName(
            transitions.where(required_tile_predicate("from_block", "to_block"))
        )
        .groupBy(*_STEP_KEY)
        .agg(*aliased_columns(chance="sum(chance)"))
    )


def _block_removal_effects(key: tuple, rows: pa.Table) -> pa.Table:
    """Compute removal effects for one block's channels by eliminating the last block.

    A channel's hitting probability is its expected visits from the start state divided by its
    expected visits from itself.
    """
    last = pc.max(rows["to_block"])
    draws = rows["draw"].unique()
    state_arrays = [pa.array([START, CONVERSION])]
    for side in ("from", "to"):
        state_arrays.append(
            rows.filter(pc.field(f"{side}_block") == last)[f"{side}_state"].unique()
        )
    last_states = pa.concat_arrays(state_arrays).unique()
    is_block_channel = (pc.field("from_block") == key[1]) & (
        pc.field("from_state") != START
    )
    channels = rows.filter(is_block_channel)["from_state"].unique()

    visits = _expected_visits(_dense(rows, draws, last_states, last_states))
    outgoing = _dense(rows, draws, last_states, channels)
    visits_from_channel = _dense(rows, draws, channels, last_states) @ visits
    revisits = np.einsum("dcc->dc", _dense(rows, draws, channels, channels))
    revisits = revisits + np.einsum("dch,dhc->dc", visits_from_channel, outgoing)
    hitting_prob = np.einsum("dh,dhc->dc", visits[:, 0], outgoing) / (1 + revisits)
    conversion_prob = np.where(visits[:, 0, 1] > 0, visits[:, 0, 1], np.nan)
    effects = hitting_prob * visits_from_channel[:, :, 1] / conversion_prob[:, None]
    draw_idx, channel_idx = np.indices(effects.shape).reshape(2, -1)
    effects = pa.array(effects.ravel(), from_pandas=True)
    return pa.table(
        {
            "draw": draws.take(draw_idx),
            "channel": channels.take(channel_idx),
            "removal_effect": effects,
        }
    )


def _expected_visits(probs: np.ndarray) -> np.ndarray:
    """Compute the expected visits within a tile (the fundamental matrix).

    Inverting the transpose needs no pivoting, so zeros stay exact.
    """
    return np.linalg.inv((np.eye(probs.shape[1]) - probs).mT).mT


def _split_by_leg(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    return rows.filter(pc.field("is_first")), rows.filter(~pc.field("is_first"))


def _distinct_states(rows: pa.Table) -> pa.Array:
    return pa.concat_arrays(
        [rows["from_state"].unique(), rows["to_state"].unique()]
    ).unique()


def _dense(rows: pa.Table, *axes: pa.Array) -> np.ndarray:
    """Sum ``chance`` into a dense (draw, source, target) array, ignoring rows outside ``axes``."""
    indices = (pc.index_in(rows[column], axis) for column, axis in zip(_STEP_KEY, axes))
    indices = np.array([idx.fill_null(-1).to_numpy() for idx in indices])
    probs = np.zeros([len(axis) for axis in axes])
    valid_mask = (indices >= 0).all(axis=0)
    np.add.at(
        probs, tuple(indices[:, valid_mask]), rows["chance"].to_numpy()[valid_mask]
    )
    return probs


def _to_sparse_table(
    probs: np.ndarray,
    draws: pa.Array,
    sources: pa.Array,
    targets: pa.Array,
    *block_ids: int,
) -> pa.Table:
    indices = np.nonzero(probs > 0)
    labels = [axis.take(idx) for axis, idx in zip((draws, sources, targets), indices)]
    block_columns = [np.full(len(indices[0]), block, np.int32) for block in block_ids]
    return pa.table([*labels, *block_columns, probs[indices]], [*_STEP_KEY, "chance"])
