"""Attribution from a first-order Markov chain over the steps of conversion paths.

See Anderl, Becker, von Wangenheim and Schumann (2016), *Mapping the customer journey*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    inline_structs,
    column_map,
    literal,
    aliased_columns,
    named_struct,
    share_of_total,
)
from funnelfit.operators.paths.elimination import (
    CONVERSION,
    END,
    START,
    removal_effects,
)
from funnelfit.operators.paths.sequences import PURCHASE, DateRange, transform_paths
from funnelfit.plans.passes import pack_batches
from funnelfit.plans.sizing import num_shuffle_partitions, max_useful_tasks
from funnelfit.plans.staging import materialize

_LEAST_BYTES_PER_TASK = 100_000
_MAX_WEIGHTS_PER_BATCH = 2**18


def count_transitions(
    sessions: DataFrame, dates: DateRange, kpi: str = PURCHASE
) -> DataFrame:
    """How often each state follows another, from ``(start)`` to ``(conversion)`` or ``(end)``."""
    return count_step_transitions(
        transform_paths(sessions, dates, [kpi], lambda steps, _: steps)
    )


def count_step_transitions(steps: DataFrame) -> DataFrame:
    """Count transitions as in ``count_transitions``, given the path steps for a single KPI."""
    start, conversion, end = map(literal, (START, CONVERSION, END))
    transitions_expr = inline_structs(
        [
            named_struct(
                from_state="channel",
                to_state=f"IF(converts, {conversion}, coalesce(next_channel, {end}))",
            ),
            named_struct(from_state=start, to_state="IF(position = 1, channel, NULL)"),
            named_struct(from_state=start, to_state="IF(converts, next_channel, NULL)"),
        ]
    )
    return (
        steps.selectExpr(transitions_expr)
        .where("to_state IS NOT NULL")
        .groupBy("from_state", "to_state")
        .agg(*aliased_columns(transitions="count(*)"))
    )


def with_probability(transitions: DataFrame) -> DataFrame:
    """Add a ``probability`` column by normalizing transition counts within each source state."""
    return transitions.withColumns(
        column_map(probability=share_of_total("transitions", ["from_state"]))
    )


def removal_attribution(transitions: DataFrame) -> DataFrame:
    """Attribute conversions to channels in proportion to their removal effects.

    A channel's removal effect is the share of conversions lost if every transition into it ended
    the path. Scales to any number of channels, as no task has to hold the full transition matrix.
    Both metrics are null if there are no conversions.
    """
    counts, n_states, conversions, _ = _prepare_transitions(transitions)
    weights = counts.selectExpr("*", "0 AS draw", "transitions AS weight")
    return removal_effects(weights, counts, n_states, draws=1).selectExpr(
        "channel",
        "removal_effect",
        f"{conversions} * {share_of_total('removal_effect')} AS attributed_conversions",
    )


def posterior_attribution(
    transitions: DataFrame,
    draws: int = 2000,
    prior: float = 1.0,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Estimate each channel's share of the removal effects, with posterior uncertainty.

    Each channel has a Dirichlet prior with a pseudocount of ``prior`` paths that end there and
    convert at the overall rate. The posterior is also Dirichlet, so transition matrices are sampled
    directly with no burn-in, and each is solved exactly. ``share_low`` and ``share_high`` bound the
    central credible interval at ``level``. The result is empty if there are no conversions.
    """
    counts, n_states, conversions, non_conversions = _prepare_transitions(transitions)
    rate = (conversions + 1) / (conversions + non_conversions + 2)
    weights = sample_transition_weights(
        counts if conversions else counts.limit(0), draws, prior, rate, seed
    )
    tail_prob = (1 - level) / 2
    return (
        removal_effects(weights, counts, n_states, draws)
        .selectExpr("channel", f"{share_of_total('removal_effect', ['draw'])} AS share")
        .groupBy("channel")
        .agg(
            *aliased_columns(
                attributed_conversions=f"{conversions} * avg(share)",
                share_mean="avg(share)",
                share_std="stddev(share)",
                bounds=f"percentile(share, array({literal(tail_prob)}, {literal(1 - tail_prob)}))",
            )
        )
        .selectExpr(
            "* EXCEPT (bounds)", "bounds[0] AS share_low", "bounds[1] AS share_high"
        )
    )


def sample_transition_weights(
    counts: DataFrame, draws: int, prior: float, rate: float, seed: int
) -> DataFrame:
    """Sample a gamma-distributed ``weight`` for each transition and ``draw``.

    Normalizing the weights per source state gives a Dirichlet sample. Each transition seeds its own
    generator, so the draws do not depend on the partitioning.
    """

    def sample_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        params = zip(
            batch["seed"].to_numpy().view(np.uint64), batch["shape"].to_numpy()
        )
        weights = [
            np.random.default_rng(row_seed).gamma(shape, size=draws)
            for row_seed, shape in params
        ]
        row_idx, draw_idx = np.indices((len(batch), draws), np.int32).reshape(2, -1)
        states = {
            name: batch[name].take(row_idx) for name in ("from_state", "to_state")
        }
        return pa.record_batch(
            {**states, "draw": draw_idx, "weight": np.concatenate(weights)}
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_batches(
            batches, sample_batch, max(1, _MAX_WEIGHTS_PER_BATCH // draws)
        )

    pseudocounts_expr = inline_structs(
        named_struct(to_state=literal(state), shape=literal(prior * share))
        for state, share in {CONVERSION: rate, END: 1 - rate}.items()
    )
    channels = (
        counts.where(f"from_state != {literal(START)}").select("from_state").distinct()
    )
    return (
        channels.selectExpr("from_state", pseudocounts_expr)
        .union(counts.select("from_state", "to_state", "transitions"))
        .repartition(num_shuffle_partitions(counts), "from_state")
        .groupBy("from_state", "to_state")
        .agg(*aliased_columns(shape="sum(shape)"))
        .selectExpr("*", f"xxhash64({seed}, from_state, to_state) AS seed")
        .mapInArrow(
            sample_partition,
            "from_state string, to_state string, draw int, weight double",
        )
    )


def _prepare_transitions(transitions: DataFrame) -> tuple[DataFrame, int, int, int]:
    """Return materialized transitions and the state, conversion and non-conversion counts.

    Self-loops are dropped because they do not affect a path's outcome.
    """
    absorbing_states = [literal(CONVERSION), literal(END)]
    counts = transitions.where(
        f"from_state NOT IN (to_state, {', '.join(absorbing_states)})"
    )
    counts = materialize(counts, "transitions")
    counts = counts.coalesce(max_useful_tasks(counts, _LEAST_BYTES_PER_TASK))
    total_exprs = (
        f"coalesce(sum(IF(to_state = {state}, transitions, 0)), 0)"
        for state in absorbing_states
    )
    return (
        counts,
        *counts.selectExpr("count(DISTINCT from_state)", *total_exprs).first(),
    )
