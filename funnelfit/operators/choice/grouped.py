"""Fit a separate logit for each group of situations, such as each market."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelfit.functions.sql import (
    inline_structs,
    literal,
    is_in,
    fill_null_label,
    array_index_of,
    named_struct,
)
from funnelfit.operators.choice.blocks import Block, BlockFormat
from funnelfit.operators.choice.likelihood import (
    OptimizerFactory,
    evaluate_block,
    fit_in_task,
    create_optimizer,
)
from funnelfit.operators.choice.model import CaseSummary
from funnelfit.operators.choice.search import (
    Evaluation,
    FitError,
    OptimizationResult,
    damped_newton,
    run_optimizers,
)
from funnelfit.operators.choice.sets import ChoiceSets
from funnelfit.operators.choice.spec import ChoiceSpec
from funnelfit.plans.passes import CachedBlocks, pack_batches
from funnelfit.plans.sizing import repartition_by_key, num_cache_partitions
from funnelfit.plans.skew import MOST_HEAVY_KEYS, find_hot_keys
from funnelfit.sources.results import create_result_df

_SCHEMA = (
    "segment string, situations bigint, chosen array<bigint>, status string, "
    "estimates array<double>, log_likelihood double"
)
_LEAST_BYTES_PER_TASK = 400_000


@dataclass(frozen=True)
class GroupThresholds:
    """Minimum situation counts required to fit a group, in total and per chosen alternative."""

    least_situations: int = 1
    least_choices: int = 0

    def admits(self, cases: CaseSummary) -> bool:
        """Return whether a group meets both thresholds."""
        min_chosen = min(cases.chosen.values())
        return (
            cases.situations >= self.least_situations
            and min_chosen >= self.least_choices
        )


def _build_result_row(
    segment: str, cases: CaseSummary, outcome: OptimizationResult | FitError | None
) -> dict:
    row = {
        "segment": segment,
        "situations": cases.situations,
        "chosen": [*cases.chosen.values()],
    }
    if not isinstance(outcome, OptimizationResult):
        return {**row, "status": outcome.reason if outcome else "too_small"}
    fit = {
        "estimates": outcome.estimates.tolist(),
        "log_likelihood": outcome.sums.log_likelihood,
    }
    return {**row, "status": "ok", **fit}


def _is_final_outcome(outcome: OptimizationResult | FitError | None) -> bool:
    """Return whether retrying from other starting values would give the same outcome."""
    return isinstance(outcome, OptimizationResult) or (
        outcome is not None and outcome.reason == "separated"
    )


def _cases_with_duplicates(
    layout: BlockFormat, choice_sets: ChoiceSets, group: str
) -> DataFrame:
    """Select the cases and their group without deduplicating.

    Callers deduplicate after shuffling into bounded partitions. Doing so first would need an extra
    shuffle and a hash table over each whole input split.
    """
    return layout.rows(replace(choice_sets, has_copies=False), group)


def _fit_small_groups(
    choice_sets: ChoiceSets,
    spec: ChoiceSpec,
    rule: GroupThresholds,
    make_optimizer: OptimizerFactory,
) -> DataFrame:
    """Fit groups of bounded size by shuffling once and fitting each within a single task."""
    layout = BlockFormat.serving(choice_sets, [spec])
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def fit_group(group: pa.Table) -> pa.Table:
        blocks = list(pack_batches(group.to_batches(), layout.pack))
        cases = layout.census(sum(block["census"] for block in blocks))
        try:
            outcome = (
                fit_in_task(spec, blocks, make_optimizer)
                if rule.admits(cases)
                else None
            )
        except FitError as error:
            outcome = error
        return pa.Table.from_pylist(
            [_build_result_row(group["segment"][0].as_py(), cases, outcome)], schema
        )

    df = repartition_by_key(
        _cases_with_duplicates(layout, choice_sets, "segment"), "segment"
    )
    if choice_sets.has_copies:
        df = df.distinct()
    return df.groupBy("segment").applyInArrow(fit_group, _SCHEMA)


def _fit_large_groups(
    choice_sets: ChoiceSets,
    spec: ChoiceSpec,
    rule: GroupThresholds,
    make_optimizer: OptimizerFactory,
    segments: list[str],
) -> DataFrame:
    """Fit a bounded number of groups of any size, sharing one distributed pass per iteration."""
    layout = BlockFormat.serving(choice_sets, [spec])
    df = _cases_with_duplicates(
        layout, choice_sets, f"{array_index_of('segment', segments)} AS slot"
    )
    n_partitions = num_cache_partitions(df, _LEAST_BYTES_PER_TASK)
    n_terms = len(spec.terms)

    def pack_batch(batch: pa.RecordBatch) -> dict[int, Block]:
        runs = np.unique(
            batch["slot"].to_numpy(), return_index=True, return_counts=True
        )
        return {
            int(slot): layout.pack(batch.slice(offset, size))
            for slot, offset, size in zip(*runs)
        }

    def summarize_partition(
        blocks: Iterator[dict[int, Block]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield per-group case summaries and, under key -1, a fit to average for the warm start."""
        for index, by_slot in enumerate(blocks):
            if index == 0:
                with suppress(FitError):
                    local_fit = fit_in_task(spec, [*by_slot.values()], make_optimizer)
                    yield -1, np.append(local_fit.estimates, 1.0)
            yield from ((slot, block["census"]) for slot, block in by_slot.items())

    def evaluate(points: dict[int, np.ndarray]) -> dict[int, Evaluation]:
        totals = cached_blocks.total(
            lambda blocks: (
                (slot, evaluate_block(spec, block, points[slot]).flat())
                for by_slot in blocks
                for slot, block in by_slot.items()
                if slot in points
            )
        )
        return {slot: Evaluation.from_flat(totals[slot], n_terms) for slot in points}

    def optimize(
        slots: list[int], start: np.ndarray
    ) -> dict[int, OptimizationResult | FitError]:
        return dict(
            run_optimizers(
                {slot: make_optimizer(spec, start) for slot in slots}, evaluate
            )
        )

    # Coalescing would make each task deduplicate many shuffle partitions.
    partitioned_df = df.repartition(n_partitions, "situation_id")
    if choice_sets.has_copies:
        partitioned_df = partitioned_df.distinct()
    cached_blocks = CachedBlocks(
        partitioned_df.sortWithinPartitions("slot"), pack_batch, n_partitions
    )
    try:
        totals = cached_blocks.total(summarize_partition)
        pooled = totals.pop(-1, None)
        cases = {slot: layout.census(total) for slot, total in totals.items()}
        eligible_slots = [slot for slot in cases if rule.admits(cases[slot])]
        outcomes = (
            {} if pooled is None else optimize(eligible_slots, pooled[:-1] / pooled[-1])
        )
        retry_slots = [
            slot for slot in eligible_slots if not _is_final_outcome(outcomes.get(slot))
        ]
        outcomes |= optimize(retry_slots, np.zeros(n_terms))
    finally:
        cached_blocks.release()
    rows = (
        _build_result_row(segments[slot], cases[slot], outcomes.get(slot))
        for slot in cases
    )
    return create_result_df(df.sparkSession, rows, _SCHEMA)


def fit_by_group(
    choice_sets: ChoiceSets,
    spec: ChoiceSpec,
    segment: str,
    rule: GroupThresholds = GroupThresholds(),
    make_optimizer: OptimizerFactory = create_optimizer,
) -> DataFrame:
    """Fit a multinomial logit on the usable situations per value of the SQL expression ``segment``.

    Each row has the ``segment``, its ``situations``, how often each alternative was ``chosen`` and
    a ``status``: ``ok``, ``too_small`` or the reason of a ``FitError``. Rows with status ``ok``
    also have the ``log_likelihood`` and the ``estimates``, in the order of the model's terms.
    """
    if spec.nests or spec.random:
        raise ValueError("only plain logits are fitted by group")
    remaining_sets = choice_sets.usable().with_columns(
        segment=fill_null_label(f"string({segment})")
    )
    result_dfs = []
    while hot_keys := find_hot_keys(remaining_sets.frame, "segment"):
        hot_sets = remaining_sets.where(is_in("segment", hot_keys))
        result_dfs.append(
            _fit_large_groups(hot_sets, spec, rule, make_optimizer, hot_keys)
        )
        remaining_sets = remaining_sets.where(f"NOT {is_in('segment', hot_keys)}")
        if len(hot_keys) < MOST_HEAVY_KEYS:
            break
    return reduce(
        DataFrame.union,
        result_dfs,
        _fit_small_groups(remaining_sets, spec, rule, make_optimizer),
    )


def calibrate_by_group(
    choice_sets: ChoiceSets,
    effects: Mapping[str, float],
    base: str,
    segment: str,
    least_choices: int = 1,
) -> DataFrame:
    """Calibrate an ``intercept`` per ``segment`` and ``alt`` to reproduce the observed shares.

    These are the maximum-likelihood intercepts with ``effects`` held fixed. They exist regardless
    of attribute magnitude, provided all alternatives are available and each is chosen. Groups where
    any alternative is chosen fewer than ``least_choices`` times are omitted. A failed fit raises an
    error.
    """
    spec = ChoiceSpec(
        choice_sets.alternatives, intercepts=True, base=base, offsets=effects
    )
    thresholds = GroupThresholds(least_choices=max(least_choices, 1))
    fits_df = fit_by_group(
        choice_sets, spec, segment, thresholds, lambda _, start: damped_newton(start)
    )
    estimates = (
        "IF(status = 'ok', estimates, raise_error(concat(status, ' fit of ', segment)))"
    )
    intercepts = {
        alt: f"{estimates}[{k}]" for k, (alt, _) in enumerate(spec.own_terms.values())
    }
    structs = (
        named_struct(
            alt=literal(alt),
            situations="situations",
            observed_share=f"chosen[{j}] / situations",
            intercept=intercepts.get(alt, "0D"),
        )
        for j, alt in enumerate(spec.alternatives)
    )
    return fits_df.where("status != 'too_small'").selectExpr(
        "segment", inline_structs(structs)
    )
