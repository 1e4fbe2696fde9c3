"""Distributed mixed logit estimation and per-person posterior coefficient means."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from funnelfit.functions.sql import quote_identifier
from funnelfit.operators.choice.blocks import BlockFormat
from funnelfit.operators.choice.fitting import CachedCases, build_fitted_model
from funnelfit.operators.choice.model import ChoiceModel, FittedModel
from funnelfit.operators.choice.search import (
    ROUGH,
    Evaluation,
    OptimizationResult,
    newton,
    run_optimizer,
)
from funnelfit.operators.choice.sets import ChoiceSets
from funnelfit.operators.choice.simulation import (
    POINT_SETS,
    UnitStack,
    CoefficientDraws,
    UnitSums,
    normal_points,
    assemble_split_units,
    stack_units,
    sum_local_units,
)
from funnelfit.operators.choice.spec import ChoiceSpec
from funnelfit.plans.passes import (
    CachedBlocks,
    KeyedVectors,
    PackFn,
    iter_keyed_vectors,
    pack_batches,
    sum_vectors_by_key,
)
from funnelfit.plans.sizing import num_shuffle_partitions
from funnelfit.plans.skew import HotKeyOps, RegularKeyOps

_COMPLETE_UNITS_KEY = -1
_LEAST_BYTES_PER_TASK = 100_000
_BLOCK_ROWS = 10_000


@dataclass(frozen=True)
class PartitionedUnits:
    """Situations partitioned so that each unit's rows are contiguous.

    Each unit in ``light`` is in a single partition. Hot-key units, in ``heavy``, can span several.
    """

    light: DataFrame
    heavy: DataFrame | None
    pack: PackFn
    tasks: int


def _unit_column(spec: ChoiceSpec) -> str:
    return "person_id" if spec.panel else "situation_id"


def partition_by_unit(sets: ChoiceSets, spec: ChoiceSpec) -> PartitionedUnits:
    """Partition situations by ``unit``. Hot-key units get a ``slot`` number; the rest get -1."""
    layout = BlockFormat.serving(sets, [spec])
    unit_col = _unit_column(spec)
    columns = (
        f"{unit_col} AS unit",
        f"pmod(xxhash64({unit_col}), {POINT_SETS}) AS point_set",
    )
    hot_keys = HotKeyOps.of(sets.frame, unit_col) if spec.panel else None
    num_partitions = num_shuffle_partitions(sets.frame, _LEAST_BYTES_PER_TASK)

    if spec.panel:
        # Duplicates belong to the same person, so deduplication reuses the shuffle by person.
        df = hot_keys.split(sets.frame)[0] if hot_keys else sets.frame
        regular_sets = replace(sets, frame=df, has_copies=False)
        regular_df = layout.rows(regular_sets, "-1L AS slot", *columns).repartition(
            num_partitions, "unit"
        )
        regular_df = (
            RegularKeyOps("unit")
            .distinct(regular_df, ["situation_id"])
            .sortWithinPartitions("unit")
        )
    else:
        regular_df = layout.rows(sets, "-1L AS slot", *columns).coalesce(num_partitions)
        regular_df = regular_df.sortWithinPartitions("point_set")
    hot_df = None
    if hot_keys:
        hot_sets = replace(sets, frame=hot_keys.numbered(sets.frame, "heavy_slot"))
        hot_df = layout.rows(hot_sets, "heavy_slot AS slot", *columns)
        hot_df = hot_df.repartitionByRange(
            num_partitions, "unit", "situation_id"
        ).sortWithinPartitions("unit")

    def pack(batch: pa.RecordBatch) -> list[UnitStack]:
        return stack_units(spec, layout.pack(batch), batch)

    return PartitionedUnits(regular_df, hot_df, pack, num_partitions)


def _filter_usable(sets: ChoiceSets, spec: ChoiceSpec) -> ChoiceSets:
    if not spec.random:
        raise ValueError("a mixed logit needs random coefficients")
    return sets.usable().where("person_id IS NOT NULL") if spec.panel else sets.usable()


def starting_values(spec: ChoiceSpec, plain_model: FittedModel) -> np.ndarray:
    """Return initial parameters centred on a plain logit's estimates.

    Standard deviations start large enough to escape the saddle point at 0.
    """
    start = dict.fromkeys(spec.terms, 0.0) | dict(plain_model.coefficients)
    diagonal_terms = [
        term for term, (row, column) in spec.spread_terms.items() if row == column
    ]
    for std_term, (name, distribution) in zip(diagonal_terms, spec.random.items()):
        magnitude = max(abs(start[name]), plain_model.std_error({name: 1}))
        if distribution == "lognormal":
            start[name], start[std_term] = np.log(magnitude), 0.5
        else:
            start[std_term] = magnitude / 2
    return np.array(list(start.values()))


def _with_positive_diagonal(
    spec: ChoiceSpec, result: OptimizationResult
) -> OptimizationResult:
    """Negate Cholesky columns with a negative diagonal, which is equivalent to mirroring draws."""
    estimates = dict(zip(spec.terms, result.estimates))
    positions = spec.spread_terms
    flipped = {
        row
        for term, (row, column) in positions.items()
        if row == column and estimates[term] < 0
    }
    signs = np.array(
        [
            -1 if term in positions and positions[term][1] in flipped else 1
            for term in estimates
        ]
    )
    evaluation = replace(result.sums, outer=result.sums.outer * np.outer(signs, signs))
    return OptimizationResult(result.estimates * signs, evaluation, result.iterations)


class MixedCases(CachedCases):
    """Cases partitioned by unit once and cached for a mixed logit and its initial plain logit."""

    def __init__(self, sets: ChoiceSets, spec: ChoiceSpec):
        self.spec = spec
        self._context = sets.frame.sparkSession.sparkContext
        super().__init__(_filter_usable(sets, spec), [spec.plain()])

    def _cached(self, sets: ChoiceSets) -> CachedBlocks:
        units = partition_by_unit(sets, self.spec)
        self._has_heavy_units = units.heavy is not None
        df = (
            units.light.unionByName(units.heavy)
            if self._has_heavy_units
            else units.light
        )
        return CachedBlocks(
            df, self._format.pack, 2 * units.tasks, _BLOCK_ROWS, units.pack
        )

    def fit_mixed(
        self,
        plain_model: FittedModel | None = None,
        start: np.ndarray | None = None,
        on_step: Callable[[np.ndarray], None] | None = None,
    ) -> FittedModel:
        """Fit the mixed logit. See the module-level ``fit_mixed`` for details."""
        spec, stacks = self.spec, self._blocks.second()
        plain_model = plain_model or self.fit({"plain": spec.plain()})["plain"]
        start = starting_values(spec, plain_model) if start is None else start
        # Broadcast size depends only on the number of point sets, random coefficients and draws.
        points = self._context.broadcast(normal_points(len(spec.random), spec.draws))
        try:
            optimizer = newton(start, concave=False, tolerance=ROUGH, on_step=on_step)
            evaluate = partial(_evaluate, stacks, spec, points, self._has_heavy_units)
            result = run_optimizer(optimizer, evaluate)
        finally:
            points.unpersist()
        return build_fitted_model(
            spec, _with_positive_diagonal(spec, result), plain_model.cases
        )


def _evaluate(
    stacks: CachedBlocks,
    spec: ChoiceSpec,
    points: Broadcast,
    has_heavy_units: bool,
    parameters: np.ndarray,
) -> Evaluation:
    def evaluate_partition(blocks: Iterator[list[UnitStack]]) -> KeyedVectors:
        partial_sums: dict[int, np.ndarray] = {}
        with np.errstate(all="ignore"):
            coef_draws = CoefficientDraws(spec, parameters, points.value)
            complete_units = sum_local_units(
                chain.from_iterable(blocks), coef_draws.derivatives, partial_sums
            )
            return [
                (_COMPLETE_UNITS_KEY, coef_draws.evaluate(complete_units).flat()),
                *partial_sums.items(),
            ]

    def finalize_hot_units(sums: KeyedVectors) -> KeyedVectors:
        """Average each hot-key unit over its draws after merging partial sums from all tasks."""
        with np.errstate(all="ignore"):
            coef_draws = CoefficientDraws(spec, parameters, points.value)
            for key, total in sums:
                if key != _COMPLETE_UNITS_KEY:
                    total = coef_draws.evaluate(
                        assemble_split_units([(key, total)], spec.draws)
                    ).flat()
                yield _COMPLETE_UNITS_KEY, total

    totals = stacks.total(
        evaluate_partition, finalize_hot_units if has_heavy_units else None
    )
    return Evaluation.from_flat(totals.get(_COMPLETE_UNITS_KEY), len(parameters))


def fit_mixed(
    sets: ChoiceSets,
    spec: ChoiceSpec,
    plain_model: FittedModel | None = None,
    start: np.ndarray | None = None,
    on_step: Callable[[np.ndarray], None] | None = None,
) -> FittedModel:
    """Fit a mixed logit on all usable situations by maximum simulated likelihood.

    With long panels the likelihood has several nearby local maxima. The optimizer starts from the
    plain logit fitted on all cases, so the maximum it finds does not depend on table size or
    partitioning. Pass that logit as ``plain_model`` if it is already fitted. ``on_step`` is called
    with the parameters after each step; pass them back as ``start`` to resume the fit.
    """
    with MixedCases(sets, spec) as cases:
        return cases.fit_mixed(plain_model, start, on_step)


def person_tastes(sets: ChoiceSets, model: ChoiceModel, draws: int = 500) -> DataFrame:
    """Return the ``situations`` count and random coefficient posterior means per ``person_id``."""
    spec = replace(model.spec, panel=True, draws=draws)
    parameters = model.vector
    units = partition_by_unit(_filter_usable(sets, spec), spec)
    pack = units.pack
    points = normal_points(len(spec.random), draws)
    key_type = units.light.schema["unit"].dataType.simpleString()
    schema = ", ".join(
        [
            "situations bigint",
            *(f"{quote_identifier(name)} double" for name in spec.random),
        ]
    )

    def build_means_batch(
        coef_draws: CoefficientDraws, persons: UnitSums, key_col: str
    ) -> pa.RecordBatch:
        means = dict(zip(spec.random, coef_draws.posterior_means(persons)))
        return pa.record_batch(
            {key_col: persons.unit, "situations": persons.situations, **means}
        )

    def compute_regular_means(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        coef_draws = CoefficientDraws(spec, parameters, points)
        stacks = chain.from_iterable(pack_batches(batches, pack, _BLOCK_ROWS))
        for persons in sum_local_units(stacks, coef_draws.log_likelihoods, {}):
            yield build_means_batch(coef_draws, persons, "person_id")

    def compute_hot_partial_sums(batches: Iterator[pa.RecordBatch]) -> KeyedVectors:
        partial_sums: dict[int, np.ndarray] = {}
        coef_draws = CoefficientDraws(spec, parameters, points)
        stacks = chain.from_iterable(pack_batches(batches, pack))
        list(sum_local_units(stacks, coef_draws.log_likelihoods, partial_sums))
        return partial_sums.items()

    def compute_hot_means(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        coef_draws = CoefficientDraws(spec, parameters, points)
        for person in assemble_split_units(iter_keyed_vectors(batches), draws):
            yield build_means_batch(coef_draws, person, "heavy_slot")

    regular_df = units.light.mapInArrow(
        compute_regular_means, f"person_id {key_type}, {schema}"
    )
    if units.heavy is None:
        return regular_df
    sums_df = sum_vectors_by_key(units.heavy, compute_hot_partial_sums)
    persons_df = units.heavy.selectExpr(
        "slot AS heavy_slot", "unit AS person_id"
    ).distinct()
    hot_df = sums_df.mapInArrow(compute_hot_means, f"heavy_slot bigint, {schema}").join(
        persons_df, "heavy_slot"
    )
    return regular_df.unionByName(hot_df.drop("heavy_slot"))
