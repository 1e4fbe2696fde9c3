"""Distributed maximum-likelihood estimation of multinomial and nested logits.

The cases are packed and cached once. Each Newton step is then a single shuffle-free pass, shared
by all models being fitted, that returns a gradient and two small matrices per model.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable, Iterator, Mapping, Sequence
from contextlib import suppress
from functools import partial
from itertools import chain, islice
from typing import Self

import numpy as np

from funnelfit.operators.choice.blocks import Block, BlockFormat
from funnelfit.operators.choice.likelihood import (
    block_probabilities,
    evaluate_block,
    fit_in_task,
    create_optimizer,
)
from funnelfit.operators.choice.model import CaseSummary, ChoiceModel, FittedModel
from funnelfit.operators.choice.search import (
    ROUGH,
    Evaluation,
    FitError,
    OptimizationResult,
    invert,
    run_optimizer,
    run_optimizers,
)
from funnelfit.operators.choice.sets import ChoiceSets
from funnelfit.operators.choice.spec import ChoiceSpec
from funnelfit.plans.passes import CachedBlocks
from funnelfit.plans.sizing import num_cache_partitions

_CENSUS_KEY = -1
_LEAST_BYTES_PER_TASK = 200_000
_STARTING_BLOCKS = 4


def build_fitted_model(
    spec: ChoiceSpec, result: OptimizationResult, cases: CaseSummary
) -> FittedModel:
    """Build a fitted model from an optimization result.

    Only a multinomial logit takes its covariance from the Hessian; other models use the outer
    product of gradients.
    """
    sums = result.sums
    covariance = invert(sums.outer if spec.nests or spec.random else sums.information)
    model = FittedModel(
        spec,
        dict(zip(spec.terms, result.estimates.tolist())),
        covariance.tolist(),
        sums.log_likelihood,
        result.iterations,
        cases,
        int(sums.units) if spec.random and spec.panel else None,
    )
    model.warn_of_flags()
    return model


class CachedCases:
    """Context manager that caches the usable situations while models are fitted on them."""

    def __init__(self, choice_sets: ChoiceSets, specs: Sequence[ChoiceSpec]):
        if any(spec.random for spec in specs):
            raise ValueError("models with random coefficients are fitted by fit_mixed")
        self._format = BlockFormat.serving(choice_sets, specs)
        self._blocks = self._cached(choice_sets.usable())
        self._census: CaseSummary | None = None

    def _cached(self, choice_sets: ChoiceSets) -> CachedBlocks:
        df = self._format.rows(choice_sets)
        n_partitions = num_cache_partitions(df, _LEAST_BYTES_PER_TASK)
        # Rebalance: files split unevenly or not at all, so every pass would wait on a straggler.
        df = (
            df.repartition(n_partitions, "situation_id")
            if n_partitions > 1
            else df.coalesce(1)
        )
        return CachedBlocks(df, self._format.pack, n_partitions)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.release()

    @property
    def census(self) -> CaseSummary:
        """The counts and checksum of the cases."""
        if self._census is None:
            self._first_pass({})
        return self._census

    def sums(
        self, functions: Mapping[Hashable, Callable[[Block], np.ndarray]]
    ) -> dict[Hashable, np.ndarray | None]:
        """Sum each function's output over all blocks in one pass. Sums are None for empty input."""
        function_list = list(functions.values())

        def map_partition(blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
            for block in blocks:
                for index, function in enumerate(function_list):
                    yield index, function(block)

        totals = self._blocks.total(map_partition)
        return {key: totals.get(index) for index, key in enumerate(functions)}

    def evaluate(
        self, points: Mapping[Hashable, tuple[ChoiceSpec, np.ndarray]]
    ) -> dict[Hashable, Evaluation]:
        """Evaluate several models at their parameter vectors over all cases in one pass."""
        self._format.require(spec for spec, _ in points.values())

        def evaluate_flat(
            spec: ChoiceSpec, point: np.ndarray, block: Block
        ) -> np.ndarray:
            return evaluate_block(spec, block, point).flat()

        totals = self.sums(
            {key: partial(evaluate_flat, *args) for key, args in points.items()}
        )
        return {
            key: Evaluation.from_flat(totals[key], len(x))
            for key, (_, x) in points.items()
        }

    def shares(
        self, scenarios: Mapping[Hashable, tuple[ChoiceModel, Collection[str]]]
    ) -> dict[Hashable, dict[str, float]]:
        """Compute each alternative's mean probability for every scenario in one pass.

        A scenario is a model and the alternatives to exclude from the choice sets.
        """
        self._format.require(model.spec for model, _ in scenarios.values())

        def sum_probs(
            model: ChoiceModel, excluded: Collection[str], block: Block
        ) -> np.ndarray:
            return block_probabilities(model, block, excluded).sum(1)

        totals = self.sums(
            {key: partial(sum_probs, *args) for key, args in scenarios.items()}
        )
        return {
            key: dict(
                zip(
                    self._format.alternatives, (total / self.census.situations).tolist()
                )
            )
            for key, total in totals.items()
        }

    def fit_each(
        self, specs: Mapping[str, ChoiceSpec]
    ) -> Iterator[tuple[str, FittedModel]]:
        """Fit the models in shared passes and yield each one as it converges.

        A nested likelihood may have several local maxima, so it is warm-started from the
        multinomial logit on all cases, whose maximum is unique. Raises ``FitError`` if a fit fails.
        """
        self._format.require(specs.values())
        plain_specs = {repr(spec.plain()): spec.plain() for spec in specs.values()}
        starts, failures = {}, []
        for key, result in self._fit_plain(plain_specs):
            for name in (
                name for name, spec in specs.items() if repr(spec.plain()) == key
            ):
                if specs[name].dissimilarity_terms:
                    starts[name] = result.estimates
                else:
                    yield name, build_fitted_model(specs[name], result, self.census)
        for name, outcome in self._search(specs, starts):
            if isinstance(outcome, OptimizationResult):
                yield name, build_fitted_model(specs[name], outcome, self.census)
            else:
                failures.append(outcome)
        if failures:
            raise failures[0]

    def fit(self, specs: Mapping[str, ChoiceSpec]) -> dict[str, FittedModel]:
        """Fit all models and return them in the order of ``specs``."""
        models = dict(self.fit_each(specs))
        return {name: models[name] for name in specs}

    def _fit_plain(
        self, specs: Mapping[str, ChoiceSpec]
    ) -> Iterator[tuple[str, OptimizationResult]]:
        remaining = dict(specs)
        for key, outcome in self._search(
            specs, self._first_pass(specs) if specs else {}
        ):
            if isinstance(outcome, OptimizationResult):
                del remaining[key]
                yield key, outcome
        # Fall back to starting from zero, the only way to diagnose why a model has no maximum.
        for key, spec in remaining.items():
            yield key, self._maximise(spec, np.zeros(len(spec.terms)))

    def _search(
        self, specs: Mapping[str, ChoiceSpec], starts: Mapping[str, np.ndarray]
    ) -> Iterator[tuple[str, OptimizationResult | FitError]]:
        return run_optimizers(
            {
                name: create_optimizer(specs[name], start)
                for name, start in starts.items()
            },
            lambda points: self.evaluate(
                {name: (specs[name], x) for name, x in points.items()}
            ),
        )

    def _maximise(self, spec: ChoiceSpec, start: np.ndarray) -> OptimizationResult:
        return run_optimizer(
            create_optimizer(spec, start), lambda x: self.evaluate({0: (spec, x)})[0]
        )

    def _first_pass(self, specs: Mapping[str, ChoiceSpec]) -> dict[str, np.ndarray]:
        """Compute the case summary and warm starts for the multinomial logits.

        Each task fits its first few blocks, and the estimates are averaged, weighted by their
        information matrices. This starts close enough to the maximum to cut about a dozen full
        passes to three. Models that no task can fit are omitted.
        """

        def map_partition(blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
            if not (sample := list(islice(blocks, _STARTING_BLOCKS))):
                return
            for index, spec in enumerate(specs.values()):
                with suppress(FitError):
                    local_fit = fit_in_task(
                        spec, sample, partial(create_optimizer, tolerance=ROUGH)
                    )
                    weight = local_fit.sums.information
                    yield index, np.vstack(
                        [weight @ local_fit.estimates, weight]
                    ).ravel()
            for block in chain(sample, blocks):
                yield _CENSUS_KEY, block["census"]

        totals = self._blocks.total(map_partition)
        if not totals:
            raise FitError("singular", "there are no usable cases")
        self._census = self._format.census(totals.pop(_CENSUS_KEY))
        starts = {}
        for index, (name, spec) in enumerate(specs.items()):
            if index in totals:
                stacked_sums = totals[index].reshape(-1, len(spec.terms))
                starts[name] = invert(stacked_sums[1:]) @ stacked_sums[0]
        return starts


def fit_logits(
    choice_sets: ChoiceSets, specs: Mapping[str, ChoiceSpec]
) -> dict[str, FittedModel]:
    """Fit multinomial or nested logits on the usable situations, sharing passes between models."""
    with CachedCases(choice_sets, list(specs.values())) as cases:
        return cases.fit(specs)


def fit_logit(choice_sets: ChoiceSets, spec: ChoiceSpec) -> FittedModel:
    """Fit one multinomial or nested logit on the usable situations."""
    return fit_logits(choice_sets, {"only": spec})["only"]
