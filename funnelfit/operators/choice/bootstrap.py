"""Poisson bootstrap for a logit model, clustered by person, without materializing resamples.

Each replicate assigns every person a Poisson weight derived from a hash of their id (Hanley and
MacGibbon, 2006). Weights are computed locally per row, so a long panel needs no shuffle, results
are independent of partitioning, and one pass takes a Newton step for all replicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from funnelfit.functions.hashing import splitmix64_mix
from funnelfit.operators.choice.blocks import design
from funnelfit.operators.choice.fitting import CachedCases
from funnelfit.operators.choice.likelihood import softmax
from funnelfit.operators.choice.model import FittedModel
from funnelfit.operators.choice.search import (
    ROUGH,
    Evaluation,
    OptimizationResult,
    newton,
    run_optimizers,
)
from funnelfit.operators.choice.sets import ChoiceSets
from funnelfit.operators.choice.spec import ChoiceSpec
from funnelfit.plans.passes import CachedBlocks, KeyedVectors
from funnelfit.plans.sizing import num_shuffle_partitions

_LEAST_BYTES_PER_TASK = 10_000
_REPLICATES_PER_BATCH = 16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Poisson(1) CDF scaled to 64 bits. A hash that exceeds k of these bounds maps to a draw of k.
_POISSON_BOUNDS = np.cumsum(
    [2.0**64 / math.e / math.factorial(k) for k in range(13)]
).astype("u8")


@dataclass(frozen=True)
class BootstrapResult:
    """The full-sample model and one row of ``estimates`` per converged replicate."""

    model: FittedModel
    estimates: np.ndarray

    def willingness_to_pay(
        self, cost_attribute: str, confidence_level: float = 0.95
    ) -> list[dict]:
        """Return each non-cost attribute's coefficient divided by the cost coefficient.

        Standard errors and percentile confidence intervals use only the ``replicates`` in which all
        ratios are finite.
        """
        spec = self.model.spec
        tail_prob = (1 - confidence_level) / 2
        with np.errstate(all="ignore"):
            ratios = (
                self.estimates / self.estimates[:, [spec.terms.index(cost_attribute)]]
            )
        ratios = ratios[np.isfinite(ratios).all(axis=1)]
        rows = []
        for attribute in (name for name in spec.attributes if name != cost_attribute):
            samples = ratios[:, spec.terms.index(attribute)]
            cost_coef = self.model.coefficients[cost_attribute]
            wtp = self.model.coefficients[attribute] / cost_coef if cost_coef else None
            rows.append(
                {"attribute": attribute, "wtp": wtp, "replicates": len(samples)}
            )
            if len(samples) > 1:
                low, high = np.quantile(samples, [tail_prob, 1 - tail_prob])
                rows[-1] |= {
                    "std_error": samples.std(ddof=1),
                    "wtp_low": low,
                    "wtp_high": high,
                }
        return rows


def bootstrap_logit(
    choice_sets: ChoiceSets,
    spec: ChoiceSpec,
    replicates: int = 500,
    unit_col: str = "person_id",
    seed: int = 0,
) -> BootstrapResult:
    """Fit a plain logit, then refit it to convergence on each resample of ``unit_col``.

    Raises ``FitError`` if the full-sample fit finds no maximum. Replicates without one are dropped.
    """
    with _WeightedCases(choice_sets, spec, f"xxhash64({unit_col}, {seed})") as cases:
        model = cases.fit({"all": spec})["all"]
        optimizers = {
            replicate_id: newton(model.vector, tolerance=ROUGH)
            for replicate_id in range(replicates)
        }
        results = sorted(run_optimizers(optimizers, cases.replicate_sums))
    estimates = [
        result.estimates
        for _, result in results
        if isinstance(result, OptimizationResult)
    ]
    return BootstrapResult(model, np.reshape(estimates, (-1, len(spec.terms))))


def poisson_weights(hashes: np.ndarray, replicate_ids: np.ndarray) -> np.ndarray:
    """Return a deterministic Poisson(1) weight for each replicate and unit hash."""
    random_bits = splitmix64_mix(
        hashes.view(np.uint64)
        + replicate_ids.astype(np.uint64)[:, None] * _GOLDEN_RATIO
    )
    return sum(
        (random_bits > bound).view(np.uint8) for bound in _POISSON_BOUNDS
    ).astype(float)


class _WeightedCases(CachedCases):
    def __init__(self, choice_sets: ChoiceSets, spec: ChoiceSpec, unit_hash: str):
        if spec != spec.plain():
            raise ValueError("only a plain logit can be bootstrapped")
        self._spec, self._unit_hash = spec, unit_hash
        super().__init__(choice_sets, [spec])

    def _cached(self, choice_sets: ChoiceSets) -> CachedBlocks:
        spec, block_format = self._spec, self._format

        def pack_design(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            return (
                *design(spec, block_format.pack(batch)),
                batch["unit_hash"].to_numpy(),
            )

        df = block_format.rows(choice_sets, f"{self._unit_hash} AS unit_hash")
        n_partitions = num_shuffle_partitions(df, _LEAST_BYTES_PER_TASK)
        df = df.repartition(n_partitions, "situation_id")
        return CachedBlocks(
            df, block_format.pack, n_partitions, second_pack=pack_design
        )

    def replicate_sums(
        self, coefs_by_replicate: Mapping[int, np.ndarray]
    ) -> dict[int, Evaluation]:
        """Compute each replicate's weighted sums at its own coefficients, in a single pass."""
        replicate_ids = np.array(list(coefs_by_replicate))
        coefs = np.array(list(coefs_by_replicate.values()))
        batches = np.array_split(
            np.arange(len(coefs_by_replicate)),
            math.ceil(len(coefs_by_replicate) / _REPLICATES_PER_BATCH),
        )

        def compute_partial_sums(blocks: Iterator[tuple]) -> KeyedVectors:
            for block in blocks:
                sums = [
                    _weighted_sums(*block, replicate_ids[batch], coefs[batch])
                    for batch in batches
                ]
                yield 0, np.concatenate(sums).ravel()

        n_terms, evaluations = coefs.shape[1], {}
        totals = (
            self._blocks.second()
            .total(compute_partial_sums)[0]
            .reshape(len(coefs_by_replicate), -1)
        )
        for replicate_id, row in zip(coefs_by_replicate, totals):
            information = row[2 + n_terms :].reshape(n_terms, n_terms)
            evaluations[replicate_id] = Evaluation(
                *row[:2], row[2 : 2 + n_terms], *[information] * 3
            )
        return evaluations


def _weighted_sums(
    design_matrix: np.ndarray,
    offset: np.ndarray,
    hashes: np.ndarray,
    replicate_ids: np.ndarray,
    coefs: np.ndarray,
) -> np.ndarray:
    """Return one row per replicate: log-likelihood, total weight, gradient and information matrix.

    The information matrix is summed over pairs of alternatives so that it can be computed with
    matrix products.
    """
    weights = poisson_weights(hashes, replicate_ids)
    probs, log_sum = softmax(np.tensordot(coefs, design_matrix, 1) + offset, axis=1)
    weighted_probs = probs * weights[:, None]
    information = 0.0
    for i, j in combinations(range(len(offset)), 2):
        diff = design_matrix[:, i] - design_matrix[:, j]
        outer_products = (diff * diff[:, None]).reshape(-1, diff.shape[1])
        information = (
            information + (weighted_probs[:, i] * probs[:, j]) @ outer_products.T
        )
    log_likelihood = -(weights * log_sum).sum(1)
    gradient = -np.tensordot(weighted_probs, design_matrix, [(1, 2), (1, 2)])
    return np.column_stack([log_likelihood, weights.sum(1), gradient, information])
