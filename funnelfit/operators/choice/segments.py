"""Latent-class logit models: unobserved segments of persons, each with its own coefficients.

Each pass sums every person's log-likelihood and its derivatives under each segment's coefficients,
and weights them by the person's posterior. Long panels are aggregated across tasks before
weighting. Optimization starts with expectation-maximisation (EM) steps and moves towards Newton
steps while the likelihood keeps increasing (Louis, 1982). All models and starts share every pass.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelfit.functions.sql import sum_exprs, greatest_of, aliased_columns
from funnelfit.operators.choice.blocks import BlockFormat, design
from funnelfit.operators.choice.fitting import CachedCases
from funnelfit.operators.choice.likelihood import softmax
from funnelfit.operators.choice.mixed import partition_by_unit
from funnelfit.operators.choice.model import CaseSummary
from funnelfit.operators.choice.search import FitError, Optimizer, run_optimizers
from funnelfit.operators.choice.sets import ChoiceSets
from funnelfit.operators.choice.spec import ChoiceSpec
from funnelfit.plans.passes import CachedBlocks, KeyedVectors, pack_batches

STARTS = 8
SCOUTING_PASSES = 12
MOST_PASSES = 500

_WHOLE_PERSONS_KEY = -1
_LEAST_GAIN = 1e-12
_LEAST_CURVATURE = 1e-5
_SUMMATION_NOISE = 1e-13


@dataclass(frozen=True)
class SegmentModel:
    """A fitted latent-class logit, with segments in descending order of prior share.

    ``persons`` counts persons by most likely segment. The log-likelihood excludes the penalty.
    """

    spec: ChoiceSpec
    penalty: float
    shares: Sequence[float]
    coefficients: Sequence[Mapping[str, float]]
    persons: Sequence[int]
    log_likelihood: float
    cases: CaseSummary

    @property
    def bic(self) -> float:
        """The Bayesian information criterion, with persons as the observations."""
        n_params = len(self.shares) * (len(self.spec.terms) + 1) - 1
        return n_params * math.log(sum(self.persons)) - 2 * self.log_likelihood


class SegmentSums(NamedTuple):
    """Sums over persons. The observed information is ``complete`` minus ``missing``."""

    log_likelihood: float
    likeliest: np.ndarray
    gradient: np.ndarray
    complete: np.ndarray
    missing: np.ndarray


class _StopState(NamedTuple):
    objective: float
    point: np.ndarray
    sums: SegmentSums
    is_level: bool


class SegmentCases(CachedCases):
    """Usable situations with a non-null ``person_id``, partitioned by person and cached."""

    def __init__(self, sets: ChoiceSets, spec: ChoiceSpec):
        if spec != spec.plain():
            raise ValueError("within a segment, choices follow a plain logit")
        self.spec = spec
        super().__init__(sets.where("person_id IS NOT NULL"), [spec])

    def _cached(self, sets: ChoiceSets) -> CachedBlocks:
        spec, layout = self.spec, self._format

        def pack_design(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            person_ids = batch["unit"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.append(True, person_ids[1:] != person_ids[:-1]))
            arrays = *design(spec, layout.pack(batch)), starts, person_ids[starts]
            named_arrays = dict(zip(("gaps", "offset", "starts", "persons"), arrays))
            return named_arrays | {"slots": batch["slot"].to_numpy()[starts]}

        units = partition_by_unit(sets, replace(spec, panel=True))
        self._has_long_panels = units.heavy is not None
        df = (
            units.light.unionByName(units.heavy)
            if self._has_long_panels
            else units.light
        )
        return CachedBlocks(df, layout.pack, 2 * units.tasks, second_pack=pack_design)

    def fit_segments(
        self, counts: Sequence[int], penalty: float = 1.0, starts: int = STARTS
    ) -> Iterator[SegmentModel]:
        """Yield a model for each segment count as it converges; raise ``FitError`` on failure.

        Each model maximises the log-likelihood minus ``penalty`` times half the sum of its squared
        coefficients. This objective has local maxima, so ``starts`` deterministic starting points
        around the pooled fit each run a few warm-up steps, and the best runs to convergence.
        """
        if min(counts, default=1) < 1 or starts < 1 or penalty < 0:
            raise ValueError("segments and starts count from 1, and the penalty from 0")
        n_terms = len(self.spec.terms)
        n_situations = self.census.situations
        [(_, pooled)] = self._climb({1: np.zeros(n_terms)}, penalty, MOST_PASSES)
        curvature = (pooled.sums.complete + penalty * np.eye(n_terms)) / n_situations
        initial_points = {
            (count, start_idx): _initial_parameters(
                pooled.point, curvature, count, start_idx
            )
            for count in set(counts) - {1}
            for start_idx in range(starts)
        }
        warmups = dict(self._climb(initial_points, penalty, SCOUTING_PASSES))
        sorted_keys = sorted(warmups, key=lambda key: warmups[key].objective)
        best = {count: warmups[count, n].point for count, n in sorted_keys} | {
            1: pooled.point
        }
        for _, state in self._climb(
            {count: best[count] for count in counts}, penalty, MOST_PASSES
        ):
            if not state.is_level:
                raise FitError("unconverged", f"no maximum within {MOST_PASSES} passes")
            yield self._model(state, penalty)

    def sums_at(
        self, points: Mapping[Hashable, np.ndarray]
    ) -> dict[Hashable, SegmentSums]:
        """Compute the sums for multiple parameter vectors in a single pass.

        Each vector holds all segment coefficients, then the log-odds relative to the last segment.
        """
        n_terms = len(self.spec.terms)
        models = [_unpack_parameters(point, n_terms) for point in points.values()]
        all_coefs = np.concatenate([coefs for coefs, _ in models])
        bounds = list(pairwise(np.cumsum([0, *(len(shares) for _, shares in models)])))

        def apply_weights(sums: np.ndarray) -> np.ndarray:
            parts = (
                _posterior_weighted_sums(sums[a:b], shares)
                for (a, b), (_, shares) in zip(bounds, models)
            )
            return np.concatenate([np.ravel(field) for part in parts for field in part])

        def compute_partials(blocks: Iterator[dict]) -> KeyedVectors:
            for slot, sums in _person_sums(blocks, all_coefs):
                yield slot, (
                    apply_weights(sums) if slot == _WHOLE_PERSONS_KEY else sums.ravel()
                )

        def finalise(sums: KeyedVectors) -> KeyedVectors:
            for slot, total in sums:
                if slot != _WHOLE_PERSONS_KEY:
                    total = apply_weights(total.reshape(len(all_coefs), -1, 1))
                yield _WHOLE_PERSONS_KEY, total

        totals = self._blocks.second().total(
            compute_partials, finalise if self._has_long_panels else None
        )
        rest, results = totals[_WHOLE_PERSONS_KEY], {}
        for (key, point), (_, shares) in zip(points.items(), models):
            offsets = np.cumsum([1, len(shares), n := len(point), n * n, n * n])
            (log_likelihood,), person_counts, gradient, *matrices, rest = np.split(
                rest, offsets
            )
            matrices = (matrix.reshape(n, n) for matrix in matrices)
            results[key] = SegmentSums(
                float(log_likelihood), person_counts, gradient, *matrices
            )
        return results

    def _climb(
        self, starts: Mapping[Hashable, np.ndarray], penalty: float, max_passes: int
    ) -> Iterator[tuple[Hashable, _StopState]]:
        n_terms = len(self.spec.terms)
        optimizers = {
            key: _search(start, n_terms, penalty, max_passes)
            for key, start in starts.items()
        }
        for key, result in run_optimizers(optimizers, self.sums_at):
            if isinstance(result, FitError):
                raise result
            yield key, result

    def _model(self, state: _StopState, penalty: float) -> SegmentModel:
        coefs, shares = _unpack_parameters(state.point, len(self.spec.terms))
        order = np.argsort(-shares, kind="stable")
        return SegmentModel(
            self.spec,
            penalty,
            shares[order].tolist(),
            [dict(zip(self.spec.terms, row)) for row in coefs[order].tolist()],
            state.sums.likeliest[order].astype(int).tolist(),
            state.sums.log_likelihood,
            self.census,
        )


def memberships(sets: ChoiceSets, model: SegmentModel) -> DataFrame:
    """Return the segment ``posteriors`` and most likely ``segment`` for each ``person_id``.

    Segments are numbered from 1, and ties go to the segment with the larger share. Persons need
    not appear in the training data.
    """
    spec = model.spec
    layout = BlockFormat.serving(sets, [model.spec])
    coefs = np.array(
        [[segment[term] for term in spec.terms] for segment in model.coefficients]
    )
    ll_cols = [f"fit{segment}" for segment in range(len(coefs))]

    def compute_log_likelihoods(batch: pa.RecordBatch) -> pa.RecordBatch:
        diffs, offset = design(spec, layout.pack(batch))
        _, log_sums = softmax(np.tensordot(coefs, diffs, 1) + offset, axis=1)
        return pa.record_batch(
            [batch["person_id"], *-log_sums], ["person_id", *ll_cols]
        )

    df = layout.rows(sets.usable().where("person_id IS NOT NULL"), "person_id")
    schema = ", ".join(
        [df.select("person_id").schema.toDDL(), *(f"{c} double" for c in ll_cols)]
    )
    log_joint = {
        c: f"sum({c}) + {math.log(share)!r}D" for c, share in zip(ll_cols, model.shares)
    }
    odds = [f"exp({c} - {greatest_of(ll_cols)})" for c in ll_cols]
    return (
        df.mapInArrow(
            lambda batches: pack_batches(batches, compute_log_likelihoods), schema
        )
        .groupBy("person_id")
        .agg(*aliased_columns(**log_joint))
        .selectExpr(
            "*",
            f"array({', '.join(f'{o} / {sum_exprs(odds)}' for o in odds)}) AS posteriors",
        )
        .selectExpr(
            "*", "int(array_position(posteriors, array_max(posteriors))) AS segment"
        )
        .drop(*ll_cols)
    )


def _unpack_parameters(point: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    n_segments = (len(point) + 1) // (size + 1)
    shares, _ = softmax(np.append(point[n_segments * size :], 0.0))
    return point[: n_segments * size].reshape(n_segments, size), shares


def _initial_parameters(
    pooled: np.ndarray, curvature: np.ndarray, segments: int, number: int
) -> np.ndarray:
    """Return equal shares with pooled coefficients rescaled (start 0) or randomly perturbed."""
    coefs = np.outer(np.linspace(0.4, 1.8, segments), pooled)
    if number:
        noise = np.random.default_rng([segments, number]).standard_normal(coefs.shape)
        coefs = pooled + noise @ np.linalg.inv(
            np.linalg.cholesky(curvature * 4 * len(pooled))
        )
    return np.append(coefs, np.zeros(segments - 1))


def _search(point: np.ndarray, size: int, penalty: float, max_passes: int) -> Optimizer:
    """Maximise the penalised log-likelihood with an adaptive floor on the curvature.

    Curvature is relative to the complete-data information. A floor of 1 gives an EM step, and a
    floor of 0 gives a Newton step.
    """
    ridge = penalty * (np.arange(len(point)) < _unpack_parameters(point, size)[0].size)
    current, floor = (yield point), 1.0
    objective = current.log_likelihood - ridge @ point**2 / 2
    for _ in range(max_passes):
        try:
            whitening = np.linalg.inv(
                np.linalg.cholesky(current.complete + np.diag(ridge))
            ).T
        except np.linalg.LinAlgError as exc:
            raise FitError(
                "singular", "a segment's choices do not tell its terms apart"
            ) from exc
        eigvals, eigvecs = np.linalg.eigh(whitening.T @ current.missing @ whitening)
        scaled_grad = eigvecs.T @ whitening.T @ (current.gradient - ridge * point)
        if scaled_grad @ scaled_grad <= _LEAST_GAIN * current.likeliest.sum():
            return _StopState(objective, point, current, True)
        target = point + whitening @ eigvecs @ (
            scaled_grad / np.maximum(np.abs(1 - eigvals), floor)
        )
        trial = yield target
        trial_objective = trial.log_likelihood - ridge @ target**2 / 2
        if trial_objective >= objective - _SUMMATION_NOISE * abs(objective):
            point = target
            current = trial
            objective = trial_objective
            floor = max(floor / 3, _LEAST_CURVATURE)
        else:
            floor = 6 * max(floor, np.abs(1 - eigvals).min())
    return _StopState(objective, point, current, False)


def _person_sums(blocks: Iterable[dict], all_coefs: np.ndarray) -> KeyedVectors:
    """Yield per-person sums, indexed by segment, statistic and person.

    Complete persons are batched together; each partial sum of a long panel is yielded separately.
    The statistics are the log-likelihood, the gradient and the upper triangle of the information.
    """
    pending_sums, pending_id = None, None
    for block in blocks:
        sums = np.array([_logit_sums(block, coefs) for coefs in all_coefs])
        if (is_long := block["slots"] != _WHOLE_PERSONS_KEY).any():
            yield from zip(
                block["slots"][is_long].tolist(), np.moveaxis(sums[..., is_long], 2, 0)
            )
            sums = sums[..., ~is_long]
        if len(person_ids := block["persons"][~is_long]):
            # Buffer the last person of each block, since their rows may continue in the next.
            if person_ids[0] == pending_id:
                sums[..., :1] += pending_sums
            elif pending_sums is not None:
                sums = np.concatenate([pending_sums, sums], axis=2)
            pending_sums = sums[..., -1:]
            pending_id = person_ids[-1]
            yield _WHOLE_PERSONS_KEY, sums[..., :-1]
    if pending_sums is not None:
        yield _WHOLE_PERSONS_KEY, pending_sums


def _logit_sums(block: dict, coefs: np.ndarray) -> np.ndarray:
    diffs = block["gaps"]
    probs, log_sum = softmax(np.tensordot(coefs, diffs, 1) + block["offset"])
    mean = np.einsum("kjn,jn->kn", diffs, probs)
    deviations = (diffs - mean[:, None]) * np.sqrt(probs)
    information = (
        np.einsum("jn,kjn->kn", row, deviations[k:]) for k, row in enumerate(deviations)
    )
    return np.add.reduceat(
        np.vstack([-log_sum, -mean, *information]), block["starts"], axis=1
    )


def _posterior_weighted_sums(persons: np.ndarray, shares: np.ndarray) -> SegmentSums:
    """Aggregate one model's rows of ``_person_sums``, weighted by the segment posteriors."""
    n_segments, n_sums, n_persons = persons.shape
    n_terms = (math.isqrt(8 * n_sums + 1) - 3) // 2
    with np.errstate(divide="ignore"):
        posteriors, log_likelihoods = softmax(persons[:, 0] + np.log(shares)[:, None])
    odds_idx = slice(n_segments * n_terms, None)
    scores = np.zeros((n_segments, n_segments * (n_terms + 1) - 1, n_persons))
    scores[:, odds_idx] = (np.eye(n_segments) - shares)[:, :-1, None]
    complete, (rows, columns) = np.zeros([scores.shape[1]] * 2), np.triu_indices(
        n_terms
    )
    complete[odds_idx, odds_idx] = (
        n_persons * (np.diag(shares) - np.outer(shares, shares))[:-1, :-1]
    )
    for segment, (sums, weights) in enumerate(zip(persons, posteriors)):
        coef_idx = slice(segment * n_terms, (segment + 1) * n_terms)
        scores[segment, coef_idx], block = (
            sums[1 : 1 + n_terms],
            complete[coef_idx, coef_idx],
        )
        block[rows, columns] = block[columns, rows] = sums[1 + n_terms :] @ weights
    weighted = scores * posteriors[:, None]
    gradients = weighted.sum(axis=0)
    missing = (weighted @ scores.mT).sum(axis=0) - gradients @ gradients.T
    person_counts = np.bincount(posteriors.argmax(axis=0), minlength=n_segments)
    return SegmentSums(
        log_likelihoods.sum(), person_counts, gradients.sum(axis=1), complete, missing
    )
