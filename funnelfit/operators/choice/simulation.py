"""Per-task computation of the mixed logit likelihood, simulated with Halton draws.

A unit has one set of random coefficients: a person in a panel, otherwise a single situation. For
each draw, a unit's log-likelihood and its derivatives are sums over its situations. A long panel
can therefore be split anywhere, provided its partial sums are merged before averaging over draws.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import combinations, count, islice
from statistics import NormalDist
from typing import NamedTuple, TypedDict

import numpy as np
import pyarrow as pa

from funnelfit.operators.choice.blocks import Block, design
from funnelfit.operators.choice.likelihood import softmax
from funnelfit.operators.choice.search import Evaluation
from funnelfit.operators.choice.spec import ChoiceSpec

# Units are hashed into this many consecutive segments of the Halton sequence, so simulation errors
# offset each other and a unit's draws do not depend on row order or partitioning.
POINT_SETS = 64
_SKIPPED_POINTS = 100
# Keeps each step's arrays small enough to fit in the CPU cache.
_UTILITIES_PER_STACK = 100_000
_MAX_SAFE_EXPONENT = 300.0
# Longer panels are downweighted when computing optimizer steps, because the squared gradient grows
# quadratically with panel length.
_TYPICAL_PANEL_SIZE = 20


@lru_cache(maxsize=8)
def normal_points(dimensions: int, draws: int, sets: int = POINT_SETS) -> np.ndarray:
    """Generate standard normal Halton draws with axes (dimension, set, draw)."""
    primes = (n for n in count(2) if all(n % divisor for divisor in range(2, n)))
    uniform = np.zeros((dimensions, sets * draws))
    for row, base in zip(uniform, islice(primes, dimensions)):
        quotient = _SKIPPED_POINTS + np.arange(sets * draws)
        weight = 1.0
        while quotient.any():
            quotient, digit = np.divmod(quotient, base)
            weight /= base
            row += weight * digit
    return np.vectorize(NormalDist().inv_cdf)(uniform).reshape(dimensions, sets, draws)


class UnitStack(TypedDict):
    """A batch of units with the same number of situations and of non-chosen alternatives.

    ``gaps`` has axes (non-chosen alternative, situation, unit, term). If ``cut`` is true, the units
    may have more situations in other blocks, and also in other tasks when their ``slot`` is not -1.
    """

    unit: np.ndarray
    slot: np.ndarray
    point_set: np.ndarray
    gaps: np.ndarray
    offset: np.ndarray
    cut: bool


class UnitSums(NamedTuple):
    """Per-unit situation counts and sums. ``sums`` has axes (quantity, unit, draw)."""

    unit: np.ndarray
    point_set: np.ndarray
    situations: np.ndarray
    sums: np.ndarray


def stack_units(
    spec: ChoiceSpec, block: Block, batch: pa.RecordBatch
) -> list[UnitStack]:
    """Group a block's units by shape into dense stacks. The block must be sorted by unit."""
    unit, slot, point_set = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("unit", "slot", "point_set")
    )
    diffs, offset = design(spec, block)
    rows = np.arange(len(unit))
    offset[block["choice"], rows] = -np.inf
    alt_order = np.argsort(offset == -np.inf, axis=0, kind="stable")
    diffs = np.moveaxis(diffs, 0, 2)[alt_order, rows]
    offset = offset[alt_order, rows]

    unit_starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
    lengths = np.diff(unit_starts, append=len(unit))
    widths = np.maximum.reduceat((offset > -np.inf).sum(0), unit_starts)
    split_mask = slot[unit_starts] >= 0
    split_mask[[0, -1]] |= spec.panel
    shapes, shape_ids = np.unique(
        np.stack([lengths, widths, split_mask], 1), axis=0, return_inverse=True
    )
    stacks = []
    for shape_id, (length, width, is_split) in enumerate(shapes):
        starts = unit_starts[shape_ids == shape_id]
        starts = starts[np.argsort(point_set[starts], kind="stable")]
        chunk_size = max(
            1, _UTILITIES_PER_STACK // (spec.draws * (length * width + diffs.shape[2]))
        )
        for chunk in np.split(starts, range(chunk_size, len(starts), chunk_size)):
            situations = chunk + np.arange(length)[:, None]
            stacks.append(
                {
                    "unit": unit[chunk],
                    "slot": slot[chunk],
                    "point_set": point_set[chunk],
                    "gaps": np.ascontiguousarray(diffs[:width, situations]),
                    "offset": offset[:width, situations],
                    "cut": bool(is_split),
                }
            )
    return stacks


def sum_local_units(
    stacks: Iterable[UnitStack],
    sum_fn: Callable[[UnitStack], np.ndarray],
    cross_task_sums: dict[int, np.ndarray],
) -> Iterator[UnitSums]:
    """Yield the sums for units that are fully contained in this task.

    Partial sums for units that span tasks are accumulated in ``cross_task_sums``, to be finalized
    by ``assemble_split_units``.
    """
    pending: dict[tuple[object, int], tuple[int, np.ndarray]] = {}
    for stack in stacks:
        sums = sum_fn(stack)
        _, length, num_units, _ = stack["gaps"].shape
        if not stack["cut"]:
            yield UnitSums(
                stack["unit"], stack["point_set"], np.full(num_units, length), sums
            )
            continue
        partials = zip(
            stack["unit"],
            stack["slot"],
            stack["point_set"],
            np.split(sums, num_units, axis=1),
        )
        for unit, slot, point_set, partial_sum in partials:
            if slot >= 0:
                key = int(slot * POINT_SETS + point_set)
                cross_task_sums[key] = cross_task_sums.get(key, 0.0) + np.append(
                    length, partial_sum
                )
            else:
                num_situations, running_sum = pending.get((unit, point_set), (0, 0.0))
                pending[unit, point_set] = (
                    num_situations + length,
                    running_sum + partial_sum,
                )
    for (unit, point_set), (num_situations, sums) in pending.items():
        yield UnitSums(
            np.array([unit]), np.array([point_set]), np.array([num_situations]), sums
        )


def assemble_split_units(
    totals: Iterable[tuple[int, np.ndarray]], draws: int
) -> Iterator[UnitSums]:
    """Unpack the merged sums of units that span tasks. The ``unit`` field holds the slot."""
    for key, total in totals:
        slot, point_set = np.divmod([key], POINT_SETS)
        yield UnitSums(
            slot, point_set, total[:1].astype(int), total[1:].reshape(-1, 1, draws)
        )


def _matmul_by_unit(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> None:
    """Multiply (unit, a, b) by (b, unit, draw) into (a, unit, draw), with one product per unit."""
    np.matmul(np.ascontiguousarray(left), right.swapaxes(0, 1), out=out.swapaxes(0, 1))


class CoefficientDraws:
    """Utility coefficients at every Halton draw for a given parameter vector.

    The trailing array axes are (unit or point set, draw), which keeps NumPy's inner loops long.
    """

    def __init__(self, spec: ChoiceSpec, parameters: np.ndarray, points: np.ndarray):
        num_terms = len(spec.utility_terms)
        self.random = [spec.utility_terms.index(name) for name in spec.random]
        chol_indices = list(spec.spread_terms.values())
        # Each parameter affects one coefficient (or its log), with a loading of either 1 or a draw.
        self._target = np.array(
            [*range(num_terms), *(self.random[row] for row, _ in chol_indices)]
        )
        self._loadings = np.ones((len(parameters), *points.shape[1:]))
        self._loadings[num_terms:] = points[[column for _, column in chol_indices]]
        self._lognormal = np.array(
            [spec.random.get(t) == "lognormal" for t in spec.utility_terms]
        )
        self._pairs = np.triu_indices(num_terms)

        param_matrix = np.eye(num_terms)[:, self._target] * parameters
        self.coefficients = np.tensordot(param_matrix, self._loadings, 1)
        self.coefficients[self._lognormal] = np.exp(self.coefficients[self._lognormal])
        transform_derivative = np.where(
            self._lognormal[:, None, None], self.coefficients, 1.0
        )
        self._slopes = self._loadings * transform_derivative[self._target]

    def _choices(self, stack: UnitStack) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unit log-likelihoods and chosen and non-chosen probabilities for each draw."""
        width, length, num_units, num_terms = stack["gaps"].shape
        coefficients = self.coefficients.take(stack["point_set"], axis=1)
        utility = np.empty((width * length, *coefficients.shape[1:]))
        _matmul_by_unit(
            stack["gaps"].reshape(-1, num_units, num_terms).swapaxes(0, 1),
            coefficients,
            utility,
        )
        utility = utility.reshape(width, length, num_units, -1)
        if stack["offset"].any():
            utility += stack["offset"][..., None]
        shift = np.zeros((1, 1, 1))
        if utility.max() > _MAX_SAFE_EXPONENT:
            shift = np.maximum(utility.max(0), 0.0)
            utility -= shift
        other_probs = np.exp(utility, out=utility)
        chosen_exp = np.exp(-shift)
        total = sum(other_probs, start=chosen_exp)
        other_probs /= total
        return (
            -np.log(total).sum(0) - shift.sum(0),
            np.divide(chosen_exp, total, out=total),
            other_probs,
        )

    def log_likelihoods(self, stack: UnitStack) -> np.ndarray:
        """Return each unit's log-likelihood at each draw."""
        return self._choices(stack)[0][None]

    def derivatives(self, stack: UnitStack) -> np.ndarray:
        """Return the log-likelihoods, followed by their gradients and information matrices.

        Derivatives are with respect to the utility coefficients. A situation's information matrix
        is a sum over pairs of alternatives: the product of their probabilities times the outer
        product of their difference. Only the upper triangle is stored.
        """
        log_likelihood, chosen_prob, other_probs = self._choices(stack)
        diffs = stack["gaps"]
        unit_draw_shape = log_likelihood.shape
        _, _, num_units, num_terms = diffs.shape
        weights = np.array(
            [p_i * p_j for p_i, p_j in combinations([chosen_prob, *other_probs], 2)]
        )
        pair_diffs = np.array(
            [x_i - x_j for x_i, x_j in combinations([0.0, *diffs], 2)]
        )
        pair_diffs = pair_diffs.reshape(-1, num_units, num_terms).transpose(1, 2, 0)
        products = pair_diffs.take(self._pairs[0], 1) * pair_diffs.take(
            self._pairs[1], 1
        )

        sums = np.empty((1 + num_terms + products.shape[1], *unit_draw_shape))
        sums[0] = log_likelihood
        negated_diffs = -diffs.reshape(-1, num_units, num_terms).transpose(1, 2, 0)
        _matmul_by_unit(
            negated_diffs,
            other_probs.reshape(-1, *unit_draw_shape),
            sums[1 : 1 + num_terms],
        )
        _matmul_by_unit(
            products, weights.reshape(-1, *unit_draw_shape), sums[1 + num_terms :]
        )
        return sums

    def posterior_means(self, units: UnitSums) -> np.ndarray:
        """Return each unit's posterior mean for each random coefficient, given its choices."""
        weights, _ = softmax(units.sums[0], axis=1)
        return np.array(
            [
                np.vecdot(self.coefficients[term, units.point_set], weights)
                for term in self.random
            ]
        )

    def evaluate(self, unit_batches: Iterable[UnitSums]) -> Evaluation:
        """Average the units' ``derivatives`` over draws and transform them to parameter space."""
        num_terms, num_sets, num_draws = self.coefficients.shape
        num_params = len(self._target)
        log_likelihood = 0.0
        num_units = 0
        gradient = np.zeros(num_params)
        outer_product, damped_outer_product = np.zeros((2, num_params, num_params))
        # Units in a point set share a Jacobian, so sum by point set and apply the chain rule once.
        set_sums = np.zeros((num_terms + len(self._pairs[0]), num_sets, num_draws))
        for units in unit_batches:
            weights, log_sum = softmax(units.sums[0], axis=1)
            moments = units.sums[1:]
            for curvature, i, j in zip(moments[num_terms:], *self._pairs):
                curvature -= moments[i] * moments[j]
            moments *= weights
            scores = np.vecdot(
                moments[self._target], self._slopes.take(units.point_set, axis=1)
            )
            set_ids = np.flatnonzero(np.bincount(units.point_set))
            set_sums[:, set_ids] += (set_ids[:, None] == units.point_set).astype(
                float
            ) @ moments
            log_likelihood += (log_sum - np.log(num_draws)).sum()
            num_units += len(weights)
            gradient += scores.sum(1)
            outer_product += scores @ scores.T
            damped_outer_product += (
                scores
                * np.minimum(_TYPICAL_PANEL_SIZE / units.situations, 1)
                @ scores.T
            )
        information = outer_product + self._chain(
            set_sums[:num_terms], set_sums[num_terms:]
        )
        return Evaluation(
            log_likelihood,
            num_units,
            gradient,
            information,
            outer_product,
            damped_outer_product,
        )

    def _chain(self, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Apply the chain rule to map coefficient gradient and curvature to parameter curvature."""
        target = self._target
        num_params = len(self._target)
        jacobian = self._slopes.reshape(num_params, -1)
        loadings = self._loadings.reshape(num_params, -1)
        result = np.empty((num_params, num_params))
        for weights, i, j in zip(curvature, *self._pairs):
            rows, columns = target == i, target == j
            submatrix = jacobian[rows] * weights.ravel() @ jacobian[columns].T
            if i == j and self._lognormal[i]:
                submatrix -= jacobian[rows] * gradient[i].ravel() @ loadings[rows].T
            result[np.ix_(rows, columns)], result[np.ix_(columns, rows)] = (
                submatrix,
                submatrix.T,
            )
        return result
