"""Cross-nested logit: every alternative belongs partly to one nest in each of two trees.

Its weight is ``allocation`` in the first tree and the remainder in the second. All members of a
nest have the same weight, so the model's generating function is the weighted sum of those of the
two trees (Wen and Koppelman, 2001). This form stays smooth as a tree's weight goes to zero.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np

from funnelfit.operators.choice.blocks import Block, design
from funnelfit.operators.choice.fitting import CachedCases
from funnelfit.operators.choice.likelihood import softmax
from funnelfit.operators.choice.model import CaseSummary
from funnelfit.operators.choice.search import (
    Evaluation,
    OptimizationResult,
    bounded_bfgs,
    run_optimizers,
)
from funnelfit.operators.choice.sets import ChoiceSets
from funnelfit.operators.choice.spec import ChoiceSpec

ALLOCATION = "allocation"

# Caps the exponent in the allocation gradient when a zero-weight tree fits a case far better.
_STEEPEST_SLOPE = 30.0


class BoundWarning(UserWarning):
    """An estimate lies on a bound, so it is not a stationary point of the likelihood."""


@dataclass(frozen=True)
class CrossNestedSpec:
    """Two nested logits with the same utility terms.

    Dissimilarities are bounded between ``least_dissimilarity`` and 1.
    """

    first: ChoiceSpec
    second: ChoiceSpec
    least_dissimilarity: float = 0.1

    def __post_init__(self) -> None:
        if (
            not (self.first.nests and self.second.nests)
            or self.plain != self.second.plain()
        ):
            raise ValueError(
                "give two nest trees over the same alternatives and utility terms"
            )
        if len(set(self.terms)) != len(self.terms):
            raise ValueError(
                "the trees' dissimilarities and the allocation need their own names"
            )
        if not 0 < self.least_dissimilarity <= 1:
            raise ValueError("the least dissimilarity must be above 0 and at most 1")

    @property
    def plain(self) -> ChoiceSpec:
        """The multinomial logit with the same utility terms."""
        return self.first.plain()

    @property
    def terms(self) -> tuple[str, ...]:
        """All estimated terms, in parameter vector order."""
        return (
            *self.first.terms,
            *self.second.terms[len(self.second.utility_terms) :],
            ALLOCATION,
        )

    @property
    def bounds(self) -> dict[str, tuple[float, float]]:
        """The lower and upper bound of each term."""
        default_bounds = dict.fromkeys(self.terms, (self.least_dissimilarity, 1.0))
        utility_bounds = dict.fromkeys(self.first.utility_terms, (-np.inf, np.inf))
        return default_bounds | utility_bounds | {ALLOCATION: (0.0, 1.0)}


@dataclass(frozen=True)
class CrossNestedModel:
    """A cross-nested logit fitted by bound-constrained maximum likelihood."""

    spec: CrossNestedSpec
    coefficients: Mapping[str, float]
    log_likelihood: float
    cases: CaseSummary

    @property
    def flags(self) -> list[str]:
        """Warning messages for estimates that lie on a bound."""
        bounds = self.spec.bounds
        estimates = self.coefficients.items()
        return [
            f"{term} lies on its bound {x:g}"
            for term, x in estimates
            if x in bounds[term]
        ]


def fit_cross_nested(
    choice_sets: ChoiceSets, spec: CrossNestedSpec
) -> CrossNestedModel:
    """Fit a cross-nested logit on the usable situations and warn about estimates on a bound.

    The likelihood has several local maxima, so this runs a multi-start optimization and keeps the
    best result. Starting points derive from the multinomial logit, favouring each tree in turn and
    varying the other's dissimilarities. All runs share each pass over the data. Raises ``FitError``
    if every run fails.
    """

    def evaluate(points: Mapping[int, np.ndarray]) -> dict[int, Evaluation]:
        [flat_sums] = cases.sums(
            {0: partial(_flattened_sums, spec, np.array([*points.values()]))}
        ).values()
        totals = zip(points, np.split(flat_sums, len(points)))
        return {
            key: Evaluation.from_flat(total, len(spec.terms)) for key, total in totals
        }

    lower, upper = np.array(list(spec.bounds.values())).T
    with CachedCases(choice_sets, [spec.plain]) as cases:
        plain_model = cases.fit({"plain": spec.plain})["plain"]
        starts = (
            start.clip(lower, upper) for start in _starts(spec, plain_model.vector)
        )
        optimizers = {
            key: bounded_bfgs(start, lower, upper) for key, start in enumerate(starts)
        }
        outcomes = [
            outcome for _, outcome in sorted(run_optimizers(optimizers, evaluate))
        ]
    if not (
        converged := [
            outcome for outcome in outcomes if isinstance(outcome, OptimizationResult)
        ]
    ):
        raise outcomes[0]
    best = max(converged, key=lambda result: result.sums.log_likelihood)
    estimates = dict(zip(spec.terms, best.estimates.tolist()))
    model = CrossNestedModel(
        spec, estimates, best.sums.log_likelihood, plain_model.cases
    )
    for flag in model.flags:
        warnings.warn(flag, BoundWarning, stacklevel=2)
    return model


def cross_nested_sums(
    spec: CrossNestedSpec, point: np.ndarray, block: Block
) -> Evaluation:
    """Compute a block's log-likelihood and exact gradient.

    The information matrix is approximated by the outer product of gradients.
    """
    return _evaluate_at(spec, point, block["choice"], *design(spec.first, block))


def _flattened_sums(
    spec: CrossNestedSpec, points: np.ndarray, block: Block
) -> np.ndarray:
    """Concatenate the flattened sums at one or more points, building the design matrix once."""
    inputs = block["choice"], *design(spec.first, block)
    return np.concatenate(
        [_evaluate_at(spec, x, *inputs).flat() for x in np.atleast_2d(points)]
    )


def _starts(spec: CrossNestedSpec, plain: np.ndarray) -> list[np.ndarray]:
    sizes = [len(tree.terms) - len(plain) for tree in (spec.first, spec.second)]
    starts = []
    for allocation, other in product((0.8, 0.2), (0.9, 0.5, 0.2)):
        dissimilarities = np.repeat(
            [0.7, other] if allocation > 0.5 else [other, 0.7], sizes
        )
        starts.append(np.concatenate([0.8 * plain, dissimilarities, [allocation]]))
    return starts


@dataclass(frozen=True)
class _Nest:
    """Per-situation values for a nest. ``chosen_sum`` is ``log_sum`` where it is chosen, else 0."""

    term: str | None
    scale: float
    inside: np.ndarray
    within: np.ndarray
    log_sum: np.ndarray
    chosen: np.ndarray
    chosen_sum: np.ndarray


def _build_nests(
    tree: ChoiceSpec,
    values: Mapping[str, float],
    choice: np.ndarray,
    utility: np.ndarray,
) -> list[_Nest]:
    nests, terms = [], tree.dissimilarity_terms
    for name, members in tree.nests.items():
        is_member = np.isin(tree.alternatives, members)
        term = terms.get(name)
        within_probs, log_sum = softmax(
            utility[is_member] / (scale := values.get(term, 1.0))
        )
        chosen_sum = np.where(is_chosen := is_member.take(choice), log_sum, 0.0)
        nests.append(
            _Nest(term, scale, is_member, within_probs, log_sum, is_chosen, chosen_sum)
        )
    return nests


def _evaluate_at(
    spec: CrossNestedSpec,
    point: np.ndarray,
    choice: np.ndarray,
    gaps: np.ndarray,
    offset: np.ndarray,
) -> Evaluation:
    """Compute ``cross_nested_sums`` from a block's precomputed design matrix.

    The chosen alternative has utility 0. Given a nest's inclusive value W = d logsum(V / d), a
    tree's log numerator for the chosen alternative is (1 - 1/d) W of the chosen nest, and its log
    denominator is logsum(W) over all nests. Derivatives are accumulated per utility, so the design
    matrix is multiplied in only once.
    """
    utility = np.tensordot(point[: len(gaps)], gaps, 1) + offset
    terms = spec.terms
    values = dict(zip(terms, point))
    trees = [
        _build_nests(tree, values, choice, utility)
        for tree in (spec.first, spec.second)
    ]
    log_numers = np.array(
        [sum((nest.scale - 1) * nest.chosen_sum for nest in tree) for tree in trees]
    )
    inclusive_values = (
        np.array([nest.scale * nest.log_sum for nest in tree]) for tree in trees
    )
    nest_shares, log_denoms = zip(*map(softmax, inclusive_values))
    with np.errstate(divide="ignore"):
        log_weights = np.log([[point[-1]], [1 - point[-1]]])
    numer_shares, log_numer = softmax(log_numers + log_weights)
    denom_shares, log_denom = softmax(log_denoms + log_weights)

    utility_grad = np.zeros(utility.shape)
    gradients = np.zeros((len(terms), len(choice)))
    for tree, shares, numer_share, denom_share in zip(
        trees, nest_shares, numer_shares, denom_shares
    ):
        for nest, share in zip(tree, shares):
            inclusive_grad = (
                1 - 1 / nest.scale
            ) * numer_share * nest.chosen - denom_share * share
            utility_grad[nest.inside] += inclusive_grad * nest.within
            if nest.term:
                log_probs = np.log(np.maximum(nest.within, np.finfo(float).tiny))
                entropy = -np.einsum("jn,jn->n", nest.within, log_probs)
                direct_grad = numer_share * nest.chosen_sum / nest.scale
                gradients[terms.index(nest.term)] += (
                    inclusive_grad * entropy + direct_grad
                )
    np.einsum("kjn,jn->kn", gaps, utility_grad, out=gradients[: len(gaps)])
    for sign, log_ratios in ((1, log_numers - log_numer), (-1, log_denoms - log_denom)):
        gradients[-1] += sign * np.subtract(
            *np.exp(np.minimum(log_ratios, _STEEPEST_SLOPE))
        )
    log_likelihood = log_numer.sum() - log_denom.sum()
    outer = gradients @ gradients.T
    return Evaluation(
        log_likelihood, len(choice), gradients.sum(1), outer, outer, outer
    )
