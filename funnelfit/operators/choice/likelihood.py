"""Per-block log-likelihoods and analytic derivatives for plain and nested logit models."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

import numpy as np

from funnelfit.operators.choice.blocks import Block, design
from funnelfit.operators.choice.model import ChoiceModel
from funnelfit.operators.choice.search import (
    PRECISE,
    Evaluation,
    OptimizationResult,
    Optimizer,
    newton,
    run_optimizer,
)
from funnelfit.operators.choice.spec import ChoiceSpec

OptimizerFactory = Callable[[ChoiceSpec, np.ndarray], Optimizer]


def softmax(values: np.ndarray, axis: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp along an axis. The softmax is 0 if all values are -inf."""
    max_value = values.max(axis, keepdims=True)
    probs = np.exp(values - np.where(max_value == -np.inf, 0.0, max_value))
    total = np.maximum(probs.sum(axis, keepdims=True), 1.0)
    probs /= total
    return probs, (max_value + np.log(total)).squeeze(axis)


def _weighted_outer_sum(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of outer products of the vectors along the first axis."""
    size = len(vectors)
    return (vectors * weights).reshape(size, -1) @ vectors.reshape(size, -1).T


def _evaluate_plain_logit(
    x_diff: np.ndarray, offset: np.ndarray, params: np.ndarray
) -> Evaluation:
    probs, log_sum = softmax(np.tensordot(params, x_diff, 1) + offset)
    mean = np.einsum("kjn,jn->kn", x_diff, probs)
    information = _weighted_outer_sum(x_diff - mean[:, None], probs)
    outer = mean @ mean.T
    return Evaluation(
        -log_sum.sum(), len(log_sum), -mean.sum(1), information, outer, outer
    )


def _evaluate_nested_logit(
    spec: ChoiceSpec,
    choice: np.ndarray,
    x_diff: np.ndarray,
    offset: np.ndarray,
    params: np.ndarray,
) -> Evaluation:
    """Compute the nested logit log-likelihood and its derivatives.

    The chosen alternative's utility is 0, so its log-probability is a function of the inclusive
    values. With ``W = d * logsum(V / d)`` for a nest of dissimilarity ``d``, it is
    ``(1 - 1/d) * W`` of the chosen nest minus ``logsum(W)`` over all nests. Derivatives are taken
    with one ``d`` per nest and mapped to the model's terms at the end.
    """
    num_linear = len(x_diff)
    num_situations = len(choice)
    nests = [
        [spec.alternatives.index(alt) for alt in members]
        for members in spec.nests.values()
    ]
    names = [*spec.utility_terms, *map(spec.dissimilarity_terms.get, spec.nests)]
    to_terms = np.array(
        [[name == term for name in names] for term in spec.terms], dtype=float
    )
    scales = np.where(to_terms.any(0), params @ to_terms, 1.0)[num_linear:]
    utility = np.tensordot(params[:num_linear], x_diff, 1) + offset

    within_probs, log_sums = zip(
        *(softmax(utility[nest] / d) for nest, d in zip(nests, scales))
    )
    inclusive_values = scales[:, None] * np.array(log_sums)
    nest_probs, log_total = softmax(inclusive_values)
    log_likelihood = -log_total.sum()
    nest_grads = np.zeros((len(names), len(nests), num_situations))
    gradients = np.zeros((len(names), num_situations))
    information = np.zeros((len(names), len(names)))
    for n, (nest, scale, probs) in enumerate(zip(nests, scales, within_probs)):
        scale_index = num_linear + n
        param_indices = [*range(num_linear), scale_index]
        neg_log_probs = -np.log(np.where(probs > 0, probs, 1.0))
        features = np.concatenate([x_diff[:, nest], neg_log_probs[None]])
        nest_grad = nest_grads[param_indices, n] = np.einsum(
            "kjn,jn->kn", features, probs
        )
        is_chosen = np.isin(choice, nest)
        chosen_value = np.where(is_chosen, inclusive_values[n], 0.0)
        weight = is_chosen * (1 - 1 / scale) - nest_probs[n]

        log_likelihood += (1 - 1 / scale) * chosen_value.sum()
        gradients[param_indices] += weight * nest_grad
        gradients[scale_index] += chosen_value / scale**2
        weighted_cov = _weighted_outer_sum(
            features - nest_grad[:, None], probs * weight / scale
        )
        information[np.ix_(param_indices, param_indices)] -= weighted_cov
        cross_term = nest_grad @ is_chosen / scale**2
        information[scale_index, param_indices] -= cross_term
        information[param_indices, scale_index] -= cross_term
        information[scale_index, scale_index] += 2 * chosen_value.sum() / scale**3
    mean_nest_grad = np.einsum("kjn,jn->kn", nest_grads, nest_probs)
    information += _weighted_outer_sum(nest_grads - mean_nest_grad[:, None], nest_probs)

    gradients = to_terms @ gradients
    information = to_terms @ information @ to_terms.T
    outer = gradients @ gradients.T
    return Evaluation(
        log_likelihood, num_situations, gradients.sum(1), information, outer, outer
    )


def evaluate_block(spec: ChoiceSpec, block: Block, params: np.ndarray) -> Evaluation:
    """Compute a block's log-likelihood and derivatives at ``params``.

    Overflow produces non-finite results, which make the optimizer backtrack.
    """
    x_diff, offset = design(spec, block)
    with np.errstate(all="ignore"):
        if spec.dissimilarity_terms:
            return _evaluate_nested_logit(spec, block["choice"], x_diff, offset, params)
        return _evaluate_plain_logit(x_diff, offset, params)


def block_probabilities(
    model: ChoiceModel, block: Block, excluded: Collection[str]
) -> np.ndarray:
    """Return probabilities by alternative and situation, treating ``excluded`` as unavailable."""
    spec = model.spec
    x_diff, offset = design(spec, block)
    utility = np.tensordot(model.vector[: len(x_diff)], x_diff, 1) + offset
    utility[[alt in excluded for alt in spec.alternatives]] = -np.inf
    within_probs = np.empty_like(utility)
    nest_ids = np.empty(len(utility), int)
    inclusive_values = []
    for nest_id, (nest, members) in enumerate(
        (spec.nests or {None: spec.alternatives}).items()
    ):
        alt_indices = [spec.alternatives.index(alt) for alt in members]
        scale = model.coefficients.get(spec.dissimilarity_terms.get(nest), 1.0)
        within_probs[alt_indices], log_sum = softmax(utility[alt_indices] / scale)
        nest_ids[alt_indices] = nest_id
        inclusive_values.append(scale * log_sum)
    return within_probs * softmax(np.array(inclusive_values))[0][nest_ids]


def case_log_likelihoods(model: ChoiceModel, block: Block) -> np.ndarray:
    """Return each case's log-likelihood, computed in log space to avoid underflow."""
    spec = model.spec
    x_diff, offset = design(spec, block)
    utility = np.tensordot(model.vector[: len(x_diff)], x_diff, 1) + offset
    log_numerator, inclusive_values = 0.0, []
    for nest, members in (spec.nests or {None: spec.alternatives}).items():
        in_nest = np.isin(spec.alternatives, members)
        scale = model.coefficients.get(spec.dissimilarity_terms.get(nest), 1.0)
        _, log_sum = softmax(utility[in_nest] / scale)
        log_numerator += (scale - 1) * np.where(in_nest[block["choice"]], log_sum, 0.0)
        inclusive_values.append(scale * log_sum)
    return log_numerator - softmax(np.array(inclusive_values))[1]


def create_optimizer(
    spec: ChoiceSpec, start: np.ndarray, tolerance: float = PRECISE
) -> Optimizer:
    """Create a plain or nested logit optimizer. Dissimilarities not in ``start`` begin at 1."""
    start = np.concatenate([start, np.ones(len(spec.terms) - len(start))])
    dissimilarities = slice(len(spec.utility_terms), None)
    return newton(start, not spec.dissimilarity_terms, dissimilarities, tolerance)


def fit_in_task(
    spec: ChoiceSpec, blocks: Sequence[Block], optimizer_factory: OptimizerFactory
) -> OptimizationResult:
    """Fit a plain logit locally on the few blocks held by a single task."""

    def evaluate(params: np.ndarray) -> Evaluation:
        total = sum(evaluate_block(spec, block, params).flat() for block in blocks)
        return Evaluation.from_flat(total, len(params))

    return run_optimizer(optimizer_factory(spec, np.zeros(len(spec.terms))), evaluate)
