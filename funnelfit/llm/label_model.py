"""Estimate labeller accuracies from their agreement, without ground-truth labels.

Each labeller votes 1, -1 or 0 (abstain), and errors are assumed to be conditionally independent
given the true label (Dawid and Skene, 1979). Spark counts the vote patterns across all rows, and
expectation-maximisation runs on those counts. There are at most 3^n patterns for n labellers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Prior accuracy and its weight in pseudo-counts. The prior dominates when data is sparse.
_ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.85, 4
_STEPS, _TOLERANCE = 1000, 1e-6


@dataclass(frozen=True)
class LabelModel:
    """A latent class model in which only the first class is positive.

    ``shares`` holds the class priors, and ``approval`` holds P(vote = 1) by class and labeller.
    """

    shares: np.ndarray
    approval: np.ndarray

    @property
    def on_positives(self) -> np.ndarray:
        """Each labeller's accuracy on positive rows (sensitivity)."""
        return self.approval[0]

    @property
    def on_negatives(self) -> np.ndarray:
        """Each labeller's accuracy on negative rows (specificity)."""
        return 1 - np.average(self.approval[1:], axis=0, weights=self.shares[1:])

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each row of votes and each class."""
        log_likelihoods = (votes > 0) @ np.log(self.approval.T) + (
            votes < 0
        ) @ np.log1p(-self.approval.T)
        return log_likelihoods + np.log(self.shares)

    def memberships(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of votes."""
        log_probs = self.log_joint(votes)
        return np.exp(log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        return self.memberships(votes)[:, 0]


def vote(positive_condition: str = "false", negative_condition: str = "false") -> str:
    """Build SQL for a vote. The negative condition takes precedence; abstain if neither holds."""
    return f"CASE WHEN {negative_condition} THEN -1 WHEN {positive_condition} THEN 1 ELSE 0 END"


def fit_by_class(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit per-class accuracies for labellers that each detect only some kinds of negatives.

    With a single negative class, a rare kind that most labellers miss would be treated as noise
    among the positives. A second model therefore initialises one negative class per labeller, from
    the rows where it and at least one other labeller vote negative. The model with the lower
    Bayesian information criterion (BIC) is returned.
    """

    def m_step(memberships: np.ndarray) -> LabelModel:
        weighted_counts = memberships.T * counts
        class_counts = weighted_counts.sum(axis=1) + 1
        return LabelModel(
            class_counts / class_counts.sum(),
            _smoothed_rate(
                weighted_counts @ (votes > 0), weighted_counts @ (votes != 0)
            ),
        )

    def compute_bic(model: LabelModel) -> float:
        log_likelihood = counts @ np.logaddexp.reduce(model.log_joint(votes), axis=1)
        return (model.shares.size + model.approval.size) * np.log1p(
            counts.sum()
        ) - 2 * log_likelihood

    negative_votes = votes < 0
    has_multiple_negatives = negative_votes.sum(axis=1, keepdims=True) > 1
    initial_masks = (
        np.hstack([~has_multiple_negatives, negative])
        for negative in (
            has_multiple_negatives,
            negative_votes & has_multiple_negatives,
        )
    )
    models = (
        _run_em(m_step, votes, mask / mask.sum(axis=1, keepdims=True))
        for mask in initial_masks
    )
    return min(models, key=compute_bic)


def fit_symmetric(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit one accuracy per labeller with equal class priors. Also suits one-sided labellers.

    A single vote is uninformative under this model, so only rows with multiple votes are counted.
    """
    counts, uniform_prior = counts * (np.count_nonzero(votes, axis=1) > 1), np.full(
        2, 0.5
    )

    def m_step(memberships: np.ndarray) -> LabelModel:
        positives, negatives = memberships.T * counts
        correct_votes = positives @ (votes > 0) + negatives @ (votes < 0)
        accuracy = _smoothed_rate(correct_votes, counts @ (votes != 0)).clip(min=0.5)
        return LabelModel(uniform_prior, np.stack([accuracy, 1 - accuracy]))

    return _run_em(m_step, votes, sigmoid(np.outer(votes.sum(axis=1), [1, -1])))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _run_em(
    m_step: Callable[[np.ndarray], LabelModel],
    votes: np.ndarray,
    memberships: np.ndarray,
) -> LabelModel:
    for _ in range(_STEPS):
        model = m_step(memberships)
        memberships, previous_memberships = model.memberships(votes), memberships
        if np.allclose(memberships, previous_memberships, rtol=0, atol=_TOLERANCE):
            break
    return model


def _smoothed_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    return (successes + _ASSUMED_ACCURACY * _ASSUMED_VOTES) / (trials + _ASSUMED_VOTES)
