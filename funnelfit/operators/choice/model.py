"""Choice models with user-supplied or fitted coefficients."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from funnelfit.operators.choice.spec import ChoiceSpec


class DissimilarityWarning(UserWarning):
    """A nest's dissimilarity exceeds 1, which may be inconsistent with utility maximisation."""


@dataclass(frozen=True)
class ChoiceModel:
    """A model specification with a coefficient for each term, sufficient for scoring."""

    spec: ChoiceSpec
    coefficients: Mapping[str, float]

    def __post_init__(self) -> None:
        if set(self.coefficients) != set(self.spec.terms):
            raise ValueError(
                f"give coefficients for exactly {', '.join(self.spec.terms)}"
            )

    @property
    def vector(self) -> np.ndarray:
        """The coefficients in the order of the specification's terms."""
        return np.array(
            [self.coefficients[term] for term in self.spec.terms], dtype=float
        )

    def slope(self, attribute: str) -> float:
        """Return an attribute's marginal utility, whether estimated or fixed as an offset."""
        return float(
            self.coefficients.get(attribute, 0) + self.spec.offsets.get(attribute, 0)
        )


@dataclass(frozen=True)
class CaseSummary:
    """Choice counts per alternative and a checksum of the cases used to fit a model.

    ``complete`` is true if every situation offered every alternative.
    """

    chosen: Mapping[str, int]
    complete: bool
    checksum: str

    @property
    def situations(self) -> int:
        """The number of cases."""
        return sum(self.chosen.values())


@dataclass(frozen=True)
class FittedModel(ChoiceModel):
    """A maximum-likelihood fit. ``persons`` is set for panel models only."""

    covariance: Sequence[Sequence[float]]
    log_likelihood: float
    iterations: int
    cases: CaseSummary
    persons: int | None = None

    def covariance_of(self, terms: Sequence[str]) -> np.ndarray:
        """Return the covariance submatrix for the given terms."""
        indices = [self.spec.terms.index(term) for term in terms]
        return np.array(self.covariance)[np.ix_(indices, indices)]

    def std_error(self, weights: Mapping[str, float]) -> float:
        """Return the standard error of a weighted sum of estimates."""
        vector = np.array(list(weights.values()), dtype=float)
        return float(
            np.sqrt(max(vector @ self.covariance_of(list(weights)) @ vector, 0.0))
        )

    @property
    def flags(self) -> list[str]:
        """Warning messages for dissimilarity estimates above 1."""
        terms = dict.fromkeys(self.spec.dissimilarity_terms.values())
        return [
            f"dissimilarity {term} is {self.coefficients[term]:.4g}, above 1"
            for term in terms
            if self.coefficients[term] > 1
        ]

    def warn_of_flags(self) -> None:
        """Issue a ``DissimilarityWarning`` for each message in ``flags``."""
        for message in self.flags:
            warnings.warn(message, DissimilarityWarning, stacklevel=2)
