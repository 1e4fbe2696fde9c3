"""Slopes for a catalogue logit's numeric attributes, such as price, shared by all items."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from funnelfit.functions.sql import aliased_columns
from funnelfit.operators.choice.search import FitError, invert

CHOICES_PER_UNIT = 1000

_SPREAD_TOLERANCE = 1e-7


class PassResult(NamedTuple):
    """Result of one pass over the offers.

    ``products`` holds the scaled inner products of the new gradient with each stored gradient.
    """

    log_likelihood: float
    objective: float
    imbalance: float
    products: np.ndarray


def separation_error() -> FitError:
    """Build the error for perfect separation, where the slopes can grow without bound."""
    return FitError("separated", "the attributes predict some choices perfectly")


def curvature_at_zero(cells: DataFrame, n_attributes: int) -> np.ndarray:
    """Compute the within-situation covariance of the attributes, summed over all situations."""
    if not n_attributes:
        return np.zeros((0, 0))
    pairs = list(zip(*np.triu_indices(n_attributes)))
    moments = {f"mean_{a}": f"gaps[{a}]" for a in range(n_attributes)}
    moments |= {f"mean_{a}_{b}": f"gaps[{a}] * gaps[{b}]" for a, b in pairs}
    mean_cols = aliased_columns(
        **{name: f"sum(copies / size * {sql})" for name, sql in moments.items()}
    )
    cov_exprs = (
        f"coalesce(sum(mean_{a}_{b} - mean_{a} * mean_{b}), 0)" for a, b in pairs
    )
    upper = np.zeros((n_attributes, n_attributes))
    upper[np.triu_indices(n_attributes)] = (
        cells.groupBy("situation").agg(*mean_cols).selectExpr(*cov_exprs).first()
    )
    return upper + np.triu(upper, 1).T


class Slopes:
    """One unpenalised slope per attribute, updated with the same gradient weights as the constants.

    Steps are preconditioned by the inverse ``curvature``, so the attributes' units do not matter.
    The objective includes the linear term ``tilt @ values``. ``spreads`` holds each attribute's
    root mean square distance from the chosen offer, under the probabilities of the last pass.
    """

    def __init__(self, curvature: np.ndarray, situations: int):
        self._scale = invert(curvature) if len(curvature) else curvature
        self._gradients, self.situations = [], situations
        self._first_spreads = self.spreads = np.sqrt(curvature.diagonal() / situations)
        self._base = self.values = self.tilt = np.zeros(len(curvature))

    def __len__(self) -> int:
        return len(self.values)

    def move(self, weights: np.ndarray) -> np.ndarray:
        """Step from the base by a weighted sum of gradients and return the new slopes.

        Only the first ``len(weights)`` stored gradients are used; the rest are dropped.
        """
        del self._gradients[len(weights) :]
        step = weights @ np.reshape(self._gradients, (len(weights), len(self)))
        self.values = self._base + self._scale @ step
        return self.values

    def complete(self, result: PassResult, moments: np.ndarray) -> PassResult:
        """Add the slopes' contribution to the ``result`` computed for the constants.

        ``moments`` holds the sums of the expected gaps, followed by those of the squared gaps.
        """
        gap_sums, squared_gap_sums = np.reshape(moments, (2, len(self)))
        self.spreads = np.sqrt(squared_gap_sums / self.situations)
        if (self.spreads < _SPREAD_TOLERANCE * self._first_spreads).any():
            raise separation_error()
        self._gradients.append(grad := self.tilt - gap_sums)
        imbalances = (
            np.abs(grad) / self.spreads / (1 + self.situations / CHOICES_PER_UNIT)
        )
        return PassResult(
            result.log_likelihood,
            result.objective + self.tilt @ self.values,
            imbalances.max(initial=result.imbalance),
            result.products
            + [stored_grad @ self._scale @ grad for stored_grad in self._gradients],
        )

    def rebase(self) -> None:
        """Use the current slopes as the base and keep only the latest gradient."""
        self._base, self._gradients = self.values, self._gradients[-1:]
