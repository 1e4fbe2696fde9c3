"""Uncertainty estimates for latent-class logit coefficients, shares and segment memberships."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from funnelfit.functions.sql import aliased_columns
from funnelfit.functions.tails import chi_square_p_value
from funnelfit.operators.choice.search import invert
from funnelfit.operators.choice.segments import SegmentCases, SegmentModel

TASTE_COLUMNS = (
    "segment int, term string, estimate double, std_error double, differs_p_value double, "
    "share double, share_std_error double"
)


def segment_covariance(cases: SegmentCases, model: SegmentModel) -> np.ndarray:
    """Return the covariance matrix of the segment coefficients followed by the share log-odds.

    Log-odds are relative to the last segment. One pass computes the observed information, which
    accounts for unknown segment membership (Louis, 1982), and the ridge penalty is added to it.
    Raises ``FitError`` if the segments are not identifiable.
    """
    if (cases.spec, cases.census) != (model.spec, model.cases):
        raise ValueError("the model was fitted to different cases")
    coefs = _coefficient_matrix(model).ravel()
    shares = np.array(model.shares)
    point = np.append(coefs, np.log(shares[:-1] / shares[-1]))
    [sums] = cases.sums_at({"fit": point}).values()
    ridge = model.penalty * (np.arange(len(point)) < len(coefs))
    return invert(sums.complete - sums.missing + np.diag(ridge))


def taste_rows(cases: SegmentCases, model: SegmentModel) -> list[dict]:
    """Return one row per segment and term, matching the ``TASTE_COLUMNS`` schema.

    ``differs_p_value`` comes from a Wald test that the term's coefficient is equal across
    segments, conditional on the segment count. It is null if there is only one segment.
    """
    covariance = segment_covariance(cases, model)
    coefs = _coefficient_matrix(model)
    indices = np.arange(coefs.size).reshape(coefs.shape)
    shares = np.array(model.shares)
    jacobian = (np.diag(shares) - np.outer(shares, shares))[:, :-1]
    log_odds_cov = covariance[coefs.size :, coefs.size :]
    share_std_errors = np.sqrt(np.diag(jacobian @ log_odds_cov @ jacobian.T))
    p_values = [
        _equality_p_value(coefs.flat[ix], covariance[np.ix_(ix, ix)])
        for ix in indices.T
    ]
    return [
        {
            "segment": segment + 1,
            "term": model.spec.terms[k],
            "estimate": coefs[segment, k],
            "std_error": math.sqrt(covariance[param_idx, param_idx]),
            "differs_p_value": p_values[k],
            "share": shares[segment],
            "share_std_error": share_std_errors[segment],
        }
        for (segment, k), param_idx in np.ndenumerate(indices)
    ]


def summarise_memberships(memberships: DataFrame) -> DataFrame:
    """Aggregate the ``persons`` count and classification quality per assigned ``segment``.

    ``certainty`` is the mean posterior of that segment, or the expected share correctly assigned.
    ``entropy`` is normalised from 0 (certain membership) to 1 (uniform posteriors).
    """
    entropy_expr = (
        "aggregate(posteriors, 0D, (total, p) -> total - coalesce(p * ln(p), 0))"
    )
    return memberships.groupBy("segment").agg(
        *aliased_columns(
            persons="count(*)",
            certainty="avg(array_max(posteriors))",
            entropy=f"avg(coalesce(try_divide({entropy_expr}, ln(size(posteriors))), 0))",
        )
    )


def _coefficient_matrix(model: SegmentModel) -> np.ndarray:
    return np.array(
        [[coefs[term] for term in model.spec.terms] for coefs in model.coefficients]
    )


def _equality_p_value(values: np.ndarray, covariance: np.ndarray) -> float | None:
    if len(values) < 2:
        return None
    contrasts = np.diff(np.eye(len(values)), axis=0)
    diffs = contrasts @ values
    precision = invert(contrasts @ covariance @ contrasts.T)
    return chi_square_p_value(float(diffs @ precision @ diffs), len(diffs))
