"""Tests for latent-class logit standard errors against a brute-force log-likelihood Hessian."""

import math
from dataclasses import replace

import numpy as np
import pytest

from funnelfit.operators.choice.segment_inference import taste_rows
from funnelfit.operators.choice.segments import SegmentCases
from funnelfit.queries import fits
from funnelfit.queries.choice_tables import load_rail_sets
from funnelfit.studies import RAIL_MODELS
from tests import brute_force as brute
from tests.support import collect_by_key

SPEC = RAIL_MODELS["fixed"]


def compute_joint_likelihoods(data, point):
    """Return joint log-likelihoods by segment and person.

    `point` holds both segments' coefficients followed by the first segment's share.
    """
    coefficients = [dict(zip(SPEC.terms, row)) for row in point[:-1].reshape(2, -1)]
    _, log_likelihoods = brute.unit_log_likelihoods(
        data, data.table.id.astype(int), coefficients
    )
    return log_likelihoods + np.log([[point[-1]], [1 - point[-1]]])


def test_segment_summary_matches_finite_difference_hessian(spark, data_dir):
    report = collect_by_key(
        fits.rail_segment_summary(spark, data_dir), "segment", "term"
    )
    rows = [report[n, term] for n in (1, 2) for term in SPEC.terms]
    data = brute.load_rail(data_dir)
    point = np.array([*(row.estimate for row in rows), rows[0].share])
    std_errors = np.array([*(row.std_error for row in rows), rows[0].share_std_error])

    def objective(params):
        return (
            np.logaddexp.reduce(compute_joint_likelihoods(data, params)).sum()
            - params[:-1] @ params[:-1] / 2
        )

    def compute_information_entry(step_i, step_j):
        signs = [(a, b) for a in (1, -1) for b in (1, -1)]
        second_difference = sum(
            a * b * objective(point + a * step_i + b * step_j) for a, b in signs
        )
        return -second_difference / (4 * step_i.sum() * step_j.sum())

    steps = np.diag(std_errors / 200)
    covariance = np.linalg.inv(
        [
            [compute_information_entry(step_i, step_j) for step_i in steps]
            for step_j in steps
        ]
    )
    assert std_errors == pytest.approx(np.sqrt(np.diag(covariance)), rel=1e-3)
    for row, contrast in zip(rows, np.eye(11)[:5] - np.eye(11)[5:10]):
        z_value = contrast @ point / math.sqrt(contrast @ covariance @ contrast)
        assert row.differs_p_value == pytest.approx(
            math.erfc(abs(z_value) / 2**0.5), abs=1e-3
        )

    log_joint = compute_joint_likelihoods(data, point)
    log_posteriors = log_joint - np.logaddexp.reduce(log_joint)
    for segment, row in enumerate(rows[::5]):
        member_log_posteriors = log_posteriors[
            :, log_posteriors.argmax(axis=0) == segment
        ]
        entropy = -(np.exp(member_log_posteriors) * member_log_posteriors).sum(
            axis=0
        ).mean() / math.log(2)
        expected = (
            member_log_posteriors.shape[1],
            np.exp(member_log_posteriors[segment]).mean(),
            entropy,
        )
        assert (row.persons, row.certainty, row.entropy) == pytest.approx(expected)


@pytest.mark.usefixtures("skewed")
def test_single_segment_std_errors_match_standard_logit(spark, odd_dir):
    with SegmentCases(load_rail_sets(spark, odd_dir), SPEC) as cases:
        [model] = cases.fit_segments([1], penalty=0)
        rows = taste_rows(cases, model)
        with pytest.raises(ValueError, match="different cases"):
            taste_rows(cases, replace(model, cases=replace(model.cases, checksum="0")))
    covariance = np.linalg.inv(
        brute.information(brute.load_rail(odd_dir), model.coefficients[0])
    )
    assert [row["std_error"] for row in rows] == pytest.approx(
        np.sqrt(np.diag(covariance))
    )
    assert {(row["differs_p_value"], row["share_std_error"]) for row in rows} == {
        (None, 0)
    }
