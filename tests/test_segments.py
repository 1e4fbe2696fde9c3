"""Tests for latent-class logits against per-person likelihoods and known synthetic segments."""

import math

import numpy as np
import pytest

from funnelfit.jobs.segments import segment_study
from funnelfit.operators.choice import segments
from funnelfit.operators.choice.search import FitError
from funnelfit.operators.choice.segments import SegmentCases
from funnelfit.plans.skew import HEAVY_ROWS_SETTING
from funnelfit.queries.choice_tables import load_rail_sets
from funnelfit.sources.store import read_stored_table
from funnelfit.sources.tables import RAIL_CHOICES
from funnelfit.studies import RAIL_MODELS
from tests import brute_force as brute
from tests.support import (
    collect_by_key,
    simulate_executor_loss,
    override_setting,
    expect_failure_before_publish,
    write,
)

SPEC = RAIL_MODELS["fixed"]
TRUE_COEFFICIENTS = np.array([[1.5, 0.2, 0.5, 0.0, 0.3], [0.2, 1.5, -0.5, 1.0, -0.3]])


def reference_mixture(data, shares, coefficients):
    """Return the person IDs, their posterior segment probabilities and the log-likelihood."""
    person_ids, log_likelihoods = brute.unit_log_likelihoods(
        data, data.table.id.astype(int), coefficients
    )
    log_joint = log_likelihoods + np.log(shares)[:, None]
    log_marginals = np.logaddexp.reduce(log_joint, axis=0)
    return person_ids, np.exp(log_joint - log_marginals), log_marginals.sum()


def assert_at_maximum(data, shares, coefficients, segment_sizes, log_likelihood):
    person_ids, posteriors, expected_log_likelihood = reference_mixture(
        data, shares, coefficients
    )
    assert log_likelihood == pytest.approx(expected_log_likelihood) and list(
        shares
    ) == sorted(shares, reverse=True)
    assert shares == pytest.approx(posteriors.mean(axis=1), abs=1e-5)
    assert (
        segment_sizes
        == np.bincount(posteriors.argmax(axis=0), minlength=len(shares)).tolist()
    )
    for segment_coefs, weights in zip(coefficients, posteriors):
        gradient = weights[
            person_ids.searchsorted(data.table.id)
        ] @ brute.case_gradients(data, segment_coefs)
        scale = np.sqrt(np.diag(brute.information(data, segment_coefs)))
        assert (gradient - list(segment_coefs.values())) / scale == pytest.approx(
            0, abs=1e-3
        )
    return dict(zip(person_ids.tolist(), posteriors.T))


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic choices: 70% of persons are in segment 1; person 0 has 1/3 of the rows."""
    rng = np.random.default_rng(7)
    output_dir = tmp_path_factory.mktemp("planted")
    person_ids = rng.permutation(np.append(np.arange(1, 1001).repeat(12), [0] * 6000))
    trips = rng.normal(size=(len(person_ids), 8))
    coefficients = TRUE_COEFFICIENTS[1 * (person_ids % 10 >= 7)]
    utility_diff = ((trips[:, :4] - trips[:, 4:]) * coefficients[:, :4]).sum(
        axis=1
    ) + coefficients[:, 4]
    choices = np.where(
        utility_diff + rng.logistic(size=len(utility_diff)) > 0, "B", "A"
    )
    write(
        output_dir,
        RAIL_CHOICES,
        zip(range(len(utility_diff)), person_ids, choices.tolist(), *trips.T),
    )
    return str(output_dir)


def test_segment_study_reports_maxima_and_assigns_every_person(spark, folder, tmp_path):
    choices_path = RAIL_CHOICES.path_in(folder)
    data = brute.load_rail(folder)
    with expect_failure_before_publish("report/_commits/00000001"):
        segment_study(spark, choices_path, tmp_path)
    report = collect_by_key(
        segment_study(spark, choices_path, tmp_path), "segments", "segment", "term"
    )
    assert len(report) == 30 and len(list(tmp_path.glob("models/*/*.json"))) == 3

    bics, posteriors = {}, {}
    for num_segments in (1, 2, 3):
        rows = [
            [report[num_segments, n + 1, term] for term in SPEC.terms]
            for n in range(num_segments)
        ]
        shares, segment_sizes, (log_likelihood, *_) = zip(
            *(segment_rows[0][4:7] for segment_rows in rows)
        )
        coefficients = [
            {row.term: row.estimate for row in segment_rows} for segment_rows in rows
        ]
        posteriors[num_segments] = assert_at_maximum(
            data, shares, coefficients, list(segment_sizes), log_likelihood
        )
        bics[num_segments] = (6 * num_segments - 1) * math.log(
            data.table.id.nunique()
        ) - 2 * log_likelihood
    best_num_segments = min(bics, key=bics.get)
    for row in report.values():
        assert (row.bic, row.best) == (
            pytest.approx(bics[row.segments]),
            row.segments == best_num_segments,
        )
    memberships = collect_by_key(
        read_stored_table(spark, tmp_path / "memberships"), "person_id"
    )
    assert memberships.keys() == posteriors[best_num_segments].keys()
    for person_id, probabilities in posteriors[best_num_segments].items():
        assert memberships[person_id][1:] == (
            pytest.approx(probabilities),
            probabilities.argmax() + 1,
        )
    assert (
        not read_stored_table(spark, tmp_path / "quarantine")
        .where("reason = 'no_person'")
        .isEmpty()
    )


@pytest.mark.parametrize("heavy_rows", ["1000", "100000"])
def test_recovers_true_segments_from_skewed_panel(spark, planted_dir, heavy_rows):
    with (
        override_setting(spark, HEAVY_ROWS_SETTING, heavy_rows),
        SegmentCases(load_rail_sets(spark, planted_dir), SPEC) as cases,
    ):
        assert cases.census.situations == 18_000 and simulate_executor_loss(spark)
        [model] = cases.fit_segments([2], starts=3)
    fit_result = model.shares, model.coefficients, model.persons, model.log_likelihood
    assert_at_maximum(brute.load_rail(planted_dir), *fit_result)
    assert model.shares == pytest.approx([0.7, 0.3], abs=0.02)
    estimates = [list(segment_coefs.values()) for segment_coefs in model.coefficients]
    assert estimates == pytest.approx(TRUE_COEFFICIENTS, abs=0.15)


def test_derivatives_match_finite_differences(spark, odd_dir):
    point = np.random.default_rng(1).normal(scale=0.02, size=17)
    step = 1e-6
    perturbed = {
        (k, sign): point + sign * step * np.eye(17)[k]
        for k in range(17)
        for sign in (1, -1)
    }
    with SegmentCases(load_rail_sets(spark, odd_dir), SPEC) as cases:
        sums = cases.sums_at({"at": point, **perturbed})
    for k, information in enumerate(sums["at"].complete - sums["at"].missing):
        forward, backward = sums[k, 1], sums[k, -1]
        numeric_derivative = (forward.log_likelihood - backward.log_likelihood) / (
            2 * step
        )
        assert sums["at"].gradient[k] == pytest.approx(
            numeric_derivative, rel=1e-5, abs=1e-6
        )
        numeric_information = (backward.gradient - forward.gradient) / (2 * step)
        assert information == pytest.approx(numeric_information, rel=1e-4, abs=1e-4)


def test_failed_fit_writes_no_report(spark, planted_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "MOST_PASSES", 1)
    with pytest.raises(FitError, match="unconverged"):
        segment_study(spark, RAIL_CHOICES.path_in(planted_dir), tmp_path, segments=[1])
    with pytest.raises(FitError, match="singular"):
        segment_study(spark, write(tmp_path, RAIL_CHOICES, []), tmp_path)
    assert not (tmp_path / "report").exists() and not (tmp_path / "models").exists()
