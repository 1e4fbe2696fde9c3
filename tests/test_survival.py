"""Tests for survival curves against SQL and the Cox model against a brute-force likelihood."""

import datetime

import numpy as np
import pytest

from funnelfit.jobs.survival import survival_study
from funnelfit.operators.choice.search import FitError
from funnelfit.operators.paths import survival
from funnelfit.operators.paths.survival import RiskSets
from funnelfit.queries import paths
from funnelfit.queries.paths_sql import SURVIVAL_CURVES
from funnelfit.sources.store import read_stored_table
from funnelfit.sources.tables import WEB_SESSIONS
from tests.support import assert_same_rows, make_timestamp, collect_rows, run_sql, write

WAITS_SCHEMA = "channel string, wait_seconds bigint, converted boolean"


def partial_likelihood(observations, coefficients):
    """Return the Cox partial log-likelihood, using Efron's method for ties.

    Coefficients may be complex. Channels without a coefficient are excluded.
    """
    channels, times, converted = map(
        np.array, zip(*(obs for obs in observations if obs[0] in coefficients))
    )
    risks = np.exp([coefficients[channel] for channel in channels])
    total = 0
    for time in set(times[converted]):
        tied_risks = risks[converted & (times == time)]
        efron_correction = (
            np.arange(len(tied_risks)) / len(tied_risks) * tied_risks.sum()
        )
        total += (
            np.log(tied_risks).sum()
            - np.log(risks[times >= time].sum() - efron_correction).sum()
        )
    return total


def assert_cox_maximum(observations, rows, baseline):
    coefficients = {
        row["channel"]: np.log(row["hazard_ratio"])
        for row in rows
        if row.get("std_error")
    }

    def compute_gradient(point):
        perturbed = (
            {baseline: 0, **dict(zip(coefficients, point + 1e-30j * unit))}
            for unit in unit_vectors
        )
        return np.array(
            [
                partial_likelihood(observations, params).imag * 1e30
                for params in perturbed
            ]
        )

    point = np.array(list(coefficients.values()))
    unit_vectors = np.eye(len(coefficients))
    gradient = compute_gradient(point)
    information = [
        (gradient - compute_gradient(point + 1e-6 * unit)) * 1e6
        for unit in unit_vectors
    ]
    assert {baseline, *coefficients} == {
        channel for channel, _, converted in observations if converted
    }
    assert gradient == pytest.approx(0, abs=1e-7)
    std_errors = [row["std_error"] for row in rows if row["channel"] in coefficients]
    assert std_errors == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(information))), rel=1e-4
    )


def test_survival_curves_match_sql(spark, data_dir):
    report = paths.time_to_purchase_study(spark, data_dir)
    assert_same_rows(
        report.drop("hazard_ratio", "std_error"), run_sql(data_dir, SURVIVAL_CURVES)
    )


@pytest.mark.usefixtures("skewed")
def test_survival_study_on_edge_cases_with_hot_keys(spark, odd_dir):
    report = paths.time_to_purchase_study(spark, odd_dir)
    curves = run_sql(odd_dir, SURVIVAL_CURVES)
    assert_same_rows(report.drop("hazard_ratio", "std_error"), curves)
    observations = [
        (channel, duration, converted)
        for channel, duration, _, purchases, censored, _ in collect_rows(curves)
        for converted in [True] * purchases + [False] * censored
    ]
    hazard_ratios = report.select("channel", "hazard_ratio", "std_error").distinct()
    assert_cox_maximum(observations, hazard_ratios.toArrow().to_pylist(), "Direct")


def test_cox_fit_is_exact_when_large_tie_group_is_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(survival, "TIED_TERMS", 7)
    monkeypatch.setattr(survival, "_TERMS_PER_TASK", 200)
    rng = np.random.default_rng(4)
    relative_hazards = {"base": 1, "fast": 2, "slow": 0.5, "never": 1}
    observations = [
        (
            channel,
            int(rng.exponential(2.5 / hazard)),
            channel != "never" and rng.random() < 0.8,
        )
        for channel, hazard in relative_hazards.items()
        for _ in range(400)
    ]
    risk_sets = RiskSets(
        spark.createDataFrame(observations, WAITS_SCHEMA), [*relative_hazards, "absent"]
    )
    rows = risk_sets.hazard_ratios("base")
    assert_cox_maximum(observations, rows, "base")
    hazard_ratios = [row.get("hazard_ratio") for row in rows]
    assert hazard_ratios == [
        1,
        pytest.approx(2, rel=0.2),
        pytest.approx(0.5, rel=0.2),
        None,
        None,
    ]
    assert risk_sets.hazard_ratios("never") == [
        {"channel": row["channel"]} for row in rows
    ]


def test_survival_study_matches_hand_computed_values_and_raises_on_separation(
    spark, tmp_path
):
    sessions = [
        ("GA1", 1, "Radio", make_timestamp(1), 1, 0),
        ("GA2", 1, "Radio", make_timestamp(1, 1), 0, 0),
        ("GA3", 1, "Email", make_timestamp(1, 1, 90.9), 1, 1),
        ("GA4", 2, "Radio", make_timestamp(2, 23, 3550), 0, 0),
        ("GA5", 3, None, make_timestamp(2), 0, 1),
    ]
    sessions_path = write(tmp_path, WEB_SESSIONS, sessions)
    date_range = [datetime.date(2017, 1, d) for d in (1, 2)]
    with pytest.raises(FitError, match="separated"):
        survival_study(
            spark, sessions_path, tmp_path, *date_range, "purchase", ["Radio"], "Radio"
        )
    assert not (tmp_path / "curves").exists()
    assert_same_rows(
        survival_study(
            spark, sessions_path, tmp_path, *date_range, "signup", ["Radio"], "Radio"
        ),
        [
            ("Radio", 0, 3, 1, 0, 2 / 3, 1.0, None),
            ("Radio", 50, 2, 0, 1, 2 / 3, 1.0, None),
            ("Radio", 90, 1, 1, 0, 0.0, 1.0, None),
            ("Other", 86_400, 1, 0, 1, 1.0, None, None),
        ],
    )
    expected_durations = [
        (1, 1, "Radio", 0, True),
        (1, 2, "Radio", 90, True),
        (2, 1, "Radio", 50, False),
    ]
    expected_durations.append((3, 1, "Other", 86_400, False))
    assert_same_rows(read_stored_table(spark, tmp_path / "waits"), expected_durations)
    hazard_ratios = read_stored_table(spark, tmp_path / "hazard_ratios")
    assert_same_rows(hazard_ratios, [("Radio", 1.0, None), ("Other", None, None)])
