"""Test that mixed logits match numerical integration for any row order and partitioning."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from funnelfit.operators.choice.fitting import fit_logit
from funnelfit.operators.choice.mixed import fit_mixed, person_tastes
from funnelfit.operators.choice.model import ChoiceModel
from funnelfit.operators.choice.scoring import score_offers
from funnelfit.operators.choice.simulation import POINT_SETS, normal_points
from funnelfit.plans import skew
from funnelfit.plans.passes import CachedBlocks
from funnelfit.plans.skew import HEAVY_ROWS_SETTING
from funnelfit.queries import fits, scoring
from funnelfit.queries.choice_tables import load_travel_sets
from funnelfit.sources.tables import RAIL_CHOICES
from funnelfit.studies import RAIL, RAIL_MODELS, TRAVEL_MODELS
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    collect_by_key,
    frame,
    simulate_executor_loss,
    override_setting,
)

RAIL_RANDOM = {"time": False, "change": False, "comfort": True}
TRAVEL_RANDOM = {"duration": False, "transfers": False}


def integrated_log_likelihoods(data, units, estimates, random, points):
    """Return each unit's log-likelihood, integrating out the random coefficients on a grid."""
    nodes, weights = brute.normal_grid(len(random), points)
    _, ll = brute.unit_log_likelihoods(
        data, units, brute.taste_draws(estimates, random, nodes)
    )
    return np.logaddexp.reduce(ll + np.log(weights)[:, None], axis=0)


@pytest.mark.parametrize(
    ("query", "load", "unit", "random", "points"),
    [
        (fits.mixed_logit, brute.load_rail, "id", RAIL_RANDOM, 7),
        (
            fits.unequal_sets_mixed_logit,
            brute.load_travel,
            "situation_id",
            TRAVEL_RANDOM,
            15,
        ),
    ],
)
def test_fit_approximately_maximizes_exact_likelihood(
    spark, data_dir, query, load, unit, random, points
):
    rows = query(spark, data_dir).collect()
    data = load(data_dir)
    estimates = {row.term: row.estimate for row in rows}
    exact_ll = integrated_log_likelihoods(
        data, data.table[unit], estimates, random, points
    )
    assert rows[0].situations == len(data.table)
    assert rows[0].log_likelihood == pytest.approx(exact_ll.sum(), rel=0.005)

    scores = []
    for row in rows:
        perturbed = {**estimates, row.term: row.estimate + 1e-4 * row.std_error}
        scores.append(
            (
                integrated_log_likelihoods(
                    data, data.table[unit], perturbed, random, points
                )
                - exact_ll
            )
            * 1e4
        )
    scores = np.array(scores)
    covariance = np.linalg.inv(scores @ scores.T)
    gradient = scores.sum(1)
    assert gradient @ covariance @ gradient / 2 < 0.001 * abs(exact_ll.sum())


def simulated_log_likelihoods(data, units, estimates, random, nodes):
    """Simulate each unit's log-likelihood on its own nodes, shaped (situation, dimension, draw)."""
    _, ll = brute.unit_log_likelihoods(
        data, units, brute.taste_draws(estimates, random, nodes)
    )
    return np.logaddexp.reduce(ll, axis=0) - np.log(len(ll))


@pytest.mark.parametrize(
    ("query", "load", "unit", "random"),
    [
        (fits.mixed_logit, brute.load_rail, "id", RAIL_RANDOM),
        (
            fits.unequal_sets_mixed_logit,
            brute.load_travel,
            "situation_id",
            TRAVEL_RANDOM,
        ),
    ],
)
def test_fit_and_standard_errors_match_reference_on_same_draws(
    spark, data_dir, query, load, unit, random
):
    rows = query(spark, data_dir).collect()
    data = load(data_dir)
    estimates = {row.term: row.estimate for row in rows}
    units = data.table[unit].astype("int64")
    hashed = spark.createDataFrame(units.to_frame()).selectExpr(
        f"pmod(xxhash64({unit}), {POINT_SETS})"
    )
    nodes = normal_points(len(random), 100).swapaxes(0, 1)[
        [row[0] for row in hashed.collect()]
    ]
    fitted_ll = simulated_log_likelihoods(data, units, estimates, random, nodes)
    assert rows[0].log_likelihood == pytest.approx(fitted_ll.sum(), rel=1e-10)

    scores = []
    for row in rows:
        perturbed = {**estimates, row.term: row.estimate + 1e-6 * row.std_error}
        scores.append(
            (
                simulated_log_likelihoods(data, units, perturbed, random, nodes)
                - fitted_ll
            )
            * 1e6
        )
    scores = np.array(scores)
    assert scores.sum(1) == pytest.approx(0, abs=1e-4)
    assert np.sqrt(np.diag(np.linalg.inv(scores @ scores.T))) == pytest.approx(
        1, rel=1e-4
    )


def test_study_and_summary_match_fit(spark, data_dir):
    fit = fits.mixed_logit(spark, data_dir)
    study = fits.rail_taste_study(spark, data_dir)
    assert_same_rows(study.where("model = 'mixed'").drop("model"), fit, 1e-6)
    fixed = fits.rail_binary_logit(spark, data_dir).drop("clustered_std_error")
    assert_same_rows(
        study.where("model = 'fixed'").drop("model", "persons"), fixed, 1e-6
    )
    assert {row.persons for row in study.collect()} == {
        brute.load_rail(data_dir).table.id.nunique()
    }

    estimates = {row.term: row.estimate for row in fit.collect()}
    expected = []
    for term, lognormal in RAIL_RANDOM.items():
        assert estimates[f"chol.{term}:{term}"] >= 0
        mu = estimates[term]
        sigma = np.linalg.norm(
            [v for name, v in estimates.items() if name.endswith(f":{term}")]
        )
        stats = mu + np.array(
            [-0.67448975 * sigma, 0, lognormal * sigma**2 / 2, 0.67448975 * sigma]
        )
        summary = (
            ("lognormal", mu, sigma, *np.exp(stats))
            if lognormal
            else (
                "normal",
                mu,
                sigma,
                *stats,
            )
        )
        expected.append((term, *summary))
    assert_same_rows(fits.random_coefficient_summary(spark, data_dir), expected, 1e-6)


def true_taste_draws(nodes):
    x, y, z = nodes
    return np.array(
        [
            0.05 + 0.03 * x,
            0.7 + 0.3 * x + 0.6 * y,
            np.exp(-0.3 + 0.2 * x + 0.2 * y + 0.6 * z),
        ]
    )


def utility_difference(table, tastes):
    diffs = [
        (table[f"{name}_a"] - table[f"{name}_b"]).to_numpy() for name in RAIL.attributes
    ]
    return 0.15 * diffs[0][:, None] - 0.2 + np.stack(diffs[1:], 1) @ tastes


def test_population_probabilities(spark, folder):
    table = (
        pd.read_parquet(RAIL_CHOICES.path_in(folder))
        .drop_duplicates()
        .sort_values("choiceid")
    )
    table = table[np.isfinite(table.iloc[:, 3:]).all(axis=1)]
    nodes, weights = brute.normal_grid(3, 14)
    exact = (
        np.exp(-np.logaddexp(0, -utility_difference(table, true_taste_draws(nodes))))
        @ weights
    )

    result = (
        scoring.mixed_choice_probabilities(spark, folder)
        .toPandas()
        .sort_values("choiceid")
    )
    assert result.choiceid.tolist() == table.choiceid.tolist()
    assert np.allclose(
        result.probability_a + result.probability_b, 1, rtol=0, atol=1e-12
    )
    errors = abs(result.probability_b - exact)
    assert errors.max() < 0.01 and errors.mean() < 0.002


def test_person_tastes_match_posterior_means(spark, data_dir):
    table = brute.load_rail(data_dir).table
    nodes, weights = brute.normal_grid(3, 16)
    signs = np.where(table[["choice"]] == "B", 1, -1)
    ll = -np.logaddexp(0, -signs * utility_difference(table, true_taste_draws(nodes)))
    ll = pd.DataFrame(ll).groupby(table.id.to_numpy()).sum().to_numpy()
    posterior = np.exp(ll - ll.max(1, keepdims=True)) * weights
    exact = posterior @ true_taste_draws(nodes).T / posterior.sum(1, keepdims=True)

    result = scoring.person_taste_means(spark, data_dir).toPandas().sort_values("id")
    assert dict(zip(result.id, result.situations)) == table.id.value_counts().to_dict()
    errors = abs(
        result[["time_taste", "change_taste", "comfort_taste"]].to_numpy() - exact
    )
    assert (errors.mean(0) < [0.001, 0.02, 0.02]).all()


def simulate_answers(panel_lengths, seed=1):
    """Generate synthetic choices for persons whose tastes follow ``true_taste_draws``."""
    rng = np.random.default_rng(seed)
    persons = np.repeat(np.arange(len(panel_lengths)), panel_lengths)
    ranges = {"price": (20, 40), "time": (60, 120), "change": (0, 3), "comfort": (0, 3)}
    table = pd.DataFrame(
        {
            f"{n}_{t}": rng.integers(*r, len(persons)) * 1.0
            for t in "ab"
            for n, r in ranges.items()
        }
    )
    utility_diffs = utility_difference(
        table, true_taste_draws(rng.normal(size=(3, len(panel_lengths))))
    )
    chose_b = utility_diffs[table.index, persons] > rng.logistic(size=len(table))
    table = table.assign(
        choiceid=table.index, id=persons, choice=np.where(chose_b, "B", "A")
    )
    return table.to_dict("records")


@pytest.fixture(scope="module")
def answers():
    return simulate_answers([1500, 300, *range(1, 17), *[12] * 250])


def test_long_panel_results_are_independent_of_partitioning(spark, answers):
    def run(rows, num_partitions):
        sets = RAIL.sets(frame(spark, RAIL_CHOICES, rows).repartition(num_partitions))
        tastes = person_tastes(sets, scoring.GIVEN_RAIL, draws=50).collect()
        return fit_mixed(sets, replace(RAIL_MODELS["mixed"], draws=30)), tastes

    baseline_fit, baseline_tastes = run(answers, 1)
    with (
        override_setting(spark, HEAVY_ROWS_SETTING, "700"),
        override_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "97"),
    ):
        split_fit, split_tastes = run(answers[::-1] + answers[::7], 5)

    assert (split_fit.persons, split_fit.cases) == (268, baseline_fit.cases)
    assert split_fit.log_likelihood == pytest.approx(
        baseline_fit.log_likelihood, rel=1e-10
    )
    assert split_fit.coefficients == pytest.approx(baseline_fit.coefficients, rel=1e-6)
    assert np.allclose(
        split_fit.covariance, baseline_fit.covariance, rtol=1e-4, atol=1e-10
    )
    assert_same_rows(split_tastes, baseline_tastes)
    assert all(np.isfinite(row[2:]).all() and row.comfort > 0 for row in split_tastes)


def test_splits_all_long_panels_when_heavy_key_limit_is_exceeded(spark, monkeypatch):
    def run():
        sets = RAIL.sets(
            frame(spark, RAIL_CHOICES, simulate_answers([*[150] * 6, *[8] * 200]))
        )
        tastes = person_tastes(sets, scoring.GIVEN_RAIL, draws=20).collect()
        return fit_mixed(sets, replace(RAIL_MODELS["mixed"], draws=20)), tastes

    def spy_total(blocks, summands, finish=None):
        totals = original_total(blocks, summands, finish)
        if finish and not key_counts:
            key_counts.extend([len(original_total(blocks, summands)), len(totals)])
        return totals

    baseline_fit, baseline_tastes = run()
    original_total = CachedBlocks.total
    key_counts = []
    monkeypatch.setattr(skew, "MOST_HEAVY_KEYS", 2)
    monkeypatch.setattr(CachedBlocks, "total", spy_total)
    with override_setting(spark, HEAVY_ROWS_SETTING, "100"):
        split_fit, split_tastes = run()
    # Tasks aggregate seven keys (six long panels, one for all other persons); one sum is collected.
    assert key_counts == [7, 1]
    assert split_fit.coefficients == pytest.approx(baseline_fit.coefficients, rel=1e-6)
    assert_same_rows(split_tastes, baseline_tastes)


@pytest.mark.parametrize("growth", [1e3, 1e8])
def test_skewed_panel_does_not_slow_convergence_at_scale(
    spark, answers, monkeypatch, growth
):
    """Scale all sums to simulate proportionally more persons and a longer skewed panel."""
    original_total = CachedBlocks.total

    def scaled_total(blocks, summands, finish=None):
        def scaled_summands(rows):
            return ((key, growth * sums) for key, sums in summands(rows))

        return original_total(blocks, scaled_summands, finish)

    sets = RAIL.sets(frame(spark, RAIL_CHOICES, answers))
    plain = fit_logit(sets, RAIL_MODELS["fixed"])
    monkeypatch.setattr(CachedBlocks, "total", scaled_total)
    with override_setting(spark, HEAVY_ROWS_SETTING, "700"):
        assert fit_mixed(sets, RAIL_MODELS["mixed"], plain).iterations < 20


def test_skewed_fit_recovers_from_executor_loss_at_every_step(spark, answers):
    sets = RAIL.sets(frame(spark, RAIL_CHOICES, answers))
    spec = replace(RAIL_MODELS["mixed"], draws=30)
    lost_blocks = []
    with override_setting(spark, HEAVY_ROWS_SETTING, "700"):
        baseline_fit = fit_mixed(sets, spec)
        recovered_fit = fit_mixed(
            sets,
            spec,
            on_step=lambda _: lost_blocks.append(simulate_executor_loss(spark)),
        )
    assert min(lost_blocks) > 0
    assert recovered_fit.coefficients == pytest.approx(
        baseline_fit.coefficients, rel=1e-8
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_very_long_panels_converge_to_same_maximum_for_any_partitioning(spark, seed):
    rows = simulate_answers([8000, 2000, 2000, *[8] * 500], seed)
    spec = replace(RAIL_MODELS["mixed"], draws=50)
    baseline_fit = fit_mixed(
        RAIL.sets(frame(spark, RAIL_CHOICES, rows).repartition(1)), spec
    )
    with override_setting(spark, HEAVY_ROWS_SETTING, "1000"):
        split_fit = fit_mixed(
            RAIL.sets(frame(spark, RAIL_CHOICES, rows[::-1]).repartition(7)), spec
        )
    assert split_fit.coefficients == pytest.approx(baseline_fit.coefficients, rel=1e-6)


def test_starting_values_are_independent_of_table_size(spark, answers):
    sets = RAIL.sets(frame(spark, RAIL_CHOICES, answers))
    spec = RAIL_MODELS["mixed"]
    plain = fit_logit(sets, spec.plain())
    inflated = replace(
        plain, cases=replace(plain.cases, chosen={"A": 150_000, "B": 150_000})
    )
    small, large = (
        fit_mixed(sets, replace(spec, draws=30), start) for start in (plain, inflated)
    )
    assert (large.coefficients, large.iterations) == (
        pytest.approx(small.coefficients),
        small.iterations,
    )


def test_summary_adds_z_tests_and_goodness_of_fit(spark, data_dir):
    counts = brute.load_rail(data_dir).chosen.sum(0)
    null_ll = counts @ np.log(counts / counts.sum())
    expected = []
    for term, estimate, se, ll, *sizes in fits.mixed_logit(spark, data_dir).collect():
        p_value = max(math.erfc(abs(estimate / se) / math.sqrt(2)), 1e-16)
        stats = ll, null_ll, 1 - ll / null_ll, 2 * (ll - null_ll), 10, 1e-16
        expected.append((term, estimate, se, estimate / se, p_value, *sizes, *stats))
    assert_same_rows(fits.mixed_model_summary(spark, data_dir), expected, 1e-6)


def test_recovers_true_coefficients(spark):
    sets = RAIL.sets(frame(spark, RAIL_CHOICES, simulate_answers([10] * 1200)))
    model = fit_mixed(sets, RAIL_MODELS["mixed"])
    for term, true_value in scoring.GIVEN_RAIL.coefficients.items():
        assert model.coefficients[term] == pytest.approx(
            true_value, abs=3.5 * model.std_error({term: 1})
        )


@pytest.mark.parametrize(
    ("key", "longest"), [("concat('é', id)", ["é0", "é1"]), ("double(id)", [0, 1])]
)
def test_supports_non_integer_person_ids(spark, answers, key, longest):
    table = frame(spark, RAIL_CHOICES, answers).selectExpr(
        "* EXCEPT (id)", f"{key} AS id"
    )
    with override_setting(spark, HEAVY_ROWS_SETTING, "700"):
        tastes = collect_by_key(
            person_tastes(RAIL.sets(table), scoring.GIVEN_RAIL, 20), "person_id"
        )
    assert len(tastes) == 268
    assert [tastes[person].situations for person in longest] == [1500, 300]


def test_zero_variance_mixed_logit_matches_plain_logit_scores(spark, odd_dir):
    sets = load_travel_sets(spark, odd_dir)
    plain = scoring.GIVEN_TRAVEL
    zero_spreads = dict.fromkeys(TRAVEL_MODELS["mixed"].spread_terms, 0.0)
    mixed = ChoiceModel(TRAVEL_MODELS["mixed"], {**plain.coefficients, **zero_spreads})
    assert_same_rows(score_offers(sets, mixed), score_offers(sets, plain))
