"""Tests for the cross-nested logit and nest tree comparisons against textbook formulas."""

import math
from dataclasses import replace
from fractions import Fraction
from functools import partial
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from funnelfit.functions.tails import sign_test_p_value
from funnelfit.operators.choice import cross_nested, search
from funnelfit.operators.choice.cross_nested import (
    BoundWarning,
    CrossNestedSpec,
    fit_cross_nested,
)
from funnelfit.operators.choice.fitting import CachedCases
from funnelfit.operators.choice.rivals import non_nested_test
from funnelfit.operators.choice.sets import WideLayout
from funnelfit.operators.choice.spec import ChoiceSpec
from funnelfit.queries import fits
from funnelfit.queries.choice_tables import load_cooling_sets, load_travel_sets
from funnelfit.studies import COOLING_MODELS, TRAVEL_MODELS
from tests import brute_force as brute

NESTED_SPECS = {name: COOLING_MODELS[name] for name in ("nested", "gas")}
COOLING_SPEC = CrossNestedSpec(*NESTED_SPECS.values())

pytestmark = pytest.mark.filterwarnings(
    "ignore:dissimilarity", "ignore:.*lies on its bound"
)


def reference_probabilities(data, spec, params):
    """Compute cross-nested choice probabilities by summing over nests. Params may be complex."""
    utility = data.utilities(params)
    utility = utility - np.where(data.offered, utility.real, -np.inf).max(
        1, keepdims=True
    )
    numerator = 0
    denominator = 0
    allocation = params["allocation"]
    for tree, weight in [(spec.first, allocation), (spec.second, 1 - allocation)]:
        for nest, members in tree.nests.items():
            scale = params.get(tree.dissimilarity_terms.get(nest), 1)
            in_nest = data.offered & np.isin(data.alternatives, members)
            contributions = in_nest * (weight * np.exp(in_nest * utility)) ** (
                1 / scale
            )
            nest_sums = contributions.sum(1, keepdims=True)
            numerator = numerator + nest_sums**scale * contributions / np.where(
                nest_sums == 0, 1, nest_sums
            )
            denominator = denominator + nest_sums**scale
    return numerator / denominator


def reference_log_likelihood(data, spec, params):
    return np.log(reference_probabilities(data, spec, params)[data.chosen]).sum()


def sums_at(cases, spec, params):
    point = np.array([params[term] for term in spec.terms])
    flat_sums = cases.sums({0: partial(cross_nested._flattened_sums, spec, point)})[0]
    return search.Evaluation.from_flat(flat_sums, len(point))


def test_gradients_match_finite_differences_with_partially_available_nests(
    spark, data_dir
):
    speed_nests = {"fast": ("air", "rail"), "road": ("car", "coach", "taxi")}
    spec = CrossNestedSpec(
        first := TRAVEL_MODELS["nested"], replace(first, nests=speed_nests)
    )
    point = [-0.02, -0.004, -0.3, 0.5, -0.2, 0.1, 0.3, 0.7, 0.4, 0.9, 0.5, 0.35]
    params = dict(zip(spec.terms, point, strict=True))
    data = brute.load_travel(data_dir)
    with CachedCases(load_travel_sets(spark, data_dir), [spec.plain]) as cases:
        sums = sums_at(cases, spec, params)
    assert sums.log_likelihood == pytest.approx(
        reference_log_likelihood(data, spec, params)
    )
    for term, derivative in zip(spec.terms, sums.gradient):
        forward, backward = (
            params | {term: params[term] + step} for step in (1e-7, -1e-7)
        )
        delta = reference_log_likelihood(
            data, spec, forward
        ) - reference_log_likelihood(data, spec, backward)
        assert derivative == pytest.approx(delta / 2e-7, rel=1e-5)


def test_design_matrix_is_built_once_per_block(monkeypatch):
    rng = np.random.default_rng(2)
    shape = (len(COOLING_SPEC.first.alternatives), 40)
    block = {
        "choice": rng.integers(shape[0], size=shape[1]),
        "offered": np.ones(shape, bool),
        "gaps": {
            name: rng.normal(size=shape) for name in COOLING_SPEC.first.attributes
        },
    }
    points = rng.uniform(0.2, 0.9, (6, len(COOLING_SPEC.terms)))
    per_point_sums = [
        cross_nested.cross_nested_sums(COOLING_SPEC, point, block).flat()
        for point in points
    ]
    monkeypatch.setattr(
        cross_nested, "design", design_spy := Mock(wraps=cross_nested.design)
    )
    assert cross_nested._flattened_sums(COOLING_SPEC, points, block) == pytest.approx(
        np.concatenate(per_point_sums)
    )
    assert design_spy.call_count == 1


def test_fit_maximizes_likelihood_and_full_allocation_reduces_to_nested_logit(
    spark, data_dir
):
    report = fits.cross_nested_logit(spark, data_dir).collect()
    data = brute.cooling(data_dir)
    params = {row.term: row.estimate for row in report}
    max_log_likelihood = report[0].log_likelihood
    assert len(params) == 14 and report[0].situations == len(data.table)
    assert max_log_likelihood == pytest.approx(
        reference_log_likelihood(data, COOLING_SPEC, params)
    )
    for term, (lower, upper) in COOLING_SPEC.bounds.items():
        for factor in (0.99, 1.01):
            perturbed = params | {term: np.clip(factor * params[term], lower, upper)}
            assert (
                reference_log_likelihood(data, COOLING_SPEC, perturbed)
                <= max_log_likelihood + 1e-6
            )
    with CachedCases(load_cooling_sets(spark, data_dir), [COOLING_SPEC.plain]) as cases:
        for allocation, model in zip((1, 0), cases.fit(NESTED_SPECS).values()):
            sums = sums_at(
                cases,
                COOLING_SPEC,
                params | model.coefficients | {"allocation": allocation},
            )
            assert sums.log_likelihood == pytest.approx(model.log_likelihood)
            assert model.flags or model.log_likelihood <= max_log_likelihood + 1e-5


def test_fit_recovers_true_parameters_and_warns_at_bound(spark, monkeypatch):
    rng = np.random.default_rng(8)
    alts = ("a", "b", "c", "d")
    first_tree = ChoiceSpec(alts, ["x"], nests={"ab": "ab", "cd": "cd"})
    second_tree = replace(
        first_tree, nests={"ac": "ac", "bd": "bd"}, shared_dissimilarity=True
    )
    spec = CrossNestedSpec(first_tree, second_tree)
    x = rng.normal(size=(40_000, 4))
    true_params = dict(zip(spec.terms, [1.0, 0.3, 0.6, 0.25, 0.6]))
    table = pd.DataFrame(x, columns=[f"x_{alt}" for alt in alts]).reset_index()
    data = brute.Choices(table, alts, {"x": x}, np.ones(x.shape, bool), None)
    cdf = reference_probabilities(data, spec, true_params).cumsum(1)
    table["choice"] = np.take(alts, (rng.random((len(x), 1)) > cdf).sum(1))
    choice_sets = WideLayout("index", "choice", alts, {"x": "x_{alt}"}).sets(
        spark.createDataFrame(table)
    )

    model = fit_cross_nested(choice_sets, spec)
    assert (
        model.coefficients == pytest.approx(true_params, abs=0.07) and not model.flags
    )
    with pytest.warns(BoundWarning, match="iv lies on its bound 0.5"):
        fit_cross_nested(choice_sets, replace(spec, least_dissimilarity=0.5))
    monkeypatch.setattr(search, "MOST_BOUNDED_STEPS", 1)
    with pytest.raises(search.FitError, match="unconverged"):
        fit_cross_nested(choice_sets, spec)


def test_nest_tree_test_matches_per_case_log_likelihood_ratios(spark, data_dir):
    data, log_ratios = brute.cooling(data_dir), 0
    with CachedCases(load_cooling_sets(spark, data_dir), [COOLING_SPEC.plain]) as cases:
        nested, gas = cases.fit(NESTED_SPECS).values()
        self_comparison = non_nested_test(cases, nested, nested)
        assert list(self_comparison.values())[1:] == [None, None, 0, 0, 1, "neither"]
        assert non_nested_test(cases, gas, nested)["preferred"] == "second"
        with pytest.raises(ValueError, match="different cases"):
            non_nested_test(
                cases, nested, replace(gas, cases=replace(gas.cases, checksum="0"))
            )
    for sign, model in ((1, nested), (-1, gas)):
        nests = [
            (alts, model.spec.dissimilarity_terms[n])
            for n, alts in model.spec.nests.items()
        ]
        log_ratios += (
            sign * brute.log_probabilities(data, model.coefficients, nests)[data.chosen]
        )
    log_ratios -= math.log(n := len(log_ratios)) / (2 * n)
    z_value = log_ratios.sum() / (math.sqrt(n) * log_ratios.std())
    wins = int((log_ratios > 0).sum())
    p_values = max(math.erfc(abs(z_value) / math.sqrt(2)), 1e-16), sign_test_p_value(
        wins, n - wins
    )
    expected = (n, z_value, p_values[0], wins, n - wins, p_values[1])
    *actual, preferred = fits.nest_tree_test(spark, data_dir).first()
    assert actual == pytest.approx(expected, rel=1e-5, abs=0) and preferred == "nested"


@pytest.mark.parametrize(
    "wins, losses", [(0, 0), (3, 3), (0, 9), (8, 3), (2400, 2600), (0, 900)]
)
def test_sign_test_matches_exact_binomial_p_value(wins, losses):
    tail_count = sum(math.comb(wins + losses, k) for k in range(min(wins, losses) + 1))
    exact = np.clip(float(Fraction(2 * tail_count, 2 ** (wins + losses))), 1e-16, 1)
    assert sign_test_p_value(wins, losses) == pytest.approx(exact, rel=1e-9, abs=0)
