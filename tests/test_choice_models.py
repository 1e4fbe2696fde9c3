"""Choice model tests on small synthetic tables: closed-form results, invariance and validation."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from funnelfit.operators.choice import inference
from funnelfit.operators.choice.fitting import CachedCases, fit_logit, fit_logits
from funnelfit.operators.choice.grouped import GroupThresholds, fit_by_group
from funnelfit.operators.choice.likelihood import evaluate_block
from funnelfit.operators.choice.model import ChoiceModel
from funnelfit.operators.choice.scoring import score_offers
from funnelfit.operators.choice.search import FitError
from funnelfit.operators.choice.sets import LongLayout, WideLayout, source_column
from funnelfit.operators.choice.shares import evaluate_holdout, predicted_shares
from funnelfit.operators.choice.simulation import (
    CoefficientDraws,
    normal_points,
    stack_units,
    sum_local_units,
)
from funnelfit.operators.choice.spec import INTERCEPT, ChoiceSpec
from funnelfit.plans import passes
from funnelfit.queries.choice_tables import load_heating_sets, load_travel_sets
from funnelfit.queries.scoring import GIVEN_TRAVEL
from funnelfit.studies import HEATING_MODELS, TRAVEL_MODELS
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_by_key, override_setting

PAIR_LAYOUT = WideLayout("case", "pick", ("A", "B"), {"x": "x.{alt}", "y": "y.{alt}"})
X_ONLY_SPEC = ChoiceSpec(("A", "B"), ["x"])
XY_SPEC = ChoiceSpec(("A", "B"), ["x", "y"])
THREE_TO_ONE = [("A", 1, 0), ("A", 1, 0), ("A", 1, 0), ("B", 1, 0)]


def make_binary_choice_sets(spark, rows):
    """Build choice sets from (chosen alternative, x of A, y of A) rows; x and y are 0 for B."""
    choices, x_values, y_values = zip(*rows)
    zeros = [0.0] * len(rows)
    columns = {
        "case": range(len(rows)),
        "pick": choices,
        "x.A": x_values,
        "y.A": y_values,
        "x.B": zeros,
        "y.B": zeros,
    }
    return PAIR_LAYOUT.sets(spark.createDataFrame(pa.table(columns)))


def test_binary_logit_matches_closed_form(spark):
    choice_sets = make_binary_choice_sets(spark, THREE_TO_ONE)
    model = fit_logit(choice_sets, X_ONLY_SPEC)
    [row] = inference.coefficient_rows(model)
    assert row["estimate"] == pytest.approx(math.log(3), rel=1e-12)
    assert row["std_error"] == pytest.approx(math.sqrt(4 / 3))
    assert row["p_value"] == pytest.approx(0.341388, abs=1e-6)
    assert model.log_likelihood == pytest.approx(-2.249341, abs=1e-6)
    assert_same_rows(
        predicted_shares(choice_sets, {"m": model}),
        [("m", "A", 0.75, 0.75), ("m", "B", 0.25, 0.25)],
    )


def test_likelihood_ratio_wald_and_score_tests_match_closed_form(spark):
    y_only_spec = ChoiceSpec(("A", "B"), ["y"])
    with CachedCases(
        make_binary_choice_sets(spark, [*THREE_TO_ONE, ("A", 0, 1), ("B", 0, 1)]),
        [XY_SPEC],
    ) as cases:
        restricted, full = cases.fit({"small": y_only_spec, "large": XY_SPEC}).values()
        [score_result] = inference.score_tests(cases, [(restricted, XY_SPEC)])
    results = (
        inference.likelihood_ratio_test(restricted, full),
        inference.wald_test(y_only_spec, full),
        score_result,
    )
    assert [result["statistic"] for result in results] == pytest.approx(
        [1.046496, 0.905212, 1], abs=1e-6
    )
    assert [result["p_value"] for result in results] == pytest.approx(
        [0.306315, 0.341388, 0.317311], abs=1e-6
    )


@pytest.mark.parametrize(
    ("rows", "spec", "reason"),
    [
        ([("A", 1, 0), ("A", 2, 0), ("B", -1, 0)], X_ONLY_SPEC, "separated"),
        ([*THREE_TO_ONE * 50, ("A", 0, 1)], XY_SPEC, "separated"),
        (
            [("A", 1, 1), ("B", 1, 1), ("A", 3, 3), ("A", 2, 1), ("B", 1, 2)],
            XY_SPEC,
            "separated",
        ),
        ([("A", 1, 2), ("B", 2, 4), ("A", 3, 6)], XY_SPEC, "singular"),
        (THREE_TO_ONE, XY_SPEC, "singular"),
        (THREE_TO_ONE, replace(X_ONLY_SPEC, intercepts=True), "singular"),
        ([("C", 1, 0)], X_ONLY_SPEC, "singular"),
    ],
)
def test_fit_raises_without_unique_maximum(spark, rows, spec, reason):
    with pytest.raises(FitError) as exc_info:
        fit_logit(make_binary_choice_sets(spark, rows), spec)
    assert exc_info.value.reason == reason


def test_fit_raises_at_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr("funnelfit.operators.choice.search.MOST_ITERATIONS", 2)
    with pytest.raises(FitError, match="unconverged"):
        fit_logit(make_binary_choice_sets(spark, THREE_TO_ONE), X_ONLY_SPEC)


def test_well_predicted_outlier_is_not_flagged_as_separation(spark):
    model = fit_logit(
        make_binary_choice_sets(spark, [*THREE_TO_ONE, ("A", 10**9, 0)]), X_ONLY_SPEC
    )
    assert model.coefficients["x"] == pytest.approx(math.log(3))
    assert model.cases.situations == 5


@pytest.mark.parametrize("heavy", [False, True])
def test_fit_by_group_isolates_failures(spark, request, heavy):
    if heavy:
        request.getfixturevalue("skewed")
    rows = THREE_TO_ONE * 10 + [("A", 1, 0)] * 40 + [("A", 0, 0)] * 40 + THREE_TO_ONE
    fits = fit_by_group(
        make_binary_choice_sets(spark, rows),
        X_ONLY_SPEC,
        "`case` DIV 40",
        GroupThresholds(least_situations=5),
    )
    fits = collect_by_key(fits, "segment")
    assert [fits[group].status for group in "0123"] == [
        "ok",
        "separated",
        "singular",
        "too_small",
    ]
    assert fits["0"].estimates == pytest.approx([math.log(3)])
    assert (fits["1"].estimates, fits["3"].chosen) == (None, [3, 1])


def test_fit_is_invariant_to_partitioning_batch_size_and_aggregation_strategy(
    spark, odd_dir, monkeypatch
):
    choice_sets = load_heating_sets(spark, odd_dir)
    spec = HEATING_MODELS["income"]
    baseline_model = fit_logit(choice_sets, spec)
    monkeypatch.setattr(passes, "MOST_TASKS_COLLECTED", 0)
    monkeypatch.setattr("funnelfit.operators.choice.fitting._LEAST_BYTES_PER_TASK", 1)
    with override_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "25"):
        partitioned_model = fit_logit(choice_sets, spec)
    assert partitioned_model.cases == baseline_model.cases
    assert partitioned_model.coefficients == pytest.approx(
        baseline_model.coefficients, rel=1e-8
    )


def test_contrasts_are_invariant_to_base_alternative(spark, odd_dir):
    spec = HEATING_MODELS["income"]
    models = fit_logits(
        load_heating_sets(spark, odd_dir),
        {base: replace(spec, base=base) for base in ("hp", "gc")},
    )
    for variable in (INTERCEPT, "income"):
        hp_base_contrast, gc_base_contrast = (
            inference.contrast(model, variable, "gc", "gr") for model in models.values()
        )
        assert hp_base_contrast == pytest.approx(gc_base_contrast)


def test_likelihood_ratio_raises_for_models_fitted_on_different_cases(spark):
    rows = [*THREE_TO_ONE, ("A", 0, 1), ("B", 0, 1)]
    modified_rows = [*THREE_TO_ONE, ("A", 0, 2), ("B", 0, 1)]
    restricted = fit_logit(make_binary_choice_sets(spark, rows), X_ONLY_SPEC)
    full = fit_logit(make_binary_choice_sets(spark, modified_rows), XY_SPEC)
    with pytest.raises(ValueError, match="different cases"):
        inference.likelihood_ratio_test(restricted, full)


def test_varying_choice_sets_require_fitted_null_model(spark, odd_dir):
    spec = TRAVEL_MODELS["intercepts"]
    specs = {"model": spec, "constants": replace(spec, attributes=())}
    model, null_model = fit_logits(load_travel_sets(spark, odd_dir), specs).values()
    assert inference.fit_statistics(model)["mcfadden_r2"] is None
    lr_statistic = inference.likelihood_ratio_test(null_model, model)["statistic"]
    assert inference.fit_statistics(model, null_model)["lr_statistic"] == pytest.approx(
        lr_statistic
    )


def test_empty_holdout_returns_null_metrics(spark):
    choice_sets = make_binary_choice_sets(spark, THREE_TO_ONE)
    result_df = evaluate_holdout(
        choice_sets.where("false"), {"m": fit_logit(choice_sets, X_ONLY_SPEC)}
    )
    assert_same_rows(result_df, [("m", 4, 0, None, None)])


def test_long_and_wide_layouts_produce_same_fit(spark, odd_dir):
    wide_sets = load_heating_sets(spark, odd_dir)
    spec = HEATING_MODELS["income"]
    layout = LongLayout(
        "situation_id", "alt", "chosen", spec.alternatives, spec.attributes, ["income"]
    )
    long_sets = layout.sets(wide_sets.long(keep=["income"]))
    assert fit_logit(long_sets, spec).coefficients == pytest.approx(
        fit_logit(wide_sets, spec).coefficients
    )


@pytest.mark.parametrize(("private", "public"), [(1.0, 1.0), (0.3, 1.4)])
def test_nested_logit_scoring_handles_unavailable_nests(
    spark, odd_dir, private, public
):
    coefficients = {
        **GIVEN_TRAVEL.coefficients,
        "iv:private": private,
        "iv:public": public,
    }
    spec = TRAVEL_MODELS["nested"]
    data = brute.load_travel(odd_dir)
    nests = (
        None
        if private == 1
        else [(members, f"iv:{name}") for name, members in spec.nests.items()]
    )
    probabilities = brute.probabilities(data, coefficients, nests)
    situation_ids = data.table.situation_id.tolist()
    expected = [
        (situation_ids[n], data.alternatives[j], probabilities[n, j])
        for n, j in np.argwhere(data.offered)
    ]
    scores_df = score_offers(
        load_travel_sets(spark, odd_dir).usable(), ChoiceModel(spec, coefficients)
    )
    assert_same_rows(scores_df.drop("chosen"), expected)


@pytest.mark.parametrize(
    "change",
    [
        {"nests": {"one": "ab", "two": "bc"}},
        {"nests": {"one": "ab"}},
        {"nests": {"one": "ab", "two": "cd"}},
        {"nests": {"one": "abc", "two": ""}},
        {"nests": {"one": "ab", "two": "c"}, "random": {"x": "normal"}},
        {"random": {"y": "normal"}},
        {"random": {"x": "uniform"}},
        {"base": "d"},
        {"attributes": []},
        {"attributes": ["x", "x"]},
        {"alternatives": ["a", "a"]},
    ],
)
def test_rejects_invalid_specs(change):
    with pytest.raises(ValueError):
        ChoiceSpec(**{"alternatives": ["a", "b", "c"], "attributes": ["x"], **change})


def test_cached_cases_reject_spec_with_uncached_variables(spark):
    with CachedCases(
        make_binary_choice_sets(spark, THREE_TO_ONE), [X_ONLY_SPEC]
    ) as cases:
        with pytest.raises(ValueError, match="without y"):
            cases.fit({"larger": XY_SPEC})


def test_source_column_is_preserved_on_name_collision(spark):
    source_df = spark.sql("SELECT 1, 'A', 0, 0, 0, 0, 'mine'")
    choice_sets = PAIR_LAYOUT.sets(
        source_df.toDF("case", "pick", "x.A", "x.B", "y.A", "y.B", "status")
    )
    assert choice_sets.frame.selectExpr("status", source_column("status")).first() == (
        "ok",
        "mine",
    )


FIVE_ALTERNATIVE_SPEC = ChoiceSpec(
    tuple("abcde"), ["x", "y"], intercepts=True, chooser_vars=["z"]
)
NEST_TREE = {"one": "ab", "two": "cd", "alone": "e"}
RANDOM_COEFFICIENTS = {"y": "lognormal", "x": "normal"}


@pytest.mark.parametrize(
    "spec",
    [
        FIVE_ALTERNATIVE_SPEC,
        replace(FIVE_ALTERNATIVE_SPEC, nests=NEST_TREE),
        replace(FIVE_ALTERNATIVE_SPEC, nests=NEST_TREE, shared_dissimilarity=True),
        replace(FIVE_ALTERNATIVE_SPEC, random=RANDOM_COEFFICIENTS, draws=7),
        replace(
            FIVE_ALTERNATIVE_SPEC,
            random=RANDOM_COEFFICIENTS,
            correlated=True,
            panel=True,
            draws=7,
        ),
    ],
)
def test_derivatives_match_finite_differences(spec):
    rng, num_cases = np.random.default_rng(3), 60
    choice = rng.integers(5, size=num_cases)
    offered = (rng.random((5, num_cases)) < 0.6) | np.isin(
        np.arange(5)[:, None] - choice, [0, 1, -4]
    )
    attribute_diffs = {
        name: rng.normal(size=(5, num_cases))
        * offered
        * (np.arange(5)[:, None] != choice)
        for name in "xy"
    }
    block = {
        "choice": choice,
        "offered": offered,
        "gaps": attribute_diffs,
        "chooser_vars": {"z": rng.random(num_cases)},
    }
    unit_ids = (
        np.sort(rng.integers(15, size=num_cases))
        if spec.panel
        else np.arange(num_cases)
    )
    keys = pa.record_batch(
        {"unit": unit_ids, "slot": np.full(num_cases, -1), "point_set": unit_ids}
    )

    def evaluate_likelihood(params):
        if not spec.random:
            return evaluate_block(spec, block, params)
        draws = CoefficientDraws(spec, params, normal_points(2, spec.draws))
        return draws.evaluate(
            sum_local_units(stack_units(spec, block, keys), draws.derivatives, {})
        )

    params = rng.uniform(0.3, 0.9, len(spec.terms))
    analytic = evaluate_likelihood(params)
    for k, step in enumerate(np.eye(len(params)) * 1e-6):
        forward = evaluate_likelihood(params + step)
        backward = evaluate_likelihood(params - step)
        assert (
            forward.log_likelihood - backward.log_likelihood
        ) / 2e-6 == pytest.approx(analytic.gradient[k], abs=1e-6)
        assert (backward.gradient - forward.gradient) / 2e-6 == pytest.approx(
            analytic.information[k], abs=1e-5
        )
