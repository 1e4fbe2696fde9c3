"""Compare the plain and nested logit queries with brute-force results on the same tables."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from funnelfit.operators.choice.model import DissimilarityWarning
from funnelfit.queries import fits, scoring
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_by_key, run_sql

NON_BASE_ALTERNATIVES = ["ec", "er", "gc", "gr"]
COSTS = ["install_cost", "operating_cost"]
INTERCEPTS = COSTS + [f"{alt}:(intercept)" for alt in NON_BASE_ALTERNATIVES]
HEATING_TERMS = {
    "costs": COSTS,
    "intercepts": INTERCEPTS,
    "income": INTERCEPTS + [f"{alt}:income" for alt in NON_BASE_ALTERNATIVES],
}
RAIL_TERMS = ["price", "time", "change", "comfort", "B:(intercept)"]
TRAVEL_TERMS = ["price", "duration", "transfers"]
TRAVEL_TERMS += [f"{alt}:(intercept)" for alt in ("car", "coach", "rail", "taxi")]
COOLING_TERMS = ["ich", "och", "icca", "occa"]
COOLING_TERMS += [
    f"{alt}:(intercept)" for alt in ("ecc", "er", "erc", "gc", "gcc", "hpc")
]
COOLING_TREE = [
    (["ecc", "erc", "gcc", "hpc"], "iv:cooling"),
    (["ec", "er", "gc"], "iv:noncool"),
]
GAS_TREE = [(["gc", "gcc"], "iv"), (["ec", "ecc", "er", "erc", "hpc"], "iv")]
TRAVEL_TREE = [
    (["car", "taxi"], "iv:private"),
    (["coach", "rail"], "iv:public"),
    (["air"], None),
]
TOLERANCE = 1e-6

pytestmark = pytest.mark.filterwarnings("ignore:dissimilarity")


class ReferenceFit:
    """Reference plain logit model, fitted by brute force."""

    def __init__(self, data, terms):
        self.data = data
        self.terms = terms
        self.size = len(data.table)
        self.estimates, self.covariance = brute.fit_logit(data, terms)
        self.errors = dict(zip(terms, np.sqrt(np.diag(self.covariance))))
        self.log_likelihood = brute.log_likelihood(data, self.estimates)
        self.shares = brute.probabilities(data, self.estimates).mean(0)

    def rows(self):
        return [
            (t, self.estimates[t], self.errors[t], self.log_likelihood, self.size)
            for t in self.terms
        ]

    def combination(self, weights):
        vector = np.array([weights.get(term, 0.0) for term in self.terms])
        return vector @ [*self.estimates.values()], math.sqrt(
            vector @ self.covariance @ vector
        )

    def wald(self, restricted):
        n_shared = len(restricted.terms)
        added_coefs = np.array([*self.estimates.values()])[n_shared:]
        return added_coefs @ np.linalg.solve(
            self.covariance[n_shared:, n_shared:], added_coefs
        )

    def score(self, restricted):
        null_estimates = dict.fromkeys(self.terms, 0.0) | restricted.estimates
        gradient = brute.case_gradients(self.data, null_estimates).sum(0)
        return gradient @ np.linalg.solve(
            brute.information(self.data, null_estimates), gradient
        )


def chi_square_tail_even_df(statistic, dof):
    half = statistic / 2
    return max(
        math.exp(-half) * sum(half**k / math.factorial(k) for k in range(dof // 2)),
        1e-16,
    )


@pytest.fixture(scope="module")
def households(data_dir):
    return brute.load_heating(data_dir)


@pytest.fixture(scope="module")
def heating(households):
    return {
        name: ReferenceFit(households, terms) for name, terms in HEATING_TERMS.items()
    }


@pytest.fixture(scope="module")
def rail(data_dir):
    return ReferenceFit(brute.load_rail(data_dir), RAIL_TERMS)


@pytest.fixture(scope="module")
def cooling(data_dir):
    return ReferenceFit(brute.cooling(data_dir), COOLING_TERMS)


@pytest.mark.parametrize(
    ("query", "load", "terms"),
    [
        (fits.conditional_logit, brute.load_heating, COSTS),
        (fits.logit_with_intercepts, brute.load_heating, INTERCEPTS),
        (fits.logit_with_chooser_vars, brute.load_heating, HEATING_TERMS["income"]),
        (fits.unequal_sets_logit, brute.load_travel, TRAVEL_TERMS),
    ],
)
def test_plain_fits_match_reference(spark, folder, query, load, terms):
    assert_same_rows(
        query(spark, folder), ReferenceFit(load(folder), terms).rows(), TOLERANCE
    )


def test_clustered_standard_errors(spark, folder):
    fit = ReferenceFit(brute.load_rail(folder), RAIL_TERMS)
    gradients = brute.case_gradients(fit.data, fit.estimates)
    persons = fit.data.table.id.to_numpy()
    scores = np.array(
        [gradients[persons == person].sum(0) for person in np.unique(persons)]
    )
    std_errors = np.sqrt(np.diag(fit.covariance @ scores.T @ scores @ fit.covariance))
    expected = [(*row[:3], se, *row[3:]) for row, se in zip(fit.rows(), std_errors)]
    assert_same_rows(fits.rail_binary_logit(spark, folder), expected, TOLERANCE)


def assert_is_maximum(data, estimates, tree):
    """Assert a local likelihood maximum and return outer-product-of-gradients standard errors."""
    gradients = brute.case_gradients(data, estimates, tree)
    covariance = np.linalg.inv(gradients.T @ gradients)
    std_errors = np.sqrt(np.diag(covariance))
    assert (abs(covariance @ gradients.sum(0)) < TOLERANCE * std_errors).all()
    for noise in np.random.default_rng(0).multivariate_normal(
        0 * std_errors, covariance, 10
    ):
        perturbed = {
            term: value + 0.1 * n for (term, value), n in zip(estimates.items(), noise)
        }
        assert brute.log_likelihood(data, perturbed, tree) < brute.log_likelihood(
            data, estimates, tree
        )
    return std_errors


@pytest.mark.parametrize(
    ("query", "load", "terms", "tree"),
    [
        (fits.nested_logit, brute.cooling, COOLING_TERMS, COOLING_TREE),
        (fits.nested_logit_shared, brute.cooling, COOLING_TERMS, GAS_TREE),
        (fits.unequal_sets_nested_logit, brute.load_travel, TRAVEL_TERMS, TRAVEL_TREE),
    ],
)
def test_nested_fits_maximize_likelihood(spark, data_dir, query, load, terms, tree):
    result = query(spark, data_dir)
    data = load(data_dir)
    estimates = {row.term: row.estimate for row in result.collect()}
    assert set(estimates) == {*terms, *(name for _, name in tree if name)}
    std_errors = assert_is_maximum(data, estimates, tree)
    stats = brute.log_likelihood(data, estimates, tree), len(data.table)
    assert_same_rows(
        result,
        [(*pair, se, *stats) for pair, se in zip(estimates.items(), std_errors)],
        TOLERANCE,
    )


def test_dissimilarity_above_one_warns_and_is_not_clipped(spark, data_dir):
    with pytest.warns(DissimilarityWarning, match="iv"):
        result = fits.nested_logit_shared(spark, data_dir)
    assert collect_by_key(result, "term")["iv"].estimate > 1


def test_coefficient_table(spark, data_dir, heating):
    expected = [
        (
            name,
            term,
            coef,
            se,
            coef / se,
            max(math.erfc(abs(coef / se) / 2**0.5), 1e-16),
        )
        for name, fit in heating.items()
        for term, coef, se, *_ in fit.rows()
    ]
    assert_same_rows(fits.coefficient_table(spark, data_dir), expected, TOLERANCE)


def test_fit_statistics(spark, data_dir, heating, cooling, rail):
    models = {("heating", name): fit for name, fit in heating.items()}
    expected = []
    for key, fit in {
        **models,
        ("cooling", "flat"): cooling,
        ("rail", "fixed"): rail,
    }.items():
        counts = fit.data.chosen.sum(0)
        ll = fit.log_likelihood
        null_ll = counts @ np.log(counts / fit.size)
        stats = (
            1 - ll / null_ll,
            2 * (ll - null_ll),
            sum("(intercept)" not in t for t in fit.terms),
        )
        stats = [None] * 3 if key[1] == "costs" else stats
        expected.append((*key, fit.size, len(fit.terms), ll, null_ll, *stats))
    result = fits.fit_statistics(spark, data_dir)
    assert_same_rows(result.drop("iterations"), expected, TOLERANCE)
    assert all(row.iterations > 0 for row in result.collect())


def test_willingness_to_pay(spark, data_dir, heating, rail):
    tradeoffs = [
        ("heating", n, "operating_cost", "install_cost", heating[n])
        for n in ("costs", "intercepts")
    ]
    tradeoffs += [
        ("rail", "fixed", term, "price", rail) for term in ("time", "change", "comfort")
    ]
    expected = []
    for study, name, attribute, cost, fit in tradeoffs:
        attr_coef = fit.estimates[attribute]
        cost_coef = fit.estimates[cost]
        _, se = fit.combination(
            {attribute: 1 / cost_coef, cost: -attr_coef / cost_coef**2}
        )
        expected.append((study, name, attribute, cost, attr_coef / cost_coef, se))
    assert_same_rows(fits.willingness_to_pay(spark, data_dir), expected, TOLERANCE)


def test_contrasts(spark, data_dir, heating):
    expected = [
        (
            variable,
            a,
            b,
            *heating[name].combination({f"{a}:{variable}": 1, f"{b}:{variable}": -1}),
        )
        for name, variable in (("intercepts", "(intercept)"), ("income", "income"))
        for a, b in combinations([*NON_BASE_ALTERNATIVES, "hp"], 2)
    ]
    assert_same_rows(fits.coefficient_contrast(spark, data_dir), expected, TOLERANCE)


@pytest.mark.parametrize(
    ("query", "statistic"),
    [(fits.wald_test, ReferenceFit.wald), (fits.score_test, ReferenceFit.score)],
)
def test_wald_and_score_tests(spark, data_dir, heating, query, statistic):
    expected = []
    for restricted, full in combinations(heating, 2):
        value = statistic(heating[full], heating[restricted])
        dof = len(heating[full].terms) - len(heating[restricted].terms)
        expected.append(
            (restricted, full, value, dof, chi_square_tail_even_df(value, dof))
        )
    assert_same_rows(query(spark, data_dir), expected, TOLERANCE)


def test_likelihood_ratios(spark, data_dir, heating, cooling):
    nested_ll = fits.nested_logit(spark, data_dir).first().log_likelihood
    gas_ll = fits.nested_logit_shared(spark, data_dir).first().log_likelihood
    income_lr = 2 * (
        heating["income"].log_likelihood - heating["intercepts"].log_likelihood
    )
    nested_lr = 2 * (nested_ll - cooling.log_likelihood)
    expected = [
        (
            "heating",
            "intercepts",
            "income",
            income_lr,
            4,
            True,
            chi_square_tail_even_df(income_lr, 4),
        ),
        (
            "cooling",
            "flat",
            "nested",
            nested_lr,
            2,
            True,
            chi_square_tail_even_df(nested_lr, 2),
        ),
        ("cooling", "gas", "nested", 2 * (nested_ll - gas_ll), 1, False, None),
    ]
    assert_same_rows(fits.likelihood_ratio_test(spark, data_dir), expected, TOLERANCE)


def test_holdout(spark, folder):
    data = brute.load_heating(folder)
    is_train = data.table.surveyed_at < "2017-05-01"
    holdout, expected = data.where(~is_train), []
    for name, terms in HEATING_TERMS.items():
        logp = brute.log_probabilities(
            holdout, ReferenceFit(data.where(is_train), terms).estimates
        )
        hit_rate = (logp.argmax(1) == holdout.chosen.argmax(1)).mean()
        expected.append(
            (
                name,
                int(is_train.sum()),
                len(logp),
                -logp[holdout.chosen].mean(),
                hit_rate,
            )
        )
    assert_same_rows(fits.holdout_model_comparison(spark, folder), expected, TOLERANCE)


def test_heating_study(spark, data_dir, heating):
    expected = []
    for name, fit in heating.items():
        expected += [(name, "estimate", *pair) for pair in fit.estimates.items()]
        expected += [(name, "std_error", *pair) for pair in fit.errors.items()]
        expected.append((name, "fit", "log_likelihood", fit.log_likelihood))
        if name != "income":
            expected += [
                (name, "share", *pair)
                for pair in zip(fit.data.alternatives, fit.shares)
            ]
            expected.append(
                (
                    name,
                    "wtp",
                    COSTS[1],
                    fit.estimates[COSTS[1]] / fit.estimates[COSTS[0]],
                )
            )
        if name != "costs":
            gc, gr = fit.terms[-2:]
            expected.append(
                (name, "contrast", "gc-gr", fit.estimates[gc] - fit.estimates[gr])
            )
    restricted = heating["intercepts"]
    full = heating["income"]
    expected += [
        ("income", "test", "lr", 2 * (full.log_likelihood - restricted.log_likelihood)),
        ("income", "test", "wald", full.wald(restricted)),
        ("income", "test", "score", full.score(restricted)),
    ]
    assert len(expected) == 56
    assert_same_rows(fits.heating_choice_study(spark, data_dir), expected, TOLERANCE)


def test_cooling_study(spark, data_dir, cooling):
    result = fits.cooling_nesting_study(spark, data_dir)
    data = cooling.data
    expected, max_ll = [], {}
    for name, tree in {"flat": None, "gas": GAS_TREE, "nested": COOLING_TREE}.items():
        rows = result.where(f"model = '{name}' AND measure = 'estimate'").collect()
        estimates = {row.item: row.value for row in rows}
        assert_is_maximum(data, estimates, tree)
        max_ll[name] = brute.log_likelihood(data, estimates, tree)
        expected += [*rows, (name, "fit", "log_likelihood", max_ll[name])]
    shares = brute.probabilities(data, estimates, COOLING_TREE).mean(0)
    expected += [("nested", "share", *pair) for pair in zip(data.alternatives, shares)]
    expected += [
        ("nested", "lr", name, 2 * (max_ll["nested"] - max_ll[name]))
        for name in ("flat", "gas")
    ]
    assert len(expected) == 45
    assert max_ll["flat"] <= max_ll["gas"] < max_ll["nested"]
    assert_same_rows(result, expected, TOLERANCE)


def test_scores_households_with_unknown_choices(spark, folder):
    estimates = ReferenceFit(brute.load_heating(folder), INTERCEPTS).estimates
    systems = [*NON_BASE_ALTERNATIVES, "hp"]
    expected = []
    for case in run_sql(folder, "SELECT DISTINCT * FROM heating_choices").to_pylist():
        costs = np.array(
            [[case[f"ic_{alt}"], case[f"oc_{alt}"]] for alt in systems], dtype=float
        )
        if np.isfinite(costs).all():
            utility = costs @ [estimates[term] for term in COSTS]
            utility += [estimates.get(f"{alt}:(intercept)", 0) for alt in systems]
            for alt, p in zip(systems, np.exp(utility - np.logaddexp.reduce(utility))):
                expected.append(
                    (case["idcase"], alt, case["depvar"] == alt, p * (p >= 1e-12))
                )
    assert_same_rows(scoring.choice_probabilities(spark, folder), expected, TOLERANCE)


def test_predicted_shares(spark, folder):
    data = brute.load_travel(folder)
    observed = data.chosen.mean(0)
    predicted = {
        "attributes": ReferenceFit(data, TRAVEL_TERMS[:3]).shares,
        "intercepts": observed,
    }
    expected = [
        (name, *row)
        for name, shares in predicted.items()
        for row in zip(data.alternatives, shares, observed)
    ]
    assert_same_rows(scoring.predicted_shares(spark, folder), expected, TOLERANCE)


def shares_with_factors(fit, target_alt, factors):
    data = fit.data.where(np.ones(fit.size, bool))
    for name, factor in factors.items():
        if factor is not None and math.isfinite(factor):
            data.terms[name] *= [
                factor if alt == target_alt else 1 for alt in data.alternatives
            ]
    return brute.probabilities(data, fit.estimates).mean(0)


def test_scenario_shares(spark, folder):
    fit = ReferenceFit(brute.load_heating(folder), INTERCEPTS)
    expected = []
    for row in run_sql(folder, "FROM cost_scenarios").to_pylist():
        factors = dict(zip(COSTS, (row["install_factor"], row["operating_factor"])))
        share_rows = zip(
            fit.data.alternatives,
            fit.shares,
            shares_with_factors(fit, row["alt"], factors),
        )
        expected += [(row["scenario_id"], *shares) for shares in share_rows]
    assert_same_rows(scoring.scenario_shares(spark, folder), expected, TOLERANCE)


def test_elasticities_match_finite_differences(spark, data_dir, heating):
    fit, expected = heating["intercepts"], []
    for name in COSTS:
        for alt in fit.data.alternatives:
            up, down = (
                shares_with_factors(fit, alt, {name: 1 + h}) for h in (1e-6, -1e-6)
            )
            elasticities = np.log(up / down) / 2e-6
            expected += [
                (name, alt, *pair) for pair in zip(fit.data.alternatives, elasticities)
            ]
    assert_same_rows(scoring.share_elasticities(spark, data_dir), expected, TOLERANCE)


def load_choices_by_district(folder):
    data = brute.load_heating(folder)
    districts = data.table.district.fillna("(none)")
    return {name: data.where(districts == name) for name in districts.unique()}


@pytest.fixture(params=["typical", "odd", "odd with heavy districts"])
def district_folder(request):
    if "heavy" in request.param:
        request.getfixturevalue("skewed")
    return request.getfixturevalue(
        "data_dir" if request.param == "typical" else "odd_dir"
    )


def test_fits_by_district(spark, district_folder):
    expected = []
    for name, data in load_choices_by_district(district_folder).items():
        values = [None] * 4
        if len(data.table) >= 30:
            fit = ReferenceFit(data, COSTS)
            install, operating = fit.estimates.values()
            values = install, operating, operating / install, fit.log_likelihood
        expected.append((name, len(data.table), *values))
    assert_same_rows(
        fits.logit_by_district(spark, district_folder), expected, TOLERANCE
    )


def test_calibrated_intercepts_reproduce_observed_shares(spark, district_folder):
    assert_calibrated(spark, district_folder)


@pytest.mark.parametrize("heavy", [False, True])
def test_calibrates_districts_with_extreme_costs(
    spark, households, tmp_path, request, heavy
):
    sample = households.table.groupby("depvar").head(8)
    costs = sample.filter(regex="^[io]c_")
    scaled_samples = (
        sample.assign(
            idcase=sample.idcase + factor * 10**7,
            district=f"x{factor}",
            **(costs * factor),
        )
        for factor in (300, 1000)
    )
    pd.concat(scaled_samples).to_parquet(tmp_path / "heating_choices.parquet")
    if heavy:
        request.getfixturevalue("skewed")
    assert_calibrated(spark, str(tmp_path))


def assert_calibrated(spark, district_folder):
    rows = collect_by_key(
        scoring.calibrate_intercepts(spark, district_folder), "district", "alt"
    )
    eligible_districts = {
        n: data
        for n, data in load_choices_by_district(district_folder).items()
        if data.chosen.sum(0).min() >= 5
    }
    assert eligible_districts and len(rows) == 5 * len(eligible_districts)
    for name, data in eligible_districts.items():
        district_rows = [rows[name, alt] for alt in data.alternatives]
        model = {"install_cost": -0.0008, "operating_cost": -0.002}
        model |= {f"{row.alt}:(intercept)": row.intercept for row in district_rows}
        assert (district_rows[-1].intercept, district_rows[-1].situations) == (
            0,
            len(data.table),
        )
        assert [row.observed_share for row in district_rows] == pytest.approx(
            data.chosen.mean(0)
        )
        assert brute.probabilities(data, model).mean(0) == pytest.approx(
            data.chosen.mean(0), abs=1e-9
        )


def test_nested_summaries(spark, data_dir, cooling):
    counts = cooling.data.chosen.sum(0)
    null_ll = counts @ np.log(counts / counts.sum())
    expected = []
    for name, query, dof in (
        ("nested", fits.nested_logit, 6),
        ("gas", fits.nested_logit_shared, 5),
    ):
        for term, estimate, se, ll, situations in query(spark, data_dir).collect():
            z_test = estimate / se, max(
                math.erfc(abs(estimate / se) / math.sqrt(2)), 1e-16
            )
            stats = ll, null_ll, 1 - ll / null_ll, 2 * (ll - null_ll), dof, 1e-16
            expected.append((name, term, estimate, se, *z_test, situations, *stats))
    assert_same_rows(fits.nested_model_summary(spark, data_dir), expected, TOLERANCE)


@pytest.fixture(scope="module")
def nested_estimates(spark, data_dir):
    return {
        row.term: row.estimate for row in fits.nested_logit(spark, data_dir).collect()
    }


def test_observed_vs_predicted_shares(
    spark, data_dir, heating, cooling, nested_estimates
):
    nested_shares = brute.probabilities(
        cooling.data, nested_estimates, COOLING_TREE
    ).mean(0)
    models = [
        ("heating", n, heating[n], heating[n].shares) for n in ("costs", "intercepts")
    ]
    expected = [
        (study, name, alt, fit.size, int(count), count / fit.size, share)
        for study, name, fit, shares in [
            *models,
            ("cooling", "nested", cooling, nested_shares),
        ]
        for alt, count, share in zip(
            fit.data.alternatives, fit.data.chosen.sum(0), shares
        )
    ]
    assert_same_rows(
        scoring.study_share_comparison(spark, data_dir), expected, TOLERANCE
    )


def test_withdrawal_diversion_ratios(spark, data_dir, cooling, nested_estimates):
    data, expected = cooling.data, []
    for name, *model in (
        ("flat", cooling.estimates),
        ("nested", nested_estimates, COOLING_TREE),
    ):
        before = brute.probabilities(data, *model).mean(0)
        for removed, removed_share in zip(data.alternatives, before):
            reduced = replace(
                data, offered=data.offered & (np.array(data.alternatives) != removed)
            )
            after = brute.probabilities(reduced, *model).mean(0)
            rows = zip(
                data.alternatives, before, after, (after - before) / removed_share
            )
            expected += [(name, removed, *row) for row in rows if row[0] != removed]
    assert_same_rows(scoring.withdrawal_diversion(spark, data_dir), expected, TOLERANCE)
