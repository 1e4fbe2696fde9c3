"""Summaries and hypothesis tests for fitted models. Result size depends only on the term count."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np

from funnelfit.functions.sql import sum_exprs, aliased_columns
from funnelfit.functions.tails import chi_square_p_value, normal_p_value
from funnelfit.operators.choice.fitting import CachedCases
from funnelfit.operators.choice.model import ChoiceModel, FittedModel
from funnelfit.operators.choice.scoring import term_values, with_probabilities
from funnelfit.operators.choice.search import invert
from funnelfit.operators.choice.sets import ChoiceSets
from funnelfit.operators.choice.spec import ChoiceSpec

# Schemas for passing this module's result rows to ``create_result_df``.
FIT_COLUMNS = "term string, estimate double, std_error double, log_likelihood double, situations bigint"
TASTE_COLUMNS = (
    "term string, distribution string, mu double, sigma double, "
    "q1 double, median double, mean double, q3 double"
)


def coefficient_rows(model: FittedModel) -> list[dict]:
    """Return each term's estimate, standard error, z and p, plus sample size and log-likelihood."""
    rows = []
    for term in model.spec.terms:
        estimate = model.coefficients[term]
        std_error = model.std_error({term: 1})
        rows.append(
            {
                "term": term,
                "estimate": estimate,
                "std_error": std_error,
                "z_value": estimate / std_error,
                "p_value": normal_p_value(estimate / std_error),
                "log_likelihood": model.log_likelihood,
                "situations": model.cases.situations,
                "persons": model.persons,
            }
        )
    return rows


def fit_statistics(model: FittedModel, null_model: FittedModel | None = None) -> dict:
    """Return goodness-of-fit statistics, comparing models with intercepts to the null model.

    The null model has intercepts only. If every situation offers every alternative, its
    log-likelihood follows from the observed shares. Otherwise it has no closed form and is
    available only if the fitted ``null_model`` is passed.
    """
    cases, spec = model.cases, model.spec
    null_ll = None
    if null_model:
        _require_same_cases(null_model, model)
        null_ll = null_model.log_likelihood
    elif cases.complete:
        null_ll = sum(
            k * math.log(k / cases.situations) for k in cases.chosen.values() if k
        )
    row = {
        "situations": cases.situations,
        "parameters": len(spec.terms),
        "log_likelihood": model.log_likelihood,
        "null_log_likelihood": null_ll,
        "mcfadden_r2": None,
        "lr_statistic": None,
        "lr_df": None,
        "lr_p_value": None,
        "iterations": model.iterations,
    }
    if spec.intercepts and null_ll:
        row["mcfadden_r2"] = 1 - model.log_likelihood / null_ll
        row["lr_statistic"] = 2 * (model.log_likelihood - null_ll)
        row["lr_df"] = len(spec.terms) - (len(spec.alternatives) - 1)
        row["lr_p_value"] = chi_square_p_value(row["lr_statistic"], row["lr_df"])
    return row


def summary_rows(
    model: FittedModel, null_model: FittedModel | None = None
) -> list[dict]:
    """Return ``coefficient_rows`` with the model's ``fit_statistics`` merged into each row."""
    statistics = fit_statistics(model, null_model)
    return [row | statistics for row in coefficient_rows(model)]


def willingness_to_pay(model: FittedModel, attribute: str, cost: str) -> dict:
    """Return the attribute-to-cost coefficient ratio and its delta-method standard error."""
    if cost in model.spec.random or model.spec.random.get(attribute) == "lognormal":
        raise ValueError(
            "the ratio needs a fixed cost and an attribute that is not lognormal"
        )
    row = {"attribute": attribute, "cost": cost, "wtp": None, "std_error": None}
    if cost_coef := model.coefficients[cost]:
        row["wtp"] = model.coefficients[attribute] / cost_coef
        row["std_error"] = model.std_error(
            {attribute: 1 / cost_coef, cost: -row["wtp"] / cost_coef}
        )
    return row


def contrast(model: FittedModel, variable: str, alt_a: str, alt_b: str) -> dict:
    """Return the log-odds difference between two alternatives' intercepts or chooser terms."""
    signs = {
        f"{alt}:{variable}": s
        for alt, s in ((alt_a, 1), (alt_b, -1))
        if alt != model.spec.base
    }
    return {
        "variable": variable,
        "alt_a": alt_a,
        "alt_b": alt_b,
        "difference": sum(
            sign * model.coefficients[term] for term, sign in signs.items()
        ),
        "std_error": model.std_error(signs),
    }


def taste_distributions(model: ChoiceModel) -> list[dict]:
    """Return the population mean, median and quartiles of each random coefficient."""
    rows = []
    for index, (term, distribution) in enumerate(model.spec.random.items()):
        loadings = (
            t for t, (row, _) in model.spec.spread_terms.items() if row == index
        )
        mu = model.coefficients[term]
        sigma = math.hypot(*map(model.coefficients.get, loadings))
        half_iqr = NormalDist().inv_cdf(0.75) * sigma
        summary = {"q1": mu - half_iqr, "median": mu, "mean": mu, "q3": mu + half_iqr}
        if distribution == "lognormal":
            summary["mean"] += sigma**2 / 2
            summary = {name: math.exp(value) for name, value in summary.items()}
        rows.append(
            {
                "term": term,
                "distribution": distribution,
                "mu": mu,
                "sigma": sigma,
                **summary,
            }
        )
    return rows


def _require_same_cases(model_a: FittedModel, model_b: FittedModel) -> None:
    if model_a.cases != model_b.cases:
        raise ValueError("the models were fitted on different cases")


def _chi_square(statistic: float, dof: int) -> dict:
    return {
        "statistic": float(statistic),
        "df": dof,
        "p_value": chi_square_p_value(statistic, dof),
    }


def likelihood_ratio_test(restricted: FittedModel, full: FittedModel) -> dict:
    """Run a likelihood-ratio test. The p-value is None unless the models are nested."""
    _require_same_cases(restricted, full)
    statistic = 2 * (full.log_likelihood - restricted.log_likelihood)
    dof = len(full.spec.terms) - len(restricted.spec.terms)
    if restricted.spec.restricts(full.spec):
        return {**_chi_square(statistic, dof), "is_nested": True}
    return {"statistic": statistic, "df": dof, "p_value": None, "is_nested": False}


def _restrictions(restricted: ChoiceSpec, full: ChoiceSpec) -> dict[str, float]:
    """Map each term found only in the full model to its value under the restricted model."""
    if not (restricted.restricts(full) and set(restricted.terms) < set(full.terms)):
        raise ValueError(
            "the full model must have all terms of the restricted one, and more"
        )
    if restricted.random != full.random:
        raise ValueError(
            "use the likelihood ratio to test whether a coefficient is random"
        )
    h0_values = dict.fromkeys(full.dissimilarity_terms.values(), 1.0) | dict(
        restricted.offsets
    )
    return {
        term: h0_values.get(term, 0.0)
        for term in full.terms
        if term not in restricted.terms
    }


def wald_test(restricted: ChoiceSpec, full: FittedModel) -> dict:
    """Run a Wald test of the added terms, using only the full model's fit."""
    h0_values = _restrictions(restricted, full.spec)
    diff = np.array(
        [full.coefficients[term] - value for term, value in h0_values.items()]
    )
    return _chi_square(
        diff @ invert(full.covariance_of(list(h0_values))) @ diff, len(h0_values)
    )


def score_tests(
    cases: CachedCases, pairs: Sequence[tuple[FittedModel, ChoiceSpec]]
) -> list[dict]:
    """Run score tests of the added terms from the restricted fits, in one pass for all pairs."""
    eval_points = {}
    for index, (restricted, full) in enumerate(pairs):
        if restricted.cases != cases.census:
            raise ValueError("the model was fitted on different cases")
        coefficients = {
            **restricted.coefficients,
            **_restrictions(restricted.spec, full),
        }
        eval_points[index] = full, ChoiceModel(full, coefficients).vector
    evaluations = cases.evaluate(eval_points)
    return [
        _chi_square(
            ev.gradient
            @ invert(ev.outer if full.nests else ev.information)
            @ ev.gradient,
            len(full.terms) - len(restricted.spec.terms),
        )
        for ev, (restricted, full) in zip(evaluations.values(), pairs)
    ]


def clustered_std_errors(
    sets: ChoiceSets, model: FittedModel, cluster: str
) -> dict[str, float]:
    """Compute cluster-robust (sandwich) standard errors for a plain logit.

    Gradients are summed per cluster with a built-in aggregation, so clusters can be of any size.
    """
    spec = model.spec
    if spec.nests or spec.random:
        raise ValueError("clustered standard errors are derived for plain logits")
    sets = with_probabilities(sets.usable(), model)
    exprs_by_term: dict[str, list[str]] = {term: [] for term in spec.terms}
    for j, alt in enumerate(sets.alternatives):
        residual = f"(IF(choice_index = {j}, 1D, 0D) - {sets.cells['probability'][j]})"
        for term, value in term_values(sets, spec, alt).items():
            exprs_by_term[term].append(f"coalesce({residual} * {value}, 0D)")
    gradients = {
        f"g{k}": sum_exprs(exprs) for k, exprs in enumerate(exprs_by_term.values())
    }
    pairs = list(combinations_with_replacement(range(len(gradients)), 2))
    products = (
        sets.select(
            f"{cluster} AS cluster", *(f"{sql} AS {g}" for g, sql in gradients.items())
        )
        .groupBy("cluster")
        .agg(*aliased_columns(**{g: f"sum({g})" for g in gradients}))
        .selectExpr(*(f"sum(g{a} * g{b})" for a, b in pairs))
        .first()
    )
    meat = np.empty((len(gradients),) * 2)
    for (a, b), product in zip(pairs, products):
        meat[a, b] = meat[b, a] = product
    bread = np.array(model.covariance)
    return dict(zip(spec.terms, np.sqrt(np.diag(bread @ meat @ bread)).tolist()))
