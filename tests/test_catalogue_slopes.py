"""Test the catalogue logit with numeric attributes against dense Newton and standard logit fits."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from funnelfit import cli
from funnelfit.jobs.catalogue import load_offer_model
from funnelfit.operators.choice import catalogue
from funnelfit.operators.choice.catalogue import CatalogueModel, fit_catalogue
from funnelfit.operators.choice.catalogue_passes import (
    BroadcastConstants,
    JoinedConstants,
)
from funnelfit.operators.choice.catalogue_scoring import score_catalogue
from funnelfit.operators.choice.catalogue_slopes import Slopes, curvature_at_zero
from funnelfit.operators.choice.search import FitError
from funnelfit.plans.skew import HEAVY_ROWS_SETTING
from funnelfit.plans.staging import materialize
from funnelfit.queries import fits
from funnelfit.sources.store import read_stored_table
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_by_key, override_setting

TRUE_SLOPES = {"price": -0.02, "rating": 0.7}
ATTRIBUTES = list(TRUE_SLOPES)


def generate_priced_offers(seed, choice_set_sizes, products):
    """Generate offers with choices simulated from TRUE_SLOPES.

    Prices are positively correlated with the product constants.
    """
    rng = np.random.default_rng(seed)
    true_constants = rng.normal(size=products)
    product_ids = rng.integers(products, size=sum(choice_set_sizes))
    offers = pd.DataFrame(
        {"situation_id": np.arange(len(choice_set_sizes)).repeat(choice_set_sizes)}
    )
    offers["product"] = product_ids.astype(str)
    offers["price"] = (
        200 + 10 * true_constants[product_ids] + 40 * rng.normal(size=len(product_ids))
    )
    offers["rating"] = rng.integers(1, 6, len(product_ids)) * 1.0
    utility = offers[ATTRIBUTES] @ pd.Series(TRUE_SLOPES) + true_constants[product_ids]
    utility += rng.gumbel(size=len(product_ids))
    return offers.assign(
        chosen=utility == utility.groupby(offers.situation_id).transform("max")
    )


def dense_fit(offers, penalty):
    """Fit a reference model with dense Newton steps.

    Returns the estimates and standard errors, both keyed by name, and the log-likelihood.
    """
    design = pd.concat(
        [offers[ATTRIBUTES], pd.get_dummies(offers["product"]) * 1.0], axis=1
    )
    x = design.to_numpy()
    chosen = offers.chosen.to_numpy()
    coefficients = np.zeros(design.shape[1])
    ridge = np.where(design.columns.isin(ATTRIBUTES), 0, penalty)
    situation_dummies = pd.get_dummies(offers.situation_id).to_numpy() * 1.0
    for _ in range(100):
        grouped_utility = pd.Series(x @ coefficients).groupby(
            offers.situation_id.to_numpy()
        )
        log_probabilities = (
            x @ coefficients - grouped_utility.transform(np.logaddexp.reduce).to_numpy()
        )
        probabilities = np.exp(log_probabilities)
        means = situation_dummies.T * probabilities @ x
        covariance = np.linalg.inv(
            x.T * probabilities @ x - means.T @ means + np.diag(ridge)
        )
        coefficients += (
            step := covariance @ ((chosen - probabilities) @ x - ridge * coefficients)
        )
        if np.abs(step).max() < 1e-11:
            std_errors = dict(zip(design, np.sqrt(covariance.diagonal())))
            return (
                dict(zip(design, coefficients)),
                std_errors,
                log_probabilities[chosen].sum(),
            )
    raise AssertionError("the dense fit did not converge")


def fit(spark, offers, attributes=ATTRIBUTES, penalty=1.0):
    offers = spark.createDataFrame(pa.Table.from_pandas(offers, preserve_index=False))
    return fit_catalogue(offers, ["product"], penalty, attributes=attributes)


def assert_equals_dense_fit(model, offers):
    estimates, std_errors, log_likelihood = dense_fit(offers, model.penalty)
    constants = dict(model.items.select("item", "constant").collect())
    assert constants | model.slopes == pytest.approx(estimates, abs=1e-7)
    assert model.std_errors == pytest.approx(
        {name: std_errors[name] for name in TRUE_SLOPES}, rel=1e-3
    )
    assert model.log_likelihood == pytest.approx(log_likelihood)


def test_small_penalty_matches_logit_on_unequal_choice_sets(spark, data_dir):
    attributes = ["price", "duration", "transfers"]
    modes = brute.load_travel(data_dir).alternatives
    offers = pd.read_parquet(f"{data_dir}/trip_offers.parquet").drop_duplicates()
    is_valid = offers.alt.isin(modes) & ~offers.duplicated(["situation_id", "alt"])
    offers = offers[is_valid.groupby(offers.situation_id).transform("all")]
    offers = spark.createDataFrame(pa.Table.from_pandas(offers, preserve_index=False))
    model = fit_catalogue(offers, ["alt"], 1e-7, attributes=attributes)

    reference_fit = collect_by_key(fits.unequal_sets_logit(spark, data_dir), "term")
    constants = dict(model.items.select("item", "constant").collect())
    intercepts = {
        f"{mode}:(intercept)": constants[mode] - constants["air"] for mode in modes[1:]
    }
    estimates = {term: row.estimate for term, row in reference_fit.items()}
    assert intercepts | model.slopes == pytest.approx(estimates, rel=1e-5)
    assert model.std_errors == pytest.approx(
        {n: reference_fit[n].std_error for n in attributes}, rel=1e-3
    )
    assert (model.log_likelihood, model.situations) == pytest.approx(
        reference_fit["price"][3:]
    )


def test_fit_handles_skewed_situations_and_per_situation_price_offsets(spark):
    offers = generate_priced_offers(1, [400, *[2, 3, 5] * 40], products=12)
    shifted_offers = offers.assign(price=offers.price + 1e7 * (offers.situation_id % 2))
    invalid_offers = {
        "situation_id": [-1, -1, -2, -2],
        "price": [1, np.inf, np.nan, 1],
        "rating": 1.0,
    }
    invalid_offers = pd.DataFrame(
        {**invalid_offers, "product": "unfit", "chosen": [True, False] * 2}
    )
    with override_setting(spark, HEAVY_ROWS_SETTING, "50"):
        model = fit(spark, pd.concat([shifted_offers, invalid_offers]), penalty=2.0)
    assert model.situations == 121
    assert_equals_dense_fit(model, offers)


def test_unchosen_price_outlier_does_not_affect_fit(spark):
    offers = generate_priced_offers(2, [4] * 100, products=8)
    outlier = offers[~offers.chosen].head(1).assign(price=1e7)
    assert_equals_dense_fit(fit(spark, pd.concat([offers, outlier])), offers)


def test_join_and_broadcast_passes_match_where_exp_would_overflow(spark):
    offers = generate_priced_offers(3, [200, *[2, 5] * 20], products=9).assign(
        shop=lambda df: df.index % 3
    )
    kinds, results = ["product", "shop"], []
    with override_setting(spark, HEAVY_ROWS_SETTING, "50"):
        offers = spark.createDataFrame(offers)
        cells_df = catalogue._cells(offers, kinds, ATTRIBUTES, "situation_id", "chosen")
        cells_df = materialize(cells_df, "cells")
        items_df = materialize(catalogue._items(cells_df, 1), "items")
        hessian = curvature_at_zero(cells_df, 2)
        for strategy_cls in (BroadcastConstants, JoinedConstants):
            with strategy_cls(
                cells_df, items_df, 2, 1.0, Slopes(hessian, 41)
            ) as constants:
                evaluations = [
                    constants.move(np.array(step_weights))
                    for step_weights in ([], [-2000.0])
                ]
                constants.rebase()
                evaluations.append(constants.move(np.array([0.5])))
            results.append(
                np.concatenate([np.hstack(evaluation) for evaluation in evaluations])
            )
    assert np.isfinite(results).all() and results[1] == pytest.approx(results[0])


def test_fit_with_five_thousand_products_satisfies_first_order_conditions(spark):
    offers = generate_priced_offers(4, [2, 4, 9] * 20_000, products=5000)
    model = fit(spark, offers)
    constants = pd.Series(dict(model.items.select("item", "constant").collect()))
    odds = np.exp(
        offers[ATTRIBUTES] @ pd.Series(model.slopes) + offers["product"].map(constants)
    )
    residuals = offers.chosen - odds / odds.groupby(offers.situation_id).transform(
        "sum"
    )
    assert len(constants) == 5000
    assert (residuals.groupby(offers["product"]).sum() - constants).abs().max() < 1e-7
    assert (
        residuals @ offers[ATTRIBUTES] / offers[ATTRIBUTES].std()
    ).abs().max() < 1e-5
    # With only about 12 choices per product, shrinkage of the constants biases slopes towards 0.
    assert all(0.9 < model.slopes[name] / TRUE_SLOPES[name] < 1 for name in TRUE_SLOPES)


def test_scoring_preserves_rows_with_unseen_items_nulls_and_column_name_collisions(
    spark, skewed
):
    items = [("item", "a", float(np.log(3))), ("item", "(none)", float(np.log(2)))]
    items = spark.createDataFrame(items, "kind string, item string, constant double")
    model = CatalogueModel(items, 1.0, 0.0, 0, {"utility": float(-np.log(2))}, {})
    expected = [(1, "a", 1e6, 0.6), (1, "new", 1e6, 0.2), (1, None, 1e6 + 1, 0.2)]
    expected += [(2, "a", None, None), (2, "a", 1.0, None), (None, "a", 1.0, None)]
    expected += [
        (3, "a", 5.0, 1.0),
        *[(4, "a", 0.0, 0.003), (4, "new", 0.0, 0.001)] * 250,
    ]
    offers = [("x", "y", *row[:3]) for row in expected]
    schema = "offer string, probability string, situation_id int, item string, utility double"
    offers = spark.createDataFrame(offers, schema)
    scored_df = score_catalogue(model, offers, ["item"])
    assert len(set(scored_df.columns)) == 6
    assert_same_rows(scored_df, [("x", "y", *row) for row in expected], 1e-8)
    assert score_catalogue(model, offers.limit(0), ["item"]).isEmpty()


def test_job_writes_model_probabilities_and_report(spark, tmp_path):
    offers = generate_priced_offers(6, [2, 3, 6] * 30, products=5)
    pd.concat([offers, offers.head(20)]).to_parquet(tmp_path / "offers", index=False)
    command = [
        "offer-study",
        "--offers",
        str(tmp_path / "offers"),
        "--output",
        str(tmp_path),
    ]
    command += ["--alternatives", "product", "--attributes", *ATTRIBUTES]
    assert (
        cli.main([*command, "weight"])
        == cli.main([*command, "--chosen", "rating"])
        == 1
    )
    assert cli.main(command) == 0

    assert_equals_dense_fit(model := load_offer_model(spark, str(tmp_path)), offers)
    scored_offers = read_stored_table(spark, tmp_path / "probabilities").toPandas()
    assert len(scored_offers) == len(offers)
    assert np.log(
        scored_offers.probability[scored_offers.chosen]
    ).sum() == pytest.approx(model.log_likelihood)
    report = collect_by_key(
        read_stored_table(spark, tmp_path / "report"), "kind", "term"
    )
    for product, predicted in (
        scored_offers.groupby("product").probability.sum().items()
    ):
        assert report.pop(("product", product)).predicted_choices == pytest.approx(
            predicted
        )
    expected_slopes = {
        (None, name): (model.slopes[name], model.std_errors[name])
        for name in TRUE_SLOPES
    }
    assert {
        key: (row.estimate, row.std_error) for key, row in report.items()
    } == expected_slopes


@pytest.mark.parametrize(
    "values, reason",
    [
        (lambda offers: offers.situation_id, "singular"),
        (lambda offers: 2 * offers.price, "singular"),
        (lambda offers: offers.chosen & (offers.situation_id < 10), "separated"),
        (
            lambda offers: offers.price + 50 * (offers.chosen & (offers.index < 40)),
            "separated",
        ),
    ],
)
def test_singular_or_separated_design_raises_fit_error(spark, values, reason):
    offers = generate_priced_offers(5, [4] * 40, products=3).assign(extra=values)
    with pytest.raises(FitError, match=reason):
        fit(spark, offers, ["price", "extra"])
