"""Test the catalogue logit's broadcast and join strategies against a dense Newton fit.

Also covers fitting thousands of items.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from funnelfit import cli
from funnelfit.operators.choice import catalogue
from funnelfit.operators.choice.catalogue import fit_catalogue
from funnelfit.operators.choice.search import FitError
from funnelfit.plans.skew import HEAVY_ROWS_SETTING
from funnelfit.queries import paths
from funnelfit.queries.paths_sql import PURCHASE_OFFERS
from funnelfit.sources.store import StoredTable, read_stored_table
from funnelfit.sources.tables import WEB_SESSIONS
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    make_timestamp,
    collect_by_key,
    run_sql,
    override_setting,
    write,
)

KINDS = ["page", "channel"]


def brute_force_fit(offers, kinds, penalty):
    """Fit a reference model with dense Newton steps and return item rows and the log-likelihood.

    Each row holds the kind, item, constant, offer count, choice count and predicted choices.
    """
    design = (
        pd.concat({kind: pd.get_dummies(offers[kind]) for kind in kinds}, axis=1) * 1.0
    )
    x, chosen, constants = (
        design.to_numpy(),
        offers.chosen.to_numpy(),
        np.zeros(design.shape[1]),
    )
    situation_dummies = pd.get_dummies(offers.situation_id).to_numpy() * 1.0
    for _ in range(40):
        odds = np.exp(x @ constants)
        probabilities = odds / (situation_dummies @ (odds @ situation_dummies))
        means = situation_dummies.T * probabilities @ x
        hessian = (
            x.T * probabilities @ x - means.T @ means + penalty * np.eye(len(constants))
        )
        step = np.linalg.solve(
            hessian, (chosen - probabilities) @ x - penalty * constants
        )
        constants += step / max(1, np.abs(step).max())
    counts = (
        x.sum(0).astype(int).tolist(),
        (chosen @ x).astype(int).tolist(),
        probabilities @ x,
    )
    rows = [
        (*item, *values) for item, *values in zip(design.columns, constants, *counts)
    ]
    return rows, np.log(probabilities[chosen]).sum()


def generate_offers(seed, choice_set_sizes, pages):
    """Return synthetic offers and the true constants used to simulate their choices."""
    rng = np.random.default_rng(seed)
    true_constants = rng.normal(size=pages)
    page_ids = rng.integers(pages, size=sum(choice_set_sizes))
    offers = pd.DataFrame(
        {
            "situation_id": np.arange(len(choice_set_sizes)).repeat(choice_set_sizes),
            "page": page_ids,
        }
    )
    utility = pd.Series(true_constants[page_ids] + rng.gumbel(size=len(page_ids)))
    chosen = utility == utility.groupby(offers.situation_id).transform("max")
    channels = rng.choice(["0", "", "a:b"], len(page_ids))
    return (
        offers.assign(page=page_ids.astype(str), channel=channels, chosen=chosen),
        true_constants,
    )


def test_job_writes_offers_model_and_report(spark, odd_dir, tmp_path):
    command = ["catalogue-study", "--sessions", WEB_SESSIONS.path_in(odd_dir)]
    command += [
        "--first-day",
        "2017-01-01",
        "--last-day",
        "2017-05-31",
        "--output",
        str(tmp_path),
    ]
    assert cli.main([*command, "--alternatives", "page", "browser"]) == 1
    assert cli.main([*command, "--alternatives", "kpi_signup", "--penalty", "3"]) == 0
    assert cli.main(command) == 0

    offers = run_sql(odd_dir, PURCHASE_OFFERS)
    assert_same_rows(read_stored_table(spark, tmp_path / "offers"), offers)
    expected_rows, log_likelihood = brute_force_fit(offers.to_pandas(), KINDS, 1)
    num_situations = len(offers["situation_id"].unique())
    model_table = StoredTable(spark, tmp_path / "model")
    assert_same_rows(model_table.read(), expected_rows, 1e-5)
    assert list(model_table.note.values()) == pytest.approx(
        [1, log_likelihood, num_situations]
    )
    expected_report = [
        (*row[:2], *row[3:], np.exp(row[2]), log_likelihood, num_situations)
        for row in expected_rows
    ]
    assert_same_rows(
        read_stored_table(spark, tmp_path / "report"), expected_report, 1e-6
    )


def test_report_satisfies_first_order_conditions(spark, data_dir):
    report = collect_by_key(
        paths.catalogue_choice_study(spark, data_dir), "kind", "item"
    )
    offers = run_sql(data_dir, PURCHASE_OFFERS).to_pandas()
    odds = np.prod(
        [[report[k, item].odds_factor for item in offers[k]] for k in KINDS], axis=0
    )
    offers["share"] = odds / pd.Series(odds).groupby(offers.situation_id).transform(
        "sum"
    )
    for kind in KINDS:
        for item, item_offers in offers.groupby(kind):
            row = report.pop((kind, item))
            choices = item_offers.chosen.sum()
            predicted = item_offers.share.sum()
            assert row[2:5] == (len(item_offers), choices, pytest.approx(predicted))
            assert choices - predicted == pytest.approx(
                np.log(row.odds_factor), abs=1e-7
            )
    assert not report
    assert row.log_likelihood == pytest.approx(
        np.log(offers.share[offers.chosen]).sum()
    )


@pytest.mark.parametrize("most_items, tolerance", [(2**20, 1e-8), (0, 1e-3)])
def test_broadcast_and_join_strategies_fit_situations_split_across_tasks(
    spark, monkeypatch, most_items, tolerance
):
    monkeypatch.setattr(catalogue, "MOST_BROADCAST_ITEMS", most_items)
    monkeypatch.setattr(catalogue, "REMEMBERED_GRADIENTS", 4)
    offers, _ = generate_offers(1, [600, 300, *[2, 3, 5] * 20], pages=30)
    invalid_offers = {
        "situation_id": [-1, -2, -2, -3, -3],
        "chosen": [True] * 3 + [False] * 2,
    }
    all_offers = pd.concat(
        [offers, pd.DataFrame({**invalid_offers, "page": "unfit", "channel": "unfit"})]
    )
    with override_setting(spark, HEAVY_ROWS_SETTING, "50"):
        model = fit_catalogue(
            spark.createDataFrame(all_offers), KINDS, 2.0, tolerance=tolerance
        )
    expected_rows, log_likelihood = brute_force_fit(offers, KINDS, 2.0)
    actual = collect_by_key(model.items, "kind", "item")
    assert len(actual) == len(expected_rows) and model.situations == 62
    assert model.log_likelihood == pytest.approx(log_likelihood, rel=10 * tolerance)
    for row in expected_rows:
        assert actual[row[:2]][2:] == pytest.approx(row[2:], abs=2 * tolerance)


def test_small_penalty_matches_logit_intercepts_on_unequal_choice_sets(spark, data_dir):
    trips = brute.load_travel(data_dir)
    situation_idx, alt_idx = trips.offered.nonzero()
    offers = {"search": situation_idx, "mode": np.take(trips.alternatives, alt_idx)}
    offers = spark.createDataFrame(
        pd.DataFrame(offers | {"booked": trips.chosen[trips.offered]})
    )
    model = fit_catalogue(offers, ["mode"], 1e-7, situation="search", chosen="booked")
    constants = dict(model.items.select("item", "constant").collect())
    terms = {f"{mode}:(intercept)": mode for mode in trips.alternatives[1:]}
    intercepts = {
        term: constants[mode] - constants["air"] for term, mode in terms.items()
    }
    assert intercepts == pytest.approx(brute.fit_logit(trips, list(terms))[0])


def test_fits_five_thousand_alternatives(spark):
    offers, true_constants = generate_offers(2, [2, 4, 9] * 20_000, pages=5000)
    fitted_items = fit_catalogue(
        spark.createDataFrame(pa.table(offers)), ["page"]
    ).items.toPandas()
    assert len(fitted_items) == 5000
    assert (
        np.corrcoef(
            fitted_items.constant, true_constants[fitted_items.item.astype(int)]
        )[0, 1]
        > 0.85
    )
    residuals = fitted_items.choices - fitted_items.predicted_choices
    assert residuals.to_numpy() == pytest.approx(fitted_items.constant, abs=1e-7)


def test_non_convergence_raises_fit_error(spark, monkeypatch):
    monkeypatch.setattr(catalogue, "MOST_PASSES", 2)
    with pytest.raises(FitError, match="unconverged"):
        fit_catalogue(
            spark.createDataFrame(generate_offers(3, [4] * 30, pages=5)[0]), KINDS
        )


def test_report_is_empty_without_choice_situations(spark, tmp_path):
    write(
        tmp_path,
        WEB_SESSIONS,
        [("GA1", 1, "SEO", make_timestamp(1), 0, 1, "/", make_timestamp(1))],
    )
    assert paths.catalogue_choice_study(spark, str(tmp_path)).isEmpty()
