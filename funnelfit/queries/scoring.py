"""Choice model scoring queries: probabilities, shares, scenarios and individual coefficients."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from funnelfit.jobs.catalogue import forecast_demand, offer_study
from funnelfit.jobs.choice import score_households
from funnelfit.operators.choice import scoring, shares
from funnelfit.operators.choice.fitting import CachedCases, fit_logit, fit_logits
from funnelfit.operators.choice.grouped import calibrate_by_group
from funnelfit.operators.choice.mixed import person_tastes
from funnelfit.operators.choice.model import ChoiceModel
from funnelfit.operators.choice.sets import ChoiceSets
from funnelfit.operators.choice.spec import ChoiceSpec
from funnelfit.plans.concurrency import run_concurrently
from funnelfit.plans.staging import new_staging_path
from funnelfit.queries.choice_tables import (
    load_cooling_sets,
    load_heating_sets,
    load_rail_sets,
    load_travel_sets,
)
from funnelfit.sources.results import create_result_df
from funnelfit.sources.tables import COST_SCENARIOS, HEATING_CHOICES, TRIP_OFFERS
from funnelfit.studies import COOLING_MODELS, HEATING_MODELS, RAIL_MODELS, TRAVEL_MODELS

# Models with predefined coefficients, for scoring without fitting.
HEATING_COST_EFFECTS = {"install_cost": -0.0008, "operating_cost": -0.002}
GIVEN_HEATING = ChoiceModel(
    HEATING_MODELS["intercepts"],
    {
        **HEATING_COST_EFFECTS,
        "ec:(intercept)": 0.4,
        "er:(intercept)": 0.6,
        "gc:(intercept)": 0.3,
        "gr:(intercept)": -0.2,
    },
)
GIVEN_TRAVEL = ChoiceModel(
    TRAVEL_MODELS["intercepts"],
    {
        "price": -0.04,
        "duration": -0.012,
        "transfers": -0.5,
        "car:(intercept)": -1.0,
        "coach:(intercept)": -1.25,
        "rail:(intercept)": -0.5,
        "taxi:(intercept)": -0.75,
    },
)
GIVEN_COOLING = ChoiceModel(
    COOLING_MODELS["nested"],
    {
        "ich": -0.0005,
        "och": -0.003,
        "icca": -0.0005,
        "occa": -0.0015,
        "ecc:(intercept)": 2.5,
        "er:(intercept)": 0.0,
        "erc:(intercept)": 2.5,
        "gc:(intercept)": 0.0,
        "gcc:(intercept)": 2.5,
        "hpc:(intercept)": 2.5,
        "iv:cooling": 0.55,
        "iv:noncool": 0.75,
    },
)
GIVEN_RAIL = ChoiceModel(
    RAIL_MODELS["mixed"],
    {
        "price": 0.15,
        "time": 0.05,
        "change": 0.7,
        "comfort": -0.3,
        "B:(intercept)": -0.2,
        "chol.time:time": 0.03,
        "chol.time:change": 0.3,
        "chol.change:change": 0.6,
        "chol.time:comfort": 0.2,
        "chol.change:comfort": 0.2,
        "chol.comfort:comfort": 0.6,
    },
)


def choice_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a heating model, then return each household's choice probabilities."""
    output_path = new_staging_path(spark, "scores")
    return score_households(spark, HEATING_CHOICES.path_in(data_dir), output_path)


def score_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel offer probabilities and per-search log-sums with a predefined logit."""
    scores = scoring.score_offers(
        load_travel_sets(spark, data_dir), GIVEN_TRAVEL, "log_sum"
    )
    return scores.select("situation_id", "alt", "probability", "log_sum")


def nested_choice_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score households with a predefined nested logit.

    Returns nest, within-nest and overall probabilities.
    """
    extra_columns = "nest", "nest_probability", "within_probability"
    scores = scoring.score_offers(
        load_cooling_sets(spark, data_dir), GIVEN_COOLING, *extra_columns
    )
    return scores.drop("chosen")


def mixed_choice_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rail choice probabilities, averaged over a predefined coefficient distribution."""
    choice_sets = load_rail_sets(spark, data_dir).scorable().distinct()
    scored = scoring.with_probabilities(choice_sets, GIVEN_RAIL)
    prob_a, prob_b = scored.cells["probability"]
    scores = scored.select(f"{prob_a} AS probability_a", f"{prob_b} AS probability_b")
    return scores.withColumnRenamed("situation_id", "choiceid")


def person_taste_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's posterior mean coefficients under a predefined mixed logit."""
    renames = {"person_id": "id"} | {
        term: f"{term}_taste" for term in GIVEN_RAIL.spec.random
    }
    return person_tastes(
        load_rail_sets(spark, data_dir), GIVEN_RAIL
    ).withColumnsRenamed(renames)


def predicted_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed travel mode shares, with and without intercepts."""
    choice_sets = load_travel_sets(spark, data_dir)
    specs = {name: TRAVEL_MODELS[name] for name in ("attributes", "intercepts")}
    return shares.predicted_shares(choice_sets, fit_logits(choice_sets, specs))


def scenario_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the change in heating system shares for each row of ``cost_scenarios``."""
    choice_sets = load_heating_sets(spark, data_dir)
    factors = {"install_cost": "install_factor", "operating_cost": "operating_factor"}
    model = fit_logit(choice_sets, HEATING_MODELS["intercepts"])
    return shares.scenario_shares(
        choice_sets, model, COST_SCENARIOS.load(spark, data_dir), factors
    )


def share_elasticities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the own- and cross-cost elasticities of each heating system's share."""
    choice_sets = load_heating_sets(spark, data_dir)
    return shares.share_elasticities(
        choice_sets, fit_logit(choice_sets, HEATING_MODELS["intercepts"])
    )


def calibrate_intercepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate intercepts to each district's observed shares, holding cost coefficients fixed."""
    choice_sets = load_heating_sets(spark, data_dir)
    intercepts = calibrate_by_group(
        choice_sets, HEATING_COST_EFFECTS, "hp", "district", least_choices=5
    )
    return intercepts.withColumnRenamed("segment", "district")


def study_share_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and predicted shares to show which systems each model fits poorly."""

    def compare_shares(
        choice_sets: ChoiceSets, specs: Mapping[str, ChoiceSpec], *names: str
    ) -> list[dict]:
        with CachedCases(choice_sets, [specs[name] for name in names]) as cases:
            return shares.share_comparison(
                cases, cases.fit({name: specs[name] for name in names})
            )

    heating, cooling = run_concurrently(
        spark,
        lambda: compare_shares(
            load_heating_sets(spark, data_dir), HEATING_MODELS, "costs", "intercepts"
        ),
        lambda: compare_shares(
            load_cooling_sets(spark, data_dir), COOLING_MODELS, "nested"
        ),
    )
    rows = [{"study": "heating", **row} for row in heating]
    rows += [{"study": "cooling", **row} for row in cooling]
    return create_result_df(spark, rows, f"study string, {shares.COMPARISON_COLUMNS}")


def withdrawal_diversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand diversion when a system is withdrawn, under the flat and nested logits."""
    specs = {name: COOLING_MODELS[name] for name in ("flat", "nested")}
    with CachedCases(load_cooling_sets(spark, data_dir), list(specs.values())) as cases:
        rows = shares.diversions(cases, cases.fit(specs))
    return create_result_df(spark, rows, shares.DIVERSION_COLUMNS)


def catalogue_offer_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price, duration and transfer coefficients with mode-specific intercepts."""
    input_path = TRIP_OFFERS.path_in(data_dir)
    output_path = new_staging_path(spark, "offer-study")
    return offer_study(
        spark, input_path, output_path, ["alt"], ["price", "duration", "transfers"]
    )


def catalogue_demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each mode's bookings and fare elasticities, and diversion if rail is withdrawn."""
    input_path = TRIP_OFFERS.path_in(data_dir)
    output_path = new_staging_path(spark, "demand-outlook")
    offer_study(
        spark,
        input_path,
        f"{output_path}/study",
        ["alt"],
        ["price", "duration", "transfers"],
    )
    return forecast_demand(
        spark, input_path, f"{output_path}/study", output_path, "price", ["alt=rail"]
    )
