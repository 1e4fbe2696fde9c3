"""Queries that fit, summarise and test choice models. A failed fit raises ``FitError``."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from funnelfit.jobs.choice import cooling_study, heating_study, rail_study
from funnelfit.jobs.described import StudyConfig, run_configured_study
from funnelfit.jobs.segments import segment_study
from funnelfit.jobs.survey import refresh_survey
from funnelfit.operators.choice import inference
from funnelfit.operators.choice.bootstrap import bootstrap_logit
from funnelfit.operators.choice.cross_nested import CrossNestedSpec, fit_cross_nested
from funnelfit.operators.choice.fitting import CachedCases, fit_logit, fit_logits
from funnelfit.operators.choice.grouped import GroupThresholds, fit_by_group
from funnelfit.operators.choice.mixed import fit_mixed
from funnelfit.operators.choice.model import FittedModel
from funnelfit.operators.choice.rivals import non_nested_test
from funnelfit.operators.choice.segment_inference import (
    TASTE_COLUMNS,
    summarise_memberships,
    taste_rows,
)
from funnelfit.operators.choice.segments import SegmentCases, memberships
from funnelfit.operators.choice.shares import evaluate_holdout
from funnelfit.operators.choice.spec import INTERCEPT
from funnelfit.plans.concurrency import run_concurrently
from funnelfit.plans.staging import new_staging_path
from funnelfit.queries.choice_tables import (
    load_cooling_sets,
    load_heating_sets,
    load_rail_sets,
    load_travel_sets,
)
from funnelfit.sources.results import create_result_df
from funnelfit.sources.tables import (
    COOLING_CHOICES,
    HEATING_CHOICES,
    RAIL_CHOICES,
    RAIL_UPLOADS,
    TRIP_OFFERS,
    InputTable,
)
from funnelfit.studies import (
    CENTRAL_OR_ROOM_MODELS,
    COOLING_MODELS,
    DURATION_BY_MODE_MODELS,
    HEATING,
    HEATING_MODELS,
    RAIL_MODELS,
    TRAVEL,
    TRAVEL_MODELS,
)

HOLDOUT_START_DATE = "2017-05-01"

_TERM_COLUMNS = (
    "term string, estimate double, std_error double, z_value double, p_value double"
)
_GOODNESS_OF_FIT_COLUMNS = (
    "log_likelihood double, null_log_likelihood double, mcfadden_r2 double, lr_statistic double, "
    "lr_df int, lr_p_value double"
)
_TEST_COLUMNS = "restricted_model string, full_model string, statistic double, df int, p_value double"


def _build_fit_table(
    spark: SparkSession, model: FittedModel, extra: str = ""
) -> DataFrame:
    return create_result_df(
        spark, inference.coefficient_rows(model), inference.FIT_COLUMNS + extra
    )


def _fit_heating_models(
    spark: SparkSession, data_dir: str, *names: str
) -> Mapping[str, FittedModel]:
    return fit_logits(
        load_heating_sets(spark, data_dir),
        {name: HEATING_MODELS[name] for name in names},
    )


def _fit_cooling_models(
    spark: SparkSession, data_dir: str, *names: str
) -> Mapping[str, FittedModel]:
    return fit_logits(
        load_cooling_sets(spark, data_dir),
        {name: COOLING_MODELS[name] for name in names},
    )


def _fit_rail_models(spark: SparkSession, data_dir: str) -> Mapping[str, FittedModel]:
    return fit_logits(load_rail_sets(spark, data_dir), {"fixed": RAIL_MODELS["fixed"]})


def conditional_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a conditional logit of heating choice on installation and operating cost only."""
    return _build_fit_table(
        spark, fit_logit(load_heating_sets(spark, data_dir), HEATING_MODELS["costs"])
    )


def logit_with_intercepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the heating logit with per-system intercepts, relative to the heat pump."""
    return _build_fit_table(
        spark,
        fit_logit(load_heating_sets(spark, data_dir), HEATING_MODELS["intercepts"]),
    )


def logit_with_chooser_vars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the heating logit with intercepts and income effects relative to the heat pump."""
    return _build_fit_table(
        spark, fit_logit(load_heating_sets(spark, data_dir), HEATING_MODELS["income"])
    )


def rail_binary_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the binary logit of trip A versus trip B and add standard errors clustered by person."""
    choice_sets = load_rail_sets(spark, data_dir)
    model = fit_logit(choice_sets, RAIL_MODELS["fixed"])
    std_errors = inference.clustered_std_errors(choice_sets, model, "person_id")
    rows = [
        row | {"clustered_std_error": std_errors[row["term"]]}
        for row in inference.coefficient_rows(model)
    ]
    schema = (
        "term string, estimate double, std_error double, clustered_std_error double, "
        "log_likelihood double, situations bigint"
    )
    return create_result_df(spark, rows, schema)


def nested_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the cooling/non-cooling nested logit with one dissimilarity parameter per nest."""
    return _build_fit_table(
        spark, fit_logit(load_cooling_sets(spark, data_dir), COOLING_MODELS["nested"])
    )


def nested_logit_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gas/non-gas nested logit with a shared dissimilarity parameter."""
    return _build_fit_table(
        spark, fit_logit(load_cooling_sets(spark, data_dir), COOLING_MODELS["gas"])
    )


def mixed_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the panel mixed logit with correlated random time, change and comfort coefficients."""
    model = fit_mixed(load_rail_sets(spark, data_dir), RAIL_MODELS["mixed"])
    return _build_fit_table(spark, model, extra=", persons bigint")


def random_coefficient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of the panel mixed logit's random coefficients across persons."""
    model = fit_mixed(load_rail_sets(spark, data_dir), RAIL_MODELS["mixed"])
    return create_result_df(
        spark, inference.taste_distributions(model), inference.TASTE_COLUMNS
    )


def unequal_sets_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the travel mode logit, using the modes offered in each search as its choice set."""
    return _build_fit_table(
        spark, fit_logit(load_travel_sets(spark, data_dir), TRAVEL_MODELS["intercepts"])
    )


def unequal_sets_nested_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the travel mode nested logit with private, public and air nests."""
    return _build_fit_table(
        spark, fit_logit(load_travel_sets(spark, data_dir), TRAVEL_MODELS["nested"])
    )


def unequal_sets_mixed_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the travel mixed logit with independent random duration and transfer coefficients."""
    return _build_fit_table(
        spark, fit_mixed(load_travel_sets(spark, data_dir), TRAVEL_MODELS["mixed"])
    )


def logit_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost coefficients and willingness to pay per district with 30+ valid cases."""
    choice_sets = load_heating_sets(spark, data_dir)
    thresholds = GroupThresholds(least_situations=30)
    return fit_by_group(
        choice_sets, HEATING_MODELS["costs"], "district", thresholds
    ).selectExpr(
        "segment AS district",
        "situations",
        "estimates[0] AS install_cost",
        "estimates[1] AS operating_cost",
        "try_divide(estimates[1], estimates[0]) AS wtp",
        "log_likelihood",
    )


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimate, standard error, z-value and p-value per term for each heating model."""
    rows = (
        {"model": name, **row}
        for name, model in _fit_heating_models(spark, data_dir, *HEATING_MODELS).items()
        for row in inference.coefficient_rows(model)
    )
    return create_result_df(spark, rows, f"model string, {_TERM_COLUMNS}")


def fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goodness-of-fit statistics for the standard heating, cooling and rail logits."""
    study_models = run_concurrently(
        spark,
        lambda: _fit_heating_models(spark, data_dir, *HEATING_MODELS),
        lambda: _fit_cooling_models(spark, data_dir, "flat"),
        lambda: _fit_rail_models(spark, data_dir),
    )
    rows = (
        {"study": study, "model": name, **inference.fit_statistics(model)}
        for study, models in zip(("heating", "cooling", "rail"), study_models)
        for name, model in models.items()
    )
    schema = (
        "study string, model string, situations bigint, parameters int, log_likelihood double, "
        "null_log_likelihood double, mcfadden_r2 double, lr_statistic double, lr_df int, "
        "iterations int"
    )
    return create_result_df(spark, rows, schema)


def nested_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise both nested logits with per-term z-tests and fit versus an intercept-only model."""
    rows = (
        {"model": name, **row}
        for name, model in _fit_cooling_models(spark, data_dir, "nested", "gas").items()
        for row in inference.summary_rows(model)
    )
    schema = (
        f"model string, {_TERM_COLUMNS}, situations bigint, {_GOODNESS_OF_FIT_COLUMNS}"
    )
    return create_result_df(spark, rows, schema)


def mixed_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the panel mixed logit with z-tests and fit versus an intercept-only model."""
    model = fit_mixed(load_rail_sets(spark, data_dir), RAIL_MODELS["mixed"])
    schema = f"{_TERM_COLUMNS}, situations bigint, persons bigint, {_GOODNESS_OF_FIT_COLUMNS}"
    return create_result_df(spark, inference.summary_rows(model), schema)


def willingness_to_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate willingness to pay for lower heating operating costs and better rail trips."""
    heating_models, rail_models = run_concurrently(
        spark,
        lambda: _fit_heating_models(spark, data_dir, "costs", "intercepts"),
        lambda: _fit_rail_models(spark, data_dir),
    )
    wtp_specs = (
        ("heating", heating_models, ["operating_cost"], "install_cost"),
        ("rail", rail_models, ["time", "change", "comfort"], "price"),
    )
    rows = (
        {
            "study": study,
            "model": name,
            **inference.willingness_to_pay(model, attribute, cost),
        }
        for study, models, attributes, cost in wtp_specs
        for name, model in models.items()
        for attribute in attributes
    )
    schema = "study string, model string, attribute string, cost string, wtp double, std_error double"
    return create_result_df(spark, rows, schema)


def coefficient_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise contrasts of intercepts and income effects between heating systems."""
    models = _fit_heating_models(spark, data_dir, "intercepts", "income")
    rows = (
        inference.contrast(models[name], variable, alt_a, alt_b)
        for name, variable in (("intercepts", INTERCEPT), ("income", "income"))
        for alt_a, alt_b in combinations(sorted(HEATING.alternatives), 2)
    )
    schema = "variable string, alt_a string, alt_b string, difference double, std_error double"
    return create_result_df(spark, rows, schema)


def likelihood_ratio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run likelihood-ratio tests for income effects and nesting, and compare nesting structures."""
    heating_models, cooling_models = run_concurrently(
        spark,
        lambda: _fit_heating_models(spark, data_dir, "intercepts", "income"),
        lambda: _fit_cooling_models(spark, data_dir, *COOLING_MODELS),
    )
    comparisons = (
        ("heating", heating_models, "intercepts", "income"),
        ("cooling", cooling_models, "flat", "nested"),
        ("cooling", cooling_models, "gas", "nested"),
    )
    rows = (
        {"study": study, "restricted_model": restricted, "full_model": full}
        | inference.likelihood_ratio_test(models[restricted], models[full])
        for study, models, restricted, full in comparisons
    )
    schema = (
        "study string, restricted_model string, full_model string, statistic double, df int, "
        "is_nested boolean, p_value double"
    )
    return create_result_df(spark, rows, schema)


def wald_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Wald tests of each heating model against the restricted models nested in it."""
    models = _fit_heating_models(spark, data_dir, "intercepts", "income")
    rows = (
        {"restricted_model": restricted, "full_model": full}
        | inference.wald_test(HEATING_MODELS[restricted], models[full])
        for restricted, full in combinations(HEATING_MODELS, 2)
    )
    return create_result_df(spark, rows, _TEST_COLUMNS)


def score_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run score tests of each restricted heating model against the models that extend it."""
    pairs = list(combinations(HEATING_MODELS, 2))
    with CachedCases(
        load_heating_sets(spark, data_dir), list(HEATING_MODELS.values())
    ) as cases:
        models = cases.fit(
            {restricted: HEATING_MODELS[restricted] for restricted, _ in pairs}
        )
        results = inference.score_tests(
            cases, [(models[r], HEATING_MODELS[f]) for r, f in pairs]
        )
    rows = (
        {"restricted_model": restricted, "full_model": full, **result}
        for (restricted, full), result in zip(pairs, results)
    )
    return create_result_df(spark, rows, _TEST_COLUMNS)


def holdout_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the heating models on surveys before ``HOLDOUT_START_DATE`` and evaluate on later ones."""
    choice_sets = load_heating_sets(spark, data_dir)
    train_filter = f"surveyed_at < TIMESTAMP_NTZ'{HOLDOUT_START_DATE}'"
    models = fit_logits(choice_sets.where(train_filter), HEATING_MODELS)
    return evaluate_holdout(choice_sets.where(f"NOT {train_filter}"), models)


def heating_choice_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full heating study and return its saved report."""
    return heating_study(
        spark, HEATING_CHOICES.path_in(data_dir), new_staging_path(spark, "heating")
    )


def cooling_nesting_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cooling nesting study and return its saved report."""
    return cooling_study(
        spark, COOLING_CHOICES.path_in(data_dir), new_staging_path(spark, "cooling")
    )


def rail_taste_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full rail preference study and return its saved report."""
    return rail_study(
        spark, RAIL_CHOICES.path_in(data_dir), new_staging_path(spark, "rail")
    )


def custom_choice_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two configured studies testing mode-specific duration effects and heating nests."""

    def run_study(name: str, table: InputTable, config: StudyConfig) -> DataFrame:
        report_df = run_configured_study(
            spark, table.path_in(data_dir), config, new_staging_path(spark, name)
        )
        return report_df.selectExpr(f"'{name}' AS study", "*")

    comparisons = {"full": "restricted"}
    trips_df, heating_df = run_concurrently(
        spark,
        lambda: run_study(
            "trips",
            TRIP_OFFERS,
            StudyConfig(TRAVEL, DURATION_BY_MODE_MODELS, comparisons),
        ),
        lambda: run_study(
            "heating",
            HEATING_CHOICES,
            StudyConfig(HEATING, CENTRAL_OR_ROOM_MODELS, comparisons),
        ),
    )
    return trips_df.union(heating_df)


def refresh_choice_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rail logit on existing, uploaded and merged responses, and measure the drift."""
    input_paths = RAIL_CHOICES.path_in(data_dir), RAIL_UPLOADS.path_in(data_dir)
    return refresh_survey(spark, *input_paths, new_staging_path(spark, "survey"))


def rail_segment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit latent-class rail logits with one to three segments and return the saved results."""
    return segment_study(
        spark, RAIL_CHOICES.path_in(data_dir), new_staging_path(spark, "segments")
    )


def rail_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise coefficient differences and membership certainty for two traveller segments."""
    choice_sets = load_rail_sets(spark, data_dir)
    with SegmentCases(choice_sets, RAIL_MODELS["fixed"]) as cases:
        [model] = cases.fit_segments([2])
        coefficients_df = create_result_df(
            spark, taste_rows(cases, model), TASTE_COLUMNS
        )
    summary_df = coefficients_df.join(
        summarise_memberships(memberships(choice_sets, model)), "segment", "left"
    )
    return summary_df.fillna(0, "persons")


def cross_nested_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cross-nested logit that allocates each system between its cooling and fuel nests."""
    spec = CrossNestedSpec(COOLING_MODELS["nested"], COOLING_MODELS["gas"])
    model = fit_cross_nested(load_cooling_sets(spark, data_dir), spec)
    fit_stats = {
        "log_likelihood": model.log_likelihood,
        "situations": model.cases.situations,
    }
    rows = (
        {"term": term, "estimate": value, **fit_stats}
        for term, value in model.coefficients.items()
    )
    schema = "term string, estimate double, log_likelihood double, situations bigint"
    return create_result_df(spark, rows, schema)


def nest_tree_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nesting by cooling with nesting by fuel using the Vuong and Clarke tests."""
    specs = {name: COOLING_MODELS[name] for name in ("nested", "gas")}
    with CachedCases(load_cooling_sets(spark, data_dir), list(specs.values())) as cases:
        result = non_nested_test(cases, *cases.fit(specs).values())
    result |= {"nested_wins": result["first_wins"], "gas_wins": result["second_wins"]}
    result["preferred"] = {"first": "nested", "second": "gas"}.get(
        result["preferred"], "neither"
    )
    schema = (
        "situations bigint, vuong_z double, vuong_p_value double, nested_wins bigint, "
        "gas_wins bigint, clarke_p_value double, preferred string"
    )
    return create_result_df(spark, [result], schema)


def bootstrap_wtp_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% willingness-to-pay intervals for rail attributes by resampling persons."""
    choice_sets = load_rail_sets(spark, data_dir)
    bootstrap, person_count = run_concurrently(
        spark,
        lambda: bootstrap_logit(choice_sets, RAIL_MODELS["fixed"], replicates=500),
        choice_sets.usable().frame.select("person_id").distinct().count,
    )
    schema = (
        "attribute string, wtp double, std_error double, wtp_low double, wtp_high double, "
        "persons bigint, replicates int"
    )
    rows = (
        row | {"persons": person_count} for row in bootstrap.willingness_to_pay("price")
    )
    return create_result_df(spark, rows, schema)
