"""Choice study jobs that fit models to a wide table, save them and write a report.

Each job quarantines invalid cases, and raises ``FitError`` instead of reporting on a singular,
separated or unconverged fit. Models are saved under ``models`` as soon as they converge.
A rerun reuses saved models that match its specification and cases, and fits the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from funnelfit.functions.sql import column_map, recode
from funnelfit.operators.choice import inference
from funnelfit.operators.choice.fitting import CachedCases
from funnelfit.operators.choice.mixed import MixedCases
from funnelfit.operators.choice.model import FittedModel
from funnelfit.operators.choice.scoring import score_offers
from funnelfit.operators.choice.sets import WideLayout
from funnelfit.operators.choice.shares import share_comparison
from funnelfit.operators.choice.spec import INTERCEPT, ChoiceSpec
from funnelfit.plans.concurrency import run_concurrently
from funnelfit.sources.models import ModelStore
from funnelfit.sources.results import create_result_df
from funnelfit.sources.store import StoredTable
from funnelfit.sources.tables import COOLING_CHOICES, HEATING_CHOICES, RAIL_CHOICES
from funnelfit.studies import (
    COOLING,
    COOLING_MODELS,
    HEATING,
    HEATING_MODELS,
    RAIL,
    RAIL_MODELS,
    SYSTEM_NAMES,
)

Measure = tuple[str, str, str, float]


def fit_and_save(
    cases: CachedCases, specs: Mapping[str, ChoiceSpec], store: ModelStore
) -> dict[str, FittedModel]:
    """Load saved models that match their spec and these cases, and fit and save the rest."""
    models = {}
    for name, spec in specs.items():
        saved_model = store.load(name)
        if (
            saved_model
            and saved_model.spec == spec
            and saved_model.cases == cases.census
        ):
            saved_model.warn_of_flags()
            models[name] = saved_model
    for name, model in cases.fit_each(
        {n: spec for n, spec in specs.items() if n not in models}
    ):
        store.save(name, model)
        models[name] = model
    return {name: models[name] for name in specs}


def _quarantine_rejected_rows(layout: WideLayout, df: DataFrame, output: str) -> None:
    StoredTable(df.sparkSession, f"{output}/quarantine").replace(layout.rejected(df))


def estimate_measures(models: Mapping[str, FittedModel]) -> Iterator[Measure]:
    """Yield each model's coefficient estimates and log-likelihood."""
    for name, model in models.items():
        yield from (
            (name, "estimate", term, value)
            for term, value in model.coefficients.items()
        )
        yield name, "fit", "log_likelihood", model.log_likelihood


def error_measures(models: Mapping[str, FittedModel]) -> Iterator[Measure]:
    """Yield the standard errors of each model's estimates."""
    for name, model in models.items():
        yield from (
            (name, "std_error", t, model.std_error({t: 1})) for t in model.spec.terms
        )


def share_measures(
    cases: CachedCases, models: Mapping[str, FittedModel]
) -> Iterator[Measure]:
    """Yield each model's predicted shares."""
    for row in share_comparison(cases, models):
        yield row["model"], "share", row["alt"], row["predicted_share"]


def store_report(
    spark: SparkSession, measures: Iterable[Measure], output: str
) -> DataFrame:
    """Overwrite the ``report`` table with one row per model, measure and item."""
    rows = (
        dict(zip(("model", "measure", "item", "value"), measure))
        for measure in measures
    )
    report_df = create_result_df(
        spark, rows, "model string, measure string, item string, value double"
    )
    return StoredTable(spark, f"{output}/report").replace(report_df.coalesce(1)).read()


def _heating_measures(
    models: Mapping[str, FittedModel], cases: CachedCases
) -> Iterator[Measure]:
    yield from estimate_measures(models)
    yield from error_measures(models)
    yield from share_measures(
        cases, {name: models[name] for name in ("costs", "intercepts")}
    )
    for name in ("costs", "intercepts"):
        wtp = inference.willingness_to_pay(
            models[name], "operating_cost", "install_cost"
        )
        yield name, "wtp", "operating_cost", wtp["wtp"]
    for name, variable in (("intercepts", INTERCEPT), ("income", "income")):
        contrast = inference.contrast(models[name], variable, "gc", "gr")
        yield name, "contrast", "gc-gr", contrast["difference"]
    restricted = models["intercepts"]
    full = models["income"]
    tests = {
        "lr": inference.likelihood_ratio_test(restricted, full),
        "wald": inference.wald_test(restricted.spec, full),
        "score": inference.score_tests(cases, [(restricted, full.spec)])[0],
    }
    yield from (
        ("income", "test", item, test["statistic"]) for item, test in tests.items()
    )


def heating_study(spark: SparkSession, choices: str, output: str) -> DataFrame:
    """Fit three heating logits and report shares, willingness to pay, contrasts and tests."""
    households_df = HEATING_CHOICES.read_checked(spark, choices)
    choice_sets = HEATING.sets(households_df)
    long_df = choice_sets.usable().long(keep=["income"])
    long_df = long_df.withColumns(column_map(system=recode("alt", SYSTEM_NAMES)))

    def fit_and_report() -> DataFrame:
        with CachedCases(choice_sets, list(HEATING_MODELS.values())) as cases:
            models = fit_and_save(
                cases, HEATING_MODELS, ModelStore(spark, f"{output}/models")
            )
            return store_report(spark, _heating_measures(models, cases), output)

    report_df, *_ = run_concurrently(
        spark,
        fit_and_report,
        lambda: _quarantine_rejected_rows(HEATING, households_df, output),
        lambda: StoredTable(spark, f"{output}/choices_long").replace(long_df),
    )
    return report_df


def score_households(spark: SparkSession, choices: str, output: str) -> DataFrame:
    """Fit and save the heating logit with intercepts, then reload it and score all households."""
    choice_sets = HEATING.sets(HEATING_CHOICES.read_checked(spark, choices))
    store = ModelStore(spark, f"{output}/models")
    spec = HEATING_MODELS["intercepts"]
    with CachedCases(choice_sets, [spec]) as cases:
        fit_and_save(cases, {"intercepts": spec}, store)
    scored_df = score_offers(choice_sets, store.load("intercepts"))
    return StoredTable(spark, f"{output}/probabilities").replace(scored_df).read()


def cooling_study(spark: SparkSession, choices: str, output: str) -> DataFrame:
    """Fit and compare a multinomial logit and two nested logits on heating and cooling choices."""
    households_df = COOLING_CHOICES.read_checked(spark, choices)
    choice_sets = COOLING.sets(households_df)

    def fit_and_report() -> DataFrame:
        with CachedCases(choice_sets, list(COOLING_MODELS.values())) as cases:
            models = fit_and_save(
                cases, COOLING_MODELS, ModelStore(spark, f"{output}/models")
            )
            measures = list(share_measures(cases, {"nested": models["nested"]}))
        measures += estimate_measures(models)
        for baseline in ("flat", "gas"):
            test = inference.likelihood_ratio_test(models[baseline], models["nested"])
            measures.append(("nested", "lr", baseline, test["statistic"]))
        return store_report(spark, measures, output)

    report_df, _ = run_concurrently(
        spark,
        fit_and_report,
        lambda: _quarantine_rejected_rows(COOLING, households_df, output),
    )
    return report_df


def fit_or_resume_mixed(
    cases: MixedCases,
    name: str,
    store: ModelStore,
    fixed_model: FittedModel | None = None,
) -> FittedModel:
    """Load a matching saved mixed logit, or fit and save one, resuming from any checkpoint."""
    saved_model = store.load(name)
    fit_key = (cases.spec, cases.census)
    if saved_model and (saved_model.spec, saved_model.cases) == fit_key:
        return saved_model
    model = cases.fit_mixed(
        fixed_model,
        start=store.load_progress(name, *fit_key),
        on_step=lambda params: store.save_progress(name, *fit_key, params),
    )
    store.save(name, model)
    return model


def rail_study(spark: SparkSession, choices: str, output: str) -> DataFrame:
    """Fit fixed-coefficient and panel mixed logits to trip choices and report taste distributions.

    The mixed fit checkpoints every iteration, so an interrupted run resumes where it stopped.
    """
    responses_df = RAIL_CHOICES.read_checked(spark, choices)
    choice_sets = RAIL.sets(responses_df)
    store = ModelStore(spark, f"{output}/models")

    def fit_models() -> dict[str, FittedModel]:
        with MixedCases(choice_sets, RAIL_MODELS["mixed"]) as cases:
            models = fit_and_save(cases, {"fixed": RAIL_MODELS["fixed"]}, store)
            return {
                **models,
                "mixed": fit_or_resume_mixed(cases, "mixed", store, models["fixed"]),
            }

    models, _ = run_concurrently(
        spark, fit_models, lambda: _quarantine_rejected_rows(RAIL, responses_df, output)
    )
    taste_rows = inference.taste_distributions(models["mixed"])
    StoredTable(spark, f"{output}/taste_distributions").replace(
        create_result_df(spark, taste_rows, inference.TASTE_COLUMNS).coalesce(1)
    )
    rows = (
        {**row, "model": name, "persons": models["mixed"].persons}
        for name, model in models.items()
        for row in inference.coefficient_rows(model)
    )
    report_df = create_result_df(
        spark, rows, f"model string, {inference.FIT_COLUMNS}, persons bigint"
    )
    return StoredTable(spark, f"{output}/report").replace(report_df.coalesce(1)).read()
