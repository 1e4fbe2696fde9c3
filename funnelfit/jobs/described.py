"""Run a choice study on any table, using a config that defines its layout and models."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from funnelfit.jobs.choice import (
    Measure,
    error_measures,
    estimate_measures,
    fit_and_save,
    fit_or_resume_mixed,
    share_measures,
    store_report,
)
from funnelfit.operators.choice.fitting import CachedCases
from funnelfit.operators.choice.inference import likelihood_ratio_test
from funnelfit.operators.choice.mixed import MixedCases
from funnelfit.operators.choice.model import FittedModel
from funnelfit.operators.choice.sets import ChoiceSets, LongLayout, WideLayout
from funnelfit.operators.choice.shares import predicted_shares
from funnelfit.operators.choice.spec import ChoiceSpec
from funnelfit.plans.concurrency import run_concurrently
from funnelfit.sources.models import ModelStore
from funnelfit.sources.store import StoredTable
from funnelfit.sources.tables import InputError

_LAYOUTS = {"wide": WideLayout, "long": LongLayout}


@dataclass(frozen=True)
class StudyConfig:
    """A table layout and the models to fit. ``tests`` maps full models to restricted models."""

    layout: WideLayout | LongLayout
    models: Mapping[str, ChoiceSpec]
    tests: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if error_message := next(self._problems(), None):
            raise InputError(error_message)

    @staticmethod
    def from_file(path: str) -> StudyConfig:
        """Load a JSON config with ``wide`` or ``long``, ``models`` and optionally ``tests``.

        Fields match the layout classes and ``ChoiceSpec``; models inherit the layout's alternatives.
        """
        try:
            config = json.loads(Path(path).read_text())
            models = config.pop("models")
            tests = config.pop("tests", {})
            [(layout_type, layout_kwargs)] = config.items()
            layout = _LAYOUTS[layout_type](**layout_kwargs)
            specs = {
                name: ChoiceSpec(layout.alternatives, **spec)
                for name, spec in models.items()
            }
        except (KeyError, TypeError, ValueError) as error:
            raise InputError(f"{path} does not describe a study: {error}") from error
        return StudyConfig(layout, specs, tests)

    def _problems(self) -> Iterator[str]:
        layout, models = self.layout, self.models
        if not models:
            yield "a study needs a model"
        for name, spec in models.items():
            missing_vars = set(spec.all_attributes) - set(layout.attributes)
            if missing_vars := missing_vars | set(spec.chooser_vars) - set(
                layout.chooser_vars
            ):
                yield f"the layout lacks {', '.join(sorted(missing_vars))}, which {name} uses"
            if spec.alternatives != tuple(layout.alternatives):
                yield f"{name} must list the alternatives as the layout does"
            if spec.panel and not layout.person:
                yield f"{name} is a panel model, so the layout must name the person"
        for full, restricted in self.tests.items():
            if not {full, restricted} <= models.keys():
                yield f"{full} and {restricted} must both be models to be compared"
            elif not models[restricted].restricts(models[full]):
                yield f"{restricted} is not a restriction of {full}"


def run_configured_study(
    spark: SparkSession, choices: str, study: StudyConfig | str, output: str
) -> DataFrame:
    """Fit and compare configured multinomial, nested or mixed logits on any wide or long table.

    The report contains each model's estimates, standard errors, fit statistics and shares, plus
    test p-values. Invalid situations are quarantined, and a rerun reuses matching saved models.
    """
    study = study if isinstance(study, StudyConfig) else StudyConfig.from_file(study)
    choices_df = spark.read.parquet(choices)
    layout = study.layout
    available_cols = {name.lower() for name in choices_df.columns}
    if missing_cols := sorted(
        name for name in layout.columns if name.lower() not in available_cols
    ):
        raise InputError(f"{choices} lacks the columns {', '.join(missing_cols)}")
    choice_sets = layout.sets(choices_df)
    if any(spec.panel for spec in study.models.values()):
        # Fit all models on the cases that are valid for a panel model, so they are comparable.
        is_missing_person = "status = 'ok' AND person_id IS NULL"
        choice_sets = choice_sets.with_columns(
            status=f"IF({is_missing_person}, 'no_person', status)"
        )

    def write_quarantine() -> None:
        if isinstance(layout, WideLayout):
            rejected_df = layout.rejected(choices_df)
        else:
            rejected_df = layout.rejected(choices_df, choice_sets.frame, "reason")
        StoredTable(spark, f"{output}/quarantine").replace(rejected_df)

    measures = _study_measures(
        choice_sets, study, ModelStore(spark, f"{output}/models")
    )
    report_df, _ = run_concurrently(
        spark, lambda: store_report(spark, measures, output), write_quarantine
    )
    return report_df


def _study_measures(
    choice_sets: ChoiceSets, study: StudyConfig, store: ModelStore
) -> Iterator[Measure]:
    models = {}
    if fixed_specs := {
        name: spec for name, spec in study.models.items() if not spec.random
    }:
        with CachedCases(choice_sets, list(fixed_specs.values())) as cases:
            models = fit_and_save(cases, fixed_specs, store)
            yield from share_measures(cases, models)
    for name in (name for name in study.models if name not in fixed_specs):
        with MixedCases(choice_sets, study.models[name]) as cases:
            models[name] = fit_or_resume_mixed(cases, name, store)
        for row in predicted_shares(choice_sets, {name: models[name]}).collect():
            yield name, "share", row.alt, row.predicted_share
    yield from estimate_measures(models)
    yield from error_measures(models)
    yield from _case_measures(models)
    for full, restricted in study.tests.items():
        test = likelihood_ratio_test(models[restricted], models[full])
        yield full, "test", "lr_p_value", test["p_value"]


def _case_measures(models: Mapping[str, FittedModel]) -> Iterator[Measure]:
    for name, model in models.items():
        yield name, "fit", "situations", float(model.cases.situations)
        for alt, choices in model.cases.chosen.items():
            yield name, "observed_share", alt, choices / model.cases.situations
