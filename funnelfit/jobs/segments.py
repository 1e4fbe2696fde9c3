"""Fit preference segments from repeated trip choices and assign each traveller to a segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelfit.operators.choice.segments import SegmentCases, SegmentModel, memberships
from funnelfit.plans.concurrency import run_concurrently
from funnelfit.sources.models import ModelStore
from funnelfit.sources.results import create_result_df
from funnelfit.sources.store import StoredTable
from funnelfit.sources.tables import RAIL_CHOICES
from funnelfit.studies import RAIL, RAIL_MODELS

_REPORT_COLUMNS = (
    "segments int, segment int, term string, estimate double, share double, persons bigint, "
    "log_likelihood double, bic double, best boolean"
)


def segment_study(
    spark: SparkSession,
    choices: str,
    output: str,
    segments: Sequence[int] = (1, 2, 3),
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a latent-class logit for each segment count and assign persons using the best model.

    The best model has the lowest Bayesian information criterion (BIC). The job writes models,
    memberships, report and quarantine. A rerun reuses saved models that are still valid.
    """
    choices_df = RAIL_CHOICES.read_checked(spark, choices)
    choice_sets = RAIL.sets(choices_df)
    spec = RAIL_MODELS["fixed"]
    store = ModelStore(spark, f"{output}/models")

    def load_or_fit_models() -> list[SegmentModel]:
        with SegmentCases(choice_sets, spec) as cases:
            cache_key = (spec, penalty, cases.census)
            models = {}
            for n_segments in segments:
                saved_model = store.load_segments(f"segments_{n_segments}")
                if (
                    saved_model
                    and (saved_model.spec, saved_model.penalty, saved_model.cases)
                    == cache_key
                ):
                    models[n_segments] = saved_model
            counts_to_fit = sorted(set(segments) - set(models))
            for model in (
                cases.fit_segments(counts_to_fit, penalty) if counts_to_fit else ()
            ):
                store.save_segments(f"segments_{len(model.shares)}", model)
                models[len(model.shares)] = model
        return [models[n_segments] for n_segments in sorted(models)]

    quarantine = StoredTable(spark, f"{output}/quarantine")
    models, _ = run_concurrently(
        spark, load_or_fit_models, lambda: quarantine.replace(RAIL.rejected(choices_df))
    )
    best_model = min(models, key=lambda model: model.bic)
    StoredTable(spark, f"{output}/memberships").replace(
        memberships(choice_sets, best_model)
    )
    rows = (
        {
            "segments": len(model.shares),
            "segment": segment_index + 1,
            "term": term,
            "estimate": estimate,
            "share": model.shares[segment_index],
            "persons": model.persons[segment_index],
            "log_likelihood": model.log_likelihood,
            "bic": model.bic,
            "best": model is best_model,
        }
        for model in models
        for segment_index, coefficients in enumerate(model.coefficients)
        for term, estimate in coefficients.items()
    )
    report_df = create_result_df(spark, rows, _REPORT_COLUMNS)
    return StoredTable(spark, f"{output}/report").replace(report_df.coalesce(1)).read()
