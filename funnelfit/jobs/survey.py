"""Incrementally update the trip survey and its logit models with uploaded answers.

Each stored answer records its source line and is never overwritten. Reruns, even after a failure,
therefore add no duplicates and can still distinguish uploaded answers from the initial ones.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelfit.jobs.choice import fit_and_save
from funnelfit.operators.choice import inference
from funnelfit.operators.choice.fitting import CachedCases
from funnelfit.operators.ingest.uploads import (
    accepted_lines,
    rejected_lines,
    parse_lines,
)
from funnelfit.plans.concurrency import run_concurrently
from funnelfit.plans.staging import materialize
from funnelfit.sources.models import ModelStore
from funnelfit.sources.results import create_result_df
from funnelfit.sources.store import StoredTable
from funnelfit.sources.tables import RAIL_CHOICES, RAIL_UPLOADS
from funnelfit.studies import RAIL, RAIL_MODELS

_ANSWER_SETS = {
    "stored": "line_id IS NULL",
    "added": "line_id IS NOT NULL",
    "merged": "true",
}
_REPORT_COLUMNS = (
    "answers string, term string, estimate double, clustered_std_error double, shift_z double, "
    "log_likelihood double, situations bigint, persons bigint"
)


def refresh_survey(
    spark: SparkSession, choices: str, uploads: str, output: str
) -> DataFrame:
    """Merge uploaded answers into the stored trip survey and report preference drift.

    The survey is seeded from choices. Separate logits are saved for the initial, added and merged
    answers. shift_z is the added estimate minus the initial one, in clustered standard errors.
    """
    survey = StoredTable(spark, f"{output}/rail_choices", key=["choiceid"])
    if not survey.version:
        initial_df = RAIL_CHOICES.read_checked(spark, choices)
        survey.replace(initial_df.distinct().selectExpr("bigint(NULL) AS line_id", "*"))
    parsed_df = parse_lines(RAIL_UPLOADS.read_checked(spark, uploads))
    accepted_df = materialize(accepted_lines(parsed_df), "accepted-lines")
    existing_df = survey.lookup(accepted_df.select("choiceid"))
    answers_df = survey.upsert(
        accepted_df.join(existing_df, "choiceid", "left_anti")
    ).read()

    store = ModelStore(spark, f"{output}/models")
    rejected_dfs = {
        "line_quarantine": rejected_lines(parsed_df, accepted_df),
        "quarantine": RAIL.rejected(answers_df),
    }
    stored_rows, added_rows, merged_rows, *_ = run_concurrently(
        spark,
        *(
            partial(_fit, name, answers_df.where(predicate), store)
            for name, predicate in _ANSWER_SETS.items()
        ),
        *(
            partial(StoredTable(spark, f"{output}/{name}").replace, rejected_dfs[name])
            for name in rejected_dfs
        ),
    )
    for before, after in zip(stored_rows, added_rows):
        std_error = math.hypot(
            before["clustered_std_error"], after["clustered_std_error"]
        )
        after["shift_z"] = (
            (after["estimate"] - before["estimate"]) / std_error if std_error else None
        )
    report_df = create_result_df(
        spark, stored_rows + added_rows + merged_rows, _REPORT_COLUMNS
    )
    return StoredTable(spark, f"{output}/report").replace(report_df.coalesce(1)).read()


def _fit(name: str, answers: DataFrame, store: ModelStore) -> list[dict]:
    """Fit and save a logit and return its report rows, or an empty list if no answer is usable."""
    choice_sets = replace(RAIL, has_copies=False).sets(answers)
    if not (
        n_persons := choice_sets.usable().frame.select("person_id").distinct().count()
    ):
        return []
    with CachedCases(choice_sets, [RAIL_MODELS["fixed"]]) as cases:
        model = fit_and_save(cases, {name: RAIL_MODELS["fixed"]}, store)[name]
    std_errors = inference.clustered_std_errors(choice_sets, model, "person_id")
    return [
        row
        | {
            "answers": name,
            "persons": n_persons,
            "clustered_std_error": std_errors[row["term"]],
        }
        for row in inference.coefficient_rows(model)
    ]
