"""Test configured studies on custom tables and the survey refresh against brute-force results."""

import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from funnelfit import cli
from funnelfit.jobs.described import StudyConfig, run_configured_study
from funnelfit.jobs.survey import refresh_survey
from funnelfit.operators.choice.sets import LongLayout, WideLayout
from funnelfit.operators.choice.spec import ChoiceSpec
from funnelfit.queries import fits, ingest_sql
from funnelfit.sources.store import read_stored_table
from funnelfit.sources.tables import RAIL_CHOICES, RAIL_UPLOADS, TRIP_OFFERS
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql,
    expect_failure_before_publish,
    write,
)

MODES = ["air", "car", "coach", "rail", "taxi"]
RAIL_TERMS = ["price", "time", "change", "comfort", "B:(intercept)"]
CUSTOM_TABLE_STUDY = {
    "long": {
        "situation": "search no",
        "alt": "mode",
        "chosen": "booked",
        "alternatives": MODES,
        "attributes": ["fare", "minutes"],
        "person": "account",
    },
    "models": {
        "fixed": {"attributes": ["fare", "minutes"]},
        "varied": {
            "attributes": ["fare", "minutes"],
            "random": {"minutes": "normal"},
            "panel": True,
            "draws": 20,
        },
    },
    "tests": {"varied": "fixed"},
}

pytestmark = pytest.mark.filterwarnings("ignore:dissimilarity")


def test_configured_studies_match_brute_force(spark, data_dir):
    report = collect_by_key(
        fits.custom_choice_study(spark, data_dir), "study", "model", "measure", "item"
    )
    assert len(report) == 128

    def get_values(*prefix):
        return {key[-1]: row.value for key, row in report.items() if key[:-1] == prefix}

    trips, households = brute.load_travel(data_dir), brute.load_heating(data_dir)
    mode_specific_terms = {
        f"{mode}:duration": trips.terms["duration"] * np.eye(5)[j]
        for j, mode in enumerate(MODES)
    }
    trips = replace(trips, terms=trips.terms | mode_specific_terms)
    heating_nests = [(["ec", "gc", "hp"], "iv"), (["er", "gr"], "iv")]
    for study, model, data, nests, base in [
        ("trips", "restricted", trips, None, "rail"),
        ("trips", "full", trips, None, "rail"),
        ("heating", "restricted", households, None, "gc"),
        ("heating", "full", households, heating_nests, "gc"),
    ]:
        estimates = get_values(study, model, "estimate")
        gradients = brute.case_gradients(data, estimates, nests)
        information = (
            gradients.T @ gradients if nests else brute.information(data, estimates)
        )
        std_errors = np.sqrt(np.diag(np.linalg.inv(information)))
        assert f"{base}:(intercept)" not in estimates
        assert gradients.sum(0) * std_errors == pytest.approx(0, abs=1e-5)
        log_likelihood = brute.log_likelihood(data, estimates, nests)
        expected = {
            "std_error": zip(estimates, std_errors),
            "fit": {"log_likelihood": log_likelihood, "situations": len(data.table)},
            "share": zip(
                data.alternatives, brute.probabilities(data, estimates, nests).mean(0)
            ),
            "observed_share": zip(data.alternatives, data.chosen.mean(0)),
        }
        for measure, items in expected.items():
            assert get_values(study, model, measure) == pytest.approx(dict(items))
    assert set(mode_specific_terms) < set(get_values("trips", "full", "estimate"))
    restricted_loglik, full_loglik = (
        get_values("heating", name, "fit")["log_likelihood"]
        for name in ("restricted", "full")
    )
    p_value = math.erfc(math.sqrt(full_loglik - restricted_loglik))
    assert get_values("heating", "full", "test") == pytest.approx(
        {"lr_p_value": p_value}
    )


def run_study(spark, data_dir, work_dir, config):
    offers_df = TRIP_OFFERS.load(spark, data_dir).drop("transfers")
    offers_df = offers_df.toDF(
        "search no", "account", "mode", "booked", "fare", "minutes"
    )
    offers_df.write.parquet(str(work_dir / "offers"), mode="ignore")
    (work_dir / "study.json").write_text(json.dumps(config))
    options = {"--choices": "offers", "--study": "study.json", "--output": "output"}
    return cli.main(
        ["study", *(f"{option}={work_dir / name}" for option, name in options.items())]
    )


def test_custom_mixed_logit_study_reuses_completed_fits_on_restart(
    spark, data_dir, tmp_path
):
    with expect_failure_before_publish("report/_commits/00000001"):
        run_study(spark, data_dir, tmp_path, CUSTOM_TABLE_STUDY)
    assert run_study(spark, data_dir, tmp_path, CUSTOM_TABLE_STUDY) == 0
    output_dir = tmp_path / "output"
    assert not list(output_dir.glob("models/*/00000002.json"))
    report = collect_by_key(
        read_stored_table(spark, output_dir / "report"), "model", "measure", "item"
    )
    assert report["varied", "estimate", "sd.minutes"].value >= 0
    assert sum(
        report["varied", "share", mode].value for mode in MODES
    ) == pytest.approx(1)
    assert 0 < report["varied", "test", "lr_p_value"].value <= 1
    rejected_df = (
        read_stored_table(spark, output_dir / "quarantine")
        .select("search no", "reason")
        .distinct()
    )
    search_count = (
        TRIP_OFFERS.load(spark, data_dir).select("situation_id").distinct().count()
    )
    assert (
        report["fixed", "fit", "situations"].value + rejected_df.count() == search_count
    )


@pytest.mark.parametrize(
    ("layout", "model", "message"),
    [
        ({"attributes": ["fare", "legroom"]}, {}, "lacks the columns legroom"),
        ({}, {"attributes": ["legroom"]}, "layout lacks legroom"),
        ({}, {"base": "ship"}, "not an alternative"),
        ({}, {"nests": {"road": ["car", "taxi"]}}, "must partition"),
        ({}, {"atributes": []}, "atributes"),
    ],
)
def test_rejects_invalid_study_config(
    spark, odd_dir, tmp_path, capsys, layout, model, message
):
    models = {"only": {"attributes": ["fare"]} | model}
    config = {"long": CUSTOM_TABLE_STUDY["long"] | layout, "models": models}
    assert run_study(spark, odd_dir, tmp_path, config) == 1
    assert message in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def clustered_fit(responses_pdf, work_dir):
    work_dir.mkdir()
    responses_pdf.to_parquet(RAIL_CHOICES.path_in(work_dir))
    data = brute.load_rail(work_dir)
    estimates, covariance = brute.fit_logit(data, RAIL_TERMS)
    gradients_by_person = pd.DataFrame(brute.case_gradients(data, estimates)).groupby(
        data.table.id.values
    )
    std_errors = np.linalg.norm(
        gradients_by_person.sum().to_numpy() @ covariance, axis=0
    )
    fit_stats = (
        brute.log_likelihood(data, estimates),
        len(data.table),
        gradients_by_person.ngroups,
    )
    return np.array([*estimates.values()]), std_errors, fit_stats


def test_survey_refresh_recovers_after_failed_commit(spark, data_dir, tmp_path):
    stored_pdf = pd.read_parquet(RAIL_CHOICES.path_in(data_dir)).drop_duplicates()
    sql = f"""SELECT {", ".join(RAIL_CHOICES.columns)} FROM ({ingest_sql.LOAD_RAIL_UPLOADS})
        WHERE status = 'ok' AND choiceid NOT IN (SELECT choiceid FROM rail_choices)"""
    added_pdf = run_sql(data_dir, sql).to_pandas()
    responses = {
        "stored": stored_pdf,
        "added": added_pdf,
        "merged": pd.concat([stored_pdf, added_pdf]),
    }
    reference_fits = {
        name: clustered_fit(pdf, tmp_path / name) for name, pdf in responses.items()
    }
    (old_estimates, old_std_errors, _), (new_estimates, new_std_errors, _), _ = (
        reference_fits.values()
    )
    drift_z_scores = {
        "added": (new_estimates - old_estimates)
        / np.hypot(old_std_errors, new_std_errors)
    }
    expected = [
        (name, *row, *fit_stats)
        for name, (estimates, std_errors, fit_stats) in reference_fits.items()
        for row in zip(
            RAIL_TERMS, estimates, std_errors, drift_z_scores.get(name, [None] * 5)
        )
    ]

    paths = (
        RAIL_CHOICES.path_in(data_dir),
        RAIL_UPLOADS.path_in(data_dir),
        tmp_path / "output",
    )
    with expect_failure_before_publish("report/_commits/00000001"):
        refresh_survey(spark, *paths)
    assert_same_rows(refresh_survey(spark, *paths), expected, 1e-6)
    assert read_stored_table(spark, tmp_path / "output/rail_choices").count() == len(
        responses["merged"]
    )
    assert len(list(tmp_path.glob("output/models/*/*.json"))) == 3


def test_uploads_without_valid_responses_add_no_rows(spark, odd_dir, tmp_path):
    uploads_path = write(
        tmp_path, RAIL_UPLOADS, [(1, "cut"), (2, "987654,1,A,NA,1,1,1,1,1,1,1")]
    )
    report_df = refresh_survey(
        spark, RAIL_CHOICES.path_in(odd_dir), uploads_path, tmp_path
    )
    assert {row.answers for row in report_df.collect()} == {"stored", "merged"}
    assert_same_rows(
        read_stored_table(spark, tmp_path / "line_quarantine"),
        [(1, "cut", "bad_shape")],
    )
    rejected_df = read_stored_table(spark, tmp_path / "quarantine").dropna(
        subset="line_id"
    )
    assert_same_rows(rejected_df.select("line_id", "reason"), [(2, "bad_attribute")])


@pytest.mark.parametrize("shape", ["wide", "long"])
def test_study_handles_collisions_with_internal_column_names(spark, tmp_path, shape):
    rng = np.random.default_rng(5)
    input_pdf = pd.DataFrame(
        rng.normal(size=(300, 3)), columns=["cost_a", "cost_b", "scorable"]
    )
    input_pdf = input_pdf.assign(
        choice_index=range(300), Status=[None, *rng.choice(["a", "b"], 299)]
    )
    alts = ("a", "b")
    costs = input_pdf[["cost_a", "cost_b"]].to_numpy()
    data = brute._choices(
        input_pdf, input_pdf.Status, alts, {"cost": costs}, ["scorable"]
    )
    layout = WideLayout(
        "choice_index", "Status", alts, {"cost": "cost_{alt}"}, ["scorable"]
    )
    if shape == "long":
        input_pdf = pd.concat(
            input_pdf.assign(
                alt_index=alt,
                cost=input_pdf[f"cost_{alt}"],
                Status=input_pdf.Status == alt,
            )
            for alt in "ab"
        )
        layout = LongLayout(
            "choice_index", "alt_index", "Status", alts, ["cost"], ["scorable"]
        )
    unused_columns = [
        "reason",
        "reason_2",
        "situation_id",
        "person_id",
        "row_hash",
        "given_status",
    ]
    input_pdf = input_pdf.assign(**{name: name for name in unused_columns})
    input_pdf.to_parquet(tmp_path / "own.parquet", index=False)

    config = StudyConfig(
        layout, {"only": ChoiceSpec(alts, ["cost"], chooser_vars=["scorable"])}
    )
    report_df = run_configured_study(
        spark, str(tmp_path / "own.parquet"), config, str(tmp_path)
    )
    estimates = dict(
        report_df.where("measure = 'estimate'").select("item", "value").collect()
    )
    assert estimates == pytest.approx(brute.fit_logit(data, ["cost", "b:scorable"])[0])
    quarantine_df = read_stored_table(spark, tmp_path / "quarantine")
    assert quarantine_df.columns == [*input_pdf.columns, "reason_3"]
    expected_reason = {"wide": "unknown_choice", "long": "no_choice"}[shape]
    actual_df = quarantine_df.select(
        "choice_index", *unused_columns, "reason_3"
    ).distinct()
    assert_same_rows(actual_df, [(0, *unused_columns, expected_reason)])
