"""Tests for batch job outputs, idempotency and failure recovery."""

import datetime
import json
import shutil

import pytest

from funnelfit import cli
from funnelfit.jobs import attribution, choice, loads, merges, refresh
from funnelfit.jobs.refresh import refresh_report
from funnelfit.operators.choice.search import FitError
from funnelfit.plans.skew import HEAVY_ROWS_SETTING
from funnelfit.queries import attribution_sql, choice_tables_sql, ingest_sql
from funnelfit.sources import tables
from funnelfit.sources.models import ModelStore
from funnelfit.sources.store import StoredTable, read_stored_table
from funnelfit.sources.tables import InputError
from tests.support import (
    assert_same_rows,
    make_timestamp,
    run_sql,
    override_setting,
    expect_failure_before_publish,
    write,
)

REFRESH_INPUTS = (
    tables.WEB_SESSIONS,
    tables.USER_FUNNEL,
    tables.SESSION_FEED,
    tables.FUNNEL_UPDATES,
)

pytestmark = pytest.mark.filterwarnings("ignore:dissimilarity")


def count_saved_versions(output_dir, model_name):
    return len(list((output_dir / "models" / model_name).glob("*.json")))


def test_cli_rerun_overwrites_report(spark, odd_dir, tmp_path):
    command = ["attribution", "--output", str(tmp_path)]
    command += ["--sessions", tables.WEB_SESSIONS.path_in(odd_dir)]
    command += ["--funnel", tables.USER_FUNNEL.path_in(odd_dir)]
    assert cli.main([*command, "--mode", "weighted"]) == cli.main(command) == 0
    expected = run_sql(odd_dir, attribution_sql.COMPARE_ATTRIBUTION)
    assert_same_rows(read_stored_table(spark, tmp_path / "heuristic_models"), expected)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


@pytest.mark.parametrize("column", tables.WEB_SESSIONS.required)
def test_rejects_null_in_required_column(spark, odd_dir, tmp_path, column):
    session = {"session_id": "GA1", "id": 1, "session_timestamp": make_timestamp(1)}
    sessions_path = write(
        tmp_path, tables.WEB_SESSIONS, [session, {**session, column: None}]
    )
    with pytest.raises(InputError, match=f"null in {column}"):
        attribution.report_attribution(
            spark, sessions_path, tables.USER_FUNNEL.path_in(odd_dir), tmp_path
        )
    assert not (tmp_path / "heuristic_models").exists()


def test_rejects_missing_column(spark, odd_dir, tmp_path, capsys):
    sessions_path = str(tmp_path / "log")
    tables.WEB_SESSIONS.load(spark, odd_dir).drop(
        "current_session_channel"
    ).write.parquet(sessions_path)
    date_args = ["--first-day", "2017-01-01", "--last-day", "2017-01-31"]
    assert (
        cli.main(
            [
                "path-rates",
                "--sessions",
                sessions_path,
                "--output",
                str(tmp_path),
                *date_args,
            ]
        )
        == 1
    )
    assert "lacks the columns current_session_channel" in capsys.readouterr().err


def test_path_rates_use_custom_date_range_and_kpis(spark, tmp_path):
    signups = {1: 1, 2: 0, 3: 1, 4: 0, 5: 1}
    sessions_path = write(
        tmp_path,
        tables.WEB_SESSIONS,
        [
            (f"GA{day}", 1, f"C{day}", make_timestamp(day), signup)
            for day, signup in signups.items()
        ],
    )
    date_range = datetime.date(2017, 1, 2), datetime.date(2017, 1, 4)
    rates_df = attribution.report_path_rates(
        spark, sessions_path, tmp_path, *date_range, kpis=["signup"]
    )
    assert_same_rows(
        rates_df, [("signup", "C2 > C3", 1, 1, 1, 1.0), ("signup", "C4", 1, 0, 1, 0.0)]
    )


def test_load_feed_partitions_by_date_and_quarantines_raw_text(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        result_df = loads.load_feed(
            spark, tables.SESSION_FEED.path_in(odd_dir), tmp_path
        )
    assert_same_rows(result_df, run_sql(odd_dir, ingest_sql.LOAD_SESSION_FEED))
    assert list((tmp_path / "sessions").glob("*/session_date=2017-03-12"))
    columns = ["feed_id", "session_no", "session_time", "status"]
    sql = f"SELECT {', '.join(columns)} FROM ({ingest_sql.TYPED_FEED}) WHERE status != 'ok'"
    assert_same_rows(
        read_stored_table(spark, tmp_path / "quarantine").select(columns),
        run_sql(odd_dir, sql),
    )


def test_load_uploads_quarantines_rejected_lines_with_raw_text(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        result_df = loads.load_uploads(
            spark, tables.RAIL_UPLOADS.path_in(odd_dir), tmp_path
        )
    assert_same_rows(result_df, run_sql(odd_dir, ingest_sql.LOAD_RAIL_UPLOADS))
    sql = f"""SELECT line_id, raw_line, status
        FROM rail_uploads JOIN ({ingest_sql.LOAD_RAIL_UPLOADS}) USING (line_id)
        WHERE status != 'ok'"""
    assert_same_rows(
        read_stored_table(spark, tmp_path / "quarantine"), run_sql(odd_dir, sql)
    )


@pytest.mark.usefixtures("skewed")
def test_validate_offers_quarantines_all_rows_of_invalid_choice_sets(
    spark, odd_dir, tmp_path
):
    loads.validate_offers(spark, tables.TRIP_OFFERS.path_in(odd_dir), tmp_path)
    sql = f"""SELECT trip_offers.*, status FROM trip_offers
        JOIN ({choice_tables_sql.VALIDATE_CHOICE_SETS}) USING (situation_id) WHERE status != 'ok'"""
    assert_same_rows(
        read_stored_table(spark, tmp_path / "quarantine"), run_sql(odd_dir, sql)
    )


@pytest.mark.parametrize(
    ("job", "inputs", "name", "sql"),
    [
        (
            merges.merge_feed,
            REFRESH_INPUTS[::2],
            "session_log",
            ingest_sql.UPSERT_SESSION_LOG,
        ),
        (
            merges.merge_updates,
            REFRESH_INPUTS[1::2],
            "user_funnel",
            ingest_sql.MERGE_FUNNEL_UPDATES,
        ),
    ],
    ids=["feed", "funnel"],
)
def test_merge_is_atomic_and_idempotent(
    spark, odd_dir, tmp_path, job, inputs, name, sql
):
    paths = [table.path_in(odd_dir) for table in inputs]
    with expect_failure_before_publish(f"{name}/_commits/00000002"):
        job(spark, *paths, tmp_path)
    original_rows = run_sql(odd_dir, f"SELECT DISTINCT * FROM {inputs[0].name}")
    assert_same_rows(
        read_stored_table(spark, tmp_path / name).drop("feed_id"), original_rows
    )
    for _ in range(2):
        assert_same_rows(job(spark, *paths, tmp_path), run_sql(odd_dir, sql))
    assert StoredTable(spark, tmp_path / name).changes(since=2).isEmpty()


def test_refresh_recovers_from_failure_at_each_stage(spark, odd_dir, tmp_path):
    paths = [table.path_in(odd_dir) for table in REFRESH_INPUTS]
    for table, version in [
        ("user_scores", 1),
        ("user_scores", 2),
        ("attribution_report", 1),
    ]:
        with expect_failure_before_publish(f"{table}/_commits/0000000{version}"):
            refresh_report(spark, *paths, tmp_path)
    expected = run_sql(odd_dir, ingest_sql.REFRESH_ATTRIBUTION)
    assert_same_rows(refresh_report(spark, *paths, tmp_path), expected)


def test_refresh_rewrites_only_affected_users(spark, tmp_path):
    sessions = [
        (
            f"GA{user_id}",
            user_id,
            f"C{user_id}",
            make_timestamp(1),
            0,
            0,
            None,
            make_timestamp(1),
        )
        for user_id in range(1, 6)
    ]
    reassigned_sessions = [
        (1, "1", 2, "C2", "2017-01-02 00:00:00", 0, 0, None, make_timestamp(3))
    ]
    input_rows = [
        sessions,
        [],
        reassigned_sessions,
        [(1, 3, "C3", None, make_timestamp(2))],
    ]
    paths = [
        write(tmp_path / "in", table, rows)
        for table, rows in zip(REFRESH_INPUTS, input_rows)
    ]
    report_df = refresh_report(spark, *paths, tmp_path)
    assert_same_rows(
        report_df, run_sql(tmp_path / "in", ingest_sql.REFRESH_ATTRIBUTION)
    )
    assert ("Linear", "C1", 1.0, None, None) in map(tuple, report_df.collect())
    rewritten_df = StoredTable(spark, tmp_path / "user_scores").changes(since=1)
    assert {row.id for row in rewritten_df.collect()} == {1, 2, 3}


def test_refresh_selects_affected_users_by_shuffle_above_broadcast_limit(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(refresh, "MOST_BROADCAST_USERS", 0)
    paths = [table.path_in(odd_dir) for table in REFRESH_INPUTS]
    with override_setting(spark, HEAVY_ROWS_SETTING, "20"):
        report_df = refresh_report(spark, *paths, tmp_path)
    assert_same_rows(report_df, run_sql(odd_dir, ingest_sql.REFRESH_ATTRIBUTION))
    sessions_table = merges.SessionLog(spark, tmp_path).table
    funnel_table = merges.Funnel(spark, tmp_path).table
    rewritten_df = (
        StoredTable(spark, tmp_path / "user_scores").changes(since=1).select("id")
    )
    affected_users_df = refresh.touched_users(
        sessions_table, funnel_table, {"log": 1, "funnel": 1}
    )
    assert_same_rows(rewritten_df.distinct(), affected_users_df)


def test_refresh_catches_up_after_expired_files_are_deleted(spark, odd_dir, tmp_path):
    sessions_path, funnel_path, feed_path, updates_path = (
        table.path_in(odd_dir) for table in REFRESH_INPUTS
    )
    empty_paths = [write(tmp_path / "empty", table, []) for table in REFRESH_INPUTS[2:]]
    output_dir = tmp_path / "output"
    refresh_report(spark, sessions_path, funnel_path, *empty_paths, output_dir)
    refreshed_versions = {
        path: StoredTable(spark, path).version for path in output_dir.iterdir()
    }
    for batch_path in (feed_path, empty_paths[0]):
        merges.merge_feed(spark, sessions_path, batch_path, output_dir)
    live_paths = {
        p
        for path, version in refreshed_versions.items()
        for p in StoredTable(spark, path).live_paths(version)
    }
    files = output_dir.glob("*/data-*/*.parquet")
    expired_files = [
        file for file in files if live_paths.isdisjoint([str(file), str(file.parent)])
    ]
    assert expired_files
    for file in expired_files:
        file.unlink()
    report_df = refresh_report(
        spark, sessions_path, funnel_path, empty_paths[0], updates_path, output_dir
    )
    assert_same_rows(report_df, run_sql(odd_dir, ingest_sql.REFRESH_ATTRIBUTION))


def test_single_user_update_leaves_most_files_unchanged(spark, data_dir, tmp_path):
    sessions_path, funnel_path = (
        table.path_in(data_dir) for table in REFRESH_INPUTS[:2]
    )
    session = (
        spark.read.parquet(sessions_path)
        .join(spark.read.parquet(funnel_path), "id")
        .first()
    )
    corrected_session = (
        1,
        session.session_id[2:],
        session.id,
        "New",
        "2017-03-01 00:00:00",
        0,
        0,
    )
    feed_path = write(
        tmp_path, tables.SESSION_FEED, [(*corrected_session, None, make_timestamp(900))]
    )
    updates_path = write(tmp_path, tables.FUNNEL_UPDATES, [])
    output_dir = tmp_path / "output"
    with override_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        report_df = refresh_report(
            spark, sessions_path, funnel_path, feed_path, updates_path, output_dir
        )
    for name in ("session_log", "user_funnel", "user_scores"):
        initial_parts = json.loads(
            (output_dir / name / "_commits/00000001.json").read_text()
        )["parts"]
        live_paths = StoredTable(spark, output_dir / name).live_paths()
        assert (
            len(initial_parts) == 8
            and sum(
                str(output_dir / name / part) in live_paths for part in initial_parts
            )
            >= 6
        )
    for path in (sessions_path, funnel_path):
        shutil.copy(path, tmp_path)
    assert_same_rows(report_df, run_sql(tmp_path, ingest_sql.REFRESH_ATTRIBUTION))


def test_heating_study_fits_or_quarantines_every_household(
    spark, odd_dir, data_dir, tmp_path
):
    choice.heating_study(spark, tables.HEATING_CHOICES.path_in(data_dir), tmp_path)
    report_df = choice.heating_study(
        spark, tables.HEATING_CHOICES.path_in(odd_dir), tmp_path
    )
    assert report_df.count() == 56

    offers_sql = choice_tables_sql.CHOICE_LONG
    long_df = read_stored_table(spark, tmp_path / "choices_long")
    assert_same_rows(
        long_df.drop("system"),
        run_sql(odd_dir, f"SELECT * EXCLUDE (usable) FROM ({offers_sql}) WHERE usable"),
    )
    assert long_df.where("alt = 'gr'").first().system == "gas room"
    quarantine_df = read_stored_table(spark, tmp_path / "quarantine")
    invalid_ids = run_sql(
        odd_dir, f"SELECT DISTINCT situation_id FROM ({offers_sql}) WHERE NOT usable"
    )
    assert_same_rows(quarantine_df.select("idcase"), invalid_ids)
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons == {"unknown_choice", "bad_attribute", "bad_chooser_variable"}
    for name in ("costs", "intercepts", "income"):
        assert (
            ModelStore(spark, tmp_path / "models").load(name).cases.situations * 5
            == long_df.count()
        )


def test_study_writes_no_report_when_fit_fails(spark, tmp_path):
    equal_cost_rows = [
        (case_id, "gc", *[1.0] * 11, "North", make_timestamp(1)) for case_id in range(5)
    ]
    with pytest.raises(FitError, match="singular"):
        choice.heating_study(
            spark, write(tmp_path, tables.HEATING_CHOICES, equal_cost_rows), tmp_path
        )
    assert not (tmp_path / "report").exists()


def test_cooling_study_reuses_completed_fits_on_restart(spark, data_dir, tmp_path):
    households_path = tables.COOLING_CHOICES.path_in(data_dir)
    with expect_failure_before_publish("gas/00000001"):
        choice.cooling_study(spark, households_path, tmp_path)
    assert (
        count_saved_versions(tmp_path, "flat"),
        count_saved_versions(tmp_path, "gas"),
    ) == (1, 0)
    assert choice.cooling_study(spark, households_path, tmp_path).count() == 45
    assert [
        count_saved_versions(tmp_path, name) for name in ("flat", "nested", "gas")
    ] == [1, 1, 1]
    assert "above 1" in (tmp_path / "models/gas/00000001.json").read_text()


def test_mixed_logit_fit_resumes_from_checkpoint(spark, data_dir, tmp_path):
    responses_path = tables.RAIL_CHOICES.path_in(data_dir)
    uninterrupted_dir = tmp_path / "straight"
    resumed_dir = tmp_path / "resumed"
    with expect_failure_before_publish("mixed/progress/00000004"):
        choice.rail_study(spark, responses_path, resumed_dir)
    assert_same_rows(
        *(
            choice.rail_study(spark, responses_path, output_dir)
            for output_dir in (uninterrupted_dir, resumed_dir)
        ),
        1e-6,
    )
    iteration_counts = [
        ModelStore(spark, output_dir / "models").load("mixed").iterations
        for output_dir in (uninterrupted_dir, resumed_dir)
    ]
    assert iteration_counts[1] == iteration_counts[0] - 3
    assert read_stored_table(spark, resumed_dir / "taste_distributions").count() == 3
    assert (
        not read_stored_table(spark, resumed_dir / "quarantine")
        .where("reason = 'no_person'")
        .isEmpty()
    )
