"""Test attribution against hand-computed results for small journeys, and check its invariants."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelfit.operators.attribution import credit, linear, matrices, reports
from funnelfit.operators.attribution.audit import audit_inputs
from funnelfit.operators.attribution.models import FULL_PATH, AttributionModel
from funnelfit.sources.tables import USER_FUNNEL, WEB_SESSIONS
from tests.support import assert_same_rows, make_timestamp, collect_by_key, frame

JOURNEYS = {
    1: (["Email", "SEO", "Email", "Direct", "Social", "SEO"], "Direct", "Social"),
    2: (["SEO", "SEO", "Direct"], None, "Direct"),
    3: (["Email"], "Email", "Email"),
    4: (["Direct", None, "Social", "Social"], None, None),
}
CHANNELS = ("Direct", "Email", "SEO", "Social")
LINEAR_SCORES = (3 / 4, 4 / 3, 1.0, 2 / 3)
SCORES = {
    "residual": {
        "Linear": LINEAR_SCORES,
        "Full Path": (0.0, 1 / 5, 7 / 10, 1 / 3),
        "Wmod": (0.0, 1 / 4, 7 / 10, 0.0),
        "Umod": (0.0, 1 / 3, 1 / 4),
    },
    "weighted": {
        "Linear": LINEAR_SCORES,
        "Full Path": (9 / 10, 51 / 40, 33 / 40, 1.0),
        "Wmod": (3 / 5, 27 / 20, 3 / 4, 3 / 10),
        "Umod": (2 / 5, 3 / 2, 1 / 10),
    },
}


def make_inputs(spark, journeys):
    session_rows = [
        (f"GA{user_id}-{step}", user_id, channel, make_timestamp(step + 1))
        for user_id, (channels, *_) in journeys.items()
        for step, channel in enumerate(channels)
    ]
    funnel_rows = [(user_id, *stages) for user_id, (_, *stages) in journeys.items()]
    return frame(spark, WEB_SESSIONS, session_rows), frame(
        spark, USER_FUNNEL, funnel_rows
    )


@pytest.mark.parametrize("mode", SCORES)
def test_scores_match_hand_computed_values(spark, mode):
    expected = [
        (channel, score, score / sum(scores), model)
        for model, scores in SCORES[mode].items()
        for channel, score in zip(CHANNELS, scores)
    ]
    assert_same_rows(
        reports.compare_models(*make_inputs(spark, JOURNEYS), mode=mode), expected
    )


def test_residual_scores_ignore_milestone_weight(spark):
    low_weight_model = AttributionModel(
        FULL_PATH.label, FULL_PATH.milestones, weight=0.01
    )
    results = (
        reports.compare_models(*make_inputs(spark, JOURNEYS), [m])
        for m in (FULL_PATH, low_weight_model)
    )
    assert_same_rows(*results)


def test_shares_and_standard_errors_are_null_when_total_score_is_zero(spark):
    scores_df = credit.user_scores(*make_inputs(spark, {3: JOURNEYS[3]}), [FULL_PATH])
    assert_same_rows(
        reports.channel_report(scores_df), [("Email", 0.0, None, "Full Path")]
    )
    assert_same_rows(
        reports.share_standard_errors(scores_df),
        [("Full Path", "Email", 0, None, None)],
    )


def test_timestamp_ties_are_broken_by_lexicographic_session_id(spark):
    sessions_df = frame(
        spark,
        WEB_SESSIONS,
        [("GA9", 1, "Nine", make_timestamp(1)), ("GA10", 1, "Ten", make_timestamp(1))],
    )
    result_df = reports.single_touch(sessions_df, frame(spark, USER_FUNNEL, []))
    assert_same_rows(
        result_df, [("touch", "Ten", 1, 1.0), ("purchase", "Nine", 1, 1.0)]
    )


def test_rolling_window_drops_sessions_at_exact_boundary(spark):
    session_rows = [
        ("GA1", 1, "Old", make_timestamp(1)),
        ("GA2", 1, "New", make_timestamp(3)),
        ("GA3", 2, None, make_timestamp(4)),
    ]
    result_df = linear.rolling_attribution(
        frame(spark, WEB_SESSIONS, session_rows), days=3
    )
    scores = {
        (row.report_date.day, row.channel): row.channel_score
        for row in result_df.collect()
    }
    assert scores == {(1, "Old"): 1, (3, "Old"): 0.5, (3, "New"): 0.5, (4, "New"): 1}


def test_rolling_window_adds_and_drops_sessions_on_same_day(spark):
    sessions_df = frame(
        spark,
        WEB_SESSIONS,
        [
            ("GA1", 1, "A", make_timestamp(1)),
            ("GA2", 1, "B", make_timestamp(2)),
            ("GA3", 1, "C", make_timestamp(3)),
        ],
    )
    result_df = linear.rolling_attribution(sessions_df, days=2)
    scores = {
        (row.report_date.day, row.channel): row.channel_score
        for row in result_df.collect()
    }
    assert scores == {
        (1, "A"): 1,
        (2, "A"): 0.5,
        (2, "B"): 0.5,
        (3, "B"): 0.5,
        (3, "C"): 0.5,
    }


def test_handles_empty_session_log(spark):
    sessions_df = frame(spark, WEB_SESSIONS, [])
    funnel_df = frame(spark, USER_FUNNEL, [(1, "Email")])
    assert reports.compare_models(sessions_df, funnel_df).isEmpty()
    assert matrices.milestone_grid(sessions_df, funnel_df).isEmpty()
    findings = dict(audit_inputs(sessions_df, funnel_df).collect())
    assert (len(findings), findings.pop("funnel_without_sessions")) == (10, 1)
    assert set(findings.values()) == {0}


@pytest.mark.parametrize(
    "arguments",
    [(("signup",), 0.1), (("touch", "lead"), 0.6), (("touch",), 0.1, ("later",))],
)
def test_rejects_invalid_models(arguments):
    with pytest.raises(ValueError):
        AttributionModel("Custom", *arguments)


channel_strategy = st.sampled_from([*CHANNELS, None])
journey_strategy = st.tuples(
    st.lists(channel_strategy, min_size=1, max_size=6),
    channel_strategy,
    channel_strategy,
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(journey_strategy, min_size=15, max_size=30))
def test_weighted_credit_sums_to_one_per_credited_user(spark, journeys):
    credits_df = credit.weighted_credit(*make_inputs(spark, dict(enumerate(journeys))))
    totals = collect_by_key(
        credits_df.groupBy("model", "id").sum("credit"), "model", "id"
    )
    assert all(row[2] == pytest.approx(1) for row in totals.values())
    users_with_channel = {
        user_id
        for user_id, (channels, *stages) in enumerate(journeys)
        if any([*channels, *stages])
    }
    assert {
        user_id for model, user_id in totals if model == "Full Path"
    } == users_with_channel
