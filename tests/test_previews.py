"""Tests that approximate results are within their stated error bounds of the exact results."""

import math

import pytest

from funnelfit.operators.attribution.models import MAIN_CHANNELS
from funnelfit.operators.attribution.previews import sample_users, sampled_shares
from funnelfit.operators.paths.sequences import frequent_sequences
from funnelfit.queries import attribution, paths
from funnelfit.queries.attribution_sql import JOURNEYS
from funnelfit.queries.paths_sql import PATHS
from funnelfit.sources.tables import WEB_SESSIONS
from tests.support import assert_same_rows, collect_by_key, collect_rows, run_sql


def test_approx_channel_reach_within_error_bounds(spark, folder):
    sql = """
        SELECT coalesce(period, '(all)'), coalesce(channel, '(all)'),
            count(DISTINCT id), count(DISTINCT session_id)
        FROM (
            SELECT *, strftime(session_timestamp, '%Y-%m') AS period,
                coalesce(current_session_channel, '(none)') AS channel
            FROM web_sessions
        ) GROUP BY CUBE (period, channel)"""
    exact = collect_rows(run_sql(folder, sql))
    result = collect_by_key(
        attribution.approx_channel_reach(spark, folder), "period", "channel"
    )
    assert set(result) == {row[:2] for row in exact}
    for row in exact:
        assert result[row[:2]][2:] == pytest.approx(row[2:], rel=0.05, abs=2)


def test_approx_time_to_milestone_within_error_bounds(spark, folder):
    sql = f"""{JOURNEYS}
        SELECT coalesce(touch, '(none)'), replace(milestone, '_at', ''), list(epoch(ts - touch_at))
        FROM (UNPIVOT users ON lead_at, opportunity_at, purchase_at INTO NAME milestone VALUE ts)
        GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in collect_rows(run_sql(folder, sql))}
    result = collect_by_key(
        attribution.approx_time_to_milestone(spark, folder),
        "touch_channel",
        "milestone",
    )
    assert set(result) == set(exact)
    for key, durations in exact.items():
        assert result[key].users == len(durations)
        for quantile, value in zip((0.5, 0.9), result[key][3:]):
            assert value in durations
            assert sum(duration < value for duration in durations) <= (
                quantile + 0.01
            ) * len(durations)
            assert sum(duration <= value for duration in durations) >= (
                quantile - 0.01
            ) * len(durations)


def assert_frequent_sequences_match(approx_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        sequence for sequence, n in exact_counts.items() if n >= 0.005 * total
    } <= set(approx_counts)
    for sequence, estimate in approx_counts.items():
        assert exact_counts[sequence] >= 0.003 * total
        assert abs(estimate - exact_counts[sequence]) <= 0.002 * total


def test_approx_frequent_paths_within_error_bounds(spark, folder):
    sql = f"""{PATHS}
        SELECT channel_sequence, count(*) FROM purchase_paths WHERE converted GROUP BY 1"""
    approx_counts = dict(paths.approx_frequent_paths(spark, folder).collect())
    assert_frequent_sequences_match(
        approx_counts, dict(collect_rows(run_sql(folder, sql)))
    )


def test_frequent_sequences_when_cardinality_exceeds_sketch_capacity(spark):
    sequence_expr = (
        "string(IF(id < 50000, id, -floor(sqrt(id - 50000)))) AS channel_sequence"
    )
    df = spark.range(0, 200_000, 1, 7).selectExpr(sequence_expr, "true AS converted")
    df = df.union(spark.range(1500).selectExpr("''", "true"))
    exact_counts = dict(df.groupBy("channel_sequence").count().collect())
    assert_frequent_sequences_match(
        dict(frequent_sequences(df).collect()), exact_counts
    )
    assert frequent_sequences(
        df.selectExpr("channel_sequence", "rand() > 2 AS converted")
    ).isEmpty()


def test_sampled_shares_within_error_bounds(spark, data_dir):
    [(num_users,)] = collect_rows(
        run_sql(data_dir, "SELECT count(DISTINCT id) FROM web_sessions")
    )
    sql = f"{JOURNEYS} SELECT channel, channel_score FROM report WHERE model = 'Linear'"
    scores = dict(collect_rows(run_sql(data_dir, sql)))
    result = collect_by_key(
        attribution.sampled_linear_attribution(spark, data_dir), "channel"
    )
    assert set(result) == set(MAIN_CHANNELS)
    for channel, (_, sample_size, share) in result.items():
        assert abs(sample_size - num_users / 10) <= 1.5 * math.sqrt(num_users)
        assert abs(share - scores[channel] / num_users) <= 2 / math.sqrt(sample_size)

    sessions = WEB_SESSIONS.load(spark, data_dir)
    exact_shares = [
        (channel, num_users, scores[channel] / num_users) for channel in MAIN_CHANNELS
    ]
    assert_same_rows(sampled_shares(sessions, fraction=1), exact_shares)
    assert_same_rows(
        sampled_shares(sessions, fraction=0), [(c, 0, None) for c in MAIN_CHANNELS]
    )


def test_sample_users_keeps_complete_journeys_regardless_of_row_order(spark, odd_dir):
    sessions = WEB_SESSIONS.load(spark, odd_dir)
    sample_df = sample_users(sessions.repartition(5), 0.5)
    expected_df = sessions.join(sample_users(sessions, 0.5), "id", "left_semi")
    assert_same_rows(sample_df, expected_df.select(sessions.columns))
