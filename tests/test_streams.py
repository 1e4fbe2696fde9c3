"""Tests that streams match batch results regardless of arrival order, batch size or restarts."""

import pyarrow.parquet as pq
import pytest

from funnelfit.queries import ingest_sql
from funnelfit.queries.scoring import GIVEN_HEATING
from funnelfit.sources.store import read_stored_table
from funnelfit.sources.tables import (
    HEATING_CHOICES,
    SESSION_FEED,
    USER_FUNNEL,
    WEB_SESSIONS,
)
from funnelfit.streaming import sessions, shares
from funnelfit.streaming.runner import StreamOptions
from tests.support import (
    assert_same_rows,
    run_sql,
    override_setting,
    expect_failure_before_publish,
)

STREAMS = {
    "session_log": (
        sessions.start_session_log_stream,
        SESSION_FEED,
        ingest_sql.STREAM_SESSION_UPSERT,
    ),
    "daily_sessions": (
        sessions.start_daily_sessions_stream,
        WEB_SESSIONS,
        ingest_sql.STREAM_DAILY_SESSIONS,
    ),
    "linear_attribution": (
        sessions.start_linear_attribution_stream,
        WEB_SESSIONS,
        ingest_sql.STREAM_LINEAR_ATTRIBUTION,
    ),
    "user_milestones": (
        sessions.start_user_milestones_stream,
        WEB_SESSIONS,
        ingest_sql.STREAM_USER_MILESTONES,
    ),
    "weekly_shares": (
        shares.start_weekly_shares_stream,
        HEATING_CHOICES,
        ingest_sql.STREAM_SHARE_MONITOR,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_restarts_do_not_lose_or_duplicate_rows(spark, odd_dir, tmp_path, name):
    start_stream, table, sql = STREAMS[name]
    extra_args = {
        "user_milestones": [USER_FUNNEL.path_in(odd_dir)],
        "weekly_shares": [GIVEN_HEATING],
    }
    input_dir = tmp_path / "arrivals.parquet"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    rows = pq.read_table(table.path_in(odd_dir))

    def write_input_file(part):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), input_dir / f"{part}.parquet"
        )

    def run_stream():
        with override_setting(spark, "spark.sql.shuffle.partitions", "2"):
            options = StreamOptions(files_per_batch=1)
            start_stream(
                spark,
                str(input_dir),
                *extra_args.get(name, []),
                str(output_dir),
                options,
            ).awaitTermination()

    write_input_file(2)
    write_input_file(0)
    with expect_failure_before_publish(f"{name}/_commits/00000002"):
        run_stream()
    run_stream()
    # Delete the last batch's commit marker to simulate a crash after its writes and force a replay.
    for marker in ("1", ".1.crc"):
        (output_dir / "checkpoints" / name / "commits" / marker).unlink()
    write_input_file(1)
    run_stream()
    assert_same_rows(read_stored_table(spark, output_dir / name), run_sql(odd_dir, sql))
