"""Streaming jobs for web sessions. Results do not depend on arrival order or batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelfit.functions.sql import (
    column_map,
    aliased_columns,
    fill_null_label,
    share_of_total,
)
from funnelfit.jobs.merges import SessionLog
from funnelfit.operators.attribution.journeys import (
    MILESTONE_COLUMNS,
    channel_visits,
    milestones_from_visits,
    select_touchpoints,
)
from funnelfit.operators.attribution.linear import shares_from_counts
from funnelfit.sources.store import StoredTable
from funnelfit.sources.tables import SESSION_FEED, USER_FUNNEL, WEB_SESSIONS
from funnelfit.streaming.runner import StreamOptions, deduplicate_stream, start_stream

LATE_AFTER_HOURS = 24


def _read_touch_stream(
    spark: SparkSession, sessions: str, pace: StreamOptions, *extra_exprs: str
) -> DataFrame:
    sessions_df = WEB_SESSIONS.stream(spark, sessions, pace.files_per_batch)
    return deduplicate_stream(
        select_touchpoints(sessions_df, *extra_exprs), "session_id"
    )


def _read_changed_user_rows(table: StoredTable, since: int, version: int) -> DataFrame:
    """Read the rows at ``version`` for users whose rows changed after version ``since``."""
    if not since:
        return table.read(version)
    return table.lookup(table.changes(since).select("id"), version)


def start_session_log_stream(
    spark: SparkSession, feed: str, output: str, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert the latest version of each session into session_log; quarantine malformed messages."""
    messages_df = SESSION_FEED.stream(spark, feed, pace.files_per_batch)
    session_log = SessionLog(spark, output)
    return start_stream(
        messages_df, session_log.merge, f"{output}/checkpoints/session_log", pace
    )


def start_daily_sessions_stream(
    spark: SparkSession,
    sessions: str,
    output: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert session, conversion and late-arrival counts per day and channel into daily_sessions."""
    flags = {
        "signups": "kpi_signup = 1",
        "purchases": "kpi_purchase = 1",
        "late_sessions": f"loaded_at > session_timestamp + INTERVAL {LATE_AFTER_HOURS} HOURS",
    }
    daily_df = (
        _read_touch_stream(
            spark, sessions, pace, *(f"{sql} AS {name}" for name, sql in flags.items())
        )
        .groupBy(
            *aliased_columns(
                session_date="date(ts)", channel=fill_null_label("channel")
            )
        )
        .agg(
            *aliased_columns(
                sessions="count(*)", **{name: f"count_if({name})" for name in flags}
            )
        )
    )
    table = StoredTable(
        spark, f"{output}/daily_sessions", key=["session_date", "channel"]
    )
    return start_stream(
        daily_df, table.upsert, f"{output}/checkpoints/daily_sessions", pace
    )


def start_linear_attribution_stream(
    spark: SparkSession,
    sessions: str,
    output: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Incrementally update linear_attribution by replacing each changed user's previous credit."""
    counts_table = StoredTable(spark, f"{output}/channel_counts", key=["id", "channel"])
    report_table = StoredTable(spark, f"{output}/linear_attribution")

    def write_batch(batch_df: DataFrame) -> None:
        processed_version = report_table.note.get("counts", 0)
        current_version = counts_table.upsert(batch_df).version

        def compute_signed_credit(version: int, sign: int) -> DataFrame:
            shares_df = shares_from_counts(
                _read_changed_user_rows(counts_table, processed_version, version)
            )
            return shares_df.selectExpr(
                "channel", f"{sign} AS users", f"{sign} * score AS channel_score"
            )

        credits_df = compute_signed_credit(current_version, 1)
        if processed_version:
            credits_df = credits_df.union(
                compute_signed_credit(processed_version, -1)
            ).union(report_table.read().drop("total_scored"))
        totals_df = (
            credits_df.groupBy("channel")
            .agg(
                *aliased_columns(users="sum(users)", channel_score="sum(channel_score)")
            )
            .withColumns(column_map(total_scored=share_of_total("channel_score")))
        )
        report_table.replace(totals_df, note={"counts": current_version})

    visits_df = channel_visits(_read_touch_stream(spark, sessions, pace)).select(
        "id", "channel", "sessions"
    )
    return start_stream(
        visits_df, write_batch, f"{output}/checkpoints/linear_attribution", pace
    )


def start_user_milestones_stream(
    spark: SparkSession,
    sessions: str,
    funnel: str,
    output: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert one row of journey milestones per user into user_milestones."""
    funnel_df = USER_FUNNEL.read_checked(spark, funnel)
    visits_table = StoredTable(spark, f"{output}/channel_visits", key=["id", "channel"])
    milestones_table = StoredTable(spark, f"{output}/user_milestones", key=["id"])

    def write_batch(batch_df: DataFrame) -> None:
        processed_version = milestones_table.note.get("visits", 0)
        current_version = visits_table.upsert(batch_df).version
        milestones_df = milestones_from_visits(
            _read_changed_user_rows(visits_table, processed_version, current_version),
            funnel_df,
        )
        milestones_table.upsert(
            milestones_df.selectExpr("id", "sessions", *MILESTONE_COLUMNS),
            {"visits": current_version},
        )

    visits_df = channel_visits(_read_touch_stream(spark, sessions, pace))
    return start_stream(
        visits_df, write_batch, f"{output}/checkpoints/user_milestones", pace
    )
