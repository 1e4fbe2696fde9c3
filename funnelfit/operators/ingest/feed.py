"""Ingest the session feed, whose raw messages insert or update rows in the session log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelfit.functions.parsing import parse_utc_time, prefixed_key
from funnelfit.functions.sql import column_map, case_when, aliased_columns
from funnelfit.plans.skew import RegularKeyOps
from funnelfit.sources.tables import WEB_SESSIONS

SESSION_PREFIX = "GA"

# Store each session's source ``feed_id`` as a tiebreaker for later merges.
LOG_COLUMNS = (*WEB_SESSIONS.columns, "feed_id")


def parse_messages(feed_df: DataFrame) -> DataFrame:
    """Parse messages into the log schema, plus the raw session number and time and a ``status``."""
    rejection_rules = {
        "bad_session": "session_id IS NULL",
        "no_user": "id IS NULL",
        "bad_time": "session_timestamp IS NULL",
    }
    return feed_df.selectExpr(
        "feed_id",
        f"{prefixed_key(SESSION_PREFIX, 'session_no')} AS session_id",
        "id",
        "channel AS current_session_channel",
        f"{parse_utc_time('session_time')} AS session_timestamp",
        "kpi_signup",
        "kpi_purchase",
        "landing_page",
        "received_at AS loaded_at",
        "session_no",
        "session_time",
    ).withColumns(column_map(status=case_when(rejection_rules)))


def accepted_messages(parsed_df: DataFrame) -> DataFrame:
    """Return valid messages in the log schema, including duplicates."""
    return parsed_df.where("status = 'ok'").selectExpr(*LOG_COLUMNS)


def rejected_messages(parsed_df: DataFrame) -> DataFrame:
    """Return deduplicated invalid messages with their raw values and status."""
    return parsed_df.where("status != 'ok'").distinct()


def prepare_log_for_merge(sessions_df: DataFrame) -> DataFrame:
    """Deduplicate the session log and add a null ``feed_id`` so messages can be merged into it."""
    projected_df = sessions_df.selectExpr(*WEB_SESSIONS.columns)
    non_key_cols = [name for name in WEB_SESSIONS.columns if name != "session_id"]
    deduplicated_df = RegularKeyOps("session_id").distinct(projected_df, non_key_cols)
    return deduplicated_df.selectExpr("*", "bigint(NULL) AS feed_id")


def get_latest_versions(messages_df: DataFrame) -> DataFrame:
    """Return the last received message for each session, breaking ties by highest ``feed_id``."""
    latest_expr = (
        f"max_by(struct({', '.join(LOG_COLUMNS)}), struct(loaded_at, feed_id))"
    )
    return (
        messages_df.groupBy("session_id")
        .agg(*aliased_columns(newest=latest_expr))
        .select("newest.*")
    )


def get_session_upserts(log_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Return the rows to upsert so that the log holds the latest version of each session.

    Only three columns of ``log_df`` are read, and it can be prefiltered to the sessions in
    ``messages_df``.
    """
    stored_versions_df = log_df.selectExpr(
        "session_id AS logged_id", "struct(loaded_at, feed_id) AS logged_version"
    )
    is_stale = F.expr(
        "session_id = logged_id AND struct(loaded_at, feed_id) <= logged_version"
    )
    return get_latest_versions(messages_df).join(
        stored_versions_df, is_stale, "left_anti"
    )
