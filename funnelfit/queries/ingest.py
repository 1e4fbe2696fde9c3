"""Queries that run load, merge and streaming jobs to completion, each in a new staging path."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelfit.jobs import loads, merges
from funnelfit.jobs.refresh import refresh_report
from funnelfit.plans.sizing import num_shuffle_partitions
from funnelfit.plans.staging import new_staging_path
from funnelfit.queries.scoring import GIVEN_HEATING
from funnelfit.sources.store import read_stored_table
from funnelfit.sources.tables import (
    FUNNEL_UPDATES,
    HEATING_CHOICES,
    RAIL_UPLOADS,
    SESSION_FEED,
    USER_FUNNEL,
    WEB_SESSIONS,
    InputTable,
)
from funnelfit.streaming import sessions, shares
from funnelfit.streaming.runner import StreamOptions

_LEAST_BYTES_PER_STATE_STORE = 250_000


def load_session_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed message into a typed session record with a load status."""
    return loads.load_feed(
        spark, SESSION_FEED.path_in(data_dir), new_staging_path(spark, "feed")
    )


def load_rail_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded line into a typed rail choice record with a load status."""
    return loads.load_uploads(
        spark, RAIL_UPLOADS.path_in(data_dir), new_staging_path(spark, "uploads")
    )


def upsert_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the session log and return the result."""
    input_paths = WEB_SESSIONS.path_in(data_dir), SESSION_FEED.path_in(data_dir)
    return merges.merge_feed(spark, *input_paths, new_staging_path(spark, "log"))


def merge_funnel_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the milestone updates into the funnel table and return the result."""
    input_paths = USER_FUNNEL.path_in(data_dir), FUNNEL_UPDATES.path_in(data_dir)
    return merges.merge_updates(spark, *input_paths, new_staging_path(spark, "funnel"))


def refresh_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-model report before and after merging the feed and milestone updates."""
    tables = WEB_SESSIONS, USER_FUNNEL, SESSION_FEED, FUNNEL_UPDATES
    input_paths = (table.path_in(data_dir) for table in tables)
    return refresh_report(spark, *input_paths, new_staging_path(spark, "refresh"))


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    source: InputTable,
    job: Callable[..., StreamingQuery],
    *more: object,
) -> str:
    """Stream the available input with a partition count sized to it and return the output path."""
    output_path = new_staging_path(spark, "stream")
    options = StreamOptions(
        partitions=num_shuffle_partitions(
            source.load(spark, data_dir), _LEAST_BYTES_PER_STATE_STORE
        )
    )
    job(spark, source.path_in(data_dir), *more, output_path, options).awaitTermination()
    return output_path


def stream_session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the latest version of each session."""
    output_path = _run_stream_to_completion(
        spark, data_dir, SESSION_FEED, sessions.start_session_log_stream
    )
    return read_stored_table(spark, f"{output_path}/session_log")


def stream_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and count sessions, conversions and late arrivals per day and channel."""
    output_path = _run_stream_to_completion(
        spark, data_dir, WEB_SESSIONS, sessions.start_daily_sessions_stream
    )
    return read_stored_table(spark, f"{output_path}/daily_sessions")


def stream_linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session log and compute linear attribution credit per channel."""
    output_path = _run_stream_to_completion(
        spark, data_dir, WEB_SESSIONS, sessions.start_linear_attribution_stream
    )
    return read_stored_table(spark, f"{output_path}/linear_attribution")


def stream_user_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's milestones from the session log stream and the static funnel table."""
    funnel_path = USER_FUNNEL.path_in(data_dir)
    output_path = _run_stream_to_completion(
        spark,
        data_dir,
        WEB_SESSIONS,
        sessions.start_user_milestones_stream,
        funnel_path,
    )
    return read_stored_table(spark, f"{output_path}/user_milestones")


def stream_share_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the heating choices and compute weekly observed and predicted shares."""
    output_path = _run_stream_to_completion(
        spark,
        data_dir,
        HEATING_CHOICES,
        shares.start_weekly_shares_stream,
        GIVEN_HEATING,
    )
    return read_stored_table(spark, f"{output_path}/weekly_shares")
