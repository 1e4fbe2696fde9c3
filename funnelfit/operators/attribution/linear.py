"""Linear attribution: each user's one unit of credit is split evenly across their sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    column_map,
    literal,
    aliased_columns,
    fill_null_label,
    share_of_total,
)
from funnelfit.operators.attribution.journeys import select_touchpoints
from funnelfit.operators.attribution.models import LINEAR
from funnelfit.plans.skew import KeyOps, apply_by_key
from funnelfit.plans.staging import materialize


def count_sessions(
    df: DataFrame, group_cols: Sequence[str] = ("channel",)
) -> DataFrame:
    """Count distinct ``sessions`` by user and ``group_cols``."""
    return df.groupBy("id", *group_cols).agg(
        *aliased_columns(sessions="count(DISTINCT session_id)")
    )


def shares_from_counts(counts: DataFrame) -> DataFrame:
    """Convert ``sessions`` counts per user and channel into ``user_channel_shares`` rows."""
    return (
        counts.selectExpr(
            "id",
            "channel",
            "sessions AS channel_counts",
            "sum(sessions) OVER (PARTITION BY id) AS total_counts",
        )
        .where("channel IS NOT NULL")
        .selectExpr("*", "channel_counts / total_counts AS score")
    )


def user_channel_shares(sessions: DataFrame) -> DataFrame:
    """Return each user's per-channel and total session counts, with their ratio as ``score``."""

    def compute_shares(df: DataFrame, key_ops: KeyOps) -> DataFrame:
        return shares_from_counts(count_sessions(key_ops.spread(df, "session_id")))

    return apply_by_key(select_touchpoints(sessions).drop("ts"), "id", compute_shares)


def linear_attribution(sessions: DataFrame) -> DataFrame:
    """Sum user shares by channel and compute each channel's share of the total."""
    return (
        user_channel_shares(sessions)
        .groupBy("channel")
        .agg(*aliased_columns(channel_score="sum(score)"))
        .withColumns(
            column_map(
                total_scored=share_of_total("channel_score"),
                model=literal(LINEAR.label),
            )
        )
    )


def landing_page_attribution(sessions: DataFrame) -> DataFrame:
    """Break down each channel's linear credit by ``landing_page``, ignoring query strings."""
    page_expr = fill_null_label("substring_index(landing_page, '?', 1)")

    def count_page_sessions(df: DataFrame, key_ops: KeyOps) -> DataFrame:
        counts = count_sessions(key_ops.spread(df, "session_id"), ["channel", "page"])
        return key_ops.with_totals(counts, total="sum(sessions)")

    page_scores = (
        apply_by_key(
            select_touchpoints(sessions, f"{page_expr} AS page").drop("ts"),
            "id",
            count_page_sessions,
        )
        .groupBy("channel", "page")
        .agg(
            *aliased_columns(
                sessions="sum(sessions)",
                users="count(*)",
                page_score="sum(sessions / total)",
            )
        )
    )
    # The number of pages per channel is unbounded, so join the totals instead of using a window.
    page_scores = materialize(page_scores, "page-scores")
    channel_scores = page_scores.groupBy("channel").agg(
        *aliased_columns(channel_score="sum(page_score)")
    )
    return page_scores.join(channel_scores, "channel").selectExpr(
        *page_scores.columns, "page_score / channel_score AS share_of_channel"
    )


def _constant_window_spans(daily_counts: DataFrame, days: int) -> DataFrame:
    """Split each user's timeline into date spans in which the trailing window has the same visits.

    The window changes only when a visit enters it or expires ``days`` later. Each user's history is
    collected into one row, but is already aggregated to one visit per calendar day and channel.
    """
    # Encode events as 2 * day, plus 1 for entries, so that entries sort after same-day exits.
    events_expr = f"concat(transform(days, d -> 2 * d + 1), transform(days, d -> 2 * (d + {days})))"
    timelines = (
        daily_counts.groupBy("id")
        .agg(
            *aliased_columns(
                visits="sort_array(collect_list(struct(day, channel, sessions)))"
            )
        )
        .selectExpr(
            "visits.day AS days",
            "visits.channel AS channels",
            "visits.sessions AS counts",
        )
        .selectExpr(
            "*", "reverse(days) AS backwards", f"sort_array({events_expr}) AS events"
        )
    )
    # Every event is an entry or an exit, so the running count of one type determines the other.
    same_type_count = f"int(size(days) + 1 - array_position(backwards, first_day - IF(enters, 0, {days})))"
    return (
        timelines.selectExpr("*", "posexplode(events) AS (place, event)")
        .selectExpr(
            "*",
            "shiftright(event, 1) AS first_day",
            "shiftright(get(events, place + 1), 1) - 1 AS last_day",
            "event & 1 = 1 AS enters",
        )
        .where("first_day <= last_day")
        .selectExpr(
            "*",
            f"IF(enters, place + 1 - {same_type_count}, {same_type_count}) AS exits",
        )
        .selectExpr(
            "first_day",
            "last_day",
            "enters AS starts_active",
            "slice(channels, exits + 1, place + 1 - 2 * exits) AS channels",
            "slice(counts, exits + 1, place + 1 - 2 * exits) AS counts",
        )
    )


def rolling_attribution(sessions: DataFrame, days: int = 28) -> DataFrame:
    """Compute linear attribution over the trailing ``days`` days for each date with a session."""
    if days < 1:
        raise ValueError("the range must span at least one day")

    def compute_spans(df: DataFrame, key_ops: KeyOps) -> DataFrame:
        daily_counts = count_sessions(
            key_ops.spread(df, "session_id"), ["day", "channel"]
        )
        return _constant_window_spans(daily_counts, days)

    touchpoints = select_touchpoints(
        sessions, "unix_date(date(session_timestamp)) AS day"
    ).drop("ts")
    # Aggregate users with the same span before exploding it into dates.
    span_scores = (
        apply_by_key(touchpoints, "id", compute_spans)
        .selectExpr("*", "aggregate(counts, 0L, (total, n) -> total + n) AS total")
        .selectExpr("*", "posexplode(channels) AS (place, channel)")
        .groupBy("first_day", "last_day", "starts_active", "channel")
        .agg(
            *aliased_columns(
                users="count_if(array_position(channels, channel) = place + 1)",
                score="sum(counts[place] / total)",
            )
        )
    )
    daily_scores = (
        span_scores.selectExpr("*", "explode(sequence(first_day, last_day)) AS day")
        .groupBy("day", "channel")
        .agg(
            *aliased_columns(
                users="sum(users)",
                channel_score="sum(score)",
                active="max(starts_active AND day = first_day)",
            )
        )
    )
    return (
        daily_scores.selectExpr("*", "max(active) OVER (PARTITION BY day) AS reported")
        .where("reported AND channel IS NOT NULL")
        .selectExpr(
            "date_from_unix_date(day) AS report_date",
            "channel",
            "users",
            "channel_score",
            f"{share_of_total('channel_score', ['day'])} AS total_scored",
        )
    )
