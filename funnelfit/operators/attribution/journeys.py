"""Derive the milestone channels and timestamps of each user's journey."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelfit.functions.sql import aliased_columns
from funnelfit.plans.skew import KeyOps, KeySummarySpec, apply_by_key

# Break timestamp ties by session ID, in lexicographic order.
JOURNEY_ORDER = ("ts", "session_id")
_VISIT_ORDER_KEY = f"struct({', '.join(JOURNEY_ORDER)})"

# Milestone columns aliased to their output names.
MILESTONE_COLUMNS = (
    "touch_channel AS first_touch_channel",
    "lead_channel AS first_lead_channel",
    "opportunity_channel AS first_opportunity_channel",
    "purchase_channel AS first_purchase_channel",
    "lead_at AS first_lead_timestamp",
    "opportunity_at AS first_opportunity_timestamp",
    "purchase_at AS first_purchase_timestamp",
)


def select_touchpoints(sessions: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``id``, ``session_id``, ``channel`` and ``ts`` from the log without deduplicating."""
    return sessions.selectExpr(
        "id",
        "session_id",
        "current_session_channel AS channel",
        "session_timestamp AS ts",
        *extra_exprs,
    )


def _funnel_channels(funnel: DataFrame, *extra_exprs: str) -> DataFrame:
    return funnel.selectExpr(
        "id",
        "first_lead_channel AS lead_channel",
        "first_opportunity_channel AS opportunity_channel",
        *extra_exprs,
    )


def _milestone_time_exprs(time_col: str) -> dict[str, str]:
    stages = ("lead", "opportunity")
    return {
        f"{stage}_at": f"IF(channel = {stage}_channel, {time_col}, NULL)"
        for stage in stages
    }


def transform_journeys(
    sessions: DataFrame,
    funnel: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    use_recorded_times: bool = False,
    among: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate sessions, add each user's milestones and apply a per-user ``transform``.

    Each milestone adds ``<milestone>_channel`` and ``<milestone>_at``. Lead and opportunity
    timestamps come from the user's first session on the milestone's channel, or from the funnel if
    ``use_recorded_times`` is set. The log is shuffled once. That partitioning is reused by a
    transform that groups by user, and when filtering to the distinct ``id`` values in ``among``.
    """
    recorded_cols = (
        "lead_recorded_at AS lead_at",
        "opportunity_recorded_at AS opportunity_at",
    )
    funnel_stages = _funnel_channels(
        funnel, *(recorded_cols if use_recorded_times else ())
    )
    summary_spec = KeySummarySpec(
        first={"touch_channel": "channel", "touch_at": "ts"},
        last={"purchase_channel": "channel", "purchase_at": "ts"},
        least={} if use_recorded_times else _milestone_time_exprs("ts"),
    )

    def enrich_and_transform(df: DataFrame, key_ops: KeyOps) -> DataFrame:
        if among is not None:
            # Use an inner join: Spark would push a semi join below the shuffle and add a second one.
            df = key_ops.join(df, among, "inner")
        return transform(
            key_ops.with_outline(df, funnel_stages, JOURNEY_ORDER, summary_spec)
        )

    return apply_by_key(select_touchpoints(sessions), "id", enrich_and_transform)


def journey_milestones(sessions: DataFrame, funnel: DataFrame) -> DataFrame:
    """Return each session with its user's four milestone channels and three timestamps."""
    return transform_journeys(
        sessions,
        funnel,
        lambda journeys: journeys.selectExpr(
            "id",
            "session_id",
            "channel AS current_session_channel",
            "ts AS session_timestamp",
            *MILESTONE_COLUMNS,
        ),
    )


def sessions_before_cutoff(sessions: DataFrame, funnel: DataFrame) -> DataFrame:
    """Return sessions at or before their user's lead or opportunity, with a flag for each."""
    return transform_journeys(
        sessions,
        funnel,
        lambda journeys: journeys.selectExpr(
            "session_id",
            "id",
            "channel AS current_session_channel",
            "ts AS session_timestamp",
            "coalesce(ts <= lead_at, false) AS by_lead",
            "coalesce(ts <= opportunity_at, false) AS by_opportunity",
        ).where("by_lead OR by_opportunity"),
    )


def channel_visits(
    distinct_touchpoints: DataFrame, *group_cols: str, **extra_aggs: str
) -> DataFrame:
    """Compute the session count, first and last visit, and ``extra_aggs`` for each group.

    Groups by user, channel and ``group_cols``. Supports streaming DataFrames.
    """
    visit_bounds = {
        "first_visit": f"min({_VISIT_ORDER_KEY})",
        "last_visit": f"max({_VISIT_ORDER_KEY})",
    }
    grouped = distinct_touchpoints.groupBy("id", "channel", *group_cols)
    return grouped.agg(
        *aliased_columns(sessions="count(*)", **visit_bounds, **extra_aggs)
    )


def milestones_from_visits(
    visits: DataFrame, funnel: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Aggregate ``channel_visits`` output into ``user_milestones`` rows, plus ``extra_aggs``."""
    time_exprs = _milestone_time_exprs("first_visit.ts")
    return (
        visits.join(_funnel_channels(funnel, "true AS in_funnel"), "id", "left")
        .groupBy("id", "lead_channel", "opportunity_channel", "in_funnel")
        .agg(
            *aliased_columns(
                sessions="sum(sessions)",
                touch_channel="min_by(channel, first_visit)",
                touch_at="min(first_visit.ts)",
                purchase_channel="max_by(channel, last_visit)",
                purchase_at="max(last_visit.ts)",
                **{name: f"min({sql})" for name, sql in time_exprs.items()},
                **extra_aggs,
            )
        )
    )


def user_milestones(sessions: DataFrame, funnel: DataFrame) -> DataFrame:
    """Return one row per user in the log, with ``sessions`` and each milestone's channel and time.

    ``in_funnel`` is true for users present in the funnel and null otherwise.
    """
    return apply_by_key(
        select_touchpoints(sessions),
        "id",
        lambda df, _: milestones_from_visits(channel_visits(df.distinct()), funnel),
    )
