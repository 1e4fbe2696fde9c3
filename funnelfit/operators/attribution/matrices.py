"""User-by-channel matrices for user segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelfit.functions.sql import count_true, literal, aliased_columns, is_in
from funnelfit.operators.attribution.journeys import (
    transform_journeys,
    select_touchpoints,
    user_milestones,
)
from funnelfit.operators.attribution.models import (
    FULL_PATH,
    MAIN_CHANNELS,
    AttributionModel,
)
from funnelfit.operators.frames import require_distinct_names
from funnelfit.plans.expansion import cross_join_dimension
from funnelfit.plans.skew import apply_by_key
from funnelfit.plans.staging import materialize


def _channel_predicates(channel_col: str, channels: Sequence[str]) -> dict[str, str]:
    """Map each matrix column to its SQL predicate. Unlisted channels are grouped as ``other``."""
    require_distinct_names(["id", *channels, "other"])
    predicates = {name.lower(): f"{channel_col} = {literal(name)}" for name in channels}
    return {
        **predicates,
        "other": f"{channel_col} IS NOT NULL AND NOT {is_in(channel_col, channels)}",
    }


def share_matrix(
    sessions: DataFrame, channels: Sequence[str] = MAIN_CHANNELS
) -> DataFrame:
    """Return one row per user with their session share per channel, null for unused channels."""
    predicates = _channel_predicates("channel", channels)
    share_cols = aliased_columns(
        **{
            name: f"sum(IF({predicate}, 1, NULL)) / count(*)"
            for name, predicate in predicates.items()
        }
    )
    return apply_by_key(
        select_touchpoints(sessions).drop("ts"),
        "id",
        lambda df, _: df.distinct().groupBy("id").agg(*share_cols),
    )


def milestone_matrix(
    sessions: DataFrame,
    funnel: DataFrame,
    model: AttributionModel = FULL_PATH,
    channels: Sequence[str] = MAIN_CHANNELS,
) -> DataFrame:
    """Return one row per user with their total milestone weight per channel."""
    predicates_by_channel: dict[str, list[str]] = {}
    for milestone in model.milestones:
        for name, predicate in _channel_predicates(
            f"{milestone}_channel", channels
        ).items():
            predicates_by_channel.setdefault(name, []).append(predicate)
    weight_exprs = {
        name: f"{literal(model.weight)} * {count_true(predicates)}"
        for name, predicates in predicates_by_channel.items()
    }
    return user_milestones(sessions, funnel).select(
        "id", *aliased_columns(**weight_exprs)
    )


def milestone_grid(
    sessions: DataFrame, funnel: DataFrame, model: AttributionModel = FULL_PATH
) -> DataFrame:
    """Cross join users with all distinct milestone channels, adding scores and session counts.

    The counts are null where the user has no session on the channel, which exposes milestone credit
    without a matching session.
    """
    milestone_cols = [f"{milestone}_channel" for milestone in model.milestones]
    entries_expr = "collect_list(IF(channel IS NULL, NULL, struct(channel, count)))"

    def aggregate_visits(journeys: DataFrame) -> DataFrame:
        return (
            journeys.groupBy("id", *milestone_cols, "channel")
            .count()
            .groupBy("id", *milestone_cols)
            .agg(
                *aliased_columns(
                    visits=f"map_from_entries({entries_expr})", total="sum(count)"
                )
            )
        )

    user_visits = materialize(
        transform_journeys(sessions, funnel, aggregate_visits), "user-visits"
    )
    channels = user_visits.selectExpr(
        f"explode(array({', '.join(milestone_cols)})) AS channel"
    )
    return cross_join_dimension(
        user_visits, "id", channels.dropna().distinct()
    ).selectExpr(
        "id",
        "channel",
        f"{literal(model.weight)} * {model.milestones_on('channel')} AS raw_score",
        "visits[channel] AS channel_sessions",
        "IF(visits[channel] IS NULL, NULL, total) AS total_sessions",
    )
