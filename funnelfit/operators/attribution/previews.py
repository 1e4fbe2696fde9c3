"""Fast, approximate session log summaries based on sketches and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    inline_structs,
    in_sample,
    literal,
    aliased_columns,
    fill_null_label,
    named_struct,
    seconds_between,
)
from funnelfit.operators.attribution.journeys import select_touchpoints, user_milestones
from funnelfit.operators.attribution.models import MAIN_CHANNELS
from funnelfit.plans.skew import SKETCH_MERGER

ALL_LABEL = "(all)"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def channel_reach(sessions: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per month and channel, with totals.

    HyperLogLog sketches are built once per month and channel, then merged to compute the totals.
    """
    metric_cols = {"users": "id", "sessions": "session_id"}
    sketch_exprs = {
        name: f"hll_sketch_agg(xxhash64({column}), {_REGISTER_BITS})"
        for name, column in metric_cols.items()
    }
    return (
        select_touchpoints(sessions, SKETCH_MERGER)
        .groupBy(
            "merger",
            *aliased_columns(
                month="trunc(date(ts), 'month')", channel=fill_null_label("channel")
            ),
        )
        .agg(*aliased_columns(**sketch_exprs))
        .cube("month", "channel")
        .agg(
            *aliased_columns(
                **{
                    name: f"hll_sketch_estimate(hll_union_agg({name}))"
                    for name in metric_cols
                }
            )
        )
        .selectExpr(
            f"coalesce(date_format(month, 'yyyy-MM'), {literal(ALL_LABEL)}) AS period",
            f"coalesce(channel, {literal(ALL_LABEL)}) AS channel",
            *metric_cols,
        )
    )


def time_to_milestone(sessions: DataFrame, funnel: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile time from first touch to each later milestone."""
    duration_structs = (
        named_struct(
            milestone=literal(milestone),
            wait=seconds_between("touch_at", f"{milestone}_at"),
        )
        for milestone in ("lead", "opportunity", "purchase")
    )
    quantiles = f"percentile_approx(wait, array(0.5D, 0.9D), {_QUANTILE_ACCURACY})"
    return (
        user_milestones(sessions, funnel)
        .selectExpr(
            f"{fill_null_label('touch_channel')} AS touch_channel",
            inline_structs(duration_structs),
        )
        .where("wait IS NOT NULL")
        .groupBy("touch_channel", "milestone")
        .agg(
            *aliased_columns(
                users="count(*)",
                p50_seconds=f"{quantiles}[0]",
                p90_seconds=f"{quantiles}[1]",
            )
        )
    )


def sample_users(sessions: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample users deterministically by a hash of their id and return all of their sessions."""
    return sessions.where(in_sample("id", fraction, seed))


def sampled_shares(
    sessions: DataFrame,
    fraction: float = 0.1,
    channels: Sequence[str] = MAIN_CHANNELS,
    seed: int = 0,
) -> DataFrame:
    """Compute each channel's mean linear attribution share over a sample of complete journeys."""
    share_exprs = {
        f"share{i}": f"count_if(channel = {literal(channel)}) / count(*)"
        for i, channel in enumerate(channels)
    }
    channel_structs = (
        named_struct(
            channel=literal(channel), sampled_users="users", mean_share=share_col
        )
        for channel, share_col in zip(channels, share_exprs)
    )
    return (
        select_touchpoints(sample_users(sessions, fraction, seed))
        .drop("ts")
        .distinct()
        .groupBy("id")
        .agg(*aliased_columns(**share_exprs))
        .agg(
            *aliased_columns(
                users="count(*)",
                **{share_col: f"avg({share_col})" for share_col in share_exprs},
            )
        )
        .selectExpr(inline_structs(channel_structs))
    )
