"""Data quality checks for the attribution inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    inline_structs,
    literal,
    aliased_columns,
    is_in,
    named_struct,
)
from funnelfit.operators.attribution.journeys import (
    channel_visits,
    milestones_from_visits,
    select_touchpoints,
)
from funnelfit.operators.attribution.models import MAIN_CHANNELS
from funnelfit.plans.skew import KeyOps, apply_by_key


def _run_checks(df: DataFrame, **checks: str) -> DataFrame:
    check_structs = (
        named_struct(check_name=literal(name), findings=f"coalesce({name}, 0)")
        for name in checks
    )
    return df.agg(*aliased_columns(**checks)).selectExpr(inline_structs(check_structs))


def audit_inputs(
    sessions: DataFrame, funnel: DataFrame, channels: Sequence[str] = MAIN_CHANNELS
) -> DataFrame:
    """Count duplicates, null or unknown channels, timestamp ties and funnel/log mismatches."""

    def summarize_users(df: DataFrame, _: KeyOps) -> DataFrame:
        row_counts = df.groupBy(df.columns).count()
        visits = channel_visits(row_counts, "ts", copies="sum(count - 1)")
        tied_expr = "sum(sessions) OVER (PARTITION BY id, ts) > 1 AS tied"
        return milestones_from_visits(
            visits.selectExpr("*", tied_expr),
            funnel,
            copies="sum(copies)",
            no_channel="sum(IF(channel IS NULL, sessions, 0))",
            unlisted=f"sum(IF({is_in('channel', [None, *channels])}, 0, sessions))",
            tied="sum(IF(tied, sessions, 0))",
        )

    user_findings = _run_checks(
        apply_by_key(select_touchpoints(sessions), "id", summarize_users),
        repeated_rows="sum(copies)",
        null_channel="sum(no_channel)",
        unlisted_channel="sum(unlisted)",
        tied_sessions="sum(tied)",
        funnel_without_sessions="-count(in_funnel)",
        users_without_funnel="count_if(in_funnel IS NULL)",
        lead_unvisited="count(lead_channel) - count(lead_at)",
        opportunity_unvisited="count(opportunity_channel) - count(opportunity_at)",
        opportunity_without_lead="count(IF(lead_channel IS NULL, opportunity_channel, NULL))",
        opportunity_before_lead="count_if(opportunity_at < lead_at)",
    )
    # Add the funnel row count to the negated match count above to get the unmatched funnel rows.
    all_findings = user_findings.union(
        _run_checks(funnel, funnel_without_sessions="count(*)")
    )
    return all_findings.groupBy("check_name").agg(
        *aliased_columns(findings="sum(findings)")
    )
