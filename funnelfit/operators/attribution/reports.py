"""Channel-level reports for the milestone attribution models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    inline_structs,
    column_map,
    literal,
    aliased_columns,
    fill_null_label,
    named_struct,
    seconds_between,
    share_of_total,
)
from funnelfit.operators.attribution.credit import user_scores
from funnelfit.operators.attribution.journeys import user_milestones
from funnelfit.operators.attribution.models import (
    MILESTONES,
    STANDARD_MODELS,
    AttributionModel,
)
from funnelfit.plans.sizing import repartition_by_key
from funnelfit.plans.staging import materialize


def channel_report(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``user_scores`` by model, listed channel and any additional ``by`` columns."""
    return (
        scores.groupBy(*by, "model", "channel")
        .agg(*aliased_columns(channel_score="sum(score)", listed="max(listed)"))
        .where("listed")
        .selectExpr(
            *by,
            "channel",
            "channel_score",
            f"{share_of_total('channel_score', [*by, 'model'])} AS total_scored",
            "model",
        )
    )


def compare_models(
    sessions: DataFrame,
    funnel: DataFrame,
    models: Sequence[AttributionModel] = STANDARD_MODELS,
    mode: str = "residual",
    recorded_times: bool = False,
) -> DataFrame:
    """Compute each channel's score and share per model, shuffling the session log only once.

    In residual mode, a model lists every channel that is one of its milestones for any user, even
    if its score is zero. In weighted mode, it lists only channels that receive credit.
    """
    return channel_report(user_scores(sessions, funnel, models, mode, recorded_times))


def with_share_delta(
    report: DataFrame, baseline: AttributionModel, output_col: str
) -> DataFrame:
    """Add a column with each row's share minus the baseline model's share for the same channel."""
    baseline_share = f"IF(model = {literal(baseline.label)}, total_scored, 0D)"
    return report.withColumns(
        column_map(
            **{
                output_col: f"total_scored - max({baseline_share}) OVER (PARTITION BY channel)"
            }
        )
    )


def monthly_cohorts(scores: DataFrame) -> DataFrame:
    """Build the channel report per cohort, grouping users by the month of their last session."""
    month_expr = "trunc(date(purchase_at), 'month') AS purchase_month"
    return channel_report(scores.selectExpr("*", month_expr), by=["purchase_month"])


def share_standard_errors(scores: DataFrame) -> DataFrame:
    """Compute the standard error of each channel's share, treating users as independent.

    A share ``p`` is ``sum(s) / sum(t)``, where ``s`` is a user's score for the channel and ``t`` is
    their total score. Its standard error needs the sum of ``(s - p t)^2`` over all users. Users
    with no row for the channel contribute ``p^2 t^2``, which is derived from the model's sum of
    ``t^2`` to avoid a cross join of users and channels.
    """
    scores = materialize(scores.drop("purchase_at"), "user-scores")
    shares = materialize(channel_report(scores).drop("channel_score"), "channel-shares")
    moments = (
        repartition_by_key(scores.join(shares, ["model", "channel"]), "id")
        .selectExpr("*", "sum(score) OVER (PARTITION BY id, model) AS user_total")
        .groupBy("model", "channel", "total_scored")
        .agg(
            *aliased_columns(
                users="count_if(score > 0)",
                score="sum(score)",
                own_squares="sum(pow(score - total_scored * user_total, 2))",
                own_total_squares="sum(user_total * user_total)",
                products="sum(score * user_total)",
            )
        )
    )
    model_window = "OVER (PARTITION BY model)"
    missing_user_squares = (
        f"greatest(sum(products) {model_window} - own_total_squares, 0D)"
    )
    residual_norm = f"sqrt(own_squares + pow(total_scored, 2) * {missing_user_squares})"
    return moments.selectExpr(
        "model",
        "channel",
        "users",
        "total_scored",
        f"try_divide({residual_norm}, sum(score) {model_window}) AS std_error",
    )


def single_touch(sessions: DataFrame, funnel: DataFrame) -> DataFrame:
    """Count users per channel under single-touch attribution for each of the four milestones."""
    unpivot_expr = inline_structs(
        named_struct(milestone=literal(m), channel=f"{m}_channel") for m in MILESTONES
    )
    return (
        user_milestones(sessions, funnel)
        .selectExpr(unpivot_expr)
        .where("channel IS NOT NULL")
        .groupBy("milestone", "channel")
        .agg(*aliased_columns(users="count(*)"))
        .withColumns(column_map(total_scored=share_of_total("users", ["milestone"])))
    )


def milestone_flows(sessions: DataFrame, funnel: DataFrame) -> DataFrame:
    """Aggregate users, sessions and mean journey duration by the four milestone channels."""
    channel_exprs = {
        f"{m}_channel": fill_null_label(f"{m}_channel") for m in MILESTONES
    }
    return (
        user_milestones(sessions, funnel)
        .groupBy(*aliased_columns(**channel_exprs))
        .agg(
            *aliased_columns(
                users="count(*)",
                sessions="sum(sessions)",
                mean_seconds=f"avg({seconds_between('touch_at', 'purchase_at')})",
            )
        )
    )
