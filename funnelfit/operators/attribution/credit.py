"""Attribution credit per user and channel under the milestone models.

For a user and channel, let ``n`` be the number of sessions that a model counts, ``N`` that number
across all channels and ``m`` the model's milestones on the channel. There are two scoring modes:

``residual``
    ``max(n - m, 0) / (N - m)``, the channel's share excluding its milestone touchpoints. The
    model's weight is ignored, and a user's credit need not sum to 1.
``weighted``
    Each milestone receives the model's weight, and the rest of the user's one unit of credit is
    distributed across the remaining sessions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    inline_structs,
    clip_at_zero,
    column_map,
    literal,
    aliased_columns,
    named_struct,
)
from funnelfit.operators.attribution.journeys import transform_journeys, user_milestones
from funnelfit.operators.attribution.models import (
    MILESTONES,
    POSITIONAL_MODELS,
    STANDARD_MODELS,
    AttributionModel,
)


@dataclass(frozen=True)
class _CreditExpressions:
    """SQL expressions for one model's credit, over the columns of ``_aggregate_user_channels``."""

    model: AttributionModel
    sessions: str
    milestones: str
    user_sessions: str
    user_spare: str

    @property
    def spare(self) -> str:
        return clip_at_zero(f"{self.sessions} - {self.milestones}")

    @property
    def remaining(self) -> str:
        return f"({self.user_sessions} - {self.milestones})"

    def residual(self) -> dict[str, str]:
        """Build the residual score expressions.

        Models with milestones list their milestone channels; others list every channel they count.
        """
        share = f"({self.sessions} - {self.milestones}) / {self.remaining}"
        return {
            "score": f"IF({self.sessions} > {self.milestones}, {share}, 0D)",
            "listed": f"{self.milestones if self.model.milestones else self.sessions} > 0",
        }

    def weighted(self) -> dict[str, str]:
        """Build the weighted score expressions, listing every channel with a positive score."""
        if not self.model.milestones:
            return self.residual()
        weight = literal(float(self.model.weight))
        num_reached = self.model.milestones_reached()
        remaining_credit = (
            f"(1 - {weight} * {num_reached}) * {self.spare} / {self.user_spare}"
        )
        score = f"""CASE
            WHEN {self.user_spare} > 0 THEN {weight} * {self.milestones} + {remaining_credit}
            WHEN {self.user_sessions} > 0 AND {self.milestones} > 0
            THEN {self.milestones} / {num_reached}
            ELSE 0D END"""
        return {"score": score, "listed": f"{score} > 0"}

    def fraction(self) -> dict[str, str]:
        """Build the residual score with its numerator and denominator, listed where defined."""
        return {
            "channel_counts": self.spare,
            "total_counts": self.remaining,
            "score": self.residual()["score"],
            "listed": f"{self.sessions} > 0 AND {self.remaining} > 0",
        }


_MODES = {
    "residual": _CreditExpressions.residual,
    "weighted": _CreditExpressions.weighted,
}


def _aggregate_user_channels(
    journeys: DataFrame, cells: Sequence[_CreditExpressions]
) -> DataFrame:
    """Aggregate all models' counts into one row per user and channel with a session or milestone."""
    user_cols = [
        "id",
        "purchase_at",
        *(f"{milestone}_channel" for milestone in MILESTONES),
    ]
    count_exprs = {
        exprs.sessions: f"count_if({exprs.model.counts_session()})" for exprs in cells
    }
    channel_counts = journeys.groupBy(*user_cols, "channel").agg(
        *aliased_columns(**count_exprs)
    )

    user_aggs = {
        "lead_visited": "max(channel <=> lead_channel)",
        "opportunity_visited": "max(channel <=> opportunity_channel)",
    }
    for exprs in cells:
        residual_sessions = clip_at_zero(
            f"{exprs.sessions} - {exprs.model.milestones_on('channel')}"
        )
        user_aggs[exprs.user_sessions] = f"sum({exprs.sessions})"
        user_aggs[exprs.user_spare] = (
            f"sum(IF(channel IS NULL, 0, {residual_sessions}))"
        )
    # Each user's window has one row per channel, regardless of their session count.
    window_exprs = (
        f"{sql} OVER (PARTITION BY id) AS {name}" for name, sql in user_aggs.items()
    )

    # Explode the user's first-touch row to add rows for milestone channels with no sessions.
    credited_expr = """explode(IF(
        channel <=> touch_channel AND NOT (lead_visited AND opportunity_visited),
        array(
            channel,
            IF(lead_visited, NULL, lead_channel),
            IF(opportunity_visited, NULL, nullif(opportunity_channel, lead_channel))),
        array(channel))) AS credited"""
    channel_exprs = {"channel": "credited"}
    for exprs in cells:
        channel_exprs[exprs.sessions] = f"IF(credited = channel, {exprs.sessions}, 0)"
        channel_exprs[exprs.milestones] = exprs.model.milestones_on("credited")
    return (
        channel_counts.selectExpr("*", *window_exprs)
        .selectExpr("*", credited_expr)
        .where("credited IS NOT NULL")
        .withColumns(column_map(**channel_exprs))
    )


def _evaluate_per_model(
    sessions: DataFrame,
    funnel: DataFrame,
    models: Sequence[AttributionModel],
    score_fn: Callable[[_CreditExpressions], dict[str, str]],
    use_recorded_times: bool = False,
    among: DataFrame | None = None,
) -> DataFrame:
    """Aggregate all models in one pass, then unpivot the ``score_fn`` columns by model."""
    if len({model.label for model in models}) != len(models) or not models:
        raise ValueError("give one or more models with different labels")
    model_exprs = [
        _CreditExpressions(m, f"n{i}", f"m{i}", f"total{i}", f"spare{i}")
        for i, m in enumerate(models)
    ]
    unpivot_expr = inline_structs(
        named_struct(model=literal(exprs.model.label), **score_fn(exprs))
        for exprs in model_exprs
    )
    counts = transform_journeys(
        sessions,
        funnel,
        partial(_aggregate_user_channels, cells=model_exprs),
        use_recorded_times,
        among,
    )
    return counts.selectExpr("id", "purchase_at", "channel", unpivot_expr).where(
        "listed OR score > 0"
    )


def user_scores(
    sessions: DataFrame,
    funnel: DataFrame,
    models: Sequence[AttributionModel] = STANDARD_MODELS,
    mode: str = "residual",
    use_recorded_times: bool = False,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the ``score`` per ``model``, user and ``channel``, with the user's ``purchase_at``.

    ``listed`` flags rows that qualify the channel for the model's report. Unlisted rows with a zero
    score are dropped. ``among``, a DataFrame of distinct ``id`` values, optionally filters users.
    """
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {', '.join(_MODES)}, not {mode!r}")
    return _evaluate_per_model(
        sessions, funnel, models, _MODES[mode], use_recorded_times, among
    )


def residual_shares(
    sessions: DataFrame,
    funnel: DataFrame,
    models: Sequence[AttributionModel] = POSITIONAL_MODELS,
) -> DataFrame:
    """Return each user's residual share per visited channel, with its numerator and denominator."""
    shares = _evaluate_per_model(sessions, funnel, models, _CreditExpressions.fraction)
    return shares.select(
        "model", "id", "channel", "channel_counts", "total_counts", "score"
    )


def weighted_credit(
    sessions: DataFrame,
    funnel: DataFrame,
    models: Sequence[AttributionModel] = POSITIONAL_MODELS,
) -> DataFrame:
    """Return positive weighted ``credit`` by channel, summing to 1 for each user and model."""
    scores = user_scores(sessions, funnel, models, "weighted")
    return scores.where("listed").selectExpr(
        "model", "id", "channel", "score AS credit"
    )


def milestone_credit(
    sessions: DataFrame,
    funnel: DataFrame,
    models: Sequence[AttributionModel] = POSITIONAL_MODELS,
) -> DataFrame:
    """Return the total milestone weight per model, user and channel, ignoring the cutoff."""
    channels = (
        "array(touch_channel, lead_channel, opportunity_channel, purchase_channel)"
    )
    model_structs = (
        named_struct(
            model=literal(model.label),
            weight=literal(float(model.weight)),
            milestones=model.milestones_on("channel"),
        )
        for model in models
    )
    return (
        user_milestones(sessions, funnel)
        .selectExpr("*", f"explode(array_distinct({channels})) AS channel")
        .selectExpr("id", "channel", inline_structs(model_structs))
        .where("milestones > 0")
        .selectExpr(
            "model", "id", "channel", "milestones", "weight * milestones AS raw_score"
        )
    )
