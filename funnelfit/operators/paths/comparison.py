"""Compare rule-based and data-driven attribution models on the same paths of grouped channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelfit.functions.sql import inline_structs, column_map, literal, named_struct
from funnelfit.operators.paths import coalitions, markov, sequences
from funnelfit.plans.staging import materialize


def grouped_steps(
    sessions_df: DataFrame,
    date_range: sequences.DateRange,
    kpis: Sequence[str],
    channels: Sequence[str],
) -> DataFrame:
    """Build each KPI's paths, one row per session, with unlisted channels grouped as ``Other``."""
    column = "current_session_channel"
    grouped_df = sessions_df.withColumns(
        column_map(**{column: coalitions.channel_group_expr(column, channels)})
    )
    return sequences.transform_paths(grouped_df, date_range, kpis, lambda df, _: df)


def compare_path_models(steps_df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Compute each group's credit and share under five models from one KPI's ``grouped_steps``.

    Every model attributes all conversions. The share is null if there are no conversions.
    """
    sets_df = materialize(
        coalitions.count_channel_sets(coalitions.path_members(steps_df, channels)),
        "channel-sets",
    )
    num_paths, num_conversions = (
        n or 0 for n in sets_df.groupBy().sum("paths", "conversions").first()
    )
    credit_exprs = {
        "first_touch": "first_touch",
        "last_touch": "last_touch",
        "linear": "linear_credit",
        "markov": "attributed_conversions",
        "shapley": f"shapley_rate * {num_paths}",
    }
    unpivot_expr = inline_structs(
        named_struct(
            model=literal(model),
            channel="channel",
            attributed_conversions=f"nvl({expr}, 0D)",
        )
        for model, expr in credit_exprs.items()
    )
    return (
        coalitions.shapley_values(sets_df, channels)
        .join(
            sequences.touch_credit(sequences.path_touches(steps_df)), "channel", "left"
        )
        .join(
            markov.removal_attribution(markov.count_step_transitions(steps_df)),
            "channel",
            "left",
        )
        .selectExpr(unpivot_expr)
        .selectExpr(
            "*",
            f"try_divide(attributed_conversions, {num_conversions}) AS total_scored",
        )
    )
