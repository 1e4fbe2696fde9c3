"""Exact Shapley values for any number of touchpoints, without enumerating their subsets.

The value of a coalition of touchpoints is the number of paths it fully contains. This game is a
sum of unanimity games, one per path, whose Shapley value splits the path equally among its distinct
touchpoints (Harsanyi, 1963). Only coalitions observed in the data therefore need to be computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelfit.functions.sql import aliased_columns
from funnelfit.operators.paths.sequences import PURCHASE, DateRange, transform_paths
from funnelfit.plans.skew import KeyOps


def shapley_credit(
    sessions: DataFrame,
    date_range: DateRange,
    touchpoint_cols: Sequence[str] = ("channel", "page"),
    kpi: str = PURCHASE,
) -> DataFrame:
    """Compute path and conversion Shapley values for each combination of ``touchpoint_cols`` values.

    ``shapley_paths`` sums to the total number of paths and ``shapley_conversions`` to the number of
    converted paths. ``conversion_rate`` is their ratio.
    """

    def get_path_touchpoints(steps: DataFrame, key_ops: KeyOps) -> DataFrame:
        touchpoints = steps.groupBy("id", "path_no", "traits").agg(
            *aliased_columns(closes="max(converts)")
        )
        return key_ops.with_group_totals(
            touchpoints, "path_no", size="count(*)", converted="max(closes)"
        )

    shapley_aggs = aliased_columns(
        shapley_paths="sum(1 / size)", shapley_conversions="sum(int(converted) / size)"
    )
    return (
        transform_paths(
            sessions, date_range, [kpi], get_path_touchpoints, touchpoint_cols
        )
        .groupBy(
            *aliased_columns(
                **{name: f"traits[{i}]" for i, name in enumerate(touchpoint_cols)}
            )
        )
        .agg(*shapley_aggs)
        .selectExpr("*", "shapley_conversions / shapley_paths AS conversion_rate")
    )
