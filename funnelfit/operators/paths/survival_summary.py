"""Per-group survival curve summary statistics and a log-rank test for group differences.

Only range-partitioned running sums and aggregations are used, so no task holds an entire curve.
"""

from __future__ import annotations

from itertools import combinations
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from funnelfit.functions.sql import sum_exprs, column_map, literal, aliased_columns
from funnelfit.functions.tails import chi_square_p_value
from funnelfit.operators.paths.survival import RiskSets
from funnelfit.plans.running import RunningSums

LOG_RANK_COLUMNS = "channel string, observed bigint, expected double, statistic double, df int, p_value double"

# Allow for floating-point error so that a survival of exactly 0.5 counts as reaching the median.
_MEDIAN_THRESHOLD = literal(0.5 + 1e-10)


def summarise_survival(
    risk_sets: RiskSets, horizon_seconds: int, confidence_level: float = 0.95
) -> DataFrame:
    """Return conversion probability and time-to-conversion statistics for each group with paths.

    ``converted_share`` is the Kaplan-Meier probability of converting by the horizon.
    ``median_wait`` is the earliest time by which half of the paths have converted, or null if that
    never happens. Both have confidence intervals at ``confidence_level``, based on Greenwood's
    variance on the log-log scale. ``mean_wait`` is the restricted mean survival time: waits are
    capped at the horizon, and a curve that ends earlier is extended at its last value.
    """
    if horizon_seconds < 0 or not 0 < confidence_level < 1:
        raise ValueError(
            "the horizon must not be negative, and the level lie between 0 and 1"
        )
    steps = risk_sets.steps().withColumns(
        column_map(
            fall="coalesce(log1p(-conversions / at_risk), 0)",
            spread="coalesce(try_divide(conversions / at_risk, at_risk - conversions), 0)",
            remaining=f"greatest({int(horizon_seconds)}L - wait_seconds, 0)",
        )
    )
    window_cols = ["channel"], ["wait_seconds"]
    curves = RunningSums(
        *window_cols, up_to={"fallen": "fall", "greenwood": "spread"}
    ).by_slices(steps)
    curves = curves.withColumns(
        column_map(
            before="exp(fallen - fall)",
            survival="IF(conversions = at_risk, 0D, exp(fallen))",
        )
    )
    area_above_curve = "remaining * before * conversions / at_risk"
    curves = RunningSums(
        *window_cols, from_on={"saved_later": area_above_curve}
    ).by_slices(curves)

    z_value = NormalDist().inv_cdf((1 + confidence_level) / 2)
    lower, upper = (
        f"pow(survival, exp({literal(z)} * coalesce(try_divide(sqrt(greenwood), -fallen), 0)))"
        for z in (z_value, -z_value)
    )

    def converted_share_expr(curve: str) -> str:
        horizon_filter = f"FILTER (WHERE wait_seconds <= {int(horizon_seconds)}L)"
        return f"1 - coalesce(max_by({curve}, wait_seconds) {horizon_filter}, 1)"

    def median_wait_expr(curve: str) -> str:
        return f"min(IF({curve} <= {_MEDIAN_THRESHOLD}, wait_seconds, NULL))"

    return curves.groupBy("channel").agg(
        *aliased_columns(
            paths="max(at_risk)",
            conversions="sum(conversions)",
            converted_share=converted_share_expr("survival"),
            share_low=converted_share_expr(upper),
            share_high=converted_share_expr(lower),
            median_wait=median_wait_expr("survival"),
            median_low=median_wait_expr(lower),
            median_high=median_wait_expr(upper),
            mean_wait=f"{int(horizon_seconds)}L - sum({area_above_curve})",
            mean_std_error="sqrt(sum(pow(remaining * before - saved_later, 2) * spread))",
        )
    )


def log_rank_test(risk_sets: RiskSets) -> list[dict]:
    """Return a ``LOG_RANK_COLUMNS`` row of observed and expected conversions for each group.

    Expected counts assume that all groups share one survival curve. The test result is repeated on
    every row. A group that is never at risk at the same time as another adds no degree of freedom.
    With zero degrees of freedom, the p-value is null.
    """
    group_ids = range(len(risk_sets.groups))
    pairs = list(combinations(group_ids, 2))
    pooled = column_map(
        at_risk=sum_exprs(f"at_risk{g}" for g in group_ids),
        events=sum_exprs(f"events{g}" for g in group_ids),
    )
    variance_factor = "events * try_divide(at_risk - events, at_risk - 1)"
    terms = [f"events{g}" for g in group_ids] + [
        f"at_risk{g} / at_risk * events" for g in group_ids
    ]
    terms += [
        f"at_risk{g} / at_risk * at_risk{h} / at_risk * {variance_factor}"
        for g, h in pairs
    ]
    event_times_df = risk_sets.table.withColumns(pooled).where("events > 0")
    sums = np.array(
        event_times_df.selectExpr(
            *(f"coalesce(sum({term}), 0)" for term in terms)
        ).first()
    )
    observed, expected, pair_weights = np.split(
        sums, [len(group_ids), 2 * len(group_ids)]
    )

    adjacency = np.zeros((len(group_ids), len(group_ids)))
    for (g, h), weight in zip(pairs, pair_weights):
        adjacency[g, h] = adjacency[h, g] = weight
    # Risk sets only shrink, so overlapping groups form a single connected component. Exactly one
    # of them is linearly dependent on the others and is dropped.
    independent_ids = np.flatnonzero(adjacency.any(axis=1))[1:]
    covariance = (np.diag(adjacency.sum(axis=1)) - adjacency)[
        np.ix_(independent_ids, independent_ids)
    ]
    residuals = (observed - expected)[independent_ids]
    statistic = float(residuals @ np.linalg.solve(covariance, residuals))
    p_value = (
        chi_square_p_value(statistic, len(independent_ids))
        if len(independent_ids)
        else None
    )
    test_result = {
        "statistic": statistic,
        "df": len(independent_ids),
        "p_value": p_value,
    }
    return [
        {
            "channel": group,
            "observed": int(observed_count),
            "expected": float(expected_count),
            **test_result,
        }
        for group, observed_count, expected_count in zip(
            risk_sets.groups, observed, expected
        )
    ]
