"""Attribution based on the unordered set of channels in each path."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    inline_structs,
    literal,
    aliased_columns,
    is_in,
    recode,
    named_struct,
)
from funnelfit.operators.attribution.models import MAIN_CHANNELS
from funnelfit.operators.choice.search import Evaluation, invert, newton, run_optimizer
from funnelfit.operators.paths.sequences import PURCHASE, DateRange, transform_paths
from funnelfit.sources.results import create_result_df

OTHER_GROUP = "Other"

# Bounds the number of channel sets, which doubles with every channel.
MAX_CHANNELS = 12


def channel_group_expr(channel_col: str, channels: Sequence[str]) -> str:
    """Build a SQL expression that keeps ``channels`` and maps all others to ``OTHER_GROUP``."""
    if OTHER_GROUP in channels or len(set(channels)) != len(channels):
        raise ValueError(f"name each channel once, and none of them {OTHER_GROUP}")
    return f"IF({is_in(channel_col, channels)}, {channel_col}, {literal(OTHER_GROUP)})"


def channel_sets(
    sessions_df: DataFrame,
    date_range: DateRange,
    kpi: str = PURCHASE,
    channels: Sequence[str] = MAIN_CHANNELS,
) -> DataFrame:
    """Count ``paths`` and ``conversions`` for each observed channel set.

    ``members`` is a bitmask with one bit for each of ``channels`` and a high bit for all others.
    """
    paths_df = transform_paths(
        sessions_df, date_range, [kpi], lambda df, _: path_members(df, channels)
    )
    return count_channel_sets(paths_df)


def path_members(steps_df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Aggregate one KPI's steps into a ``members`` bitmask and ``converted`` flag per path."""
    if not 0 < len(channels) <= MAX_CHANNELS:
        raise ValueError(f"name 1 to {MAX_CHANNELS} channels; the rest are pooled")
    bit_expr = recode(
        "channel", {name: 1 << i for i, name in enumerate(channels)}, 1 << len(channels)
    )
    agg_cols = aliased_columns(members=f"bit_or({bit_expr})", converted="max(converts)")
    return steps_df.groupBy("id", "path_no").agg(*agg_cols)


def count_channel_sets(paths_df: DataFrame) -> DataFrame:
    """Count paths and conversions per channel set from the output of ``path_members``."""
    return paths_df.groupBy("members").agg(
        *aliased_columns(paths="count(*)", conversions="count_if(converted)")
    )


def shapley_values(
    sets_df: DataFrame, channels: Sequence[str] = MAIN_CHANNELS
) -> DataFrame:
    """Compute each channel's Shapley value for two metrics from the output of ``channel_sets``.

    A coalition covers the paths whose channels are a subset of it. Its value is either the
    conversion rate or the conversion count of those paths.
    """
    groups = [*channels, OTHER_GROUP]
    num_groups = len(groups)
    coalition_values_df = (
        sets_df.selectExpr(
            "*", f"explode(sequence(0, {2**num_groups - 1})) AS coalition"
        )
        .where("members & coalition = members")
        .groupBy("coalition")
        .agg(
            *aliased_columns(
                rate="sum(conversions) / sum(paths)", conversions="sum(conversions)"
            )
        )
    )
    # Coalitions with and without a player share a grouping key and have opposite signs, so their
    # sum is the player's marginal contribution.
    contributions_df = (
        coalition_values_df.selectExpr(
            "*", f"explode(sequence(0, {num_groups - 1})) AS player"
        )
        .selectExpr("*", "2 * getbit(coalition, player) - 1 AS sign")
        .groupBy("player", *aliased_columns(others="coalition & ~shiftleft(1, player)"))
        .agg(
            *aliased_columns(
                rate="sum(sign * rate)", conversions="sum(sign * conversions)"
            )
        )
    )
    weights = ", ".join(
        literal(1 / (num_groups * math.comb(num_groups - 1, k)))
        for k in range(num_groups)
    )

    def shapley_expr(metric: str, player: int) -> str:
        contribution = f"IF(player = {player}, {metric} * array({weights})[bit_count(others)], NULL)"
        return f"coalesce(sum({contribution}), 0D)"

    metrics = ("rate", "conversions")
    agg_exprs = {
        f"{metric}{p}": shapley_expr(metric, p)
        for metric in metrics
        for p in range(num_groups)
    }
    struct_exprs = (
        named_struct(
            channel=literal(group),
            **{f"shapley_{metric}": f"{metric}{p}" for metric in metrics},
        )
        for p, group in enumerate(groups)
    )
    return contributions_df.agg(*aliased_columns(**agg_exprs)).selectExpr(
        inline_structs(struct_exprs)
    )


def fit_conversion_logit(
    sets_df: DataFrame, channels: Sequence[str] = MAIN_CHANNELS
) -> DataFrame:
    """Fit a binary logit of conversion on channel indicators, raising ``FitError`` on failure.

    The counts from ``channel_sets`` are sufficient statistics, so the log is scanned only once.
    """
    members, paths, conversions = (
        np.array(sets_df.collect(), dtype=np.int64).reshape(-1, 3).T
    )
    indicators = {
        group: members >> i & 1 for i, group in enumerate([*channels, OTHER_GROUP])
    }
    terms = {"(intercept)": np.ones_like(members)} | {
        g: x for g, x in indicators.items() if x.any()
    }
    design = np.array(list(terms.values()), dtype=float)
    non_conversions = paths - conversions

    def evaluate(coefficients: np.ndarray) -> Evaluation:
        log_p_success, log_p_failure = (
            -np.logaddexp(0, sign * coefficients @ design) for sign in (-1, 1)
        )
        p_success = np.exp(log_p_success)
        p_failure = np.exp(log_p_failure)
        information = design * (paths * p_success * p_failure) @ design.T
        gradient = design @ (conversions * p_failure - non_conversions * p_success)
        log_likelihood = conversions @ log_p_success + non_conversions @ log_p_failure
        return Evaluation(log_likelihood, paths.sum(), gradient, *[information] * 3)

    optimum = run_optimizer(newton(np.zeros(len(terms))), evaluate)
    std_errors = np.sqrt(np.diag(invert(optimum.sums.information)))
    rows = (
        {
            "term": term,
            "estimate": estimate,
            "std_error": std_error,
            "paths": int(paths @ values),
        }
        for (term, values), estimate, std_error in zip(
            terms.items(), optimum.estimates, std_errors
        )
    )
    schema = "term string, estimate double, std_error double, paths bigint"
    return create_result_df(sets_df.sparkSession, rows, schema)
