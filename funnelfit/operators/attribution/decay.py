"""Time-decay attribution: each conversion credits the preceding sessions, weighted by recency.

Sessions and conversions are many-to-many, so joining them would be quadratic in a user's session
count. Instead, time is bucketed into periods the length of the lookback window. Each session is
emitted in its own period and replicated (``echo = 1``) at the same offset (``phase``) in the next.
A conversion's touchpoints are then the original rows up to it and the replicas from it onwards, so
running sums give both its total weight and each session's credit. Exponents reset in every period,
which prevents overflow regardless of the log's time range.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    inline_structs,
    literal,
    microseconds_between,
    aliased_columns,
    quote_identifier,
    named_struct,
)
from funnelfit.operators.attribution.journeys import select_touchpoints
from funnelfit.plans.running import RunningSums
from funnelfit.plans.skew import KeyOps, apply_by_key

_MICROSECOND = datetime.timedelta(microseconds=1)
_MAX_HALF_LIVES = 500


def time_decay_credit(
    sessions: DataFrame,
    half_life: datetime.timedelta = datetime.timedelta(days=7),
    lookback: datetime.timedelta = datetime.timedelta(days=30),
    kpi: str = "purchase",
) -> DataFrame:
    """Return ``session_id``, ``id``, ``channel``, ``conversions`` and ``credit`` per touchpoint.

    A conversion's touchpoints are the converting session and the user's earlier sessions at most
    ``lookback`` before it. They share one unit of credit, with weights that halve every
    ``half_life``.
    """
    period_us = lookback // _MICROSECOND
    half_life_us = half_life // _MICROSECOND
    if not 0 < period_us <= _MAX_HALF_LIVES * half_life_us:
        raise ValueError(
            f"the look-back must be positive and at most {_MAX_HALF_LIVES} half-lives"
        )
    epoch_us = microseconds_between(literal(datetime.datetime(1970, 1, 1)), "ts")
    replicate_expr = inline_structs(
        named_struct(
            period=f"time - phase + {shift * period_us}",
            echo=str(shift),
            weight=f"pow(2, (phase - {shift * period_us}) / {half_life_us})",
            converts="false" if shift else "flagged",
        )
        for shift in (0, 1)
    )

    def build_running_sums(
        prefix_sums: dict[str, str], suffix_sums: dict[str, str]
    ) -> RunningSums:
        return RunningSums(
            ["period"], ["phase", "echo", "session_id"], prefix_sums, suffix_sums
        )

    def compute_credit(df: DataFrame, key_ops: KeyOps) -> DataFrame:
        df = (
            df.distinct()
            .selectExpr(
                "*", f"{epoch_us} AS time", f"pmod({epoch_us}, {period_us}) AS phase"
            )
            .selectExpr("session_id", "id", "channel", "phase", replicate_expr)
        )
        weight_sums = build_running_sums(
            {"recent": "weight * (1 - echo)"}, {"older": "weight * echo"}
        )
        df = key_ops.with_running(df, weight_sums)
        normalizer = "IF(converts, 1 / (recent + older), 0D)"
        count = "bigint(converts)"
        credit_sums = build_running_sums(
            {"units_to": normalizer, "n_to": count},
            {"units_on": normalizer, "n_on": count},
        )
        return (
            key_ops.with_running(df, credit_sums)
            .selectExpr("*", "IF(echo = 1, n_to, n_on) AS conversions")
            .where("conversions > 0")
            .groupBy("session_id", "id", "channel")
            .agg(
                *aliased_columns(
                    conversions="sum(conversions)",
                    credit="sum(weight * IF(echo = 1, units_to, units_on))",
                )
            )
        )

    return apply_by_key(
        select_touchpoints(
            sessions, f"{quote_identifier('kpi_' + kpi)} <=> 1 AS flagged"
        ),
        "id",
        compute_credit,
    )
