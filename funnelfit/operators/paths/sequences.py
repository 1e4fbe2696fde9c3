"""Split user sessions into conversion paths and aggregate those paths."""

from __future__ import annotations

import datetime
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    inline_structs,
    column_map,
    literal,
    aliased_columns,
    fill_null_label,
    quote_identifier,
    named_struct,
)
from funnelfit.operators.attribution.journeys import JOURNEY_ORDER, select_touchpoints
from funnelfit.operators.frames import require_distinct_names
from funnelfit.plans.skew import SKETCH_MERGER, KeyOps, apply_by_key

STEP_SEPARATOR = " > "
PURCHASE = "purchase"
KPIS = ("signup", PURCHASE)

# SQL expressions for session traits that do not match an input column name.
DERIVED_TRAITS = {
    "channel": "current_session_channel",
    "page": "substring_index(landing_page, '?', 1)",
}


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` through ``last``."""

    first: datetime.date
    last: datetime.date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the range from {self.first} to {self.last} is empty")

    def sessions_of(self, sessions: DataFrame) -> DataFrame:
        """Filter sessions to this range with a predicate that can be pushed down to the scan."""
        end = self.last + datetime.timedelta(days=1)
        return sessions.where(
            f"session_timestamp >= TIMESTAMP_NTZ'{self.first}'"
            f" AND session_timestamp < TIMESTAMP_NTZ'{end}'"
        )


def _conversion_predicate(kpi: str) -> str:
    return f"{quote_identifier('kpi_' + kpi)} <=> 1"


def ordered_sessions(
    sessions: DataFrame, dates: DateRange, kpis: Sequence[str] = KPIS
) -> DataFrame:
    """Return sessions in ``dates`` in journey order, numbered per user, with a 0/1 flag per KPI."""
    flags = {
        quote_identifier(f"kpi_{kpi}"): f"int({_conversion_predicate(kpi)})"
        for kpi in kpis
    }
    touchpoints = select_touchpoints(
        dates.sessions_of(sessions),
        *(f"{sql} AS {name}" for name, sql in flags.items()),
    )

    def number_sessions(df: DataFrame, users: KeyOps) -> DataFrame:
        return users.in_order(df, JOURNEY_ORDER, {}, {})

    return (
        apply_by_key(touchpoints, "id", number_sessions)
        .selectExpr(
            "id",
            "session_id",
            "ts AS session_timestamp",
            "channel AS session_medium",
            "position AS session_order",
            *flags,
        )
        .orderBy("id", "session_order")
    )


def transform_paths(
    sessions: DataFrame,
    dates: DateRange,
    kpis: Sequence[str],
    transform: Callable[[DataFrame, KeyOps], DataFrame],
    traits: Sequence[str] = (),
) -> DataFrame:
    """Split deduplicated sessions in ``dates`` into paths per KPI and apply a per-user transform.

    ``transform`` receives one row per session and ``kpi`` with ``id``, ``ts``, ``channel``, the
    user's ``next_channel``, the ``position`` among their sessions, ``path_no`` and a ``converts``
    flag. Each KPI is read from the column ``kpi_<name>``. All KPIs share one shuffle and sort.
    Any ``traits`` (derived traits or input columns) are passed in a ``traits`` string array column.
    """
    flags = (
        f"{_conversion_predicate(kpi)} AS converts{k}" for k, kpi in enumerate(kpis)
    )
    labels = [
        fill_null_label(f"string({DERIVED_TRAITS.get(name, quote_identifier(name))})")
        for name in traits
    ]
    trait_cols = {"traits": f"array({', '.join(labels)}) AS traits"} if traits else {}
    touchpoints = select_touchpoints(
        dates.sessions_of(sessions), *flags, *trait_cols.values()
    )
    touchpoints = touchpoints.withColumns(
        column_map(channel=fill_null_label("channel"))
    )
    running_counts = {f"cuts{k}": f"converts{k}" for k in range(len(kpis))}
    unpivot_expr = inline_structs(
        named_struct(kpi=literal(kpi), path_no=f"cuts{k} + 1", converts=f"converts{k}")
        for k, kpi in enumerate(kpis)
    )

    def split_and_transform(df: DataFrame, users: KeyOps) -> DataFrame:
        numbered = users.in_order(
            df, JOURNEY_ORDER, running_counts, {"next_channel": "channel"}
        )
        columns = "id", "ts", "channel", "next_channel", "position", *trait_cols
        return transform(numbered.selectExpr(*columns, unpivot_expr), users)

    return apply_by_key(touchpoints, "id", split_and_transform)


def _build_channel_sequences(steps: DataFrame, users: KeyOps) -> DataFrame:
    df = steps.selectExpr(
        "id",
        "kpi",
        "path_no",
        "position",
        "channel AS channel_sequence",
        "1L AS sessions",
        "ts AS started_at",
        "ts AS ended_at",
        "converts AS converted",
    )
    aggregations = {
        "sessions": "sum",
        "started_at": "min",
        "ended_at": "max",
        "converted": "max",
    }
    keys = ["id", "kpi", "path_no"]
    return users.concatenate(
        df, keys, "channel_sequence", STEP_SEPARATOR, **aggregations
    )


def conversion_paths(
    sessions: DataFrame, dates: DateRange, kpi: str = PURCHASE
) -> DataFrame:
    """Return one row per user and path with its ``channel_sequence``, length, times and outcome."""
    return transform_paths(sessions, dates, [kpi], _build_channel_sequences).drop("kpi")


def converted_paths(
    sessions: DataFrame, dates: DateRange, kpi: str = PURCHASE
) -> DataFrame:
    """Return only the ``conversion_paths`` that convert.

    Non-converting paths, often the longest, are filtered out before sequences are built.
    """

    def build_converted_sequences(steps: DataFrame, users: KeyOps) -> DataFrame:
        steps = users.with_totals(steps, last_cut="max(IF(converts, position, NULL))")
        return _build_channel_sequences(steps.where("position <= last_cut"), users)

    return transform_paths(sessions, dates, [kpi], build_converted_sequences).drop(
        "kpi"
    )


def sessions_as_offers(
    sessions: DataFrame, dates: DateRange, traits: Sequence[str], kpi: str = PURCHASE
) -> DataFrame:
    """Build a long-format choice table with one ``situation_id`` per converted multi-session path.

    Each session is an alternative with its ``position`` and ``traits``, and the last is ``chosen``.
    """

    def filter_eligible_paths(steps: DataFrame, users: KeyOps) -> DataFrame:
        steps = steps.select("id", "path_no", "position", "converts", "traits")
        steps = users.with_group_totals(
            steps, "path_no", size="count(*)", won="max(converts)"
        )
        return steps.where("won AND size > 1")

    columns = {
        "situation_id": "id || ':' || path_no",
        "position": "position",
        "chosen": "converts",
    }
    require_distinct_names([*columns, *traits])
    columns |= {name: f"traits[{i}]" for i, name in enumerate(traits)}
    return transform_paths(
        sessions, dates, [kpi], filter_eligible_paths, traits
    ).select(aliased_columns(**columns))


def conversion_rates(
    sessions: DataFrame, dates: DateRange, kpis: Sequence[str] = KPIS
) -> DataFrame:
    """Compute path, conversion and user counts and conversion rate per KPI and channel sequence."""

    def count_paths_per_user(steps: DataFrame, users: KeyOps) -> DataFrame:
        return (
            _build_channel_sequences(steps, users)
            .groupBy("id", "kpi", "channel_sequence")
            .agg(*aliased_columns(paths="count(*)", conversions="count_if(converted)"))
        )

    return (
        transform_paths(sessions, dates, kpis, count_paths_per_user)
        .groupBy("kpi", "channel_sequence")
        .agg(
            *aliased_columns(
                paths="sum(paths)", conversions="sum(conversions)", users="count(*)"
            )
        )
        .selectExpr("*", "conversions / paths AS conversion_rate")
    )


def frequent_sequences(
    paths: DataFrame, support: float = 0.004, error: float = 0.001
) -> DataFrame:
    """Find channel sequences that account for at least a ``support`` fraction of conversions.

    Uses a frequent-items sketch to avoid shuffling all sequences. The approximation error in both
    the counts and the threshold is less than ``error`` times the total number of conversions.
    """
    if not 0 < error < support <= 1:
        raise ValueError("the error must be positive and below the support")
    sketch_size = math.ceil(4 / error)
    top_k = math.ceil(1 / (support - error))
    # The final merge keeps a grouping key because Spark fails to combine an empty set of sketches.
    sketch_expr = f"approx_top_k_accumulate(channel_sequence, {sketch_size})"
    return (
        paths.where("converted")
        .selectExpr("*", SKETCH_MERGER)
        .groupBy("converted", "merger")
        .agg(*aliased_columns(sketch=sketch_expr, paths="count(*)"))
        .groupBy("converted")
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_combine(sketch, {sketch_size})",
                paths="sum(paths)",
            )
        )
        .selectExpr(
            "paths", f"inline(approx_top_k_estimate(sketch, {min(top_k, sketch_size)}))"
        )
        .where(f"count >= {literal(support)} * paths")
        .selectExpr("item AS channel_sequence", "count AS conversions")
    )


def per_conversion_attribution(
    sessions: DataFrame, dates: DateRange, kpi: str = PURCHASE
) -> DataFrame:
    """Compute first-touch, last-touch, assist and linear credit per channel for all conversions."""
    return touch_credit(
        transform_paths(sessions, dates, [kpi], lambda steps, _: path_touches(steps))
    )


def path_touches(steps: DataFrame) -> DataFrame:
    """Summarize touchpoints per converted path and channel, given the steps for a single KPI."""
    path_window = "OVER (PARTITION BY id, path_no)"
    return (
        steps.groupBy("id", "path_no", "channel")
        .agg(
            *aliased_columns(
                sessions="count(*)", entered="min(position)", closes="max(converts)"
            )
        )
        .selectExpr(
            "channel",
            "sessions",
            "closes",
            f"entered = min(entered) {path_window} AS opens",
            f"sum(sessions) {path_window} AS length",
            f"max(closes) {path_window} AS converted",
        )
        .where("converted")
    )


def touch_credit(touches: DataFrame) -> DataFrame:
    """Aggregate the output of ``path_touches`` into attribution credit per channel."""
    credit_cols = aliased_columns(
        first_touch="count_if(opens)",
        last_touch="count_if(closes)",
        assisted="count_if(sessions > 1 OR NOT closes)",
        linear_credit="sum(sessions / length)",
    )
    return touches.groupBy("channel").agg(*credit_cols)
