"""Batch jobs that write attribution reports from a session log."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from funnelfit.functions.sql import literal
from funnelfit.operators.attribution.models import MAIN_CHANNELS
from funnelfit.operators.attribution.reports import compare_models
from funnelfit.operators.paths.comparison import compare_path_models, grouped_steps
from funnelfit.operators.paths.sequences import KPIS, DateRange, conversion_rates
from funnelfit.plans.concurrency import run_concurrently
from funnelfit.sources.store import StoredTable
from funnelfit.sources.tables import USER_FUNNEL, WEB_SESSIONS


def report_attribution(
    spark: SparkSession, sessions: str, funnel: str, output: str, mode: str = "residual"
) -> DataFrame:
    """Compare the Linear, Full Path, W and U models and write the heuristic_models table."""
    input_dfs = run_concurrently(
        spark,
        lambda: WEB_SESSIONS.read_checked(spark, sessions),
        lambda: USER_FUNNEL.read_checked(spark, funnel),
    )
    report_df = compare_models(*input_dfs, mode=mode)
    return StoredTable(spark, f"{output}/heuristic_models").replace(report_df).read()


def report_path_rates(
    spark: SparkSession,
    sessions: str,
    output: str,
    first_day: datetime.date,
    last_day: datetime.date,
    kpis: Sequence[str] = KPIS,
) -> DataFrame:
    """Write the conversion rate of every channel sequence in a date range to path_rates."""
    sessions_df = WEB_SESSIONS.read_checked(spark, sessions)
    rates_df = conversion_rates(sessions_df, DateRange(first_day, last_day), kpis)
    return StoredTable(spark, f"{output}/path_rates").replace(rates_df).read()


def report_path_credit(
    spark: SparkSession,
    sessions: str,
    output: str,
    first_day: datetime.date,
    last_day: datetime.date,
    kpis: Sequence[str] = KPIS,
    channels: Sequence[str] = MAIN_CHANNELS,
) -> DataFrame:
    """Write first-touch, last-touch, linear, Markov and Shapley credit per KPI to path_credit.

    The session log is read and sorted once. The result is saved to paths, partitioned by kpi.
    """
    sessions_df = WEB_SESSIONS.read_checked(spark, sessions)
    steps_df = grouped_steps(
        sessions_df, DateRange(first_day, last_day), kpis, channels
    )
    steps_df = (
        StoredTable(spark, f"{output}/paths")
        .replace(steps_df, partition_by=["kpi"])
        .read()
    )

    def compute_credit(kpi: str) -> DataFrame:
        comparison_df = compare_path_models(
            steps_df.where(f"kpi = {literal(kpi)}"), channels
        )
        return comparison_df.selectExpr(f"{literal(kpi)} AS kpi", "*")

    credit_df = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(compute_credit, kpi) for kpi in kpis)),
    )
    return StoredTable(spark, f"{output}/path_credit").replace(credit_df).read()
