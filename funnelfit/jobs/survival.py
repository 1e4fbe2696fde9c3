"""Compute survival curves and hazard ratios per first-touch channel from a session log."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelfit.operators.attribution.models import MAIN_CHANNELS
from funnelfit.operators.paths.coalitions import OTHER_GROUP
from funnelfit.operators.paths.sequences import PURCHASE, DateRange
from funnelfit.operators.paths.survival import HAZARD_COLUMNS, RiskSets, path_durations
from funnelfit.plans.concurrency import run_concurrently
from funnelfit.sources.results import create_result_df
from funnelfit.sources.store import StoredTable
from funnelfit.sources.tables import WEB_SESSIONS, InputError


def survival_study(
    spark: SparkSession,
    sessions: str,
    output: str,
    first_day: datetime.date,
    last_day: datetime.date,
    kpi: str = PURCHASE,
    channels: Sequence[str] = MAIN_CHANNELS,
    base: str = "Direct",
) -> DataFrame:
    """Compare time to conversion for each first-touch channel against the base channel.

    The job writes waits, curves and hazard_ratios, and returns the last two joined. If the Cox
    likelihood has no maximum, it raises FitError and overwrites neither of those two tables.
    """
    if base not in (groups := [*channels, OTHER_GROUP]):
        raise InputError(f"the base {base} is not one of the channels")
    sessions_df = WEB_SESSIONS.read_checked(spark, sessions)
    durations_df = path_durations(
        sessions_df, DateRange(first_day, last_day), channels, kpi
    )
    risk_sets = RiskSets(
        StoredTable(spark, f"{output}/waits").replace(durations_df).read(), groups
    )
    hazard_ratios, curves_df = run_concurrently(
        spark, lambda: risk_sets.hazard_ratios(base), risk_sets.curves
    )

    hazard_ratios = create_result_df(spark, hazard_ratios, HAZARD_COLUMNS)
    StoredTable(spark, f"{output}/hazard_ratios").replace(hazard_ratios.coalesce(1))
    curves_df = StoredTable(spark, f"{output}/curves").replace(curves_df).read()
    return curves_df.join(F.broadcast(hazard_ratios), "channel")
