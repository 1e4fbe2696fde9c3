"""Survival analysis of time to conversion, with unconverted paths right-censored at the end date.

Paths are first counted by group and duration. Risk sets and survival curves are running sums over
sorted slices of those counts, so no window holds all durations. A Cox model is fitted with repeated
passes over the same counts.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    sum_exprs,
    inline_structs,
    literal,
    microseconds_between,
    aliased_columns,
    named_struct,
)
from funnelfit.operators.choice.search import (
    Evaluation,
    OptimizationResult,
    invert,
    newton,
    run_optimizer,
)
from funnelfit.operators.paths.coalitions import channel_group_expr
from funnelfit.operators.paths.sequences import PURCHASE, DateRange, transform_paths
from funnelfit.plans.passes import CachedBlocks, KeyedVectors
from funnelfit.plans.running import RunningSums
from funnelfit.plans.skew import KeyOps
from funnelfit.plans.staging import materialize

HAZARD_COLUMNS = "channel string, hazard_ratio double, std_error double"

# Efron's method has one term per conversion. Tied terms are split into chunks of this size.
TIED_TERMS = 1024

_TERMS_PER_TASK = 2**22
_RUNS_PER_BLOCK = 256


def path_durations(
    sessions: DataFrame, dates: DateRange, channels: Sequence[str], kpi: str = PURCHASE
) -> DataFrame:
    """Return each path's first ``channel``, duration (``wait_seconds``) and ``converted`` flag.

    Channels not listed in ``channels`` are pooled. A path without a conversion is censored at the
    end of the date range.
    """
    censor_time = datetime.datetime.combine(
        dates.last, datetime.time()
    ) + datetime.timedelta(days=1)
    duration_micros = microseconds_between(
        "min(ts)", f"IF(max(converts), max(ts), {literal(censor_time)})"
    )
    aggregations = aliased_columns(
        channel=channel_group_expr("min_by(channel, position)", channels),
        wait_seconds=f"{duration_micros} DIV 1000000",
        converted="max(converts)",
    )

    def aggregate_paths(steps: DataFrame, _: KeyOps) -> DataFrame:
        return steps.groupBy("id", "path_no").agg(*aggregations)

    return transform_paths(sessions, dates, [kpi], aggregate_paths)


class RiskSets:
    """Per-group counts of at-risk, converting and ending paths at each distinct duration.

    ``table`` has ``at_risk``, ``events`` and ``ending`` columns suffixed by index in ``groups``.
    """

    def __init__(self, durations: DataFrame, groups: Sequence[str]):
        self.groups, count_exprs = list(groups), {}
        for g, group in enumerate(groups):
            count_exprs[f"ending{g}"] = f"count_if(channel = {literal(group)})"
            count_exprs[f"events{g}"] = (
                f"count_if(channel = {literal(group)} AND converted)"
            )
        at_risk = {f"at_risk{g}": f"ending{g}" for g in range(len(groups))}
        counts = durations.groupBy("wait_seconds").agg(*aliased_columns(**count_exprs))
        running_sums = RunningSums([], ["wait_seconds"], from_on=at_risk)
        self.table = materialize(running_sums.by_slices(counts), "risk-sets")

    def steps(self) -> DataFrame:
        """Return one row per group and duration at which a path converts or is censored."""
        unpivot_expr = inline_structs(
            named_struct(
                channel=literal(group),
                wait_seconds="wait_seconds",
                at_risk=f"at_risk{g}",
                conversions=f"events{g}",
                censored=f"ending{g} - events{g}",
            )
            for g, group in enumerate(self.groups)
        )
        return self.table.selectExpr(unpivot_expr).where("conversions + censored > 0")

    def curves(self) -> DataFrame:
        """Return ``steps`` with each group's Kaplan-Meier ``survival`` estimate."""
        log_survival = {"log_survival": "log1p(-conversions / at_risk)"}
        return (
            RunningSums(["channel"], ["wait_seconds"], log_survival)
            .by_slices(self.steps())
            .selectExpr(
                "*", "IF(conversions = at_risk, 0D, exp(log_survival)) AS survival"
            )
            .drop("log_survival")
        )

    def hazard_ratios(self, base: str) -> list[dict]:
        """Fit a Cox model with Efron's tie correction and return rows matching ``HAZARD_COLUMNS``.

        Groups without a conversion are excluded from the fit and get null estimates. If ``base``
        has no conversions, all estimates are null. The standard error is for the log hazard ratio.
        Raises ``FitError`` if the fit fails.
        """
        rows = [{"channel": group} for group in self.groups]
        base_idx = self.groups.index(base)
        event_counts = self.table.selectExpr(
            *(f"sum(events{g})" for g in range(len(rows)))
        ).first()
        if not event_counts[base_idx]:
            return rows
        rows[base_idx]["hazard_ratio"] = 1.0
        if other_indices := [
            g for g, count in enumerate(event_counts) if count and g != base_idx
        ]:
            result = self._fit([base_idx, *other_indices], sum(event_counts))
            std_errors = np.sqrt(np.diag(invert(result.sums.information)))
            for g, ratio, std_error in zip(
                other_indices, np.exp(result.estimates), std_errors
            ):
                rows[g] |= {"hazard_ratio": ratio, "std_error": std_error}
        return rows

    def _fit(self, group_indices: Sequence[int], n_terms: int) -> OptimizationResult:
        """Maximize the partial likelihood by Newton's method, splitting large ties across tasks."""
        n_tasks = 1 + n_terms // _TERMS_PER_TASK
        at_risk_cols, event_cols = (
            [f"{name}{g}" for g in group_indices] for name in ("at_risk", "events")
        )
        chunks = (
            self.table.selectExpr("*", f"{sum_exprs(event_cols)} AS ties")
            .where("ties > 0")
            .selectExpr("*", f"explode(sequence(0L, ties - 1, {TIED_TERMS}L)) AS first")
            .repartition(n_tasks, "wait_seconds", "first")
            .selectExpr(
                "first",
                f"least({TIED_TERMS}, ties - first) AS size",
                *at_risk_cols,
                *event_cols,
            )
        )
        blocks = CachedBlocks(chunks, _as_matrix, n_tasks, _RUNS_PER_BLOCK)

        def evaluate(point: np.ndarray) -> Evaluation:
            def evaluate_partition(matrices: Iterator[np.ndarray]) -> KeyedVectors:
                return (
                    (0, _evaluate_efron(matrix, point).flat()) for matrix in matrices
                )

            return Evaluation.from_flat(blocks.total(evaluate_partition)[0], len(point))

        try:
            return run_optimizer(newton(np.zeros(len(group_indices) - 1)), evaluate)
        finally:
            blocks.release()


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([column.to_numpy() for column in batch.columns])


def _evaluate_efron(chunks: np.ndarray, point: np.ndarray) -> Evaluation:
    """Evaluate Efron's partial log-likelihood and its derivatives over chunks of tied terms.

    In term k of d tied conversions, a fraction k/d of each tied path is removed from the risk set.
    """
    (offsets, sizes), counts = chunks[:2], chunks[2:].repeat(chunks[1], axis=1)
    at_risk, events = np.split(counts, 2)
    tie_idx = np.arange(sizes.sum()) + (offsets - np.cumsum(sizes) + sizes).repeat(
        sizes
    )
    observed = events / events.sum(axis=0)
    coefficients = np.append(0.0, point)
    with np.errstate(all="ignore"):
        hazards = (at_risk - tie_idx * observed) * np.exp(coefficients)[:, None]
        shares = hazards / (totals := hazards.sum(axis=0))
    log_likelihood = coefficients @ observed.sum(axis=1) - np.log(totals).sum()
    information = (np.diag(shares.sum(axis=1)) - shares @ shares.T)[1:, 1:]
    residuals = (observed - shares)[1:]
    outer_product = residuals @ residuals.T
    return Evaluation(
        log_likelihood,
        len(tie_idx),
        residuals.sum(axis=1),
        information,
        outer_product,
        outer_product,
    )
