"""Vuong and Clarke tests for comparing non-nested models.

Both tests use per-case log-likelihood differences, minus a BIC penalty for extra parameters.
Vuong (1989) tests whether their mean is 0, and Clarke (2007) whether their median is 0. Each task
returns only a few aggregates of the differences.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np

from funnelfit.functions.tails import normal_p_value, sign_test_p_value
from funnelfit.operators.choice.blocks import Block
from funnelfit.operators.choice.fitting import CachedCases
from funnelfit.operators.choice.likelihood import case_log_likelihoods
from funnelfit.operators.choice.model import FittedModel

CRITICAL_Z = 1.96

_ROUNDING = 1e-12


def non_nested_test(
    cases: CachedCases, first: FittedModel, second: FittedModel
) -> dict:
    """Compare two plain or nested logits that were both fitted on ``cases``.

    A positive ``vuong_z`` favours the first model; it is None if the differences have no variance.
    ``first_wins`` and ``second_wins`` count the cases that favour each model. ``preferred`` is
    ``first``, ``second`` or ``neither``, according to Vuong's test at the 5% significance level.
    """
    if not first.cases == second.cases == cases.census:
        raise ValueError("models fitted on different cases cannot be compared")
    n = cases.census.situations
    penalty = (len(first.spec.terms) - len(second.spec.terms)) * math.log(n) / (2 * n)
    # The mean is known from the fitted log-likelihoods, so centring needs no second pass.
    mean_diff = (first.log_likelihood - second.log_likelihood) / n - penalty
    moments = cases.sums(
        {"moments": partial(_moments, first, second, penalty, mean_diff)}
    )["moments"]
    total, sum_squares, wins, losses = moments.tolist()
    std_dev = math.sqrt(max(sum_squares / n - (total / n) ** 2, 0))
    z_value = (
        (total + n * mean_diff) / (math.sqrt(n) * std_dev)
        if std_dev > _ROUNDING
        else None
    )
    preferred = "neither"
    if abs(z_value or 0) > CRITICAL_Z:
        preferred = "first" if z_value > 0 else "second"
    return {
        "situations": n,
        "vuong_z": z_value,
        "vuong_p_value": None if z_value is None else normal_p_value(z_value),
        "first_wins": int(wins),
        "second_wins": int(losses),
        "clarke_p_value": sign_test_p_value(int(wins), int(losses)),
        "preferred": preferred,
    }


def _moments(
    first: FittedModel, second: FittedModel, charge: float, centre: float, block: Block
) -> np.ndarray:
    diffs = (
        case_log_likelihoods(first, block)
        - case_log_likelihoods(second, block)
        - charge
    )
    return np.sum([diffs - centre, (diffs - centre) ** 2, diffs > 0, diffs < 0], axis=1)
