"""P-values of test statistics."""

from __future__ import annotations

import math

import numpy as np

SMALLEST_P_VALUE = 1e-16


def normal_p_value(z_value: float) -> float:
    """Return the two-sided standard normal p-value."""
    return max(math.erfc(abs(z_value) / math.sqrt(2)), SMALLEST_P_VALUE)


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail chi-square p-value, a finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
    tail = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    if dof % 2:
        tail += math.erfc(math.sqrt(half_stat))
    return min(max(tail, SMALLEST_P_VALUE), 1.0)


def sign_test_p_value(wins: int, losses: int) -> float:
    """Return the two-sided exact binomial p-value for a success probability of 0.5.

    Terms decrease from the first, and those beyond twelve standard deviations are negligible.
    """
    min_count = min(wins, losses)
    trials = wins + losses
    log_binom_coef = (
        math.lgamma(trials + 1)
        - math.lgamma(min_count + 1)
        - math.lgamma(trials - min_count + 1)
    )
    counts = np.arange(min_count, max(0, min_count - 6 * math.isqrt(trials) - 10), -1)
    term_ratio_sum = 1 + np.cumprod(counts / (trials - counts + 1)).sum()
    tail = math.exp(log_binom_coef - trials * math.log(2)) * float(term_ratio_sum)
    return min(max(2 * tail, SMALLEST_P_VALUE), 1.0)
