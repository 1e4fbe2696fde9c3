"""A logit model for a catalogue of any size, with alternatives inferred from the data.

An offer has one item of each kind, such as its page and its channel. Its utility is the sum of
those items' constants plus a slope times each numeric attribute, such as price. Choice sets vary in
size and are stored in long format, with no column per alternative. A ridge penalty on the constants
replaces a reference alternative and keeps the constants of rare items finite.

The optimizer is L-BFGS with a fixed diagonal preconditioner. Every iterate is therefore a linear
combination of past gradients, so only their inner products are needed and the vectors themselves
can stay in a table (Chen, Wang and Zhou, 2014, "Large-scale L-BFGS using MapReduce").
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    all_finite,
    literal,
    aliased_columns,
    fill_null_label,
    quote_identifier,
    recode,
)
from funnelfit.operators.choice.catalogue_passes import (
    BroadcastConstants,
    JoinedConstants,
    item_key_expr,
)
from funnelfit.operators.choice.catalogue_slopes import (
    CHOICES_PER_UNIT,
    PassResult,
    Slopes,
    curvature_at_zero,
    separation_error,
)
from funnelfit.operators.choice.search import FitError
from funnelfit.plans.skew import KeyOps, apply_by_key, heavy_rows
from funnelfit.plans.staging import materialize

MOST_BROADCAST_ITEMS = 2**20
MOST_COLLECTED_PIECES = 4096
MOST_PASSES = 1000
REMEMBERED_GRADIENTS = 40

_SUMMATION_NOISE = 1e-12
# Perturbation size, as the shift in a typical utility, and a perturbed fit's relative tolerance.
_TILT, _TILT_LEFT = 1e-5, 1e-4


@dataclass(frozen=True)
class CatalogueModel:
    """A fitted catalogue logit model.

    ``items`` has one row per ``kind`` and ``item``, with its ``constant`` and its ``offers``,
    ``choices`` and ``predicted_choices`` counts. The log-likelihood excludes the penalty.
    ``slopes`` and ``std_errors`` are keyed by attribute.
    """

    items: DataFrame
    penalty: float
    log_likelihood: float
    situations: int
    slopes: Mapping[str, float]
    std_errors: Mapping[str, float]


def fit_catalogue(
    offers: DataFrame,
    kinds: Sequence[str],
    penalty: float = 1.0,
    situation: str = "situation_id",
    chosen: str = "chosen",
    tolerance: float = 1e-8,
    attributes: Sequence[str] = (),
) -> CatalogueModel:
    """Maximise the log-likelihood minus ``penalty`` times half the sum of the squared constants.

    Every row of ``offers`` counts as an offer, including duplicates. ``kinds`` names the item
    columns, where null is treated as an item, and ``attributes`` names the numeric columns. Only
    situations with exactly one choice, at least two offers and all-finite attributes are used.

    The fit converges when each item's gradient (observed minus predicted choices, minus the penalty
    gradient) is within ``tolerance`` per thousand choices of 0, and each attribute's sum is matched
    to the same tolerance. Raises ``FitError`` if it does not converge, or if the attributes are
    collinear or separate the choices. Standard errors account for estimating the constants.

    The penalty shrinks the constants of rarely offered items, so a slope absorbs some of the item
    effect that correlates with its attribute. For example, price sensitivity is underestimated
    when better items cost more.
    """
    if not kinds or not penalty > 0:
        raise ValueError(
            "a catalogue needs one or more kinds of item, and a positive penalty"
        )
    distinct_offers = materialize(
        _cells(offers, kinds, attributes, situation, chosen), "catalogue-cells"
    )
    item_stats = materialize(_items(distinct_offers, penalty), "catalogue-items")
    totals = item_stats.selectExpr(
        "count(*)", "sum(choices)", "sum(long_pieces)"
    ).first()
    n_items, n_situations, n_chunks = totals[0], *(
        (n or 0) // len(kinds) for n in totals[1:]
    )
    slopes = Slopes(curvature_at_zero(distinct_offers, len(attributes)), n_situations)
    can_broadcast = (
        0 < n_items <= MOST_BROADCAST_ITEMS and n_chunks <= MOST_COLLECTED_PIECES
    )
    constants_cls = BroadcastConstants if can_broadcast else JoinedConstants
    with constants_cls(
        distinct_offers, item_stats, len(kinds), penalty, slopes
    ) as constants:
        best = _maximise(constants, min(tolerance, _perturbation_tolerance(slopes)))
        fitted_items, estimates = constants.table(), dict(
            zip(attributes, slopes.values.tolist())
        )
        std_errors = dict(zip(attributes, _std_errors(constants, slopes, best)))
    kind_expr = f"{recode('kind', dict(enumerate(kinds)))} AS kind"
    fitted_items = fitted_items.selectExpr(
        kind_expr, "item", "constant", "offers", "choices", "predicted_choices"
    )
    return CatalogueModel(
        fitted_items, penalty, best.log_likelihood, n_situations, estimates, std_errors
    )


def item_label_expr(kind: str) -> str:
    """Return a SQL expression that casts the ``kind`` column to a string and labels nulls."""
    return fill_null_label(f"string({quote_identifier(kind)})")


def attribute_value_expr(attribute: str) -> str:
    """Return a SQL expression that casts the ``attribute`` column to double, or null on failure."""
    return f"try_cast({quote_identifier(attribute)} AS double)"


def _cells(
    offers: DataFrame,
    kinds: Sequence[str],
    attributes: Sequence[str],
    situation: str,
    chosen: str,
) -> DataFrame:
    """Deduplicate offers per situation. Situations too large for one task have ``pieces`` > 1."""
    attr_indices = range(len(attributes))

    def aggregate_offers(df: DataFrame, key_ops: KeyOps) -> DataFrame:
        count_cols = aliased_columns(copies="count(*)", choices="count_if(chosen)")
        return key_ops.with_totals(
            df.groupBy("situation", "items", *(f"value_{i}" for i in attr_indices)).agg(
                *count_cols
            ),
            size="sum(copies)",
            n_cells="count(*)",
            n_finite=f"count_if({all_finite(f'value_{i}' for i in attr_indices)})",
            n_choices="sum(choices)",
            winner="max(IF(choices > 0, items, NULL))",
            **{
                f"chosen_{i}": f"max(IF(choices > 0, value_{i}, NULL))"
                for i in attr_indices
            },
        )

    labels_sql = ", ".join(map(item_label_expr, kinds))
    df = offers.select(
        *aliased_columns(
            situation=quote_identifier(situation),
            items=f"array({labels_sql})",
            chosen=quote_identifier(chosen),
        ),
        *aliased_columns(
            **{
                f"value_{i}": attribute_value_expr(name)
                for i, name in enumerate(attributes)
            }
        ),
    )
    distinct_offers = apply_by_key(
        df.dropna(subset="situation"), "situation", aggregate_offers
    )
    diffs_sql = ", ".join(f"value_{i} - chosen_{i}" for i in attr_indices)
    return distinct_offers.where(
        "n_choices = 1 AND size > 1 AND n_finite = n_cells"
    ).selectExpr(
        *("situation", "items", "copies", "choices", "size", "winner"),
        f"CAST(array({diffs_sql}) AS array<double>) AS gaps",
        f"ceil(n_cells / {heavy_rows(offers.sparkSession)}) AS pieces",
    )


def _items(cells: DataFrame, penalty: float) -> DataFrame:
    """Compute each item's counts, initial constant (``base``) and preconditioner (``scale``).

    The scale is the inverse of the expected curvature, adjusted for offers of the same item
    competing within a situation.
    """
    ridge = literal(float(penalty))
    return (
        cells.selectExpr("*", "posexplode(items) AS (kind, item)")
        .groupBy("situation", "pieces", "kind", "item")
        .agg(
            *aliased_columns(
                offers="sum(copies)",
                choices="sum(choices)",
                share="sum(copies) / max(size)",
            )
        )
        .groupBy("kind", "item")
        .agg(
            *aliased_columns(
                offers="sum(offers)",
                choices="sum(choices)",
                long_pieces="sum(IF(pieces > 1, choices * pieces, 0))",
                base=f"ln((sum(choices) + {ridge}) / (sum(share) + {ridge}))",
                rivalry="sum(share * (1 - share)) / sum(share)",
            )
        )
        .selectExpr(
            "* EXCEPT (rivalry)",
            f"1 / ((choices + {ridge}) * rivalry + {ridge}) AS scale",
            f"{item_key_expr('kind', 'item')} AS key",
        )
    )


def _maximise(
    constants: BroadcastConstants | JoinedConstants, tolerance: float
) -> PassResult:
    """Run L-BFGS with a backtracking line search until convergence.

    Row k of ``iterates`` is the point where gradient k was evaluated, as a linear combination of
    gradients. ``gram`` holds the gradients' inner products.
    """
    current = constants.move(np.zeros(0))
    step_size = 1.0
    iterates = np.zeros((1, 1))
    gram = current.products[None]
    for _ in range(MOST_PASSES):
        if current.imbalance <= tolerance:
            return current
        if len(gram) > REMEMBERED_GRADIENTS:
            constants.rebase()
            iterates, gram = np.zeros((1, 1)), gram[-1:, -1:]
        step = step_size * _lbfgs_direction(iterates, gram)
        trial = constants.move(iterates[-1] + step)
        derivative = step @ gram[-1]
        trial_derivative = step @ trial.products[:-1]
        min_objective = current.objective - _SUMMATION_NOISE * abs(current.objective)
        if trial.objective >= min_objective and trial_derivative >= -0.9 * derivative:
            iterates = np.pad(
                np.vstack([iterates, iterates[-1] + step]), [(0, 0), (0, 1)]
            )
            gram = np.vstack(
                [np.column_stack([gram, trial.products[:-1]]), trial.products]
            )
            current, step_size = trial, 1.0
        else:
            step_size *= np.nan_to_num(
                derivative / (derivative - trial_derivative)
            ).clip(0.1, 0.6)
    raise FitError("unconverged", f"no maximum within {MOST_PASSES} passes")


def _perturbation_tolerance(slopes: Slopes) -> float:
    """Return the gradient tolerance needed to measure the effect of a perturbation."""
    scaled_perturbation = (
        _TILT * slopes.situations / (1 + slopes.situations / CHOICES_PER_UNIT)
    )
    return _TILT_LEFT * scaled_perturbation if len(slopes) else np.inf


def _std_errors(
    constants: BroadcastConstants | JoinedConstants, slopes: Slopes, best: PassResult
) -> list[float]:
    """Estimate slope standard errors without the Hessian, which has a row and column per item.

    A linear perturbation of the objective along a slope shifts that slope by the perturbation times
    its variance. At a true maximum, the unperturbed objective drops by half of the gain in the
    perturbation term. Along a separating direction, it does not drop at all.
    """
    estimates, std_errors = slopes.values, []
    perturbations = -np.copysign(_TILT * slopes.situations * slopes.spreads, estimates)
    for perturbation in np.diag(perturbations):
        constants.rebase()
        slopes.tilt = perturbation
        perturbed_fit = _maximise(constants, _perturbation_tolerance(slopes))
        gain = perturbation @ (slopes.values - estimates)
        objective_drop = best.objective - (
            perturbed_fit.objective - perturbation @ slopes.values
        )
        if objective_drop < gain / 4:
            raise separation_error()
        std_errors.append(float(np.sqrt(gain / (perturbation @ perturbation))))
    return std_errors


def _lbfgs_direction(iterates: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion, in the gradient basis."""
    basis = np.eye(len(gram))
    updates = zip(np.diff(iterates, axis=0), -np.diff(basis, axis=0))
    history = [
        (step, grad_diff, curvature)
        for step, grad_diff in updates
        if (curvature := step @ gram @ grad_diff) > 0
    ]
    direction, alphas = basis[-1], []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(step @ gram @ direction / curvature)
        direction = direction - alphas[-1] * grad_diff
    for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_diff @ gram @ direction / curvature
        )
    return direction
