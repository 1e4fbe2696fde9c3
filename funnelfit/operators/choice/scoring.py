"""Compute choice probabilities from a model with known coefficients."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelfit.functions.sql import (
    sum_exprs,
    all_finite,
    column_map,
    greatest_of,
    literal,
    zero_below,
)
from funnelfit.operators.choice.likelihood import softmax
from funnelfit.operators.choice.model import ChoiceModel
from funnelfit.operators.choice.sets import ChoiceSets, source_column
from funnelfit.operators.choice.simulation import CoefficientDraws, normal_points
from funnelfit.operators.choice.spec import INTERCEPT, ChoiceSpec

NEGLIGIBLE_PROBABILITY = 1e-12
SCORING_DRAWS = 500

_PROBABILITY_COLUMNS = ("probability", "nest_probability", "within_probability")
_UTILITIES_PER_STEP = 50_000


def term_values(sets: ChoiceSets, spec: ChoiceSpec, alt: str) -> dict[str, str]:
    """Return a SQL expression for each utility term that applies to an alternative."""
    attrs = {
        name: sets.cells[name][sets.alternatives.index(alt)]
        for name in spec.all_attributes
    }
    exprs = {
        **attrs,
        **{name: source_column(name) for name in spec.chooser_vars},
        INTERCEPT: "1D",
    }
    values = {name: attrs[name] for name in spec.attributes}
    for term, (term_alt, variable) in spec.own_terms.items():
        if term_alt == alt:
            values[term] = exprs[variable]
    return values


def _fixed_utilities(sets: ChoiceSets, model: ChoiceModel) -> list[str]:
    """Return SQL for each alternative's utility without random terms, or null if unavailable."""
    utilities = []
    for j, alt in enumerate(sets.alternatives):
        values = term_values(sets, model.spec, alt)
        terms = [
            (model.coefficients[t], sql)
            for t, sql in values.items()
            if t not in model.spec.random
        ]
        terms += [
            (offset, sets.cells[name][j]) for name, offset in model.spec.offsets.items()
        ]
        total = sum_exprs(
            f"{literal(float(coefficient))} * {sql}" for coefficient, sql in terms
        )
        utilities.append(f"IF({sets.offered[j]}, double({total}), NULL)")
    return utilities


def _materialise(
    sets: ChoiceSets, expressions: Sequence[str]
) -> tuple[ChoiceSets, list[str]]:
    """Project expressions into intermediate columns so that later steps do not recompute them."""
    num_columns = len(sets.frame.columns)
    names = [f"_score{num_columns + n}" for n in range(len(expressions))]
    columns = (f"{sql} AS {name}" for sql, name in zip(expressions, names))
    return replace(sets, frame=sets.frame.selectExpr("*", *columns)), names


def _log_softmax(
    sets: ChoiceSets, groups: Sequence[Sequence[str]], scales: Sequence[str]
) -> tuple[ChoiceSets, list[list[str]], list[str]]:
    """Build SQL for each group's log-softmax of ``utility / scale`` and its inclusive value.

    The inclusive value is the scale times the log-sum-exp. The group's maximum utility is
    subtracted first, so the result is numerically stable for costs of any magnitude.
    """
    sets, max_cols = _materialise(sets, [greatest_of(group) for group in groups])
    shifted = [
        [f"({utility} - {max_col}) / {scale}" for utility in group]
        for group, max_col, scale in zip(groups, max_cols, scales)
    ]
    sums = [
        sum_exprs(f"coalesce(exp({utility}), 0D)" for utility in group)
        for group in shifted
    ]
    sets, log_sums = _materialise(sets, [f"ln({total})" for total in sums])
    log_probs = [
        [f"({utility} - {log_sum})" for utility in group]
        for group, log_sum in zip(shifted, log_sums)
    ]
    inclusive_values = [
        f"({max_col} + {scale} * {log_sum})"
        for max_col, scale, log_sum in zip(max_cols, scales, log_sums)
    ]
    return sets, log_probs, inclusive_values


def _score_plain(sets: ChoiceSets, utilities: Sequence[str]) -> ChoiceSets:
    sets, [log_probs], [log_sum] = _log_softmax(sets, [utilities], ["1D"])
    return sets.with_cells(
        log_probability=log_probs, log_sum=[log_sum] * len(utilities)
    )


def _score_nested(
    sets: ChoiceSets, utilities: Sequence[str], model: ChoiceModel
) -> ChoiceSets:
    nests = model.spec.nests
    terms = model.spec.dissimilarity_terms
    utility_by_alt = dict(zip(sets.alternatives, utilities))
    groups = [[utility_by_alt[alt] for alt in members] for members in nests.values()]
    scales = [
        literal(float(model.coefficients.get(terms.get(nest), 1))) for nest in nests
    ]
    sets, within_log_probs, inclusive_values = _log_softmax(sets, groups, scales)
    sets, inclusive_values = _materialise(sets, inclusive_values)
    sets, [nest_log_probs], [log_sum] = _log_softmax(sets, [inclusive_values], ["1D"])
    sets, nest_log_probs = _materialise(sets, nest_log_probs)
    exprs_by_alt = {
        alt: {
            "nest": literal(nest),
            "nest_probability": f"exp({nest_log_probs[n]})",
            "within_probability": f"exp({log_prob})",
            "log_probability": f"({nest_log_probs[n]} + {log_prob})",
            "log_sum": log_sum,
        }
        for n, (nest, members) in enumerate(nests.items())
        for alt, log_prob in zip(members, within_log_probs[n])
    }
    ordered = [exprs_by_alt[alt] for alt in sets.alternatives]
    return sets.with_cells(
        **{name: [exprs[name] for exprs in ordered] for name in ordered[0]}
    )


def _score_mixed(
    sets: ChoiceSets, utilities: Sequence[str], model: ChoiceModel, draws: int
) -> ChoiceSets:
    coef_draws = CoefficientDraws(
        model.spec, model.vector, normal_points(len(model.spec.random), draws, 1)
    )
    coefficients = coef_draws.coefficients[coef_draws.random, 0]
    num_alts = len(sets.alternatives)
    chunk_size = max(1, _UTILITIES_PER_STEP // (num_alts * draws))

    @F.arrow_udf("array<double>")
    def simulate_probabilities(values: pa.Array) -> pa.Array:
        features = (
            values.flatten()
            .to_numpy()
            .reshape(len(values), num_alts, -1)
            .swapaxes(0, 1)
        )
        probs = np.empty((len(values), num_alts))
        for start in range(0, len(values), chunk_size):
            chunk = features[:, start : start + chunk_size]
            probs_by_draw, _ = softmax(chunk[..., :1] + chunk[..., 1:] @ coefficients)
            probs[start : start + chunk_size] = probs_by_draw.mean(2).T
        return pa.ListArray.from_arrays(
            np.arange(0, probs.size + 1, num_alts), probs.ravel()
        )

    inputs = []
    for j, utility in enumerate(utilities):
        inputs.append(f"coalesce({utility}, double('-inf'))")
        inputs += [f"coalesce({sets.cells[name][j]}, 0D)" for name in model.spec.random]
    probs_col = f"_score{len(sets.frame.columns)}"
    df = sets.frame.withColumn(
        probs_col, simulate_probabilities(F.expr(f"array({', '.join(inputs)})"))
    )
    probs = [
        f"IF({offered}, {probs_col}[{j}], NULL)"
        for j, offered in enumerate(sets.offered)
    ]
    sets, probs = _materialise(replace(sets, frame=df), probs)
    log_probs = [f"IF({prob} = 0, double('-inf'), ln({prob}))" for prob in probs]
    return sets.with_cells(probability=probs, log_probability=log_probs)


def with_probabilities(
    sets: ChoiceSets, model: ChoiceModel, draws: int = SCORING_DRAWS
) -> ChoiceSets:
    """Add the attributes ``probability`` and ``log_probability`` to each row without a shuffle.

    Plain and nested logits use SQL expressions and also add ``log_sum``, the situation's expected
    maximum utility. A nested logit adds ``nest``, ``nest_probability`` and ``within_probability``.
    A mixed logit averages over ``draws`` samples of the random coefficients in an Arrow UDF.
    """
    if set(model.spec.alternatives) != set(sets.alternatives):
        raise ValueError("the model and the choice sets have different alternatives")
    sets, utilities = _materialise(sets, _fixed_utilities(sets, model))
    if model.spec.random:
        return _score_mixed(sets, utilities, model, draws)
    if model.spec.nests:
        sets = _score_nested(sets, utilities, model)
    else:
        sets = _score_plain(sets, utilities)
    return sets.with_cells(
        probability=[f"exp({expr})" for expr in sets.cells["log_probability"]]
    )


def score_offers(sets: ChoiceSets, model: ChoiceModel, *extra_cols: str) -> DataFrame:
    """Return one row per offer in each scorable situation, with ``probability`` and ``extra_cols``.

    Probabilities below ``NEGLIGIBLE_PROBABILITY`` are set to 0.
    """
    is_finite = all_finite(map(source_column, model.spec.chooser_vars))
    scored = with_probabilities(sets.scorable().where(is_finite).distinct(), model)
    output_cols = [*extra_cols, "probability"]
    prob_cols = [name for name in output_cols if name in _PROBABILITY_COLUMNS]
    thresholded = column_map(
        **{name: zero_below(name, NEGLIGIBLE_PROBABILITY) for name in prob_cols}
    )
    return scored.long(output_cols).withColumns(thresholded)
