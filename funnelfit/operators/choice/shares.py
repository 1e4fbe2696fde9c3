"""Market shares: observed, predicted, under changed attributes and on held-out cases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import permutations, product

from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    all_finite,
    greatest_of,
    literal,
    aliased_columns,
    quote_identifier,
    named_struct,
    share_of_total,
)
from funnelfit.operators.choice.fitting import CachedCases
from funnelfit.operators.choice.model import ChoiceModel, FittedModel
from funnelfit.operators.choice.scoring import with_probabilities
from funnelfit.operators.choice.sets import ChoiceSets
from funnelfit.plans.expansion import cross_join_dimension

# Schemas for passing the rows of ``share_comparison`` and ``diversions`` to ``create_result_df``.
COMPARISON_COLUMNS = (
    "model string, alt string, situations bigint, choices bigint, observed_share double, "
    "predicted_share double"
)
DIVERSION_COLUMNS = (
    "model string, withdrawn_alt string, alt string, base_share double, new_share double, "
    "diversion_ratio double"
)


def alternative_means(sets: ChoiceSets) -> DataFrame:
    """Compute offer counts, choice counts, shares and attribute means for each alternative."""
    mean_exprs = {
        f"mean_{name}": f"avg({quote_identifier(name)})" for name in sets.cells
    }
    mean_exprs |= {
        f"mean_chosen_{name}": f"avg(IF(chosen, {quote_identifier(name)}, NULL))"
        for name in sets.cells
    }
    return (
        sets.usable()
        .long()
        .groupBy("alt")
        .agg(
            *aliased_columns(
                offered="count(*)", chosen="count_if(chosen)", **mean_exprs
            )
        )
        .selectExpr(
            "alt",
            "offered",
            "chosen",
            f"{share_of_total('chosen')} AS observed_share",
            "chosen / offered AS take_rate",
            *map(quote_identifier, mean_exprs),
        )
    )


def _mean_probability(prob_expr: str) -> str:
    return f"avg(coalesce({prob_expr}, 0D))"


def _stack_aggregates(
    df: DataFrame, struct_exprs: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate structs of aggregates in one aggregation, then unpivot to one row per struct."""
    agg_df = df.groupBy(*by).agg(
        *aliased_columns(records=f"array({', '.join(struct_exprs)})")
    )
    return agg_df.selectExpr(*by, "inline(records)")


def predicted_shares(sets: ChoiceSets, models: Mapping[str, ChoiceModel]) -> DataFrame:
    """Compute the mean probability and observed share per model and alternative in one scan.

    Both are averaged over all usable situations, including those that do not offer the alternative.
    """
    sets = sets.usable().distinct()
    struct_exprs = []
    for name, model in models.items():
        sets = with_probabilities(sets, model)
        struct_exprs += [
            named_struct(
                model=literal(name),
                alt=literal(alt),
                predicted_share=_mean_probability(sets.cells["probability"][j]),
                observed_share=f"avg(IF(choice_index = {j}, 1D, 0D))",
            )
            for j, alt in enumerate(sets.alternatives)
        ]
    return _stack_aggregates(sets.frame, struct_exprs)


def share_comparison(
    cases: CachedCases, models: Mapping[str, ChoiceModel]
) -> list[dict]:
    """Compute the ``predicted_shares`` metrics, with counts, in one pass over the cached cases."""
    counts = cases.census
    return [
        {
            "model": name,
            "alt": alt,
            "situations": counts.situations,
            "choices": counts.chosen[alt],
            "observed_share": counts.chosen[alt] / counts.situations,
            "predicted_share": share,
        }
        for name, by_alt in cases.shares(
            {n: (model, ()) for n, model in models.items()}
        ).items()
        for alt, share in by_alt.items()
    ]


def diversions(cases: CachedCases, models: Mapping[str, ChoiceModel]) -> list[dict]:
    """Compute shares with each alternative withdrawn in turn, in one pass over the cases.

    ``diversion_ratio`` is the fraction of the withdrawn alternative's share that moves to ``alt``.
    """
    exclusions = [(), *((alt,) for alt in cases.census.chosen)]
    shares = cases.shares(
        {
            (n, excluded): (models[n], excluded)
            for n in models
            for excluded in exclusions
        }
    )
    rows = []
    for name, (withdrawn, alt) in product(models, permutations(cases.census.chosen, 2)):
        before = shares[name, ()]
        after = shares[name, (withdrawn,)]
        withdrawn_share = before[withdrawn]
        rows.append(
            {
                "model": name,
                "withdrawn_alt": withdrawn,
                "alt": alt,
                "base_share": before[alt],
                "new_share": after[alt],
                "diversion_ratio": (
                    (after[alt] - before[alt]) / withdrawn_share
                    if withdrawn_share
                    else None
                ),
            }
        )
    return rows


def scenario_shares(
    sets: ChoiceSets,
    model: ChoiceModel,
    scenarios_df: DataFrame,
    factor_cols: Mapping[str, str],
) -> DataFrame:
    """Predict each alternative's share at baseline and under each scenario.

    Each scenario has a ``scenario_id`` and an ``alt`` whose attributes it scales. ``factor_cols``
    maps each attribute to its multiplier column. Null and non-finite multipliers are treated as 1.
    """
    factors_df = scenarios_df.selectExpr(
        "scenario_id",
        "alt AS changed_alt",
        *(
            f"IF({all_finite([column])}, double({column}), 1D) AS factor{i}"
            for i, column in enumerate(map(quote_identifier, factor_cols.values()))
        ),
    )
    sets = with_probabilities(sets.usable().distinct(), model)
    base_cols = [f"base{j}" for j in range(len(sets.alternatives))]
    sets = sets.with_columns(**dict(zip(base_cols, sets.cells["probability"])))
    scaled_cells = {
        name: [
            f"({cell} * IF(changed_alt = {literal(alt)}, factor{i}, 1D))"
            for alt, cell in zip(sets.alternatives, sets.cells[name])
        ]
        for i, name in enumerate(factor_cols)
    }
    sets = replace(
        sets, frame=cross_join_dimension(sets.frame, "situation_id", factors_df)
    )
    sets = with_probabilities(sets.with_cells(**scaled_cells), model)
    struct_exprs = [
        named_struct(
            alt=literal(alt),
            base_share=_mean_probability(before),
            scenario_share=_mean_probability(after),
        )
        for alt, before, after in zip(
            sets.alternatives, base_cols, sets.cells["probability"]
        )
    ]
    return _stack_aggregates(sets.frame, struct_exprs, by=["scenario_id"])


def share_elasticities(sets: ChoiceSets, model: ChoiceModel) -> DataFrame:
    """Compute aggregate own and cross elasticities of predicted shares for each attribute.

    In a multinomial logit, scaling attribute ``x`` of alternative ``j`` changes ``P(i)`` at the rate
    ``b * x * P(i) * ([i = j] - P(j))``. The elasticity is the sum of this rate over all cases
    divided by the sum of ``P(i)``.
    """
    if model.spec.nests or model.spec.random or model.spec.alt_attributes:
        raise ValueError(
            "elasticities are derived for plain logits with shared coefficients; "
            "use scenario_shares for others"
        )
    sets = with_probabilities(sets.usable().distinct(), model)
    share_cols = [f"share{j}" for j in range(len(sets.alternatives))]
    sets = sets.with_columns(**dict(zip(share_cols, sets.cells["probability"])))
    attributes = list(dict.fromkeys([*model.spec.attributes, *model.spec.offsets]))
    # Keep rows for unavailable alternatives: those cases still count toward the others' shares.
    all_offered_sets = replace(sets, offered=["true"] * len(share_cols))
    long_df = all_offered_sets.long([*attributes, "probability"], keep=share_cols)
    long_df = long_df.withColumnRenamed("alt", "changed_alt")

    def elasticity_expr(attribute: str, alt: str, share: str) -> str:
        rate = f"{share} * (int(changed_alt = {literal(alt)}) - probability)"
        utility = f"{literal(model.slope(attribute))} * {quote_identifier(attribute)}"
        return f"try_divide(coalesce(sum({utility} * {rate}), 0D), sum({share}))"

    struct_exprs = [
        named_struct(
            attribute=literal(name),
            alt=literal(alt),
            elasticity=elasticity_expr(name, alt, share),
        )
        for name in attributes
        for alt, share in zip(sets.alternatives, share_cols)
    ]
    elasticities_df = _stack_aggregates(long_df, struct_exprs, by=["changed_alt"])
    return elasticities_df.select("attribute", "changed_alt", "alt", "elasticity")


def evaluate_holdout(
    holdout: ChoiceSets, models: Mapping[str, FittedModel]
) -> DataFrame:
    """Compute each model's log loss and hit rate on the usable holdout situations.

    Ties for the most probable alternative are broken alphabetically.
    """
    sets = holdout.usable().distinct()
    alphabetical_order = sorted(
        range(len(sets.alternatives)), key=sets.alternatives.__getitem__
    )
    struct_exprs = []
    for name, model in models.items():
        sets = with_probabilities(sets, model)
        log_probs = sets.cells["log_probability"]
        chosen_clauses = " ".join(
            f"WHEN {j} THEN {log_prob}" for j, log_prob in enumerate(log_probs)
        )
        argmax_clauses = " ".join(
            f"WHEN {log_probs[j]} THEN {j}" for j in alphabetical_order
        )
        struct_exprs.append(
            named_struct(
                model=literal(name),
                fit_cases=f"{model.cases.situations}L",
                holdout_cases="count(*)",
                log_loss=f"-avg(CASE choice_index {chosen_clauses} END)",
                hit_rate=f"avg(IF(choice_index = CASE {greatest_of(log_probs)} {argmax_clauses} END, 1D, 0D))",
            )
        )
    return _stack_aggregates(sets.frame, struct_exprs)
