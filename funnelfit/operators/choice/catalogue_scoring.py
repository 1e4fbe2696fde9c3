"""Score offers with choice probabilities from a fitted catalogue logit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    sum_exprs,
    all_finite,
    column_map,
    literal,
    aliased_columns,
    quote_identifier,
)
from funnelfit.operators.choice.catalogue import (
    CatalogueModel,
    attribute_value_expr,
    item_label_expr,
)
from funnelfit.operators.frames import make_unique_name
from funnelfit.plans.skew import KeyOps, apply_by_key, skew_join
from funnelfit.plans.staging import materialize


def score_catalogue(
    model: CatalogueModel,
    offers: DataFrame,
    kinds: Sequence[str],
    situation_col: str = "situation_id",
) -> DataFrame:
    """Add the within-situation choice ``probability`` to every row of ``offers``, chosen or not.

    Items not seen during fitting get the average constant of 0. The probability is null if the
    situation is null or contains a non-finite attribute. If ``offers`` already has a
    ``probability`` column, the new column is given a unique name.
    """
    slope_terms = sum_exprs(
        f"{literal(slope)} * {attribute_value_expr(a)}"
        for a, slope in model.slopes.items()
    )
    df = offers.select(
        *aliased_columns(
            offer="struct(*)",
            situation=quote_identifier(situation_col),
            utility=f"double({slope_terms})",
        ),
        *aliased_columns(
            **{f"item_{k}": item_label_expr(kind) for k, kind in enumerate(kinds)}
        ),
    )
    for k, kind in enumerate(kinds):
        constants_df = model.items.where(f"kind = {literal(kind)}")
        constants_df = constants_df.selectExpr(f"item AS item_{k}", "constant")
        df = skew_join(df, constants_df, f"item_{k}", "left")
        df = df.withColumns(column_map(utility="utility + coalesce(constant, 0)"))
        df = materialize(df.drop(f"item_{k}", "constant"), "catalogue-utilities")

    def softmax(df: DataFrame, key_ops: KeyOps) -> DataFrame:
        non_finite_count = f"count_if(NOT {all_finite(['utility'])})"
        df = key_ops.with_totals(df, top="max(utility)", unreadable=non_finite_count)
        df = key_ops.with_totals(df, total="sum(exp(utility - top))")
        return df.selectExpr(
            "offer", "IF(unreadable = 0, exp(utility - top) / total, NULL) AS p"
        )

    scored_df = apply_by_key(df.where("situation IS NOT NULL"), "situation", softmax)
    null_key_df = df.where("situation IS NULL").selectExpr("offer", "double(NULL) AS p")
    output_col = quote_identifier(make_unique_name("probability", offers.columns))
    return scored_df.unionByName(null_key_df).selectExpr(
        "offer.*", f"p AS {output_col}"
    )
