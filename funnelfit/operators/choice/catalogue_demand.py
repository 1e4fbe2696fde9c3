"""Item-level demand, elasticities and diversion ratios from a catalogue logit model.

Within a situation, an item depends on its competitors only through their summed probabilities. No
table of item pairs is needed, so the cost scales with the number of offers rather than
quadratically with catalogue size. Situations that cannot be scored are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    inline_structs,
    literal,
    aliased_columns,
    quote_identifier,
    recode,
    named_struct,
)
from funnelfit.operators.choice.catalogue import (
    CatalogueModel,
    attribute_value_expr,
    item_label_expr,
)
from funnelfit.operators.choice.catalogue_scoring import score_catalogue
from funnelfit.plans.skew import KeyOps, apply_by_key, skew_join
from funnelfit.plans.staging import materialize


class ScoredMarket:
    """A table of offers, scored once by a model and materialized in the shared directory."""

    def __init__(
        self,
        model: CatalogueModel,
        offers: DataFrame,
        kinds: Sequence[str],
        situation: str = "situation_id",
    ):
        self._slopes = dict(model.slopes)
        self._kinds = list(kinds)
        required_cols = dict.fromkeys(
            map(quote_identifier, [situation, *kinds, *model.slopes])
        )
        scored_offers = score_catalogue(
            model, offers.selectExpr(*required_cols), kinds, situation
        )
        scored_offers = scored_offers.select(
            *aliased_columns(
                situation=quote_identifier(situation),
                chance=quote_identifier(scored_offers.columns[-1]),
            ),
            *aliased_columns(
                **{f"item_{k}": item_label_expr(kind) for k, kind in enumerate(kinds)}
            ),
            *aliased_columns(
                **{
                    f"value_{i}": attribute_value_expr(name)
                    for i, name in enumerate(model.slopes)
                }
            ),
        )
        scored_offers = materialize(
            scored_offers.where("situation IS NOT NULL"), "scored-offers"
        )
        self._offers = scored_offers.where("chance IS NOT NULL")
        self._unscored = scored_offers.where("chance IS NULL").select("situation")

    def elasticities(self, attribute: str) -> DataFrame:
        """Compute expected choices (``demand``) and elasticities per ``kind`` and ``item``.

        ``own_elasticity`` is the percent change in demand when the attribute rises by 1% on all of
        the item's offers, and ``rival_elasticity`` is the cross elasticity when it rises on all
        other offers. Both are null when demand is zero. ``captive`` counts the situations that
        offer no other item of the same kind.
        """
        if attribute not in self._slopes:
            raise ValueError(f"the model has no slope for {attribute}")
        slope = literal(float(self._slopes[attribute]))
        weighted_sum = f"sum(chance * value_{list(self._slopes).index(attribute)})"
        situation_aggs = aliased_columns(
            share="sum(chance)",
            own=weighted_sum,
            rivals=f"max(mean) - {weighted_sum}",
            is_alone="count(*) = max(size)",
        )

        def aggregate_by_situation(df: DataFrame, key_ops: KeyOps) -> DataFrame:
            df = self._by_item(
                key_ops.with_totals(df, size="count(*)", mean=weighted_sum)
            )
            return df.groupBy("situation", "kind", "item").agg(*situation_aggs)

        def elasticity_expr(change_expr: str) -> str:
            return (
                f"try_divide({slope} * sum(IF(is_alone, 0, {change_expr})), sum(share))"
            )

        item_aggs = aliased_columns(
            demand="sum(share)",
            captive="count_if(is_alone)",
            own_elasticity=elasticity_expr("own * (1 - share)"),
            rival_elasticity=elasticity_expr("-rivals * share"),
        )
        return (
            apply_by_key(self._offers, "situation", aggregate_by_situation)
            .groupBy("kind", "item")
            .agg(*item_aggs)
        )

    def shift_to(self, planned: ScoredMarket) -> DataFrame:
        """Compare each item's current ``demand`` with its ``planned_demand`` in another market.

        The planned market may remove, add or reprice any offer. ``diversion`` is an item's demand
        gain divided by the total demand lost by items of its kind. It is null for items that lose
        demand, or if none do. The ratios sum to less than 1 when situations are left with no offer.
        Situations that either market cannot score are excluded from both.
        """
        if planned._kinds != self._kinds:
            raise ValueError("both markets must have the same kinds of item")
        current_offers, planned_offers = (
            self._by_item(market._offers).select(
                "situation", "kind", "item", "chance", *flag_cols
            )
            for market, flag_cols in (
                (self, aliased_columns(later="false")),
                (planned, aliased_columns(later="true")),
            )
        )
        unscored = self._unscored.union(planned._unscored).distinct()
        unscored = materialize(
            unscored.selectExpr("*", "true AS unscored"), "unscored-situations"
        )
        all_offers = skew_join(
            current_offers.union(planned_offers), unscored, "situation", "left"
        )
        demand_aggs = aliased_columns(
            demand="sum(IF(later, 0, chance))",
            planned_demand="sum(IF(later, chance, 0))",
        )
        item_demand = (
            all_offers.where("unscored IS NULL")
            .groupBy("kind", "item")
            .agg(*demand_aggs)
        )
        item_demand = materialize(item_demand, "item-demand")
        # Treat floating-point differences between sums of the same probabilities as no change.
        delta_expr = "IF(abs(planned_demand - demand) > 1e-12 * demand, planned_demand - demand, 0)"
        loss_by_kind = dict(
            item_demand.groupBy("kind")
            .agg(*aliased_columns(loss=f"-sum(least({delta_expr}, 0))"))
            .collect()
        )
        loss_expr = recode("kind", dict.fromkeys(self._kinds, 0.0) | loss_by_kind)
        diversion_expr = f"IF({delta_expr} >= 0, try_divide({delta_expr}, {loss_expr}), NULL) AS diversion"
        return item_demand.selectExpr("*", diversion_expr)

    def _by_item(self, offers: DataFrame) -> DataFrame:
        """Unpivot the item columns into one row per offer and kind."""
        item_structs = (
            named_struct(kind=literal(kind), item=f"item_{k}")
            for k, kind in enumerate(self._kinds)
        )
        return offers.selectExpr("*", inline_structs(item_structs))
