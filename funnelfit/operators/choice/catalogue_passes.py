"""Single-pass evaluation of a catalogue logit, with item constants either broadcast or joined.

Both strategies give the same result. ``move`` sets each constant to its base plus its scale times a
weighted sum of its first stored gradients, drops the later ones, and appends the gradient at the
new point. Shifting all constants of one kind equally changes only the penalty, so they are always
centred on 0. The slopes are updated in the same step and multiply an offer's ``gaps``: its
attributes minus those of the chosen offer.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    sum_exprs,
    column_map,
    literal,
    aliased_columns,
    recode,
)
from funnelfit.operators.choice.catalogue_slopes import (
    CHOICES_PER_UNIT,
    PassResult,
    Slopes,
)
from funnelfit.plans.passes import CachedBlocks, KeyedVectors
from funnelfit.plans.sizing import num_shuffle_partitions
from funnelfit.plans.skew import KeyOps, apply_by_key, skew_join
from funnelfit.plans.staging import materialize

_LEAST_BYTES_PER_TASK = 2**20


def item_key_expr(kind_index_expr: str, item_expr: str) -> str:
    """Return a SQL expression for a string key that uniquely identifies an item across kinds."""
    return f"concat({kind_index_expr}, ':', {item_expr})"


def _keys(items: str, n_kinds: int) -> str:
    return f"array({', '.join(item_key_expr(str(k), f'{items}[{k}]') for k in range(n_kinds))})"


class BroadcastConstants(AbstractContextManager):
    """Broadcast strategy for catalogues known to be small: scans cached offers without a shuffle.

    Odds are relative to the chosen offer. Large situations are split into chunks across several
    tasks, so a preliminary pass aggregates their odds.
    """

    def __init__(
        self,
        cells: DataFrame,
        items: DataFrame,
        n_kinds: int,
        penalty: float,
        slopes: Slopes,
    ):
        self._items = items
        self._penalty = penalty
        self._slopes = slopes
        self._gradients = []
        self._context = cells.sparkSession.sparkContext
        item_table = items.selectExpr(
            "xxhash64(key) AS hash", "* EXCEPT (key, item)"
        ).toArrow()
        item_table = item_table.sort_by("hash")
        self._known = {
            name: item_table[name].to_numpy() for name in item_table.column_names
        }
        if not np.diff(self._known["hash"]).all():
            raise ArithmeticError("two items have the same 64-bit hash")
        hashes = self._context.broadcast(self._known["hash"])
        n_attributes = len(slopes)

        def pack_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            def to_item_indices(lists: pa.ListArray) -> np.ndarray:
                return hashes.value.searchsorted(lists.flatten().to_numpy()).reshape(
                    -1, n_kinds
                )

            offer_items, gaps, copies = batch["offers"].flatten().flatten()
            sizes = batch["offers"].value_lengths().to_numpy()
            return {
                "items": to_item_indices(offer_items),
                "gaps": gaps.flatten().to_numpy().reshape(len(copies), n_attributes),
                "copies": copies.to_numpy(),
                "firsts": sizes.cumsum() - sizes,
                "owners": np.arange(len(batch)).repeat(sizes),
                "winners": to_item_indices(batch["winner"]),
                "situations": batch["situation"].to_numpy(),
                "pieces": batch["piece"].to_numpy(),
                "is_long": batch["pieces"].to_numpy() > 1,
            }

        def hash_keys_expr(column: str) -> str:
            return f"transform({_keys(column, n_kinds)}, key -> xxhash64(key))"

        n_partitions = num_shuffle_partitions(cells, _LEAST_BYTES_PER_TASK)
        chunks_df = (
            cells.selectExpr("*", "pmod(xxhash64(items, gaps), pieces) AS piece")
            .withColumns(
                column_map(
                    items=hash_keys_expr("items"), winner=hash_keys_expr("winner")
                )
            )
            .repartition(n_partitions, "situation", "piece")
            .groupBy("situation", "piece", "pieces", "winner")
            .agg(*aliased_columns(offers="collect_list(struct(items, gaps, copies))"))
            .withColumns(column_map(piece="xxhash64(situation, piece)"))
            # A double holds 53 bits exactly, so this key can share a vector with a chunk's sums.
            .withColumns(column_map(situation="shiftright(xxhash64(situation), 11)"))
        )
        self._blocks = CachedBlocks(chunks_df, pack_batch, n_partitions)

    def __exit__(self, *_) -> None:
        self._blocks.release()

    def move(self, weights: np.ndarray) -> PassResult:
        """Step from the base by a weighted sum of gradients and evaluate all offers there."""
        kinds, scale, choices = (
            self._known[name] for name in ("kind", "scale", "choices")
        )
        del self._gradients[len(weights) :]
        raw = self._known["base"] + scale * sum(
            w * g for w, g in zip(weights, self._gradients)
        )
        self._constants = raw - (np.bincount(kinds, raw) / np.bincount(kinds))[kinds]
        log_likelihood, self._predicted, moments = self._expected(
            self._slopes.move(weights)
        )
        self._gradients.append(
            grad := choices - self._predicted - self._penalty * self._constants
        )
        result = PassResult(
            log_likelihood,
            log_likelihood - self._penalty / 2 * self._constants @ self._constants,
            np.max(np.abs(grad) / (1 + choices / CHOICES_PER_UNIT)),
            np.array([stored_grad @ (scale * grad) for stored_grad in self._gradients]),
        )
        return self._slopes.complete(result, moments)

    def rebase(self) -> None:
        """Use the current constants as the base and keep only the latest gradient."""
        self._known["base"], self._gradients = self._constants, self._gradients[-1:]
        self._slopes.rebase()

    def table(self) -> DataFrame:
        """Return the items with their current ``constant`` and ``predicted_choices``."""
        fitted = {"constant": self._constants, "predicted_choices": self._predicted}
        fitted = pa.table({"hash": self._known["hash"], **fitted})
        items_df = self._items.selectExpr("*", "xxhash64(key) AS hash")
        return items_df.join(items_df.sparkSession.createDataFrame(fitted), "hash")

    def _expected(self, slopes: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the log-likelihood, predicted choices per item, and the moments of ``gaps``."""
        constants = self._context.broadcast(self._constants)
        n_items = len(self._constants)

        def compute_log_odds_and_totals(block: dict) -> tuple[np.ndarray, np.ndarray]:
            utilities, chosen = (
                constants.value[block[n]].sum(axis=1) for n in ("items", "winners")
            )
            log_odds = utilities - chosen[block["owners"]] + block["gaps"] @ slopes
            max_log_odds = np.maximum.reduceat(log_odds, block["firsts"])
            odds = block["copies"] * np.exp(log_odds - max_log_odds[block["owners"]])
            return log_odds, max_log_odds + np.log(
                np.add.reduceat(odds, block["firsts"])
            )

        def compute_chunk_totals(blocks: Iterator[dict]) -> KeyedVectors:
            for block in blocks:
                if (is_split := block["is_long"]).any():
                    totals = np.column_stack(
                        [block["situations"], compute_log_odds_and_totals(block)[1]]
                    )
                    yield from zip(block["pieces"][is_split].tolist(), totals[is_split])

        def aggregate_partition(blocks: Iterator[dict]) -> KeyedVectors:
            sums = np.zeros(n_items + 2 * len(slopes) + 1)
            for block in blocks:
                (log_odds, totals), is_split = (
                    compute_log_odds_and_totals(block),
                    block["is_long"],
                )
                sums[-1] -= totals[~is_split].sum()
                totals[is_split] = [
                    split_totals[k] for k in block["situations"][is_split].tolist()
                ]
                shares = block["copies"] * np.exp(log_odds - totals[block["owners"]])
                sums[n_items:-1] += shares @ np.hstack(
                    [block["gaps"], block["gaps"] ** 2]
                )
                for item_indices in block["items"].T:
                    np.add.at(sums, item_indices, shares)
            yield 0, sums

        split_totals: dict[int, float] = {}
        if self._known["long_pieces"].any():
            for key, total in self._blocks.total(compute_chunk_totals).values():
                split_totals[int(key)] = np.logaddexp(
                    split_totals.get(int(key), -np.inf), total
                )
        sums = self._blocks.total(aggregate_partition)[0]
        constants.destroy()
        return (
            float(sums[-1] - sum(split_totals.values())),
            sums[:n_items],
            sums[n_items:-1],
        )


class JoinedConstants(AbstractContextManager):
    """Join strategy for any catalogue size: constants and gradients are DataFrame columns."""

    def __init__(
        self,
        cells: DataFrame,
        items: DataFrame,
        n_kinds: int,
        penalty: float,
        slopes: Slopes,
    ):
        self._n_kinds = n_kinds
        self._penalty = literal(float(penalty))
        self._slopes = slopes
        self._moments = {
            f"moment_{power}_{a}": f"copies * exp(log_share) * pow(gaps[{a}], {power})"
            for power in (1, 2)
            for a in range(len(slopes))
        }
        self._cells = cells.selectExpr(
            "situation",
            f"{_keys('items', n_kinds)} AS keys",
            "gaps",
            "copies",
            "choices",
        )
        self._items = items.selectExpr(
            "*", "CAST(array() AS array<double>) AS gradients"
        )

    def __exit__(self, *_) -> None:
        """Do nothing: each pass is materialized to a table, so there is no cache to release."""

    def move(self, weights: np.ndarray) -> PassResult:
        """Step from the base by a weighted sum of gradients and evaluate all offers there."""
        step = sum_exprs(
            f"{literal(float(weight))} * gradients[{g}]"
            for g, weight in enumerate(weights)
        )
        raw = f"(base + scale * {step})"
        means = dict(
            self._items.groupBy("kind")
            .agg(*aliased_columns(mean=f"avg({raw})"))
            .collect()
        )
        kind_mean = recode("kind", dict.fromkeys(range(self._n_kinds), 0.0) | means)
        items_df = self._items.withColumns(column_map(constant=f"{raw} - {kind_mean}"))
        items_df = items_df.drop("predicted_choices", "fit", *self._moments)

        grad = f"(choices - predicted_choices - {self._penalty} * constant)"
        gradients = column_map(
            gradients=f"array_append(slice(gradients, 1, {len(weights)}), {grad})"
        )
        expected_df = self._expected(
            items_df.select("key", "constant"), self._slopes.move(weights)
        )
        items_df = items_df.join(expected_df, "key")
        self._items = materialize(
            items_df.withColumns(gradients), "catalogue-constants"
        )
        sums = self._items.selectExpr(
            f"sum(fit) / {self._n_kinds}",
            f"sum(fit / {self._n_kinds} - {self._penalty} / 2 * constant * constant)",
            f"max(abs({grad}) / (1 + choices / {CHOICES_PER_UNIT}))",
            *(f"sum({moment}) / {self._n_kinds}" for moment in self._moments),
            *(f"sum(gradients[{g}] * scale * {grad})" for g in range(len(weights) + 1)),
        )
        sums = np.array([total or 0.0 for total in sums.first()])
        fit_stats, moments, products = np.split(sums, [3, 3 + len(self._moments)])
        return self._slopes.complete(PassResult(*fit_stats.tolist(), products), moments)

    def rebase(self) -> None:
        """Use the current constants as the base and keep only the latest gradient."""
        rebased_cols = column_map(base="constant", gradients="slice(gradients, -1, 1)")
        self._items = self._items.withColumns(rebased_cols)
        self._slopes.rebase()

    def table(self) -> DataFrame:
        """Return the items with their current ``constant`` and ``predicted_choices``."""
        return self._items

    def _expected(self, constants_df: DataFrame, slopes: np.ndarray) -> DataFrame:
        slope_terms = sum_exprs(
            f"{literal(slope)} * gaps[{a}]" for a, slope in enumerate(slopes.tolist())
        )

        def log_softmax(df: DataFrame, key_ops: KeyOps) -> DataFrame:
            df = df.groupBy(self._cells.columns).agg(
                *aliased_columns(utility="sum(constant)")
            )
            df = df.withColumns(column_map(utility=f"utility + {slope_terms}"))
            df = key_ops.with_totals(df, top="max(utility)")
            df = key_ops.with_totals(df, total="sum(copies * exp(utility - top))")
            return df.selectExpr("*", "utility - top - ln(total) AS log_share")

        exploded_df = self._cells.selectExpr("*", "explode(keys) AS key")
        terms_df = materialize(
            skew_join(exploded_df, constants_df, "key", "inner"), "catalogue-terms"
        )
        sums = {
            "predicted_choices": "copies * exp(log_share)",
            "fit": "choices * log_share",
        }
        return (
            apply_by_key(terms_df, "situation", log_softmax)
            .selectExpr("*", "explode(keys) AS key")
            .groupBy("key")
            .agg(
                *aliased_columns(
                    **{
                        name: f"sum({sql})"
                        for name, sql in (sums | self._moments).items()
                    }
                )
            )
        )
