"""Skew-tolerant per-key operations.

Most users have only a few sessions, and the cheapest plan for them is one shuffle by user followed
by window functions. The same plan would send all rows of a shared login or a crawler to a single
task. ``apply_by_key`` therefore detects hot keys first and runs the same transform twice: with
window functions for regular keys, and with partial aggregation and range partitioning for hot keys.
Both paths are exact; which keys are classified as hot affects only performance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelfit.functions.sql import (
    column_map,
    literal,
    aliased_columns,
    is_in,
    array_index_of,
    quote_identifier,
    named_struct,
)
from funnelfit.plans.running import RunningSums
from funnelfit.plans.sizing import (
    estimate_size_bytes,
    num_keyed_partitions,
    repartition_by_key,
    plan_fingerprint,
    num_shuffle_partitions,
)
from funnelfit.plans.staging import materialize

HEAVY_ROWS_SETTING = "spark.funnelfit.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 100_000

# Limits the per-hot-key data that is collected or broadcast. Larger key sets are joined as a table.
MOST_HEAVY_KEYS = 4096

# Extra grouping key for sketches, so that no single task merges the sketches of all partitions.
SKETCH_MERGER = "pmod(spark_partition_id(), 256) AS merger"

_SIGHTINGS_OF_A_HEAVY_KEY = 200


def heavy_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS)))


def _detect_skewed_keys(rows: DataFrame, key: str) -> DataFrame:
    """Detect keys with too many rows for one task, using a small sample of the key column.

    A key's ``load`` is the estimated number of tasks needed for its rows.
    """
    threshold = heavy_rows(rows.sparkSession)
    fraction = min(1.0, _SIGHTINGS_OF_A_HEAVY_KEY / threshold)
    sample_df = rows.select(quote_identifier(key)).dropna().sample(fraction, seed=0)
    counts = aliased_columns(
        sightings="count(*)", load=f"count(*) / {literal(threshold * fraction)}"
    )
    return (
        sample_df.groupBy(quote_identifier(key))
        .agg(*counts)
        .where(f"sightings > {threshold * fraction}")
    )


@dataclass(frozen=True)
class _KeyColumn:
    """Cache key for hot key detection, compared by the column's optimised plan, size and threshold."""

    identity: tuple
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _top_keys_by_load(column: _KeyColumn, most: int) -> tuple:
    [key] = column.rows.columns
    top_keys = (
        _detect_skewed_keys(column.rows, key).orderBy(F.desc("sightings")).take(most)
    )
    return tuple((value, load) for value, _, load in top_keys)


def _get_hot_key_loads(rows: DataFrame, key: str) -> list[tuple]:
    """Return ``(key, load)`` pairs for up to ``MOST_HEAVY_KEYS`` hot keys, by descending load.

    Results are cached, so queries on the same input share one sample. A stale result affects only
    performance.
    """
    # Each row takes at least one byte, so a smaller table cannot contain a hot key.
    if estimate_size_bytes(rows) <= (threshold := heavy_rows(rows.sparkSession)):
        return []
    keys_df = rows.select(quote_identifier(key))
    column = _KeyColumn(
        (*plan_fingerprint(keys_df), *keys_df.dtypes, threshold), keys_df
    )
    return list(_top_keys_by_load(column, MOST_HEAVY_KEYS))


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the hot keys, limited to the ``MOST_HEAVY_KEYS`` most frequent."""
    return [value for value, _ in _get_hot_key_loads(rows, key)]


def _window_expressions(
    window: str, template: str, expressions: Mapping[str, str]
) -> list[str]:
    return [
        f"{template.format(sql)} OVER ({window}) AS {name}"
        for name, sql in expressions.items()
    ]


def _add_window_columns(
    rows: DataFrame,
    window: str,
    counts: Mapping[str, str],
    lead_exprs: Mapping[str, str],
) -> DataFrame:
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return rows.selectExpr(
        "*",
        f"count(*) OVER ({preceding_window}) + 1 AS position",
        *_window_expressions(preceding_window, "count_if({})", counts),
        *_window_expressions(window, "lead({})", lead_exprs),
    )


def _concat_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    text: str,
    separator: str,
    agg_functions: Mapping[str, str],
) -> DataFrame:
    sorted_parts = f"sort_array(collect_list(struct(position, {text})))"
    agg_exprs = {
        column: f"{function}({column})" for column, function in agg_functions.items()
    }
    concat_expr = {text: f"array_join({sorted_parts}.{text}, {literal(separator)})"}
    return rows.groupBy(*keys).agg(*aliased_columns(**concat_expr, **agg_exprs))


@dataclass(frozen=True)
class KeySummarySpec:
    """Per-key summary expressions: first-row values, last-row values and minimums over all rows."""

    first: Mapping[str, str]
    last: Mapping[str, str]
    least: Mapping[str, str]


@dataclass(frozen=True)
class RegularKeyOps:
    """Per-key operations for rows already partitioned by key. None of them reshuffles the rows.

    Operations that take an ``order`` treat rows that tie on it as duplicates and keep only one.
    """

    key: str

    def _window(self, order: Sequence[str]) -> str:
        return f"PARTITION BY {self.key} ORDER BY {', '.join(order)}"

    def spread(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Return the rows unchanged, since they are already co-located by key and ``columns``."""
        return rows

    def distinct(
        self, rows: DataFrame, order: Sequence[str], *columns: str
    ) -> DataFrame:
        """Deduplicate by sorting, at no extra cost when the window ``columns`` need the same sort."""
        window = self._window(order)
        is_first_expr = (
            f"rank() OVER ({window}) = row_number() OVER ({window}) AS original"
        )
        return (
            rows.selectExpr("*", is_first_expr, *columns)
            .where("original")
            .drop("original")
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a lookup table that has at most one row per key."""
        return rows.join(lookup_df, self.key, how)

    def with_totals(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Add per-key aggregates to every row."""
        return rows.selectExpr(
            "*", *_window_expressions(f"PARTITION BY {self.key}", "{}", aggregates)
        )

    def with_group_totals(
        self, rows: DataFrame, group: str, **aggregates: str
    ) -> DataFrame:
        """Add aggregates by key and the ``group`` column to every row."""
        return rows.selectExpr(
            "*",
            *_window_expressions(f"PARTITION BY {self.key}, {group}", "{}", aggregates),
        )

    def with_running(self, rows: DataFrame, sums: RunningSums) -> DataFrame:
        """Add running sums within each key."""
        return sums.per(self.key).by_windows(rows)

    def with_outline(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        order: Sequence[str],
        summary_spec: KeySummarySpec,
    ) -> DataFrame:
        """Left join ``lookup_df`` and add per-key summary columns, which may reference its columns."""
        full_window = f"{self._window(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return self.distinct(
            self.join(rows, lookup_df),
            order,
            *_window_expressions(full_window, "first({})", summary_spec.first),
            *_window_expressions(full_window, "last({})", summary_spec.last),
            *_window_expressions(full_window, "min({})", summary_spec.least),
        )

    def in_order(
        self,
        rows: DataFrame,
        order: Sequence[str],
        counts: Mapping[str, str],
        lead_exprs: Mapping[str, str],
    ) -> DataFrame:
        """Add row numbers, running counts and lead values within each key.

        ``position`` is the 1-based row number. Each entry in ``counts`` counts the preceding rows
        that match a condition. Each entry in ``lead_exprs`` is evaluated on the next row and is
        null for the last row.
        """
        return _add_window_columns(
            self.distinct(rows, order), self._window(order), counts, lead_exprs
        )

    def concatenate(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        text: str,
        separator: str,
        **agg_functions: str,
    ) -> DataFrame:
        """Concatenate the ``text`` column per group in ``position`` order and aggregate other columns.

        ``agg_functions`` maps each column to its aggregate function: ``sum``, ``min`` or ``max``.
        """
        return _concat_by_key(rows, keys, text, separator, agg_functions)


@dataclass(frozen=True)
class HotKeyOps:
    """The ``RegularKeyOps`` operations for keys that are too large for a single task.

    When ``members`` is a list, per-key results are broadcast. With too many keys to broadcast, it is
    a DataFrame, and shuffle joins are used, relying on Spark to split skewed partitions.
    ``tasks`` is the number of tasks needed for all hot key rows, or 0 if the input size is unknown.
    """

    key: str
    members: list | DataFrame
    tasks: int = 0

    @staticmethod
    def of(rows: DataFrame, key: str) -> HotKeyOps | None:
        """Create an instance for all hot keys in ``rows``, or return None if there are none."""
        if not (key_loads := _get_hot_key_loads(rows, key)):
            return None
        max_tasks = num_keyed_partitions(rows)
        if len(key_loads) == MOST_HEAVY_KEYS:
            hot_keys_df = materialize(
                _detect_skewed_keys(rows, key).drop("sightings", "load"), "heavy-keys"
            )
            return HotKeyOps(key, hot_keys_df, max_tasks)
        hot_keys, loads = zip(*key_loads)
        return HotKeyOps(key, list(hot_keys), min(math.ceil(sum(loads)), max_tasks))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into regular key rows and hot key rows, in that order."""
        if isinstance(self.members, DataFrame):
            return tuple(
                rows.join(self.members, self.key, how) for how in ("anti", "semi")
            )
        is_hot_key = is_in(quote_identifier(self.key), self.members)
        return rows.where(f"NOT {is_hot_key}"), rows.where(is_hot_key)

    def spread(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Repartition by key and ``columns``, scaling the partition count with the number of rows.

        Deduplication then needs no further shuffle. The input is returned unchanged if it needs no
        more tasks than there are cores.
        """
        if self.tasks <= rows.sparkSession.sparkContext.defaultParallelism:
            return rows
        return rows.repartition(self.tasks, self.key, *columns)

    def numbered(self, rows: DataFrame, id_col: str) -> DataFrame:
        """Return the hot key rows with a unique non-negative ID for each key in ``id_col``."""
        if isinstance(self.members, DataFrame):
            key_ids_df = self.members.withColumn(
                id_col, F.monotonically_increasing_id()
            )
            return rows.join(self._join_side(key_ids_df), self.key)
        _, hot_df = self.split(rows)
        return hot_df.withColumn(
            id_col, F.expr(array_index_of(quote_identifier(self.key), self.members))
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join the hot key rows of a lookup table that has at most one row per key."""
        _, hot_lookup_df = self.split(lookup_df)
        return rows.join(self._join_side(hot_lookup_df), self.key, how)

    def _join_side(self, lookup_df: DataFrame) -> DataFrame:
        # Spark splits skewed join partitions only if both sides come directly from a shuffle.
        return (
            F.broadcast(lookup_df)
            if isinstance(self.members, list)
            else materialize(lookup_df, "per-key")
        )

    def with_totals(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Compute per-key totals with map-side partial aggregation and join them back to the rows."""
        return self.join(
            rows, rows.groupBy(self.key).agg(*aliased_columns(**aggregates))
        )

    def with_group_totals(
        self, rows: DataFrame, group: str, **aggregates: str
    ) -> DataFrame:
        """Add aggregates by key and ``group``, detecting skew again since only some groups are hot."""
        keyed_df = rows.selectExpr(
            "*", f"to_json(struct({self.key}, {group})) AS group_key"
        )

        def add_totals(df: DataFrame, key_ops: KeyOps) -> DataFrame:
            return key_ops.with_totals(df, **aggregates)

        return apply_by_key(
            materialize(keyed_df, "groups"), "group_key", add_totals
        ).drop("group_key")

    def with_running(self, rows: DataFrame, sums: RunningSums) -> DataFrame:
        """Compute running sums within range partitions, then add cross-partition offsets."""
        return sums.per(self.key).by_slices(rows)

    def with_outline(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        order: Sequence[str],
        summary_spec: KeySummarySpec,
    ) -> DataFrame:
        """Add the lookup and per-key summary columns, reusing the deduplication shuffle."""
        rows = self.spread(rows, *order).distinct()
        sort_key = f"struct({', '.join(order)})"
        aggregates = aliased_columns(
            **{
                name: f"first({name})" for name in lookup_df.columns if name != self.key
            },
            **{
                name: f"min_by({sql}, {sort_key})"
                for name, sql in summary_spec.first.items()
            },
            **{
                name: f"max_by({sql}, {sort_key})"
                for name, sql in summary_spec.last.items()
            },
            **{name: f"min({sql})" for name, sql in summary_spec.least.items()},
        )
        return self.join(
            rows, self.join(rows, lookup_df).groupBy(self.key).agg(*aggregates)
        )

    def in_order(
        self,
        rows: DataFrame,
        order: Sequence[str],
        counts: Mapping[str, str],
        lead_exprs: Mapping[str, str],
    ) -> DataFrame:
        """Add row numbers, counts and lead values per range partition, then adjust across boundaries."""
        num_partitions = max(num_shuffle_partitions(rows), self.tasks)
        partitioned_df = rows.repartitionByRange(num_partitions, self.key, *order)
        # Duplicates share a sort key and therefore a partition, so dropping them needs no shuffle.
        deduplicated_df = partitioned_df.selectExpr(
            "*", "spark_partition_id() AS slice"
        ).distinct()
        # Range boundaries are sampled, so materialize the partitions before reading them twice.
        staged_df = materialize(deduplicated_df, "slices")
        window = f"PARTITION BY slice, {self.key} ORDER BY {', '.join(order)}"
        windowed_df = _add_window_columns(
            staged_df.repartitionById(num_partitions, "slice"),
            window,
            counts,
            lead_exprs,
        )
        adjusted_cols = column_map(
            position="position + carry.position",
            **{name: f"{name} + carry.{name}" for name in counts},
            **{
                name: f"IF(position = carry.size, carry.{name}, {name})"
                for name in lead_exprs
            },
        )
        offsets_df = self._carries(staged_df, order, counts, lead_exprs)
        return (
            windowed_df.join(offsets_df, [self.key, "slice"])
            .withColumns(adjusted_cols)
            .drop("slice", "carry")
        )

    def _carries(
        self,
        staged_df: DataFrame,
        order: Sequence[str],
        counts: Mapping[str, str],
        lead_exprs: Mapping[str, str],
    ) -> DataFrame:
        """Return the row count, offsets and boundary lead values for each key and range partition.

        Offsets are the counts from all preceding partitions, and lead values come from the first row
        of the next one. The result has at most as many rows as partitions plus hot keys.
        """
        sort_key = f"struct({', '.join(order)})"
        partition_stats_df = staged_df.groupBy(self.key, "slice").agg(
            *aliased_columns(size="count(*)"),
            *aliased_columns(
                **{name: f"count_if({sql})" for name, sql in counts.items()}
            ),
            *aliased_columns(
                **{
                    name: f"min_by({sql}, {sort_key})"
                    for name, sql in lead_exprs.items()
                }
            ),
        )
        over = f"OVER (PARTITION BY {self.key} ORDER BY slice)"
        offset_struct = named_struct(
            size="size",
            position=f"sum(size) {over} - size",
            **{name: f"sum({name}) {over} - {name}" for name in counts},
            **{name: f"lead({name}) {over}" for name in lead_exprs},
        )
        return self._join_side(
            partition_stats_df.selectExpr(
                self.key, "slice", f"{offset_struct} AS carry"
            )
        )

    def concatenate(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        text: str,
        separator: str,
        **agg_functions: str,
    ) -> DataFrame:
        """Concatenate in bounded chunks first, so the final task merges only the partial strings."""
        rows = rows.selectExpr(
            "*", f"position DIV {heavy_rows(rows.sparkSession)} AS stretch"
        )
        chunk_agg_functions = {"position": "min", **agg_functions}
        chunks_df = _concat_by_key(
            rows, [*keys, "stretch"], text, separator, chunk_agg_functions
        )
        return _concat_by_key(chunks_df, keys, text, separator, agg_functions)


KeyOps = RegularKeyOps | HotKeyOps


def apply_by_key(
    rows: DataFrame, key: str, transform: Callable[[DataFrame, KeyOps], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to regular and hot keys separately and union the results.

    The transform must process each key independently. It may use ``groupBy`` and ``distinct``
    directly, but anything that needs all rows of a key at once must use the supplied ``KeyOps``.
    """
    if not (hot_key_ops := HotKeyOps.of(rows, key)):
        return transform(repartition_by_key(rows, key), RegularKeyOps(key))
    regular_df, hot_df = hot_key_ops.split(rows)
    return transform(
        repartition_by_key(regular_df, key), RegularKeyOps(key)
    ).unionByName(transform(hot_df, hot_key_ops))


def skew_join(rows: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join a lookup table with at most one row per key, avoiding a shuffle of the hot key rows."""
    if not (hot_key_ops := HotKeyOps.of(rows, key)):
        return rows.join(lookup_df, key, how)
    regular_df, hot_df = hot_key_ops.split(rows)
    return regular_df.join(lookup_df, key, how).unionByName(
        hot_key_ops.join(hot_df, lookup_df, how)
    )
