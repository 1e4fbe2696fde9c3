"""Ordered running sums, including for keys with more rows than a single task can sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelfit.functions.sql import column_map, aliased_columns
from funnelfit.plans.sizing import num_shuffle_partitions
from funnelfit.plans.staging import materialize


@dataclass(frozen=True)
class RunningSums:
    """Named running sums, partitioned by ``within`` and sorted by ``order``, which must have no ties.

    ``up_to`` defines prefix sums (the current and all preceding rows) and ``from_on`` defines suffix
    sums (the current and all following rows). Neither uses subtraction, which avoids catastrophic
    cancellation when a sum is small relative to the total.
    """

    within: Sequence[str]
    order: Sequence[str]
    up_to: Mapping[str, str] = field(default_factory=dict)
    from_on: Mapping[str, str] = field(default_factory=dict)

    def per(self, column: str) -> RunningSums:
        """Return a copy that also partitions by ``column``."""
        return replace(self, within=[column, *self.within])

    def by_windows(self, df: DataFrame, until: str = "CURRENT ROW") -> DataFrame:
        """Add the running sums using window functions. Each group must fit in a single task."""
        partition_by = f"PARTITION BY {', '.join(self.within)}"
        # Reverse the sort for suffix sums: an UNBOUNDED FOLLOWING frame is recomputed for every row.
        for direction, sums in (("ASC", self.up_to), ("DESC", self.from_on)):
            order_by = ", ".join(f"{column} {direction}" for column in self.order)
            over = f"OVER ({partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {until})"
            df = df.select(
                "*",
                *aliased_columns(
                    **{name: f"sum({sql}) {over}" for name, sql in sums.items()}
                ),
            )
        return df

    def by_slices(self, df: DataFrame) -> DataFrame:
        """Compute the sums within evenly sized range partitions, then add cross-partition offsets."""
        num_partitions = num_shuffle_partitions(df)
        sums = {**self.up_to, **self.from_on}
        partitioned_df = df.repartitionByRange(
            num_partitions, *self.within, *self.order
        )
        # Range boundaries are sampled, so materialize the partitions before reading them twice.
        staged_df = materialize(
            partitioned_df.selectExpr("*", "spark_partition_id() AS slice"), "slices"
        )
        staged_df = staged_df.selectExpr(
            "*", f"struct({', '.join(['0', *self.within])}) AS series"
        )
        totals_df = staged_df.groupBy("series", "slice").agg(
            *aliased_columns(
                **{f"of_{name}": f"sum({sql})" for name, sql in sums.items()}
            )
        )
        offset_exprs = (
            {name: f"of_{name}" for name in exprs}
            for exprs in (self.up_to, self.from_on)
        )
        # Only groups that span a boundary need an offset, so there are at most two rows per partition.
        offsets_df = (
            RunningSums(["series"], ["slice"], *offset_exprs)
            .by_windows(totals_df, until="1 PRECEDING")
            .dropna("all", subset=list(sums))
            .select("series", "slice", F.struct(*sums).alias("carry"))
        )
        adjusted_sums = {
            name: f"coalesce({name} + carry.{name}, {name}, carry.{name})"
            for name in sums
        }
        return (
            self.per("slice")
            .by_windows(staged_df.repartitionById(num_partitions, "slice"))
            .join(F.broadcast(offsets_df), ["series", "slice"], "left")
            .withColumns(column_map(**adjusted_sums))
            .drop("series", "slice", "carry")
        )
