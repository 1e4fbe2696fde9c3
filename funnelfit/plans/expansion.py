"""Cross join rows with a dimension table to produce dense grids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row

from funnelfit.functions.sql import (
    inline_structs,
    literal,
    aliased_columns,
    quote_identifier,
    named_struct,
)
from funnelfit.plans.sizing import num_shuffle_partitions
from funnelfit.plans.staging import materialize

MAX_INLINE_ENTRIES = 1000

_KEYS_PER_TASK = 4


def _typed_record(row: Row, dtypes: list[tuple[str, str]]) -> str:
    return named_struct(
        **{name: f"CAST({literal(row[name])} AS {dtype})" for name, dtype in dtypes}
    )


def cross_join_dimension(
    df: DataFrame,
    key: str,
    dimension_df: DataFrame,
    max_inline_entries: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Cross join ``df``, whose rows are identified by ``key``, with a dimension table.

    A dimension with at most ``max_inline_entries`` rows is inlined in the query plan and needs no
    shuffle. A larger one is bucketed into arrays of about that size. The arrays are attached with a
    salted equi-join and exploded afterwards, so the cross product itself is never shuffled.
    """
    dimension_rows = dimension_df.take(max_inline_entries + 1)
    if 0 < len(dimension_rows) <= max_inline_entries:
        dtypes = dimension_df.dtypes
        return df.selectExpr(
            "*", inline_structs(_typed_record(row, dtypes) for row in dimension_rows)
        )
    dimension_df = materialize(dimension_df, "dimension")
    num_buckets = max(math.ceil(dimension_df.count() / max_inline_entries), 1)
    # Replicate each bucket across several salts; too few join keys would leave most tasks idle.
    num_salts = math.ceil(_KEYS_PER_TASK * num_shuffle_partitions(df) / num_buckets)
    bucketed_df = (
        dimension_df.selectExpr(
            f"pmod(xxhash64(*), {num_buckets}) AS entry_pack", "struct(*) AS entry"
        )
        .groupBy("entry_pack")
        .agg(*aliased_columns(entries="collect_list(entry)"))
        .selectExpr("*", f"explode(sequence(0L, {num_salts - 1})) AS entry_lane")
    )
    return (
        df.selectExpr(
            "*", f"pmod(xxhash64({quote_identifier(key)}), {num_salts}) AS entry_lane"
        )
        .selectExpr("*", f"explode(sequence(0L, {num_buckets - 1})) AS entry_pack")
        .join(bucketed_df, ["entry_pack", "entry_lane"])
        .selectExpr(*map(quote_identifier, df.columns), "inline(entries)")
    )
