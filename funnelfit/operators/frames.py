"""DataFrame helpers for renaming, reordering, transforming and aggregating columns in bulk."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame

from funnelfit.functions.sql import quote_identifier


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, ignoring case as Spark does."""
    if duplicates := [
        name for name, n in Counter(map(str.lower, names)).items() if n > 1
    ]:
        raise ValueError(f"more than one column would be named {', '.join(duplicates)}")


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return the first unused name among ``name``, ``name_2``, ``name_3``, etc., ignoring case."""
    existing_names = set(map(str.lower, existing_names))
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
    return next(
        candidate for candidate in candidates if candidate.lower() not in existing_names
    )


def rename_by_pattern(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Apply regular-expression replacements, in order, to every column name."""
    names = df.columns
    for pattern, replacement in replacements.items():
        names = [re.sub(pattern, replacement, name) for name in names]
    require_distinct_names(names)
    return df.toDF(*names)


def move_to_front(df: DataFrame, *names: str) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    remaining_cols = [name for name in df.columns if name not in names]
    return df.selectExpr(*map(quote_identifier, [*names, *remaining_cols]))


def _apply_to_non_keys(
    df: DataFrame, func: Callable[[Column], Column], keys: Sequence[str]
) -> dict:
    return {
        name: func(df[quote_identifier(name)])
        for name in df.columns
        if name not in keys
    }


def map_columns(
    df: DataFrame, func: Callable[[Column], Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Apply ``func`` to every non-key column."""
    return df.withColumns(_apply_to_non_keys(df, func, keys))


def aggregate_columns(
    df: DataFrame, func: Callable[[Column], Column], keys: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and aggregate every non-key column with ``func``."""
    agg_cols = (
        column.alias(name)
        for name, column in _apply_to_non_keys(df, func, keys).items()
    )
    return df.groupBy(*map(quote_identifier, keys)).agg(*agg_cols)
