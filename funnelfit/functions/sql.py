"""Helpers for building Spark SQL expressions.

The library passes expressions to DataFrame calls as SQL strings. Catalyst plans them exactly like
``Column`` trees, but a string takes one JVM round trip instead of a dozen per operator, which
matters for the wide expressions in choice models.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE_LABEL = "(none)"

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .,:()>-]*")


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` and ``agg``."""
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]


def column_map(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a SQL literal. Strings with special characters are hex-encoded to avoid escaping."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{float(value)!r}')"
        case Decimal():
            return f"{value:f}BD"
        case str() if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        case str():
            return f"string({literal(value.encode())})"
        case bytes() | bytearray():
            return f"X'{value.hex()}'"
        case datetime.datetime():
            return f"TIMESTAMP_NTZ'{value}'"
        case datetime.date():
            return f"DATE'{value}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def is_in(value: str, options: Iterable[object]) -> str:
    """Build a null-safe ``IN`` predicate; a null value matches only a ``None`` option."""
    options = list(options)
    in_list = ", ".join(literal(option) for option in options if option is not None)
    if not in_list:
        return f"({value} IS NULL)" if options else "false"
    null_check = "IS NULL OR" if None in options else "IS NOT NULL AND"
    return f"({value} {null_check} {value} IN ({in_list}))"


def recode(value: str, mapping: Mapping[object, object], default: object = None) -> str:
    """Map codes to new values, using the default for unmapped and null codes."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {literal(default)} END"


def case_index_of(value: str, options: Sequence[object]) -> str:
    """Return the value's zero-based index in ``options``, or null if not found."""
    return recode(value, {option: index for index, option in enumerate(options)})


def array_index_of(value: str, options: Sequence[object]) -> str:
    """Like ``case_index_of``, for lists too long for a ``CASE``; return -1 if not found."""
    return f"(array_position(array({', '.join(map(literal, options))}), {value}) - 1)"


def case_when(conditions: Mapping[str, str], default: str | None = "ok") -> str:
    """Build a ``CASE`` expression that returns the label of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def in_sample(key: str, fraction: float, seed: int = 0) -> str:
    """Build a predicate that selects a deterministic, hash-based sample of keys."""
    if not 0 <= fraction <= 1:
        raise ValueError("the fraction must lie between 0 and 1")
    return f"shiftrightunsigned(xxhash64({key}, {seed}), 11) < {int(fraction * 2**53)}"


def fill_null_label(expr: str) -> str:
    """Replace null with ``NONE_LABEL``, for use in report key columns."""
    return f"coalesce({expr}, {literal(NONE_LABEL)})"


def all_finite(expressions: Iterable[str]) -> str:
    """Check that no expression is null, NaN or infinite. Spark orders NaN above infinity."""
    predicate = " AND ".join(f"abs({expr}) < double('inf')" for expr in expressions)
    return f"coalesce({predicate}, false)" if predicate else "true"


def clip_at_zero(expr: str) -> str:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return f"IF({expr} < 0, 0, {expr})"


def zero_below(expr: str, threshold: float) -> str:
    """Replace values below ``threshold`` with 0."""
    return f"IF({expr} < {literal(threshold)}, 0D, {expr})"


def sum_exprs(expressions: Iterable[str]) -> str:
    """Sum the expressions, returning 0 if there are none."""
    return f"({' + '.join(expressions) or '0'})"


def count_true(conditions: Iterable[str]) -> str:
    """Count the true conditions, treating null as false."""
    return sum_exprs(f"IF({condition}, 1, 0)" for condition in conditions)


def greatest_of(expressions: Iterable[str]) -> str:
    """Return the largest non-null value of one or more expressions."""
    expressions = list(expressions)
    return (
        expressions[0]
        if len(expressions) == 1
        else f"greatest({', '.join(expressions)})"
    )


def share_of_total(expr: str, partition_by: Sequence[str] = ()) -> str:
    """Return a row's share of its group total, or null if the total is 0. For aggregated rows."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"try_divide({expr}, sum({expr}) OVER ({partition_clause}))"


def seconds_between(start: str, end: str) -> str:
    """Return elapsed seconds, independent of the session time zone."""
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"


def microseconds_between(start: str, end: str) -> str:
    """Return elapsed microseconds as an exact integer, independent of the session time zone."""
    return f"bigint(CAST({end} - {start} AS DECIMAL(18, 6)) * 1000000)"


def named_struct(**fields: str) -> str:
    """Build a struct with the given field names."""
    return f"struct({', '.join(f'{sql} AS {quote_identifier(name)}' for name, sql in fields.items())})"


def inline_structs(structs: Iterable[str]) -> str:
    """Build an expression that explodes each input row into one row per struct."""
    return f"inline(array({', '.join(structs)}))"
