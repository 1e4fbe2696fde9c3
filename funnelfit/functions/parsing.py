"""SQL expressions for strict string parsing. Malformed input yields null, never an error."""

from __future__ import annotations

from funnelfit.functions.sql import all_finite, literal

# Accepted formats. Spark's casts are more lenient: they accept '2d', 'Inf' or a date with no time.
DIGITS = "[0-9]+"
KEY = "[0-9]{1,18}"
DECIMAL_NUMBER = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
EPOCH_SECONDS = "[0-9]{1,10}"
DATE_AND_TIME = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}( UTC)?"
)


def _full_match(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def parse_key(text: str) -> str:
    """Parse 1 to 18 ASCII digits as a BIGINT, ignoring leading and trailing spaces."""
    text = f"trim({text})"
    return f"IF({_full_match(text, KEY)}, try_cast({text} AS BIGINT), NULL)"


def parse_number(text: str) -> str:
    """Parse a finite DOUBLE with an optional sign, decimal point and exponent."""
    text = f"trim({text})"
    number = f"try_cast({text} AS DOUBLE)"
    return f"IF({_full_match(text, DECIMAL_NUMBER)} AND {all_finite([number])}, {number}, NULL)"


def parse_utc_time(text: str) -> str:
    """Parse epoch seconds or ``YYYY-MM-DD HH:MM:SS`` with optional `` UTC`` as TIMESTAMP_NTZ."""
    text = f"trim({text})"
    return f"""CASE
        WHEN {_full_match(text, EPOCH_SECONDS)}
        THEN TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, try_cast({text} AS BIGINT))
        WHEN {_full_match(text, DATE_AND_TIME)}
        THEN try_cast(replace({text}, ' UTC') AS TIMESTAMP_NTZ)
    END"""


def prefixed_key(prefix: str, digits: str) -> str:
    """Prepend the prefix to a digit string, preserving leading zeros."""
    digits = f"trim({digits})"
    return (
        f"IF({_full_match(digits, DIGITS)}, concat({literal(prefix)}, {digits}), NULL)"
    )
