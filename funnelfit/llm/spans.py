"""SQL expressions that find, format and replace text spans, using only built-in functions.

Offsets are zero-based code point positions, and end offsets are exclusive. A text of length n with
m spans costs O(n + m log m), so even texts made up entirely of matches are cheap to process.
"""

from __future__ import annotations

from funnelfit.functions.sql import literal

CONTEXT_CHARS = 40
_PAGE_CHARS = 1024


def let(body: str, **values: str) -> str:
    """Bind SQL expressions to names that later bindings and ``body`` can reference.

    Each expression is evaluated once. A column alias does not guarantee this, as the optimiser may
    inline its expression into a lambda, where it would run for every element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_name: str, combine: str = "{} + {}") -> str:
    """Build SQL for an inclusive prefix scan of a named array, using recursive doubling.

    ``combine`` defaults to addition and may be any associative operation.
    """
    stride = "shiftleft(1, step)"
    combined = combine.format("total", f"totals[place - {stride}]")
    return (
        f"aggregate(sequence(0, int(log2(size({array_name}) + 1))), {array_name}, (totals, step) -> "
        f"transform(totals, (total, place) -> IF(place < {stride}, total, {combined})))"
    )


def find_matches(text: str, pattern: str, prefilter: str = "true") -> str:
    """Build SQL for the leftmost non-overlapping matches of a Java regex.

    Each match has ``found``, ``start``, ``end``, and ``before`` and ``after`` context that stops at
    adjacent matches. The pattern must never produce a zero-length match. ``prefilter`` is a cheap
    predicate that must hold for every text containing a match.
    """
    pattern = literal(pattern)
    match = (
        "struct(found AS found, ends[i] - length(found) AS start, ends[i] AS end, "
        f"right(gaps[i], {CONTEXT_CHARS}) AS before, left(gaps[i + 1], {CONTEXT_CHARS}) AS after)"
    )
    return let(
        f"transform(hits, (found, i) -> {match})",
        hits=f"IF({prefilter}, regexp_extract_all({text}, {pattern}, 0), array())",
        gaps=f"IF(size(hits) > 0, split({text}, {pattern}), array())",
        strides="transform(hits, (found, i) -> length(gaps[i]) + length(found))",
        ends=prefix_scan("strides"),
    )


def format_spans(spans: str) -> str:
    """Build SQL that formats spans as comma-separated ``kind:start:end`` entries."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def count_where(spans: str, condition: str) -> str:
    """Build SQL that counts the spans satisfying ``condition``, which refers to each as ``s``."""
    return f"bigint(size(filter({spans}, s -> {condition})))"


def replace_spans(text: str, spans: str, placeholder: str) -> str:
    """Build SQL that replaces each span ``s`` in ``text`` with ``placeholder``.

    Spans must be sorted by start. Overlapping spans are merged and use the first one's placeholder.
    """
    return let(
        f"IF(size(cut) = 0, {text}, {_replace_spans_sql(text, placeholder)})",
        cut=f"coalesce({spans}, array())",
    )


def _replace_spans_sql(text: str, placeholder: str) -> str:
    segment = f"IF(s.start < done[i], '', concat({_paged_substring('done[i]', 's.start')}, {placeholder}))"
    suffix = f"substring({text}, done[size(cut)] + 1)"
    return let(
        f"concat(array_join(transform(cut, (s, i) -> {segment}), ''), {suffix})",
        pages=f"regexp_extract_all({text}, '(?s).{{1,{_PAGE_CHARS}}}+', 0)",
        ends="concat(array(0), transform(cut, s -> s.end))",
        done=prefix_scan("ends", "greatest({}, {})"),
    )


def _paged_substring(start: str, end: str) -> str:
    """Build SQL that extracts a substring from a text split into fixed-size ``pages``.

    Calling ``substring`` on the full text would scan from the beginning every time.
    """
    first_page = f"{start} DIV {_PAGE_CHARS}"
    last_page = f"{end} DIV {_PAGE_CHARS}"
    page_text = f"array_join(transform(sequence({first_page}, {last_page}), page -> pages[page]), '')"
    return f"substring({page_text}, {start} % {_PAGE_CHARS} + 1, {end} - {start})"
