"""Text quality signals: per-document counts and ratios, built as SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable
from string import whitespace

from pyspark.sql import DataFrame

from funnelfit.functions.sql import column_map, literal, named_struct
from funnelfit.llm.spans import let

WORD = r"[^\x20\x09-\x0D]+"
_LETTERLESS_WORD = r"[^\s\p{L}](?<!\S[^\s\p{L}])[^\s\p{L}]*+(?!\S)"
# Matches the bulk of typical prose. Stripped once so other character counts scan only the rest.
_LOWERCASE_OR_SPACE_RUN = "[a-z ]++"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "distinct_word_ratio": ("n_distinct_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def split_words(text: str) -> str:
    """Build SQL that splits ``text`` into words on ASCII whitespace."""
    # Spark splits on a single character without using a regex, which is much faster.
    for separator in "\t\n\v\f\r":
        text = f"replace({text}, {literal(separator)}, ' ')"
    return f"array_remove(split({text}, ' '), '')"


def with_signals(
    df: DataFrame, names: Iterable[str], stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """Add the requested signals for a non-null ``text`` column, plus the counts they depend on.

    Lines are split on line feeds, ignoring blank lines. A ratio with a zero denominator is 0.
    """
    names, count_exprs = list(names), _count_expressions(stop_words)
    required = dict.fromkeys(
        count for name in names for count in RATIOS.get(name, (name,))
    )
    if unknown := required.keys() - count_exprs.keys():
        raise ValueError(f"unknown signals: {', '.join(sorted(unknown))}")
    counts = named_struct(**{name: f"bigint({count_exprs[name]})" for name in required})
    bindings = {
        "words": split_words("text"),
        "lines": f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD)})",
        "marks": f"regexp_replace(text, {literal(_LOWERCASE_OR_SPACE_RUN)}, '')",
    }
    used_bindings = {
        name: sql for name, sql in bindings.items() if re.search(rf"\b{name}\b", counts)
    }
    ratios = {
        name: "coalesce(try_divide({}, {}), 0)".format(*RATIOS[name])
        for name in names
        if name in RATIOS
    }
    # Emit the counts from a generator so they are computed once, however often they are referenced.
    counts_df = df.selectExpr("*", f"inline(array({let(counts, **used_bindings)}))")
    return counts_df.withColumns(column_map(**ratios))


def _count_expressions(stop_words: Iterable[str]) -> dict[str, str]:
    case_variants = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )
    return {
        "n_words": "size(words)",
        "word_chars": _chars("words"),
        "n_symbols": _occurrences("[#*$%&|<>]"),
        "n_stop_words": f"size(filter(words, w -> w IN ({', '.join(map(literal, case_variants))})))",
        "n_letterless_words": _occurrences(_LETTERLESS_WORD, "text"),
        "n_distinct_words": "size(array_distinct(words))",
        "n_stutters": "size(filter(words, (w, i) -> i > 0 AND w = words[i - 1]))",
        "n_repeat_words": _count_repeated_words(),
        "n_exclamations": _occurrences("!"),
        "n_capitals": _occurrences(r"\p{Lu}"),
        "n_non_letters": _occurrences(r"[^\s\p{L}\p{M}]"),
        "n_lines": "size(lines)",
        "line_chars": _chars("lines"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "dup_line_chars": f"{_chars('lines')} - {_chars('array_distinct(lines)')}",
        "n_bullet_lines": _count_matching_lines(r"^[-*•]\s", "left({}, 2)"),
        "n_ellipsis_lines": _count_matching_lines(r"(\.\.\.|…)$", "right({}, 3)"),
    }


def _chars(strings: str) -> str:
    return f"length(concat_ws('', {strings}))"


def _occurrences(pattern: str, text: str = "marks") -> str:
    return f"regexp_count({text}, {literal(pattern)})"


def _count_matching_lines(pattern: str, slice_template: str) -> str:
    """Build SQL that counts trimmed lines whose selected prefix or suffix matches ``pattern``."""
    trimmed = f"btrim(line, {literal(whitespace)})"
    return f"size(filter(lines, line -> {slice_template.format(trimmed)} RLIKE {literal(pattern)}))"


def _count_repeated_words() -> str:
    """Build SQL that counts the words covered by duplicate word trigrams.

    Each trigram is packed into an integer (hash in the high bits, position in the low bits) and
    sorted so that duplicates are adjacent. Only trigrams that share a hash are compared as text.
    """
    trigram = "words[i], words[i + 1], words[i + 2]"
    hashes = f"transform(sequence(0, size(words) - 3), i -> shiftleft(xxhash64({trigram}), 31) | i)"
    candidates = (
        f"transform(suspects, i -> struct(concat_ws(' ', {trigram}) AS gram, i AS at))"
    )
    covered_count = let(
        "size(array_distinct(flatten(transform(repeated, w -> array(w.at, w.at + 1, w.at + 2)))))",
        suspects=f"transform({_items_with_duplicate_keys('shiftright({}, 31)', hashes)}, h -> int(h & {2**31 - 1}))",
        repeated=_items_with_duplicate_keys("{}.gram", candidates),
    )
    return f"IF(size(words) < 3, 0, {covered_count})"


def _items_with_duplicate_keys(key_template: str, items: str) -> str:
    """Build SQL that keeps items with a duplicate key. The key must be their leading sort key."""
    key, prev_key, next_key = map(
        key_template.format, ("item", "get(sorted, n - 1)", "get(sorted, n + 1)")
    )
    duplicates = (
        f"filter(sorted, (item, n) -> {key} = {prev_key} OR {key} = {next_key})"
    )
    return let(duplicates, sorted=f"sort_array({items})")
