"""Filter low-quality documents with threshold rules, using built-in expressions and no shuffle.

The default thresholds are adapted from Rae et al. (2021), "Scaling Language Models".
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelfit.functions.sql import column_map, literal
from funnelfit.llm.frames import pack_rows, select_texts, unpack_rows
from funnelfit.llm.signals import STOP_WORDS, with_signals


@dataclass(frozen=True)
class Rule:
    """Inclusive lower and upper bounds for a count or ratio defined in ``signals``."""

    signal: str
    least: float = 0.0
    most: float = float("inf")

    @property
    def failure(self) -> str:
        """A SQL expression that returns the signal name if the rule fails, otherwise null."""
        in_range = (
            f"{self.signal} BETWEEN {literal(self.least)} AND {literal(self.most)}"
        )
        return f"IF({in_range}, NULL, {literal(self.signal)})"


BASE_RULES = (Rule("n_words", least=50), Rule("repeat_word_ratio", most=0.5))
PROSE_RULES = (
    *BASE_RULES,
    Rule("mean_word_length", least=3, most=10),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.05),
    Rule("letterless_word_ratio", most=0.3),
    Rule("capital_ratio", most=0.4),
    Rule("stutter_ratio", most=0.2),
    Rule("dup_line_ratio", most=0.5),
    Rule("dup_line_char_ratio", most=0.3),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
)


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, the signals used by the rules, ``failed_rules`` and ``kept``.

    All signals are 0 for null or empty text, long text is not truncated, and thresholds are
    inclusive. Duplicate rows and rows with a null ``doc_id`` are evaluated normally, extra columns
    are ignored, and empty input returns no rows. Pass ``stop_words`` to support other languages.
    """
    return _with_rule_results(select_texts(docs), rules, stop_words).drop("text")


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_rules``, with all their columns unchanged."""
    return unpack_rows(
        _with_rule_results(pack_rows(docs), rules, stop_words).where("kept")
    )


def _with_rule_results(
    df: DataFrame, rules: Sequence[Rule], stop_words: Iterable[str]
) -> DataFrame:
    if not rules:
        raise ValueError("there must be at least one rule")
    failed_rules_expr = (
        f"array_compact(array({', '.join(rule.failure for rule in rules)}))"
    )
    return (
        with_signals(df, (rule.signal for rule in rules), stop_words)
        .withColumns(column_map(failed_rules=failed_rules_expr))
        .withColumns(column_map(kept="size(failed_rules) = 0"))
    )
