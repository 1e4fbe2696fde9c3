"""Find personal data by weak supervision, using built-in functions only.

Patterns propose spans, on which regex, gazetteer and context labellers vote. Their reliabilities
come from expectation-maximisation over the whole corpus, and the posterior labels train a logistic
span classifier. Both fits see only the counts of each combination of a few small features, and
the classifier is compiled back into an expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from funnelfit.functions.sql import sum_exprs, literal, recode, named_struct
from funnelfit.llm.frames import pack_rows, select_texts, unpack_with_text
from funnelfit.llm.label_model import fit_symmetric, sigmoid
from funnelfit.llm.personal_kinds import KINDS, LABELLERS, PersonalDataKind
from funnelfit.llm.spans import let, find_matches, replace_spans, prefix_scan
from funnelfit.plans.staging import materialize

_SHAPE_FEATURES = {
    "size_class": "int(least(log2(length(m.found)), 6))",
    "digit_class": "int(3 * regexp_count(m.found, '[0-9]') / length(m.found))",
}
_CATEGORICAL_FEATURES = ("kind", *_SHAPE_FEATURES)
_UNSUPPORTED_LABEL = 0.05
_RIDGE, _NEWTON_STEPS = 0.01, 50


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeller accuracies and logistic regression weights for votes and categories."""

    kinds: Sequence[PersonalDataKind]
    reliabilities: Mapping[str, float]
    vote_weights: Mapping[str, float]
    category_weights: Mapping[str, Mapping[object, float]]

    def spans(self, candidates: str) -> str:
        """Build SQL for accepted spans, dropping those inside an earlier span unless ``certain``."""
        logit_terms = [
            f"c.{name} * {literal(weight)}"
            for name, weight in self.vote_weights.items()
        ]
        logit_terms += [
            recode(f"c.{name}", weights, 0.0)
            for name, weights in self.category_weights.items()
            if weights
        ]
        span_expr = (
            "struct(c.start AS start, c.rank AS rank, c.kind AS kind, c.end AS end, "
            f"c.certain AS certain, 1 / (1 + exp(-{sum_exprs(logit_terms)})) AS probability)"
        )
        scored_spans = f"transform({candidates}, c -> {span_expr})"
        return let(
            "filter(accepted, (s, i) -> s.certain OR i = 0 OR s.end > reach[i - 1])",
            accepted=f"sort_array(filter({scored_spans}, s -> s.certain OR s.probability > 0.5))",
            span_ends="transform(accepted, s -> s.end)",
            reach=prefix_scan("span_ends", "greatest({}, {})"),
        )


def find_personal_data(
    docs: DataFrame, kinds: Sequence[PersonalDataKind] = KINDS
) -> DataFrame:
    """Train a classifier in one scan of ``docs`` and return each row's ``doc_id`` and ``spans``.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets, a predicted ``probability``
    and its kind's ``certain`` flag. Spans are sorted by start, then by position in ``kinds``.

    Null or empty text has no spans, and long text is not truncated. A probability of exactly 0.5
    is classified as negative. Duplicate rows and rows with null ids are all counted and returned.
    Extra columns are ignored, and empty input returns no rows.
    """
    candidates = select_texts(docs).selectExpr(
        "doc_id", f"{_candidate_spans_sql(kinds)} AS candidates"
    )
    candidates = materialize(candidates, "personal-candidates")
    classifier = _fit_classifier(candidates.selectExpr("inline(candidates)"), kinds)
    return candidates.selectExpr("doc_id", f"{classifier.spans('candidates')} AS spans")


def train_span_classifier(
    docs: DataFrame, kinds: Sequence[PersonalDataKind] = KINDS
) -> SpanClassifier:
    """Train the classifier used by ``find_personal_data``, for reuse on any documents."""
    return _fit_classifier(
        select_texts(docs).selectExpr(f"inline({_candidate_spans_sql(kinds)})"), kinds
    )


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each detected span with a placeholder for its kind, such as ``[EMAIL]``.

    All other text is unchanged, including null and empty values, and long text is redacted in full.
    Overlapping spans use the kind of the first. Duplicate rows are each redacted, extra columns of
    any name are preserved, ``n_chars`` is updated, and empty input returns no rows.
    """
    spans = classifier.spans(_candidate_spans_sql(classifier.kinds))
    return unpack_with_text(
        pack_rows(docs),
        replace_spans("row.text", spans, "concat('[', upper(s.kind), ']')"),
    )


def _candidate_spans_sql(kinds: Sequence[PersonalDataKind]) -> str:
    """Build SQL for candidate spans in ``text``, with votes and features but no matched text."""
    candidate_arrays = []
    for rank, kind in enumerate(kinds):
        matches = find_matches("text", kind.pattern, kind.needs)
        matches = f"filter({matches}, m -> {kind.valid})" if kind.certain else matches
        literal_fields = {
            "kind": literal(kind.name),
            "rank": str(rank),
            "certain": literal(kind.certain),
        }
        candidate = named_struct(
            **literal_fields,
            start="m.start",
            end="m.end",
            **kind.votes,
            **_SHAPE_FEATURES,
        )
        candidate_arrays.append(f"transform({matches}, m -> {candidate})")
    return let(f"concat({', '.join(candidate_arrays)})", has_digit="text RLIKE '[0-9]'")


def _fit_classifier(
    candidates: DataFrame, kinds: Sequence[PersonalDataKind]
) -> SpanClassifier:
    # Safe to collect: at most 81 vote patterns times 28 shape feature combinations per kind.
    groups = sorted(
        candidates.groupBy(*LABELLERS, *_CATEGORICAL_FEATURES).count().collect()
    )
    counts = np.array([group["count"] for group in groups], float)
    votes = np.array([group[: len(LABELLERS)] for group in groups]).reshape(
        -1, len(LABELLERS)
    )
    label_model = fit_symmetric(votes, counts)
    labels = np.where(
        votes.any(axis=1), label_model.posterior(votes), _UNSUPPORTED_LABEL
    )

    levels = sorted(
        {(name, group[name]) for group in groups for name in _CATEGORICAL_FEATURES}
    )
    indicators = [[group[name] == value for group in groups] for name, value in levels]
    weights = _fit_logistic_regression(
        np.column_stack([votes, *indicators]), labels, counts
    ).tolist()
    category_weights = {name: {} for name in _CATEGORICAL_FEATURES}
    for (name, value), weight in zip(levels, weights[len(LABELLERS) :]):
        category_weights[name][value] = weight
    reliabilities = dict(zip(LABELLERS, label_model.on_positives.tolist()))
    return SpanClassifier(
        kinds, reliabilities, dict(zip(LABELLERS, weights)), category_weights
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft labels using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    ridge = _RIDGE * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predictions = sigmoid(features @ weights)
        gradient = features.T @ (counts * (labels - predictions)) - ridge @ weights
        hessian = (
            features.T * (counts * predictions * (1 - predictions)) @ features + ridge
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights
