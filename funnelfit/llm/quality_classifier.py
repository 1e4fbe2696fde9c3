"""Score document quality using weak supervision.

Overlapping heuristics vote on every document, and expectation-maximisation estimates their
accuracies. The posterior labels then train a linear classifier on hashed words and hashed,
log-binned text signals, giving a continuous score where the heuristics only give discrete votes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelfit.functions.sql import in_sample, literal, aliased_columns
from funnelfit.llm.frames import select_texts
from funnelfit.llm.label_model import LabelModel, fit_by_class, sigmoid, vote
from funnelfit.llm.signals import with_signals, split_words
from funnelfit.plans.staging import materialize

TRAINING_ROWS = 20_000
TRAINING_WORDS = 10_000_000

# Maps each signal to its SQL conditions for a positive and a negative vote.
HEURISTICS = {
    "n_words": (">= 50", "< 15"),
    "mean_word_length": ("BETWEEN 4 AND 7", "NOT BETWEEN 3 AND 10"),
    "stop_word_ratio": (
        "BETWEEN 0.12 AND 0.6",
        "NOT BETWEEN 0.04 AND 0.7 AND n_words >= 15",
    ),
    "distinct_word_ratio": ("> 0.4", "< 0.2 AND n_distinct_words < 1000"),
    "stutter_ratio": ("< 0.05", "> 0.2"),
    "non_letter_ratio": ("< 0.1", "> 0.3"),
    "symbol_ratio": ("< 0.02", "> 0.1"),
    "exclamation_ratio": ("< 0.02", "> 0.2"),
    "capital_ratio": ("< 0.15", "> 0.4"),
    "dup_line_char_ratio": ("< 0.1", "> 0.4"),
}

_NUM_BUCKETS = 2**18
_EPOCHS = 3
_LEAST_UPDATES = 10_000
_STEP_SIZE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """The heuristics, their estimated accuracies, and the classifier's weight per hash bucket."""

    heuristics: Mapping[str, tuple[str, str]]
    labellers: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (probability of high quality) and ``kept`` flag.

        No shuffle is required. Text that is null or has no words scores 0, long text is not
        truncated, and the threshold is inclusive. Duplicate rows and rows with a null ``doc_id``
        are scored normally, extra columns are ignored, and empty input returns no rows. An
        untrained model scores 0.5 for any text that contains words.
        """
        return _score_features(
            _extract_features(select_texts(docs), self.heuristics),
            self.weights,
            threshold,
        )


def train_quality_model(
    docs: DataFrame,
    heuristics: Mapping[str, tuple[str, str]] = HEURISTICS,
    training_rows: int = TRAINING_ROWS,
    training_words: int = TRAINING_WORDS,
) -> QualityModel:
    """Estimate heuristic accuracies from all rows, and fit the classifier on a bounded sample.

    Sampling is deterministic by id and text, and capped at about ``training_rows`` rows or
    ``training_words`` words, whichever gives the smaller sample. The sample is deduplicated.
    """
    return _fit_model(
        _extract_features(select_texts(docs), heuristics),
        heuristics,
        training_rows,
        training_words,
    )


def train_and_score_corpus(
    docs: DataFrame,
    heuristics: Mapping[str, tuple[str, str]] = HEURISTICS,
    threshold: float = 0.5,
    training_rows: int = TRAINING_ROWS,
    training_words: int = TRAINING_WORDS,
) -> tuple[QualityModel, DataFrame]:
    """Train a quality model and score the same documents with it.

    Equivalent to ``train_quality_model`` followed by ``score``, including for edge cases, but reads
    the texts only once. Votes and hashed features are materialized in the shared directory and
    reused for accuracy estimation, sampling and scoring.
    """
    features_df = materialize(
        _extract_features(select_texts(docs), heuristics), "quality-features"
    )
    model = _fit_model(features_df, heuristics, training_rows, training_words)
    return model, _score_features(features_df, model.weights, threshold)


def _fit_model(
    features_df: DataFrame,
    heuristics: Mapping[str, tuple[str, str]],
    training_rows: int,
    training_words: int,
) -> QualityModel:
    agg_columns = aliased_columns(n_rows="count(*)", n_words="sum(n_words)")
    patterns = sorted(features_df.groupBy("votes").agg(*agg_columns).collect())
    votes = np.array([pattern.votes for pattern in patterns]).reshape(
        -1, len(heuristics)
    )
    label_model = fit_by_class(
        votes, np.array([pattern.n_rows for pattern in patterns])
    )

    sample_fraction = 1 / max(
        sum(pattern.n_rows for pattern in patterns) / training_rows,
        sum(pattern.n_words for pattern in patterns) / training_words,
        1,
    )
    sample = features_df.where(in_sample("draw", sample_fraction)).selectExpr(
        "votes", "words", "levels", "xxhash64(words, levels, doc_id) AS place"
    )
    sample = sample.dropDuplicates(["place"]).toArrow().sort_by("place")
    votes = (
        sample["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(heuristics))
    )
    weights = _fit_logistic_regression(
        list(_iter_feature_vectors(sample)), label_model.posterior(votes)
    )
    return QualityModel(heuristics, label_model, weights)


def _score_features(
    features_df: DataFrame, weights: np.ndarray, threshold: float
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array(
                [
                    weights[indices] @ values
                    for indices, values in _iter_feature_vectors(batch)
                ]
            )
            scores = sigmoid(margins) * (batch["words"].value_lengths().to_numpy() > 0)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    input_df = features_df.select("doc_id", "words", "levels")
    scores_df = input_df.mapInArrow(score_batches, "doc_id bigint, score double")
    return scores_df.selectExpr("*", f"score >= {literal(threshold)} AS kept")


def _votes_sql(heuristics: Mapping[str, tuple[str, str]]) -> str:
    vote_exprs = (
        vote(f"{name} {positive}", f"{name} {negative}")
        for name, (positive, negative) in heuristics.items()
    )
    return f"array({', '.join(vote_exprs)})"


def _extract_features(
    df: DataFrame, heuristics: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute each row's votes and the hash buckets of its distinct words and log2-binned signals.

    ``draw`` is the sampling hash, and ``n_words`` counts towards the sample's word limit.
    """
    bin_exprs = (
        f"hash('{name}', floor(log2({name} + 0.01))) & {_NUM_BUCKETS - 1}"
        for name in heuristics
    )
    return with_signals(df, [*heuristics, "n_words"]).selectExpr(
        "doc_id",
        "n_words",
        "xxhash64(doc_id, text) AS draw",
        f"{_votes_sql(heuristics)} AS votes",
        f"array_distinct(transform({split_words('text')}, w -> hash(w) & {_NUM_BUCKETS - 1})) AS words",
        f"array({', '.join(bin_exprs)}) AS levels",
    )


def _iter_feature_vectors(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sparse (indices, values) per row. Words are L2-normalised; each signal bin is 1."""
    for words, signal_bins in zip(batch["words"], batch["levels"]):
        values = np.ones(len(words) + len(signal_bins), np.float32)
        values[: len(words)] /= np.sqrt(len(words))
        yield np.concatenate(
            [words.values.to_numpy(), signal_bins.values.to_numpy()]
        ), values


def _fit_logistic_regression(
    vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels using SGD with linear learning rate decay."""
    weights = np.zeros(_NUM_BUCKETS)
    n_steps = max(_EPOCHS * len(vectors), _LEAST_UPDATES) if vectors else 0
    for step in range(n_steps):
        indices, values = vectors[row := step % len(vectors)]
        error = labels[row] - sigmoid(weights[indices] @ values)
        weights[indices] += _STEP_SIZE * (1 - step / n_steps) * error * values
    return weights
