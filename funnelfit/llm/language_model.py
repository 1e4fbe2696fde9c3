"""Score documents with an n-gram model trained on the same corpus, using deleted interpolation.

A token's probability interpolates a uniform estimate and the maximum-likelihood estimate of each
order. Weights are bucketed by the longest context seen in training and the log2 of its count. They
are learned by expectation-maximisation with leave-one-out counts: each training document is
predicted from all the others (Jelinek and Mercer, 1980).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelfit.llm.count_exchange import KeyRuns
from funnelfit.llm.ngram_counts import Chunk, CountedCorpus, count_ngrams
from funnelfit.session import override_settings

HELD_OUT = "crc32(string(doc_id)) % 7 = 2"
MAX_ORDER = 4

_COUNT_LEVELS = 64
_SHARE_LEVELS = 24
_EM_STEPS, _EM_TOLERANCE = 500, 1e-6
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)
# Each pass is materialized or collected, so Spark can delete its shuffle files immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def score_documents(
    docs: DataFrame, held_out: str = HELD_OUT, order: int = 3
) -> DataFrame:
    """Train on rows where the SQL predicate ``held_out`` is not true, then score all rows.

    ``score`` is the log10 probability of a text's ``n_tokens`` tokens, including the end token.
    ``base_score`` is the same under a unigram model with add-one smoothing. ``n_known`` counts the
    tokens seen among the ``train_tokens`` training tokens; the rest map to a single unknown token.
    The counts include each training document's own n-grams, so scores of held-out and training
    rows are not comparable.

    Null or empty text has only the end token, and long text is not truncated. Duplicate rows are
    counted and scored separately, rows with a null id are used for training by default, and extra
    columns are ignored. Without training rows all scores are 0. Empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    with override_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        corpus = count_ngrams(docs, held_out, order)
        weights = learn_weights(corpus)
    return score(corpus, weights)


def learn_weights(corpus: CountedCorpus) -> np.ndarray:
    """Learn mixture weights, indexed by number of orders with a seen context, count level and order.

    A single pass aggregates training tokens into cells whose normalised estimates match within a
    factor of two at every order. The number of cells per bucket is bounded, so all EM iterations
    for a bucket run in one task, using each cell's token count and mean normalised estimates.
    """
    totals = corpus.train_docs, corpus.train_tokens, corpus.vocabulary_size
    share_cols = [f"share_{n}" for n in range(corpus.order + 1)]

    def aggregate_chunk(
        chunk: Chunk, ngram_counts: Iterator[tuple[KeyRuns, np.ndarray]]
    ) -> pa.Table:
        train_docs, train_tokens, vocabulary_size = totals
        leave_one_out_counts = [
            counts - ngrams.counts_within(chunk.lengths)
            for ngrams, counts in ngram_counts
        ]
        leave_one_out_totals = (
            train_docs - 1,
            train_tokens - chunk.lengths.repeat(chunk.lengths),
            vocabulary_size,
        )
        buckets, estimates = _estimate_ngram_probabilities(
            chunk, leave_one_out_counts, *leave_one_out_totals
        )
        estimates = estimates.compress(chunk.trains, axis=1)
        estimates /= estimates.sum(axis=0)
        cell_ids = np.zeros(estimates.shape[1], np.int64)
        for share in estimates:
            cell_ids = (
                cell_ids * (_SHARE_LEVELS + 1)
                - np.frexp(share + 2.0**-_SHARE_LEVELS)[1]
                + 1
            )
        tokens = pa.table(
            [buckets[chunk.trains], cell_ids, *estimates],
            ["bucket", "cell", *share_cols],
        )
        grouped = tokens.group_by(["bucket", "cell"], use_threads=False)
        share_sums = grouped.aggregate([(column, "sum") for column in share_cols])
        return share_sums.rename_columns(
            {f"{column}_sum": column for column in share_cols}
        )

    def fit_bucket(cells: pa.Table) -> pa.Table:
        depth, level = divmod(cells["bucket"][0].as_py(), _COUNT_LEVELS)
        share_sums = np.stack(
            [cells[column].to_numpy() for column in share_cols[: depth + 1]]
        )
        return pa.table(
            {
                "depth": [depth],
                "level": [level],
                "weights": [_fit_mixture_weights(share_sums)],
            }
        )

    schema = ", ".join(
        ["bucket bigint", "cell bigint", *(f"{column} double" for column in share_cols)]
    )
    bucket_weights = (
        corpus.map_chunks(aggregate_chunk, schema)
        .groupBy("bucket", "cell")
        .agg(*(F.sum(column).alias(column) for column in share_cols))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "depth bigint, level bigint, weights array<double>")
    )
    order_mask = np.tri(len(share_cols))
    weights = (order_mask / order_mask.sum(axis=1, keepdims=True))[:, None].repeat(
        _COUNT_LEVELS, axis=1
    )
    for depth, level, values in bucket_weights.collect():
        weights[depth, level, : depth + 1] = values
    return weights


def score(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Score the corpus with the given weights, returning the ``score_documents`` schema."""
    totals = corpus.train_docs, corpus.train_tokens, corpus.vocabulary_size
    weights_by_order = weights.reshape(-1, corpus.order + 1).T

    def score_chunk(
        chunk: Chunk, ngram_counts: Iterator[tuple[KeyRuns, np.ndarray]]
    ) -> pa.Table:
        _, train_tokens, vocabulary_size = totals
        counts = [counts for _, counts in ngram_counts]
        buckets, estimates = _estimate_ngram_probabilities(chunk, counts, *totals)
        interpolated_probs = sum(
            weight[buckets] * estimate
            for weight, estimate in zip(weights_by_order, estimates)
        )
        add_one_probs = (counts[0] + 1) / (train_tokens + vocabulary_size + 1)
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "held_out": chunk.held_out,
                "n_tokens": chunk.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, chunk.firsts, dtype=np.int64),
                "train_tokens": np.full(len(chunk.lengths), train_tokens),
                "base_score": np.add.reduceat(np.log10(add_one_probs), chunk.firsts),
                "score": np.add.reduceat(np.log10(interpolated_probs), chunk.firsts),
            }
        )

    return corpus.map_chunks(score_chunk, _SCORE_SCHEMA)


def _estimate_ngram_probabilities(
    chunk: Chunk,
    counts: list[np.ndarray],
    n_docs: int,
    n_tokens: int | np.ndarray,
    vocabulary_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and one row of estimates per order (0 for unseen contexts).

    Every word has a successor, so a context's count equals that of the n-gram one token earlier.
    """
    context_counts = [
        n_tokens,
        *(chunk.previous(lower_order, n_docs) for lower_order in counts[:-1]),
    ]
    buckets = np.zeros(len(counts[0]), np.int64)
    estimates = np.zeros((len(counts) + 1, len(buckets)))
    estimates[0] = 1 / (vocabulary_size + 1)
    for n, (count, context_count) in enumerate(zip(counts, context_counts), start=1):
        np.divide(count, context_count, out=estimates[n], where=context_count > 0)
        level = np.frexp(context_count)[1] if n > 1 else 0
        buckets = np.where(context_count > 0, n * _COUNT_LEVELS + level, buckets)
    return buckets, estimates


def _fit_mixture_weights(share_sums: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM over cells. One pseudo-count per order keeps weights positive."""
    token_counts = share_sums.sum(axis=0)
    weights = np.full(len(share_sums), 1 / len(share_sums))
    for _ in range(_EM_STEPS):
        expected_counts = 1 + weights * (
            share_sums @ (token_counts / (weights @ share_sums))
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights
