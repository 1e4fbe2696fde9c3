"""Tests that counts, weights and scores match a dict-based reference model for any partitioning."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from funnelfit.llm import count_exchange, ngram_counts, queries
from funnelfit.llm.language_model import learn_weights, score, score_documents
from funnelfit.llm.ngram_counts import count_ngrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_by_key, simulate_executor_loss

START, END = object(), object()


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


def extract_ngrams(text):
    """Return the unigram, bigram and trigram ending at each token."""
    padded = (START, START, *tokenize(text))
    return [
        [padded[end - n : end] for n in (1, 2, 3)] for end in range(3, len(padded) + 1)
    ]


def brute_force_estimates(text, train_texts, vocabulary_size):
    """Yield each token's weight bucket and its probability estimates for orders 0 to 3."""
    gram_counts = Counter(
        gram
        for train_text in train_texts
        for ngrams in extract_ngrams(train_text)
        for gram in ngrams
    )
    context_counts = Counter(gram[:-1] for gram in gram_counts.elements())
    for ngrams in extract_ngrams(text):
        seen = [gram for gram in ngrams if context_counts[gram[:-1]]]
        level = context_counts[seen[-1][:-1]].bit_length() if len(seen) > 1 else 0
        estimates = [
            gram_counts[gram] / max(context_counts[gram[:-1]], 1) for gram in ngrams
        ]
        yield (len(seen), level), np.array([1 / (vocabulary_size + 1), *estimates])


TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_prose(seed, 30)} {generate_prose(seed % 4, 12)}"
        for seed in range(40)
    ),
] * 2
TRAINING = [text for i, text in enumerate(TEXTS) if i % 3]
VOCABULARY = {token for text in TRAINING for token in tokenize(text)}


@pytest.mark.parametrize(
    "sizes, fan_out",
    [
        pytest.param({}, 1024, id="one chunk"),
        pytest.param({"CHUNK_BYTES": 700, "RANGE_TOKENS": 100}, 1024, id="many chunks"),
        pytest.param({"CHUNK_BYTES": 700, "RANGE_TOKENS": 200}, 3, id="three levels"),
    ],
)
def test_scores_match_reference_model(spark, monkeypatch, sizes, fan_out):
    monkeypatch.setattr(count_exchange, "FAN_OUT", fan_out)
    for name, size in sizes.items():
        monkeypatch.setattr(ngram_counts, name, size)
    corpus = count_ngrams(make_documents_df(spark, TEXTS), "doc_id % 3 = 0", 3)
    weights = learn_weights(corpus)
    simulate_executor_loss(spark)
    assert get_physical_plan(score(corpus, weights)).count("Exchange") == 2
    scores = collect_by_key(score(corpus, weights), "doc_id")
    assert corpus.vocabulary_size == len(VOCABULARY)
    for i, text in enumerate(TEXTS):
        estimates = brute_force_estimates(text, TRAINING, len(VOCABULARY))
        expected = sum(
            math.log10(weights[bucket] @ values) for bucket, values in estimates
        )
        assert scores[i].score == pytest.approx(expected)

    leave_one_out_estimates = defaultdict(list)
    for i, text in enumerate(TRAINING):
        other_texts = TRAINING[:i] + TRAINING[i + 1 :]
        for bucket, values in brute_force_estimates(text, other_texts, len(VOCABULARY)):
            leave_one_out_estimates[bucket].append(values[: bucket[0] + 1])
    for (depth, level), rows in leave_one_out_estimates.items():
        em_weights = np.ones(depth + 1)
        for _ in range(500):
            expected = 1 + (rows * em_weights / (rows @ em_weights)[:, None]).sum(
                axis=0
            )
            em_weights = expected / expected.sum()
        assert weights[depth, level, : depth + 1] == pytest.approx(em_weights, abs=0.01)


def test_short_text_probabilities_sum_to_almost_one(spark):
    train_texts = ["", "", "", "a", "b", "a b"] * 30
    texts = frontier = [""]
    for _ in range(6):
        frontier = [
            f"{text} {word}" for text in frontier for word in ("a", "b", "unseen")
        ]
        texts = texts + frontier
    scores = score_documents(
        make_documents_df(spark, train_texts + texts), f"doc_id >= {len(train_texts)}"
    )
    assert (
        0.99
        < scores.where("held_out").selectExpr("sum(pow(10, score))").first()[0]
        <= 1
    )


def test_scores_are_zero_without_training_rows(spark):
    scores = score_documents(
        make_documents_df(spark, [None, generate_prose(1, 300_000)]), "true", order=2
    )
    assert sorted(row[2:] for row in scores.collect()) == [
        (1, 0, 0, 0, 0),
        (300_001, 0, 0, 0, 0),
    ]


def test_report_baseline_is_exact_and_model_outperforms_it_on_held_out_rows(
    spark, data_dir
):
    docs = {
        doc["doc_id"]: tokenize(doc["text"])
        for doc in read_table_rows(data_dir, "documents")
    }
    held_out = {doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in docs.keys() - held_out for token in docs[doc_id]
    )
    total = counts.total()
    report = collect_by_key(queries.language_model_scores(spark, data_dir), "doc_id")
    for doc_id, tokens in docs.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        expected = (
            doc_id in held_out,
            len(tokens),
            n_in_vocab,
            total,
            pytest.approx(base_score),
        )
        assert report[doc_id][1:6] == expected
    assert (
        sum(report[doc_id].score - report[doc_id].base_score for doc_id in held_out) > 0
    )
