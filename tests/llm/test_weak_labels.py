"""Test that expectation-maximization recovers simulated accuracies and scores match held-out labels."""

import math
from collections import defaultdict

import numpy as np
import pytest

from funnelfit.llm import quality_classifier, queries
from funnelfit.llm.label_model import fit_by_class, fit_symmetric
from funnelfit.llm.quality_classifier import (
    HEURISTICS,
    train_and_score_corpus,
    train_quality_model,
)
from funnelfit.llm.tables import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_by_key


def simulate_vote_patterns(prior, sensitivities, specificities):
    rng = np.random.default_rng(1)
    true_labels = np.where(rng.random((100_000, 1)) < prior, 1, -1)
    is_correct = rng.random((len(true_labels), 4)) < np.where(
        true_labels > 0, sensitivities, specificities
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )
    return np.unique(votes, axis=0, return_counts=True)


def test_fit_symmetric_recovers_labeller_accuracies():
    accuracies = [0.95, 0.85, 0.7, 0.6]
    model = fit_symmetric(*simulate_vote_patterns(0.5, accuracies, accuracies))
    assert model.on_positives == pytest.approx(accuracies, abs=0.02)
    assert model.posterior(np.array([[1, 0, -1, -1]])) > 0.5


def test_fit_by_class_recovers_per_class_accuracies():
    sensitivities = [0.99, 0.95, 0.9, 0.97]
    specificities = [0.4, 0.7, 0.8, 0.5]
    votes, counts = simulate_vote_patterns(0.8, sensitivities, specificities)
    model = fit_by_class(votes, counts)
    estimates = [model.shares[0], *model.on_positives, *model.on_negatives]
    assert estimates == pytest.approx([0.8, *sensitivities, *specificities], abs=0.02)


def test_rare_negative_class_is_not_treated_as_noise():
    votes = np.array(
        [[1] * 6, [-1, -1, -1, 1, 1, 1], [1, 1, 1, -1, -1, 1], [1, 1, 1, 1, 1, -1]]
    )
    model = fit_by_class(votes, np.array([85_000, 10_000, 1500, 3500]))
    assert model.posterior(votes).round().tolist() == [1, 0, 0, 1]


def accuracy(scores_df, data_dir):
    predictions = dict(scores_df.select("doc_id", "kept").collect())
    labels = [
        row
        for row in read_table_rows(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    return np.mean(
        [predictions[row["doc_id"]] == bool(row["quality"]) for row in labels]
    )


def test_report_matches_held_out_labels(spark, data_dir):
    assert accuracy(queries.quality_scores(spark, data_dir), data_dir) >= 0.97


def test_model_trained_on_sample_scores_held_out_and_edge_case_documents(
    spark, data_dir
):
    docs_df = DOCUMENTS.load(spark, data_dir)
    model = train_quality_model(docs_df.where("doc_id % 2 = 0"), training_rows=300)
    scores_df = model.score(docs_df.where("doc_id % 2 = 1"))
    assert accuracy(
        scores_df, data_dir
    ) >= 0.95 and "Exchange" not in get_physical_plan(scores_df)
    edge_cases = collect_by_key(
        model.score(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, "BUY!! NOW$$$ " * 200_000])
        ),
        "doc_id",
    )
    assert all(0 <= row.score <= 1 for row in edge_cases.values())
    assert (
        edge_cases[0].score == edge_cases[1].score
        and not edge_cases[0].kept
        and not edge_cases[len(EDGE_CASE_TEXTS)].kept
    )


def test_train_and_score_corpus_reads_input_once_and_matches_separate_steps(
    spark, data_dir
):
    docs_df = DOCUMENTS.load(spark, data_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    model, scores_df = train_and_score_corpus(
        docs_df.mapInArrow(count_rows, docs_df.schema), training_rows=300
    )
    reference_model = train_quality_model(docs_df, training_rows=300)
    assert model.weights.any() and np.array_equal(
        model.weights, reference_model.weights
    )
    assert sorted(scores_df.collect()) == sorted(
        reference_model.score(docs_df).collect()
    )
    assert rows_read.value == docs_df.count()


def test_model_matches_row_by_row_reference_implementation(spark):
    # The spam samples are synthetic.
    texts = [generate_prose(seed, 20 + seed) for seed in range(50)] + [
        "BUY!! NOW$$$ " * 30,
        "1 2 3 4",
    ]
    texts += [
        generate_prose(seed, 30).upper().replace(" ", "!! ") for seed in range(50, 65)
    ]
    docs_df = make_documents_df(spark, texts)
    model, rows = train_quality_model(docs_df), quality_classifier._extract_features(
        docs_df, HEURISTICS
    )
    rows = (
        rows.selectExpr("*", "xxhash64(words, levels, doc_id) AS place")
        .sort("place")
        .collect()
    )

    def compute_posterior(row):
        joint_probs = [
            prior
            * math.prod(
                [1, rate, 1 - rate][vote]
                for vote, rate in zip(row.votes, positive_rates)
            )
            for prior, positive_rates in zip(
                model.labellers.shares, model.labellers.approval
            )
        ]
        return [prob / sum(joint_probs) for prob in joint_probs]

    # Check convergence: one more row-by-row EM step should leave the estimates unchanged.
    posteriors = list(map(compute_posterior, rows))
    for (class_idx, labeller_idx), positive_rate in np.ndenumerate(
        model.labellers.approval
    ):
        votes = [
            (row.votes[labeller_idx], posterior[class_idx])
            for row, posterior in zip(rows, posteriors)
        ]
        positive_weight = sum(w for vote, w in votes if vote > 0)
        total_weight = sum(w for vote, w in votes if vote)
        assert positive_rate == pytest.approx(
            (positive_weight + 3.4) / (total_weight + 4), abs=1e-4
        )

    def build_features(row):
        return dict.fromkeys(row.words, len(row.words) ** -0.5) | dict.fromkeys(
            row.levels, 1
        )

    def predict_proba(row):
        return 1 / (
            1 + math.exp(-sum(weights[i] * x for i, x in build_features(row).items()))
        )

    weights = defaultdict(float)
    for iteration in range(10_000):
        row, (soft_label, *_) = (
            rows[iteration % len(rows)],
            posteriors[iteration % len(rows)],
        )
        step = 0.3 * (1 - iteration / 10_000) * (soft_label - predict_proba(row))
        for i, value in build_features(row).items():
            weights[i] += step * value
    scores = {row.doc_id: row.score for row in model.score(docs_df).collect()}
    assert scores == pytest.approx(
        {row.doc_id: predict_proba(row) for row in rows}, abs=1e-5
    )
    assert collect_by_key(model.score(docs_df, threshold=scores[0]), "doc_id")[0].kept
