"""Tests that dual-tree search exactly matches brute-force scoring while pruning most pairs."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelfit.llm import lexical_search, queries, queries_sql
from funnelfit.llm.dual_tree import DualTreeSearch, SparseRows
from funnelfit.llm.lexical_search import Bm25, rank_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_prose,
)
from tests.support import assert_same_rows, simulate_executor_loss


def extract_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_ranking(docs, items, k):
    term_counts = [
        (doc_id, Counter(terms))
        for doc_id, text in docs
        if (terms := extract_terms(text))
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)

    def score(terms, counts):
        length_norm = 75 + 25 * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))
            for term in terms
        )

    for item_id, text in set(items):
        scored = [
            (-score(extract_terms(text), counts), d is None, d or 0, d)
            for d, counts in term_counts
        ]
        for rank, (neg_score, *_, doc_id) in enumerate(
            sorted(s for s in scored if s[0])[:k], 1
        ):
            yield item_id, rank, doc_id, -neg_score


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string").coalesce(1)


def to_sparse_rows(matrix):
    return SparseRows((matrix > 0).sum(axis=1), matrix.nonzero()[1], matrix[matrix > 0])


@pytest.mark.parametrize(
    "n_items, n_docs, k", [(1, 1, 1), (1, 300, 5), (70, 3, 5), (45, 2000, 3)]
)
def test_dual_tree_returns_exact_top_k_with_many_ties(n_items, n_docs, k):
    rng = np.random.default_rng(n_docs)
    items, docs = (
        rng.choice(3, (n, 200), p=[0.98, 0.01, 0.01]) for n in (n_items, n_docs)
    )
    for matrix in (items, docs):
        matrix[np.arange(len(matrix)), rng.integers(4, size=len(matrix))] = 1
    ids = rng.permutation(n_docs)
    search = DualTreeSearch(to_sparse_rows(items), k)
    for batch in np.array_split(np.arange(n_docs), min(n_docs, 3)):
        search.visit(to_sparse_rows(docs[batch]), pa.array(ids[batch]), np.arange(200))
    expected = [
        (item, scores[i], ids[i])
        for item, scores in enumerate(items @ docs.T)
        for i in np.lexsort([ids, -scores])[:k]
        if scores[i]
    ]
    assert [tuple(row.values()) for row in search.leaders.to_pylist()] == expected
    assert n_docs < 2000 or search.scored_pairs < n_items * n_docs / 2


@pytest.mark.parametrize("small_parts", [False, True])
def test_edge_case_rankings_match_brute_force(spark, monkeypatch, small_parts):
    if small_parts:
        for name, size in {
            "CHUNK_BYTES": 500,
            "TREE_CELLS": 300,
            "_FILTER_BITS": 64,
        }.items():
            monkeypatch.setattr(lexical_search, name, size)
    rng = random.Random(1)
    words = "a B c_d É é x9 😀 the THE one line".split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(150)),
    ]
    docs = [*enumerate(texts), (-5, "x9 " * 200_000), (900, generate_prose(1, 5000))]
    docs += [(doc_id, "rare twin") for doc_id in (None, 7, 7)]
    docs += [(1000 - i, "copied words") for i in range(30)]
    items = [
        *enumerate(texts[:30]),
        (4, texts[4]),
        (4, "É É b"),
        (None, "rare"),
        (99, "unseen"),
    ]
    items += [(100, "copied"), (101, generate_prose(1, 400))]
    conflicting_columns = dict.fromkeys(
        ["term", "score", "rank", "item_hash", "a.b"], F.lit(0)
    )
    input_dfs = (
        df.withColumns(conflicting_columns)
        for df in (make_documents_df(spark, docs), make_benchmark_df(spark, items))
    )
    ranking = rank_documents(*input_dfs, k=6, block_terms=200 if small_parts else 2**20)
    expected = list(brute_force_ranking(docs, items, 6))
    assert_same_rows(ranking, expected)
    simulate_executor_loss(spark)
    assert_same_rows(ranking, expected)


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a")]), (["a"], []), ([None, "?"], [(1, "a")])]
)
def test_returns_empty_ranking_when_nothing_matches(spark, texts, items):
    ranking = rank_documents(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert ranking.collect() == [] and ranking.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


def test_length_normalisation_is_exact_for_large_corpus():
    assert Bm25().damping(np.array([10**9]), 10**11, 10**14).tolist() == [
        12 * (75 + 25 * 10**6)
    ]


def test_report_matches_reference_sql(spark, data_dir):
    ranking = queries.benchmark_neighbours(spark, data_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = connection.sql(queries_sql.BENCHMARK_NEIGHBOURS).to_arrow_table()
    assert len(expected) and "Join" not in get_physical_plan(ranking)
    assert_same_rows(ranking, expected)
