"""Test SimHash fingerprints, the Gray-order index and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from funnelfit.llm import frames, queries
from funnelfit.llm.components import connected_components
from funnelfit.llm.gray_index import GRAY_RANK, GrayIndex, find_spanning_edges
from funnelfit.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_by_key


def brute_force_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(edges):
    """Return the connected components as a set of frozensets of nodes."""
    component_by_node = {}
    for a, b in edges:
        if b not in (merged := component_by_node.setdefault(a, {a})):
            merged |= component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def generate_clustered_fingerprints(count, seed):
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.2
            else rng.choice(fingerprints) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_gray_rank_inverts_gray_code(spark):
    numbers_df = spark.range(200).selectExpr("xxhash64(id) AS n")
    assert numbers_df.where(
        f"{GRAY_RANK.format('n ^ shiftrightunsigned(n, 1)')} != n"
    ).isEmpty()


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_index_search_matches_pairwise_hamming_distances(distance):
    fingerprints = generate_clustered_fingerprints(1500, distance)
    actual = [
        pair
        for batch in GrayIndex(fingerprints).search(fingerprints, distance)
        for pair in zip(*batch)
    ]
    distance_matrix = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints).view(np.uint64)
    )
    assert sorted(actual) == [
        (fingerprints[a], b) for a, b in np.argwhere(distance_matrix <= distance)
    ]


@pytest.mark.parametrize("block_size", [7, 4096])
def test_spanning_edges_preserve_components_across_blocks(spark, skewed, block_size):
    fingerprints = generate_clustered_fingerprints(700, 9).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints * 2], "fingerprint bigint"
    )
    edges = find_spanning_edges(fingerprints_df, 2, block_size).collect()
    assert find_connected_components(edges) == find_connected_components(
        p for p in combinations(fingerprints, 2) if hamming_distance(*p) <= 2
    )


def test_dense_component_is_not_expanded_into_all_pairs(spark):
    edges_df = find_spanning_edges(spark.range(2**10).toDF("fingerprint"), 2)
    assert edges_df.count() == 2**10 - 1


def test_components_of_chain_and_star_graphs_without_broadcast(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(frames, "MOST_BROADCAST_ENTRIES", -1)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(5000, n) for n in range(1000, 1500)]
        + [(-1, -1)]
    )
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert find_connected_components(
        (node, ("label", label)) for node, label in labels
    ) == {
        component | {("label", dict(labels)[min(component)])}
        for component in find_connected_components(edges)
    }


def test_fingerprints_match_brute_force_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 70_000)]
    rows = collect_by_key(
        find_near_duplicates(make_documents_df(spark, texts)), "doc_id"
    )
    assert [rows[doc_id].fingerprint % 2**64 for doc_id in sorted(rows)] == [
        *map(brute_force_fingerprint, texts)
    ]
    assert [rows[doc_id].component_id for doc_id in range(5)] == [0, 0, 0, 0, 4]


def test_report_matches_all_pairs_comparison(spark, data_dir):
    fingerprints = {
        doc["doc_id"]: brute_force_fingerprint(doc["text"])
        for doc in read_table_rows(data_dir, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = {
        doc_id: min(component)
        for component in find_connected_components(edges)
        for doc_id in component
    }
    expected = {
        (doc_id, f"{value:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    }
    assert (
        set(map(tuple, queries.near_duplicate_groups(spark, data_dir).collect()))
        == expected
    )


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = generate_prose(1, 5000)
    second_text = generate_prose(2)
    third_text = generate_prose(3)
    rows = [
        (None, long_text),
        (9, long_text),
        (7, long_text + " more"),
        (8, long_text.upper()),
    ]
    rows += [(7, second_text), (7, second_text), (None, third_text), (None, third_text)]
    deduplicated_rows = drop_near_duplicates(make_documents_df(spark, rows)).collect()
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_rows), key=str
    ) == sorted(
        [(7, long_text + " more"), (7, second_text), (None, third_text)], key=str
    )
