"""Connected components of a graph with 64-bit node ids, computed by iterative contraction."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from funnelfit.functions.sql import aliased_columns
from funnelfit.llm.frames import stage_for_join
from funnelfit.plans.staging import materialize


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace a task's edges with one edge from each node to the smallest node in its component.

    This preserves connectivity while reducing a dense cluster from a row per pair to one per node.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with a ``label`` unique to its component.

    Each iteration merges every node into its lowest-ordered neighbour. Iterations alternate
    between natural order, which collapses stars immediately, and hash order, which shrinks any
    graph by a constant fraction, so the iteration count is logarithmic in the size of the largest
    component. Neighbours are combined through partial aggregation and never collected, and each
    iteration is materialised in the shared staging directory.
    """
    mappings = []
    edges = materialize(edges, "edges")
    while not (mappings and edges.isEmpty()):
        sort_key = f"xxhash64(other, {len(mappings)})" if len(mappings) % 2 else "other"
        adjacency_expr = "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        min_neighbours = (
            edges.selectExpr(adjacency_expr)
            .groupBy("node")
            .agg(*aliased_columns(label=f"min_by(other, {sort_key})"))
        )
        mappings.append(labels := stage_for_join(min_neighbours, "merges"))
        contracted_edges = (
            edges.join(labels.toDF("a", "one"), "a")
            .join(labels.toDF("b", "other"), "b")
            .where("one != other")
            .selectExpr("greatest(one, other) AS a", "least(one, other) AS b")
        )
        edges = materialize(contracted_edges.distinct(), "edges")
    return reduce(_compose_labels, reversed(mappings))


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("label", "final"), "label", "left")
    return stage_for_join(
        joined.selectExpr("node", "coalesce(final, label) AS label"), "labels"
    )
