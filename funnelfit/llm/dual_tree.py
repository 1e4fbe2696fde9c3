"""Exact top-k inner product search over non-negative vectors, using a dual-tree traversal.

Each node stores the element-wise maxima of the vectors in its subtree, so the inner product of two
nodes is an upper bound on every score between them. A pair is pruned when its bound is below the
lowest k-th score among its items (Curtin and Ram, 2014, "Dual-tree fast exact max-kernel search").
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from funnelfit.llm.batches import split_by_size, expand_ranges, run_start_mask

FAN_OUT = 4

_PRODUCT_BATCH_SIZE = 2**17
_ORDERING_TERMS = 8


@dataclass(frozen=True)
class SparseRows:
    """Non-empty sparse vectors stored contiguously. Row i has ``sizes[i]`` entries."""

    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The offset of each row's first entry."""
        return np.cumsum(self.sizes) - self.sizes

    def take(self, indices: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        _, entries = expand_ranges(self.starts[indices], self.sizes[indices])
        return SparseRows(
            self.sizes[indices], self.terms[entries], self.values[entries]
        )

    def alike_order(self) -> np.ndarray:
        """Return row indices ordered to cluster similar rows, which tightens the node bounds.

        Rows are sorted by which of the most frequent terms they contain, then by size.
        """
        term_counts = np.bincount(self.terms)
        top_terms = np.argsort(term_counts, kind="stable")[-_ORDERING_TERMS:]
        term_bits = np.zeros(len(term_counts), np.int64)
        term_bits[top_terms] = 1 << np.arange(len(top_terms))
        return np.lexsort(
            [self.sizes, np.add.reduceat(term_bits[self.terms], self.starts)]
        )

    def parents(self) -> SparseRows:
        """Return the element-wise maxima of each group of ``FAN_OUT`` consecutive rows."""
        width = int(self.terms.max()) + 1
        flat_indices = (np.arange(len(self.sizes)) // FAN_OUT).repeat(
            self.sizes
        ) * width + self.terms
        order = np.argsort(flat_indices)
        run_starts = np.flatnonzero(run_start_mask(flat_indices[order]))
        nodes, terms = np.divmod(flat_indices[order[run_starts]], width)
        maxima = np.maximum.reduceat(self.values[order], run_starts)
        return SparseRows(np.bincount(nodes), terms, maxima)


class DualTreeSearch:
    """Track the top-k documents for each item across all calls to ``visit``.

    ``leaders`` holds the results: an ``item`` index, a positive ``score`` and a ``doc_id``. Ties
    are broken by lowest id, so a pair whose bound equals the k-th score is not pruned.
    """

    def __init__(self, items: SparseRows, k: int) -> None:
        self._k, self._order = k, items.alike_order()
        self._tree = [items.take(self._order)]
        while len(self._tree[-1].sizes) > 1:
            self._tree.append(self._tree[-1].parents())
        self._starts = [level.starts for level in self._tree]
        self.scored_pairs = 0
        self._keep_best(
            pa.table(dict.fromkeys(["item", "score", "doc_id"], np.empty(0, np.int64)))
        )

    def visit(
        self, docs: SparseRows, doc_ids: pa.Array, term_columns: np.ndarray
    ) -> None:
        """Search a batch of documents and update the top-k results.

        ``term_columns`` maps each item term to its column in ``docs``, or -1 if it is absent.
        """
        doc_tree = _build_dense_tree(
            docs, max(docs.terms.max(), term_columns.max()) + 2
        )
        item_columns = [term_columns[level.terms] for level in self._tree]
        root = np.zeros(1, np.int64)
        stack = [(len(self._tree) - 1, len(doc_tree) - 1, root, root)]
        while stack:
            item_level, doc_level, items, nodes = stack.pop()
            sizes = self._tree[item_level].sizes[items]
            pairs, entries = expand_ranges(self._starts[item_level][items], sizes)
            maxima = doc_tree[doc_level][
                nodes[pairs], item_columns[item_level][entries]
            ]
            products = self._tree[item_level].values[entries] * maxima
            bounds = np.add.reduceat(products, np.cumsum(sizes) - sizes)
            candidates = np.flatnonzero(bounds >= self._floors[item_level][items])
            if item_level == doc_level == 0:
                self.scored_pairs += len(bounds)
                if len(candidates):
                    matches = [
                        self._order[items[candidates]],
                        bounds[candidates],
                        doc_ids.take(nodes[candidates]),
                    ]
                    matches = pa.table(matches, self.leaders.column_names)
                    self._keep_best(pa.concat_tables([self.leaders, matches]))
            elif len(candidates):
                # Push the highest bounds last so they pop first and raise the pruning thresholds.
                candidates = candidates[np.argsort(bounds[candidates])]
                stack += self._children(
                    doc_tree,
                    item_level,
                    doc_level,
                    items[candidates],
                    nodes[candidates],
                )

    def _children(
        self,
        doc_tree: list[np.ndarray],
        item_level: int,
        doc_level: int,
        items: np.ndarray,
        nodes: np.ndarray,
    ) -> list[tuple]:
        """Expand the higher node of each pair and return the child pairs in bounded batches."""
        if item_level and item_level + 1 >= doc_level:
            item_level -= 1
            parents, items = _get_children(items, len(self._tree[item_level].sizes))
            nodes = nodes[parents]
        else:
            doc_level -= 1
            parents, nodes = _get_children(nodes, len(doc_tree[doc_level]))
            items = items[parents]
        batches = split_by_size(
            self._tree[item_level].sizes[items], _PRODUCT_BATCH_SIZE
        )
        return [
            (item_level, doc_level, items[start:end], nodes[start:end])
            for start, end in batches
        ]

    def _keep_best(self, matches: pa.Table) -> None:
        """Keep the top k matches per item and update each node's pruning threshold."""
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        matches = matches.sort_by(sort_keys)
        items = matches["item"].to_numpy()
        scores = matches["score"].to_numpy()
        ranks = np.arange(1, len(items) + 1) - np.searchsorted(items, items)
        self.leaders = matches.filter(ranks <= self._k)
        self._floors = [thresholds := np.ones(len(self._order), np.int64)]
        thresholds[items[ranks == self._k]] = scores[ranks == self._k]
        thresholds[:] = thresholds[self._order]
        while len(thresholds) > 1:
            thresholds = np.minimum.reduceat(
                thresholds, np.arange(0, len(thresholds), FAN_OUT)
            )
            self._floors.append(thresholds)


def _get_children(nodes: np.ndarray, level_size: int) -> tuple[np.ndarray, np.ndarray]:
    return expand_ranges(
        nodes * FAN_OUT, np.minimum(FAN_OUT, level_size - nodes * FAN_OUT)
    )


def _build_dense_tree(docs: SparseRows, width: int) -> list[np.ndarray]:
    """Build dense levels of element-wise maxima, from leaves to root. The last column stays 0."""
    levels = [np.zeros((len(docs.sizes), width), np.int32)]
    levels[0][np.arange(len(docs.sizes)).repeat(docs.sizes), docs.terms] = docs.values
    while len(children := levels[-1]) > 1:
        levels.append(parents := children[::FAN_OUT].copy())
        for offset in range(1, FAN_OUT):
            siblings = children[offset::FAN_OUT]
            np.maximum(parents[: len(siblings)], siblings, out=parents[: len(siblings)])
    return levels
