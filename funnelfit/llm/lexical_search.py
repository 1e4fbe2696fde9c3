"""Retrieve the top-k documents per query item using integer BM25 scores and dual-tree search.

The corpus is scanned once and materialized as chunks of term counts, omitting most terms that occur
in no item. Texts and counts are never shuffled. Weighted items are broadcast in bounded blocks, and
each task searches its own chunks and emits at most k documents per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelfit.functions.sql import literal, aliased_columns
from funnelfit.llm.batches import split_batches, to_utf8_bytes
from funnelfit.llm.dual_tree import DualTreeSearch, SparseRows
from funnelfit.llm.frames import TEXT, select_texts
from funnelfit.plans.staging import materialize

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_TERMS = 2**20
CHUNK_BYTES = 8 * 2**20
TREE_CELLS = 2**23

_FILTER_BITS = 2**26
_SPARK_HASH_SEED = 42
# Byte translation table that lowercases A-Z and maps term separators to spaces.
_FOLDED = bytes(n if n > 127 or chr(n).isalnum() else 32 for n in range(256)).lower()
_CHUNK_SCHEMA = (
    "n_docs bigint, n_terms bigint, terms array<string>, holders array<bigint>, "
    "doc_ids array<bigint>, lengths binary, sizes binary, codes binary, counts binary"
)
_HIT_SCHEMA = "item_id bigint, item_hash bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: saturation k1 in tenths and length normalisation b in hundredths."""

    k1_tenths: int = 12
    b_hundredths: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError("k1 must not be negative, and b must lie between 0 and 1")

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalisation term, added to 1000 * tf in the denominator."""
        # In a large corpus the product can overflow 64 bits, though the quotient cannot.
        scaled_lengths = self.b_hundredths * n_docs * lengths.astype(object) // n_terms
        return self.k1_tenths * (
            100 - self.b_hundredths + scaled_lengths.astype(np.int64)
        )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    bm25: Bm25 = Bm25(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each item (``item_id``, ``text``).

    The output has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Terms are runs of
    letters, digits and non-ASCII characters, with A-Z lowercased. Given N documents with at least
    one term, a term with document frequency df has IDF floor(1000 ln((2N + 2) / (2 df + 1))). Each
    occurrence in the item adds the IDF times 10^9 tf div (1000 tf + damping). Items are searched
    in blocks totalling about ``block_terms`` distinct terms, which does not affect the result.

    Ties are broken by ascending id, nulls last. Null or empty documents and items have no terms,
    and long texts are not truncated. Duplicate documents are counted and ranked separately. Items
    are deduplicated, but different texts with the same id are ranked separately. Extra columns
    are ignored, and no rows are returned if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    item_terms = materialize(_extract_item_terms(items), "item-terms")
    term_filter, n_item_terms = _build_term_filter(item_terms)
    chunks = materialize(_count_terms(docs, term_filter), "term-counts")
    n_docs, n_terms = (
        n or 0 for n in chunks.selectExpr("sum(n_docs)", "sum(n_terms)").first()
    )
    weighted_items = _weight_item_terms(item_terms, chunks, n_docs)
    if (n_blocks := max(1, math.ceil(n_item_terms / block_terms))) > 1:
        weighted_items = materialize(weighted_items, "weighted-items")

    def search_block(block_index: int) -> DataFrame:
        block = weighted_items.where(
            f"pmod(xxhash64(item_id, item_hash), {n_blocks}) = {block_index}"
        )
        hits = _search(chunks, block.toArrow(), k, bm25, n_docs, n_terms)
        # Materialize the hits so executors can release this block before the next is broadcast.
        return materialize(hits, "search-hits") if n_blocks > 1 else hits

    hits = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    # Use a salted two-stage top-k so that no single task merges all the hits for an item.
    partial_top_k = _select_top_k(
        hits.selectExpr("*", "pmod(xxhash64(doc_id), 256) AS merger"), k, "merger"
    )
    return _select_top_k(partial_top_k.drop("rank"), k).select(
        "item_id", "rank", "doc_id", "score"
    )


def _extract_item_terms(items: DataFrame) -> DataFrame:
    lowercase_expr = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    terms_expr = (
        f"explode(regexp_extract_all({lowercase_expr}, {literal(TERM)}, 0)) AS term"
    )
    return (
        items.selectExpr("bigint(item_id) AS item_id", f"{TEXT} AS text")
        .distinct()
        .selectExpr("item_id", "xxhash64(text) AS item_hash", "text")
        .selectExpr("item_id", "item_hash", terms_expr)
        .groupBy("item_id", "item_hash", "term")
        .agg(*aliased_columns(repeats="count(*)"))
    )


def _build_term_filter(item_terms: DataFrame) -> tuple[np.ndarray, int]:
    """Return a fixed-size, single-hash Bloom filter of the terms, and the input row count."""
    bit_index = f"pmod(xxhash64(term), {_FILTER_BITS})"
    aggregates = aliased_columns(
        mask=f"bit_or(shiftleft(1L, int({bit_index} % 64)))", rows="count(*)"
    )
    cells = (
        item_terms.groupBy(*aliased_columns(cell=f"{bit_index} DIV 64"))
        .agg(*aggregates)
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["mask"].to_numpy()
    return bitmap.view(np.uint64), int(cells["rows"].to_numpy().sum())


def _count_terms(docs: DataFrame, term_filter: np.ndarray) -> DataFrame:
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(term_filter)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_term_count_chunk(batch, broadcast_filter.value)
            for batch in split_batches(batches, "text", CHUNK_BYTES)
        )

    return select_texts(docs).mapInArrow(count_partition, _CHUNK_SCHEMA)


def _build_term_count_chunk(
    batch: pa.RecordBatch, term_filter: np.ndarray
) -> pa.RecordBatch:
    """Build one row with the batch totals and the counts of terms that pass the filter."""
    normalised_texts = pa.array(
        [text.translate(_FOLDED) for text in to_utf8_bytes(batch["text"])],
        pa.large_binary(),
    )
    tokens = pc.ascii_split_whitespace(normalised_texts.view(pa.large_string()))
    words = tokens.values.dictionary_encode()
    doc_indices = tokens.value_parent_indices().to_numpy()
    codes = words.indices.to_numpy()
    is_term = pc.binary_length(words.dictionary).to_numpy() > 0
    lengths = np.bincount(doc_indices[is_term[codes]], minlength=len(batch))

    hashes = (
        xxhash.xxh64_intdigest(word, _SPARK_HASH_SEED)
        for word in to_utf8_bytes(words.dictionary)
    )
    bit_indices = np.fromiter(hashes, np.uint64, len(is_term)) % (64 * len(term_filter))
    term_mask = is_term & (term_filter[bit_indices // 64] >> bit_indices % 64 & 1 == 1)
    token_mask = term_mask[codes]
    remapped_codes = np.cumsum(term_mask) - 1
    doc_term_keys, counts = np.unique(
        doc_indices[token_mask] << 32 | remapped_codes[codes[token_mask]],
        return_counts=True,
    )
    matched_docs, sizes = np.unique(doc_term_keys >> 32, return_counts=True)
    arrays = {
        "lengths": lengths[matched_docs],
        "sizes": sizes,
        "codes": doc_term_keys % 2**32,
        "counts": counts,
    }
    return pa.record_batch(
        {
            "n_docs": [np.count_nonzero(lengths)],
            "n_terms": [lengths.sum()],
            "terms": _to_single_list_array(
                words.dictionary.filter(term_mask).cast(pa.string())
            ),
            "holders": _to_single_list_array(pa.array(np.bincount(arrays["codes"]))),
            "doc_ids": _to_single_list_array(batch["doc_id"].take(matched_docs)),
            **{
                name: [zstandard.compress(array.astype("<i4"), 1)]
                for name, array in arrays.items()
            },
        }
    )


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _weight_item_terms(
    item_terms: DataFrame, chunks: DataFrame, n_docs: int
) -> DataFrame:
    """Build each item's ``entries``: its terms found in the corpus, weighted by count times IDF."""
    doc_frequencies = (
        chunks.selectExpr("inline(arrays_zip(terms, holders)) AS (term, holders)")
        .groupBy("term")
        .agg(*aliased_columns(df="sum(holders)"))
    )
    weight_expr = f"repeats * floor(1000 * ln({2 * n_docs + 2}D / (2 * df + 1)))"
    return (
        item_terms.join(doc_frequencies, "term")
        .groupBy("item_id", "item_hash")
        .agg(
            *aliased_columns(
                entries=f"collect_list(struct(term, {weight_expr} AS weight))"
            )
        )
    )


def _search(
    chunks: DataFrame, block: pa.Table, k: int, bm25: Bm25, n_docs: int, n_terms: int
) -> DataFrame:
    """Return the top k documents per partition for each item in the block."""
    spark = chunks.sparkSession
    if not len(block):
        return spark.createDataFrame([], _HIT_SCHEMA)
    entries = block["entries"].combine_chunks()
    terms, weights = entries.flatten().flatten()
    terms = terms.dictionary_encode()
    arrays = (entries.value_lengths(), terms.indices, weights)
    arrays = [array.to_numpy().astype(np.int64) for array in arrays]
    broadcast_block = spark.sparkContext.broadcast(
        (block.drop_columns("entries"), terms.dictionary, arrays)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_keys, vocabulary, item_vectors = broadcast_block.value
        searcher = DualTreeSearch(SparseRows(*item_vectors), k)
        for chunk in (row for batch in batches for row in batch.to_struct_array()):
            term_indices = (
                pc.index_in(vocabulary, chunk["terms"].values).fill_null(-1).to_numpy()
            )
            doc_vectors = _compute_impact_scores(chunk, bm25, n_docs, n_terms)
            # Search long documents first, as they tend to raise the top-k score threshold early.
            doc_order = doc_vectors.alike_order()[::-1]
            docs_per_tree = max(1, TREE_CELLS // len(chunk["terms"]))
            for doc_indices in np.array_split(
                doc_order, math.ceil(len(doc_order) / docs_per_tree)
            ):
                searcher.visit(
                    doc_vectors.take(doc_indices),
                    chunk["doc_ids"].values.take(doc_indices),
                    term_indices,
                )
        hits = item_keys.take(searcher.leaders["item"])
        for name in ("doc_id", "score"):
            hits = hits.append_column(name, searcher.leaders[name])
        yield from hits.to_batches()

    return (
        chunks.where(F.size("doc_ids") > 0)
        .drop("holders")
        .mapInArrow(search_partition, _HIT_SCHEMA)
    )


def _compute_impact_scores(
    chunk: pa.StructScalar, bm25: Bm25, n_docs: int, n_terms: int
) -> SparseRows:
    lengths, sizes, codes, counts = (
        np.frombuffer(zstandard.decompress(chunk[name].as_py()), "<i4").astype(np.int64)
        for name in ("lengths", "sizes", "codes", "counts")
    )
    damping = bm25.damping(lengths, n_docs, n_terms).repeat(sizes)
    return SparseRows(sizes, codes, 10**9 * counts // (1000 * counts + damping))


def _select_top_k(hits: DataFrame, k: int, *within: str) -> DataFrame:
    partition_keys = ", ".join(["item_id", "item_hash", *within])
    rank_expr = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY score DESC, doc_id NULLS LAST)"
    return hits.selectExpr("*", f"{rank_expr} AS rank").where(f"rank <= {k}")
