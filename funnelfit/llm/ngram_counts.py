"""Compute corpus-wide n-gram counts and join them back to each occurrence.

Documents are tokenised once and materialized in chunks of a few megabytes. For each order, a chunk
queries the count exchange once per distinct n-gram, keyed by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelfit.functions.hashing import splitmix64_mix
from funnelfit.llm.batches import split_batches, hash_words
from funnelfit.llm.count_exchange import (
    QUESTION_SCHEMA,
    Exchange,
    KeyRuns,
    partition_and_group,
    unpack_totals,
)
from funnelfit.llm.frames import TEXT
from funnelfit.plans.staging import materialize

CHUNK_BYTES = 4 * 2**20
RANGE_TOKENS = 2**19

_CHUNK_SCHEMA = (
    "doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, vocabulary binary, "
    "codes binary, n_tokens bigint, train_tokens bigint, train_docs bigint"
)
# A chunk id encodes its source partition, so chunks from one input split can be co-located again.
_FIRST_TASK = "shiftright(chunk, 33)"
_END = " "
_START_KEY = 1


class Chunk:
    """A batch of documents as one array of token hashes, with an end token after each document."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.doc_ids = row["doc_ids"][0].values
        self.held_out = row["held_out"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.trains = ~self.held_out.repeat(self.lengths)
        byte_planes = np.frombuffer(
            zstandard.decompress(row["codes"][0].as_py()), np.uint8
        )
        codes = byte_planes.reshape(4, -1).T.copy().view(np.int32).ravel()
        self._tokens = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)[codes]

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def ngrams(self, n: int) -> KeyRuns:
        """Return the n-gram key ending at each token, padded at the start of each document."""
        keys = self._tokens
        for _ in range(n - 1):
            keys = splitmix64_mix(self.previous(keys, _START_KEY)) ^ self._tokens
        return KeyRuns(keys)


ChunkFunction = Callable[[Chunk, Iterator[tuple[KeyRuns, np.ndarray]]], pa.Table]


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized tables of tokenised documents and the training counts of their n-grams."""

    chunks: DataFrame
    answers: DataFrame
    order: int
    tasks: int
    train_docs: int
    train_tokens: int
    vocabulary_size: int

    def map_chunks(self, func: ChunkFunction, schema: str) -> DataFrame:
        """Apply ``func`` to each chunk and its (n-grams, per-token counts) pairs, from n = 1 up."""
        orders = range(1, self.order + 1)

        def apply_to_chunk(row: pa.Table, responses: pa.Table) -> pa.Table:
            chunk, responses = Chunk(row), responses.sort_by("hash_range")

            def get_ngram_counts(n: int) -> tuple[KeyRuns, np.ndarray]:
                ngrams = chunk.ngrams(n)
                return ngrams, unpack_totals(
                    ngrams, responses.filter(pc.field("n") == n)
                )

            return func(chunk, map(get_ngram_counts, orders))

        chunks, responses = (
            partition_and_group(df, _FIRST_TASK, self.tasks, "chunk")
            for df in (self.chunks, self.answers)
        )
        return chunks.cogroup(responses).applyInArrow(apply_to_chunk, schema)


def count_ngrams(docs: DataFrame, held_out: str, order: int) -> CountedCorpus:
    """Count n-grams up to ``order`` in documents where the SQL predicate ``held_out`` is not true.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended.
    """
    input_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{TEXT} AS text",
        f"coalesce({held_out}, false) AS held_out",
    )
    chunks = input_df.mapInArrow(_tokenise, _CHUNK_SCHEMA)
    chunks = materialize(
        chunks.withColumn("chunk", F.monotonically_increasing_id()), "token-chunks"
    )
    size_exprs = "count(*)", "sum(n_tokens)", "sum(train_docs)", "sum(train_tokens)"
    n_partitions, n_chunks, n_tokens, train_docs, train_tokens = _collect_totals(
        chunks, f"max({_FIRST_TASK}) + 1", *size_exprs
    )
    exchange = Exchange.over(math.ceil(n_tokens / RANGE_TOKENS))
    counts_by_order = {
        n: materialize(_lookup_ngram_counts(chunks, n, exchange), "ngram-counts")
        for n in range(order, 0, -1)
    }
    (vocabulary_size,) = _collect_totals(counts_by_order[1], "sum(n_counted)")
    all_counts = reduce(DataFrame.union, counts_by_order.values()).drop("n_counted")
    return CountedCorpus(
        chunks,
        all_counts,
        order,
        n_partitions,
        train_docs,
        train_tokens,
        vocabulary_size,
    )


def _collect_totals(rows: DataFrame, *aggregates: str) -> list[int]:
    return [total or 0 for total in rows.selectExpr(*aggregates).first()]


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", CHUNK_BYTES):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.dictionary_encode()
        n_words = np.add.reduceat(
            is_word, tokens.offsets.to_numpy()[:-1], dtype=np.int64
        )
        vocabulary = np.append(
            hash_words(words.dictionary), hash_words(pa.array([_END]))
        )
        codes = np.insert(
            words.indices.to_numpy()[is_word], n_words.cumsum(), len(vocabulary) - 1
        )
        lengths = n_words + 1
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        list_offsets = [0, len(batch)]
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                "held_out": pa.ListArray.from_arrays(list_offsets, batch["held_out"]),
                "lengths": [lengths],
                "vocabulary": [vocabulary.tobytes()],
                "codes": [
                    zstandard.compress(
                        codes.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                    )
                ],
                "n_tokens": [lengths.sum()],
                "train_tokens": [lengths[is_train].sum()],
                "train_docs": [is_train.sum()],
            }
        )


def _lookup_ngram_counts(chunks: DataFrame, n: int, exchange: Exchange) -> DataFrame:
    def build_count_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            chunk = Chunk(row)
            chunk_id = row["chunk"][0].as_py()
            yield from exchange.ask(
                chunk_id, chunk.ngrams(n), chunk.trains
            ).to_batches()

    responses = exchange.answered(
        chunks.mapInArrow(build_count_requests, QUESTION_SCHEMA)
    )
    return responses.withColumnRenamed("sender", "chunk").withColumn("n", F.lit(n))
