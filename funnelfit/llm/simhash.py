"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from funnelfit.functions.sql import aliased_columns
from funnelfit.llm.batches import split_batches, to_utf8_bytes
from funnelfit.llm.components import connected_components
from funnelfit.llm.frames import (
    DOC_KEY_TYPE,
    stage_for_join,
    select_keyed_texts,
    pack_rows,
    unpack_rows,
)
from funnelfit.llm.gray_index import find_spanning_edges
from funnelfit.plans.staging import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_HASH_BATCH_SIZE = 2**15


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_key`` and ``fingerprint``, the bitwise majority of shingle hashes.

    Text is lowercased (A to Z only) and split on ASCII whitespace. Each shingle, including
    duplicates, is joined with spaces and hashed with XXH64. A text with fewer than
    ``shingle_words`` words forms one shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while chunk := b"".join(islice(hashes, _HASH_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
            n_shingles = n_shingles + len(bits)
        majority = 2 * bit_counts > n_shingles
        return int.from_bytes(np.packbits(majority).tobytes(), signed=True)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            fingerprints = pa.array(
                map(compute_simhash, to_utf8_bytes(batch["text"])), pa.int64()
            )
            yield pa.record_batch(
                {"doc_key": batch["doc_key"], "fingerprint": fingerprints}
            )

    schema = f"doc_key {DOC_KEY_TYPE}, fingerprint bigint"
    return select_keyed_texts(docs).mapInArrow(fingerprint_batches, schema)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component. Fingerprints are connected
    if their Hamming distance is at most ``max_distance``, with no false negatives. Identical
    fingerprints share one index entry, so a group of any size is never expanded into pairs.

    Null and empty texts have fingerprint 0 and are therefore grouped together. Long texts are not
    truncated, and tied bits are 0. Duplicate rows are preserved. Null ids sort last, so
    ``component_id`` is null only if no member has an id. Extra columns are ignored, and empty input
    returns no rows.
    """
    groups = _with_canonical_keys(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "doc_key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the minimum id is kept. Ties are broken by text hash, then by the other columns.
    """
    duplicates = (
        _with_canonical_keys(docs, shingle_words, max_distance)
        .groupBy("doc_key")
        .agg(*aliased_columns(stays="every(doc_key = keeper)", copies="count(*)"))
        .where("NOT stays OR copies > 1")
    )
    packed = pack_rows(docs)
    duplicates = stage_for_join(duplicates, "duplicates")
    deduplicated = unpack_rows(packed.join(duplicates, "doc_key", "anti"))
    if duplicates.where("stays").isEmpty():
        return deduplicated
    ties = packed.join(duplicates.where("stays"), "doc_key", "semi").groupBy("doc_key")
    return deduplicated.union(
        unpack_rows(ties.agg(*aliased_columns(row="min_by(row, string(row))")))
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, and the key of its component's canonical document."""
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    labels = connected_components(find_spanning_edges(fingerprints, max_distance)).toDF(
        "fingerprint", "label"
    )
    duplicates = (
        fingerprints.groupBy("fingerprint")
        .agg(
            *aliased_columns(
                first="min(struct(isnull(doc_key.doc_id) AS late, doc_key))",
                n="count(*)",
            )
        )
        .join(labels, "fingerprint", "left")
        .where("n > 1 OR label IS NOT NULL")
        .selectExpr("fingerprint", "first", "coalesce(label, fingerprint) AS label")
    )
    duplicates = materialize(duplicates, "shared-fingerprints")
    component_keys = duplicates.groupBy("label").agg(
        *aliased_columns(keeper="min(first).doc_key")
    )
    canonical_keys = duplicates.join(
        stage_for_join(component_keys, "firsts"), "label"
    ).select("fingerprint", "keeper")
    joined = fingerprints.join(
        stage_for_join(canonical_keys, "keepers"), "fingerprint", "left"
    )
    return joined.selectExpr(
        "doc_key", "fingerprint", "coalesce(keeper, doc_key) AS keeper"
    )
