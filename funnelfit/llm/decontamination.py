"""Detect and drop documents that contain an exact or fuzzy match of a benchmark passage."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelfit.functions.sql import aliased_columns
from funnelfit.llm.batches import split_by_size, split_batches
from funnelfit.llm.frames import (
    DOC_KEY_TYPE,
    TEXT,
    stage_for_join,
    select_keyed_texts,
    pack_rows,
    unpack_rows,
)
from funnelfit.llm.qgram_search import (
    NormalisedTexts,
    MatchRule,
    PassageIndex,
    build_normalisation_table,
)
from funnelfit.plans.staging import materialize

# Bytes of benchmark text to broadcast per corpus scan.
SCAN_BYTES = 128 * 2**20
# An index uses about 80 bytes per benchmark character, so each task indexes one chunk at a time.
INDEX_CHARS = 2**20

# Each task buffers 1 MB of normalised document text per index chunk, up to this limit.
_MOST_FOLDED_MEGABYTES = 8
_MEASURES = {"start": "min", "end": "max", "edits": "min", "chars": "max"}
_OVERLAP_SCHEMA = f"doc_key {DOC_KEY_TYPE}, item_id bigint, start bigint, end bigint, edits int, chars int"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``overlaps`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case, punctuation
    and whitespace. Each overlap holds an ``item_id``, the code point offsets of the ``start`` of
    its first matched passage and the ``end`` of its last, the minimum ``edits`` across matches,
    and the passage length in ``chars``. Items of any length are searched. Document text is not
    shuffled, and is read and normalised once per 128 MB of benchmark text. ``index_chars``
    controls memory use per task and does not affect results.

    Null and empty texts on either side never match, and long texts are not truncated. Ties between
    alignments in a band are broken by earliest start, then earliest end. Duplicate documents and
    rows with null ids are each reported, duplicate items count once, and extra columns are
    ignored. An empty benchmark flags no documents.
    """
    overlaps = (
        _find_overlaps(docs, benchmark, rule, index_chars)
        .groupBy("doc_key")
        .agg(
            *aliased_columns(
                overlaps="sort_array(collect_set(struct(item_id, start, end, edits, chars)))"
            )
        )
    )
    overlaps = stage_for_join(overlaps, "overlaps", "sum(size(overlaps))")
    return (
        select_keyed_texts(docs)
        .join(overlaps, "doc_key", "left")
        .selectExpr(
            "doc_key.doc_id",
            "overlaps IS NOT NULL AS contaminated",
            "coalesce(overlaps, array()) AS overlaps",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_chars: int = INDEX_CHARS,
    least_chars: int = 1,
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, preserving all columns.

    Increase ``least_chars`` to ignore items that are too short to indicate leakage, such as "Yes".
    """
    overlaps = _find_overlaps(docs, benchmark, rule, index_chars).where(
        f"chars >= {least_chars}"
    )
    contaminated_keys = overlaps.select("doc_key").distinct()
    return unpack_rows(
        pack_rows(docs).join(
            stage_for_join(contaminated_keys, "leaks"), "doc_key", "anti"
        )
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, index_chars: int
) -> DataFrame:
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", f"{TEXT} AS text"
    ).distinct()
    total_bytes = items.selectExpr("sum(16 + octet_length(text))").first()[0] or 1
    if (num_scans := math.ceil(total_bytes / SCAN_BYTES)) == 1:
        return _search(docs, items.toArrow(), rule, index_chars)
    shards = (
        items.where(f"pmod(xxhash64(item_id, text), {num_scans}) = {n}")
        for n in range(num_scans)
    )
    # Materialise each scan's results before broadcasting the next shard.
    results = (
        materialize(_search(docs, s.toArrow(), rule, index_chars), "passages")
        for s in shards
    )
    return reduce(DataFrame.union, results)


def _search(
    docs: DataFrame, items: pa.Table, rule: MatchRule, index_chars: int
) -> DataFrame:
    index_chunks = split_by_size(
        pc.utf8_length(items["text"]).to_numpy() + rule.max_edits + 1, index_chars
    )
    buffer_bytes = 2**20 * min(max(len(index_chunks), 1), _MOST_FOLDED_MEGABYTES)
    broadcast_data = docs.sparkSession.sparkContext.broadcast(
        (items, build_normalisation_table())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark, char_table = broadcast_data.value

        @lru_cache(maxsize=1)
        def build_index(start: int, end: int) -> PassageIndex:
            texts = benchmark["text"][start:end].to_pylist()
            return PassageIndex(NormalisedTexts(texts, char_table, rule), rule)

        for buffer in split_batches(batches, "text", buffer_bytes):
            sub_batches = list(split_batches([buffer], "text"))
            normalised = [
                NormalisedTexts(batch["text"].to_pylist(), char_table, rule)
                for batch in sub_batches
            ]
            for (start, end), (batch, texts) in product(
                index_chunks, zip(sub_batches, normalised)
            ):
                if matches := [
                    _merge_matches(pa.table(m))
                    for m in build_index(start, end).search(texts)
                ]:
                    overlaps = _merge_matches(pa.concat_tables(matches))
                    columns = {
                        "doc_key": batch["doc_key"].take(overlaps["text"]),
                        "item_id": benchmark["item_id"][start:end].take(
                            overlaps["item"]
                        ),
                        **{name: overlaps[name] for name in _MEASURES},
                    }
                    yield from pa.table(columns).to_batches()

    return select_keyed_texts(docs).mapInArrow(search_partition, _OVERLAP_SCHEMA)


def _merge_matches(matches: pa.Table) -> pa.Table:
    """Aggregate matches into one row per (text, item) pair."""
    merged = matches.group_by(["text", "item"], use_threads=False).aggregate(
        _MEASURES.items()
    )
    return merged.rename_columns(
        {f"{name}_{agg}": name for name, agg in _MEASURES.items()}
    )
