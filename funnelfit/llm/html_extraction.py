"""Extract the main text of web pages by removing boilerplate repeated within each host.

Deduplicated pages are parsed map-side and partitioned into shards of a few megabytes, with each
host spanning as few shards as possible. A per-shard suffix array counts the pages containing each
long substring, and the count exchange aggregates those counts across the host, regardless of its
size. The visible text is shuffled once in compressed form, and both passes reuse that shuffle.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from funnelfit.functions.hashing import splitmix64_mix
from funnelfit.functions.sql import aliased_columns
from funnelfit.llm.batches import split_batches, hash_words
from funnelfit.llm.boilerplate import BoilerplateRule, select_content_blocks
from funnelfit.llm.count_exchange import (
    QUESTION_SCHEMA,
    Exchange,
    KeyRuns,
    partition_and_group,
    choose_num_partitions,
    unpack_totals,
)
from funnelfit.llm.frames import stage_for_join
from funnelfit.llm.html_blocks import Block, parse_blocks
from funnelfit.llm.suffix_array import PageStream
from funnelfit.llm.urls import HOST
from funnelfit.plans.staging import materialize

SHARD_PAGES = 4096
SHARD_BYTES = 8 * 2**20

_LEAST_SHARD_BYTES = 2**19
# Cap each host at this fraction of a shard so that shards holding several hosts stay balanced.
_HOST_SHARE = 1 / 8
# Hash collisions are expected across billions of pages, so duplicates must also match on page_id.
_ROW_KEY = "struct(page_id, page_key) AS row_key"
_PAGE_SCHEMA = "page_key bigint, page_id bigint, url string"
_BLOCKS_SCHEMA = f"{_PAGE_SCHEMA}, site bigint, shard bigint, blocks binary"
_TEXT_SCHEMA = f"{_PAGE_SCHEMA}, text string, n_repeated_blocks bigint"
_BLOCK_TYPES = dict.fromkeys(Block._fields, pa.int32()) | {"text": pa.string()}


class _Shard:
    """The text blocks of one shard, and the ``keys`` whose global counts are used to classify them.

    Keys are ordered as stream windows, per-host block hashes, then host-independent block hashes.
    """

    def __init__(self, pages: pa.Table, rule: BoilerplateRule) -> None:
        blocks = [
            pickle.loads(zstandard.decompress(page))
            for page in pages["blocks"].to_pylist()
        ]
        blocks = pa.array(blocks, pa.list_(pa.struct(_BLOCK_TYPES)))
        self._rule = rule
        self._bounds = blocks.offsets.to_numpy()
        self._blocks = blocks.values
        texts = self._blocks.field("text")
        sites = pages["site"].to_numpy()
        texts_by_page = pa.ListArray.from_arrays(blocks.offsets, texts)
        self._stream = PageStream(texts_by_page, sites, rule.least_bytes)
        global_keys = hash_words(texts)
        host_keys = splitmix64_mix(
            global_keys + sites.view(np.uint64).repeat(np.diff(self._bounds))
        )
        self.keys = KeyRuns(
            np.concatenate([self._stream.windows, host_keys, global_keys])
        )
        page_text_keys = splitmix64_mix(
            global_keys
        ) + blocks.value_parent_indices().to_numpy().view(np.uint64)
        first_in_page = np.bincount(
            np.unique(page_text_keys, return_index=True)[1], minlength=len(texts)
        )
        self.counts = np.concatenate([self._stream.pages, first_in_page, first_in_page])

    def extract(self, totals: np.ndarray) -> dict[str, pa.Array]:
        """Return the main text and number of repeated blocks for each page."""
        window_totals, block_totals = np.split(totals, [len(self._stream.windows)])
        repeat_counts = self._stream.block_cover(
            window_totals * (window_totals >= self._rule.least_pages)
        )
        host_counts, global_counts = block_totals.reshape(2, len(repeat_counts))
        host_only_counts = host_counts * (host_counts == global_counts)
        columns = [
            field.to_numpy(zero_copy_only=False) for field in self._blocks.flatten()
        ]
        texts, n_repeated_blocks = [], []
        for page_slice in (slice(*bounds) for bounds in pairwise(self._bounds)):
            blocks = Block(*(column[page_slice] for column in columns))
            selected = select_content_blocks(
                blocks,
                repeat_counts[page_slice],
                host_only_counts[page_slice],
                self._rule,
            )
            texts.append(" ".join(blocks.text[selected]))
            n_repeated_blocks.append(np.count_nonzero(repeat_counts[page_slice]))
        return {
            "text": pa.array(texts, pa.string()),
            "n_repeated_blocks": pa.array(n_repeated_blocks),
        }


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    shard_pages: int = SHARD_PAGES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_repeated_blocks`` for each row.

    A block is dropped if most of it appears on more pages than the page's article does, so
    duplicated articles are preserved. ``rule`` distinguishes quotations from boilerplate.
    Non-repeated content, such as ads and comments, is classified by its markup. Retained blocks
    are joined with spaces. Ties between article candidates are broken consistently across pages
    with the same layout. ``shard_pages`` and ``shard_bytes`` (of HTML) control per-task memory
    usage and do not affect the result.

    Null or empty pages produce empty text, and long pages are not truncated. A page without a host
    is not compared with other pages. Duplicate rows are counted once but all returned. Null ids
    are preserved, extra columns are ignored, and empty input returns no rows.
    """
    keyed_pages = _add_page_keys(pages)
    sizes = keyed_pages.groupBy("site", "row_key").agg(
        *aliased_columns(bytes="max(bytes)", copies="count(*)")
    )
    load_expr = f"greatest(1 / {shard_pages}, least(1, bytes / {shard_bytes})) AS load"
    sizes = materialize(sizes.selectExpr("*", load_expr), "page-sizes")
    totals = sizes.selectExpr("sum(load)", "sum(bytes)", "count_if(copies > 1)").first()
    total_load, total_bytes, n_duplicate_keys = (total or 0 for total in totals)
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        1, math.ceil(total_load), min(parallelism, total_bytes // _LEAST_SHARD_BYTES)
    )
    duplicate_keys = sizes.where("copies > 1").select("row_key")
    distinct = (
        _deduplicate_pages(keyed_pages, duplicate_keys)
        if n_duplicate_keys
        else keyed_pages
    )
    extracted = _extract_from_shards(
        _sharded_blocks(distinct, sizes, n_shards), n_shards, rule
    )
    if n_duplicate_keys:
        extracted = materialize(extracted.selectExpr("*", _ROW_KEY), "main-texts")
        extracted = keyed_pages.select("row_key").join(extracted, "row_key")
    return extracted.drop("page_key", "row_key")


def _extract_from_shards(
    blocks: DataFrame, n_shards: int, rule: BoilerplateRule
) -> DataFrame:
    exchange = Exchange.over(n_shards)
    n_partitions = choose_num_partitions(blocks, n_shards)

    def build_count_requests(pages: pa.Table) -> pa.Table:
        shard = _Shard(pages, rule)
        return exchange.ask(pages["shard"][0].as_py(), shard.keys, shard.counts)

    def extract_shard_text(pages: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _Shard(pages, rule)
        result = pages.select(["page_key", "page_id", "url"])
        for name, column in shard.extract(unpack_totals(shard.keys, responses)).items():
            result = result.append_column(name, column)
        return result

    shards = partition_and_group(blocks, "shard", n_partitions, "shard")
    responses = exchange.answered(
        shards.applyInArrow(build_count_requests, QUESTION_SCHEMA)
    )
    responses = partition_and_group(responses, "sender", n_partitions, "sender")
    return shards.cogroup(responses).applyInArrow(extract_shard_text, _TEXT_SCHEMA)


def _add_page_keys(pages: DataFrame) -> DataFrame:
    """Add a ``site`` key for each page's host and a ``row_key`` for deduplication."""
    # xxhash64 skips null arguments, so include explicit null flags.
    page_key = "xxhash64(page_id, isnull(url), url, isnull(html), html)"
    return pages.selectExpr(
        f"{page_key} AS page_key",
        "bigint(page_id) AS page_id",
        "url",
        f"IF({HOST} = '', {page_key}, xxhash64({HOST})) AS site",
        "coalesce(octet_length(html), 0) AS bytes",
        "coalesce(make_valid_utf8(html), '') AS html",
    ).selectExpr("*", _ROW_KEY)


def _deduplicate_pages(keyed_pages: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return one row per page. Only duplicated pages are shuffled, at most once per task."""
    duplicate_keys = stage_for_join(duplicate_keys, "copied-pages")
    deduplicated = keyed_pages.join(duplicate_keys, "row_key", "semi").dropDuplicates(
        ["row_key"]
    )
    return keyed_pages.join(duplicate_keys, "row_key", "anti").unionByName(deduplicated)


def _sharded_blocks(distinct: DataFrame, sizes: DataFrame, n_shards: int) -> DataFrame:
    """Parse pages and assign each host consecutive ``shard`` numbers, starting from its hash."""
    width_expr = f"least({n_shards}, ceil(sum(load) / {_HOST_SHARE}))"
    large_hosts = (
        sizes.groupBy("site").agg(*aliased_columns(width=width_expr)).where("width > 1")
    )
    shard_expr = (
        f"pmod(pmod(site, {n_shards}) + pmod(page_key, coalesce(width, 1)), {n_shards})"
    )
    return (
        distinct.join(stage_for_join(large_hosts, "large-hosts"), "site", "left")
        .selectExpr(
            "page_key", "page_id", "url", "site", f"{shard_expr} AS shard", "html"
        )
        .mapInArrow(_split_pages, _BLOCKS_SCHEMA)
    )


def _split_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    for batch in split_batches(batches, "html"):
        parsed = (
            list(map(tuple, parse_blocks(page))) for page in batch["html"].to_pylist()
        )
        blocks = pa.array(
            [compress(pickle.dumps(page)) for page in parsed], pa.binary()
        )
        yield batch.drop_columns("html").append_column("blocks", blocks)
