"""Sequential pattern mining over channels, allowing gaps, using prefix-projected pattern growth.

A projection pairs a frequent pattern with the suffix of a path after its earliest match. Each round
extends all patterns by the channels in those suffixes, counts them, and projects again (Pei et al.,
2001, "PrefixSpan"). Only the counts are shuffled, and duplicate paths are projected once.

Projections far outnumber paths, so they are not materialized for short paths as long as the frequent
patterns are few enough to broadcast. Tasks then project by offset and return partial counts.

Long paths are split into chunks (``piece``), and a suffix (``rest``) extends only to the end of the
current chunk. For channels not in the suffix, a skip index gives the next chunk that contains them.
Long paths are therefore never truncated, yet none of their rows holds more than one chunk.

Patterns and suffixes are strings such as ``<SEO><Email>``, which materialize much faster than arrays.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from funnelfit.functions.sql import literal, aliased_columns
from funnelfit.operators.paths.extensions import count_extensions
from funnelfit.operators.paths.sequences import (
    PURCHASE,
    STEP_SEPARATOR,
    DateRange,
    transform_paths,
)
from funnelfit.plans.sizing import num_shuffle_partitions
from funnelfit.plans.skew import KeyOps, apply_by_key
from funnelfit.plans.staging import materialize

STEPS_PER_CHUNK = 128

# Above either limit, all projections are materialized. These affect performance only.
MAX_BROADCAST_CHANNELS = 64
MAX_BROADCAST_EXTENSIONS = 500_000

_MAX_SHORT_PATH_CHUNKS = 8
_REACH_BITS = 4
_LEAST_BYTES_PER_TASK = 50_000
_WEIGHTS = {"paths": "sum(paths)", "conversions": "sum(conversions)"}


def mine_frequent_patterns(
    sessions: DataFrame,
    dates: DateRange,
    support: float = 0.01,
    min_paths: int = 20,
    kpi: str = PURCHASE,
) -> DataFrame:
    """Find each channel ``pattern``, of any length, in at least a ``support`` fraction of paths.

    A pattern must also occur in at least ``min_paths`` paths. Each path counts once per pattern.
    The other columns are ``pattern_length``, ``paths``, ``conversions``, ``conversion_rate`` and
    ``lift``. Lift is relative to the overall conversion rate and is null if no path converts.
    """
    if not 0 < support <= 1:
        raise ValueError("the support must be a positive share")
    chunks = materialize(
        transform_paths(sessions, dates, [kpi], _chunk_paths), "path-pieces"
    )
    projections = materialize(_long_path_projections(chunks), "projections")
    short_paths = materialize(
        _short_path_projections(chunks, projections), "short-paths"
    )
    skip_index = _build_skip_index(
        chunks.where("path IS NOT NULL").join(projections, "path", "semi")
    )
    totals = short_paths.unionByName(projections).selectExpr(*_WEIGHTS.values())
    total_paths, total_conversions = (n or 0 for n in totals.first())
    min_count = max(min_paths, math.ceil(Fraction(str(support)) * total_paths))
    bucket_shifts = skip_index.selectExpr("collect_set(reach)").first()[0]

    levels, broadcast_levels = [], []
    while True:
        candidates = _grow_projections(projections)
        if bucket_shifts:
            candidates = candidates.unionByName(
                _extend_across_chunks(projections, skip_index, bucket_shifts)
            )
        counts = candidates.select("pattern", *_WEIGHTS)
        if short_paths is not None:
            short_counts = (
                count_extensions(short_paths, broadcast_levels[-1], broadcast_levels[0])
                if broadcast_levels
                else _grow_projections(short_paths)
            )
            counts = counts.union(short_counts.select(counts.columns))
        pattern_counts = counts.groupBy("pattern").agg(*aliased_columns(**_WEIGHTS))
        levels.append(
            frequent := materialize(
                pattern_counts.where(f"paths >= {min_count}"), "patterns"
            )
        )
        if not (n_frequent := frequent.count()):
            break
        projections = _prune_projections(candidates, frequent)
        if short_paths is not None and _can_broadcast(
            [*map(len, broadcast_levels), n_frequent]
        ):
            broadcast_levels.append(
                [row.pattern for row in frequent.select("pattern").collect()]
            )
        elif short_paths is not None:
            for level in levels:
                short_paths = _prune_projections(_grow_projections(short_paths), level)
            projections = projections.unionByName(short_paths)
            short_paths = None
    channels_expr = (
        "transform(regexp_extract_all(pattern, '<([^>]*)>'), name -> url_decode(name))"
    )
    return reduce(DataFrame.union, levels).selectExpr(
        f"array_join({channels_expr}, {literal(STEP_SEPARATOR)}) AS pattern",
        f"size({channels_expr}) AS pattern_length",
        "paths",
        "conversions",
        "conversions / paths AS conversion_rate",
        f"try_divide(conversions / paths * {total_paths}, {total_conversions}) AS lift",
    )


def _chunk_paths(steps: DataFrame, _: KeyOps) -> DataFrame:
    """Split paths into encoded chunks. ``path`` is null if a chunk is known to be a whole path."""
    is_boundary = f"position % {STEPS_PER_CHUNK} IN (0, {STEPS_PER_CHUNK - 1})"
    step_expr = "struct(position, '<' || url_encode(channel) || '>' AS token)"
    return (
        steps.groupBy(
            "id", "path_no", *aliased_columns(piece=f"position DIV {STEPS_PER_CHUNK}")
        )
        .agg(
            *aliased_columns(
                rest=f"array_join(sort_array(collect_list({step_expr})).token, '')",
                conversions="count_if(converts)",
                cut=f"max({is_boundary})",
            )
        )
        .selectExpr(
            "IF(cut, id || ':' || path_no, NULL) AS path",
            "piece",
            "rest",
            "conversions",
        )
    )


def _long_path_projections(chunks: DataFrame) -> DataFrame:
    """Build each long path's empty-pattern projection, positioned just before its first chunk."""
    return (
        chunks.where("path IS NOT NULL")
        .groupBy("path")
        .agg(
            *aliased_columns(
                piece="min(piece) - 1",
                pieces="count(*)",
                conversions="sum(conversions)",
            )
        )
        .where(f"pieces > {_MAX_SHORT_PATH_CHUNKS}")
        .selectExpr(
            "'' AS pattern", "path", "piece", "'' AS rest", "1L AS paths", "conversions"
        )
        .repartition(num_shuffle_partitions(chunks, _LEAST_BYTES_PER_TASK), "path")
    )


def _short_path_projections(chunks: DataFrame, long_paths: DataFrame) -> DataFrame:
    """Build short paths' empty-pattern projections, reassembling chunks and merging duplicates."""
    full_path_expr = (
        "array_join(sort_array(collect_list(struct(piece, rest))).rest, '')"
    )
    return (
        chunks.where("path IS NOT NULL")
        .join(long_paths, "path", "anti")
        .groupBy("path")
        .agg(*aliased_columns(rest=full_path_expr, conversions="sum(conversions)"))
        .unionByName(chunks.where("path IS NULL").drop("piece"))
        .groupBy("rest")
        .agg(*aliased_columns(paths="count(*)", conversions="sum(conversions)"))
        .selectExpr(
            "'' AS pattern", "string(NULL) AS path", "bigint(NULL) AS piece", "*"
        )
        .repartition(num_shuffle_partitions(chunks, _LEAST_BYTES_PER_TASK), "rest")
    )


def _can_broadcast(level_sizes: list[int]) -> bool:
    """Check whether the frequent patterns and their extensions fit within the broadcast limits."""
    return (
        level_sizes[0] <= MAX_BROADCAST_CHANNELS
        and level_sizes[0] * sum(level_sizes) <= MAX_BROADCAST_EXTENSIONS
    )


def _grow_projections(projections: DataFrame) -> DataFrame:
    return _extend_patterns(_explode_suffixes(projections), "piece")


def _prune_projections(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    extendable = candidates.where("rest != '' OR path IS NOT NULL").join(
        frequent, "pattern", "semi"
    )
    return materialize(extendable, "projections")


def _explode_suffixes(df: DataFrame) -> DataFrame:
    """Emit each distinct ``channel`` in ``rest`` with the suffix ``after`` its first occurrence."""
    return (
        df.selectExpr("*", "explode(array_distinct(split(rest, '>'))) AS opened")
        .where("opened != ''")
        .selectExpr("*", "opened || '>' AS channel")
        .selectExpr(
            "*", "substring(rest, instr(rest, channel) + length(channel)) AS after"
        )
    )


def _extend_patterns(df: DataFrame, chunk_col: str) -> DataFrame:
    pattern_expr = "pattern || channel AS pattern"
    return df.selectExpr(
        pattern_expr, "path", f"{chunk_col} AS piece", "after AS rest", *_WEIGHTS
    )


def _build_skip_index(chunks: DataFrame) -> DataFrame:
    """Map chunks in ``[since, target)`` to ``target``, the next chunk containing ``channel``.

    Each range is assigned to the one or two buckets (``span``) of 2^``reach`` chunks it overlaps,
    using the smallest sufficient ``reach``. This turns the range lookup into an equi-join with a
    bounded number of candidates per chunk.
    """

    def with_previous_chunk(df: DataFrame, key_ops: KeyOps) -> DataFrame:
        return key_ops.in_order(df, ["backwards"], {}, {"previous": "target"})

    first_occurrences = _explode_suffixes(chunks).selectExpr(
        "path || ':' || channel AS track",
        "path",
        "channel",
        "after",
        "piece AS target",
        "-piece AS backwards",
    )
    shift_expr = f"int({_REACH_BITS} * ceil(log2(target - since) / {_REACH_BITS}))"
    buckets_expr = "sequence(shiftright(since, reach), shiftright(target - 1, reach))"
    skip_index = (
        apply_by_key(first_occurrences, "track", with_previous_chunk)
        .selectExpr(
            "path", "channel", "after", "target", "coalesce(previous, -1) AS since"
        )
        .selectExpr("*", f"{shift_expr} AS reach")
        .selectExpr("*", f"explode({buckets_expr}) AS span")
    )
    return materialize(skip_index, "jumps")


def _extend_across_chunks(
    projections: DataFrame, skip_index: DataFrame, bucket_shifts: list[int]
) -> DataFrame:
    """Extend long-path projections by channels whose next occurrence is in a later chunk."""
    matches = (
        projections.where("path IS NOT NULL")
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, bucket_shifts))})) AS reach"
        )
        .selectExpr("*", "shiftright(piece, reach) AS span")
        .join(skip_index, ["path", "reach", "span"])
        .where("piece >= since AND piece < target AND NOT contains(rest, channel)")
    )
    return _extend_patterns(matches, "target")
