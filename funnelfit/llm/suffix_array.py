"""Find repeated substrings using a suffix array over the concatenated token streams of pages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelfit.functions.hashing import splitmix64_mix
from funnelfit.llm.batches import run_start_mask, hash_words

PHRASE_END = "[.!?:;|·•–—] |[。！？]"
# Byte weights of block separators and short phrases, so any whole block meets the minimum length.
MARK_BYTES, LEAST_PHRASE_BYTES = 16, 8


def build_suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix offsets sorted by their first ``depth`` tokens, using prefix doubling."""
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        rank_pairs = ranks << 32 | _shift_left(ranks, step)
        suffix_array = np.argsort(rank_pairs)
        prefix_length = prefix_length + step
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(run_start_mask(rank_pairs[suffix_array]))


def build_lcp_array(
    tokens: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, up to ``depth``."""
    padded = np.append(tokens, -1)
    lcp = np.zeros(len(suffix_array), np.int32)
    active = np.arange(1, len(suffix_array))
    for offset in range(depth):
        active = active[
            padded[suffix_array[active] + offset]
            == padded[suffix_array[active - 1] + offset]
        ]
        lcp[active] += 1
    return lcp


class PageStream:
    """A stream of phrase tokens, with separators around blocks and a unique sentinel per page.

    Tokens are salted by host, so repeats are only found within a host. A window is a substring of
    at least ``min_bytes`` that falls below that threshold without its first token, or without its
    last. Every token of a substring that meets the threshold lies in a window inside it, so the
    windows capture all repeats. ``windows`` holds their hashes, which are comparable across
    streams, and ``pages`` holds the number of pages in this stream that contain each window.
    """

    def __init__(self, blocks: pa.ListArray, sites: np.ndarray, min_bytes: int) -> None:
        block_phrases = pc.split_pattern_regex(blocks.flatten(), PHRASE_END)
        phrases = block_phrases.flatten()
        page_indices = np.arange(len(blocks))
        page_of_block = page_indices.repeat(blocks.value_lengths().to_numpy())
        self._blocks = np.arange(len(block_phrases)).repeat(
            block_phrases.value_lengths().to_numpy()
        )
        self._bytes = np.maximum(
            pc.binary_length(phrases).to_numpy(), LEAST_PHRASE_BYTES
        )
        page_of_phrase = page_of_block[self._blocks]
        self._places = np.arange(len(phrases)) + self._blocks + 2 * page_of_phrase + 1

        page_sizes = 2 + np.bincount(
            np.append(page_of_block, page_of_phrase), minlength=len(blocks)
        )
        page_of_token = page_indices.repeat(page_sizes)
        page_ends = np.cumsum(page_sizes) - 1
        hashes = np.zeros(len(page_of_token), np.uint64)
        weights = np.full(len(page_of_token), MARK_BYTES)
        hashes[self._places], weights[self._places] = hash_words(phrases), self._bytes
        hashes = splitmix64_mix(hashes ^ sites.view(np.uint64)[page_of_token])
        _, tokens = np.unique(hashes, return_inverse=True)
        tokens[page_ends] = len(tokens) + page_indices
        remaining_tokens = page_ends[page_of_token] - np.arange(len(tokens))
        self._find_windows(
            tokens, hashes, weights, page_of_token, remaining_tokens, min_bytes
        )

    def block_cover(self, window_values: np.ndarray) -> np.ndarray:
        """Return, per block, the highest threshold at which windows cover most of its bytes.

        A window counts towards coverage if its entry in ``window_values`` meets the threshold.
        """
        coverage = np.zeros(self._size, np.int64)
        for length, starts, window_ids in self._occurrences:
            for offset in range(length):
                coverage[starts + offset] = np.maximum(
                    coverage[starts + offset], window_values[window_ids]
                )
        coverage = coverage[self._places]
        order = np.lexsort([-coverage, self._blocks])
        block_sizes = np.bincount(self._blocks, self._bytes)
        midpoints = np.cumsum(block_sizes) - block_sizes / 2
        return coverage[
            order[np.searchsorted(np.cumsum(self._bytes[order]), midpoints, "right")]
        ]

    def _find_windows(
        self,
        tokens: np.ndarray,
        hashes: np.ndarray,
        weights: np.ndarray,
        page_of_token: np.ndarray,
        remaining_tokens: np.ndarray,
        min_bytes: int,
    ) -> None:
        """Index the distinct windows and count the pages that contain each.

        Equal windows are adjacent in the suffix array, with an LCP of at least their length.
        """
        depth = -(-min_bytes // LEAST_PHRASE_BYTES)
        suffix_array = build_suffix_array(tokens, depth)
        lcp = build_lcp_array(tokens, suffix_array, depth)
        self._size, self._occurrences, window_hashes, page_counts = (
            len(tokens),
            [],
            [],
            [],
        )
        rolling_hashes = np.zeros_like(hashes)
        total_bytes = np.zeros_like(weights)
        for length in range(1, depth + 1):
            rolling_hashes = splitmix64_mix(rolling_hashes) ^ _shift_left(
                hashes, length - 1
            )
            total_bytes += (last_weights := _shift_left(weights, length - 1))
            is_window = (total_bytes >= min_bytes) & (
                total_bytes - np.maximum(weights, last_weights) < min_bytes
            )
            ranks = np.flatnonzero(
                (is_window & (remaining_tokens >= length))[suffix_array]
            )
            is_group_start = run_start_mask(np.cumsum(lcp < length)[ranks])
            starts = suffix_array[ranks]
            window_ids = np.cumsum(is_group_start) - 1
            self._occurrences.append(
                (length, starts, window_ids + sum(map(len, window_hashes)))
            )
            window_hashes.append(rolling_hashes[starts[is_group_start]])
            window_page_pairs = np.sort(window_ids << 32 | page_of_token[starts])
            page_counts.append(
                np.bincount(window_page_pairs[run_start_mask(window_page_pairs)] >> 32)
            )
        self.windows, self.pages = np.concatenate(window_hashes), np.concatenate(
            page_counts
        )


def _shift_left(values: np.ndarray, step: int) -> np.ndarray:
    return np.append(values[step:], np.zeros(min(step, len(values)), values.dtype))
