"""Approximate search for passages in a batch of texts: a q-gram filter, then banded alignment.

By the q-gram lemma, a passage of n characters that occurs with k edits shares at least
n + 1 - q(k + 1) q-grams with the text, on k + 1 adjacent diagonals of their alignment matrix.
Bands overlap by k diagonals, so one band contains them all and the filter has no false negatives.
See Rasmussen, Stoye and Myers (2006), "Efficient q-Gram Filters for Finding All ε-Matches".
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import ahocorasick
import numpy as np

from funnelfit.llm.batches import split_by_size, expand_ranges, run_start_mask

_SPACE = ord(" ")
_WALL = sys.maxunicode + 1
_HITS_AT_ONCE = 2**20
_ALIGNMENTS_AT_ONCE = 2**11
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Start and end code points of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana
# and CJK ideographs. A word boundary can occur at any character in these ranges.
_UNSPACED = (
    0x0E00,
    0x0F00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x2E80,
    0xA000,
    0x20000,
    0x40000,
)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching part of an item in a text. Lengths are in normalised characters.

    Each item is split into sliding windows (passages) of ``passage_chars``, one every ``stride``
    and one at its end. A shorter item is a single passage. Items shorter than ``least_chars`` must
    match exactly, on word boundaries. A stride above 1 needs fewer alignments, but can miss an
    edited excerpt that starts between windows.
    """

    passage_chars: int = 80
    stride: int = 1
    max_edits: int = 8
    q: int = 8
    least_chars: int = 20

    def __post_init__(self) -> None:
        if not (1 <= self.q <= 8 and self.stride >= 1 and self.max_edits >= 0):
            raise ValueError(
                "q must be 1 to 8, the stride positive and the edits not negative"
            )
        if self.least_shared < 1:
            raise ValueError(
                "so many edits could spoil every q-gram; lower q or max_edits"
            )
        if not self.q <= self.least_chars <= self.passage_chars:
            raise ValueError("least_chars must lie between q and passage_chars")

    @property
    def least_shared(self) -> int:
        """The minimum number of q-grams that a match shares with its passage."""
        full_passage_min = self.passage_chars + 1 - self.q * (self.max_edits + 1)
        return min(full_passage_min, self.least_chars + 1 - self.q)

    @property
    def band_step(self) -> int:
        """The number of diagonals between the starts of consecutive bands."""
        return 2 * self.max_edits + 1

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Scale the allowed edits by passage length, capped to preserve ``least_shared`` q-grams."""
        scaled_edits = lengths * self.max_edits // self.passage_chars
        return np.minimum(scaled_edits, (lengths + 1 - self.least_shared) // self.q - 1)


def build_normalisation_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and others to a space."""
    code_points = np.arange(_WALL, dtype=np.uint32)
    table = np.where(
        np.strings.isalnum(code_points.view("U1")), code_points, _SPACE
    ).astype(np.uint32)
    for code_point in np.flatnonzero(np.strings.istitle(table.view("U1"))):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table


class NormalisedTexts:
    """Lowercased texts concatenated into one array, with word separators collapsed to one space.

    Sentinel padding wider than the edit budget surrounds each text, so no match spans two texts.
    ``grams`` holds the hash of the q-gram at each position. Hash collisions only add candidates.
    """

    def __init__(
        self, texts: Sequence[str], table: np.ndarray, rule: MatchRule
    ) -> None:
        pad_width = rule.max_edits + 1
        joined = ("\0" * pad_width).join(["", *texts, ""])
        chars = table.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
        self._source_starts = np.cumsum(
            [pad_width, *(len(text) + pad_width for text in texts)]
        )
        in_word = chars != _SPACE
        keep_mask = np.append(True, in_word[1:] | in_word[:-1])
        pad_positions = self._source_starts[:, None] - np.arange(1, pad_width + 1)
        chars[pad_positions], keep_mask[pad_positions] = _WALL, True
        self._sources = np.flatnonzero(keep_mask).astype(np.uint32)
        self.chars = chars[keep_mask]
        bounds = np.searchsorted(self._sources, self._source_starts)
        self.starts = bounds[:-1]
        self.ends = bounds[1:] - pad_width
        self.ends -= self.chars[self.ends - 1] == _SPACE
        low_bytes = np.append(self.chars.astype(np.uint8), np.zeros(7, np.uint8))
        packed = np.ndarray(len(self.chars), "<u8", low_bytes, strides=(1,))
        self.grams = (packed & np.uint64(256**rule.q - 1)) * _GOLDEN_RATIO

    def spelled(self, start: int = 0, end: int | None = None) -> str:
        """Decode a slice of the character array to a string."""
        return (
            np.minimum(self.chars[start:end], sys.maxunicode)
            .tobytes()
            .decode("utf-32-le")
        )

    def breaks_word(self, positions: np.ndarray) -> np.ndarray:
        """Return whether there is a word boundary immediately before each position."""
        neighbours = self.chars[[positions - 1, positions]]
        is_unspaced = np.searchsorted(_UNSPACED, neighbours, "right") % 2 == 1
        return (is_unspaced | (neighbours == _SPACE) | (neighbours == _WALL)).any(
            axis=0
        )

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map normalised spans to their source text's index and code point offsets."""
        text_ids = np.searchsorted(self.starts, (starts + ends) // 2, "right") - 1
        first = self._sources[np.maximum(starts, self.starts[text_ids])]
        last = self._sources[np.minimum(ends, self.ends[text_ids]) - 1]
        return (
            text_ids,
            first - self._source_starts[text_ids],
            last + 1 - self._source_starts[text_ids],
        )


class PassageIndex:
    """An index of item passages, backed by a hash table from q-grams to their positions."""

    def __init__(self, normalised: NormalisedTexts, rule: MatchRule) -> None:
        self._rule, self._chars = rule, normalised.chars
        sizes = self._sizes = normalised.ends - normalised.starts
        self._short = ahocorasick.Automaton()
        for item in np.flatnonzero((sizes > 0) & (sizes < rule.least_chars)).tolist():
            item_text = normalised.spelled(
                normalised.starts[item], normalised.ends[item]
            )
            self._short.add_word(
                item_text, identical_items := self._short.get(item_text, [])
            )
            identical_items.append(item)
        self._short.make_automaton()

        max_offsets = np.maximum(sizes - rule.passage_chars, 0)
        passage_counts = np.where(
            sizes < rule.least_chars, 0, -(-max_offsets // rule.stride) + 1
        )
        self._items, window_indices = expand_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        offsets = np.minimum(window_indices * rule.stride, max_offsets[self._items])
        self._starts = normalised.starts[self._items] + offsets
        self._lengths = (sizes - max_offsets)[self._items]
        self._budgets = rule.edit_budget(self._lengths)
        self._last_grams = self._starts + self._lengths - rule.q

        _, positions = expand_ranges(
            normalised.starts, np.where(passage_counts, sizes - rule.q + 1, 0)
        )
        keys = normalised.grams[positions]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._positions = positions[order].astype(np.int32)
        slot_bits = len(keys).bit_length() + 3
        self._shift = np.uint64(64 - slot_bits)
        slot_counts = np.bincount(
            (self._keys >> self._shift).view(np.int64), minlength=2**slot_bits
        )
        self._used = slot_counts > 0
        self._slots = np.append(0, np.cumsum(slot_counts)).astype(np.int32)

    def search(self, normalised: NormalisedTexts) -> Iterator[dict[str, np.ndarray]]:
        """Yield batches of matches: ``text`` and ``item`` indices, a span and its ``edits``.

        ``chars`` is the length of the matched passage.
        """
        for items, starts, ends, edits in chain(
            self._exact(normalised), self._aligned(normalised)
        ):
            spans = dict(zip(("text", "start", "end"), normalised.locate(starts, ends)))
            passage_lengths = np.minimum(
                self._sizes[items], self._rule.passage_chars
            ).astype(np.int32)
            yield {**spans, "item": items, "edits": edits, "chars": passage_lengths}

    def _exact(self, normalised: NormalisedTexts) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield exact, whole-word matches of the short items."""
        matches = self._short.iter(normalised.spelled()) if len(self._short) else ()
        hits = ((item, last + 1) for last, items in matches for item in items)
        for batch in batched(hits, _HITS_AT_ONCE // 8):
            items, ends = np.array(batch).T
            starts = ends - self._sizes[items]
            is_valid = normalised.breaks_word(starts) & normalised.breaks_word(ends)
            yield items[is_valid], starts[is_valid], ends[is_valid], np.zeros(
                is_valid.sum(), np.int32
            )

    def _aligned(self, normalised: NormalisedTexts) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield approximate matches that are within their passage's edit budget."""
        for text_positions, item_positions in self._hits(normalised):
            regions = self._regions(text_positions, item_positions)
            for offset in range(0, regions.shape[1], _ALIGNMENTS_AT_ONCE):
                bands, passages = regions[:, offset : offset + _ALIGNMENTS_AT_ONCE]
                starts, ends, edits = self._align(normalised.chars, bands, passages)
                is_match = edits <= self._budgets[passages]
                yield self._items[passages[is_match]], starts[is_match], ends[
                    is_match
                ], edits[is_match]

    def _hits(
        self, normalised: NormalisedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of every shared q-gram.

        Batches are bounded in size and overlap by the maximum match length.
        """
        keys = normalised.grams
        slots = (keys >> self._shift).view(np.int64)
        positions = np.flatnonzero(self._used.take(slots))
        slot_starts = self._slots[slots[positions]]
        slot_counts = self._slots[slots[positions] + 1] - slot_starts
        for start, end in split_by_size(slot_counts, _HITS_AT_ONCE):
            batch_slice = slice(
                start, end + self._rule.passage_chars + self._rule.max_edits
            )
            range_indices, entries = expand_ranges(
                slot_starts[batch_slice], slot_counts[batch_slice]
            )
            text_positions = positions[batch_slice][range_indices]
            keys_match = keys[text_positions] == self._keys[entries]
            yield text_positions[keys_match], self._positions[entries[keys_match]]

    def _regions(
        self, text_positions: np.ndarray, item_positions: np.ndarray
    ) -> np.ndarray:
        """Return the (band, passage) candidates that satisfy the q-gram lemma, as a 2-row array."""
        rule = self._rule
        key_stride = len(self._chars) + self._rule.passage_chars
        bands, band_offsets = np.divmod(text_positions - item_positions, rule.band_step)
        hit_keys = bands * key_stride + item_positions
        hit_keys = np.sort(
            np.append(hit_keys, hit_keys[band_offsets < rule.max_edits] - key_stride)
        )

        last_keys = hit_keys[rule.least_shared - 1 :]
        dense_runs = np.flatnonzero(
            last_keys - hit_keys[: len(last_keys)] <= rule.passage_chars - rule.q
        )
        bands, first_hits = np.divmod(hit_keys[dense_runs], key_stride)
        start = np.searchsorted(self._last_grams, last_keys[dense_runs] % key_stride)
        stop = np.searchsorted(self._starts, first_hits, "right")
        # Ranges are monotonic within a band, so deduplicate by trimming overlap with the previous.
        start = np.where(
            run_start_mask(bands), start, np.maximum(start, np.roll(stop, 1))
        )
        range_indices, passages = expand_ranges(start, np.maximum(stop - start, 0))
        bands = bands[range_indices]

        starts, ends = (
            bands * key_stride + offsets[passages]
            for offsets in (self._starts, self._last_grams)
        )
        first = np.searchsorted(hit_keys, starts)
        stop = np.searchsorted(hit_keys, ends, "right")
        budgets = self._budgets[passages]
        is_candidate = stop - first > self._lengths[passages] - rule.q * (budgets + 1)
        # An edit changes at most q q-grams, so the unmatched margins give a lower bound on edits.
        margins = hit_keys[first] - starts, ends - hit_keys[stop - 1]
        is_candidate &= sum(-(-margin // rule.q) for margin in margins) <= budgets
        return np.stack([bands[is_candidate], passages[is_candidate]])

    def _align(
        self, chars: np.ndarray, bands: np.ndarray, passages: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and edit distance of each passage's best alignment in its band.

        Bands are widened by the edit budget. Each dynamic programming cell stores
        ``edits * width + start_diagonal``, which tracks the diagonal where its path began.
        """
        rule = self._rule
        starts = self._starts[passages]
        lengths = self._lengths[passages]
        width = rule.band_step + 3 * rule.max_edits
        window_starts = starts + bands * rule.band_step - rule.max_edits
        window = chars.take(
            window_starts + np.arange(rule.passage_chars + width)[:, None], mode="clip"
        )
        cell_type = np.min_scalar_type(width * (rule.passage_chars + width))
        cells = np.arange(width, dtype=cell_type)[:, None].repeat(len(passages), axis=1)
        edit_cost = cell_type.type(width)
        min_length = lengths.min()
        for row in range(rule.passage_chars):
            expected_chars = self._chars.take(starts + row, mode="clip")
            next_cells = cells + edit_cost * (
                window[row : row + width] != expected_chars
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            # Power-of-two steps combine to cover any run of insertions within the edit budget.
            for gap in (2**bit for bit in range(rule.max_edits.bit_length())):
                np.minimum(
                    next_cells[gap:],
                    next_cells[:-gap] + gap * edit_cost,
                    out=next_cells[gap:],
                )
            cells = (
                next_cells
                if row < min_length
                else np.where(row < lengths, next_cells, cells)
            )
        edits, start_diagonals = np.divmod(cells.min(axis=0).astype(np.int32), width)
        return (
            window_starts + start_diagonals,
            window_starts + lengths + cells.argmin(axis=0),
            edits,
        )
