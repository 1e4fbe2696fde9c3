"""SentencePiece text normalisation that tracks the source offset of every normalised byte."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE = ord(" ")

# Maps a byte offset to the (length, replacement) of the longest rule that matches there.
RewriteRules = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A compiled character map: size header, double-array trie and null-terminated replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        self._labels = units & 0x800000FF
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_key = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_bytes :]

    def longest_prefixes(self, data: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Yield (start, length, replacement) for the longest key at each matching offset.

        The trie traversal is vectorised over all offsets and advances one byte per iteration.
        """
        lengths, values = np.zeros((2, len(data)), np.int32)
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._offsets[0])
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            units = nodes ^ labels
            is_match = self._labels[units] == labels
            starts = starts[is_match]
            units = units[is_match]
            depth = depth + 1
            nodes = units ^ self._offsets[units]
            is_key = self._ends_key[units]
            lengths[starts[is_key]], values[starts[is_key]] = (
                depth,
                self._values[nodes[is_key]],
            )
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        for start in np.flatnonzero(lengths).tolist():
            end = self._replacements.index(0, values[start])
            yield start, int(lengths[start]), self._replacements[values[start] : end]


@dataclass(frozen=True)
class Normaliser:
    """A model's text normaliser. ``symbols`` are user-defined pieces, which are never rewritten."""

    character_map: CharacterMap | None
    symbols: tuple[bytes, ...]
    trims_spaces: bool
    adds_space: bool
    space_is_suffix: bool

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 bytes, using plain spaces, and their source offsets.

        Each output byte maps to the start of the character or rule match that produced it. The
        offsets include one extra entry for the end of the text.
        """
        rules = self._rules_by_start(text)
        start = _skip_leading_spaces(text, rules) if self.trims_spaces else 0
        if start == len(text):
            return b"", np.zeros(1, np.int32)
        data, offsets = _apply_rules(text, rules)
        if self.trims_spaces:
            is_space = np.append(True, data == _SPACE)
            keep_mask = ~(is_space[1:] & is_space[:-1])
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        result, offsets = _replace_space_symbols(
            data.tobytes(), np.append(offsets, np.int32(len(text)))
        )
        if self.adds_space and not self.space_is_suffix:
            result = b" " + result
            offsets = np.append(np.int32(start), offsets)
        if self.trims_spaces:
            result = result.rstrip(b" ")
            offsets = offsets[: len(result) + 1]
        if self.adds_space and self.space_is_suffix:
            result = result + b" "
            offsets = np.append(offsets, offsets[-1])
        return result, offsets

    def _rules_by_start(self, text: bytes) -> RewriteRules:
        if not self.character_map:
            return {}
        matches = self.character_map.longest_prefixes(np.frombuffer(text, np.uint8))
        rules = {start: (length, replacement) for start, length, replacement in matches}
        for symbol in sorted(self.symbols, key=len):
            for match in re.finditer(b"(?=%s)" % re.escape(symbol), text):
                rules[match.start()] = len(symbol), symbol
        return rules


def _skip_leading_spaces(text: bytes, rules: RewriteRules) -> int:
    offset = 0
    while (rule := rules.get(offset, (1, text[offset : offset + 1])))[1] == b" ":
        offset += rule[0]
    return offset


def _apply_rules(text: bytes, rules: RewriteRules) -> tuple[np.ndarray, np.ndarray]:
    """Apply rules left to right, skipping overlaps, and return the bytes and source offsets."""
    is_char_start = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    offsets = np.maximum.accumulate(
        np.arange(len(text), dtype=np.int32) * is_char_start
    )
    text_parts, offset_parts, cursor = [], [], 0
    for start, (length, replacement) in sorted(rules.items()):
        if start >= cursor:
            text_parts += text[cursor:start], replacement
            offset_parts += offsets[cursor:start], np.full(
                len(replacement), start, np.int32
            )
            cursor = start + length
    data = np.frombuffer(b"".join([*text_parts, text[cursor:]]), np.uint8)
    return data, np.concatenate([*offset_parts, offsets[cursor:]])


def _replace_space_symbols(
    text: bytes, offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Replace ``SPACE_SYMBOL`` with a space, since vocabularies do not distinguish the two."""
    symbol = SPACE_SYMBOL.encode()
    if symbol not in text:
        return text, offsets
    starts = np.array([match.start() for match in re.finditer(symbol, text)])
    return text.replace(symbol, b" "), np.delete(
        offsets, np.append(starts + 1, starts + 2)
    )
