"""A SentencePiece model with separate normalisation and segmentation stages."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import count

import numpy as np
from sentencepiece import SentencePieceProcessor

from funnelfit.llm.charmap import SPACE_SYMBOL, CharacterMap, Normaliser

# Protobuf field numbers in the model file.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE = 3
_BYTE_PAIRS = 2
_SPACE_IS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_TRIMS_SPACES = 4

# Appending this to a model file disables normalisation by clearing the three normaliser fields.
_EMPTY_FIELDS = bytes(
    [_CHARACTER_MAP << 3 | 2, 0, _ADDS_SPACE << 3, 0, _TRIMS_SPACES << 3, 0]
)
_NO_NORMALISATION = bytes([_NORMALISER << 3 | 2, len(_EMPTY_FIELDS)]) + _EMPTY_FIELDS

_WHOLE_WORDS = re.compile(rb".{1,512}+ *+[^ ]*+", re.DOTALL)
_SPANS_WORDS = re.compile(f"[^{SPACE_SYMBOL}]{SPACE_SYMBOL}")


class PieceModel:
    """A SentencePiece-compatible tokenizer that maps each piece to its source offsets."""

    def __init__(self, model_file: bytes) -> None:
        model_fields = _fields(model_file)
        trainer_spec = _fields(b"".join(model_fields[_TRAINER]))
        self.normaliser = _read_normaliser(model_fields, trainer_spec)
        self.decoder = SentencePieceProcessor(model_proto=model_file)
        self._segmenter = SentencePieceProcessor(
            model_proto=model_file + _NO_NORMALISATION
        )
        ids = list(range(self.decoder.vocab_size()))
        pieces = self.decoder.id_to_piece(ids)
        self._widths = np.where(
            self.decoder.is_byte(ids), 1, list(map(_piece_byte_length, pieces))
        )
        self._unknown_id = self.decoder.unk_id()
        # If BPE merges cannot span words, chunking the text at word boundaries gives the same ids
        # and keeps the segmenter's memory usage from growing with the text length.
        is_splittable = SPACE_SYMBOL in pieces and not any(
            map(_SPANS_WORDS.search, pieces)
        )
        self._may_cut = is_splittable and trainer_spec[_MODEL_TYPE] == [_BYTE_PAIRS]

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 text into n piece ids and the n + 1 source offsets of their boundaries."""
        normalised, alignment = self.normaliser.apply(text)
        chunks = self._may_cut and _WHOLE_WORDS.findall(normalised) or [normalised]
        ids = np.concatenate(
            [self._segmenter.encode_as_numpy(chunk) for chunk in chunks]
        )
        if self._unknown_id in ids:
            # Unknown pieces vary in length, so measure the piece strings instead of using the ids.
            byte_lengths = list(
                map(
                    _piece_byte_length,
                    self._segmenter.encode_as_pieces(normalised.decode()),
                )
            )
        else:
            byte_lengths = self._widths[ids]
        return ids, alignment[np.append(0, np.cumsum(byte_lengths))]


def _piece_byte_length(piece: str) -> int:
    return len(piece.replace(SPACE_SYMBOL, " ").encode())


def _read_normaliser(
    model_fields: dict[int, list], trainer_spec: dict[int, list]
) -> Normaliser:
    spec = _fields(b"".join(model_fields[_NORMALISER]))
    compiled_charmap = spec.get(_CHARACTER_MAP, [b""])[-1]
    pieces = map(_fields, model_fields[_PIECES]) if compiled_charmap else ()
    return Normaliser(
        character_map=CharacterMap(compiled_charmap) if compiled_charmap else None,
        symbols=tuple(
            p[_PIECE_TEXT][-1] for p in pieces if p[_PIECE_TYPE] == [_USER_DEFINED]
        ),
        trims_spaces=bool(spec.get(_TRIMS_SPACES, [True])[-1]),
        adds_space=bool(spec.get(_ADDS_SPACE, [True])[-1]),
        space_is_suffix=bool(trainer_spec.get(_SPACE_IS_SUFFIX, [False])[-1]),
    )


def _fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    last_pos = next(i for i in count(pos) if message[i] < 0x80)
    varint_bytes = message[pos : last_pos + 1]
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(varint_bytes)),
        last_pos + 1,
    )
