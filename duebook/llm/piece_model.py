"""Parse the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

SPACE_MARKER = "\u2581"

# Field numbers in the model's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary and its text normalisation settings."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    adds_prefix: bool
    rewrites_text: bool
    serialized: bytes

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a ``.model`` file. The file only needs to exist on the driver."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialised model, rejecting configurations that would be encoded incorrectly."""
        pieces = []
        settings = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, message in _fields(serialized):
            if field_number == _PIECE:
                piece = dict(_fields(message))
                (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(piece[_TEXT].decode(), score, PieceType(piece.get(_KIND, 1)))
                )
            elif field_number in settings:
                settings[field_number].update(_fields(message))
        trainer = settings[_TRAINER]
        normalizer = settings[_NORMALIZER]

        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError("only models that mark the start of a word are supported")
        if any(piece.kind == PieceType.UNUSED for piece in pieces):
            raise ValueError("a vocabulary with unused pieces is not supported")
        texts = {piece.text for piece in pieces if piece.kind == PieceType.NORMAL}
        if not texts.issuperset(SPACE_MARKER + "".join(texts)):
            raise ValueError(
                "the space mark and every character of a piece must be pieces too"
            )
        rewrites_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _COLLAPSE_SPACES, True
        )
        return cls(
            tuple(pieces),
            is_bpe=model_type == _BPE,
            adds_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            rewrites_text=bool(rewrites_text),
            serialized=serialized,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, offset = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, offset = message[offset], offset + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, offset
