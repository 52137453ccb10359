"""Parse the vocabulary and normalisation settings from a SentencePiece ``.model`` file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Piece types that represent literal text.
TEXT_PIECE_TYPES = (NORMAL, USER_DEFINED)

# The character that represents a space in a piece.
SPACE_MARK = "▁"


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """A parsed model. Piece ids index ``pieces``; ``rules`` is the normaliser's compiled automaton."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    rules: bytes
    adds_leading_space: bool
    squeezes_spaces: bool

    def user_symbols(self) -> list[str]:
        """Return the user-defined symbols, such as markup, which are never split."""
        return [piece.text for piece in self.pieces if piece.kind == USER_DEFINED]


def read_piece_model(data: bytes) -> PieceModel:
    """Parse a unigram or BPE model, rejecting unsupported options that would encode incorrectly."""
    # The integer keys are field numbers from the SentencePiece protobuf schema.
    sections: dict[int, list[bytes]] = {}
    for field_number, value in _fields(data):
        sections.setdefault(field_number, []).append(value)
    trainer, normaliser, denormaliser = (
        dict(_fields(b"".join(sections.get(field_number, []))))
        for field_number in (2, 3, 5)
    )
    pieces = [
        Piece(
            piece[1].decode(),
            *struct.unpack("<f", piece.get(2, bytes(4))),
            piece.get(3, NORMAL),
        )
        for piece in map(dict, map(_fields, sections.get(1, [])))
    ]
    model = PieceModel(
        pieces,
        algorithm=trainer.get(3, UNIGRAM),
        byte_fallback=bool(trainer.get(35)),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        rules=normaliser.get(2, b""),
        adds_leading_space=bool(normaliser.get(3, True)),
        squeezes_spaces=bool(normaliser.get(4, True)),
    )
    unsupported = {
        "word or character models": model.algorithm not in (UNIGRAM, BPE),
        "unused pieces": any(piece.kind == UNUSED for piece in pieces),
        "user-defined pieces with unmarked spaces": " "
        in "".join(model.user_symbols()),
        "spaces that are unmarked or end a piece": trainer.get(24)
        or not normaliser.get(5, True),
        "denormalisation rules": denormaliser.get(2),
    }
    if violations := [name for name, is_present in unsupported.items() if is_present]:
        raise ValueError(f"Not supported: {'; '.join(violations)}")
    return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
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
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1
