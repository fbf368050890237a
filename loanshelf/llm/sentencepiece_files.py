"""Read the vocabulary from a SentencePiece ``.model`` file, which is a Protocol Buffers message."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

# Top-level protobuf field numbers: the pieces and the trainer, normalizer and denormalizer specs.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
# Settings the encoder requires, as (spec, field number, default value, required value).
_REQUIRED_SETTINGS = {
    "the BPE model type": (_TRAINER, 3, 1, 2),
    "spaces before words, not after": (_TRAINER, 24, 0, 0),
    "byte fallback": (_TRAINER, 35, 0, 1),
    "identity normalisation": (_NORMALIZER, 2, b"", b""),
    "a space before each text": (_NORMALIZER, 3, 1, 1),
    "extra white space kept": (_NORMALIZER, 4, 1, 0),
    "spaces written as marks": (_NORMALIZER, 5, 1, 1),
    "no denormalisation": (_DENORMALIZER, 2, b"", b""),
}
_VARINT, _SIZED = 0, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


def read_pieces(model_bytes: bytes) -> list[Piece]:
    """Return the pieces ordered by id. Raises ``ValueError`` for unsupported settings or user-defined pieces."""
    fields = list(_iter_protobuf_fields(model_bytes))
    specs = {
        field_number: dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number != _PIECES
    }
    for name, (spec, field_number, default, required) in _REQUIRED_SETTINGS.items():
        if specs.get(spec, {}).get(field_number, default) != required:
            raise ValueError(f"only models with {name} are supported")
    piece_messages = (
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    )
    return [
        Piece(
            msg[1].decode(),
            *struct.unpack("<f", msg.get(2, bytes(4))),
            PieceType(msg.get(3, 1)),
        )
        for msg in piece_messages
    ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _VARINT:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                read_varint() if wire_type == _SIZED else _WIRE_TYPE_SIZES[wire_type]
            )
