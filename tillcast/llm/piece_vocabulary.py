"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

SPACE_MARK = "▁"

# Enum values and field numbers from the public sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE_MODEL_TYPE = 2
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces indexed by id, with the space marker replaced by a space. ``prefix`` is prepended to non-empty texts."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    prefix: str
    unknown_surface: bytes

    @classmethod
    def read(cls, path: str) -> PieceVocabulary:
        """Load a local model file. Raise ``ValueError`` if its tokenization cannot be reproduced exactly."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        pieces = tuple(
            entry[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
        )
        scores = tuple(
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        )
        kinds = tuple(entry.get(PIECE_KIND, NORMAL) for entry in entries)
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER, DENORMALIZER)
        )
        normal_pieces = {
            piece for piece, kind in zip(pieces, kinds, strict=True) if kind == NORMAL
        }
        requirements = {
            "merge pairs (BPE)": trainer.get(MODEL_TYPE) == BPE_MODEL_TYPE,
            "fall back to bytes": trainer.get(BYTE_FALLBACK),
            "leave characters as they are": not (
                normalizer.get(CHARACTER_MAP) or denormalizer.get(CHARACTER_MAP)
            ),
            "keep every space": not normalizer.get(SQUEEZE_SPACES, 1)
            and normalizer.get(ESCAPE_SPACES, 1),
            "put spaces before words": not trainer.get(SPACE_AS_SUFFIX),
            "have each character of its pieces as a piece": set("".join(normal_pieces))
            <= normal_pieces,
            "have no user-defined or unused pieces": set(kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [name for name, is_met in requirements.items() if not is_met]:
            raise ValueError(
                f"{path} is not supported: a model must {' and '.join(unmet)}"
            )
        prefix = " " if normalizer.get(DUMMY_PREFIX, 1) else ""
        return cls(
            pieces, scores, kinds, prefix, trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message, with varints as integers and other values as bytes."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
