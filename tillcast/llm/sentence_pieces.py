"""SentencePiece encoding and decoding that matches the sentencepiece library for BPE models.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is unchanged when re-encoded in
isolation. The encoder therefore greedily takes the longest piece compatible with the previous one, and backtracks
when there is none. At most one valid sequence ends at any position, so failed positions are never retried and the
running time is linear in the text length.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.llm.kernels import (
    with_kernel_columns,
    sizes_to_offsets,
    broadcast_with_worker_cache,
    sanitize_text,
)
from tillcast.llm.memo import BoundedCache, encode_by_words, find_safe_boundaries
from tillcast.llm.piece_vocabulary import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceVocabulary,
)

ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
NO_MERGE = float("-inf")


class PieceEncoder:
    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._prefix = vocabulary.prefix
        self._ids = vocabulary.ids_of(NORMAL)
        self._scores = {
            piece: vocabulary.scores[token_id] for piece, token_id in self._ids.items()
        }
        self._byte_ids = [
            token_id for _, token_id in sorted(vocabulary.ids_of(BYTE).items())
        ]
        self._is_cut = find_safe_boundaries(self._ids)
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self._ids:
            if self._merge(piece) == [piece]:
                self._matcher.add_word(piece)
        self._matcher.make_automaton()
        self._first_of_two = BoundedCache(self._first_length_if_two)
        self._word_ids = BoundedCache(self._encode_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            text and self._prefix + text.replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return encode_by_words(
            pa.array(normalized, pa.string()), self._word_ids, self._is_cut
        )

    def _encode_word(self, word: str) -> bytes:
        ids = array("i")
        for piece in self._backtrack(word):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def _backtrack(self, word: str) -> list[str]:
        """Split a word into pieces. Out-of-vocabulary characters never merge and become single-character pieces."""
        # Bit n of candidates[i] is set until the piece of length n starting at position i has been tried.
        candidates = [0b10] * len(word)
        for last_idx, length in self._matcher.iter(word):
            candidates[last_idx + 1 - length] |= 1 << length
        failed_positions = bytearray(len(word) // 8 + 1)
        pieces, start = [], 0
        while start < len(word):
            if not candidates[start]:
                failed_positions[start >> 3] |= 1 << (start & 7)
                start -= len(pieces.pop())
                continue
            max_length = candidates[start].bit_length() - 1
            candidates[start] ^= 1 << max_length
            end = start + max_length
            if failed_positions[end >> 3] >> (end & 7) & 1:
                continue
            piece = word[start:end]
            if not pieces or self._first_of_two[pieces[-1] + piece] == len(pieces[-1]):
                pieces.append(piece)
                start = end
        return pieces

    def _first_length_if_two(self, text: str) -> int:
        """Return the length of the first piece if the text merges into exactly two pieces, otherwise 0."""
        pieces = self._merge(text)
        return len(pieces[0]) if len(pieces) == 2 else 0

    def _merge(self, text: str) -> list[str]:
        """Run standard BPE on one or two pieces of text: repeatedly merge the top-scoring pair, leftmost on ties."""
        pieces, get_score = list(text), self._scores.get
        while scores := [
            get_score(left + right, NO_MERGE) for left, right in pairwise(pieces)
        ]:
            if (best_score := max(scores)) == NO_MERGE:
                break
            merge_idx = scores.index(best_score)
            pieces[merge_idx] += pieces.pop(merge_idx + 1)
        return pieces


class PieceDecoder:
    def __init__(self, vocabulary: PieceVocabulary) -> None:
        to_bytes: dict[int, Callable[[str], bytes]] = {
            NORMAL: str.encode,
            BYTE: lambda piece: bytes([int(piece.strip("<>"), 16)]),
            CONTROL: lambda piece: b"",
            UNKNOWN: lambda piece: vocabulary.unknown_surface,
        }
        self._prefix = vocabulary.prefix
        self._kinds = vocabulary.kinds
        self._surfaces = [
            to_bytes[kind](piece)
            for piece, kind in zip(vocabulary.pieces, self._kinds, strict=True)
        ]
        self._surface_array = pa.array(self._surfaces, pa.binary())
        self._is_control = np.array(self._kinds) == CONTROL

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)), ids, self._kinds.index(UNKNOWN)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        raw_texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surface_array.take(ids)), b""
        )
        return [
            self._text(raw, ids[start:end])
            for raw, (start, end) in zip(raw_texts.to_pylist(), pairwise(offsets))
        ]

    def _text(self, raw: bytes, ids: np.ndarray) -> str:
        segments = [raw]
        if self._is_control[ids[1:-1]].any():
            # Bytes on either side of a control piece must not combine into one character.
            id_groups = groupby(ids.tolist(), self._is_control.__getitem__)
            segments = [
                b"".join(self._surfaces[token_id] for token_id in group)
                for _, group in id_groups
            ]
        text = "".join(map(_decode_utf8, segments))
        first_kind = next(
            (
                self._kinds[token_id]
                for token_id in ids
                if not self._is_control[token_id]
            ),
            None,
        )
        return text.removeprefix(self._prefix) if first_kind == NORMAL else text


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids`` without BOS or EOS tokens, and optionally the round-trip ``decoded`` text in the same pass.

    Each row is encoded independently and without truncation, so duplicate rows are kept and get the same IDs. Null
    and empty texts produce no IDs. Ties between merge scores go to the leftmost pair. Existing columns with these
    names are overwritten. Empty input returns an empty DataFrame.
    """
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, PieceEncoder(vocabulary)
    )
    decoder = PieceDecoder(vocabulary) if with_decoded else None

    def encode_batch(texts: pa.Array) -> dict:
        ids = get_encoder().encode(texts)
        return {"token_ids": ids, "decoded": decoder and decoder.decode(ids)}

    return with_kernel_columns(
        docs,
        sanitize_text(text_col),
        encode_batch,
        "token_ids array<int>" + ", decoded string" * with_decoded,
    )


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into ``decoded``, overwriting any such column. Null and empty lists decode to an empty string.

    BOS and EOS tokens produce no text, each invalid UTF-8 byte becomes U+FFFD, and null or out-of-vocabulary IDs
    decode as the unknown piece.
    """
    decoder = PieceDecoder(vocabulary)
    id_lists = col(ids_col).cast("array<long>")
    return with_kernel_columns(
        df, id_lists, lambda batch: {"decoded": decoder.decode(batch)}, "decoded string"
    )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE.sub("�", raw.decode(errors="surrogateescape"))
