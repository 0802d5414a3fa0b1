"""Byte-level BPE tokenization using a tiktoken rank file."""

from __future__ import annotations

import base64
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tillcast.llm.kernels import sizes_to_offsets

# The pre-tokenization pattern the rank files were built for, and the code points it treats as whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# The lookahead forces all matching onto a slow regex engine, and only serves to attach the last space of a run to
# the next word. Pre-splitting the text at those positions produces the same tokens without it.
NO_LOOKAHEAD_SPLIT_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
MULTI_WHITESPACE_PATTERN = re.compile(
    f"[{''.join(map(chr, WHITESPACE_CODE_POINTS))}]{{2,}}"
)


class BytePairEncoder:
    """Byte-level BPE tokenizer. ``n_ids`` is the vocabulary size and the first id available for special tokens."""

    def __init__(self, rank_file: str) -> None:
        entries = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.n_ids = max(self._ranks.values()) + 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        needs_split = pc.match_substring_regex(texts, MULTI_WHITESPACE_PATTERN.pattern)
        encoded = list(
            map(self._encode_text, texts.to_pylist(), needs_split.to_pylist())
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, encoded))),
            np.concatenate(encoded).astype(np.int32),
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=NO_LOOKAHEAD_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _encode_text(self, text: str, needs_split: bool) -> np.ndarray:
        offsets = (
            [
                match.end() - 1
                for match in MULTI_WHITESPACE_PATTERN.finditer(text)
                if match.end() < len(text)
            ]
            if needs_split
            else []
        )
        segments = (
            text[start:stop] for start, stop in pairwise([0, *offsets, len(text)])
        )
        return np.concatenate(
            [
                self._encoding.encode_to_numpy(segment, disallowed_special=())
                for segment in segments
            ]
        )
