"""Memoization of computed results for frequent words."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.kernels import sizes_to_offsets

MAX_ENTRIES = 170_000
MAX_KEY_LENGTH = 48


class BoundedCache(dict):
    """A size-bounded cache where ``cache[key]`` returns ``compute(key)``. A hit costs one dictionary lookup.

    Long keys are not cached. A full cache evicts the newest half of its entries, since frequent keys tend to appear
    early.
    """

    def __init__(self, compute: Callable[[str], object]) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> object:
        value = self._compute(key)
        if len(key) <= MAX_KEY_LENGTH:
            if len(self) >= MAX_ENTRIES:
                oldest_entries = list(islice(self.items(), MAX_ENTRIES // 2))
                self.clear()
                self.update(oldest_entries)
            self[key] = value
        return value


def find_safe_boundaries(tokens: Iterable[str]) -> np.ndarray:
    """Return a 256x256 mask of byte pairs that straddle a UTF-8 character boundary and occur in no token."""
    is_boundary = np.tile(np.arange(256) >> 6 != 0b10, (256, 1))
    for pair in {pair for token in tokens for pair in pairwise(token.encode())}:
        is_boundary[pair] = False
    return is_boundary


def encode_by_words(
    texts: pa.Array, word_cache: BoundedCache, is_boundary: np.ndarray
) -> pa.ListArray:
    """Encode texts as token ids, using a cache that maps each word to its ids as packed 32-bit integers.

    Words are split at the boundaries from ``find_safe_boundaries``. Only a batch's distinct words are processed in
    Python.
    """
    text_bytes = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    text_offsets = sizes_to_offsets(list(map(len, text_bytes)))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_boundary.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    dict_encoded = words.dictionary_encode()
    cached_ids = map(
        word_cache.__getitem__, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    packed_ids = pa.array(list(cached_ids), pa.binary()).take(dict_encoded.indices)
    id_offsets = sizes_to_offsets(pc.binary_length(packed_ids).to_numpy() // 4)
    token_ids = np.frombuffer(packed_ids.buffers()[2] or b"", np.int32, id_offsets[-1])
    return pa.ListArray.from_arrays(
        id_offsets[np.searchsorted(word_offsets, text_offsets)], token_ids
    )
