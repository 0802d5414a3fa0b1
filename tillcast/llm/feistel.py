"""A keyed pseudorandom permutation of ``range(size)``, computed independently per value (Black and Rogaway 2002)."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from tillcast.llm.kernels import splitmix64_finalize

N_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``range(size)`` built from a Feistel network with cycle-walking.

    The network permutes the integers below the next power of four, regardless of its round function. Outputs of
    ``size`` or more are fed back in until they reach the next in-range value of their cycle. This takes at most four
    iterations on average and yields a permutation of the range itself.
    """

    size: int
    key: str

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys())

    def invert(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys()[::-1])

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.blake2b(self.key.encode(), digest_size=8 * N_ROUNDS).digest(), "<u8"
        )

    def _walk(self, indices: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        values = np.array(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ (splitmix64_finalize(right ^ subkey) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
