"""SetSketch (Ertl 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each set element has an exponentially distributed arrival time at each register. A register stores the earliest
arrival ``x`` as ``floor(1 - log(x) / log(BASE))``, clipped to 16 bits. The sketch of a union is the element-wise
maximum of the sketches, and the fraction of equal registers in two sketches approximates their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from tillcast.llm.kernels import GOLDEN_GAMMA, splitmix64_finalize

N_REGISTERS = 512
REGISTER = np.dtype("<u2")
BASE = 1.001
RATE = 20.0

ARRIVALS_PER_STEP = 2**15
GRID = np.linspace(0, 1, 9)
GRID_REFINEMENTS = 4


def sketch_sets(hashes: np.ndarray, set_ids: np.ndarray, n_sets: int) -> np.ndarray:
    """Build an ``(n_sets, N_REGISTERS)`` sketch matrix from 64-bit element hashes and each element's set index.

    An element's arrivals are drawn in ascending order with exponential gaps, each for a random register. Sampling
    stops once they exceed the largest register minimum of its set, which for a large set usually takes one draw.
    The sketch of an empty set is all zeros.
    """
    min_arrivals = np.full((n_sets, N_REGISTERS), np.inf)
    last_arrival, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        stride = min(max(ARRIVALS_PER_STEP // len(hashes), 1), N_REGISTERS)
        draws = splitmix64_finalize(
            hashes
            + np.arange(n_drawn, n_drawn + stride, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        uniform = ((draws >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52
        gaps = np.log(uniform) * (-1 / (RATE * N_REGISTERS))
        gaps[0] += last_arrival
        arrivals = gaps.cumsum(axis=0) if stride > 1 else gaps
        register_idx = set_ids * N_REGISTERS + (
            draws.view(np.int64) & (N_REGISTERS - 1)
        )
        np.minimum.at(min_arrivals.reshape(-1), register_idx.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[set_ids])
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_arrival = arrivals[-1][active]
        n_drawn = n_drawn + stride
    return np.clip(
        np.floor(1 - np.log(min_arrivals) / np.log(BASE)), 0, np.iinfo(REGISTER).max
    ).astype(REGISTER)


def merge_sketches(sketches: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of the sets."""
    return sketches.max(axis=0)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of pairs of non-empty sets, given their sketches and sizes.

    The likelihood is based on the counts of greater, smaller and equal registers. It is concave in the similarity,
    so an iteratively refined grid search finds the maximum to within 0.001.
    """
    n_greater, n_smaller = (
        np.count_nonzero(mask, axis=1)[:, None] for mask in (left > right, left < right)
    )
    left_frac = (left_sizes / (left_sizes + right_sizes))[:, None]

    def compute_prob_greater(
        size_frac: np.ndarray, similarity: np.ndarray
    ) -> np.ndarray:
        exclusive_frac = size_frac - (1 - size_frac) * similarity
        return np.maximum(
            -np.log1p(exclusive_frac * (1 / BASE - 1)) / np.log(BASE), 1e-300
        )

    low = np.zeros_like(left_frac)
    high = np.minimum(left_frac / (1 - left_frac), (1 - left_frac) / left_frac)
    for _ in range(GRID_REFINEMENTS):
        candidates = low + (high - low) * GRID
        spacing = (high - low) * GRID[1]
        p_greater = compute_prob_greater(left_frac, candidates)
        p_smaller = compute_prob_greater(1 - left_frac, candidates)
        log_likelihood = n_greater * np.log(p_greater) + n_smaller * np.log(p_smaller)
        log_likelihood += (N_REGISTERS - n_greater - n_smaller) * np.log(
            np.maximum(1 - p_greater - p_smaller, 1e-300)
        )
        best = np.take_along_axis(
            candidates, log_likelihood.argmax(axis=1, keepdims=True), axis=1
        )
        low = np.maximum(low, best - spacing)
        high = np.minimum(high, best + spacing)
    return best[:, 0]
