"""Find word pairs at edit distance one using a variable-length gram index (based on Li, Wang and Yang 2007).

1. The dictionary holds the character n-grams that are frequent in the vocabulary.
2. A word's grams are its shortest infrequent n-grams. Common characters produce long grams and rare characters produce
   short ones, which keeps the posting lists short.
3. Gram selection is independent of context, so an edit affects only the grams that overlap it. A word's mismatch bound
   is the maximum number of grams covering any one character: a match is missing from at most that many of its lists.
4. Posting lists are merged as in Sarawagi and Kirpal (2004). Each word probes two short lists, chosen so that no single
   edit affects both. Each posting carries a bitmask of its word's other lists, so they are counted without being read.
5. Pairs within both words' bounds are verified by edit distance in the join stage, so rejected pairs are not shuffled.

No step produces false negatives, whatever the dictionary contains. The index is a narrow table and is never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    explode,
    levenshtein,
    lit,
    struct,
    when,
)

from tillcast.llm.kernels import (
    GOLDEN_GAMMA,
    with_kernel_columns,
    iter_chunk_slices,
    sizes_to_offsets,
    splitmix64_finalize,
)
from tillcast.operators.joins import salted_join
from tillcast.sources.scratch import materialize

MAX_GRAM_LENGTH = 6
# Pad both ends of each word with a sentinel outside the Unicode range, so the first and last characters also have grams.
PAD, N_PADS = 0x110000, MAX_GRAM_LENGTH - 1

MAX_DICTIONARY_SIZE = 2**21
# A word has roughly one posting per character, so postings store the word inline only up to this length.
MAX_SPELLED_LENGTH = 64
MASK_LONGS = 2
_MASK_COLUMNS = [f"mask_{i}" for i in range(MASK_LONGS)]


class Grams(NamedTuple):
    """N-grams of a batch of words, as parallel arrays of word index (``owner``), character span and hash.

    ``start`` and ``stop`` are character offsets, and fall outside the word when an n-gram includes padding.
    """

    owner: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray

    def take(self, indexer: np.ndarray) -> Grams:
        return Grams(*(column[indexer] for column in self))


@dataclass(frozen=True)
class GramDictionary:
    """The ``hashes`` of the frequent n-grams in ascending order, and their occurrence ``counts``."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, words_df: DataFrame, max_frequency: int) -> GramDictionary:
        """Count the n-grams in the ``word`` column and prune those that occur at most ``max_frequency`` times.

        The threshold is raised for very large vocabularies so that fewer than ``MAX_DICTIONARY_SIZE`` n-grams remain.
        """

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch["word"][chunk_slice]
                for batch in batches
                for chunk_slice in iter_chunk_slices(batch["word"])
            ):
                hashes = np.concatenate(
                    [ngrams.hash for ngrams, _ in _iter_grams(chunk)]
                )
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["hash", "n"]
                )

        max_ngrams = (
            words_df.agg(
                F.sum(F.length("word") + 2 * N_PADS) * MAX_GRAM_LENGTH
            ).first()[0]
            or 0
        )
        threshold = max(max_frequency, max_ngrams // MAX_DICTIONARY_SIZE)
        counts_df = (
            words_df.select("word")
            .mapInArrow(count_ngrams, "hash long, n long")
            .groupBy("hash")
            .agg(F.sum("n").alias("n"))
        )
        frequent = counts_df.filter(col("n") > threshold).toArrow().sort_by("hash")
        return cls(frequent["hash"].to_numpy(), frequent["n"].to_numpy())

    def frequency(self, hashes: np.ndarray) -> np.ndarray:
        """Return the occurrence count of each n-gram, or 0 if it was pruned."""
        if not len(self.hashes):
            return np.zeros_like(hashes)
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return self.counts[indices] * (self.hashes[indices] == hashes)

    def decompose(self, words: pa.Array) -> Grams:
        """Return the n-grams that are infrequent or of maximum length, and whose proper substrings are all frequent.

        Results are sorted by word, then by ascending frequency. The frequency of a pruned n-gram is estimated from
        its substrings.
        """
        grams = []
        counts = []
        estimates = []
        is_candidate = True
        overlap_count = estimate = self.counts.sum() / MAX_GRAM_LENGTH
        for length, (ngrams, has_char) in enumerate(_iter_grams(words), 1):
            count = self.frequency(ngrams.hash)
            is_gram = (
                is_candidate & has_char & ((count == 0) | (length == MAX_GRAM_LENGTH))
            )
            grams.append(ngrams.take(is_gram))
            counts.append(count[is_gram])
            estimates.append(np.broadcast_to(estimate, len(count))[is_gram])
            should_extend = is_candidate & ~is_gram
            is_candidate = should_extend[:-1] & should_extend[1:]
            estimate = count[:-1] / np.maximum(overlap_count, 1) * count[1:]
            overlap_count = count[1:-1]
        all_grams = Grams(*map(np.concatenate, zip(*grams, strict=True)))
        return all_grams.take(
            np.lexsort(
                (np.concatenate(estimates), np.concatenate(counts), all_grams.owner)
            )
        )


def find_one_edit_pairs(words_df: DataFrame, max_frequency: int = 64) -> DataFrame:
    """Return the unique pairs of rows whose words differ by one inserted, deleted or substituted code point.

    ``words_df`` must be materialized, with a unique integer ``id`` and a unique ``word`` of at least two code points.
    Full rows are returned as the structs ``one`` and ``other``. ``max_frequency`` affects only performance.
    """
    side_dfs = [
        words_df.select(col("id").alias(f"{side}_id"), struct("*").alias(side))
        for side in ("one", "other")
    ]
    candidates_df = merge_posting_lists(
        words_df, GramDictionary.build(words_df, max_frequency)
    )
    pairs_df = candidates_df.join(side_dfs[0], "one_id").join(side_dfs[1], "other_id")
    return pairs_df.filter(levenshtein("one.word", "other.word", 1) == 1).select(
        "one", "other"
    )


def merge_posting_lists(words_df: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Return ``one_id`` and ``other_id`` for words one edit apart, and for very long words that share enough grams."""
    schema_ddl = ", ".join(
        [
            "lists array<long>, reads array<long>, bound int",
            *(f"{mask} long" for mask in _MASK_COLUMNS),
        ]
    )
    index_df = with_kernel_columns(
        words_df, col("word"), lambda chunk: _index(chunk, dictionary), schema_ddl
    )
    word_exprs = {
        "length": F.length("word"),
        "spelling": when(F.length("word") <= MAX_SPELLED_LENGTH, col("word")),
    }
    posting_cols = ["id", *word_exprs, "bound", *_MASK_COLUMNS]
    index_df = materialize(
        index_df.withColumns(word_exprs).select(*posting_cols, "lists", "reads")
    )

    def explode_postings(side: str, keys_col: str) -> DataFrame:
        prefixed_cols = [col(name).alias(f"{side}_{name}") for name in posting_cols]
        return index_df.select(explode(keys_col).alias("list"), *prefixed_cols)

    def is_within_bound(side: str, other_side: str) -> Column:
        missing_bits = (
            col(f"{side}_{mask}").bitwiseAND(bitwise_not(f"{other_side}_{mask}"))
            for mask in _MASK_COLUMNS
        )
        return sum(map(bit_count, missing_bits)) <= col(f"{side}_bound")

    # Hint a sort-merge join: Spark underestimates the size of exploded rows and would otherwise broadcast them.
    joined_df = salted_join(
        explode_postings("other", "lists"),
        explode_postings("one", "reads").hint("merge"),
        ["list"],
    )
    pairs_df = joined_df.filter("one_length < other_length OR one_id < other_id")
    candidates_df = pairs_df.filter(
        is_within_bound("one", "other") & is_within_bound("other", "one")
    )
    matches_df = candidates_df.filter(
        coalesce(levenshtein("one_spelling", "other_spelling", 1) == 1, lit(True))
    )
    return matches_df.select("one_id", "other_id").distinct()


def _iter_grams(words: pa.Array) -> Iterator[tuple[Grams, np.ndarray]]:
    """For each gram length, yield all n-grams of the padded words and a mask of those that are not just padding."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    word_offsets = sizes_to_offsets(lengths + N_PADS)
    # Padding is assigned to the word that follows it, and the trailing padding to the last word.
    word_idx = np.concatenate(
        [
            np.repeat(np.arange(len(words)), lengths + N_PADS),
            np.full(N_PADS, len(words) - 1),
        ]
    )
    start = np.arange(len(word_idx)) - word_offsets[word_idx] - N_PADS
    has_char = (start >= 0) & (start < lengths[word_idx])
    symbols = np.full(len(word_idx), PAD, np.uint64)
    symbols[has_char] = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    )
    hashes = np.ones_like(symbols)
    for length in range(1, MAX_GRAM_LENGTH + 1):
        hashes = splitmix64_finalize(hashes * GOLDEN_GAMMA + symbols[length - 1 :])
        yield Grams(word_idx, start, start + length, hashes.view(np.int64)), has_char
        hashes = hashes[:-1]
        word_idx = word_idx[:-1]
        start = start[:-1]
        has_char = has_char[:-1] | has_char[1:]


def _index(words: pa.Array, dictionary: GramDictionary) -> dict:
    """Compute each word's posting list keys (``lists``), gram bitmasks, mismatch ``bound`` and probe keys (``reads``).

    Posting lists are keyed by gram, word length and position. Each word probes for matches of the same length and for
    longer ones, where an insertion either leaves its left gram in place or shifts its right gram by one position.
    """
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    grams = dictionary.decompose(words)
    offsets = sizes_to_offsets(np.bincount(grams.owner))

    def get_list_keys(
        selected: Grams, length_delta: int = 0, shift: int = 0
    ) -> np.ndarray:
        position_key = (
            (lengths[selected.owner] + length_delta << 32) + selected.start + shift
        )
        return selected.hash ^ splitmix64_finalize(position_key.view(np.uint64)).view(
            np.int64
        )

    # Express each gram's character span as offsets into the concatenated words.
    char_offsets = sizes_to_offsets(lengths)
    start, stop = (
        char_offsets[grams.owner] + np.clip(boundary, 0, lengths[grams.owner])
        for boundary in (grams.start, grams.stop)
    )
    coverage = np.cumsum(
        np.bincount(start, minlength=char_offsets[-1] + 1) - np.bincount(stop)
    )
    left, right = (
        grams.take(indices)
        for indices in _first_disjoint_pair(start, stop, grams.owner, offsets)
    )
    probe_keys = np.stack(
        [
            get_list_keys(left),
            get_list_keys(right),
            get_list_keys(left, 1),
            get_list_keys(right, 1, 1),
        ],
        axis=1,
    )

    masks = np.zeros((MASK_LONGS, len(words)), np.int64)
    np.bitwise_or.at(
        masks, ((grams.hash >> 6) % MASK_LONGS, grams.owner), 1 << (grams.hash & 63)
    )
    return dict(zip(_MASK_COLUMNS, masks, strict=True)) | {
        "lists": pa.ListArray.from_arrays(offsets, get_list_keys(grams)),
        "reads": pa.ListArray.from_arrays(
            np.arange(len(words) + 1) * probe_keys.shape[1], probe_keys.ravel()
        ),
        "bound": np.maximum.reduceat(coverage, char_offsets[:-1]),
    }


def _first_disjoint_pair(
    start: np.ndarray, stop: np.ndarray, word_idx: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scan each word's grams, rarest first, until two do not overlap, and return the left and right gram indices.

    Such a pair always exists, because the first and last characters each have a gram that covers no other character.
    """

    def find_first_per_word(mask: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(
            np.where(mask, np.arange(len(mask)), len(mask)), offsets[:-1]
        )

    # Offsets increase across words, so the running maximum resets per word. Make them decrease so the minimum does too.
    word_shift = word_idx * (stop.max() + 1)
    max_start = np.maximum.accumulate(start)
    min_stop = np.minimum.accumulate(stop - word_shift) + word_shift
    first_disjoint_idx = find_first_per_word(max_start >= min_stop)[word_idx]
    return find_first_per_word(
        stop == min_stop[first_disjoint_idx]
    ), find_first_per_word(start == max_start[first_disjoint_idx])
