"""Document fingerprints using one-permutation MinHash, implemented as column expressions that need no shuffle.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang 2012). An empty bin is filled from the first non-empty bin in its own pseudorandom probe sequence, which is the
same for all texts (optimal densification, Shrivastava 2017). Only the lowest bits of each bin are stored, and the
similarity estimate corrects for random collisions (b-bit MinHash, Li and König 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.expressions import let, words

LONG_BITS = 64
DIRECT_PROBES = 6


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of ``n_bins * bits`` bits. Only fingerprints built with the same settings are comparable."""

    shingle_words: int = 5
    n_bins: int = 128
    bits: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "A shingle needs a word, and a bin 1, 2, 4, 8, 16 or 32 bits"
            )
        if self.n_bins.bit_count() != 1 or self.n_bins * self.bits < LONG_BITS:
            raise ValueError(
                "The number of bins must be a power of two and fill at least 64 bits"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text's shingle set as an array of bit-packed longs.

        Text is tokenized on ASCII whitespace. A text with fewer than ``shingle_words`` words is treated as a single
        shingle, so null, empty and blank texts have the same fingerprint.
        """
        min_hashes = let(
            sort_array(let(words(text), self._shingle_hashes)), self._least_per_bin
        )
        return let(let(min_hashes, self._densify), self._pack)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints, or null if either is null."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, LONG_BITS, self.bits))
            if self.bits > 1
            else -1
        )

        def count_unequal_bins(left_packed: Column, right_packed: Column) -> Column:
            shifted = [
                shiftrightunsigned(left_packed.bitwiseXOR(right_packed), shift)
                for shift in range(self.bits)
            ]
            return bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        n_unequal = aggregate(
            zip_with(left, right, count_unequal_bins),
            lit(0),
            lambda total, n: total + n,
        )
        estimate = 1 - n_unequal / (self.n_bins * (1 - 2.0**-self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _bin(self, hash_value: Column) -> Column:
        return (
            shiftright(hash_value, LONG_BITS + 1 - self.n_bins.bit_length())
            + self.n_bins // 2
        ).cast("int")

    def _shingle_hashes(self, tokens: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(tokens) - self.shingle_words + 1, lit(1))
        )
        return transform(
            starts, lambda start: xxhash64(F.slice(tokens, start, self.shingle_words))
        )

    def _least_per_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda hash_value, i: ~self._bin(hash_value).eqNullSafe(
                self._bin(get(sorted_hashes, i - 1))
            ),
        )

    def _spread(self, min_hashes: Column) -> Column:
        """Place each minimum hash at its bin index, filling the gaps with nulls."""

        def left_pad_with_nulls(hash_value: Column, i: Column) -> Column:
            gap = (
                self._bin(hash_value)
                - coalesce(self._bin(get(min_hashes, i - 1)), lit(-1))
                - 1
            )
            return concat(array_repeat(lit(None).cast("long"), gap), array(hash_value))

        return flatten(transform(min_hashes, left_pad_with_nulls))

    def _densify(self, min_hashes: Column) -> Column:
        """Return one value per bin, filling empty bins from non-empty ones.

        Each probe sequence starts with a few direct probes, which resolve nearly all bins except in short texts. The
        fallback ranks bins by a hash of both bin indices, so only non-empty bins need to be scanned. A copied value is
        rehashed with its new bin index; otherwise a random collision would affect all of its copies at once.
        """

        def get_bin_value(bins: Column, bin_idx: Column) -> Column:
            probes = [
                get(bins, pmod(F.hash(bin_idx, lit(~n)), self.n_bins))
                for n in range(DIRECT_PROBES)
            ]
            ranked = transform(
                min_hashes,
                lambda min_hash: struct(
                    F.hash(bin_idx, self._bin(min_hash)), min_hash.alias("least")
                ),
            )
            return coalesce(
                get(bins, bin_idx),
                xxhash64(coalesce(*probes, array_min(ranked).least), bin_idx),
            )

        bin_indices = sequence(lit(0), lit(self.n_bins - 1))
        return let(
            self._spread(min_hashes),
            lambda bins: transform(
                bin_indices, lambda bin_idx: get_bin_value(bins, bin_idx)
            ),
        )

    def _pack(self, values: Column) -> Column:
        def append_bits(packed: Column, value: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        bins_per_long = LONG_BITS // self.bits
        zero = lit(0).cast("long")
        starts = sequence(lit(1), lit(self.n_bins), lit(bins_per_long))
        return transform(
            starts,
            lambda start: aggregate(
                F.slice(values, start, bins_per_long), zero, append_bits
            ),
        )


def add_fingerprints(
    docs_df: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add each document's fingerprint as ``output_col``, overwriting any existing column of that name.

    A fingerprint depends only on the row's full text, regardless of length, so equal texts get equal fingerprints.
    Duplicate rows are kept and null text is treated as empty. Empty input returns an empty DataFrame.
    """
    return docs_df.withColumn(output_col, fingerprinter.fingerprint(col(text_col)))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return lower(
        array_join(
            transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0")), ""
        )
    )
