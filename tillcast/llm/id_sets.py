"""Filter rows by a large set of IDs, avoiding a shuffle of the rows where possible.

The set is stored as a bitmap, with one 64-bit mask per block of 64 consecutive IDs. This is exact and never needs more
rows than the IDs themselves. With sequential document IDs it needs up to 64 times fewer, so the set can be broadcast
for a corpus 64 times as large. Its size is still checked, with a fallback to a shuffle join above the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, bit_or, call_function, lit, shiftright
from pyspark.sql.types import IntegralType

from tillcast.operators.joins import broadcast_if_small
from tillcast.sources.scratch import materialize

BIT_INDEX_BITS = 6


class IdSet:
    """A materialized set of the distinct non-null values in the ``key`` column of ``ids``.

    Any other columns act as grouping keys that define separate sets. Non-integer IDs use one mask each.
    """

    def __init__(self, ids: DataFrame, key: str) -> None:
        self._is_integer = isinstance(ids.schema[key].dataType, IntegralType)
        block, bit_idx = self._locate(ids[key])
        bitmask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
        blocks = ids.dropna(subset=key).groupBy(
            block.alias("_block"), *ids.drop(key).columns
        )
        self._masks = broadcast_if_small(
            materialize(blocks.agg(bit_or(bitmask).alias("_mask")))
        )

    def keep(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is in any set, unchanged."""
        return self._join(df, key, "left_semi")

    def drop(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is not in any set, unchanged."""
        return self._join(df, key, "left_anti")

    def repeat(self, df: DataFrame, key: str) -> DataFrame:
        """Return one copy of each row for every set that contains its key."""
        return self._join(df, key, "inner").select(df["*"])

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        masks_df, (block, bit_idx) = self._masks, self._locate(df[key])
        return df.join(
            masks_df,
            (block == masks_df["_block"]) & (bit_get(masks_df["_mask"], bit_idx) == 1),
            how,
        )

    def _locate(self, key: Column) -> tuple[Column, Column]:
        """Return an ID's block and its bit index within that block's mask."""
        if not self._is_integer:
            return key, lit(0)
        long_id = key.cast("long")
        return shiftright(long_id, BIT_INDEX_BITS), long_id.bitwiseAND(
            2**BIT_INDEX_BITS - 1
        ).cast("int")
