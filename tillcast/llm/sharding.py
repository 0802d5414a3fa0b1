"""Byte-balanced sharding using histogram sort (Kale and Krishnan 1993; Solomonik and Kale 2010).

Shards are range partitions of a sort key. Their boundaries (splitters) are computed before shuffling any documents:

1. A single scan materializes each row's key and size.
2. Candidate boundaries (probes) split the keys into buckets. Spark computes exact byte and row counts per bucket.
3. Buckets containing a target boundary get new probes and are recounted until all splitters are within tolerance.
4. The rows are shuffled once.

The same counts split each shard into parts of bounded size and give each part's starting slot. Large shards are
therefore written by multiple tasks, and row numbering needs no extra pass. The driver holds only the histogram.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    struct,
    unhex,
    xxhash64,
)

from tillcast.llm.kernels import with_kernel_columns, sizes_to_offsets
from tillcast.session import create_local_dataframe
from tillcast.sources.outputs import publishing
from tillcast.sources.scratch import materialize, scratch_scope

PROBES_PER_SPLITTER = 32
# The part size is increased to stay within this many parts, which bounds the histogram size.
MAX_PARTS = 2**18
MAX_SHARDS = 2**16

KEY_PART_BYTES = 8
MIN_LONG = -(2**63)
INDEX_FOLDER = "_index"


@dataclass(frozen=True)
class ShardLayout:
    """Layout of ``n_shards`` shards in parts of about ``part_bytes``. Row size is text bytes plus ``row_overhead``.

    The cumulative bytes at a splitter deviate from the target by at most ``tolerance`` times the mean shard size,
    or half the size of the largest row, whichever is greater.
    """

    n_shards: int
    tolerance: float = 0.001
    row_overhead: int = 16
    part_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if not 1 <= self.n_shards <= MAX_SHARDS:
            raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}")
        if self.tolerance < 0 or self.row_overhead < 1 or self.part_bytes < 1:
            raise ValueError(
                "The tolerance must not be negative, and a row and a part need at least one byte"
            )


@dataclass(frozen=True)
class Shards:
    """``rows``: every input row with its ``size``, zero-based ``shard``, and zero-based ``slot`` within the shard.

    ``index``: ``shard``, ``n_rows`` and ``n_bytes`` for every shard, including empty ones.
    """

    rows: DataFrame
    index: DataFrame

    def write(self, path: str) -> Shards:
        """Publish the rows as Parquet partitioned by ``shard``, with file names in slot order, and read them back."""
        spark = self.rows.sparkSession
        with publishing(spark, path) as staging_path:
            self.rows.write.partitionBy("shard").parquet(
                staging_path, compression="zstd"
            )
            self.index.coalesce(1).write.json(f"{staging_path}/{INDEX_FOLDER}")
        return Shards(spark.read.schema(self.rows.schema).parquet(path), self.index)


def shard_by_bytes(
    docs: DataFrame,
    layout: ShardLayout,
    key_col: str = "doc_id",
    text_col: str = "text",
    order: Sequence[Column] = (),
) -> Shards:
    """Range-partition rows into byte-balanced shards, sorted by the integer columns in ``order`` with nulls first.

    The default order is the hash of ``text_col``, then the hash of ``key_col``. This randomizes the corpus order and
    keeps identical texts adjacent. Rows with the same value in the first sort column form a group, which is split
    across shards only if the layout's balance bound cannot be met otherwise.

    The result is independent of input partitioning. Null text counts as zero bytes, and null keys are treated like
    any other key. Texts are never split, so one larger than a shard leaves other shards empty. Duplicate rows are
    kept. Rows that tie on every sort column get their slots in arbitrary order; if there are too many to keep
    together, the input is materialized with unique IDs as a tiebreaker. Existing ``size``, ``shard`` and ``slot``
    columns are overwritten. Empty input produces empty shards.
    """
    order = list(order) or [xxhash64(text_col), xxhash64(key_col)]
    row_size = (
        coalesce(octet_length(text_col), lit(0)).cast("long") + layout.row_overhead
    )
    keyed_df = docs.select(
        struct("*").alias("row"), _sort_key(*order).alias("key"), row_size.alias("size")
    )
    histogram = find_splitters(keyed_df, layout)
    if histogram.is_stuck_on_ties():
        keyed_df = materialize(
            keyed_df.withColumn(
                "key", concat("key", _sort_key(monotonically_increasing_id()))
            )
        )
        histogram = find_splitters(keyed_df, layout)
    index = create_local_dataframe(
        docs.sparkSession,
        histogram.shard_totals(),
        "shard int, n_rows long, n_bytes long",
    )
    return Shards(_shuffle_into_shards(keyed_df, histogram), index)


@scratch_scope()
def find_splitters(df: DataFrame, layout: ShardLayout) -> Histogram:
    """Refine a histogram of ``size`` over the fixed-width binary ``key`` until it satisfies the layout."""
    keys = materialize(df.select("key", "size"))
    histogram = Histogram.count(keys, [], layout)
    while probes := histogram.next_probes():
        histogram = Histogram.count(keys, sorted({*histogram.least, *probes}), layout)
    return histogram


@dataclass(frozen=True)
class Histogram:
    """Non-empty buckets in key order, each with its minimum (``least``) and maximum (``greatest``) key.

    Edge ``e`` precedes bucket ``e``, and the last edge follows all buckets. ``rows_below`` and ``bytes_below`` hold
    the cumulative totals at each edge.
    """

    layout: ShardLayout
    least: list[bytes]
    greatest: list[bytes]
    rows_below: np.ndarray
    bytes_below: np.ndarray
    largest_row: int

    @classmethod
    def count(
        cls, keys: DataFrame, probes: list[bytes], layout: ShardLayout
    ) -> Histogram:
        """Build the histogram for the given probes. Only each task's partial aggregates are shuffled."""
        bounds = np.array(probes, bytes)
        bucketed = with_kernel_columns(
            keys,
            F.col("key"),
            lambda batch: {"cell": _count_less_or_equal(bounds, batch)},
            "cell int",
        )
        agg_exprs = (
            F.min("key"),
            F.max("key"),
            F.count("*"),
            F.sum("size"),
            F.max("size"),
        )
        bucket_stats = (
            bucketed.groupBy("cell").agg(*agg_exprs).toArrow().sort_by("cell")
        )
        _, min_keys, max_keys, n_rows, n_bytes, max_sizes = (
            column.to_pylist() for column in bucket_stats.columns
        )
        return cls(
            layout,
            min_keys,
            max_keys,
            sizes_to_offsets(n_rows),
            sizes_to_offsets(n_bytes),
            max(max_sizes, default=0),
        )

    @property
    def share(self) -> float:
        return self.bytes_below[-1] / self.layout.n_shards

    @property
    def part_bytes(self) -> int:
        return max(self.layout.part_bytes, math.ceil(self.bytes_below[-1] / MAX_PARTS))

    @property
    def targets(self) -> np.ndarray:
        """The target cumulative byte count at each splitter."""
        return self.share * np.arange(1, self.layout.n_shards)

    def splitters(self) -> np.ndarray:
        """Return the edge nearest to each target, choosing the lower edge on ties."""
        return np.searchsorted(
            (self.bytes_below[:-1] + self.bytes_below[1:]) / 2, self.targets
        )

    def next_probes(self) -> list[bytes]:
        """Return evenly spaced probes for each bucket that needs refining, separating its minimum and maximum keys."""
        probes = []
        for bucket, n_probes in self._coarse_cells().items():
            low, high, width = (
                int.from_bytes(self.least[bucket]),
                int.from_bytes(self.greatest[bucket]),
                len(self.least[0]),
            )
            steps = range(1, n_probes + 1) if low < high else ()
            probes += [
                (low + 1 + (high - low) * step // (n_probes + 1)).to_bytes(width)
                for step in steps
            ]
        return probes

    def is_stuck_on_ties(self) -> bool:
        """Return whether any bucket that needs refining has multiple rows but only one distinct key."""
        n_rows = np.diff(self.rows_below)
        return any(
            n_rows[bucket] > 1 and self.least[bucket] == self.greatest[bucket]
            for bucket in self._coarse_cells()
        )

    def shard_totals(self) -> list[tuple[int, int, int]]:
        """Return the ID, row count and byte count of each shard."""
        edges = [0, *self.splitters(), len(self.least)]
        n_rows, n_bytes = (
            np.diff(cumulative[edges]).tolist()
            for cumulative in (self.rows_below, self.bytes_below)
        )
        return list(zip(range(self.layout.n_shards), n_rows, n_bytes, strict=True))

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the minimum key, shard and first slot of each part (a range of buckets sorted by one task)."""
        shard_starts = np.concatenate([[0], self.splitters()])
        shard = (
            np.searchsorted(shard_starts, np.arange(len(self.least)), side="right") - 1
        )
        part_idx = (
            self.bytes_below[:-1] - self.bytes_below[shard_starts[shard]]
        ) // self.part_bytes
        slot = self.rows_below[:-1] - self.rows_below[shard_starts[shard]]
        is_part_start = (np.diff(shard, prepend=-1) != 0) | (
            np.diff(part_idx, prepend=-1) != 0
        )
        return (
            np.array(self.least, bytes)[is_part_start],
            shard[is_part_start],
            slot[is_part_start],
        )

    def _coarse_cells(self) -> dict[int, int]:
        """Return probe counts for buckets that exceed the part size or contain a target too far from their edges."""
        sizes = np.diff(self.bytes_below)
        probe_counts = {
            bucket: 2 * int(sizes[bucket]) // self.part_bytes
            for bucket in np.flatnonzero(sizes > self.part_bytes)
        }
        errors = np.abs(self.bytes_below[self.splitters()] - self.targets)
        over_tolerance = errors > self.layout.tolerance * self.share
        for bucket, error in zip(
            np.searchsorted(self.bytes_below, self.targets[over_tolerance]) - 1,
            errors[over_tolerance],
        ):
            is_single_group = (
                self.least[bucket][:KEY_PART_BYTES]
                == self.greatest[bucket][:KEY_PART_BYTES]
            )
            if not is_single_group or error > self.largest_row / 2:
                probe_counts[bucket] = probe_counts.get(bucket, 0) + PROBES_PER_SPLITTER
        return probe_counts


def _sort_key(*int_cols: Column) -> Column:
    """Encode integer columns as an order-preserving composite binary key. Nulls sort as the minimum long value."""
    unsigned_cols = (
        coalesce(col.cast("long").bitwiseXOR(MIN_LONG), lit(0)) for col in int_cols
    )
    return unhex(
        concat(*(lpad(F.hex(col), 2 * KEY_PART_BYTES, "0") for col in unsigned_cols))
    )


def _count_less_or_equal(sorted_bounds: np.ndarray, keys: pa.Array) -> np.ndarray:
    """For each key, count the values in ``sorted_bounds`` that are less than or equal to it."""
    return np.searchsorted(
        sorted_bounds, keys.to_numpy(zero_copy_only=False).astype(bytes), side="right"
    )


def _shuffle_into_shards(df: DataFrame, histogram: Histogram) -> DataFrame:
    """Shuffle the rows once, into one partition per part, and derive each row's slot from its position there."""
    min_keys, shard, first_slot = histogram.parts()

    def assign_parts(keys: pa.Array) -> dict:
        part = _count_less_or_equal(min_keys, keys) - 1
        return {"part": part, "shard": shard[part], "first_slot": first_slot[part]}

    assigned_df = with_kernel_columns(
        df, F.col("key"), assign_parts, "part int, shard int, first_slot long"
    )
    sorted_df = assigned_df.repartitionById(
        max(len(min_keys), 1), "part"
    ).sortWithinPartitions("shard", "key")
    # The lower 33 bits of monotonically_increasing_id() are the row index within the partition.
    slot = F.col("first_slot") + monotonically_increasing_id().bitwiseAND(2**33 - 1)
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in ("size", "shard", "slot")
    ]
    return sorted_df.select(
        *(F.col("row")[name].alias(name) for name in input_cols),
        "size",
        slot.alias("slot"),
        "shard",
    )
