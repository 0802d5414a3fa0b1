"""Pre-shuffled binary shards of token ids that a trainer can read sequentially.

Tokens are concatenated in document id order, with a separator after each document, and split into fixed-length
sequences. A keyed Feistel permutation maps each sequence to its slot (its position in the training order), without
a sort or a lookup table. Each range of slots is one partition and is written as one file.

A record is a sequence's little-endian ids, followed by line feeds as wide as one id. All records have the same
stride, so a trainer can resume at any slot with one seek. Spark's own writer commits the files, so a lost executor
leaves no partial shard, and ``_layout.json`` is written last.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lag,
    lead,
    regexp_extract,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm.feistel import FeistelPermutation
from tillcast.llm.kernels import (
    iter_chunk_slices,
    sizes_to_offsets,
    broadcast_with_worker_cache,
    limit_arrow_batch_bytes,
    sanitize_text,
)
from tillcast.operators.joins import broadcast_if_small
from tillcast.operators.ordering import with_running_total
from tillcast.sources import filesystem
from tillcast.sources.scratch import create_scratch_folder, scratch_scope

LAYOUT_FILE = "_layout.json"
RECORDS_PER_BATCH = 256
# A run's start offset is looked up within its block, so this bounds the cost of that range join.
RUNS_PER_BLOCK = 1024

RUNS_SCHEMA = (
    "first_id long, last_id long, place long, n_tokens long, "
    "gapless array<struct<first_id: long, offset: long, n_tokens: long>>, tokens binary"
)

# Token runs are large values. Small row groups limit the batch size when they are read back.
RUN_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 5,
    "parquet.block.size": 2**22,
    "parquet.page.size.row.check.min": 1,
}


class Encoder(Protocol):
    def encode(self, texts: pa.Array) -> pa.ListArray: ...


@dataclass(frozen=True)
class ShardFormat:
    """Shard settings. ``separator_id`` ends each document and pads the last sequence; ``key`` seeds the order."""

    separator_id: int
    sequence_length: int = 2048
    sequences_per_shard: int = 4096
    id_bytes: int = 2
    key: str = ""

    def __post_init__(self) -> None:
        if (
            self.id_bytes not in (2, 4)
            or min(self.sequence_length, self.sequences_per_shard) < 1
        ):
            raise ValueError(
                "Ids take 2 or 4 bytes, and sequences and shards cannot be empty"
            )

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def stride(self) -> int:
        return (self.sequence_length + 1) * self.id_bytes

    def sequences_in(self, content: bytes | np.ndarray) -> np.ndarray:
        """View a shard's bytes as a 2D array of token ids with one row per sequence."""
        return np.frombuffer(content, self.id_type).reshape(
            -1, self.sequence_length + 1
        )[:, :-1]


@dataclass(frozen=True)
class ShardLayout(ShardFormat):
    """A shard format plus the number of tokens written, including separators but excluding padding."""

    n_tokens: int = 0

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps sequence numbers to slots."""
        return FeistelPermutation(self.n_sequences, self.key)


def write_shards(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    shard_format: ShardFormat,
    key: str = "doc_id",
    text: str = "text",
) -> ShardLayout:
    """Tokenize full texts and write the shards to a new folder. Fails if a token id does not fit the format.

    With unique integer keys, the output is byte-identical regardless of row order or partitioning. A null or empty
    text adds only its separator, and a long one spans sequences. Null keys sort first. Rows with duplicate keys are
    all written, in unspecified order. Other columns are ignored. Empty input produces a layout with no shards.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    limit_arrow_batch_bytes(spark)
    with scratch_scope():
        input_df = docs.select(
            col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
        )
        runs = _tokenize_runs(input_df, encoder, shard_format)
        if _has_overlapping_runs(runs):
            runs = _split_at_gaps(runs, shard_format)
        layout = ShardLayout(
            **asdict(shard_format)
            | {"n_tokens": runs.agg(F.sum("n_tokens")).first()[0] or 0}
        )

        pieces = _cut_at_sequences(_with_start_offsets(runs), layout)
        shard = expr(f"CAST(slot DIV {layout.sequences_per_shard} AS INT)")
        sorted_pieces = pieces.repartitionById(
            max(layout.n_shards, 1), shard
        ).sortWithinPartitions("slot", "start")
        writer = _assemble_records(sorted_pieces, layout).write.option(
            "maxRecordsPerFile", 0
        )
        writer.text(folder, compression="none", lineSep="\n" * layout.id_bytes)
    filesystem.write_text(spark, f"{folder}/{LAYOUT_FILE}", json.dumps(asdict(layout)))
    return layout


def read_shards(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read the sequences starting at ``first_slot``, skipping earlier shards.

    Each row has its ``slot``, ``shard``, ``byte_offset``, ``sequence`` (its number in document order), ``n_tokens``
    (excluding padding) and ``token_bytes`` (its ids as stored).
    """
    layout = ShardLayout(
        **json.loads(filesystem.read_text(spark, f"{folder}/{LAYOUT_FILE}"))
    )

    def parse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, content in (
            pair for batch in batches for pair in zip(*batch.columns, strict=True)
        ):
            records = layout.sequences_in(content.as_buffer())
            indices = np.arange(len(records))
            slots = shard.as_py() * layout.sequences_per_shard + indices
            sequence_numbers = layout.permutation.invert(slots)
            n_tokens = np.minimum(
                layout.n_tokens - sequence_numbers * layout.sequence_length,
                layout.sequence_length,
            )
            metadata = [
                slots,
                slots // layout.sequences_per_shard,
                indices * layout.stride,
                sequence_numbers,
                n_tokens,
            ]
            yield pa.record_batch(
                [*metadata, pa.array(map(bytes, records), pa.binary())], column_names
            )

    column_names = [
        "slot",
        "shard",
        "byte_offset",
        "sequence",
        "n_tokens",
        "token_bytes",
    ]
    shard_id = regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    files = (
        spark.read.format("binaryFile")
        .load(folder)
        .where(shard_id >= first_slot // layout.sequences_per_shard)
    )
    sequences = files.select(shard_id.alias("shard"), "content").mapInArrow(
        parse_shards, " long, ".join(column_names) + " binary"
    )
    return sequences.where(col("slot") >= first_slot)


def iterate_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences from a mounted folder in training order, starting at ``first_slot``."""
    layout = ShardLayout(**json.loads(Path(folder, LAYOUT_FILE).read_text()))
    files = {int(path.name.split("-")[1]): path for path in Path(folder).glob("part-*")}
    first_shard, n_skipped = divmod(first_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.n_shards):
        yield from layout.sequences_in(np.memmap(files[shard], mode="r"))[
            n_skipped if shard == first_shard else 0 :
        ]


def _tokenize_runs(
    docs: DataFrame, encoder: Encoder, shard_format: ShardFormat
) -> DataFrame:
    """Tokenize and materialize each run of adjacent rows with ascending ids, from ``first_id`` to ``last_id``.

    Unless their id ranges overlap, only the runs need sorting. A table sorted by id has hundreds of times fewer runs
    than rows, even if filtering left gaps in the ids. ``gapless`` lists a run's segments of consecutive ids.
    ``place`` is the run's token offset within its task, and a ``block`` is a group of adjacent runs from one task.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_with_worker_cache(docs.sparkSession, encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_offset = 0
        for ids, texts in (
            batch[chunk].columns
            for batch in batches
            for chunk in iter_chunk_slices(batch[1])
        ):
            encoded = get_encoder().encode(texts)
            offsets = sizes_to_offsets(encoded.value_lengths().to_numpy())
            tokens = np.insert(
                encoded.flatten().to_numpy(), offsets[1:], shard_format.separator_id
            )
            if tokens.min() < 0 or tokens.max() > np.iinfo(shard_format.id_type).max:
                raise ValueError(
                    f"A token id does not fit in {shard_format.id_bytes} bytes"
                )
            doc_offsets = (offsets + np.arange(len(offsets))).tolist()
            runs = _iter_ascending_runs(
                ids.to_pylist(),
                doc_offsets,
                tokens.astype(shard_format.id_type),
                task_offset,
            )
            yield pa.RecordBatch.from_pylist(list(runs), arrow_schema)
            task_offset += len(tokens)

    arrow_schema = to_arrow_schema(StructType.fromDDL(RUNS_SCHEMA))
    block = expr(f"monotonically_increasing_id() DIV {RUNS_PER_BLOCK}")
    runs = docs.mapInArrow(tokenize, RUNS_SCHEMA).withColumns(
        {"digest": xxhash64("tokens"), "block": block}
    )
    path = f"{create_scratch_folder(spark, 'tokens').path}/runs"
    runs.write.options(**RUN_TABLE_OPTIONS).parquet(path)
    return spark.read.schema(runs.schema).parquet(path)


def _iter_ascending_runs(
    keys: list[int | None], offsets: list[int], tokens: np.ndarray, place: int
) -> Iterator[dict]:
    """Yield ``RUNS_SCHEMA`` rows from document start offsets plus the final end. A null key forms its own run."""
    breaks = [
        i
        for i, pair in enumerate(pairwise(keys), 1)
        if None in pair or pair[0] >= pair[1]
    ]
    for first, stop in pairwise([0, *breaks, len(keys)]):
        gaps = [i for i in range(first + 1, stop) if keys[i] > keys[i - 1] + 1]
        segments = pairwise([first, *gaps, stop])
        yield {
            "first_id": keys[first],
            "last_id": keys[stop - 1],
            "place": place + offsets[first],
            "n_tokens": offsets[stop] - offsets[first],
            "gapless": [
                (keys[i], offsets[i] - offsets[first], offsets[end] - offsets[i])
                for i, end in segments
            ],
            "tokens": tokens[offsets[first] : offsets[stop]].tobytes(),
        }


def _has_overlapping_runs(runs: DataFrame) -> bool:
    """Return whether the id ranges of any two runs overlap."""
    events = runs.dropna(subset="first_id").selectExpr(
        "stack(2, first_id, false, 1, last_id, true, -1)"
    )
    open_counts = with_running_total(
        events.toDF("id", "closes", "n_open"), [], ["id", "closes"], "n_open"
    )
    return not open_counts.where("weight_before > 1").isEmpty()


def _split_at_gaps(runs: DataFrame, shard_format: ShardFormat) -> DataFrame:
    """Split runs at id gaps so no other document can sort inside them. Each original run becomes a block."""
    segments = runs.select(
        struct("block", "place").alias("block"),
        "place",
        "digest",
        "tokens",
        inline("gapless"),
    )
    first_byte, n_bytes = (
        (col(name) * shard_format.id_bytes).cast("int")
        for name in ("offset", "n_tokens")
    )
    segment_cols = {
        "place": col("place") + col("offset"),
        "tokens": substring("tokens", first_byte + 1, n_bytes),
    }
    return segments.withColumns(segment_cols).drop("offset")


def _with_start_offsets(runs: DataFrame) -> DataFrame:
    """Return each run's ``tokens`` and its ``start`` offset in the global token stream.

    Runs that are adjacent both in their task and in id order share the same shift from ``place`` to ``start``, so only
    the rows where the shift changes are joined back. For a table sorted by id, that is about one row per file split.
    This is small enough to broadcast even when the runs are not, which avoids shuffling the tokens.
    """
    sort_cols = ["first_id", "digest", "block", "place"]
    block_window = Window.partitionBy("block").orderBy("since")
    totals = with_running_total(
        runs.select(*sort_cols, "n_tokens"), [], sort_cols, "n_tokens"
    )
    shifts = totals.selectExpr(
        "block", "place AS since", "weight_before - place AS shift"
    )
    changes = shifts.withColumn("earlier", lag("shift").over(block_window)).where(
        "NOT shift <=> earlier"
    )
    intervals = changes.select(
        "block", "since", lead("since").over(block_window).alias("until"), "shift"
    )
    joined = runs.join(broadcast_if_small(intervals), "block").where(
        "since <= place AND ifnull(place < until, true)"
    )
    return joined.selectExpr("place + shift AS start", "tokens")


def _cut_at_sequences(runs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split runs at sequence boundaries and assign each piece its ``slot``.

    Pieces are compressed before the shuffle, because Spark's default codec compresses token ids poorly.
    """

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = layout.sequence_length
        compress = zstandard.ZstdCompressor(level=2).compress
        for start, packed in (
            pair
            for batch in batches
            for pair in zip(batch[0].to_pylist(), batch[1], strict=True)
        ):
            tokens = np.frombuffer(packed.as_buffer(), layout.id_type)
            sequence_numbers = np.arange(
                start // length, (start + len(tokens) - 1) // length + 1
            )
            starts = np.maximum(sequence_numbers * length, start)
            pieces = [
                compress(piece.tobytes())
                for piece in np.split(tokens, starts[1:] - start)
            ]
            yield pa.record_batch(
                [layout.permutation.apply(sequence_numbers), starts, pieces],
                ["slot", "start", "piece"],
            )

    return runs.mapInArrow(split_runs, "slot long, start long, piece binary")


def _assemble_records(sorted_pieces: DataFrame, layout: ShardLayout) -> DataFrame:
    """Build one padded record per slot, cast to string because Spark's text writer writes its bytes verbatim."""

    def concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        padding = np.full(
            layout.sequence_length, layout.separator_id, layout.id_type
        ).tobytes()
        rows_by_slot = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("slot")
        )
        sequences = (
            b"".join(decompress(row["piece"]) for row in rows)
            for _, rows in rows_by_slot
        )
        while records := [
            record + padding[len(record) :]
            for record in islice(sequences, RECORDS_PER_BATCH)
        ]:
            yield pa.record_batch([records], ["record"])

    return sorted_pieces.mapInArrow(concat_pieces, "record binary").select(
        col("record").cast("string")
    )
