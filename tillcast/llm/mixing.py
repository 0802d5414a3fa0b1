"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Each source's documents are shuffled into one word stream, repeated as needed to reach the source's target, and
split into blocks. Van der Corput points, mapped through the sources' cumulative shares, assign a source to each
slot of the mix, and a source's n-th slot holds its n-th block. As a result, every source meets its target word
count exactly, and any contiguous range of slots approximates the overall source proportions.

The implementation uses only column expressions, joins and windows. No window partition covers all documents or
slots of a source, or all sources, so it scales to high cardinalities such as one source per host in a web crawl.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    nanvl,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.expressions import words
from tillcast.llm.id_sets import IdSet
from tillcast.operators.joins import (
    broadcast_if_small,
    join_group_aggregates,
    join_lookup,
)
from tillcast.operators.ordering import sum_before, with_scans
from tillcast.sources.scratch import materialize

SLICES_PER_PARTITION = 8
MIN_CELLS = 512
SOURCES_PER_CELL = 16
WORDS_PER_PARTITION = 2**23


@dataclass(frozen=True)
class Mix:
    """The block schedule and per-document statistics of a training mix.

    ``segments`` defines the training order. Each row places ``n_words`` words of a document, starting at
    ``first_word``, at word offset ``slot_offset`` of block ``slot``, during pass ``epoch`` over its ``source``.
    ``slot``, ``slot_offset``, ``first_word`` and ``epoch`` are zero-based.

    ``documents`` has each input row with its ``source_size``, its source's ``target`` and the number of words
    ``taken`` from it. Those words occupy ``n_blocks`` blocks between ``first_slot`` and ``last_slot``, both of which
    are null if no words are taken.
    """

    segments: DataFrame
    documents: DataFrame
    n_slots: int
    block_words: int


def measure_documents(
    docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size``, the word count of the full text (0 for null text).

    To mix by tokens instead, pass the other functions a table with the same columns and token counts as ``size``.
    """
    size = F.size(words(col(text))).cast("long")
    return materialize(
        docs.select(
            col(key).alias("doc_id"), col(source).alias("source"), size.alias("size")
        )
    )


def set_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 1.0,
) -> DataFrame:
    """Allocate ``scale`` times the total word count across sources by ``weights`` (``source``, ``weight``).

    Returns ``source``, ``source_size`` and ``target``. Targets are capped at ``max_epochs`` times the source size.
    The excess is redistributed to uncapped sources, or discarded if all are capped. Null is a valid source.
    Duplicate weight rows are summed, and a source with a missing, null or non-positive weight gets a target of 0.
    Weights are cast to 18 decimal places so that their sum does not depend on summation order.
    """
    valid_weight = when(
        nanvl(col("weight").cast("double"), lit(0.0)) > 0,
        col("weight").cast("decimal(38, 18)"),
    )
    combined = doc_sizes.select("source", "size").unionByName(
        weights.select("source", valid_weight.alias("weight")), True
    )
    source_totals = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    )
    sources = materialize(
        source_totals.dropna(subset="source_size").fillna(0, "weight")
    )
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)

    # Increase the words per unit of weight until no more sources reach their cap. This is Newton's method on a
    # concave function, so it converges in a few aggregations regardless of the number of sources.
    words_per_weight = -1.0
    next_words_per_weight = 0.0
    while next_words_per_weight > words_per_weight:
        words_per_weight = next_words_per_weight
        is_capped = cap <= weight * words_per_weight
        sum_cols = size, when(is_capped, size), when(~is_capped, weight)
        n_words, n_capped_words, uncapped_weight = (
            total or 0 for total in sources.agg(*map(F.sum, sum_cols)).first()
        )
        if uncapped_weight:
            next_words_per_weight = (
                scale * n_words - max_epochs * n_capped_words
            ) / float(uncapped_weight)
    return sources.select(
        "source", "source_size", least(cap, weight * words_per_weight).alias("target")
    )


def mix_sources(
    doc_sizes: DataFrame, targets: DataFrame, block_words: int = 2048, seed: int = 0
) -> Mix:
    """Build the block schedule for the mix. Only the last block of each source may be partial.

    The result is deterministic for the given rows and seed, regardless of row order or partitioning. Documents
    longer than a block span several blocks, and documents of size 0 appear in none. Duplicate rows and rows with a
    null id each count as a separate document. Extra columns are ignored, and empty input produces empty output.
    """
    sources = materialize(_allocate_blocks(targets, block_words))
    source_stats = sources.drop("first_block", "n_blocks")
    docs_with_stats = join_group_aggregates(
        doc_sizes.select("doc_id", "source", "size"), source_stats, ["source"]
    )
    docs_with_offsets = materialize(_with_stream_offsets(docs_with_stats, seed))
    n_sources, n_slots = (
        total or 0 for total in sources.agg(count("*"), F.sum("n_blocks")).first()
    )
    segments = _split_into_blocks(docs_with_offsets, block_words).join(
        _schedule_blocks(sources, n_sources, n_slots), ["source_no", "block"]
    )

    join_keys = ["source_no", "offset", "size"]
    doc_stats = segments.groupBy(*join_keys).agg(
        F.sum("n_words").alias("taken"),
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        count_distinct("slot").alias("n_blocks"),
    )
    documents = docs_with_offsets.join(doc_stats, join_keys, "left").fillna(
        0, ["taken", "n_blocks"]
    )
    return Mix(
        segments.select(
            "slot", "slot_offset", "source", "doc_id", "epoch", "first_word", "n_words"
        ),
        documents.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            *doc_stats.drop(*join_keys).columns,
        ),
        n_slots,
        block_words,
    )


def in_training_order(docs: DataFrame, mix: Mix, key: str = "doc_id") -> DataFrame:
    """Return the rows of ``repeat_as_mixed``, sorted by their starting slot and word offset in the mix.

    Slots are evenly filled, so equal slot ranges give balanced partitions without sampling. Once the result is
    written, file name order matches training order, and ``with_training_position`` recovers each row's position.
    """
    start = F.min(struct("slot", "slot_offset")).alias("start")
    starts = (
        mix.segments.filter("first_word = 0")
        .groupBy("doc_id", "epoch")
        .agg(start)
        .select("doc_id", "start.*")
    )
    rows = docs.select(struct("*").alias("row"), col(key).alias("doc_id"))
    min_partitions = min(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), mix.n_slots
    )
    n_partitions = max(
        min_partitions, mix.n_slots * mix.block_words // WORDS_PER_PARTITION + 1
    )
    partition_id = expr(f"CAST(slot * {n_partitions} DIV {max(mix.n_slots, 1)} AS INT)")
    partitioned = join_lookup(rows, materialize(starts), "doc_id").repartitionById(
        n_partitions, partition_id
    )
    return partitioned.sortWithinPartitions("slot", "slot_offset").select("row.*")


def with_training_position(df: DataFrame) -> DataFrame:
    """Add or replace ``position``, the zero-based row index across the table's Parquet files in file name order.

    Spark assigns files to tasks in arbitrary order, so downstream steps use this column to preserve ordering without
    another shuffle. Rows not read directly from files get monotonically increasing positions, which may have gaps.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        rows = df.select(struct("*"), metadata.file_path, metadata.row_index).toDF(
            "row", "file", "index"
        )
    except AnalysisException:
        return df.withColumn("position", monotonically_increasing_id())
    # Sort by name length first, because part numbers can exceed their zero-padded width.
    file_offset = _exclusive_cumsum(
        "count", Window.orderBy(length("file"), "file")
    ).alias("first")
    rows_with_offsets = rows.join(
        broadcast_if_small(
            materialize(rows.groupBy("file").count().select("file", file_offset))
        ),
        "file",
    )
    return rows_with_offsets.select(
        col("row").withField("position", expr("first + index")).alias("row")
    ).select("row.*")


def repeat_as_mixed(docs: DataFrame, mix: Mix, key: str = "doc_id") -> DataFrame:
    """Repeat each row, untruncated and unchanged, once per epoch in which its key appears in the mix.

    Rows absent from the mix are dropped, as are rows with a null key, which cannot be distinguished. The texts are
    not shuffled, which suits a mix that a downstream step shuffles anyway.
    """
    return IdSet(mix.segments.select("doc_id", "epoch"), "doc_id").repeat(docs, key)


def _exclusive_cumsum(column: str, window: Window) -> Column:
    return coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _allocate_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Add ``source_no``, ``quota`` (the rounded target), ``n_blocks`` and the cumulative offset ``first_block``."""
    quotas = targets.select(
        "source", "source_size", "target", F.round("target").cast("long").alias("quota")
    )
    block_counts = quotas.withColumn(
        "n_blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}")
    )
    prefix_sums = {
        "source_no": sum_before(lit(1)),
        "first_block": sum_before(col("n_blocks")),
    }
    return with_scans(block_counts, [], ["source"], **prefix_sums)


def _with_stream_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the number of words preceding each document when its source is ordered by hashed id.

    The top bits of the hash split each source into ordered slices, so the per-source window sees only slice totals.
    """
    n_slices = SLICES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    id_hash = xxhash64("doc_id", lit(seed))
    sliced = docs.withColumn("slice", shiftright(id_hash, 64 - n_slices.bit_length()))
    slice_totals = sliced.groupBy("source_no", "slice").agg(F.sum("size").alias("size"))
    slice_start = _exclusive_cumsum(
        "size", Window.partitionBy("source_no").orderBy("slice")
    )
    joined = sliced.join(
        slice_totals.select("source_no", "slice", slice_start.alias("start")),
        ["source_no", "slice"],
    )
    offset_in_slice = _exclusive_cumsum(
        "size",
        Window.partitionBy("source_no", "slice").orderBy(id_hash, "doc_id", "size"),
    )
    return joined.select(
        *docs.columns, (col("start") + offset_in_slice).alias("offset")
    )


def _split_into_blocks(docs_with_offsets: DataFrame, block_words: int) -> DataFrame:
    """Return one row per document, epoch and ``block`` of the source's stream that the document overlaps."""
    within_quota = docs_with_offsets.filter("size > 0 AND offset < quota")
    doc_epochs = within_quota.withColumn(
        "epoch", expr("explode(sequence(0, (quota - offset - 1) DIV source_size))")
    )
    doc_start = col("epoch") * col("source_size") + col("offset")
    spans = doc_epochs.withColumns(
        {"begin": doc_start, "stop": least(doc_start + col("size"), "quota")}
    )
    blocks = expr(
        f"explode(sequence(begin DIV {block_words}, (stop - 1) DIV {block_words}))"
    )
    block_start = col("block") * block_words
    segment_start = greatest("begin", block_start)
    return spans.withColumn("block", blocks).withColumns(
        {
            "slot_offset": segment_start - block_start,
            "first_word": segment_start - col("begin"),
            "n_words": least("stop", block_start + block_words) - segment_start,
        }
    )


def _schedule_blocks(sources: DataFrame, n_sources: int, n_slots: int) -> DataFrame:
    """Return ``slot``, ``source_no`` and ``block`` for every block of the mix.

    The first ``2 ** n_bits`` van der Corput points, scaled to integers, are the bit reversals of their indices
    and form a permutation. Each source is assigned a range with one integer per block; other points are skipped.
    """
    n_bits = max(n_slots - 1, 1).bit_length()
    reversed_index = expr(
        f"CAST(conv(reverse(lpad(bin(id), {n_bits}, '0')), 2, 10) AS BIGINT)"
    )
    points = sources.sparkSession.range(2**n_bits).select(reversed_index.alias("point"))

    # Bin points and ranges into equal-width cells to turn the range join into an equi-join.
    shift = max(n_bits - max(MIN_CELLS, n_sources // SOURCES_PER_CELL).bit_length(), 0)
    ranges = sources.filter("n_blocks > 0").selectExpr(
        "source_no", "first_block AS low", "low + n_blocks AS high"
    )
    cells = ranges.withColumn(
        "cell", expr(f"explode(sequence(low >> {shift}, (high - 1) >> {shift}))")
    )
    candidates = points.withColumn("cell", shiftright("point", shift)).join(
        broadcast_if_small(cells), "cell"
    )
    return candidates.filter("low <= point AND point < high").select(
        _count_earlier_points_below(f"{n_slots}L", n_bits).alias("slot"),
        "source_no",
        (
            _count_earlier_points_below("high", n_bits)
            - _count_earlier_points_below("low", n_bits)
        ).alias("block"),
    )


def _count_earlier_points_below(limit: str, n_bits: int) -> Column:
    """Count the points that precede ``point`` in the sequence and are below ``limit``, to rank slots without a sort.

    For each set bit of a point, all points with the same lower bits and that bit cleared come earlier. They form an
    arithmetic progression, so a single division counts those below the limit.
    """
    counts = [
        f"((point >> {bit}) & 1) * (({limit} - (point & {2**bit - 1}L) + {2 ** (bit + 1) - 1}L) >> {bit + 1})"
        for bit in range(n_bits)
    ]
    return expr(" + ".join(counts))
