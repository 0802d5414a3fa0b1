"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Sketch every text in one pass and reduce exact duplicates to a single representative.
2. Bucket similar documents with locality-sensitive hashing (LSH) on bands of sketch registers.
3. Compare each bucket's members with its most central member. This resolves a group of near duplicates of any size
   with about one comparison per document.
4. Prune the remaining hot buckets, such as pages sharing a template, with an exact prefix filter on rare shingles.
5. Compare all unresolved pairs within each bucket so that no edge is missed.
6. Compute connected components over the verified edges.

Each comparison estimates similarity from the sketches and, unless that rules the pair out, computes it exactly on
the full sets. Comparisons run in tiles (bounded groups of documents), each emitting no more edges than documents.

The cost is quadratic only for hot buckets whose members are just below the threshold and share their rarest shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillcast.llm.components import connected_components
from tillcast.llm.expressions import aggregate_for_skew_join
from tillcast.llm.id_sets import IdSet
from tillcast.llm.kernels import (
    GOLDEN_GAMMA,
    TextParts,
    with_kernel_columns,
    sizes_to_offsets,
    splitmix64_finalize,
    sanitize_text,
)
from tillcast.llm.prefix_filter import build_prefix_index, apply_prefix_filter
from tillcast.llm.set_sketch import N_REGISTERS, REGISTER, estimate_jaccard, sketch_sets
from tillcast.operators.joins import broadcast_if_small, join_lookup
from tillcast.sources.scratch import materialize, create_scratch_folder, scratch_scope

# For a pair exactly at the threshold: the maximum probability of sharing no bucket, and the number of standard errors
# by which its estimate must fall short to be pruned. Both false-negative risks drop quickly above the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5
ESTIMATE_MARGIN = 5

# A tile holds up to two blocks. A document's weight is its byte length plus a fixed overhead, which bounds both the
# document count (64 on average) and the byte size of a block.
BLOCK_WEIGHT = 2**22
DOCUMENT_WEIGHT = 2**16
PAIRS_PER_BATCH = 2**12


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words. Texts are split on ASCII whitespace and only ASCII letters are
    lowercased. A text with fewer than ``shingle_words`` words has one shingle containing all of them.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def band_registers(self) -> int:
        """The largest band width that satisfies ``MAX_FALSE_NEGATIVE_RATE``, which minimizes false positives."""
        false_negative_rates = {
            width: (1 - self.threshold**width) ** (N_REGISTERS // width)
            for width in range(1, N_REGISTERS + 1)
        }
        return max(
            (
                width
                for width, rate in false_negative_rates.items()
                if rate <= MAX_FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    @property
    def n_bands(self) -> int:
        return N_REGISTERS // self.band_registers

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))

    @property
    def least_estimate(self) -> float:
        return (
            self.threshold
            - ESTIMATE_MARGIN
            * math.sqrt(self.threshold * (1 - self.threshold) / N_REGISTERS)
            - 1e-3
        )

    def shingle_set(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 64-bit hashes of all shingle sets, and the size of each set."""
        words = TextParts.words(pc.ascii_lower(texts))
        distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        # Zero-pad between texts so that a short text's only shingle does not extend into the next text.
        positions = np.arange(len(words.code)) + words.owner * self.shingle_words
        padded = np.zeros(len(positions) + len(texts) * self.shingle_words, np.uint64)
        padded[positions] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64
        )[words.code]
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(self.shingle_words):
            hashes = splitmix64_finalize(
                hashes * GOLDEN_GAMMA + padded[positions + offset]
            )
        n_words = words.per_text(len(texts))
        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        shingle_sets = [
            _sorted_unique(hashes[start : start + n])
            for start, n in zip(sizes_to_offsets(n_words), n_shingles)
        ]
        return np.concatenate(shingle_sets), np.array(
            [len(shingles) for shingles in shingle_sets]
        )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return each row's integer ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key in the connected component, and ``kept`` marks the document with that key.
    Texts are never truncated, and the threshold is inclusive. Null or blank texts have no shingles and never match.
    Rows with a null key never match and are always kept. Rows sharing a key are treated as one document with the
    edges of all their texts, and all are returned with the same component. Extra columns are ignored, and empty
    input produces empty output.
    """
    rows = docs.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    output_path = create_scratch_folder(docs.sparkSession, "near-duplicates")
    with scratch_scope():
        sketches = materialize(
            _compute_sketches(rows, config).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
        exact_duplicates = materialize(_find_exact_duplicates(valid_sketches))
        members = _find_candidate_buckets(
            IdSet(exact_duplicates.select("row"), "row").drop(valid_sketches, "row"),
            config,
        )
        edges = exact_duplicates.select("id", "partner").union(
            _find_near_duplicate_edges(members, valid_sketches, rows, config)
        )
        roots = connected_components(edges).withColumnRenamed("node", "id")
        result = sketches.join(roots, "id", "left").select(
            col("id").alias(key),
            "n_shingles",
            coalesce("root", "id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
        return materialize(result, output_path)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all columns unchanged."""
    duplicate_ids = (
        find_near_duplicates(docs, config, key, text).filter(~col("kept")).select(key)
    )
    return IdSet(duplicate_ids, key).drop(docs, key)


def _compute_sketches(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> dict:
        hashes, sizes = config.shingle_hashes(texts)
        sketches = sketch_sets(
            hashes, np.repeat(np.arange(len(texts)), sizes), len(texts)
        )
        return {
            "n_shingles": sizes,
            "weight": pc.binary_length(texts).to_numpy() + np.int64(DOCUMENT_WEIGHT),
            "digest": [
                hashlib.sha256(raw).digest()[:16]
                for raw in texts.cast(pa.binary()).to_pylist()
            ],
            "registers": [sketch.tobytes() for sketch in sketches],
        }

    schema = "n_shingles long, weight long, digest binary, registers binary"
    return with_kernel_columns(rows, col("text"), sketch_batch, schema).drop("text")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return each duplicate ``row`` with the smallest id for its text as ``partner``, excluding that representative."""
    representative = F.min(struct("id", "row")).alias("first")
    representatives = aggregate_for_skew_join(
        sketches, "digest", representative, count("*").alias("n")
    ).filter("n > 1")
    return (
        sketches.join(representatives, "digest")
        .filter("row <> first.row")
        .selectExpr("row", "id", "first.id AS partner")
    )


def _find_near_duplicate_edges(
    members: DataFrame, sketches: DataFrame, rows: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges (``id``, ``partner``) that transitively connect every similar pair sharing a bucket."""
    # The original behind many near duplicates appears in more and larger shared buckets than any one duplicate.
    centrality = materialize(
        members.groupBy("id").agg(F.sum("size").alias("centrality"))
    )
    candidate_ids = IdSet(centrality.select("id"), "id")
    sketches = materialize(
        candidate_ids.keep(sketches, "id").select("id", "n_shingles", "registers")
    )
    texts = materialize(
        candidate_ids.keep(rows, "id").withColumn("text", col("text").cast("binary"))
    )

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        candidates = _map_tile_batches(
            tiles.join(sketches, "id"),
            lambda batch: _estimate(batch, config),
            _CANDIDATES_SCHEMA,
        )
        return materialize(
            _map_tile_batches(
                candidates.join(texts, "id"),
                lambda batch: _verify_candidate_pairs(batch, config),
                _EDGES_SCHEMA,
            )
        )

    centres = aggregate_for_skew_join(
        members.join(centrality, "id"), "bucket", _most_central("id").alias("centre")
    )
    edges = compare_tiles(_build_centre_tiles(members.join(centres, "bucket")))
    scored_edges = edges.join(centrality.toDF("partner", "centrality"), "partner")
    members = materialize(
        _assign_clusters(
            members, scored_edges.groupBy("id").agg(_most_central("partner"))
        )
    )
    buckets = materialize(_count_blocks(members))
    hot_buckets = buckets.filter("n_minor > 1").select("bucket")
    if not hot_buckets.isEmpty():
        agg_exprs = F.max("weight").alias("weight"), F.max("size").alias("crowd")
        hot_docs = materialize(
            join_lookup(members, hot_buckets, "bucket")
            .groupBy("id", "cluster")
            .agg(*agg_exprs)
        )
        edges, unresolved = _prefix_filter_hot_buckets(
            hot_docs, edges, texts, compare_tiles, config
        )
        members = materialize(_drop_resolved_members(members, hot_docs, unresolved))
        buckets = materialize(_count_blocks(members))
    return edges.union(compare_tiles(_build_cross_cluster_tiles(members, buckets)))


def _prefix_filter_hot_buckets(
    hot_docs: DataFrame,
    edges: DataFrame,
    texts: DataFrame,
    compare_tiles: Callable,
    config: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return ``edges`` plus those found by prefix filtering, and the unresolved documents that may have more."""

    def shingle_batch(batch: pa.Array) -> dict:
        hashes, sizes = config.shingle_hashes(batch)
        return {
            "elements": pa.ListArray.from_arrays(
                sizes_to_offsets(sizes), hashes.view(np.int64)
            )
        }

    hot_texts = texts.join(broadcast_if_small(hot_docs), "id")
    shingle_sets = with_kernel_columns(
        hot_texts, col("text").cast("string"), shingle_batch, "elements array<long>"
    ).drop("text")
    prefix_index = build_prefix_index(shingle_sets, config.exact_threshold)
    filter_result = apply_prefix_filter(prefix_index, config.exact_threshold)
    if not filter_result.unsettled().isEmpty():
        # Long posting lists mostly come from large near-duplicate groups. Merging each into one cluster resolves them.
        edges = edges.union(
            compare_tiles(_build_centre_tiles(filter_result.unsettled()))
        )
        clusters = connected_components(edges.join(hot_docs, "id", "left_semi"))
        filter_result = apply_prefix_filter(
            _assign_clusters(
                filter_result.entries.select(prefix_index.columns), clusters
            ),
            config.exact_threshold,
        )
    return edges.union(
        compare_tiles(_build_centre_tiles(filter_result.pairs()))
    ), filter_result.unsettled().select("id", "cluster")


def _drop_resolved_members(
    members: DataFrame, hot_docs: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Keep only unresolved members in buckets made up entirely of ``hot_docs``. The rest are small and kept intact."""
    small_buckets = materialize(
        members.join(hot_docs, "id", "left_anti").select("bucket").distinct()
    )
    unresolved_members = join_lookup(
        members.drop("cluster").join(unresolved, "id"),
        small_buckets,
        "bucket",
        "left_anti",
    )
    return join_lookup(members, small_buckets, "bucket", "left_semi").unionByName(
        unresolved_members
    )


def _assign_clusters(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Set ``cluster`` from a two-column (id, cluster) lookup table, defaulting to the row's own ``id``."""
    joined = rows.drop("cluster").join(clusters.toDF("id", "cluster"), "id", "left")
    return joined.withColumn("cluster", coalesce("cluster", "id"))


def _find_candidate_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each member's ``id`` and ``weight`` with its LSH ``bucket``, ``band`` and bucket ``size``, if above 1."""
    band_bytes = config.band_registers * REGISTER.itemsize
    bands = explode(sequence(lit(0), lit(config.n_bands - 1)))
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    ).alias("bucket")
    banded = sketches.withColumn("band", bands).select(bucket, "band", "id", "weight")
    shared_buckets = materialize(
        banded.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return materialize(banded.join(broadcast_if_small(shared_buckets), "bucket"))


def _most_central(id_col: str) -> Column:
    return F.min(struct(-col("centrality"), id_col))[id_col]


def _build_centre_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles that each pair a ``centre`` with one block of its candidate documents (``id``, ``weight``)."""
    candidates = materialize(
        candidates.filter("id <> centre").select("centre", "id", "weight").distinct()
    )
    block_counts = aggregate_for_skew_join(
        candidates, "centre", ceil(F.sum("weight") / BLOCK_WEIGHT).alias("n_blocks")
    )
    candidate_rows = candidates.join(block_counts, "centre").selectExpr(
        "centre", "pmod(xxhash64(id), n_blocks) AS block", "id"
    )
    centre_rows = block_counts.selectExpr(
        "centre", "explode(sequence(0, n_blocks - 1)) AS block", "centre AS id"
    )
    side_exprs = ["id <> centre AS on_left", "id = centre AS on_right"]
    return candidate_rows.union(centre_rows).selectExpr(
        "xxhash64(centre, block) AS tile",
        "0 AS band",
        "id",
        "id AS cluster",
        *side_exprs,
    )


def _count_blocks(members: DataFrame) -> DataFrame:
    """Count the blocks needed for the largest (``major``) cluster and for the rest of each multi-cluster bucket."""
    clusters = members.groupBy("bucket", "cluster").agg(F.sum("weight").alias("weight"))
    largest = F.max(struct("weight", "cluster"))
    buckets = clusters.groupBy("bucket").agg(
        largest["cluster"].alias("major"),
        ceil(largest["weight"] / BLOCK_WEIGHT).alias("n_major"),
        ceil((F.sum("weight") - largest["weight"]) / BLOCK_WEIGHT).alias("n_minor"),
    )
    return buckets.filter("n_minor > 0")


def _build_cross_cluster_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build tiles covering every pair of bucket members, except pairs within the bucket's largest ``cluster``.

    Members of a cluster are already connected. The smaller clusters are hashed into the first ``n_minor`` blocks and
    the largest cluster into the rest. Each minor block is paired with itself and with every later block.
    """
    member_hash = xxhash64("bucket", "id")
    is_major = col("cluster") == col("major")
    block_id = when(is_major, col("n_minor") + pmod(member_hash, "n_major")).otherwise(
        pmod(member_hash, "n_minor")
    )
    n_paired_blocks = col("n_minor") + when(is_major, 0).otherwise(col("n_major"))
    members_with_blocks = members.join(buckets, "bucket").withColumn("block", block_id)
    return members_with_blocks.withColumn(
        "other", explode(sequence(lit(0), n_paired_blocks - 1))
    ).selectExpr(
        "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
        "band",
        "id",
        "cluster",
        "block <= other AS on_left",
        "block >= other AS on_right",
    )


def _map_tile_batches(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to batches of complete tiles. Most tiles have two documents, too few to justify a call each."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            buffered = (
                pa.Table.from_batches([*pending, batch])
                .combine_chunks()
                .to_batches()[0]
            )
            last_tile_start = _tile_offsets(buffered)[-2]
            if last_tile_start:
                yield batch_fn(buffered[:last_tile_start])
            pending = [buffered[last_tile_start:]]
        yield from map(batch_fn, pending)

    # An explicit partition count stops AQE from coalescing partitions by size, a poor proxy for compute cost here.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(n_partitions, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def _tile_offsets(tiles: pa.RecordBatch) -> np.ndarray:
    return sizes_to_offsets(np.unique(tiles["tile"], return_counts=True)[1])


_CANDIDATES_SCHEMA = "tile long, id long, cluster long, partners array<long>"
_EDGES_SCHEMA = "id long, partner long"


def _estimate(tiles: pa.RecordBatch, config: SimilarityConfig) -> pa.RecordBatch:
    """Filter candidate pairs by estimated Jaccard similarity and return the documents in the remaining pairs.

    The left document of each pair lists the right one in ``partners``. A pair that also collides in an earlier
    ``band`` than the tile's is skipped, since that band's bucket handles it.
    """
    ids, sizes, bands = (
        tiles[name].to_numpy() for name in ("id", "n_shingles", "band")
    )
    sketches = np.frombuffer(
        b"".join(tiles["registers"].to_pylist()), REGISTER
    ).reshape(-1, N_REGISTERS)
    banded = sketches[:, : config.n_bands * config.band_registers].reshape(
        len(ids), config.n_bands, -1
    )

    def filter_pairs(pairs: np.ndarray) -> np.ndarray:
        first_shared_band = np.equal(*banded[pairs]).all(axis=2).argmax(axis=1)
        eligible = pairs[:, first_shared_band >= bands[pairs[0]]]
        return eligible[
            :,
            estimate_jaccard(*sketches[eligible], *sizes[eligible])
            >= config.least_estimate,
        ]

    candidates = _generate_candidate_pairs(tiles)
    left, right = np.hstack(
        [
            filter_pairs(pairs)
            for pairs in np.array_split(
                candidates, 1 + len(candidates.T) // PAIRS_PER_BATCH, 1
            )
        ]
    )
    partners = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(left, minlength=len(ids))), ids[right]
    )
    return (
        tiles.select(["tile", "id", "cluster"])
        .append_column("partners", partners)
        .take(np.union1d(left, right))
    )


def _generate_candidate_pairs(tiles: pa.RecordBatch) -> np.ndarray:
    """Return the (left, right) row indices of cross-cluster pairs within each tile, sorted by left index."""
    on_left, on_right = (
        tiles[side].to_numpy(zero_copy_only=False) for side in ("on_left", "on_right")
    )
    tile_ids = tiles["tile"].to_numpy()
    cluster_ids = tiles["cluster"].to_numpy()
    left_rows = np.flatnonzero(on_left)
    right_rows = np.flatnonzero(on_right)
    start, stop = (
        np.searchsorted(tile_ids[right_rows], tile_ids[left_rows], side)
        for side in ("left", "right")
    )
    left = np.repeat(left_rows, stop - start)
    right = right_rows[
        np.arange(len(left))
        + np.repeat(start - sizes_to_offsets(stop - start)[:-1], stop - start)
    ]
    is_symmetric_duplicate = on_right[left] & on_left[right] & (left > right)
    return np.stack([left, right])[
        :, (cluster_ids[left] != cluster_ids[right]) & ~is_symmetric_duplicate
    ]


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    """Return pairs whose exact Jaccard similarity meets the threshold, skipping those already connected in the tile."""
    threshold = config.exact_threshold
    offsets = _tile_offsets(tiles)
    edges = []

    def are_similar(left: set[bytes], right: set[bytes]) -> bool:
        n_common = len(left & right)
        return n_common * threshold.denominator >= threshold.numerator * (
            len(left) + len(right) - n_common
        )

    for start, stop in zip(offsets, offsets[1:]):
        docs, shingle_sets = tiles[start:stop].to_pylist(), defaultdict(list)
        for key, text in {(doc["id"], doc["text"]) for doc in docs}:
            shingle_sets[key].append(config.shingle_set(text))
        clusters = {doc["id"]: doc["cluster"] for doc in docs}
        for left_id, right_id in dict.fromkeys(
            (doc["id"], partner) for doc in docs for partner in doc["partners"]
        ):
            left_cluster, right_cluster = clusters[left_id], clusters[right_id]
            if left_cluster != right_cluster and any(
                starmap(
                    are_similar, product(shingle_sets[left_id], shingle_sets[right_id])
                )
            ):
                edges.append({"id": left_id, "partner": right_id})
                clusters = {
                    member: right_cluster if label == left_cluster else label
                    for member, label in clusters.items()
                }
    return pa.RecordBatch.from_pylist(
        edges, pa.schema({"id": pa.int64(), "partner": pa.int64()})
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
