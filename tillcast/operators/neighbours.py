"""Exact k-nearest-neighbour search for low-dimensional vectors, without a cross join.

Points that are close on a Z-order curve are close in space, so the distance to the k-th nearest of a point's
adjacent points on the curve is an upper bound on its search radius. Each point then queries the few grid cells
that the radius overlaps, on a grid whose cells are about that size: fine where points are dense and coarse where
they are sparse. Queries are deduplicated by vector, so many identical vectors cost no more than a few.

A cell of any size is one contiguous interval of the curve. Points are therefore range-partitioned along the curve
(the ``stretch`` column), and each query is routed to the partitions that its cells overlap, usually just its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    flatten,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tillcast.operators.joins import salted_join
from tillcast.sources.scratch import materialize

# Three axes of 21 bits fill a long. Additional axes contribute to distances but are not used for pruning.
GRID_AXES = 3
GRID_BITS = 21
CELLS_PER_AXIS = 3

CURVE_CANDIDATES_PER_NEIGHBOUR = 3
ROUNDING_MARGIN = 1 + 1e-9

# Sampling only sets partition boundaries; every point is searched. Partitions grow once ``MAX_CURVE_PARTITIONS`` is hit.
POINTS_PER_STRETCH = 32_768
SAMPLES_PER_PARTITION = 32
MAX_CURVE_PARTITIONS = 16_384

# Batch sizes within a task.
CHUNK_SEARCHES = 4096
CHUNK_PAIRS = 2**18

# Bit-interleaving lookup table: entry n holds the bits of n spaced two zero bits apart, leaving room for the other axes.
_SPREAD_BITS = 7
_SPREAD = np.array([int(f"{number:b}", 8) for number in range(2**_SPREAD_BITS)])


@dataclass(frozen=True, eq=False)
class _ZOrderCurve:
    """A Z-order curve over the points' bounding box, with its partition boundaries in ``cuts``.

    Coordinate arrays have one row per axis.
    """

    origin: np.ndarray
    unit: float
    cuts: np.ndarray

    @classmethod
    def through(cls, candidates: DataFrame, axes: Sequence[str]) -> _ZOrderCurve:
        bound_exprs = [
            array(F.min(value), F.max(value))
            for value in (col("site")[axis] for axis in axes[:GRID_AXES])
        ]
        n_points, *bounds = candidates.agg(count("*"), *bound_exprs).first()
        low, high = (
            np.array(bounds, float).T if n_points else np.zeros((2, len(bounds)))
        )
        curve = cls(
            low[:, None],
            ((high - low).max() or 1.0) / 2**GRID_BITS,
            np.empty(0, np.int64),
        )
        n_partitions = min(
            math.ceil(n_points / POINTS_PER_STRETCH), MAX_CURVE_PARTITIONS
        )
        if n_partitions < 2:
            return curve
        sample = candidates.select("site").sample(
            min(n_partitions * SAMPLES_PER_PARTITION / n_points, 1.0), seed=0
        )
        positions = np.sort(curve.positions(_coordinates(sample.toArrow()["site"])))
        return replace(
            curve, cuts=positions[SAMPLES_PER_PARTITION::SAMPLES_PER_PARTITION]
        )

    def units(self, coordinates: np.ndarray) -> np.ndarray:
        units = (coordinates[:GRID_AXES] - self.origin) / self.unit
        return units.clip(0, 2**GRID_BITS - 1).astype(np.int64)

    def positions(self, coordinates: np.ndarray) -> np.ndarray:
        return sum(
            _spread(units) << axis for axis, units in enumerate(self.units(coordinates))
        )

    def stretch(self, site: Column, salt: Column) -> Column:
        """Return a point's partition id. Points on a boundary are salted across all partitions that share it."""

        def assign_partition(sites: pa.Array, salts: pa.Array) -> pa.Array:
            positions = self.positions(_coordinates(sites))
            first, last = (
                self.cuts.searchsorted(positions, side) for side in ("left", "right")
            )
            return pa.array(first + salts.to_numpy() % (last - first + 1))

        return arrow_udf(assign_partition, "bigint")(site, salt)

    def intervals(
        self, coordinates: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index and the first and last curve position of every cell that a query overlaps."""
        low, high = (
            self.units(coordinates + sign * ROUNDING_MARGIN * radii) for sign in (-1, 1)
        )
        # Cells at this level are over half as wide as the query range, so it overlaps at most three per axis.
        level = np.maximum(
            np.frexp((high - low).max(axis=0))[1].astype(np.int64) - 1, 0
        )[:, None]
        starts = np.zeros_like(level)
        overlaps = np.ones_like(level, bool)
        for axis in range(len(low)):
            corners = (
                (low[axis, :, None] >> level) + np.arange(CELLS_PER_AXIS)
            ) << level
            starts = (starts[:, :, None] | (_spread(corners) << axis)[:, None]).reshape(
                len(radii), -1
            )
            overlaps = (
                overlaps[:, :, None] & (corners <= high[axis, :, None])[:, None]
            ).reshape(len(radii), -1)
        query_idx = overlaps.nonzero()[0]
        starts = starts[overlaps]
        return query_idx, starts, starts | ((1 << GRID_AXES * level[query_idx, 0]) - 1)


def nearest_neighbours(
    points: DataFrame, id_column: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest other points by Euclidean distance, breaking ties by the smaller id.

    Ids must be unique and coordinates finite. The result has the id, ``neighbour_rank``, ``neighbour_id``,
    ``distance`` and the point's own coordinates.
    """
    vectors = materialize(points.select(id_column, *axes)).withColumn(
        "site", struct(*axes)
    )

    # Keep k + 1 candidates throughout, because each point also matches itself.
    rank = row_number().over(Window.partitionBy("site").orderBy(id_column))
    ranked = vectors.select(
        col(id_column).alias("neighbour_id"), "site", rank.alias("rank_at_site")
    )
    candidates = materialize(ranked.filter(col("rank_at_site") <= k + 1))
    local_hits = _search_partitions(
        candidates, _ZOrderCurve.through(candidates, axes), k + 1
    )

    nearest = F.slice(sort_array(flatten(collect_list("hits"))), 1, k + 1).alias(
        "nearest"
    )
    joined = salted_join(
        vectors, materialize(local_hits.groupBy("site").agg(nearest)), ["site"]
    )
    neighbours = F.slice(
        F.filter("nearest", lambda hit: hit["neighbour_id"] != col(id_column)), 1, k
    )
    return joined.select(
        id_column, *axes, posexplode(neighbours).alias("index", "hit")
    ).select(
        id_column,
        (col("index") + 1).alias("neighbour_rank"),
        "hit.neighbour_id",
        "hit.distance",
        *axes,
    )


def _search_partitions(candidates: DataFrame, curve: _ZOrderCurve, n: int) -> DataFrame:
    """Return the ``n`` nearest candidates as ``hits`` for each distinct ``site`` and partition within its radius."""

    def route_queries(stretch: pa.Table) -> pa.Table:
        return _route_queries(stretch, curve, n)

    def search_partition(stretch: pa.Table, queries: pa.Table) -> pa.Table:
        return _find_local_neighbours(stretch, queries, curve, n)

    site_field = candidates.schema["site"]
    hit_type = (
        StructType().add("distance", "double").add(candidates.schema["neighbour_id"])
    )
    query_schema = (
        StructType().add("stretch", "long").add(site_field).add("radius", "double")
    )
    result_schema = StructType().add(site_field).add("hits", ArrayType(hit_type))
    partitioned = candidates.withColumn(
        "stretch", curve.stretch(col("site"), xxhash64("neighbour_id"))
    )
    queries = materialize(
        partitioned.groupBy("stretch").applyInArrow(route_queries, query_schema)
    )
    return (
        partitioned.groupBy("stretch")
        .cogroup(queries.groupBy("stretch"))
        .applyInArrow(search_partition, result_schema)
    )


def _route_queries(stretch: pa.Table, curve: _ZOrderCurve, n: int) -> pa.Table:
    """Emit a query per distinct vector and overlapping partition, with a ``radius`` that covers ``n`` candidates."""
    stretch, coordinates, _ = _sort_by_z_order(curve, stretch)
    half_window = CURVE_CANDIDATES_PER_NEIGHBOUR * n
    padded = np.pad(
        coordinates, [(0, 0), (half_window, half_window)], constant_values=np.inf
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        padded, 2 * half_window + 1, axis=1
    )
    radii = np.partition(_distances(coordinates[:, :, None], windows), n - 1)[:, n - 1]

    query_rows = np.flatnonzero(stretch["rank_at_site"].to_numpy() == 1)
    n_partitions = len(curve.cuts) + 1
    pairs = _pairs(
        curve, coordinates[:, query_rows], radii[query_rows], curve.cuts, n_beyond=1
    )
    routes = [
        np.unique(query_rows[query_idx] * n_partitions + partition_ids)
        for query_idx, partition_ids in pairs
    ]
    point_idx, partition_ids = np.divmod(
        np.concatenate([np.empty(0, np.int64), *routes]), n_partitions
    )
    return pa.table(
        {
            "stretch": partition_ids,
            "site": stretch["site"].take(point_idx),
            "radius": radii[point_idx],
        }
    )


def _find_local_neighbours(
    stretch: pa.Table, queries: pa.Table, curve: _ZOrderCurve, n: int
) -> pa.Table:
    """Return up to ``n`` of the partition's candidates within each query's radius, nearest first."""
    stretch, candidate_coordinates, positions = _sort_by_z_order(curve, stretch)
    ids = stretch["neighbour_id"].combine_chunks()
    id_ranks = pc.rank(ids).to_numpy()
    coordinates = _coordinates(queries["site"])
    radii = queries["radius"].to_numpy()

    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_idx, candidate_idx in _pairs(curve, coordinates, radii, positions):
        distances = _distances(
            coordinates.take(query_idx, axis=1),
            candidate_coordinates.take(candidate_idx, axis=1),
        )
        hit_idx = np.flatnonzero(distances <= radii[query_idx])
        hit_idx = hit_idx[
            np.lexsort(
                (
                    id_ranks[candidate_idx[hit_idx]],
                    distances[hit_idx],
                    query_idx[hit_idx],
                )
            )
        ]
        hit_idx = hit_idx[
            np.arange(len(hit_idx))
            - query_idx[hit_idx].searchsorted(query_idx[hit_idx])
            < n
        ]
        hits.append((query_idx[hit_idx], candidate_idx[hit_idx], distances[hit_idx]))
    query_idx, candidate_idx, distances = map(np.concatenate, zip(*hits))
    hit_structs = pa.StructArray.from_arrays(
        [distances, ids.take(candidate_idx)], ["distance", "neighbour_id"]
    )
    offsets = query_idx.searchsorted(np.arange(len(queries) + 1))
    return pa.table(
        {
            "site": queries["site"],
            "hits": pa.ListArray.from_arrays(offsets, hit_structs),
        }
    )


def _pairs(
    curve: _ZOrderCurve,
    coordinates: np.ndarray,
    radii: np.ndarray,
    positions: np.ndarray,
    n_beyond: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices pairing each query with the sorted ``positions`` in its cells, plus ``n_beyond`` after each cell.

    Pairs are yielded in query order, in batches of bounded size. A query's pairs are never split across batches.
    """
    for offset in range(0, len(radii), CHUNK_SEARCHES):
        chunk = slice(offset, offset + CHUNK_SEARCHES)
        query_idx, starts, ends = curve.intervals(coordinates[:, chunk], radii[chunk])
        first = positions.searchsorted(starts)
        counts = positions.searchsorted(ends, "right") - first + n_beyond
        batch_ids = (np.bincount(query_idx, counts).cumsum() // CHUNK_PAIRS)[query_idx]
        for cells in np.split(
            np.arange(len(query_idx)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            sizes = counts[cells]
            position_idx = np.arange(sizes.sum()) + (
                first[cells] - sizes.cumsum() + sizes
            ).repeat(sizes)
            yield offset + query_idx[cells].repeat(sizes), position_idx


def _sort_by_z_order(
    curve: _ZOrderCurve, stretch: pa.Table
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a partition's rows, coordinates and curve positions, sorted in Z-order."""
    coordinates = _coordinates(stretch["site"])
    positions = curve.positions(coordinates)
    order = np.lexsort((*coordinates, positions))
    return stretch.take(order), coordinates.take(order, axis=1), positions[order]


def _coordinates(sites: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array([axis.to_numpy() for axis in sites.flatten()], float)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(np.square(a - b) for a, b in zip(left, right)))


def _spread(units: np.ndarray) -> np.ndarray:
    shifts = range(0, GRID_BITS, _SPREAD_BITS)
    return sum(
        _SPREAD[(units >> shift) % len(_SPREAD)] << GRID_AXES * shift
        for shift in shifts
    )
