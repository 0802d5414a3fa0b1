"""Merkle manifests: a single digest that commits to a whole dataset, with a short inclusion proof for every row.

Rows are hashed into leaves. Each group's leaves, in key order, form a tree in which each block of ``fanout``
consecutive siblings has one parent, the hash of their digests. The roots of these trees (subroots) form a top-level
tree, whose root is the manifest root. Digests are SHA-256, and are stored and hashed as lowercase hex strings.

Each level is computed with one window over its nodes. Siblings are read with lag and lead at fixed offsets, masked by
the node's index in its block and the block size, and the first node of each block computes the parent hash. Proofs
are built top-down: each parent's proof is unioned into the same window as a row just before its children, so no join
is needed and leaf proofs are never shuffled. A window partition covers a fixed number of blocks regardless of group
size, and only the root is collected to the driver.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from tillcast.operators.joins import salted_join, union_by_name
from tillcast.operators.ordering import with_position
from tillcast.sources import filesystem
from tillcast.sources.outputs import publishing
from tillcast.sources.scratch import materialize

# Sibling blocks per window partition. Small partitions balance evenly across tasks, even on the narrow upper levels.
RUNS_PER_WINDOW = 4

# One entry per level, from leaf to root, with the digests of the siblings before and after the node.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"

INTACT = "intact"
ALTERED = "altered"
MISSING = "missing"
UNLISTED = "unlisted"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """The columns hashed into each leaf, the column that groups rows into trees, the leaf sort key and the fanout."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "source"
    key: str = "doc_id"
    fanout: int = 16

    def __post_init__(self) -> None:
        if (
            self.fanout < 2
            or self.group == self.key
            or not {self.group, self.key} <= set(self.fields)
        ):
            raise ValueError(
                "The fanout must be at least 2, and the group and the key must be two of the fields"
            )

    def leaf(self) -> Column:
        """Return the row digest. Each field is encoded as ``<UTF-8 byte count>:<string value>``, or ``-`` if null."""
        values = [col(name).cast("string") for name in self.fields]
        length_prefixed = [
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        ]
        return _hash(*(coalesce(field, lit("-")) for field in length_prefixed))


@dataclass(frozen=True)
class Manifest:
    """The levels of the per-group trees and of the top-level tree, each ordered bottom-up, and the ``root`` digest.

    Each node has a ``tree``, a ``position`` among the ``width`` nodes at its level of that tree, and a ``digest``.
    Leaf-level nodes also have the ``key`` of their row or group.
    """

    shape: MerkleTreeConfig
    group_levels: list[DataFrame]
    top_levels: list[DataFrame]
    root: str | None

    def subroots(self) -> DataFrame:
        """Return each group with its ``subroot``. Two manifests differ in exactly the groups whose subroots differ."""
        return self.top_levels[0].select(
            col("key").alias(self.shape.group), col("digest").alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return the key, group, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row in the manifest."""
        return self._prove(self.group_levels[0])

    def verify(self, rows: DataFrame) -> DataFrame:
        """Verify rows against the manifest. Returns its ``proofs`` with ``status``, ``folded_root`` and ``verified``.

        A manifest row is ``intact`` if it is present in ``rows``, ``altered`` if a different row has replaced it under
        the same key, and ``missing`` otherwise. It is verified if the matched row's leaf and the stored proof reproduce
        the root, so tampering with the manifest's own leaves is also detected. Every other distinct input row is
        returned as ``unlisted``, with only its key and leaf.

        Key matching is null-safe. Duplicate rows are indistinguishable, so if one copy is missing, all copies fail.
        If several new rows share an altered row's key, the one with the smallest leaf digest is used.
        """
        leaves = self.group_levels[0]
        changes = _diff_leaves(
            leaves,
            rows.select(
                col(self.shape.key).alias("key"), self.shape.leaf().alias("digest")
            ),
        )
        status = when(col("found").isNull(), MISSING).otherwise(ALTERED)
        missing_or_altered = changes.filter("surplus < 0").select(
            "digest", "found", status.alias("status")
        )
        actual_digest = when(col("status").isNull(), col("digest")).otherwise(
            col("found")
        )
        with_status = (
            salted_join(leaves, missing_or_altered, ["digest"], "left")
            .withColumn("found", actual_digest)
            .fillna(INTACT, "status")
        )
        with_roots = self._prove(with_status, "status", "found").withColumn(
            "folded_root", compute_root_from_proof(col("found"), col("proof"))
        )
        unlisted = changes.filter("surplus > 0 AND NOT digest <=> found").select(
            col("key").alias(self.shape.key),
            col("digest").alias("leaf"),
            lit(UNLISTED).alias("status"),
        )
        is_verified = coalesce(col("folded_root") == col("root"), lit(False))
        return union_by_name([with_roots.drop("found"), unlisted]).withColumn(
            "verified", is_verified
        )

    def write(self, path: str) -> None:
        """Publish the levels as Parquet tables, along with a small ``manifest.json`` holding the config and root."""
        spark = self.top_levels[0].sparkSession
        tiers = {"groups": self.group_levels, "top": self.top_levels}
        metadata = {"shape": asdict(self.shape), "root": self.root} | {
            tier: len(tiers[tier]) for tier in tiers
        }
        with publishing(spark, path) as staging_path:
            for tier, levels in tiers.items():
                for height, nodes in enumerate(levels):
                    nodes.write.parquet(f"{staging_path}/{tier}/{height}")
            filesystem.write_text(
                spark, f"{staging_path}/manifest.json", json.dumps(metadata)
            )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest published by ``write``. Compare its ``root`` with a trusted copy before relying on it."""
        metadata = json.loads(filesystem.read_text(spark, f"{path}/manifest.json"))

        def read_levels(tier: str) -> list[DataFrame]:
            return [
                spark.read.parquet(f"{path}/{tier}/{height}")
                for height in range(metadata[tier])
            ]

        shape = MerkleTreeConfig(
            **metadata["shape"] | {"fields": tuple(metadata["shape"]["fields"])}
        )
        return cls(shape, read_levels("groups"), read_levels("top"), metadata["root"])

    def _prove(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        """Propagate proofs from the root to the subroots, then from the subroots to the leaves."""
        fanout = self.shape.fanout
        empty_proof = array().cast(PROOF_SCHEMA).alias("proof")
        root_node = _get_tree_roots(self.top_levels).select(
            "tree", "height", col("digest").alias("top"), empty_proof
        )
        subroot_proofs = _build_proofs(self.top_levels, root_node, fanout).selectExpr(
            "key AS tree", "height", "digest AS top", "proof"
        )
        return _build_proofs(
            [leaves, *self.group_levels[1:]], materialize(subroot_proofs), fanout
        ).select(
            col("key").alias(self.shape.key),
            col("tree").alias(self.shape.group),
            col("digest").alias("leaf"),
            col("top").alias("subroot"),
            lit(self.root).cast("string").alias("root"),
            "proof",
            *extra_cols,
        )


def build_manifest(
    rows: DataFrame, shape: MerkleTreeConfig = MerkleTreeConfig()
) -> Manifest:
    """Hash the rows without truncation in a single scan and build the trees. Only digests and keys are shuffled.

    Groups and keys are sorted ascending with nulls first, and strings are compared by UTF-8 bytes. Ties on the key are
    broken by leaf digest and duplicate rows are preserved, so the root depends only on the data. Null and empty fields
    hash differently. The last sibling block of a level is hashed even if it has one node, but a level with only one
    node is the root. Columns not in ``shape.fields`` are ignored. Empty input produces a manifest with no nodes and a
    root of ``None``.
    """
    leaves = rows.select(
        col(shape.group).alias("tree"),
        col(shape.key).alias("key"),
        shape.leaf().alias("digest"),
    )
    group_levels = _build_levels(materialize(leaves), shape.fanout)
    top_levels = _build_levels(
        _get_tree_roots(group_levels).selectExpr(
            "0 AS tree", "tree AS key", "digest", "height"
        ),
        shape.fanout,
    )
    root_row = top_levels[-1].first()
    return Manifest(shape, group_levels, top_levels, root_row and root_row.digest)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Verification needs only the row, its proof and the root."""
    return aggregate(
        proof, leaf, lambda digest, step: _hash(step["before"], digest, step["after"])
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    return _hash(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        )
    )


def _hash(*cols: Column) -> Column:
    return sha2(concat(*cols), 256)


def _build_levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Build and materialize the tree levels from the leaves up. Each tree ends at its first single-node level."""
    levels = [
        materialize(
            with_position(leaves, ["tree"], ["key", "digest"]).withColumnRenamed(
                "group_size", "width"
            )
        )
    ]
    max_width = levels[0].agg(F.max("width")).first()[0] or 0
    while fanout ** (len(levels) - 1) < max_width:
        _, right_siblings = _sibling_digests(
            _sibling_window(fanout).orderBy("position"), fanout
        )
        children = levels[-1].filter("width > 1").withColumn("after", right_siblings)
        parents = children.filter(col("position") % fanout == 0).select(
            "tree",
            expr(f"position DIV {fanout} AS position"),
            expr(f"(width + {fanout - 1}) DIV {fanout} AS width"),
            _hash(col("digest"), col("after")).alias("digest"),
        )
        levels.append(materialize(parents))
    return levels


def _get_tree_roots(levels: list[DataFrame]) -> DataFrame:
    """Return each ``tree`` with the ``digest`` and ``height`` of its root."""
    roots_by_level = (nodes.filter("width = 1") for nodes in levels)
    return union_by_name(
        nodes.select("tree", "digest", lit(height).alias("height"))
        for height, nodes in enumerate(roots_by_level)
    )


def _build_proofs(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """Return the leaf level with each node's ``proof`` and tree root (``top``), propagated down from ``roots``."""
    window = _sibling_window(fanout).orderBy("position", "is_node")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    forward_filled = {
        name: last(name, ignorenulls=True).over(running_window)
        for name in ("top", "proof")
    }
    left_siblings, right_siblings = _sibling_digests(window, fanout)
    proof_step = array(struct("before", "after"))
    proof = when(col("width") > 1, concat(proof_step, "proof")).otherwise(col("proof"))

    parent_proofs = []
    for height, nodes in reversed(list(enumerate(levels))):
        level_roots = roots.filter(col("height") == height).selectExpr(
            "tree", "0L AS position", "top", "proof"
        )
        inherited_proofs = union_by_name([level_roots, *parent_proofs]).withColumn(
            "is_node", lit(False)
        )
        combined = union_by_name(
            [nodes.withColumn("is_node", lit(True)), inherited_proofs]
        )
        windowed = combined.withColumns(
            {**forward_filled, "before": left_siblings, "after": right_siblings}
        ).filter("is_node")
        with_proofs = windowed.select(*nodes.columns, "top", proof.alias("proof"))
        parent_proofs = [
            with_proofs.selectExpr(
                "tree", f"position * {fanout} AS position", "top", "proof"
            )
        ]
    return with_proofs


def _sibling_window(fanout: int) -> WindowSpec:
    return Window.partitionBy("tree", expr(f"position DIV {fanout * RUNS_PER_WINDOW}"))


def _sibling_digests(window: WindowSpec, fanout: int) -> tuple[Column, Column]:
    """Return the concatenated digests of a node's left and right siblings, masking out other rows in the window."""
    child_index = col("position") % fanout
    block_size = least(lit(fanout), col("width") - col("position") + child_index)
    left = [
        when(child_index >= offset, lag("digest", offset).over(window))
        for offset in range(fanout - 1, 0, -1)
    ]
    right = [
        when(child_index + offset < block_size, lead("digest", offset).over(window))
        for offset in range(1, fanout)
    ]
    return concat_ws("", *left), concat_ws("", *right)


def _diff_leaves(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return each ``key`` and ``digest`` whose row counts differ, with ``surplus`` as actual minus expected count.

    For a key with both removed and added rows, ``found`` is the smallest added digest.
    """
    signed = expected.selectExpr("key", "digest", "-1 AS sign").union(
        actual.selectExpr("key", "digest", "1")
    )
    changes = materialize(
        signed.groupBy("key", "digest")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus <> 0")
    )
    # Wrap the join key in a struct for a null-safe join: null struct fields compare equal.
    keyed = changes.withColumn("same_key", struct("key"))
    replacement_digest = when(
        F.min("surplus") < 0, F.min(when(col("surplus") > 0, col("digest")))
    )
    key_stats = materialize(
        keyed.groupBy("same_key").agg(
            replacement_digest.alias("found"), count("*").alias("n")
        )
    )
    return salted_join(keyed, key_stats, ["same_key"], counts="n").select(
        *changes.columns, "found"
    )
