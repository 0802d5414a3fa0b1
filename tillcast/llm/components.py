"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step reconnects a node's neighbors to the minimum node in its neighborhood. This needs only a per-node minimum,
which Spark partially aggregates, and a join whose skewed partitions Spark can split, so high-degree nodes do not
cause straggler tasks. The number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tillcast.llm.expressions import aggregate_for_skew_join
from tillcast.sources.scratch import materialize, create_scratch_folder


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the minimum node in its component."""
    spark = pairs_df.sparkSession
    node_cols = pairs_df.columns
    edges_df = (
        pairs_df.select(
            greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
        )
        .filter("high <> low")
        .distinct()
    )
    scratch_dir = create_scratch_folder(spark, "links")
    edges_df = materialize(edges_df, scratch_dir)
    while not _is_star_forest(edges_df):
        prev_scratch_dir = scratch_dir
        scratch_dir = create_scratch_folder(spark, "links")
        edges_df = materialize(_small_star(_large_star(edges_df)), scratch_dir)
        prev_scratch_dir.remove()
    return edges_df.toDF("node", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its minimum neighbor, if that is smaller than the node itself."""
    joined_df = edges_df.join(
        aggregate_for_skew_join(edges_df, "high", F.min("low")).toDF("low", "least"),
        "low",
        "left",
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbor and reconnect its other smaller neighbors to that minimum."""
    joined_df = edges_df.join(
        aggregate_for_skew_join(edges_df, "high", F.min("low").alias("least")), "high"
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.max("is_high") & (count("*") > 1)).alias("is_open"))
        .filter("is_open")
        .isEmpty()
    )
