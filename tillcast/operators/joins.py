"""Lookup joins that broadcast small tables and salt skewed join keys."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillcast.session import create_local_dataframe
from tillcast.sources.scratch import materialize

TINY_TABLE_BYTES = 16 * 2**10
TRUSTED_ESTIMATE_BYTES = 2**20
MAX_BROADCAST_BYTES = 128 * 2**20
BYTES_PER_ROW = 40
BYTES_PER_VALUE = 8
VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")

# Maximum size of a salt bucket, as a fraction of the average partition size. Smaller keys are not salted.
MAX_KEY_SHARE_OF_PARTITION = 0.5

# Without precomputed counts, key frequencies are sampled. The sample only selects keys to salt; every row is joined.
HOT_KEY_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_HITS = 10

ROW_IDENTIFIERS = ("row_no", "pair_id", "line_no")


def fits_in_broadcast(lookup: DataFrame) -> bool:
    """Return whether a table is known to be small enough to broadcast.

    Spark's estimate is too low for compressed files and too high after filters, so unless it is far below the
    limit, the table is measured. If the session has disabled automatic broadcast joins, only tiny tables qualify.
    """
    threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    estimated_bytes = _get_optimized_plan(lookup).stats().sizeInBytes()
    if estimated_bytes <= min(threshold, TRUSTED_ESTIMATE_BYTES):
        return True
    if threshold <= 0 and estimated_bytes > TINY_TABLE_BYTES:
        return False
    variable_width_cols = [
        name for name, dtype in lookup.dtypes if dtype.startswith(VARIABLE_WIDTH_TYPES)
    ]
    lengths = [
        coalesce(octet_length(col(name).cast("string")), lit(0))
        for name in variable_width_cols
    ]
    row_bytes = sum(lengths, lit(BYTES_PER_ROW + BYTES_PER_VALUE * len(lookup.columns)))
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup is small. Intended for joins to aggregated rows, which have no hot keys."""
    lookup = _materialize_if_expensive(lookup)
    return broadcast(lookup) if fits_in_broadcast(lookup) else lookup


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    """Join detail rows to a lookup with one or a few rows per key, using an inner, left, semi or anti join.

    A small lookup is broadcast. Otherwise both sides are shuffled, with hot keys salted across many tasks.
    ``counts`` optionally names a lookup column with each key's row count, which avoids scanning ``rows`` for hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup = _materialize_if_expensive(lookup)
    if fits_in_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, counts)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its size and replicating its lookup rows per salt."""
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in keys))
    if counts:
        key_counts = lookup.select(key_hash, counts)
    else:
        key_counts = rows.select(key_hash, lit(1)).sample(
            HOT_KEY_SAMPLE_FRACTION, seed=0
        )
    if not (salt_counts := _get_hot_key_salt_counts(key_counts.toDF("_hash", "size"))):
        return rows.join(lookup, list(keys), how)

    hot_keys = broadcast(
        create_local_dataframe(
            rows.sparkSession, salt_counts.items(), "_hash bigint, _pieces int"
        )
    )
    n_salts = coalesce("_pieces", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key_hash == col("_hash"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    salted_rows = with_salt(rows, pmod(_deterministic_salt(rows), n_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def flag_matches(
    rows: DataFrame, unique_keys: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``unique_keys``. Null keys never match."""
    joined = join_lookup(
        rows, unique_keys.select(on, lit(True).alias(flag_col)), on, "left"
    )
    return joined.select(*rows.columns, col(flag_col).isNotNull().alias(flag_col))


def join_group_aggregates(
    rows: DataFrame, figures: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join the per-group aggregates in ``figures`` to each row, using null-safe key equality."""
    # Struct equality is null-safe for each field. The constant field handles an empty ``group_cols``.
    group_key = struct(lit(0).alias("_all"), *group_cols)
    lookup = figures.withColumn("_group", group_key).drop(*group_cols)
    return join_lookup(rows.withColumn("_group", group_key), lookup, "_group").drop(
        "_group"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _materialize_if_expensive(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup with an aggregate or window in its plan, so the size check and join compute it only once."""
    plan = _get_optimized_plan(lookup)
    is_small = plan.stats().sizeInBytes() <= TRUSTED_ESTIMATE_BYTES
    if is_small or not re.search(
        r"^[ :+-]*(Aggregate|Window) ", plan.toString(), re.MULTILINE
    ):
        return lookup
    return materialize(lookup)


def _get_hot_key_salt_counts(key_counts: DataFrame) -> dict[int, int]:
    """Map key hash to salt count for keys that need multiple salts. There are always fewer such keys than buckets."""
    n_buckets = math.ceil(
        int(key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / MAX_KEY_SHARE_OF_PARTITION
    )
    totals = (
        key_counts.rollup("_hash")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") >= MIN_HOT_KEY_HITS)
    )
    top_counts = dict(totals.orderBy(desc("size"), "_hash").take(n_buckets + 1))
    total = top_counts.pop(None, 0)
    return {
        key: math.ceil(size * n_buckets / total)
        for key, size in top_counts.items()
        if size * n_buckets > total
    }


def _deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that varies within a key. It is not random, since a retried task must partition rows identically."""
    id_cols = [name for name in ROW_IDENTIFIERS if name in rows.columns]
    return F.hash(*id_cols) if id_cols else spark_partition_id()
