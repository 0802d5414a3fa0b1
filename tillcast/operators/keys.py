"""Primary key checks, foreign key checks and cascading deletes, run as jobs because Parquet enforces no constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from tillcast.operators.joins import (
    fits_in_broadcast,
    flag_matches,
    join_lookup,
    union_by_name,
)
from tillcast.schemas import FEEDS, Feed
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"

# Maximum number of deleted parent keys to apply to child tables as an IN filter. Larger sets use a join.
MAX_FILTER_KEYS = 1000


def flag_key_violations(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Flag null and duplicate keys in ``violation``, which is null for the first row of each fully non-null key.

    Rows are ordered by ``order``, which must be unique. For a duplicate key, ``holder`` contains the ``order`` columns
    of its first row. First rows are found by aggregation instead of a ranking window, so key skew adds no cost.
    """
    sort_key = struct(*order)
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    key_stats = rows.groupBy(*keys).agg(
        F.min(sort_key).alias("holder"), count("*").alias("_claims")
    )
    duplicate_keys = key_stats.filter(col("_claims") > 1).drop("_claims")
    violation = when(has_null_key, NULL_KEY).when(
        col("holder") != sort_key, DUPLICATE_KEY
    )
    return join_lookup(rows, duplicate_keys, keys, "left").select(
        *rows.columns, violation.alias("violation"), "holder"
    )


def flag_orphans(
    child: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column that is true where ``key`` is non-null and missing from the parent.

    If the parent is too large to broadcast, the child's distinct keys are checked instead. The missing keys are
    usually few enough to broadcast, which avoids shuffling the child's rows.
    """
    parent_keys = parent.select(key)
    if fits_in_broadcast(parent_keys):
        return flag_matches(child, parent_keys, key, flag_col).withColumn(
            flag_col, col(key).isNotNull() & ~col(flag_col)
        )
    return flag_matches(
        child, _find_missing_keys(child, parent_keys, key), key, flag_col
    )


def keep_matched(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose ``key`` exists in the parent, using the same join strategy as ``flag_orphans``."""
    parent_keys = parent.select(key)
    if fits_in_broadcast(parent_keys):
        return child.join(broadcast(parent_keys), key, "left_semi")
    return join_lookup(
        child.filter(col(key).isNotNull()),
        _find_missing_keys(child, parent_keys, key),
        key,
        "left_anti",
    )


def _find_missing_keys(child: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    return materialize(
        child.select(key)
        .dropna()
        .distinct()
        .join(parent_keys, key, "left_anti")
        .hint("rebalance")
    )


def find_orphans(data: RetailData) -> DataFrame:
    """Return one row per child row and foreign key that references a missing parent. Each table is read once."""
    return union_by_name(
        _find_feed_orphans(data, feed) for feed in FEEDS if feed.parents
    )


def _find_feed_orphans(data: RetailData, feed: Feed) -> DataFrame:
    rows = data.table(feed.name)
    violations = []
    for parent in feed.parents:
        key = parent.primary_key
        rows = flag_orphans(rows, data.table(parent.name), key, f"_lacks_{key}")
        reference = struct(lit(key).alias("fk_column"), col(key).alias("missing_id"))
        violations.append(when(col(f"_lacks_{key}"), reference))
    orphans = rows.filter(coalesce(*violations).isNotNull()).select(
        feed.row_key, inline(array(*violations))
    )
    return orphans.filter(col("fk_column").isNotNull()).select(
        lit(feed.name).alias("child_table"),
        "fk_column",
        col(feed.row_key).alias("child_key"),
        "missing_id",
    )


def mark_cascade_deletes(
    data: RetailData, conditions: Mapping[str, Column]
) -> dict[str, DataFrame]:
    """Return the tables affected by a cascading delete, with ``deleted`` true for matching rows and their descendants.

    When few parent rows are deleted, a filter on ``deleted`` is pushed down to the child table scans, so Parquet skips
    the row groups that contain none of those keys.

    Args:
        conditions: Mapping of table name to the predicate that selects its rows to delete.
    """
    if unknown_tables := conditions.keys() - {feed.name for feed in FEEDS}:
        raise ValueError(f"No such tables: {sorted(unknown_tables)}")
    marked: dict[str, DataFrame] = {}

    @cache
    def take_deleted_keys(name: str, key: str) -> list[int]:
        return [
            row[key]
            for row in marked[name]
            .filter("deleted")
            .select(key)
            .dropna()
            .take(MAX_FILTER_KEYS + 1)
        ]

    for feed in FEEDS:
        affected_parents = [parent for parent in feed.parents if parent.name in marked]
        if feed.name not in conditions and not affected_parents:
            continue
        rows = data.table(feed.name).withColumn(
            "deleted", conditions.get(feed.name, lit(False)).eqNullSafe(True)
        )
        for parent in affected_parents:
            key = parent.primary_key
            if (
                len(deleted_keys := take_deleted_keys(parent.name, key))
                <= MAX_FILTER_KEYS
            ):
                rows = rows.withColumn(
                    "_inherited", col(key).isNotNull() & col(key).isin(deleted_keys)
                )
            else:
                rows = flag_matches(
                    rows, marked[parent.name].filter("deleted"), key, "_inherited"
                )
            rows = rows.withColumn("deleted", col("deleted") | col("_inherited")).drop(
                "_inherited"
            )
        marked[feed.name] = rows
    return marked
