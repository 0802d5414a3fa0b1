"""Deletes and upserts on the stored database. Each operation is atomic and safe to rerun."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillcast.operators.catalog import merge_catalog_items
from tillcast.operators.joins import union_by_name
from tillcast.operators.keys import mark_cascade_deletes
from tillcast.operators.net_sales import (
    INCOMPLETE_COUNTS,
    count_incomplete_sales,
    is_complete,
)
from tillcast.plans.loading import accepted, quarantine_name, read_checked, rejected
from tillcast.schemas import FEEDS, ITEMS, MONTH, PARTITION_COLUMNS, SALES, Feed
from tillcast.session import create_local_dataframe
from tillcast.sources.database import Database
from tillcast.sources.delivery import validate_delivery
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize, scratch_scope

DELETED_ROWS = "deleted_rows"


def purge_incomplete_sales(
    database: Database, counts: DataFrame | None = None
) -> DataFrame:
    """Delete stored sales without a count or a finite price, and return deletion counts per month.

    Only the affected month partitions are rewritten. To skip the scan that finds them, pass as ``counts`` a
    materialized ``count_incomplete_sales`` result for the current sales, at any grain.
    """
    sales = database.table(SALES.name)
    if counts is None:
        before = materialize(count_incomplete_sales(sales))
    else:
        before = counts.groupBy(MONTH).agg(
            *(F.sum(name).alias(name) for name in INCOMPLETE_COUNTS)
        )
    if affected_months := [
        row[MONTH] for row in before.filter(col("rows_deleted") > 0).collect()
    ]:
        database.store(
            {SALES.name: sales.filter(is_complete())},
            changed_partitions={SALES.name: affected_months},
        )
    after = (
        database.table(SALES.name)
        .groupBy(col(MONTH).alias("month_after"))
        .agg(count("*").alias("rows_after"))
    )
    report = before.join(after, col(MONTH).eqNullSafe(col("month_after")), "left")
    return report.drop("month_after").fillna(0, "rows_after")


@scratch_scope()
def delete_with_cascade(
    database: Database, conditions: Mapping[str, Column]
) -> DataFrame:
    """Delete matching rows and all dependent rows; return the ``table_name`` and ``row_key`` of each.

    The rows are identified in a single scan of the key columns. Only the affected tables are rewritten, and for sales
    only the affected month partitions. The deleted keys are written to the ``deleted_rows`` table in the same commit.
    If no rows match, nothing is written, so that table still describes the last non-empty deletion.

    Args:
        conditions: Mapping of table name to delete predicate.
    """
    marked_tables, delete_keys = _trace_cascade(database, conditions)
    rows_to_delete = materialize(delete_keys)
    affected_partitions = defaultdict(set)
    for name, partition in (
        rows_to_delete.select("table_name", "partition").distinct().collect()
    ):
        affected_partitions[name].add(partition)
    if not affected_partitions:
        return create_local_dataframe(
            database.spark, [], "table_name string, row_key bigint"
        )
    retained = {
        name: marked_tables[name].filter(~col("deleted")).drop("deleted")
        for name in affected_partitions
    }
    database.store(
        {**retained, DELETED_ROWS: rows_to_delete.drop("partition")},
        changed_partitions=affected_partitions,
    )
    return database.table(DELETED_ROWS)


def preview_cascade(database: Database, conditions: Mapping[str, Column]) -> DataFrame:
    """Dry-run ``delete_with_cascade`` without writing anything.

    Returns the ``rows_deleted`` count for each ``table_name`` that would be rewritten, broken down by month for
    sales.
    """
    _, delete_keys = _trace_cascade(database, conditions)
    return delete_keys.groupBy("table_name", col("partition").alias(MONTH)).agg(
        count("*").alias("rows_deleted")
    )


def upsert_items(database: Database, csv_folder: str) -> DataFrame:
    """Upsert a delivery's item files into the stored catalog; return every item with its ``outcome``."""
    validate_delivery(database.spark, csv_folder)
    checked = read_checked(database.spark, csv_folder, ITEMS)
    merged = materialize(
        merge_catalog_items(database.table(ITEMS.name), accepted(checked, ITEMS))
    )
    changes = {quarantine_name(ITEMS): rejected(checked, ITEMS)}
    if not merged.filter(col("outcome").isin("inserted", "updated")).isEmpty():
        changes[ITEMS.name] = merged.drop("outcome")
    database.store(changes)
    return merged


def _trace_cascade(
    database: Database, conditions: Mapping[str, Column]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the marked tables, and the ``table_name``, ``row_key`` and ``partition`` of each row to delete."""
    if not conditions:
        raise ValueError("Nothing to delete: no table was given a condition")
    marked = mark_cascade_deletes(RetailData(database.table), conditions)
    return marked, union_by_name(
        _list_rows_to_delete(marked[feed.name], feed)
        for feed in FEEDS
        if feed.name in marked
    )


def _list_rows_to_delete(df: DataFrame, feed: Feed) -> DataFrame:
    partition = (
        col(PARTITION_COLUMNS[feed.name])
        if feed.name in PARTITION_COLUMNS
        else lit(None).cast("int")
    )
    delete_keys = df.filter("deleted").select(lit(feed.name), feed.row_key, partition)
    return delete_keys.toDF("table_name", "row_key", "partition")
