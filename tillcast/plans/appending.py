"""Incrementally load a delivery into a populated database, without rewriting existing data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, lit, when

from tillcast.operators.joins import flag_matches, join_lookup, union_by_name
from tillcast.plans.loading import (
    APPLIED_FILES,
    MALFORMED,
    STORED,
    UNMATCHED_FILES,
    accepted,
    check_parents,
    check_records,
    count_fates,
    quarantine_name,
    rejected,
)
from tillcast.schemas import FEEDS, Feed
from tillcast.session import run_concurrently
from tillcast.sources.database import Database
from tillcast.sources.delivery import validate_delivery, read_delivered_feed
from tillcast.sources.scratch import materialize, scratch_scope

ALREADY_STORED = "already_stored"
APPEND_REPORT = "append_report"


@scratch_scope()
def append_delivery(database: Database, csv_folder: str) -> DataFrame:
    """Append the valid rows of the feeds in a delivery, quarantine the rest, and return row counts per feed.

    Rows with existing keys are never overwritten. A foreign key may reference a stored parent or one that this
    delivery adds. Files are tracked by name and content digest, so a redelivered file is skipped, while a new
    ``sales_train.csv`` is loaded. All changes are committed atomically, including the counts in ``append_report``.
    """
    spark = database.spark
    unmatched_files = validate_delivery(spark, csv_folder)
    incoming = run_concurrently(
        spark, [partial(_read_new_files, database, csv_folder, feed) for feed in FEEDS]
    )
    parents = {}
    appends = {APPLIED_FILES: union_by_name(files for _, files in incoming)}
    statuses = {}
    for feed, (lines, _) in zip(FEEDS, incoming, strict=True):
        stored = database.table(feed.name)
        validated = materialize(
            check_parents(_flag_existing_keys(lines, feed, stored), feed, parents)
        )
        appends[feed.name] = _align_to_stored_schema(accepted(validated, feed), stored)
        appends[quarantine_name(feed)] = rejected(validated, feed)
        parents[feed.name] = stored.unionByName(appends[feed.name])
        statuses[feed.name] = validated.select(coalesce("reason", lit(STORED))).union(
            stored.select(lit("before"))
        )

    counts = count_fates(
        spark,
        statuses,
        rows_before="before",
        already_stored=ALREADY_STORED,
        rows_added=STORED,
    )
    outcomes = ["malformed", "already_stored", "key_rejects", "orphans", "rows_added"]
    report = counts.selectExpr(
        "feed", "rows_before", *outcomes, "rows_before + rows_added AS rows_after"
    )
    database.store(
        {APPEND_REPORT: report, UNMATCHED_FILES: unmatched_files}, append=appends
    )
    return database.table(APPEND_REPORT)


def _read_new_files(
    database: Database, csv_folder: str, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Return the validated lines of the files that have not been applied yet, and the list of those files.

    Keys are checked only within these lines, so a previously rejected line cannot block its own correction.
    """
    delivered = read_delivered_feed(database.spark, csv_folder, feed)
    records = delivered.records
    new_files = delivered.files
    if database.has_table(APPLIED_FILES):
        new_files = materialize(
            new_files.join(
                database.table(APPLIED_FILES),
                ["feed", "file_name", "digest"],
                "left_anti",
            )
        )
        records = join_lookup(
            records, new_files.select("file_name"), "file_name", "left_semi"
        )
    return check_records(records, feed), new_files.select(delivered.files.columns)


def _flag_existing_keys(lines: DataFrame, feed: Feed, stored: DataFrame) -> DataFrame:
    if feed.primary_key is None:
        return lines
    is_stored = col("_stored") & ~col("reason").eqNullSafe(MALFORMED)
    flagged = flag_matches(lines, stored, feed.primary_key, "_stored")
    return flagged.withColumn(
        "reason", when(is_stored, ALREADY_STORED).otherwise(col("reason"))
    ).drop("_stored")


def _align_to_stored_schema(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Align new rows to the stored table's columns. Sales row numbers continue from the stored maximum."""
    if "row_no" in stored.columns:
        df = df.withColumn(
            "row_no", col("row_no") + (stored.agg(F.max("row_no")).first()[0] or 0)
        )
    if "date_text" in stored.columns:
        # A table that was copied from a snapshot stores its dates as strings.
        df = df.withColumn("date_text", date_format("sale_date", "dd.MM.yyyy"))
    return df.select(stored.columns)
