"""Query setup helpers: snapshot views, and scratch copies for jobs that load or modify tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.operators.cleaning import ungrouped_clean_sales
from tillcast.schemas import Feed
from tillcast.sources.database import Database
from tillcast.sources.line_archive import restore_delivery
from tillcast.sources.retail_data import RetailData, read_snapshot_table
from tillcast.sources.scratch import create_scratch_folder


def load_modelling_sales(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the snapshot's cleaned sales with the columns needed for feature engineering."""
    return ungrouped_clean_sales(RetailData.from_snapshot(spark, snapshot_dir))


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in shared scratch space."""
    return f"{create_scratch_folder(spark, 'query').path}/{name}"


def create_scratch_database(spark: SparkSession) -> Database:
    """Create an empty database with a unique name."""
    return Database(spark, f"tillcast_{uuid4().hex}", scratch_path(spark, "database"))


def copy_snapshot_to_database(
    spark: SparkSession, snapshot_dir: str, *feeds: Feed
) -> Database:
    """Copy the snapshot tables for the given feeds into a new scratch database."""
    database = create_scratch_database(spark)
    database.rebuild(
        {
            feed.name: read_snapshot_table(spark, snapshot_dir, feed.name)
            for feed in feeds
        }
    )
    return database


def delivery_folder(spark: SparkSession, snapshot_dir: str, *feeds: Feed) -> str:
    """Restore the archived CSV files for ``feeds`` (default: all) to a scratch folder and return its path."""
    lines_df = read_snapshot_table(spark, snapshot_dir, "csv_lines")
    folder = scratch_path(spark, "delivery")
    restore_delivery(
        (
            lines_df.filter(col("feed").isin([feed.name for feed in feeds]))
            if feeds
            else lines_df
        ),
        folder,
    )
    return folder
