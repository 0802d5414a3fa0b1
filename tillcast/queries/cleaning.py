"""Queries for clean daily sales and enriched dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.catalog import categorize_items
from tillcast.operators.cleaning import clean_sales, clean_sales_with_names
from tillcast.operators.locations import locate_shops
from tillcast.queries.workspace import scratch_path
from tillcast.schemas import NAMED_SALES_SCHEMA
from tillcast.sources.outputs import publish_csv, publish_parquet, read_published_csv
from tillcast.sources.retail_data import RetailData


def clean_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the clean daily sales sorted by shop and date, and return the table."""
    sales = clean_sales(RetailData.from_snapshot(spark, sf_dir))
    # Including row_no in the sort key lets range partitioning split rows that share a shop and date.
    return publish_parquet(
        sales.orderBy("shop_id", "sale_date", "row_no"),
        scratch_path(spark, "clean_sales"),
    )


def export_sales_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the clean sales with shop and item names as CSV, and read them back.

    The files are gzipped because repeating both names on every row makes the CSV over ten times as large as the sales
    data. This costs no parallelism: names can contain newlines, and multiline CSV is not splittable anyway.
    """
    path = scratch_path(spark, "named_sales")
    publish_csv(
        clean_sales_with_names(RetailData.from_snapshot(spark, sf_dir)),
        path,
        compression="gzip",
    )
    return read_published_csv(spark, path, NAMED_SALES_SCHEMA, multi_line=True)


def categorized_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item with its English category name and reporting group."""
    return categorize_items(RetailData.from_snapshot(spark, sf_dir))


def shop_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each shop with its city and coordinates."""
    return locate_shops(RetailData.from_snapshot(spark, sf_dir))
