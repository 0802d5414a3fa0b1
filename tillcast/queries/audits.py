"""Data quality and coverage queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.audits import (
    audit_dates,
    reconcile_cleaning,
    profile_tables,
    find_duplicate_postings,
)
from tillcast.operators.coverage import pair_coverage, shop_coverage
from tillcast.operators.duplicate_shops import propose_shop_merges
from tillcast.operators.keys import find_orphans
from tillcast.sources.retail_data import RetailData


def source_table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts, null counts and id ranges for the five source tables."""
    return profile_tables(RetailData.from_snapshot(spark, sf_dir))


def foreign_key_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rows that reference a missing shop, item or category."""
    return find_orphans(RetailData.from_snapshot(spark, sf_dir))


def net_to_clean_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile monthly net revenue to clean revenue, showing the amount removed by each cleaning rule."""
    return reconcile_cleaning(RetailData.from_snapshot(spark, sf_dir))


def sale_date_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sale dates that are missing, unparseable or inconsistent with their month number."""
    data = RetailData.from_snapshot(spark, sf_dir)
    return audit_dates(data.sales, data.rules)


def repeated_sales_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate sales postings for the same date, shop and item."""
    data = RetailData.from_snapshot(spark, sf_dir)
    return find_duplicate_postings(data.sales, data.rules)


def shop_history_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each shop's active month count, longest gap and series length."""
    return shop_coverage(RetailData.from_snapshot(spark, sf_dir))


def forecast_pair_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the sales history available for each forecast pair."""
    return pair_coverage(RetailData.from_snapshot(spark, sf_dir))


def find_duplicate_shops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely duplicate shop ids based on name and sales history."""
    return propose_shop_merges(RetailData.from_snapshot(spark, sf_dir))
