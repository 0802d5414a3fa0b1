"""Monthly revenue net of returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.operators.joins import union_by_name
from tillcast.operators.net_sales import build_net_report
from tillcast.plans.net_reports import publish_net_reports
from tillcast.queries.workspace import copy_snapshot_to_database, scratch_path
from tillcast.schemas import ITEMS, MONTH, SALES, SHOPS
from tillcast.sources.retail_data import RetailData


def net_sales_by_shop_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return net revenue per shop, month and item."""
    return build_net_report(RetailData.from_snapshot(spark, sf_dir), "shop_item")


def net_sales_by_shop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return net revenue per shop and month."""
    return build_net_report(RetailData.from_snapshot(spark, sf_dir), "shop")


def net_sales_by_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return net revenue per item and month."""
    return build_net_report(RetailData.from_snapshot(spark, sf_dir), "item")


def net_sales_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return chain-wide net revenue per month."""
    return build_net_report(RetailData.from_snapshot(spark, sf_dir), "total")


def publish_net_sales_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge incomplete sales from a scratch copy, publish the four net sales reports and return their union."""
    database = copy_snapshot_to_database(spark, sf_dir, SALES, ITEMS, SHOPS)
    published_reports = publish_net_reports(database, scratch_path(spark, "reports"))
    union_df = union_by_name(
        df.withColumn("report", lit(name)) for name, df in published_reports.items()
    )
    return union_df.select(
        "report",
        MONTH,
        "shop_id",
        "item_id",
        "shop_name",
        "item_name",
        "item_category_id",
        "sales",
    )
