"""The monthly dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.coverage import shop_calendar
from tillcast.operators.rollups import (
    city_rollup,
    monthly_base,
    monthly_rollup,
    shop_series,
    top_items,
)
from tillcast.queries.workspace import scratch_path
from tillcast.sources.outputs import publish_parquet
from tillcast.sources.retail_data import RetailData


def monthly_shop_item_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write cleaned revenue and units per month, shop and item to Parquet and return the table."""
    return publish_parquet(
        monthly_base(RetailData.from_snapshot(spark, sf_dir)),
        scratch_path(spark, "monthly_base"),
    )


def monthly_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return chain-wide cleaned revenue and units per month."""
    return monthly_rollup(RetailData.from_snapshot(spark, sf_dir), "total")


def monthly_by_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cleaned revenue and units per item and month."""
    return monthly_rollup(RetailData.from_snapshot(spark, sf_dir), "item")


def monthly_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cleaned revenue and units per category group and month, with each group's display order."""
    return monthly_rollup(RetailData.from_snapshot(spark, sf_dir), "category")


def monthly_by_shop_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cleaned revenue and units per shop, category group and month, with coordinates."""
    return monthly_rollup(RetailData.from_snapshot(spark, sf_dir), "shop_category")


def monthly_by_shop(
    spark: SparkSession, sf_dir: str, shop_id: int | None = None
) -> DataFrame:
    """Return cleaned revenue and units per shop and month, with coordinates, optionally filtered by ``shop_id``."""
    data = RetailData.from_snapshot(spark, sf_dir)
    return (
        monthly_rollup(data, "shop") if shop_id is None else shop_series(data, shop_id)
    )


def monthly_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cleaned revenue, units and active shop count per month and geocoded city."""
    return city_rollup(RetailData.from_snapshot(spark, sf_dir))


def shop_month_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each shop's revenue for every reporting month, with 1-month and 12-month lags."""
    return shop_calendar(RetailData.from_snapshot(spark, sf_dir))


def top_items_by_category_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten items by units sold per month and category group."""
    return top_items(RetailData.from_snapshot(spark, sf_dir))
