"""Stationarity, seasonality and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.dates import block_to_month_of_year
from tillcast.operators import box_stats, stationarity
from tillcast.operators.coverage import estimate_assortment_sizes
from tillcast.operators.rollups import aggregate_monthly_sales
from tillcast.operators.seasonality import fit_yearly_wave
from tillcast.schemas import MONTH
from tillcast.sources.retail_data import RetailData

SHOP_CATEGORY = ("shop_id", "new_category")


def adf_total_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) stationarity test on chain-wide monthly revenue and units."""
    return stationarity.adf_chain_totals(
        aggregate_monthly_sales(RetailData.from_snapshot(spark, sf_dir))
    )


def adf_by_shop_item_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ADF test on each shop's item-month revenue series."""
    data = RetailData.from_snapshot(spark, sf_dir)
    return stationarity.adf_shop_item_months(
        data, aggregate_monthly_sales(data, "shop_id", "item_id")
    )


def adf_by_shop_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ADF test on each shop's monthly revenue."""
    data = RetailData.from_snapshot(spark, sf_dir)
    adf_results_df = stationarity.adf_monthly(
        aggregate_monthly_sales(data, "shop_id"), "sales", ["shop_id"]
    )
    return stationarity.for_every_shop(data, adf_results_df)


def adf_by_item_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ADF test on each item's monthly units."""
    monthly_df = aggregate_monthly_sales(
        RetailData.from_snapshot(spark, sf_dir), "item_id"
    )
    return stationarity.adf_monthly(monthly_df, "units", ["item_id"])


def differencing_order_by_shop_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the differencing order that makes monthly revenue stationary per shop and category group."""
    monthly_df = aggregate_monthly_sales(
        RetailData.from_snapshot(spark, sf_dir), *SHOP_CATEGORY
    )
    return stationarity.differencing_order(monthly_df, "sales", SHOP_CATEGORY)


def seasonal_fit_by_shop_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an annual harmonic regression to monthly revenue per shop and category group."""
    data = RetailData.from_snapshot(spark, sf_dir)
    month_of_year = block_to_month_of_year(col(MONTH), data.rules.first_month)
    return fit_yearly_wave(
        aggregate_monthly_sales(data, *SHOP_CATEGORY),
        "sales",
        month_of_year,
        SHOP_CATEGORY,
    )


def unit_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact box-plot statistics for daily units before and after outlier removal."""
    data = RetailData.from_snapshot(spark, sf_dir)
    return box_stats.unit_box_stats(data.sales, data.rules)


def item_price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sales whose price is an interquartile range (IQR) outlier for their item."""
    return box_stats.price_outliers(RetailData.from_snapshot(spark, sf_dir).sales)


def approx_revenue_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate box-plot statistics for line-item revenue, per shop and chain-wide."""
    return box_stats.revenue_box_stats(RetailData.from_snapshot(spark, sf_dir))


def approx_assortment_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate distinct count of items sold per shop and month, including totals."""
    return estimate_assortment_sizes(RetailData.from_snapshot(spark, sf_dir))
