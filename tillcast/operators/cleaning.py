"""Transform raw postings into the clean daily sales used by rollups and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillcast.functions.dates import parse_date, require_date
from tillcast.functions.mappings import replace_ids
from tillcast.functions.numbers import finite_or_null
from tillcast.operators.catalog import item_groups, items_with_known_category
from tillcast.operators.joins import join_lookup
from tillcast.operators.keys import keep_matched
from tillcast.rules import RetailRules
from tillcast.schemas import CLEAN_SALES_SCHEMA, NAMED_SALES_SCHEMA, column_names
from tillcast.sources.retail_data import RetailData


def line_revenue() -> Column:
    """Return price times quantity, or null if either is missing or the price is not finite."""
    return finite_or_null(col("item_price")) * col("item_cnt_day")


def drop_returns(sales: DataFrame) -> DataFrame:
    """Drop rows with a negative or null quantity."""
    return sales.filter(col("item_cnt_day") >= 0)


def drop_outliers(sales: DataFrame, rules: RetailRules) -> DataFrame:
    """Keep rows with a quantity below the outlier threshold. Prices are not range-checked."""
    return sales.filter(col("item_cnt_day") < rules.outlier_units)


def merge_shops(df: DataFrame, rules: RetailRules) -> DataFrame:
    """Replace each alias shop id with its canonical id."""
    return df.withColumn("shop_id", replace_ids(col("shop_id"), rules.shop_merges))


def reporting_shops(data: RetailData) -> DataFrame:
    """Return the canonical shop ids, excluding aliases."""
    return data.shops.filter(~col("shop_id").isin(list(data.rules.shop_merges))).select(
        "shop_id"
    )


def with_sale_date(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``date_text`` into ``sale_date``, unless the column was already added at load time."""
    if "sale_date" in sales.columns:
        return sales
    parse = require_date if strict else parse_date
    return sales.withColumn("sale_date", parse(col("date_text")))


def valid_sales(sales: DataFrame, rules: RetailRules) -> DataFrame:
    """Drop returns and outliers, and map shops to their canonical ids."""
    return merge_shops(drop_outliers(drop_returns(sales), rules), rules)


def clean_sales(data: RetailData, strict_dates: bool = False) -> DataFrame:
    """Return valid sales of catalog items, with their date, reporting group and revenue.

    Rows with a missing date, month, price or group, or an unknown shop, are retained; downstream consumers filter
    out the rows they cannot use.

    Args:
        strict_dates: Fail on a date that does not parse, instead of leaving it null.
    """
    enriched = join_lookup(
        valid_sales(data.sales, data.rules), item_groups(data), "item_id"
    )
    return _with_date_and_revenue(enriched, strict_dates).select(
        column_names(CLEAN_SALES_SCHEMA)
    )


def ungrouped_clean_sales(data: RetailData) -> DataFrame:
    """Return clean sales without the reporting group, which avoids shuffling them when the catalog is large."""
    matched = keep_matched(
        valid_sales(data.sales, data.rules), items_with_known_category(data), "item_id"
    )
    return _with_date_and_revenue(matched)


def clean_sales_with_names(data: RetailData) -> DataFrame:
    """Return clean sales with human-readable item and canonical shop names."""
    item_names = items_with_known_category(data).select("item_id", "item_name")
    enriched = join_lookup(valid_sales(data.sales, data.rules), item_names, "item_id")
    enriched = join_lookup(enriched, data.shops, "shop_id", "left")
    return _with_date_and_revenue(enriched).select(column_names(NAMED_SALES_SCHEMA))


def _with_date_and_revenue(sales: DataFrame, strict_dates: bool = False) -> DataFrame:
    amount_cols = {
        "item_price": finite_or_null(col("item_price")),
        "sales": line_revenue(),
    }
    return with_sale_date(sales, strict_dates).withColumns(amount_cols)
