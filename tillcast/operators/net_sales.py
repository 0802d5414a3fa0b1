"""Monthly revenue net of returns, computed from sales as recorded.

Unlike the cleaned rollups, these reports keep returns, outliers, unknown ids and alias shop ids, and null keys
form their own groups. Dimension tables are joined after aggregation, when the join keys are no longer skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillcast.functions.numbers import is_finite, round_money
from tillcast.operators.joins import broadcast_if_small
from tillcast.schemas import ITEMS, MONTH, SHOPS
from tillcast.sources.retail_data import RetailData

# Report name -> (grouping keys in sort order, dimension table that provides the names).
REPORTS = {
    "shop_item": (("shop_id", MONTH, "item_id"), ITEMS),
    "shop": (("shop_id", MONTH), SHOPS),
    "item": (("item_id", MONTH), ITEMS),
    "total": ((MONTH,), None),
}

INCOMPLETE_COUNTS = ("rows_before", "no_price", "no_count", "rows_deleted")


def is_complete() -> Column:
    """Return a predicate for sales rows with a non-null quantity and a finite price."""
    return col("item_cnt_day").isNotNull() & is_finite(col("item_price"))


def count_incomplete_sales(
    sales: DataFrame, *keys: str, figures: Sequence[Column] = ()
) -> DataFrame:
    """Count all rows and those missing a price, a quantity or either, per month and keys. ``figures`` adds aggregates."""
    return sales.groupBy(MONTH, *keys).agg(
        count("*").alias("rows_before"),
        (count("*") - count_if(is_finite(col("item_price")))).alias("no_price"),
        count_if(col("item_cnt_day").isNull()).alias("no_count"),
        (count("*") - count_if(is_complete())).alias("rows_deleted"),
        *figures,
    )


def summarize_shop_sales(sales: DataFrame) -> DataFrame:
    """Return ``count_incomplete_sales`` per month and shop, with unrounded net ``sales`` (null if no row is complete)."""
    return count_incomplete_sales(
        sales,
        "shop_id",
        figures=[F.sum(when(is_complete(), _revenue())).alias("sales")],
    )


def net_sales_lines(sales: DataFrame) -> DataFrame:
    """Return complete sales rows with their revenue, which is negative for returns."""
    return sales.filter(is_complete()).withColumn("sales", _revenue())


def sum_net_sales(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum revenue per month and keys, without rounding."""
    return lines.groupBy(MONTH, *keys).agg(F.sum("sales").alias("sales"))


def build_net_report(
    data: RetailData,
    name: str,
    totals: DataFrame | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Build one of ``REPORTS`` from stored ``sum_net_sales`` totals at the same or a finer grain, or else from daily sales.

    Reports that share a dimension table may pass its ``broadcast_if_small`` as ``lookup`` to check its size only once.
    """
    sort_keys, dimension = REPORTS[name]
    keys = [key for key in sort_keys if key != MONTH]
    report = net_sales_lines(data.sales) if totals is None else totals
    if report.columns != [MONTH, *keys, "sales"]:
        report = sum_net_sales(report, *keys)
    if dimension:
        lookup = (
            broadcast_if_small(data.table(dimension.name)) if lookup is None else lookup
        )
        report = report.join(lookup, dimension.primary_key, "left")
    if not keys:
        # One row per month fits in a single partition, so the sort need not rerun the aggregation to sample range bounds.
        report = report.repartition(1)
    dimension_columns = [
        column for column in report.columns if column not in (*sort_keys, "sales")
    ]
    return report.orderBy(*sort_keys).select(
        MONTH, *keys, *dimension_columns, round_money(col("sales")).alias("sales")
    )


def _revenue() -> Column:
    return col("item_price") * col("item_cnt_day")
