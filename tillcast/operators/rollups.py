"""Monthly rollups of cleaned revenue and units, at the grains that the dashboards show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from tillcast.functions.dates import block_to_month_end
from tillcast.functions.mappings import position_in
from tillcast.operators.catalog import item_groups
from tillcast.operators.cleaning import valid_sales, line_revenue
from tillcast.operators.joins import broadcast_if_small, fits_in_broadcast, join_lookup
from tillcast.operators.locations import COORDINATES, attach_coordinates, locate_shops
from tillcast.rules import RetailRules
from tillcast.schemas import MONTH
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize

MEASURES = ("sales", "units", "n_rows")
BASE_KEYS = ("shop_id", "item_id", "new_category")

# Grain -> grouping keys other than the month, in sort order.
GRAINS = {
    "total": (),
    "item": ("item_id",),
    "category": ("new_category",),
    "shop_category": ("shop_id", "new_category"),
    "shop": ("shop_id",),
}


def booked_sales_lines(data: RetailData) -> DataFrame:
    """Return valid sales that have a month and a known shop, as additive measures. Item ids are not validated."""
    lines = valid_sales(data.sales.filter(col(MONTH).isNotNull()), data.rules).select(
        MONTH,
        "shop_id",
        "item_id",
        coalesce(line_revenue(), lit(0.0)).alias("sales"),
        col("item_cnt_day").alias("units"),
        lit(1).alias("n_rows"),
    )
    return join_lookup(lines, data.shops.select("shop_id"), "shop_id", "left_semi")


def add_up(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``MEASURES`` present in ``df`` per month and keys."""
    return df.groupBy(MONTH, *keys).agg(
        *(F.sum(name).alias(name) for name in MEASURES if name in df.columns)
    )


def reported_items(data: RetailData) -> DataFrame:
    """Return ``item_id`` and ``new_category`` for the items that have a reporting group."""
    return item_groups(data).filter(col("new_category").isNotNull())


def aggregate_item_sales(lines: DataFrame, items: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``booked_sales_lines`` for the given items per month and keys, which may come from either input.

    Daily rows are never shuffled. If the items can be broadcast, lines are aggregated directly to the target
    grain. Otherwise they are pre-aggregated per item, which also removes item skew before the join.
    """
    per_item = add_up(lines, *({"shop_id"} & set(keys)), "item_id")
    if "item_id" in keys:
        return per_item.join(broadcast_if_small(items), "item_id").select(
            MONTH, *keys, *MEASURES
        )
    if fits_in_broadcast(items):
        return add_up(lines.join(broadcast(items), "item_id"), *keys)
    return add_up(per_item.join(items, "item_id"), *keys)


def aggregate_monthly_sales(data: RetailData, *keys: str) -> DataFrame:
    """Aggregate cleaned ``sales``, ``units`` and ``n_rows`` per month and any subset of ``BASE_KEYS``."""
    return aggregate_item_sales(booked_sales_lines(data), reported_items(data), *keys)


def with_month_end(df: DataFrame, rules: RetailRules) -> DataFrame:
    """Add ``month_end``, the date used in charts, and put it and the month number first."""
    month_end = block_to_month_end(col(MONTH), rules.first_month).alias("month_end")
    return df.select(MONTH, month_end, *(name for name in df.columns if name != MONTH))


def monthly_base(data: RetailData) -> DataFrame:
    """Return revenue and units per month, shop and item, with the reporting group and shop coordinates."""
    totals = aggregate_monthly_sales(data, *BASE_KEYS).drop("n_rows")
    return with_month_end(attach_coordinates(totals, locate_shops(data)), data.rules)


def monthly_rollup(
    data: RetailData, grain: str, base: DataFrame | None = None
) -> DataFrame:
    """Build the sorted rollup at one of ``GRAINS``, from a stored monthly ``base`` or else from the daily sales."""
    keys = GRAINS[grain]
    totals = (
        aggregate_monthly_sales(data, *keys) if base is None else add_up(base, *keys)
    )
    dimensions = [col(key) for key in keys]
    if grain == "category":
        dimensions.append(
            position_in(col("new_category"), data.rules.group_display_order).alias(
                "display_order"
            )
        )
    rollup = totals.select(MONTH, *dimensions, "sales", "units")
    if "shop_id" in keys:
        rollup = attach_coordinates(rollup, locate_shops(data))
    return with_month_end(rollup.orderBy(*keys, MONTH), data.rules)


def shop_series(data: RetailData, shop_id: int) -> DataFrame:
    """Return one shop's monthly rollup, given its canonical or alias id. Only sales for those ids are read."""
    merges = data.rules.shop_merges
    canonical_id = merges.get(shop_id, shop_id)
    source_ids = [
        source
        for source in {canonical_id, *merges}
        if merges.get(source, source) == canonical_id
    ]
    return monthly_rollup(
        data.replacing(sales_train=data.sales.filter(col("shop_id").isin(source_ids))),
        "shop",
    )


def city_rollup(data: RetailData) -> DataFrame:
    """Aggregate revenue, units and active shops per month and city. Shops without coordinates form one null group."""
    has_coordinates = col("lat").isNotNull() & col("lon").isNotNull()
    location_keys = ("city", *COORDINATES)
    locations = locate_shops(data).select(
        "shop_id",
        *(when(has_coordinates, col(key)).alias(key) for key in location_keys),
    )
    shop_sales = aggregate_monthly_sales(data, "shop_id").join(
        broadcast_if_small(locations), "shop_id"
    )
    city_sales = shop_sales.groupBy(MONTH, *location_keys).agg(
        count("*").alias("n_shops"),
        F.sum("sales").alias("sales"),
        F.sum("units").alias("units"),
    )
    return with_month_end(city_sales, data.rules)


def top_items(data: RetailData, n: int = 10) -> DataFrame:
    """Return the top ``n`` items by units per month and reporting group, with their share of the group's units."""
    keys = [MONTH, "new_category"]
    item_units = materialize(
        aggregate_monthly_sales(data, "item_id", "new_category").select(
            *keys, "item_id", "units"
        )
    )
    # Spark applies a rank limit in each task before the shuffle, so a large group is never shuffled in full.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("units"), "item_id")
    )
    top_n = item_units.withColumn("item_rank", rank).filter(col("item_rank") <= n)
    totals = item_units.groupBy(*keys).agg(F.sum("units").alias("group_units"))
    with_names = data.items.select("item_id", "item_name").join(
        broadcast_if_small(top_n), "item_id"
    )
    share = try_divide("units", "group_units").alias("unit_share")
    return with_names.join(totals, keys).select(
        *keys, "item_rank", "item_id", "item_name", "units", share
    )
