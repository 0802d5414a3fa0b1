"""Coverage of the clean sales history by shop, month and shop-item pair to forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    grouping_id,
    lag,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tillcast.functions.dates import block_to_month_end
from tillcast.operators.cleaning import merge_shops, reporting_shops
from tillcast.operators.joins import flag_matches, join_lookup, union_by_name
from tillcast.operators.rollups import aggregate_monthly_sales
from tillcast.rules import RetailRules
from tillcast.schemas import MONTH
from tillcast.session import create_local_dataframe
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize

# Theta sketches of 2**13 entries count exactly up to that size, and within about 1.1% beyond it.
SKETCH_BITS = 13


def cross_join_calendar(df: DataFrame, rules: RetailRules) -> DataFrame:
    """Repeat each row for every month of the reporting calendar, adding the month index and month-end date."""
    months = df.withColumn(
        MONTH, explode(sequence(lit(0), lit(rules.calendar_months - 1)))
    )
    return months.withColumn(
        "month_end", block_to_month_end(col(MONTH), rules.first_month)
    )


def shop_calendar(data: RetailData) -> DataFrame:
    """Return each shop's zero-filled sales for every calendar month, with 1-month and 12-month lags."""
    calendar = cross_join_calendar(reporting_shops(data), data.rules)
    filled = calendar.join(
        aggregate_monthly_sales(data, "shop_id"), ["shop_id", MONTH], "left"
    ).fillna(0, ["sales", "units"])
    shop_window = Window.partitionBy("shop_id").orderBy(MONTH)
    return filled.select(
        *calendar.columns,
        col("n_rows").isNotNull().alias("has_sales"),
        "sales",
        "units",
        lag("sales", 1).over(shop_window).alias("prev_month_sales"),
        lag("sales", 12).over(shop_window).alias("prev_year_sales"),
    )


def shop_coverage(data: RetailData) -> DataFrame:
    """Summarize each shop's active months, item-month count and longest gap between active months."""
    months = (
        aggregate_monthly_sales(data, "shop_id", "item_id")
        .groupBy("shop_id", MONTH)
        .count()
    )
    prev_month = lag(MONTH).over(Window.partitionBy("shop_id").orderBy(MONTH))
    gaps = months.withColumn(
        "gap", coalesce(col(MONTH).cast("bigint") - prev_month - 1, lit(0))
    )
    shop_stats = gaps.groupBy("shop_id").agg(
        count("*").alias("n_months"),
        F.sum("count").alias("n_item_months"),
        F.min(MONTH).alias("first_block"),
        F.max(MONTH).alias("last_block"),
        F.max("gap").try_cast("int").alias("longest_gap"),
    )
    return (
        reporting_shops(data)
        .join(shop_stats, "shop_id", "left")
        .fillna(0, ["n_months", "n_item_months"])
    )


def pair_coverage(data: RetailData) -> DataFrame:
    """Summarize each forecast pair's history and classify it by whether the pair, its shop or its item has sales."""
    pair_keys = ["shop_id", "item_id"]
    history = materialize(
        aggregate_monthly_sales(data, *pair_keys)
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("n_months"),
            F.sum("units").alias("units"),
            F.max(MONTH).alias("last_block"),
        )
    )
    pairs = join_lookup(merge_shops(data.pairs, data.rules), history, pair_keys, "left")
    pairs = flag_matches(
        pairs, history.select("shop_id").distinct(), "shop_id", "shop_sold"
    )
    pairs = flag_matches(
        pairs, history.select("item_id").distinct(), "item_id", "item_sold"
    )
    coverage = (
        when(col("n_months").isNotNull(), "pair")
        .when(col("shop_sold") & col("item_sold"), "both")
        .when(col("item_sold"), "item_only")
        .when(col("shop_sold"), "shop_only")
        .otherwise("none")
    )
    classified = pairs.select(
        "pair_id",
        *pair_keys,
        coverage.alias("coverage"),
        "n_months",
        "units",
        "last_block",
    )
    return classified.fillna(0, ["n_months", "units"])


def estimate_assortment_sizes(data: RetailData) -> DataFrame:
    """Estimate the number of distinct items sold per shop and month, per shop, per month and overall.

    Items are sketched once, per shop and month, and the coarser grains merge those sketches. A theta sketch
    keeps the smallest hashes, so its estimate is unaffected by row order or duplicates.
    """
    group_cols = ["shop_id", MONTH]
    sketches = (
        aggregate_monthly_sales(data, "shop_id", "item_id")
        .groupBy(*group_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            theta_sketch_agg("item_id", SKETCH_BITS).alias("items"),
        )
    )
    grain = get(lit(["shop_month", "shop", "month", "all"]), grouping_id().cast("int"))
    merged = sketches.cube(*group_cols).agg(
        grain.alias("grain"),
        F.sum("n_rows").alias("n_rows"),
        theta_sketch_estimate(theta_union_agg("items", SKETCH_BITS)).alias(
            "approx_items"
        ),
    )
    # A cube over empty input has no grand total row, so union in a row of zeros.
    zero_total = create_local_dataframe(
        merged.sparkSession,
        [("all", 0, 0)],
        "grain string, n_rows bigint, approx_items bigint",
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("n_rows", "approx_items")]
    return (
        union_by_name([merged, zero_total])
        .groupBy("grain", *group_cols)
        .agg(*agg_exprs)
    )
