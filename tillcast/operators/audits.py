"""Data quality checks on the raw postings: profiling, anomaly detection and cleaning reconciliation."""

from __future__ import annotations

from collections import defaultdict
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from tillcast.functions.dates import date_to_block
from tillcast.functions.evaluation import prevent_filter_pushdown
from tillcast.functions.numbers import finite_or_null, round_money, sum_or_zero
from tillcast.operators.catalog import category_group
from tillcast.operators.cleaning import line_revenue, merge_shops, with_sale_date
from tillcast.operators.joins import broadcast_if_small, flag_matches, union_by_name
from tillcast.rules import RetailRules
from tillcast.schemas import FEEDS, MONTH
from tillcast.sources.retail_data import RetailData


def profile_integers(df: DataFrame) -> DataFrame:
    """Compute the row count, null count and range of each integer column in a single pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_nulls"),
            F.min(name).cast("bigint").alias("min_value"),
            F.max(name).cast("bigint").alias("max_value"),
        )
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint")
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def profile_tables(data: RetailData) -> DataFrame:
    """Run ``profile_integers`` on the five source tables."""
    return union_by_name(
        profile_integers(data.table(feed.name)).select(
            lit(feed.name).alias("table_name"), "*"
        )
        for feed in FEEDS
    )


def reconcile_cleaning(data: RetailData) -> DataFrame:
    """Aggregate rows, units and revenue by month and outcome: the first cleaning rule a row fails, or ``kept``."""
    quantity = col("item_cnt_day")
    quantity_violation = (
        when(quantity.isNull(), "no_count")
        .when(quantity < 0, "return")
        .when(quantity >= data.rules.outlier_units, "outlier")
    )
    postings = flag_matches(
        merge_shops(data.sales, data.rules), data.shops, "shop_id", "known_shop"
    )
    item_totals = postings.groupBy(
        MONTH, "item_id", "known_shop", quantity_violation.alias("count_fault")
    ).agg(
        count("*").alias("n_rows"),
        F.sum(quantity).alias("units"),
        F.sum(line_revenue()).alias("sales"),
    )
    items = flag_matches(
        data.items, data.categories, "item_category_id", "known_category"
    ).select(
        "item_id",
        "known_category",
        category_group(data.rules).isNotNull().alias("has_group"),
    )
    other_violation = (
        when(col("known_category").isNull(), "unknown_item")
        .when(~col("known_category"), "unknown_category")
        .when(~col("has_group"), "no_group")
        .when(col(MONTH).isNull(), "no_month")
        .when(~col("known_shop"), "unknown_shop")
    )
    return (
        item_totals.join(broadcast_if_small(items), "item_id", "left")
        .groupBy(
            MONTH,
            coalesce("count_fault", other_violation, lit("kept")).alias("outcome"),
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum_or_zero("units").alias("units"),
            round_money(sum_or_zero("sales")).alias("sales"),
        )
    )


def audit_dates(sales: DataFrame, rules: RetailRules) -> DataFrame:
    """Count the rows per month index whose date string is missing, invalid or in a different month."""
    is_missing = coalesce("date_text", lit("")) == ""
    sale_month = date_to_block(col("sale_date"), rules.first_month)
    checks = {
        "n_missing": is_missing,
        "n_invalid": ~is_missing & col("sale_date").isNull(),
        "n_booked_late": sale_month < col(MONTH),
        "n_booked_early": sale_month > col(MONTH),
    }
    # Date strings repeat, so aggregate first to avoid parsing every row.
    date_counts = with_sale_date(sales.groupBy(MONTH, "date_text").count())
    return date_counts.groupBy(MONTH).agg(
        F.sum("count").alias("n_rows"),
        *(
            sum_or_zero(when(check, col("count"))).alias(name)
            for name, check in checks.items()
        ),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )


def find_duplicate_postings(sales: DataFrame, rules: RetailRules) -> DataFrame:
    """Find (date, merged shop, item) keys posted more than once. ``n_versions`` is 1 for exact duplicates."""
    keys = ["sale_date", "shop_id", "item_id"]
    postings = (
        with_sale_date(sales)
        .withColumn("sale_date", prevent_filter_pushdown(col("sale_date")))
        .dropna(subset=keys)
    )
    versions = postings.groupBy(
        *keys, MONTH, finite_or_null(col("item_price")), "item_cnt_day"
    ).agg(count("*").alias("n_rows"), F.min("row_no").alias("first_row_no"))
    grouped = merge_shops(versions.withColumn("source", col("shop_id")), rules).groupBy(
        *keys
    )
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_row_no").alias("first_row_no"),
        sum(
            F.max(flag.cast("bigint")) for flag in _source_flags(col("source"), rules)
        ).alias("n_source_shops"),
        count("*").alias("n_versions"),
    ).filter(col("n_rows") > 1)


def _source_flags(source_id: Column, rules: RetailRules) -> list[Column]:
    """One-hot encode whether an id is its shop's canonical id, its first alias, its second alias, and so on."""
    alias_ids = defaultdict(list)
    for alias_id, canonical_id in rules.shop_merges.items():
        alias_ids[canonical_id].append(alias_id)
    aliases_by_position = (
        [alias_id for alias_id in ids if alias_id is not None]
        for ids in zip_longest(*alias_ids.values())
    )
    return [
        ~source_id.isin(list(rules.shop_merges)),
        *(source_id.isin(ids) for ids in aliases_by_position),
    ]
