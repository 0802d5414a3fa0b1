"""Table maintenance queries, each run against a scratch copy of the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.plans.appending import append_delivery
from tillcast.plans.incremental import (
    CategoryRollupStore,
    MonthlyBaseStore,
    NetSalesLedger,
)
from tillcast.plans.maintenance import (
    delete_with_cascade,
    purge_incomplete_sales,
    upsert_items,
)
from tillcast.queries.workspace import (
    copy_snapshot_to_database,
    delivery_folder,
    scratch_path,
)
from tillcast.rules import DEFAULT_RULES
from tillcast.schemas import CATEGORIES, FEEDS, ITEMS, SALES, SHOPS
from tillcast.sources.retail_data import RetailData


def purge_null_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete sales with a missing price or unit count and report deleted row counts per month."""
    return purge_incomplete_sales(copy_snapshot_to_database(spark, sf_dir, SALES))


def cascade_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cascade-delete the "other" categories and shops without an address, and list all deleted rows."""
    conditions = {
        CATEGORIES.name: col("item_category_id").isin(
            *DEFAULT_RULES.category_groups["other"]
        ),
        SHOPS.name: col("shop_id").isin(*DEFAULT_RULES.shops_without_address),
    }
    return delete_with_cascade(
        copy_snapshot_to_database(spark, sf_dir, *FEEDS), conditions
    )


def upsert_item_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the delivered items into the catalog and return the outcome for each item."""
    return upsert_items(
        copy_snapshot_to_database(spark, sf_dir, ITEMS),
        delivery_folder(spark, sf_dir, ITEMS),
    )


def append_delivery_to_database(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all five delivered feeds to the stored tables and count each feed's lines by outcome."""
    return append_delivery(
        copy_snapshot_to_database(spark, sf_dir, *FEEDS), delivery_folder(spark, sf_dir)
    )


def merge_delivery_into_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize net sales per month, shop and item, then merge in the delivered sales files."""
    ledger = NetSalesLedger(spark, scratch_path(spark, "ledger"))
    ledger.start_from(RetailData.from_snapshot(spark, sf_dir).sales)
    ledger.apply_delivery(delivery_folder(spark, sf_dir, SALES))
    return ledger.report()


def restate_category_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly category rollup before and after upserting the delivered items into the catalog."""
    data = RetailData.from_snapshot(spark, sf_dir)
    rollup_store = CategoryRollupStore(spark, scratch_path(spark, "category_rollup"))
    rollup_store.rebuild(data)
    return rollup_store.restate(
        data.replacing(catalog_items=upsert_item_catalog(spark, sf_dir).drop("outcome"))
    )


def backfill_monthly_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the monthly base table, rewrite its latest month and return monthly totals.

    The backfill is stopped after its first run and then resumed.
    """
    data = RetailData.from_snapshot(spark, sf_dir)
    store_path = scratch_path(spark, "monthly_base")
    MonthlyBaseStore(spark, store_path).backfill(data, max_runs=1)
    resumed_store = MonthlyBaseStore(spark, store_path)
    resumed_store.backfill(data)
    resumed_store.rewrite(data, resumed_store.complete_months[-1:])
    return resumed_store.summary()
