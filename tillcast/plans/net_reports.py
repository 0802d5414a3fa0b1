"""Publish the monthly net revenue reports from the stored database."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillcast.operators.joins import broadcast_if_small
from tillcast.operators.net_sales import (
    net_sales_lines,
    build_net_report,
    sum_net_sales,
    summarize_shop_sales,
)
from tillcast.plans.maintenance import purge_incomplete_sales
from tillcast.schemas import MONTH
from tillcast.session import run_concurrently
from tillcast.sources.database import Database
from tillcast.sources.outputs import publish_parquet
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize, scratch_scope


@scratch_scope()
def publish_net_reports(database: Database, output_folder: str) -> dict[str, DataFrame]:
    """Purge incomplete sales, then write the four sorted reports to ``<output_folder>/<report>``.

    A single scan counts incomplete sales and aggregates the complete ones by shop for the ``shop`` and ``total``
    reports. The ``shop_item`` and ``item`` reports share one finest-grain aggregation of the remaining sales.
    """
    data = RetailData(database.table)
    shop_summary = materialize(summarize_shop_sales(data.sales))
    purge_incomplete_sales(database, shop_summary)

    by_shop = shop_summary.filter("sales IS NOT NULL").select(MONTH, "shop_id", "sales")
    by_shop_item = materialize(
        sum_net_sales(net_sales_lines(data.sales), "shop_id", "item_id")
    )
    items = broadcast_if_small(data.items)
    reports = {
        "shop_item": build_net_report(data, "shop_item", by_shop_item, items),
        "shop": build_net_report(data, "shop", by_shop),
        "item": build_net_report(data, "item", by_shop_item, items),
        "total": build_net_report(data, "total", by_shop),
    }
    writes = [
        partial(publish_parquet, report, f"{output_folder}/{name}")
        for name, report in reports.items()
    ]
    return dict(zip(reports, run_concurrently(database.spark, writes), strict=True))
