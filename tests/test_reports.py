"""Check net sales reports, cleaning and rollups against manually calculated values."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import tiny_chain
from tests.helpers import (
    SPARK_EXCEPTIONS,
    get_executed_plan,
    make_retail_data,
    collect_sorted_rows,
    session_settings,
)
from tillcast.operators import net_sales
from tillcast.operators.audits import reconcile_cleaning
from tillcast.operators.cleaning import clean_sales
from tillcast.operators.rollups import GRAINS, monthly_base, monthly_rollup, shop_series
from tillcast.queries.cleaning import clean_daily_sales
from tillcast.queries.rollups import monthly_by_shop
from tillcast.rules import RetailRules

CLEAN_TOTALS = [
    (0, date(2013, 1, 31), pytest.approx(359.97), 6),
    (1, date(2013, 2, 28), 13980.0, 703),
    (31, date(2015, 8, 31), 11.0, 2),
    (33, date(2015, 10, 31), 90.0, 1),
]


def test_net_revenue_includes_returns_and_outliers(tiny):
    totals_df = net_sales.build_net_report(tiny, "total")
    assert collect_sorted_rows(totals_df) == [
        (0, 259.97),
        (1, 27980.0),
        (30, 10.0),
        (31, 11.0),
        (33, 90.0),
    ]


def test_cleaning_drops_returns_outliers_and_missing_counts_and_merges_shops(tiny):
    shop_id_by_row = dict(
        collect_sorted_rows(clean_sales(tiny).select("row_no", "shop_id"))
    )
    assert shop_id_by_row == {
        1: 10,
        2: 10,
        4: 10,
        5: 24,
        7: 55,
        8: 10,
        10: 34,
        11: 39,
        12: 39,
    }


def test_strict_cleaning_raises_on_invalid_date(spark):
    data = make_retail_data(
        spark,
        **tiny_chain.TABLES | {"sales_train": [(1, "30.02.2013", 1, 10, 1, 1.0, 1)]}
    )
    assert clean_sales(data).first().sale_date is None
    with pytest.raises(SPARK_EXCEPTIONS, match="30.02.2013"):
        clean_sales(data, strict_dates=True).collect()


def test_rollups_exclude_ungrouped_items_and_treat_null_price_as_zero(tiny):
    assert collect_sorted_rows(monthly_rollup(tiny, "total")) == CLEAN_TOTALS


@pytest.mark.parametrize("grain", GRAINS)
def test_rollup_from_monthly_base_matches_rollup_from_daily_rows(tiny, grain):
    from_daily_df = monthly_rollup(tiny, grain)
    from_base_df = monthly_rollup(tiny, grain, monthly_base(tiny))
    rounded_sales = F.round("sales", 2)
    assert (
        from_base_df.withColumn("sales", rounded_sales).collect()
        == from_daily_df.withColumn("sales", rounded_sales).collect()
    )


def test_shop_series_accepts_either_id_of_merged_shop(tiny):
    series = shop_series(tiny, 40).collect()
    assert [(row.shop_id, row.date_block_num, row.units) for row in series] == [
        (39, 31, 2),
        (39, 33, 1),
    ]
    assert shop_series(tiny, 39).collect() == series


def test_shop_series_pushes_down_filter_on_both_merged_ids(spark, small_snapshot):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "In(shop_id, [39,40])" in get_executed_plan(
            monthly_by_shop(spark, small_snapshot, shop_id=40)
        )


def test_rollup_applies_custom_retail_rules(tiny):
    rules = RetailRules(
        first_month=date(2020, 2, 1),
        outlier_units=3,
        category_groups={"all": range(100)},
        shop_merges={},
    )
    rollup_df = monthly_rollup(replace(tiny, rules=rules), "shop_category").filter(
        "date_block_num = 0"
    )
    assert collect_sorted_rows(
        rollup_df.select("month_end", "shop_id", "new_category", "units")
    ) == [
        (date(2020, 2, 29), 10, "all", 2),
        (date(2020, 2, 29), 11, "all", 1),
    ]


def test_reconciliation_reports_rule_that_removed_each_row(tiny):
    removed_df = reconcile_cleaning(tiny).filter("outcome != 'kept'")
    assert collect_sorted_rows(removed_df) == [
        (0, "return", 1, -1, -100.0),
        (1, "outlier", 1, 700, 14000.0),
        (30, "no_count", 1, 0, 0.0),
        (30, "no_group", 1, 1, 10.0),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_clean_sales_are_globally_sorted_across_files(spark, small_snapshot):
    files = sorted(clean_daily_sales(spark, small_snapshot).inputFiles())
    keys = [
        tuple(row)
        for file in files
        for row in spark.read.parquet(file).select("shop_id", "sale_date").collect()
    ]
    assert len(files) > 1
    assert keys == sorted(
        keys, key=lambda key: [(value is not None, value) for value in key]
    )
