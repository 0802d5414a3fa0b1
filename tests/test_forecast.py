import re
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tests.helpers import get_executed_plan, make_retail_data, collect_sorted_rows
from tillcast.models.forecast import MonthlyForecaster
from tillcast.operators.cleaning import reporting_shops
from tillcast.plans.modelling import publish_forecast
from tillcast.sources.retail_data import RetailData


def make_forecast_data(spark, sales, pairs):
    """Build a dataset with shops 1, 2 and 10 and items 0 to 39 from (month, shop, item, units) sales tuples."""
    return make_retail_data(
        spark,
        sales_train=[
            (n, None, month, shop, item, 1.0, units)
            for n, (month, shop, item, units) in enumerate(sales)
        ],
        sales_test=[(n, *pair) for n, pair in enumerate(pairs)],
        shops=[(shop, "shop") for shop in (1, 2, 10)],
        catalog_items=[(item, "item", 19) for item in range(40)],
        item_categories=[(19, "games")],
    )


def collect_forecast(month, data):
    forecast = MonthlyForecaster(data).forecast(month)
    return [
        row[1:]
        for row in collect_sorted_rows(
            forecast.select("pair_id", "basis", "forecast_units")
        )
    ]


def test_extrapolates_constant_sales_and_covers_every_pair(spark, tmp_path):
    sales = [
        (month, shop, item, 3 * item)
        for month, shop, item in product(range(6), (1, 10), (1, 2))
    ]
    data = make_forecast_data(
        spark, sales, [(1, 1), (11, 2), (10, 2), (1, 5), (2, 1), (1, 999), (None, None)]
    )
    forecast = publish_forecast(data, str(tmp_path), date(2013, 7, 1))
    assert set(collect_sorted_rows(forecast.select("date_block_num", "month_end"))) == {
        (6, date(2013, 7, 31))
    }
    assert [row.basis for row in sorted(forecast.collect())] == [
        *["pair"] * 3,
        "new_item",
        *["none"] * 3,
    ]
    csv_output = pd.concat(
        map(pd.read_csv, sorted(tmp_path.glob("forecast_csv/*.csv")))
    )
    assert csv_output.to_dict("list") == {
        "ID": list(range(7)),
        "item_cnt_month": [3, 6, 6, 0, 0, 0, 0],
    }


def test_applies_yearly_seasonality_and_ignores_out_of_range_month(spark):
    sales = [(month, 1, 1, 6 if month == 11 else 2) for month in range(23)] * 20
    assert collect_forecast(
        23, make_forecast_data(spark, [*sales, (90, 1, 1, 500)], [(1, 1)])
    ) == [("pair", 120)]


def test_default_month_comes_from_rules_and_history_includes_sparse_last_month(
    spark, tmp_path
):
    sales = [(month, 1, 1, 1) for month in range(21, 33)] * 100 + [(33, 2, 2, 1)]
    (row,) = publish_forecast(
        make_forecast_data(spark, sales, [(2, 2)]), str(tmp_path)
    ).collect()
    assert (row.date_block_num, row.basis) == (34, "pair") and row.forecast_units > 0


def test_closed_shop_forecast_is_near_zero(spark):
    sales = [(month, 1 if month < 5 else 2, 1, 100) for month in range(11)]
    (_, closed_shop_units), (_, open_shop_units) = collect_forecast(
        11, make_forecast_data(spark, sales, [(1, 1), (2, 1)])
    )
    assert (closed_shop_units, open_shop_units) == pytest.approx((0, 100), abs=0.1)


def test_item_launch_and_decay_follow_historical_lifecycle(spark):
    lifecycles = product(range(39), enumerate([64, 16, 4]))
    sales = [
        (item + age, 1, item, units)
        for item, (age, units) in lifecycles
        if item + age < 39
    ]
    forecast = collect_forecast(
        39, make_forecast_data(spark, sales, [(1, 39), (1, 38), (1, 37), (1, 36)])
    )
    assert [units for _, units in forecast] == pytest.approx([64, 16, 4, 0], rel=0.25)


def test_no_data_leakage_from_target_month_or_later(spark):
    sales = [
        (month, shop, item, month + item)
        for month, shop, item in product(range(15), (1, 2), (1, 2))
    ]
    future_sales = [(15, 1, 1, 600), (15, 10, 3, 50), (16, 2, 2, 9)]
    pairs = [(1, 1), (2, 3), (10, 2)]
    without_future, with_future = (
        MonthlyForecaster(make_forecast_data(spark, rows, pairs))
        for rows in (sales, sales + future_sales)
    )
    assert collect_sorted_rows(with_future.forecast(15)) == collect_sorted_rows(
        without_future.forecast(15)
    )


def test_backtest_counts_each_occurrence_of_duplicate_pairs(spark):
    sales = [(0, 1, 1, 4), (1, 1, 1, 4), (2, 1, 1, 10)]
    forecaster = MonthlyForecaster(
        make_forecast_data(spark, sales, [(1, 1), (1, 1), (2, 1), (None, None)])
    )
    backtest = forecaster.backtest(1, end_month=date(2013, 4, 1))
    assert collect_sorted_rows(backtest) == [
        pytest.approx((2, 4, 20, 8, 18**0.5, 18**0.5, 50**0.5))
    ]


def test_backtest_on_all_pairs_approximates_actual_total_and_beats_naive_baselines(
    spark, training_snapshot
):
    data = RetailData.from_snapshot(spark, training_snapshot)
    shop_ids = lit([row.shop_id for row in reporting_shops(data).collect()]).cast(
        "array<bigint>"
    )
    pairs = data.items.select(
        lit(0).alias("pair_id"), explode(shop_ids).alias("shop_id"), "item_id"
    )
    metrics = (
        MonthlyForecaster(data.replacing(sales_test=pairs)).backtest().toPandas().sum()
    )
    assert metrics.forecast_units == pytest.approx(metrics.actual_units, rel=0.15)
    assert metrics.forecast_rmse < min(metrics.last_month_rmse, metrics.zero_rmse)


def test_forecast_reflects_shop_assortment(spark):
    sales = [
        (month, (1, 2, 10)[item % 3], item, 5)
        for month, item in product(range(12), range(30))
    ]
    (_, stocked_units), (_, never_stocked_units) = collect_forecast(
        12, make_forecast_data(spark, sales, [(1, 0), (2, 0)])
    )
    assert (
        stocked_units > 4
        and stocked_units + 2 * never_stocked_units == pytest.approx(5)
    )


def test_backtest_joins_item_and_pair_histories_once_without_broadcast(spark):
    sales = [
        (month, 1, item, 2) for month in range(28, 34) for item in range(month - 27)
    ]
    forecaster = MonthlyForecaster(
        make_forecast_data(spark, sales, [(1, 0), (1, 4), (2, 5), (None, None)])
    )
    one_month_joins, three_month_joins = (
        re.findall(
            r"(\w+Join) \[[^]]*\bitem_id", get_executed_plan(forecaster.backtest(n))
        )
        for n in (1, 3)
    )
    assert one_month_joins == three_month_joins and set(three_month_joins) == {
        "SortMergeJoin"
    }
    expected_totals = [
        forecaster.forecast(month).agg(F.sum("forecast_units")).first()[0]
        for month in (31, 32, 33)
    ]
    assert [
        row[3] for row in collect_sorted_rows(forecaster.backtest())
    ] == pytest.approx(expected_totals)
