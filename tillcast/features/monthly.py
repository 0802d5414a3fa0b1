"""Feature table for monthly forecasts: one row per shop, item and month, with features from earlier months.

Pair, shop and item histories are each collected into a map column, bounded in size by the calendar. The maps are
joined at one row per pair and only then exploded by month, so the large output table is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    try_element_at,
    when,
)

from tillcast.features.splits import TRAIN, VALID
from tillcast.operators.cleaning import merge_shops
from tillcast.operators.joins import join_lookup, union_by_name
from tillcast.operators.rollups import add_up, aggregate_monthly_sales
from tillcast.schemas import MONTH
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize

SCORE = "score"
PAIR = ("shop_id", "item_id")

# Target number of monthly totals per task, since collecting them into maps uses sort-based aggregation.
SUMS_PER_TASK = 1_000_000


def build_monthly_features(
    data: RetailData, lags: Sequence[int] = (1, 2, 3, 12), valid_months: int = 3
) -> DataFrame:
    """Build one row per shop-item pair and month after its first clean sale, including months without sales.

    Rows extend to the month after the calendar ends, which forms the ``score`` split and has null ``units``. Forecast
    pairs with no sales history appear only in that month. The preceding ``valid_months`` months are used for
    validation, and earlier months for training.

    Features use only earlier months, and a month without sales counts as 0 units:

    - ``lag_<n>``: the pair's units ``n`` months earlier.
    - ``shop_lag_1`` and ``item_lag_1``: total units for the shop and for the item in the previous month.
    - ``months_since_sale``: months since the pair last had positive units; null if it never did.
    """
    if min(lags, default=1) < 1:
        raise ValueError("A lag must reach at least one month back")
    end = data.rules.calendar_months
    month = col(MONTH)
    in_range_data = data.replacing(
        sales_train=data.sales.filter(month.between(0, end - 1))
    )
    history = materialize(
        aggregate_monthly_sales(in_range_data, *PAIR).select(MONTH, *PAIR, "units")
    )
    n_partitions = max(
        history.sparkSession.sparkContext.defaultParallelism,
        math.ceil(history.count() / SUMS_PER_TASK),
    )
    pair_totals = union_by_name(
        [history, merge_shops(data.pairs, data.rules).select(*PAIR).dropna()]
    )
    pairs = _units_by_month(pair_totals.repartition(n_partitions, *PAIR), "own", *PAIR)
    # Join items first: that join may shuffle, and this order keeps the shop history maps out of the shuffle.
    item_totals = add_up(history.repartition(n_partitions, "item_id"), "item_id")
    for map_col, key, totals in (
        ("item", "item_id", item_totals),
        ("shop", "shop_id", add_up(history, "shop_id")),
    ):
        pairs = join_lookup(pairs, _units_by_month(totals, map_col, key), key, "left")

    def lagged_units(history_col: str, lag: int) -> Column:
        return coalesce(try_element_at(history_col, month - lag), lit(0))

    first_month = coalesce(array_min(map_keys("own")) + 1, lit(end))
    last_sale_month = array_max(
        map_keys(map_filter("own", lambda block, units: (block < month) & (units > 0)))
    )
    return pairs.withColumn(MONTH, explode(sequence(first_month, lit(end)))).select(
        MONTH,
        *PAIR,
        when(month == end, SCORE)
        .when(month >= end - valid_months, VALID)
        .otherwise(TRAIN)
        .alias("split"),
        when(month < end, lagged_units("own", 0)).alias("units"),
        *(lagged_units("own", lag).alias(f"lag_{lag}") for lag in lags),
        lagged_units("shop", 1).alias("shop_lag_1"),
        lagged_units("item", 1).alias("item_lag_1"),
        (month - last_sale_month).alias("months_since_sale"),
    )


def _units_by_month(totals: DataFrame, map_col: str, *keys: str) -> DataFrame:
    entry = when(col(MONTH).isNotNull(), struct(MONTH, "units"))
    return totals.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias(map_col)
    )
