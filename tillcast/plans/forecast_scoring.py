"""Score monthly forecast files from any model against actual sales, alongside two naive baselines.

Errors are averaged over all shop-item pairs, nearly all of which have neither sales nor a forecast. Those pairs
contribute no error, so they are counted in the denominator but never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillcast.functions.numbers import sum_or_zero
from tillcast.operators.cleaning import merge_shops, reporting_shops
from tillcast.operators.joins import flag_matches, join_lookup, union_by_name
from tillcast.operators.keys import flag_orphans, keep_matched
from tillcast.operators.rollups import aggregate_monthly_sales
from tillcast.schemas import MONTH
from tillcast.session import create_local_dataframe
from tillcast.sources.forecast_files import find_forecast_files, read_forecast_lines
from tillcast.sources.outputs import publish_parquet
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize, scratch_scope

PAIR = ["shop_id", "item_id"]
ALL, LISTED = "all", "listed"


@scratch_scope()
def evaluate_forecasts(
    folder: str, data: RetailData, output_folder: str, month: date | None = None
) -> DataFrame:
    """Write and return the ``forecast_scores`` of a folder's files, and write their ``rejected_lines``.

    ``month`` is the default for files with no month in their path. A month after the last sales month raises an error.
    """
    spark = data.sales.sparkSession
    files = find_forecast_files(spark, folder, data.rules, month)
    last_month = data.sales.agg(F.max(MONTH)).first()[0]
    if last_month is None or max(files) > last_month:
        raise ValueError(
            f"Month {max(files)} cannot be scored yet: the last month with sales is {last_month}"
        )
    lines = materialize(
        validate_forecast_lines(read_forecast_lines(spark, folder, files), data)
    )
    rejected = lines.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )
    publish_parquet(rejected, f"{output_folder}/rejected_lines")
    scores = score_forecasts(
        _aggregate_by_pair(lines.filter("reason IS NULL")), data, sorted(files)
    )
    return publish_parquet(scores, f"{output_folder}/forecast_scores")


def validate_forecast_lines(lines: DataFrame, data: RetailData) -> DataFrame:
    """Resolve each line's item id and canonical shop id, and add a rejection ``reason`` (null for valid lines)."""
    pair_lookup = data.pairs.select("pair_id", struct(*PAIR).alias("numbered"))
    resolved_ids = {
        key: when(col("by_id"), col("numbered")[key]).otherwise(col(key))
        for key in PAIR
    }
    lines = merge_shops(
        join_lookup(lines, pair_lookup, "pair_id", "left").withColumns(resolved_ids),
        data.rules,
    )
    lines = flag_matches(lines, reporting_shops(data), "shop_id", "has_shop")
    lines = flag_orphans(lines, data.items, "item_id", "lacks_item")
    reason = (
        when(col("malformed"), "malformed")
        .when(col("by_id") & isnull("numbered"), "unknown_pair_id")
        .when(~col("has_shop"), "unknown_shop_id")
        .when(isnull("item_id") | col("lacks_item"), "unknown_item_id")
        .when(isnull("forecast"), "no_finite_forecast")
    )
    return lines.withColumn("reason", reason).drop("numbered", "has_shop", "lacks_item")


def score_forecasts(
    forecasts: DataFrame, data: RetailData, months: Sequence[int]
) -> DataFrame:
    """Score a ``forecast`` per month, shop and item. Missing forecasts and sales are treated as 0.

    The result has one row per month and ``scope``: ``all`` pairs of a reporting shop and a catalogued item, and the
    subset ``listed`` for forecasting. Each row has the pair count, the number of pairs with a forecast, the actual
    and forecast units, and the mean squared errors of the forecast, a zero baseline and a previous-month baseline.
    """
    shops = reporting_shops(data)
    month = col(MONTH)
    previous_months = [month_num - 1 for month_num in months]
    requested_pairs = keep_matched(
        merge_shops(data.pairs, data.rules).select(*PAIR), shops, "shop_id"
    )
    listed = materialize(
        keep_matched(requested_pairs, data.items, "item_id")
        .distinct()
        .withColumn("is_listed", lit(True))
    )
    pair_counts = {ALL: shops.count() * data.items.count(), LISTED: listed.count()}
    scopes = [
        (month_num, *scope_count)
        for month_num in months
        for scope_count in pair_counts.items()
    ]
    scopes = create_local_dataframe(
        forecasts.sparkSession, scopes, f"{MONTH} int, scope string, n_pairs bigint"
    )

    scoring_data = data.replacing(
        sales_train=data.sales.filter(month.isin([*months, *previous_months]))
    )
    actuals = materialize(
        aggregate_monthly_sales(scoring_data, *PAIR).select(MONTH, *PAIR, "units")
    )
    lagged = (
        actuals.filter(month.isin(previous_months))
        .withColumn(MONTH, month + 1)
        .withColumnRenamed("units", "last_units")
    )
    per_pair = union_by_name(
        [forecasts, actuals.filter(month.isin(list(months))), lagged]
    ).groupBy(MONTH, *PAIR)
    aggs = [
        sum_or_zero(name).alias(name) for name in ("forecast", "units", "last_units")
    ]
    per_pair = join_lookup(
        per_pair.agg(count("forecast").alias("n_forecast"), *aggs), listed, PAIR, "left"
    )
    scope = explode(when(col("is_listed"), lit([ALL, LISTED])).otherwise(lit([ALL])))

    predictions = {
        "mse": col("forecast"),
        "zero_mse": 0,
        "last_month_mse": col("last_units"),
    }
    squared_errors = {
        name: sum_or_zero((col("units") - prediction) ** 2)
        for name, prediction in predictions.items()
    }
    return (
        union_by_name([per_pair.withColumn("scope", scope), scopes])
        .groupBy(MONTH, "scope")
        .agg(
            F.max("n_pairs").alias("n_pairs"),
            sum_or_zero("n_forecast").alias("n_forecast"),
            sum_or_zero("units").alias("actual_units"),
            sum_or_zero("forecast").alias("forecast_units"),
            *(
                try_divide(error, F.max("n_pairs")).alias(name)
                for name, error in squared_errors.items()
            ),
        )
        .orderBy(MONTH, "scope")
    )


def _aggregate_by_pair(valid_lines: DataFrame) -> DataFrame:
    """Sum forecasts per month and pair. Of lines keyed by ``pair_id``, take one with the lowest id, as ids may share a pair."""
    shop_item_forecast = sum_or_zero(when(~col("by_id"), col("forecast")))
    pair_id_forecast = F.min(when(col("by_id"), struct("pair_id", "forecast")))[
        "forecast"
    ]
    return valid_lines.groupBy(MONTH, *PAIR).agg(
        (shop_item_forecast + zeroifnull(pair_id_forecast)).alias("forecast")
    )
