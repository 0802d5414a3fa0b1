"""Forecast total monthly units for each shop-item pair.

The neural networks predict units on days with a sale. A monthly total also depends on whether a pair sells
at all, and most pairs have little or no history. The forecast therefore works top-down:

1. Forecast chain-wide units from the recent level and the calendar month's seasonality in earlier years.
2. Allocate them to items by recent share, adjusted for the historical decay of items of the same age. Items with
   no sales yet evenly split the share that launches usually take.
3. Allocate each item's units to shops by recent shop share, blended with the pair's own share by credibility
   weighting. The weight depends on how much more often than by chance an item sells in the same shop in
   consecutive months.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillcast.functions.dates import block_to_month_end
from tillcast.operators.cleaning import merge_shops
from tillcast.operators.joins import (
    broadcast_if_small,
    join_lookup,
    salted_join,
    union_by_name,
)
from tillcast.operators.rollups import add_up, aggregate_monthly_sales, reported_items
from tillcast.schemas import MONTH
from tillcast.session import run_concurrently
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize

PAIR = ["shop_id", "item_id"]


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for weighting sales history.

    Attributes:
        decay: The weight of a month relative to the one after it.
        shop_decay: The decay for a shop's share of the chain, which must react quickly to openings and closures.
        mature_age: The age, in months since first sale, from which items are assumed to decay at the same rate.
    """

    decay: float = 0.8
    shop_decay: float = 0.3
    mature_age: int = 12


DEFAULT_FORECAST = ForecastSettings()


class MonthlyForecaster:
    """Monthly forecaster for ``data.pairs``. Daily sales are read once, however many months are forecast."""

    def __init__(
        self, data: RetailData, settings: ForecastSettings = DEFAULT_FORECAST
    ) -> None:
        self._pairs = merge_shops(data.pairs, data.rules)
        self._catalog = reported_items(data).select("item_id")
        self._rules = data.rules
        self._settings = settings

        history = materialize(aggregate_monthly_sales(data, *PAIR).drop("sales"))
        tables = (
            add_up(history, "item_id").withColumn(
                "launch", F.min(MONTH).over(Window.partitionBy("item_id"))
            ),
            add_up(history, "shop_id"),
            history.join(
                broadcast_if_small(self._pairs.select(PAIR).distinct()),
                PAIR,
                "left_semi",
            ),
        )
        actions = [
            *(partial(materialize, table) for table in tables),
            self._catalog.count,
        ]
        self._items, self._shops, self._own, self._n_items = run_concurrently(
            history.sparkSession, actions
        )
        cohorts = self._items.groupBy("launch", MONTH).agg(
            F.sum("units"), F.sum("n_rows"), count("*")
        )
        repeats = _count_repeat_sales(history, self._items, self._shops)
        self._chain = _ChainHistory(
            *run_concurrently(history.sparkSession, [cohorts.collect, repeats.collect]),
            settings,
        )

    def forecast(self, month: int) -> DataFrame:
        """Return one row per pair with its ``forecast_units`` for month number ``month``, using all earlier months.

        ``basis`` identifies the history used: ``pair`` (the pair's own sales), ``shop_and_item`` (shop and item
        sales separately), ``new_item`` (shop sales and earlier launches) or ``none`` (the forecast is 0).
        """
        return self._forecasts([month])

    def backtest(
        self, n_months: int = 3, end_month: date | None = None, by_basis: bool = False
    ) -> DataFrame:
        """Evaluate forecasts for the ``n_months`` before ``end_month`` against last-month and zero baselines.

        ``end_month`` defaults to the end of the reporting calendar. ``by_basis`` returns one row per month and basis.
        """
        end = self._rules.month_number(end_month or self._rules.end_month)
        months = range(end - n_months, end)
        forecasts = self._forecasts(months).select(
            MONTH, *PAIR, "basis", "forecast_units"
        )
        history = self._own.filter(col(MONTH) < months.stop)
        lagged_sales = [
            history.select(
                (col(MONTH) + lag).alias(MONTH), *PAIR, col("units").alias(name)
            )
            for name, lag in (("actual", 0), ("previous", 1))
        ]
        # One aggregation aligns forecast, actual and previous units, and weights each pair by how often it is listed.
        grouped = (
            union_by_name([forecasts, *lagged_sales])
            .filter(col(MONTH).isin(*months))
            .groupBy(MONTH, *PAIR)
        )
        agg_exprs = [
            F.max(name).alias(name)
            for name in ("basis", "forecast_units", "actual", "previous")
        ]
        comparison = (
            grouped.agg(count("forecast_units").alias("n"), *agg_exprs)
            .filter("n > 0")
            .fillna(0)
        )

        def weighted_sum(value: Column) -> Column:
            return F.sum(col("n") * value)

        predictions = {
            "forecast": col("forecast_units"),
            "last_month": col("previous"),
            "zero": lit(0),
        }
        mse_by_model = {
            name: weighted_sum(F.pow(col("actual") - pred, 2)) / F.sum("n")
            for name, pred in predictions.items()
        }
        return comparison.groupBy([MONTH, "basis"] if by_basis else MONTH).agg(
            F.sum("n").alias("n_pairs"),
            weighted_sum(col("actual")).alias("actual_units"),
            weighted_sum(col("forecast_units")).alias("forecast_units"),
            *(sqrt(mse).alias(f"{name}_rmse") for name, mse in mse_by_model.items()),
        )

    def _forecasts(self, months: Sequence[int]) -> DataFrame:
        """Return ``forecast`` rows for several months, joining each history table only once."""
        item_sales, shop_sales, pair_sales = self._recent_sales(months)
        # Item and pair histories grow with the catalog and over time, so use merge joins to keep them off the driver.
        joined = salted_join(self._pairs, pair_sales.hint("merge"), PAIR, "left")
        joined = salted_join(joined, item_sales.hint("merge"), ["item_id"], "left")
        joined = join_lookup(joined, shop_sales, "shop_id", "left")
        estimates = [self._estimate(month, index) for index, month in enumerate(months)]
        return joined.select("pair_id", *PAIR, inline(array(*estimates))).select(
            "pair_id",
            *PAIR,
            MONTH,
            block_to_month_end(col(MONTH), self._rules.first_month).alias("month_end"),
            "basis",
            "forecast_units",
        )

    def _estimate(self, month: int, index: int) -> Column:
        """Build a pair's (month, basis, units) struct from element ``index`` of its recent sales arrays."""
        settings, chain = self._settings, self._chain
        item_units, item_postings, shop_postings, latest_postings, own_units = (
            col(name)[index]
            for name in (
                "item_units",
                "item_postings",
                "shop_postings",
                "latest_postings",
                "own_units",
            )
        )
        baseline_share = try_divide(
            shop_postings, lit(chain.recent_postings(month, settings.decay))
        )
        latest_share = try_divide(
            latest_postings, lit(chain.recent_postings(month, settings.shop_decay))
        )
        # Credibility grows with expected postings. Using actual postings would overweight random spikes.
        signal_to_noise = (
            item_postings * baseline_share * chain.affinity_variance(month)
        )
        credibility = signal_to_noise / (signal_to_noise + 1)
        actual_to_expected = try_divide(
            coalesce(own_units, lit(0.0)), item_units * baseline_share
        )
        affinity = coalesce(1 + credibility * (actual_to_expected - 1), lit(1.0))

        age = least(
            month - col("launch").cast("bigint"), lit(settings.mature_age)
        ).try_cast("int")
        new_item_units = chain.launch_units(month) / max(
            self._n_items - chain.items_launched_before(month), 1
        )
        item_forecast = coalesce(
            item_units * get(lit(chain.carry_over(month)), age), lit(new_item_units)
        )
        units = when(col("listed"), item_forecast * latest_share * affinity)
        basis = (
            when(units.isNull(), "none")
            .when(item_units.isNull(), "new_item")
            .when(own_units.isNull(), "shop_and_item")
            .otherwise("pair")
        )
        rounded = F.round(coalesce(units, lit(0.0)), 6)
        return struct(
            lit(month).alias(MONTH),
            basis.alias("basis"),
            rounded.alias("forecast_units"),
        )

    def _recent_sales(
        self, months: Sequence[int]
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return exponentially weighted sales per catalog item, per shop and per forecast pair.

        Each measure is an array with one element per entry in ``months``, null if there are no earlier sales.
        """
        sale_month = col(MONTH).cast("bigint")

        def decayed_sums(
            measure: str, name: str, decay: float = self._settings.decay
        ) -> Column:
            terms = (
                when(
                    sale_month < month,
                    col(measure) * F.pow(decay, month - 1 - sale_month),
                )
                for month in months
            )
            return array(*map(F.sum, terms)).alias(name)

        by_item = self._items.groupBy("item_id", "launch")
        item_sales = by_item.agg(
            decayed_sums("units", "item_units"), decayed_sums("n_rows", "item_postings")
        )
        latest_postings = decayed_sums(
            "n_rows", "latest_postings", self._settings.shop_decay
        )
        return (
            self._catalog.withColumn("listed", lit(True)).join(
                item_sales.hint("merge"), "item_id", "left"
            ),
            self._shops.groupBy("shop_id").agg(
                decayed_sums("n_rows", "shop_postings"), latest_postings
            ),
            self._own.groupBy(PAIR).agg(decayed_sums("units", "own_units")),
        )


def _count_repeat_sales(
    pairs: DataFrame, items: DataFrame, shops: DataFrame
) -> DataFrame:
    """Return monthly repeat counts and the totals needed to estimate how many would occur by chance.

    A repeat is a posting in the same shop as a randomly chosen posting of its item from the previous month.
    """

    def with_previous_month(monthly_df: DataFrame, *keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(col(MONTH).cast("bigint"))
            .rangeBetween(-1, -1)
        )
        return monthly_df.select(
            MONTH, *keys, "n_rows", F.sum("n_rows").over(window).alias("n_before")
        ).dropna()

    cooccurrences = F.sum(col("n_rows").cast("double") * col("n_before"))
    same_shop = (
        with_previous_month(pairs, *PAIR)
        .groupBy(MONTH, "item_id")
        .agg(cooccurrences.alias("same"))
    )
    item_counts = (
        with_previous_month(items, "item_id")
        .join(same_shop, [MONTH, "item_id"], "left")
        .fillna(0, "same")
    )
    observed = item_counts.groupBy(MONTH).agg(
        expr("sum(same / n_before) AS repeats"), F.sum("n_rows").alias("n_rows")
    )
    return observed.join(
        with_previous_month(shops, "shop_id")
        .groupBy(MONTH)
        .agg(cooccurrences.alias("by_shop")),
        MONTH,
    )


class _ChainHistory:
    """Chain-wide sales by launch cohort and month. Size is bounded by the square of the number of months."""

    def __init__(
        self, cohorts: Sequence[Row], repeats: Sequence[Row], settings: ForecastSettings
    ) -> None:
        self._settings = settings
        self._months = np.unique([row[MONTH] for row in cohorts])
        self._units = np.zeros((len(self._months), len(self._months)))
        self._postings, self._launches = np.zeros((2, len(self._months)))
        for launch, month, units, postings, n_items in cohorts:
            cohort_idx, month_idx = self._months.searchsorted([launch, month])
            self._units[cohort_idx, month_idx] = units
            self._postings[month_idx] += postings
            self._launches[month_idx] += n_items * (launch == month)
        self._repeats, self._chance_repeats = np.zeros((2, len(self._months)))
        for row in repeats:
            month_idx = self._months.searchsorted(row[MONTH])
            self._repeats[month_idx] = row.repeats
            self._chance_repeats[month_idx] = (
                row.n_rows
                * row.by_shop
                / self._postings[month_idx - 1 : month_idx + 1].prod()
            )
        self._totals = self._units.sum(axis=0)
        # Postings before the calendar starts count towards item and shop history, but not level or seasonality.
        self._on_calendar = self._months >= 0

    def recent_postings(self, month: int, decay: float) -> float:
        return float(self._postings @ self._weights(month, decay))

    def affinity_variance(self, month: int) -> float:
        """Estimate how item affinity varies across shops (Bühlmann's variance of the hypothetical means)."""
        weights = self._weights(month)
        return max(
            _safe_divide(self._repeats @ weights, self._chance_repeats @ weights, 1.0)
            - 1,
            0.0,
        )

    def items_launched_before(self, month: int) -> int:
        return int(self._launches[self._months < month].sum())

    def launch_units(self, month: int) -> float:
        """Estimate units for items first sold in ``month``. The chain's initial assortment is not a launch."""
        weights = self._weights(month) * (self._on_calendar.cumsum() > 1)
        return self._expected_units(month) * _safe_divide(
            self._units.diagonal() @ weights, self._totals @ weights, 0.0
        )

    def carry_over(self, month: int) -> list[float]:
        """Return expected units in ``month`` per weighted unit sold earlier, for ages 0 through ``mature_age``."""
        mature_age = self._settings.mature_age
        actual, baseline = np.zeros((2, mature_age + 1))
        for month_idx in np.flatnonzero(self._months < month):
            recent_units = self._units[:month_idx] @ self._weights(
                self._months[month_idx]
            )
            ages = np.minimum(
                self._months[month_idx] - self._months[:month_idx], mature_age
            )
            if self._on_calendar[:month_idx].any():
                np.add.at(actual, ages, self._units[:month_idx, month_idx])
                np.add.at(
                    baseline,
                    ages,
                    recent_units
                    * _safe_divide(self._totals[month_idx], recent_units.sum(), 0.0),
                )
        growth = _safe_divide(
            self._expected_units(month), self._totals @ self._weights(month), 0.0
        )
        return [growth * _safe_divide(*units, 1.0) for units in zip(actual, baseline)]

    def _expected_units(self, month: int) -> float:
        prior_year_indices = np.flatnonzero(
            (self._months < month) & ((month - self._months) % 12 == 0)
        )
        valid_indices = [
            i
            for i in prior_year_indices
            if self._on_calendar[i] and self._on_calendar[:i].any()
        ]
        seasonal_factor = _safe_divide(
            self._totals[valid_indices].sum(),
            sum(self._level(self._months[i]) for i in valid_indices),
            1.0,
        )
        return self._level(month) * seasonal_factor

    def _level(self, month: int) -> float:
        """Return weighted mean monthly units, excluding the same calendar month so seasonality is not counted twice."""
        weights = (
            self._weights(month)
            * self._on_calendar
            * ((month - self._months) % 12 != 0)
        )
        return _safe_divide(self._totals @ weights, weights.sum(), 0.0)

    def _weights(self, month: int, decay: float | None = None) -> np.ndarray:
        age = month - 1 - self._months
        return (self._settings.decay if decay is None else decay) ** np.maximum(
            age, 0
        ) * (age >= 0)


def _safe_divide(numerator: float, denominator: float, default: float) -> float:
    return float(numerator / denominator) if denominator else default
