"""Target encoding: represent each id by the smoothed mean of its daily units (Micci-Barreca 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    try_divide,
    var_pop,
    when,
)

from tillcast.features.rows import ID_COLUMNS, TARGET, unpivot_ids
from tillcast.features.splits import is_training
from tillcast.operators.joins import join_lookup
from tillcast.schemas import MONTH
from tillcast.sources.scratch import materialize


@dataclass(frozen=True)
class Smoothing:
    """Parameters for weighting an id's mean against the prior (the global mean).

    Attributes:
        midpoint: Row count at which the id's mean and the prior have equal weight.
        softness: Sigmoid scale. Larger values make the weight grow more slowly with the row count.
        min_rows: Ids with fewer rows fall back to the prior.
    """

    midpoint: float = 1.0
    softness: float = 1.0
    min_rows: int = 2

    def blend(self, n_rows: Column, mean: Column, prior: Column) -> Column:
        weight = 1 / (1 + exp((self.midpoint - n_rows) / self.softness))
        return when(n_rows >= self.min_rows, prior + weight * (mean - prior)).otherwise(
            prior
        )


DEFAULT_SMOOTHING = Smoothing()


def with_encoding(
    totals: DataFrame, count_col: str, smoothing: Smoothing = DEFAULT_SMOOTHING
) -> DataFrame:
    """Replace ``units`` in materialized per-id totals with ``mean_units``, ``prior_units`` and ``encoding``."""
    prior = lit(
        totals.agg(try_divide(F.sum("units"), F.sum(count_col))).first()[0]
    ).cast("double")
    mean = try_divide("units", count_col)
    encoding = smoothing.blend(col(count_col), mean, prior)
    return totals.withColumns(
        {"mean_units": mean, "prior_units": prior, "encoding": encoding}
    ).drop("units")


def aggregate_training_totals(
    split_df: DataFrame, columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Compute the target's count, sum, min and max over training rows, for every id in either split."""
    masked_df = split_df.withColumn("units", when(is_training(), col(TARGET)))
    aggregations = {"n_train": count, "units": F.sum, "least": F.min, "greatest": F.max}
    grouped = unpivot_ids(masked_df, ["units"], columns).groupBy(
        "column_name", "id_value"
    )
    return grouped.agg(
        *(agg_func("units").alias(name) for name, agg_func in aggregations.items())
    )


def fit_encodings(
    split_df: DataFrame,
    columns: Sequence[str] = ID_COLUMNS,
    smoothing: Smoothing = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Return one row per id in either split, with an encoding fitted on its ``n_train`` training rows."""
    totals = aggregate_training_totals(split_df, columns).drop("least", "greatest")
    return with_encoding(materialize(totals), "n_train", smoothing)


def apply_encoding(
    df: DataFrame, encodings: DataFrame, column: str, prior: float | None
) -> DataFrame:
    """Add ``<column>_encoding`` and ``<column>_seen``. Null and unseen ids fall back to the prior."""
    encoding_col = f"{column}_encoding"
    fitted = encodings.filter((col("column_name") == column) & (col("n_train") > 0))
    lookup = fitted.select("id_value", "encoding", "n_train").toDF(
        column, encoding_col, "_n_train"
    )
    joined = join_lookup(df, lookup, column, "left", counts="_n_train").drop("_n_train")
    return joined.withColumns(
        {
            encoding_col: coalesce(encoding_col, lit(prior)),
            f"{column}_seen": col(encoding_col).isNotNull(),
        }
    )


def backtest_encodings(
    df: DataFrame, smoothing: Smoothing = DEFAULT_SMOOTHING
) -> DataFrame:
    """Compute the monthly MSE of the prior and the encodings, each fitted on earlier months only.

    The input is scanned once. Running totals per id avoid refitting, and the MSE of a constant
    prediction is derived from each group's count, mean and variance.
    """
    monthly_stats = materialize(
        unpivot_ids(df, [MONTH, TARGET])
        .groupBy("column_name", "id_value", MONTH)
        .agg(
            count("*").alias("n"),
            F.sum(TARGET).alias("units"),
            var_pop(TARGET).alias("variance"),
        )
    )
    window = (
        Window.partitionBy("column_name")
        .orderBy(MONTH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    priors = (
        monthly_stats.groupBy("column_name", MONTH)
        .agg(F.sum("n").alias("n"), F.sum("units").alias("units"))
        .select(
            "column_name",
            MONTH,
            (F.sum("units").over(window) / F.sum("n").over(window)).alias("prior"),
        )
        .dropna()
    )
    id_window = window.partitionBy("column_name", "id_value")
    running_totals = monthly_stats.withColumns(
        {
            "n_before": F.sum("n").over(id_window),
            "units_before": F.sum("units").over(id_window),
        }
    )
    prior = col("prior")
    encoding = smoothing.blend(
        col("n_before"), col("units_before") / col("n_before"), prior
    )

    def weighted_sum(column: str, value: Column | int) -> Column:
        return F.sum(when(col("column_name") == column, col("n") * value))

    def mse(column: str, prediction: Column) -> Column:
        bias = col("units") / col("n") - prediction
        return weighted_sum(column, col("variance") + bias * bias) / weighted_sum(
            column, 1
        )

    return (
        join_lookup(running_totals, priors, ["column_name", MONTH])
        .groupBy(MONTH)
        .agg(
            weighted_sum("shop_id", 1).alias("n_rows"),
            mse("shop_id", prior).alias("prior_mse"),
            mse("shop_id", encoding).alias("shop_mse"),
            mse("item_id", encoding).alias("item_mse"),
        )
    )
