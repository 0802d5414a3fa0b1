"""Input rows for the demand models, which predict units per sales record rather than monthly totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillcast.functions.evaluation import prevent_filter_pushdown
from tillcast.schemas import MONTH

TARGET = "item_cnt_day"
ID_COLUMNS = ("shop_id", "item_id")


def select_model_rows(clean_sales: DataFrame) -> DataFrame:
    """Select the model columns, reducing the date to its calendar ``month``, and drop rows with nulls."""
    month = prevent_filter_pushdown(F.month("sale_date")).alias("month")
    return clean_sales.select("row_no", MONTH, *ID_COLUMNS, month, TARGET).dropna()


def unpivot_ids(
    df: DataFrame, keep_columns: Sequence[str], columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Unpivot the id columns to long format so they can all be aggregated with one scan and one shuffle."""
    return df.unpivot(list(keep_columns), list(columns), "column_name", "id_value")


def collapse_duplicate_rows(split_df: DataFrame) -> DataFrame:
    """Deduplicate rows by split, features and target, recording each group's size in ``n_rows``."""
    return split_df.groupBy("split", *ID_COLUMNS, "month", TARGET).agg(
        count("*").alias("n_rows")
    )


def aggregate_by_features(split_df: DataFrame) -> DataFrame:
    """Group by split and features, computing ``n_rows`` and the target's mean and ``variance``.

    These statistics are sufficient to compute the squared error of predictions made without dropout.
    """
    # Sums of integer values are exact, so the mean and variance do not depend on row order.
    units = col(TARGET).cast("double")
    n_rows, total = count("*"), F.sum(units)
    variance = (n_rows * F.sum(units * units) - total * total) / n_rows / n_rows
    aggregations = [
        (total / n_rows).alias(TARGET),
        variance.alias("variance"),
        n_rows.alias("n_rows"),
    ]
    return split_df.groupBy("split", *ID_COLUMNS, "month").agg(*aggregations)
