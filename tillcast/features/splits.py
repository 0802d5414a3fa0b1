"""Random and time-based train/validation splits."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, lit, md5, when

from tillcast.features.rows import unpivot_ids
from tillcast.functions.numbers import sum_or_zero
from tillcast.schemas import MONTH

TRAIN, VALID = "train", "valid"
SEED = 123


def is_training() -> Column:
    return col("split") == TRAIN


def with_random_split(
    df: DataFrame, key: str = "row_no", valid_share: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column based on a hash of the seed and the row's key.

    The assignment is deterministic, so it is stable across repartitioning, retries and appended rows.
    """
    if not 0 <= valid_share < 1:
        raise ValueError(
            f"valid_share must be at least 0 and below 1, not {valid_share}"
        )
    key_hash = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    # The comparison is lexicographic, so only the first eight hex digits matter.
    threshold = f"{math.ceil(valid_share * 16**8):08x}"
    return df.withColumn("split", when(key_hash < threshold, VALID).otherwise(TRAIN))


def last_training_month(df: DataFrame, train_share: float = 0.9) -> int:
    """Return ``train_share`` times the maximum month number, rounded half to even."""
    return round(train_share * (df.agg(F.max(MONTH)).first()[0] or 0))


def with_time_split(df: DataFrame, threshold: int | None = None) -> DataFrame:
    """Add ``split``, assigning months through ``threshold`` (default: ``last_training_month``) to training."""
    if threshold is None:
        threshold = last_training_month(df)
    return df.withColumn("split", when(col(MONTH) <= threshold, TRAIN).otherwise(VALID))


def count_unseen_ids(split_df: DataFrame) -> DataFrame:
    """Count total rows and rows with a shop or item unseen in training, per month and split."""
    counts = (
        unpivot_ids(split_df, [MONTH, "split"])
        .groupBy("column_name", "id_value", MONTH, "split")
        .count()
    )
    seen_in_training = bool_or(is_training()).over(
        Window.partitionBy("column_name", "id_value")
    )
    is_shop = col("column_name") == "shop_id"
    is_unseen = ~col("trained")
    n_rows = col("count")
    return (
        counts.withColumn("trained", seen_in_training)
        .groupBy(MONTH, "split")
        .agg(
            F.sum(when(is_shop, n_rows)).alias("n_rows"),
            sum_or_zero(when(is_shop & is_unseen, n_rows)).alias("n_unseen_shop"),
            sum_or_zero(when(~is_shop & is_unseen, n_rows)).alias("n_unseen_item"),
        )
    )
