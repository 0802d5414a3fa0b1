"""DataFrame and column expression helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``, by default tokenizing on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def aggregate_for_skew_join(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per key, for joining back to a DataFrame with skewed keys.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. Returning the key as
    an aggregate hides the existing partitioning from the optimizer, which forces a new shuffle.
    """
    return (
        df.groupBy(col(key).alias("_group"))
        .agg(F.min(key).alias(key), *agg_exprs)
        .drop("_group")
    )
