"""Strict number parsing, null handling and rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

INTEGER_PATTERN = r"\A-?[0-9]++\z"
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, null for null. Uses two comparisons to allow Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. In Spark, NaN sorts above all numbers and propagates through sums."""
    return when(is_finite(value), value)


def parse_double(text: Column) -> Column:
    """Parse digits with an optional minus sign and decimal part. Return null for other formats or on overflow."""
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse like ``parse_double``, but round half away from zero without an intermediate float."""
    rounded = text.try_cast("decimal(20, 0)").try_cast(sql_type)
    value = when(text.contains("."), rounded).otherwise(text.try_cast(sql_type))
    return when(text.rlike(NUMBER_PATTERN), value)


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even."""
    return rint(value).try_cast("bigint")


def round_money(amount: Column) -> Column:
    """Round a monetary amount to two decimal places."""
    return F.round(amount, 2)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
