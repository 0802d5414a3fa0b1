"""Estimate the yearly seasonality of a monthly series with harmonic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    hypot,
    pi,
    sin,
    var_pop,
    when,
)

# Three distinct points on a circle are never collinear, so they determine the three coefficients.
MIN_CALENDAR_MONTHS = 3


def fit_yearly_wave(
    df: DataFrame, value_column: str, month_of_year: Column, by: Sequence[str]
) -> DataFrame:
    """Fit ``intercept + coef_x * sin + coef_y * cos`` of the calendar month by least squares, per group.

    With two regressors the solution has a closed form in the covariances, so a single aggregation is enough.
    """
    angle = 2 * pi() * month_of_year / 12
    x = sin(angle)
    y = cos(angle)
    v = col(value_column)
    var_x = var_pop(x)
    var_y = var_pop(y)
    cov_xy = covar_pop(x, y)
    cov_xv = covar_pop(x, v)
    cov_yv = covar_pop(y, v)

    n_distinct_months = bit_count(bit_or(F.pow(2, month_of_year).cast("int")))
    determinant = when(
        n_distinct_months >= MIN_CALENDAR_MONTHS, var_x * var_y - cov_xy * cov_xy
    )
    coef_x = (cov_xv * var_y - cov_yv * cov_xy) / determinant
    coef_y = (cov_yv * var_x - cov_xv * cov_xy) / determinant
    results = {
        "intercept": avg(v) - coef_x * avg(x) - coef_y * avg(y),
        "coef_x": coef_x,
        "coef_y": coef_y,
        "amplitude": hypot(coef_x, coef_y),
    }
    return df.groupBy(*by).agg(
        count("*").alias("n_months"),
        *(F.round(result, 4).alias(name) for name, result in results.items()),
    )
