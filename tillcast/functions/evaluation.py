"""Helpers to avoid repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive column that is both selected and filtered on so it is evaluated only once.

    Spark pushes a filter below a projection by inlining the column's expression, which evaluates it twice.
    Filters on a generator's output are not pushed down, and this one yields exactly one row with the same value.
    """
    return explode(array(value))
