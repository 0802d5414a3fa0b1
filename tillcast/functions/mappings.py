"""Small static mappings implemented as column expressions to avoid a join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, expr, lit, nullif, when


def label_ids(column: str, labels: Mapping[str, Sequence[int]]) -> Column:
    """Map each id to the last label whose list contains it, or null if none does."""
    in_lists = {
        label: ", ".join(f"{id_value:d}" for id_value in ids)
        for label, ids in labels.items()
        if ids
    }
    matches = [
        when(expr(f"`{column}` IN ({ids})"), label) for label, ids in in_lists.items()
    ]
    return coalesce(*reversed(matches), lit(None).cast("string"))


def replace_ids(ids: Column, replacements: Mapping[int, int]) -> Column:
    """Remap ids in a single pass. Replacements are not applied transitively."""
    result = ids
    for old, new in replacements.items():
        result = when(ids == old, new).otherwise(result)
    return result


def position_in(value: Column, order: Sequence[str]) -> Column:
    """Return the 1-based position of ``value`` in ``order``, or null if it is not found."""
    return nullif(array_position(lit(list(order)), value), lit(0)).cast("int")
