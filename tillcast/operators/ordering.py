"""Row numbers, running totals, adjacent values and ordered arrays for groups of any size.

A window sorts each group in a single task. Here the rows are range-partitioned into slices instead, so a large
group spans many tasks, and only one summary row per group and slice goes through a group-wide window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillcast.operators.joins import broadcast_if_small
from tillcast.sources.scratch import materialize


@dataclass(frozen=True)
class Scan:
    """An exclusive scan: an ``aggregate`` of ``value`` over a group's preceding rows, or following rows if ``backwards``.

    ``merge`` combines the partial aggregates of two row ranges. Either is null if its range has no value.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(self, values: Column, by: Sequence[str], order: Sequence[str]) -> Column:
        # Spark takes quadratic time for an unbounded-following frame, so reverse the sort order instead.
        window = Window.partitionBy(*by).orderBy(
            *map(desc if self.backwards else asc, order)
        )
        return self.aggregate(values).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum of the preceding rows, or 0 if none has a value."""
    return Scan(
        value, F.sum, lambda left, right: coalesce(left + right, left, right, lit(0))
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum of the preceding rows. For ascending values, this is the previous non-null value."""
    return Scan(value, F.max, greatest)


def min_after(value: Column) -> Scan:
    """Build a scan for the minimum of the following rows. For ascending values, this is the next non-null value."""
    return Scan(value, F.min, least, backwards=True)


def with_scans(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add a column for each scan. ``order`` sorts ascending with nulls first and should be unique within a group."""
    sliced = _materialize_slices(rows.repartitionByRange(*by, *order))
    slice_keys = [*by, "_slice"]
    carry_in = dict.fromkeys(scans, lit(None))
    if len(sliced.inputFiles()) > 1:
        totals = sliced.groupBy(*slice_keys).agg(
            *(scan.aggregate(scan.value).alias(name) for name, scan in scans.items())
        )
        carry_exprs = (
            scan.over(col(name), by, ["_slice"]).alias(name)
            for name, scan in scans.items()
        )
        sliced = _join_slice_aggregates(
            sliced,
            totals.select(*slice_keys, struct(*carry_exprs).alias("_outside")),
            by,
        )
        carry_in = {name: col("_outside")[name] for name in scans}
    merged = (
        scan.merge(carry_in[name], scan.over(scan.value, slice_keys, order))
        for name, scan in scans.items()
    )
    return sliced.select(*rows.columns, *merged).toDF(*rows.columns, *scans)


def with_position(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the zero-based row number by ``order`` within each group, and ``group_size``."""
    return _with_group_position(_sort_and_number(rows, by, order), by, count("*"))


def collect_ordered_chunks(
    rows: DataFrame, value_column: str, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Collect each group's ordered values into arrays no longer than an Arrow batch.

    Each chunk has its ``values``, the ``position`` of its first value in the group, and the ``group_size``.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_start = np.arange(len(batch)) == 0
            for key in by:
                is_start[1:] |= (
                    np.diff(
                        batch[key].dictionary_encode(null_encoding="encode").indices
                    )
                    != 0
                )
            offsets = np.append(np.flatnonzero(is_start), len(batch))
            chunks = (
                batch.drop_columns(value_column)
                .take(offsets[:-1])
                .append_column("_length", pa.array(np.diff(offsets)))
            )
            yield chunks.append_column(
                "values", pa.ListArray.from_arrays(offsets, batch[value_column])
            )

    numbered = _sort_and_number(rows, by, order).select(*by, "_serial", value_column)
    template = numbered.select(
        *by,
        "_serial",
        col("_serial").alias("_length"),
        array(value_column).alias("values"),
    )
    return _with_group_position(
        numbered.mapInArrow(split_batches, template.schema.toNullable()),
        by,
        F.sum("_length"),
    ).drop("_length")


def with_running_total(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], weight_column: str
) -> DataFrame:
    """Add ``weight_before``, the total weight of the group's preceding rows, and ``group_weight``."""
    sliced = _materialize_slices(rows.repartitionByRange(*by, *order))
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight_before = (
        col("_earlier") + F.sum(weight_column).over(running_window) - col(weight_column)
    )
    joined = _join_slice_totals(sliced, by, F.sum(weight_column))
    return joined.select(
        *rows.columns,
        weight_before.alias("weight_before"),
        col("_total").alias("group_weight"),
    )


def _sort_and_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, then add ``_serial``, an id that is consecutive within each slice."""
    partitioned = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    return partitioned.withColumn("_serial", monotonically_increasing_id())


def _with_group_position(
    numbered: DataFrame, by: Sequence[str], size: Column
) -> DataFrame:
    """Replace ``_serial`` with ``position`` and ``group_size``."""
    joined = _join_slice_totals(
        _materialize_slices(numbered), by, size, _first=F.min("_serial")
    )
    columns = [name for name in numbered.columns if name != "_serial"]
    return joined.select(
        *columns,
        expr("_earlier + _serial - _first AS position"),
        col("_total").alias("group_size"),
    )


def _materialize_slices(partitioned: DataFrame) -> DataFrame:
    """Add the partition id as ``_slice`` and materialize, since sampled range boundaries can differ between reads."""
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _join_slice_totals(
    sliced: DataFrame, by: Sequence[str], size: Column, **extra_aggs: Column
) -> DataFrame:
    """Add ``_earlier``, the size of the group's preceding slices, and ``_total``, the size of the whole group."""
    group_window = Window.partitionBy(*by)
    if len(sliced.inputFiles()) == 1:
        # A single task wrote all rows, so any group fits in one task.
        windowed = {
            name: agg.over(group_window)
            for name, agg in {"_total": size, **extra_aggs}.items()
        }
        return sliced.withColumns({"_earlier": lit(0), **windowed})

    aggs = [agg.alias(name) for name, agg in {"_size": size, **extra_aggs}.items()]
    totals = sliced.groupBy(*by, "_slice").agg(*aggs)
    totals = totals.withColumns(
        {
            "_earlier": F.sum("_size").over(group_window.orderBy("_slice"))
            - col("_size"),
            "_total": F.sum("_size").over(group_window),
        }
    )
    return _join_slice_aggregates(sliced, totals, by)


def _join_slice_aggregates(
    sliced: DataFrame, totals: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to the aggregates of its group and slice."""
    key_aliases = {key: f"_of_{key}" for key in (*by, "_slice")}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return sliced.join(
        broadcast_if_small(materialize(totals).withColumnsRenamed(key_aliases)),
        join_condition,
    )
