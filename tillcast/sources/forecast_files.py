"""Read monthly forecast CSV files from any forecaster, using each file's path and header to interpret it.

Forecast units come from the column ``item_cnt_month``, ``forecast_units`` or ``forecast``. Each pair is identified by
``shop_id`` and ``item_id``, or else by ``ID``, its key in the table of pairs to forecast. Other columns are ignored.
The month is parsed from the path, as in ``2015-08.csv``, ``2015-08/north.csv`` or ``date_block_num=31/part-0.csv``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    get,
    isnull,
    lit,
    lower,
    nullifzero,
    size,
    transform,
    xxhash64,
)

from tillcast.functions.csv_fields import split_fields, unquote
from tillcast.functions.numbers import finite_or_null, parse_integer
from tillcast.operators.joins import broadcast_if_small, union_by_name
from tillcast.rules import RetailRules
from tillcast.schemas import MONTH
from tillcast.sources import filesystem
from tillcast.sources.delivery import number_lines, scan_lines
from tillcast.sources.scratch import materialize

# Output column -> accepted header names, in lowercase.
HEADER_ALIASES = {
    "pair_id": ("id", "pair_id"),
    "shop_id": ("shop_id",),
    "item_id": ("item_id",),
    "forecast": ("item_cnt_month", "forecast_units", "forecast"),
}
MONTH_PARTITION_PATTERN = re.compile(rf"(?:^|/){MONTH}=(-?\d+)/")
YEAR_MONTH_PATTERN = re.compile(r"(?<!\d)([12]\d{3})-(0[1-9]|1[0-2])(?=[./_]|$)")


def find_forecast_files(
    spark: SparkSession,
    folder: str,
    rules: RetailRules,
    default_month: date | None = None,
) -> dict[int, list[str]]:
    """Group forecast file paths by month number.

    A file with no month in its path falls back to ``default_month``. Raise ``ValueError`` if that is not set.
    """
    if not filesystem.exists(spark, folder) or not (
        names := filesystem.list_files(spark, folder)
    ):
        raise FileNotFoundError(f"{folder} has no forecast files")
    files_by_month = defaultdict(list)
    for name in names:
        if partition_match := MONTH_PARTITION_PATTERN.search(name):
            month_number = int(partition_match[1])
        elif year_month_match := YEAR_MONTH_PATTERN.search(name):
            month_number = rules.month_number(
                date(int(year_month_match[1]), int(year_month_match[2]), 1)
            )
        elif default_month:
            month_number = rules.month_number(default_month)
        else:
            raise ValueError(f"Name the month that {name} in {folder} forecasts")
        files_by_month[month_number].append(f"{folder}/{name}")
    return dict(files_by_month)


def read_forecast_lines(
    spark: SparkSession, folder: str, files_by_month: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Read each data line with its month, source position and ``HEADER_ALIASES`` columns. Unparseable values are null.

    ``by_id`` is true if the file identifies pairs by ``pair_id``. ``malformed`` is true if the line has invalid quoting
    or a different field count than the header. Raise ``ValueError`` if a header lacks a required column.
    """
    raw_lines = union_by_name(
        scan_lines(spark, paths).withColumn(MONTH, lit(month))
        for month, paths in files_by_month.items()
    )
    lines = number_lines(
        raw_lines.withColumn("file_id", xxhash64("path")), folder
    ).lines
    lines = lines.withColumn("fields", split_fields(col("line_text")))
    layouts = materialize(_parse_header_layouts(lines.filter("line_no = 1")))
    if (
        invalid_layout := layouts.filter(
            "forecast_at IS NULL OR by_id AND pair_id_at IS NULL"
        )
        .orderBy("file_name")
        .first()
    ):
        raise ValueError(
            f"{invalid_layout.file_name} needs a column item_cnt_month, and either ID or shop_id and item_id"
        )

    data_lines = lines.filter("line_no > 1 AND line_text <> ''")
    lines_with_layout = data_lines.join(
        broadcast_if_small(layouts.drop("file_name")), "file_id"
    )
    raw_fields = lines_with_layout.withColumns(
        {name: unquote(get("fields", f"{name}_at")) for name in HEADER_ALIASES}
    )
    return raw_fields.select(
        MONTH,
        "file_name",
        "line_no",
        "line_text",
        "by_id",
        (~array_size("fields").eqNullSafe(col("n_fields"))).alias("malformed"),
        *(
            parse_integer(col(name)).alias(name)
            for name in ("pair_id", "shop_id", "item_id")
        ),
        finite_or_null(col("forecast").try_cast("double")).alias("forecast"),
    )


def _parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Return each file's field count and the index of each ``HEADER_ALIASES`` column."""
    normalized = headers.withColumn(
        "names", transform("fields", lambda field: lower(unquote(field)))
    )

    def find_column_index(aliases: Sequence[str]) -> Column:
        return (
            coalesce(
                *(nullifzero(array_position("names", alias)) for alias in aliases)
            ).cast("int")
            - 1
        )

    indexes = [
        find_column_index(aliases).alias(f"{name}_at")
        for name, aliases in HEADER_ALIASES.items()
    ]
    layouts = normalized.select(
        "file_id", "file_name", size("names").alias("n_fields"), *indexes
    )
    return layouts.withColumn("by_id", isnull("shop_id_at") | isnull("item_id_at"))
