"""Schema inference for CSV files without a declared schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    posexplode_outer,
    when,
    xxhash64,
)

from tillcast.functions.csv_fields import split_fields, unquote
from tillcast.functions.evaluation import prevent_filter_pushdown
from tillcast.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN, sum_or_zero
from tillcast.operators.joins import broadcast_if_small
from tillcast.sources.delivery import (
    extract_header_lines,
    number_lines,
    scan_lines,
    with_sequence_id,
)
from tillcast.sources.scratch import materialize

# Type widening order: each type can hold the values of those before it.
TYPES_BY_WIDTH = ("bigint", "double", "string")

# The source file and line number of each row in an inferred table.
LINEAGE_COLUMNS = ("_file_name", "_line_no")

# The join key includes ``n_fields``, so only lines with the same field count as the header affect inference.
FIELD_KEY_COLUMNS = ["feed", "n_fields", "index"]


@dataclass(frozen=True)
class InferredFeed:
    """A feed's original ``header``, its typed ``rows``, and the ``rejected`` lines with their ``reason``.

    ``rows`` has the ``LINEAGE_COLUMNS`` followed by the header's columns. Empty or duplicate column names are
    suffixed with their field number.
    """

    header: list[str]
    rows: DataFrame
    rejected: DataFrame


def infer_feed_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per feed and header field in a delivery, with the narrowest type that fits every value.

    To avoid materializing or numbering the data, types are counted over all lines and the header counts subtracted.
    """
    lines = scan_lines(spark, [folder])
    file_id = xxhash64("path")
    headers = materialize(extract_header_lines(lines).withColumn("file", file_id))
    total_counts = _count_field_types(lines.withColumn("file", file_id), "file").join(
        headers.select("file", "feed"), "file"
    )
    negated_header_counts = _count_field_types(headers, "feed").withColumn(
        "n", -col("n")
    )
    type_counts = (
        total_counts.drop("file")
        .unionByName(negated_header_counts)
        .groupBy(*FIELD_KEY_COLUMNS, "width")
        .agg(F.sum("n").alias("n"))
    )
    return _build_field_schemas(headers, type_counts.filter("n > 0"))


def read_inferred_feeds(spark: SparkSession, folder: str) -> dict[str, InferredFeed]:
    """Read every feed in a delivery, keyed by name, with the same column names and types as ``infer_feed_schemas``."""
    raw_lines = scan_lines(spark, [folder])
    return _read_feeds(raw_lines, extract_header_lines(raw_lines))


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a schema, using the header's names and inferred types. Malformed lines are dropped."""
    raw_lines = scan_lines(spark, [path])
    feeds = _read_feeds(
        raw_lines, extract_header_lines(raw_lines).withColumn("feed", lit(""))
    )
    return feeds[""].rows.drop(*LINEAGE_COLUMNS) if feeds else spark.range(0).select()


def _read_feeds(raw_lines: DataFrame, headers: DataFrame) -> dict[str, InferredFeed]:
    """Infer each feed's schema and parse its lines.

    A feed without a valid header has no columns, so all its lines are rejected. Each line is materialized with
    its feed name, so that Parquet predicate pushdown can skip the other feeds when one is read.
    """
    headers = materialize(headers)
    file_id = xxhash64("path").alias("file")
    feed_lookup = broadcast_if_small(
        headers.select(file_id, col("feed").alias("stored_feed"))
    )
    lines_with_feed = (
        with_sequence_id(raw_lines)
        .select("*", file_id)
        .join(feed_lookup, "file")
        .drop("file")
    )
    lines = number_lines(lines_with_feed).lines.withColumn("feed", col("stored_feed"))

    field_schemas = _build_field_schemas(
        headers, _count_field_types(lines.filter("line_no > 1"), "feed")
    )
    feed_schemas = headers.select("feed").distinct().join(field_schemas, "feed", "left")
    feeds = {}
    for feed, group in groupby(
        sorted(feed_schemas.collect()), lambda field: field.feed
    ):
        fields = [field for field in group if field.field_no]
        header = [field.column_name for field in fields]
        types = [field.inferred_type for field in fields]
        feeds[feed] = _read_feed(lines.filter(col("feed") == feed), header, types)
    return feeds


def _read_feed(
    lines: DataFrame, header: list[str], types: Sequence[str]
) -> InferredFeed:
    data_lines = lines.filter((col("line_no") > 1) & (col("line_text") != ""))
    tokenized = data_lines.withColumn(
        "fields", prevent_filter_pushdown(split_fields(col("line_text")))
    )
    is_well_formed = array_size("fields").eqNullSafe(len(header))
    values = [
        unquote(get("fields", index)).cast(sql_type)
        for index, sql_type in enumerate(types)
    ]
    valid_rows = (
        tokenized.filter(is_well_formed)
        .select("file_name", "line_no", *values)
        .toDF(*_deduplicate_column_names([*LINEAGE_COLUMNS, *header]))
    )
    reason = (
        when(col("fields").isNull(), "broken_quoting")
        .otherwise("wrong_field_count")
        .alias("reason")
    )
    return InferredFeed(
        header,
        valid_rows,
        tokenized.filter(~is_well_formed).select(
            "file_name", "line_no", reason, "line_text"
        ),
    )


def _deduplicate_column_names(names: list[str]) -> list[str]:
    name_counts = Counter(name.lower() for name in ["", *names])
    numbered = enumerate(names, start=1 - len(LINEAGE_COLUMNS))
    renamed = [
        f"{name}_{field_no}" if field_no > 0 and name_counts[name.lower()] > 1 else name
        for field_no, name in numbered
    ]
    return names if renamed == names else _deduplicate_column_names(renamed)


def _build_field_schemas(headers: DataFrame, type_counts: DataFrame) -> DataFrame:
    """Return each field's name, inferred type and value counts. Names come from the feed's first non-empty header."""
    non_empty_headers = headers.filter(col("line_text") != "")
    first_headers = non_empty_headers.groupBy("feed").agg(
        min_by("line_text", "file_name").alias("line_text")
    )
    header_fields = (
        _explode_fields(first_headers, "feed").dropna(subset="index").fillna("", "text")
    )
    is_empty = col("width").isNull()
    return (
        header_fields.join(type_counts, FIELD_KEY_COLUMNS, "left")
        .groupBy(
            "feed",
            (col("index") + 1).alias("field_no"),
            col("text").alias("column_name"),
        )
        .agg(
            coalesce(
                get(lit(list(TYPES_BY_WIDTH)), F.max("width")), lit("string")
            ).alias("inferred_type"),
            sum_or_zero(when(~is_empty, col("n"))).alias("n_values"),
            sum_or_zero(when(is_empty, col("n"))).alias("n_empty"),
        )
    )


def _count_field_types(lines: DataFrame, key: str) -> DataFrame:
    """Count values as ``n`` per key, field and ``width`` (an index into ``TYPES_BY_WIDTH``, null for empty values)."""
    text = col("text")
    width = (
        when(
            text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(),
            TYPES_BY_WIDTH.index("bigint"),
        )
        .when(text.rlike(NUMBER_PATTERN), TYPES_BY_WIDTH.index("double"))
        .when(text.isNotNull(), TYPES_BY_WIDTH.index("string"))
    )
    values = _explode_fields(lines.filter(col("line_text") != ""), key)
    return values.groupBy(key, "n_fields", "index", width.alias("width")).agg(
        count("*").alias("n")
    )


def _explode_fields(lines: DataFrame, key: str) -> DataFrame:
    tokenized = lines.select(key, split_fields(col("line_text")).alias("fields"))
    # Use ``posexplode_outer`` so that Spark does not infer a filter that would split every line a second time.
    fields = tokenized.select(
        key, array_size("fields").alias("n_fields"), posexplode_outer("fields")
    )
    return fields.select(
        key, "n_fields", col("pos").alias("index"), unquote(col("col")).alias("text")
    )
