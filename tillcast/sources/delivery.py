"""Read a delivery: a folder of CSV files, each with a header and one record per line.

A feed's files are either at the top level, named after the feed (``shops.csv``, ``sales_train_0007.csv.gz``), or
under any name in a subfolder ``<feed>/`` or ``feed=<feed>/``. A very large file may be delivered as a folder
``file_name=<name>/`` of part files, each with the header; they are treated as one file, ordered by path.
Names are case-insensitive, and line endings may be LF or CRLF.

A file is identified by its path relative to the feed's subfolder, so ``october/sales.csv`` and ``november/sales.csv``
are distinct. That name is used to order lines, label rejected records and detect already loaded files, so it must
be unique.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote as percent_decode

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    isnull,
    left,
    length,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    split_part,
    substring,
    try_url_decode,
    when,
    xxhash64,
)

from tillcast.functions.csv_fields import split_fields, unquote
from tillcast.functions.dates import parse_date
from tillcast.functions.numbers import parse_double, parse_integer, sum_or_zero
from tillcast.operators.joins import broadcast_if_small, union_by_name
from tillcast.schemas import FEEDS, MAX_NAME_LENGTH, Feed
from tillcast.session import create_local_dataframe
from tillcast.sources import filesystem
from tillcast.sources.scratch import materialize

logger = logging.getLogger(__name__)

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

SPLIT_KEYS = ("path", "split_start")

# The sequence number and extensions that follow the feed name in a file name.
FILE_SUFFIX_PATTERN = r"[-_]?[0-9]*\..*\z"
# Declared feeds accept any suffix without letters, so ``test_results.csv`` does not match ``test``.
DECLARED_FILE_SUFFIX_PATTERN = r"[\W\d_]*\.csv(?-i:\.gz|\.bz2)?"

# Spark's folder name for an empty partition value.
EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Marker and checksum files that writers and file managers create alongside data files.
MARKER_FILE_PATTERN = r"_SUCCESS|_PUBLISHED|\.DS_Store|\..*\.crc"

NO_FEED = "no_feed"
HIDDEN_NAME = "hidden_name"


@dataclass(frozen=True)
class DeliveredFeed:
    """A feed's parsed records and file manifest.

    Attributes:
        records: The records, as returned by ``read_feed``.
        files: Each file's ``feed``, ``file_name``, ``n_lines`` and ``digest``. The last two are the count and
            checksum of its data lines, and are independent of line endings and line order.
    """

    records: DataFrame
    files: DataFrame


@dataclass(frozen=True)
class NumberedLines:
    """The result of ``number_lines``.

    Attributes:
        lines: The input lines with their source file, line number and row number.
        splits: Each file split's ``feed``, ``file_name`` and aggregated metrics.
    """

    lines: DataFrame
    splits: DataFrame


def find_files(spark: SparkSession, folder: str, feed: Feed) -> dict[str, str]:
    """Map each of a feed's file names to its path. Raise ``ValueError`` on duplicate names."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    files = {}
    for relative_path in filesystem.list_files(spark, folder):
        entry, _, subpath = relative_path.partition("/")
        if not _belongs_to_feed(feed, entry):
            continue
        name = subpath if subpath and _is_feed_folder(feed, entry) else relative_path
        path = f"{folder}/{relative_path}"
        if multipart_match := re.match("(?s)(.*/file_name=([^/]+))/", relative_path):
            name = percent_decode(multipart_match[2].replace(EMPTY_PARTITION_VALUE, ""))
            path = f"{folder}/{multipart_match[1]}"
        if files.setdefault(name, path) != path:
            raise ValueError(
                f"Two files of {feed.name} are both named {name}: {files[name]} and {path}"
            )
    return files


def validate_delivery(
    spark: SparkSession, folder: str, required: Iterable[Feed] = ()
) -> DataFrame:
    """Log and return the files that loading skips. Raise ``FileNotFoundError`` if a ``required`` feed has no files.

    Each row has the path relative to ``folder`` as ``file_name``, and a ``reason`` of ``no_feed`` or ``hidden_name``.
    Marker files such as ``_SUCCESS`` are not listed.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    delivered_feeds, skipped_files = set(), {}
    for relative_path in filesystem.list_files(spark, folder, with_hidden=True):
        if re.fullmatch(MARKER_FILE_PATTERN, relative_path.rpartition("/")[2]):
            continue
        if filesystem.is_hidden(relative_path):
            skipped_files[relative_path] = HIDDEN_NAME
        elif feeds := {
            feed.name
            for feed in FEEDS
            if _belongs_to_feed(feed, relative_path.partition("/")[0])
        }:
            delivered_feeds |= feeds
        else:
            skipped_files[relative_path] = NO_FEED
    if skipped_files:
        logger.warning(
            "Not loaded from %s: %s",
            folder,
            ", ".join(f"{name} ({reason})" for name, reason in skipped_files.items()),
        )
    if missing := [feed.name for feed in required if feed.name not in delivered_feeds]:
        raise FileNotFoundError(f"{folder} has no files of {', '.join(missing)}")
    return create_local_dataframe(
        spark, skipped_files.items(), "file_name string, reason string"
    )


def scan_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read every line under ``paths``, along with its file path and split offset."""
    escaped_paths = [re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for path in paths]
    if not escaped_paths:
        return create_local_dataframe(
            spark, [], "path string, split_start bigint, line_text string"
        )
    return with_file_split(spark.read.options(**TEXT_OPTIONS).text(escaped_paths))


def with_file_split(text_df: DataFrame) -> DataFrame:
    """Project a batch or streaming text source to the output schema of ``scan_lines``."""
    line = col("value")
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``line_text`` with the feed's typed columns, parsing each row independently.

    Values that cannot be parsed as their type become null. A line with invalid quoting or the wrong field count
    gets nulls for all fields, and its raw text is kept in ``malformed_line``.
    """
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    tokenized = lines.withColumn("_fields", split_fields(col("line_text")))
    is_well_formed = array_size("_fields").eqNullSafe(len(feed.fields))
    raw_fields = tokenized.select(
        *passthrough_columns,
        when(~is_well_formed, col("line_text")).alias("malformed_line"),
        *(
            when(is_well_formed, unquote(get("_fields", index))).alias(name)
            for index, name in enumerate(feed.fields)
        ),
    )
    return raw_fields.withColumns(
        {
            name: _parse_as_type(col(name), sql_type)
            for name, sql_type in feed.fields.items()
        }
    )


def with_sequence_id(lines: DataFrame) -> DataFrame:
    """Record the scan order in ``_serial``, so that lines can still be numbered after a join."""
    return (
        lines
        if "_serial" in lines.columns
        else lines.withColumn("_serial", monotonically_increasing_id())
    )


def extract_header_lines(lines: DataFrame) -> DataFrame:
    """Return each scanned ``path`` with its ``feed``, ``file_name`` and first ``line_text``.

    ``lines`` must be unmodified scan output. This is far cheaper than ``number_lines``, which materializes every line.
    """
    first_split_lines = with_sequence_id(lines.filter(col("split_start") == 0))
    # On its own, ``min_by`` of a string makes Spark sort all these lines. With ``mode`` it buffers just one per file.
    headers = first_split_lines.groupBy(xxhash64("path")).agg(
        mode("path").alias("path"), min_by("line_text", "_serial").alias("line_text")
    )
    return headers.select("path", "line_text").withColumns(
        _source_file_columns(col("path"))
    )


def number_lines(
    lines: DataFrame,
    folder: str | None = None,
    files: DataFrame | None = None,
    **metrics: Column,
) -> NumberedLines:
    """Add the source file and position of each line.

    ``lines`` must be unfiltered, and unshuffled unless ``with_sequence_id`` was applied first.

    Adds ``feed``, ``file_name``, ``line_no``, which is 1 for headers, and ``row_no``, which numbers the non-header
    lines across all files. Files are read in parallel splits, and only the per-split counts are sorted. The
    ``metrics`` are summed in the same aggregation, excluding headers. If the scanned ``folder`` is given, file names
    are relative to it. If ``files`` is given, with one ``path`` row per scanned file, the lines are materialized
    with a hash of their path, which is much cheaper to write and to group by.
    """
    keyed = with_sequence_id(lines).withColumn("_split", xxhash64(*SPLIT_KEYS))
    staged = materialize(
        keyed if files is None else keyed.withColumn("path", xxhash64("path"))
    )
    splits = materialize(_compute_split_offsets(staged, folder, files, metrics))
    offset = col("_serial") - col("first_serial")
    numbered = staged.join(broadcast_if_small(splits), "_split").select(
        "feed",
        "file_name",
        when(offset >= 0, col("first_line_no") + offset).otherwise(1).alias("line_no"),
        when(offset >= 0, col("first_row_no") + offset).alias("row_no"),
        *(name for name in lines.columns if name not in (*SPLIT_KEYS, "_serial")),
    )
    return NumberedLines(numbered, splits)


def parse_feed_records(
    lines: DataFrame, feed: Feed, folder: str | None = None
) -> DataFrame:
    """Parse and number scanned lines, skipping headers and empty lines."""
    return _filter_data_lines(
        number_lines(_parse_with_empty_flag(lines, feed), folder).lines
    )


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed as one row per data line, with its source position and either typed values or ``malformed_line``."""
    return parse_feed_records(
        scan_lines(spark, find_files(spark, folder, feed).values()), feed, folder
    )


def read_delivered_feed(spark: SparkSession, folder: str, feed: Feed) -> DeliveredFeed:
    """Read a feed and build its file manifest, including empty files. One pass numbers and checksums the lines."""
    files = find_files(spark, folder, feed)
    line_hash = xxhash64(
        "malformed_line", *feed.fields, *(isnull(name) for name in feed.fields)
    )
    # Sum the 32-bit halves of the hash separately to avoid overflow. Unlike XOR, a sum does not cancel duplicate lines.
    line_metrics = {
        "n_lines": lit(1),
        "high": shiftright(line_hash, 32),
        "low": shiftright(shiftleft(line_hash, 32), 32),
    }
    metrics = {
        name: when(col("_empty"), 0).otherwise(metric)
        for name, metric in line_metrics.items()
    }
    numbered = number_lines(
        _parse_with_empty_flag(scan_lines(spark, files.values()), feed),
        folder,
        **metrics,
    )
    splits_and_files = union_by_name(
        [
            numbered.splits,
            create_local_dataframe(
                spark, [(name,) for name in files], "file_name string"
            ),
        ]
    )
    manifest = splits_and_files.groupBy(lit(feed.name).alias("feed"), "file_name").agg(
        sum_or_zero("n_lines").alias("n_lines"),
        xxhash64(*map(sum_or_zero, metrics)).alias("digest"),
    )
    return DeliveredFeed(_filter_data_lines(numbered.lines), manifest)


def _parse_with_empty_flag(lines: DataFrame, feed: Feed) -> DataFrame:
    return parse_lines(lines.withColumn("_empty", col("line_text") == ""), feed)


def _filter_data_lines(numbered: DataFrame) -> DataFrame:
    return numbered.filter((col("line_no") > 1) & ~col("_empty")).drop("_empty", "feed")


def _compute_split_offsets(
    staged: DataFrame,
    folder: str | None,
    files: DataFrame | None,
    metrics: dict[str, Column],
) -> DataFrame:
    """Compute the line number and row number of each split's first non-header line."""
    n_headers = (col("split_start") == 0).cast("int")
    splits = staged.groupBy("_split", *SPLIT_KEYS).agg(
        (F.min("_serial") + n_headers).alias("first_serial"),
        (count("*") - n_headers).alias("_length"),
        *(
            (F.sum(metric) - n_headers * min_by(metric, "_serial")).alias(name)
            for name, metric in metrics.items()
        ),
    )
    if files is not None:
        paths = files.select("path", xxhash64("path").alias("_file"))
        splits = splits.withColumnRenamed("path", "_file").join(paths, "_file")

    def count_preceding_lines(*partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(
            "file_name", "feed", *SPLIT_KEYS
        )
        return F.sum("_length").over(window) - col("_length")

    root = folder and filesystem.qualify_path(staged.sparkSession, folder)
    return splits.withColumns(_source_file_columns(col("path"), root)).select(
        "_split",
        "file_name",
        "feed",
        "first_serial",
        (count_preceding_lines("file_name", "feed") + 2).alias("first_line_no"),
        (count_preceding_lines() + 1).alias("first_row_no"),
        *metrics,
    )


def _source_file_columns(uri: Column, root: str | None = None) -> dict[str, Column]:
    """Derive ``file_name`` and ``feed`` from the URI of a delivered file or one of its part files."""

    def url_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    def extract_partition_value(key: str) -> Column:
        value = regexp_extract(path, f"(?s).*/{key}=([^/]+)/", 1)
        return when(value == EMPTY_PARTITION_VALUE, "").when(
            value != "", url_decode(value)
        )

    path = url_decode(uri)
    prefix_pattern = "(?s).*/"
    if root:
        depth = len(re.findall("[^/]+", root))
        feed_pattern = "|".join(feed.name for feed in FEEDS)
        prefix_pattern = f"(?i)(?:[^/]+/+){{{depth}}}(?:(?:feed=)?(?:{feed_pattern})/)?"
    name = coalesce(
        extract_partition_value("file_name"),
        regexp_replace(path, rf"\A{prefix_pattern}", ""),
    )
    folder = split_part(path, lit("/"), lit(-2))
    feed_from_folder = when(folder.isin([feed.name for feed in FEEDS]), folder)
    return {
        "file_name": name,
        "feed": coalesce(
            extract_partition_value("feed"),
            feed_from_folder,
            regexp_replace(name, FILE_SUFFIX_PATTERN, ""),
        ),
    }


def _belongs_to_feed(feed: Feed, entry: str) -> bool:
    return _is_feed_folder(feed, entry) or _is_feed_file(feed, entry)


def _is_feed_folder(feed: Feed, entry: str) -> bool:
    return entry.lower() in (feed.name, f"feed={feed.name}")


def _is_feed_file(feed: Feed, entry: str) -> bool:
    return any(
        re.fullmatch(stem + DECLARED_FILE_SUFFIX_PATTERN, entry, re.IGNORECASE)
        for stem in feed.file_stems
    )


def _parse_as_type(text: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return substring(text, 1, MAX_NAME_LENGTH)
    if sql_type == "date":
        return parse_date(text)
    if sql_type == "double":
        return parse_double(text)
    return parse_integer(text, sql_type)
