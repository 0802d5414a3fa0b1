"""Publish Parquet and CSV outputs for dashboards, models and other downstream consumers.

Each output is written to a staging directory and renamed into place once complete, so a failed run leaves the
previous output readable. The previous output is then archived under ``_replaced/``; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources import filesystem

PUBLISHED_MARKER = "_PUBLISHED"

# Use headers, doubled quotes, ISO dates and no whitespace trimming so that any name round-trips unchanged.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# CSV files with multiline fields are not splittable, so cap the size of each file.
MAX_ROWS_PER_CSV_FILE = 1_000_000

# Higher compression levels gain little on repeated names and take longer than the CSV serialization itself.
FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and rename it to ``path`` if the block succeeds."""
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    if not filesystem.exists(
        spark, f"{path}/{PUBLISHED_MARKER}"
    ) and filesystem.list_names(spark, path):
        raise FileExistsError(
            f"{path} exists and is not an earlier output of this library"
        )

    publish_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    staging_path = f"{parent}/_staging/{publish_id}-{name}"
    yield staging_path
    filesystem.write_text(spark, f"{staging_path}/{PUBLISHED_MARKER}", publish_id)
    if filesystem.exists(spark, path):
        filesystem.rename(spark, path, f"{parent}/_replaced/{publish_id}-{name}")
    filesystem.rename(spark, staging_path, path)


def publish_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish rows as Parquet and read them back. Sort order is preserved across files ordered by name."""
    spark = rows.sparkSession
    with publishing(spark, path) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(path)


def publish_csv(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Publish rows as a directory of CSV files, each with a header. With ``gzip`` they are named ``*.csv.gz``."""
    with publishing(rows.sparkSession, path) as staging_path:
        writer = rows.write.options(
            **CSV_DIALECT, **FAST_GZIP, maxRecordsPerFile=MAX_ROWS_PER_CSV_FILE
        )
        writer.csv(staging_path, compression=compression)


def read_published_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False
) -> DataFrame:
    """Read the output of ``publish_csv``, failing on a header mismatch or a malformed row.

    Set ``multi_line`` if fields may contain newlines; each file is then read by a single task.
    """
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.csv(path, multiLine=multi_line, enforceSchema=False, mode="FAILFAST")
