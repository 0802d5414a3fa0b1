"""SparkSession setup and execution helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 6

SESSION_SETTINGS = {
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by shop and month; the default of 128 groups would force sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Use a shuffled hash join if a lookup is too large to broadcast but has small partitions, to avoid sorting sales.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Postings compress to about ten bytes each, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # A job runs many short queries. These settings reduce per-query codegen and diagnostics overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. The tuning does not affect results."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unsorted_writes(spark: SparkSession, n_folders: int) -> Iterator[None]:
    """Temporarily enable concurrent file writers, so a task can write up to ``n_folders`` partitions without a sort."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_limit = spark.conf.get(key)
    # Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(key, max(int(previous_limit), n_folders + 1))
    try:
        yield
    finally:
        spark.conf.set(key, previous_limit)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows via Arrow, so its size is known and it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
