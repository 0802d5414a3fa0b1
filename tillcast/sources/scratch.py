"""Scratch directories on the cluster's shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.filesystem import TemporaryFolder

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty directory under ``spark.checkpoint.dir``, removed on scope exit or else application exit."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), f"tillcast-{label}")
    scope = _scratch_scope.get()
    return scope.enter_context(folder) if scope else folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch directories created in a block or decorated job when it exits.

    Any DataFrame used after the block must be backed by outputs written outside these directories.
    """
    with ExitStack() as stack:
        stack.callback(_scratch_scope.reset, _scratch_scope.set(stack))
        yield


def materialize(rows: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Write rows to a scratch Parquet table and read them back, so they are computed only once.

    Unlike a cache, the table survives executor loss and truncates the lineage. Unlike a checkpoint, it has
    size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    path = f"{(folder or create_scratch_folder(spark, 'step')).path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
