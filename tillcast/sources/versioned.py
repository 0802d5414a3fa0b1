"""Versioned Parquet tables with atomic commits.

Parquet files are immutable, and Spark cannot safely overwrite a directory it is reading. Each change is
therefore written to a new directory and becomes visible once a numbered JSON commit file references it. A job
that stops before committing leaves the table unchanged. Unreferenced directories can be listed but are never
deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillcast.session import create_local_dataframe
from tillcast.sources import filesystem

WHOLE_TABLE_PARTITION = "all"
NULL_PARTITION = "null"


class CommitLog:
    """A log of numbered JSON commits in ``<folder>/_commits``. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        commit_files = filesystem.list_names(spark, self.path("_commits"))
        self.version = (
            int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        )
        self.entry: dict[str, Any] = {}
        if commit_files:
            self.entry = json.loads(
                filesystem.read_text(spark, self.path(f"_commits/{commit_files[-1]}"))
            )

    def path(self, relative_path: str) -> str:
        return f"{self.folder}/{relative_path}"

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write rows to a new directory and return its relative path for use in a commit entry."""
        relative_path = f"data/v{self.version + 1}-{uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(self.path(relative_path))
        return relative_path

    def write_partitions(self, rows: DataFrame, key: str) -> dict[str, str]:
        """Write rows partitioned by ``key`` and return a mapping of partition value strings to relative paths."""
        # Rebalance so that a small partition produces one file and a large one is split across tasks.
        folder = self.write(rows.hint("rebalance", key), [key])
        names = filesystem.list_names(self.spark, self.path(folder))
        return {
            name.removeprefix(f"{key}="): f"{folder}/{name}"
            for name in names
            if name.startswith(f"{key}=")
        }

    def superseded(self) -> list[str]:
        """List data directories unreferenced by the current commit, safe to delete once no job reads or writes."""
        referenced = set(_iter_nested_strings(self.entry))
        partially_referenced = {path.rpartition("/")[0] for path in referenced}

        def iter_unreferenced(parent: str) -> Iterator[str]:
            for name in filesystem.list_names(self.spark, self.path(parent)):
                if (folder := f"{parent}/{name}") in partially_referenced:
                    yield from iter_unreferenced(folder)
                elif folder not in referenced and not name.startswith("_"):
                    yield self.path(folder)

        return list(iter_unreferenced("data"))

    def commit(self, entry: dict[str, Any]) -> None:
        """Commit ``entry`` as the next version. Raises ``FileExistsError`` if another writer committed first."""
        pending_path = self.path(f"_pending/{uuid4().hex}.json")
        filesystem.write_text(self.spark, pending_path, json.dumps(entry))
        filesystem.rename(
            self.spark,
            pending_path,
            self.path(f"_commits/{self.version + 1:010d}.json"),
        )
        self.version += 1
        self.entry = entry


class VersionedTable:
    """A table whose partitions can be overwritten atomically, along with job progress metadata (``notes``).

    ``partition_by`` names a low-cardinality integer column, such as the month. An instance sees a snapshot of
    the table as of when it was opened, plus its own writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self.log = CommitLog(spark, folder)
        self._schema = schema
        self._empty = create_local_dataframe(spark, [], schema)
        self._partition_by = partition_by

    @property
    def exists(self) -> bool:
        return self.log.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self.log.entry.get("notes", {})

    @property
    def partitions(self) -> dict[str, str]:
        """Mapping of partition labels to their relative data paths."""
        return self.log.entry.get("partitions", {})

    def read(self, partitions: Iterable[int | None] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        requested_labels = self._labels(partitions)
        paths = [
            self.log.path(folder)
            for label, folder in self.partitions.items()
            if label in requested_labels
        ]
        return (
            self.log.spark.read.schema(self._schema).parquet(*paths)
            if paths
            else self._empty
        )

    def partitions_of(self, rows: DataFrame) -> list[int | None] | None:
        """Return the distinct partition values in ``rows``, or ``None`` (meaning all) for an unpartitioned table."""
        if self._partition_by is None:
            return None
        return [row[0] for row in rows.select(self._partition_by).distinct().collect()]

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[int | None] | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows`` and merge ``notes`` into the metadata."""
        replaced_labels = self._labels(partitions)
        retained = {
            label: folder
            for label, folder in self.partitions.items()
            if label not in replaced_labels
        }
        written = self._write(rows.to(self._empty.schema))
        if conflicting_labels := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"Rows fall in partitions that were not to be replaced: {conflicting_labels}"
            )
        self.log.commit({"partitions": retained | written, "notes": self.notes | notes})

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same keys. Only affected partitions are rewritten."""
        affected_partitions = self.partitions_of(rows)
        join_cond = [col(f"stored.{key}").eqNullSafe(col(f"new.{key}")) for key in keys]
        unchanged_df = (
            self.read(affected_partitions)
            .alias("stored")
            .join(rows.alias("new"), join_cond, "left_anti")
        )
        self.replace(unchanged_df.unionByName(rows), affected_partitions)

    def _labels(self, partitions: Iterable[int | None] | None) -> set[str]:
        if partitions is None:
            return set(self.partitions)
        return {NULL_PARTITION if value is None else str(value) for value in partitions}

    def _write(self, rows: DataFrame) -> dict[str, str]:
        if self._partition_by is None:
            return {WHOLE_TABLE_PARTITION: self.log.write(rows)}
        partition_label = coalesce(
            col(self._partition_by).cast("string"), lit(NULL_PARTITION)
        )
        return self.log.write_partitions(
            rows.withColumn("part", partition_label), "part"
        )


def _iter_nested_strings(node: Any) -> Iterator[str]:
    if isinstance(node, dict | list):
        for child in [*node, *node.values()] if isinstance(node, dict) else node:
            yield from _iter_nested_strings(child)
    elif isinstance(node, str):
        yield node
