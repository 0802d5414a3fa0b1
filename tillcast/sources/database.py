"""A catalog database of typed Parquet tables with atomic multi-table commits."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Mapping
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillcast.schemas import PARTITION_COLUMNS
from tillcast.session import run_concurrently
from tillcast.sources import filesystem
from tillcast.sources.versioned import CommitLog

# Dropping a database deletes its location, so the location is an empty placeholder folder.
PLACEHOLDER = "_catalog"

# Spark's folder name for a null partition value.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

TableMetadata = dict[str, Any]


class Database:
    """A set of tables that can be queried as ``<name>.<table>``.

    The commit log in ``folder`` is the source of truth, and the catalog mirrors it with external tables.
    Opening a database syncs the catalog, so it works without a persistent metastore and recovers from a
    crash between a commit and its registration. The tables in ``PARTITION_COLUMNS`` are partitioned,
    which allows partition pruning on reads and overwriting individual partitions on writes.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str | None = None
    ) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A database name has only letters, digits and underscores: {name!r}"
            )
        self.spark = spark
        self.name = name
        self.log = CommitLog(spark, folder or self._default_folder())
        if self.log.entry:
            self._register(self.log.entry)

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def table(self, name: str) -> DataFrame:
        """Read a table and restore its original column order, since the catalog puts the partition column last."""
        df = self.spark.table(self._qualified(name))
        metadata = self.log.entry.get(name, {})
        return df.select(metadata["order"]) if "order" in metadata else df

    def rebuild(self, tables: Mapping[str, DataFrame]) -> None:
        """Drop and recreate the database with only these tables. The old data stays readable until they are written."""
        location = self._catalog_location()
        if location and filesystem.list_names(self.spark, location):
            raise ValueError(
                f"Dropping database {self.name} would delete the files in {location}"
            )
        self.log.commit(self._write(tables, PARTITION_COLUMNS))
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.name}` CASCADE")
        self._register(self.log.entry)

    def store(
        self,
        tables: Mapping[str, DataFrame],
        append: Mapping[str, DataFrame] | None = None,
        changed_partitions: Mapping[str, Collection[int | None]] | None = None,
    ) -> None:
        """Atomically create or replace ``tables`` and ``append`` to others. Inputs may derive from existing tables.

        Appended rows are written to a staging folder, and their files are moved into the table after the commit.
        ``changed_partitions`` may list, for any of ``tables``, the only partitions that differ from the stored data.
        Other partitions are then neither read nor written. An unpartitioned table is fully overwritten.
        """
        append = append or {}
        partitioned = {
            name
            for name, metadata in self.log.entry.items()
            if "partitions" in metadata
        }
        partial_overwrites = {
            name: set(values)
            for name, values in (changed_partitions or {}).items()
            if name in partitioned
        }
        filtered_tables = {
            name: self._within_partitions(name, tables[name], values)
            for name, values in partial_overwrites.items()
        }
        # Never add files to a table created outside this library; migrate it with a full rewrite instead.
        untracked_names = [
            name
            for name in append
            if name not in self.log.entry and self.has_table(name)
        ]
        migrated_tables = {
            name: self.table(name).unionByName(append[name]) for name in untracked_names
        }
        written = self._write_replacements(
            {**tables, **filtered_tables, **append, **migrated_tables}
        )
        for name, values in partial_overwrites.items():
            replaced = {
                NULL_PARTITION_VALUE if value is None else str(value)
                for value in values
            }
            unchanged = {
                partition: folder
                for partition, folder in self.log.entry[name]["partitions"].items()
                if partition not in replaced
            }
            written[name]["partitions"] = unchanged | written[name]["partitions"]
        for name in append.keys() & self.log.entry.keys():
            existing, staged = self.log.entry[name], written[name]
            pending_moves = {
                folder: _get_partition_folders(existing).get(partition, folder)
                for partition, folder in _get_partition_folders(staged).items()
            }
            partitions = (
                {"partitions": staged["partitions"] | existing["partitions"]}
                if "partitions" in existing
                else {}
            )
            written[name] = existing | partitions | {"arriving": pending_moves}
        self._commit(written)

    def _within_partitions(
        self, name: str, df: DataFrame, values: set[int | None]
    ) -> DataFrame:
        partition_column = df[self.log.entry[name]["partition_by"]]
        return df.filter(
            partition_column.isin(sorted(values - {None}))
            | (partition_column.isNull() & (None in values))
        )

    def _qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def _catalog_location(self) -> str | None:
        if not self.spark.catalog.databaseExists(self.name):
            return None
        return unquote(self.spark.catalog.getDatabase(self.name).locationUri)

    def _default_folder(self) -> str:
        location = self._catalog_location()
        if location is None:
            warehouse = self.spark.conf.get("spark.sql.warehouse.dir")
            is_default_warehouse = warehouse.startswith("file:") and warehouse.endswith(
                "/spark-warehouse"
            )
            if is_default_warehouse and not self.spark.sparkContext.master.startswith(
                "local"
            ):
                raise RuntimeError(
                    "Name a database folder, or a spark.sql.warehouse.dir, that all executors can reach"
                )
            return f"{warehouse}/{self.name}"
        parent, _, basename = location.rpartition("/")
        return parent if basename == PLACEHOLDER else f"{location}/_versions"

    def _write_replacements(
        self, tables: Mapping[str, DataFrame]
    ) -> dict[str, TableMetadata]:
        """Write tables with the partitioning of those they replace. The schemas must match."""
        partition_columns = dict(PARTITION_COLUMNS)
        for name in filter(self.has_table, tables):
            if (new_dtypes := tables[name].dtypes) != (
                old_dtypes := self.table(name).dtypes
            ):
                raise ValueError(
                    f"New rows for {name} have columns {new_dtypes}, not {old_dtypes}"
                )
            if name not in self.log.entry:
                if any(
                    column.isPartition
                    for column in self.spark.catalog.listColumns(self._qualified(name))
                ):
                    raise ValueError(
                        f"{name} was partitioned elsewhere and cannot be replaced in one step"
                    )
            partition_columns[name] = self.log.entry.get(name, {}).get("partition_by")
        return self._write(tables, partition_columns)

    def _write(
        self, tables: Mapping[str, DataFrame], partition_columns: Mapping[str, str]
    ) -> dict[str, TableMetadata]:
        writes = [
            partial(self._write_table, df, partition_columns.get(name))
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def _write_table(
        self, df: DataFrame, partition_column: str | None
    ) -> TableMetadata:
        metadata = {"columns": df.schema.toNullable().toDDL()}
        if partition_column is None:
            return metadata | {"folder": self.log.write(df)}
        partitions = self.log.write_partitions(df, partition_column)
        return metadata | {
            "order": df.columns,
            "partition_by": partition_column,
            "partitions": partitions,
        }

    def _commit(self, changed_tables: Mapping[str, TableMetadata]) -> None:
        self.log.commit(self.log.entry | changed_tables)
        self._register(changed_tables)

    def _register(self, tables: Mapping[str, TableMetadata]) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {self._literal(PLACEHOLDER)}"
        )
        for name, metadata in tables.items():
            self._move_in(metadata.get("arriving", {}))
            table = self._qualified(name)
            if "partitions" in metadata:
                self._register_partitions(name, metadata)
            elif self.has_table(name):
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION {self._literal(metadata['folder'])}"
                )
            else:
                location = self._literal(metadata["folder"])
                self.spark.sql(
                    f"CREATE TABLE {table} ({metadata['columns']}) USING parquet LOCATION {location}"
                )

    def _register_partitions(self, name: str, metadata: TableMetadata) -> None:
        """Recreate the catalog table, unless the checksum in its comment shows that its partitions are up to date."""
        table = self._qualified(name)
        partition_column = metadata["partition_by"]
        partition_specs = " ".join(
            f"PARTITION ({partition_column} = {partition.replace(NULL_PARTITION_VALUE, 'null')}) LOCATION {self._literal(folder)}"
            for partition, folder in metadata["partitions"].items()
        )
        checksum = hashlib.sha256(partition_specs.encode()).hexdigest()
        if self.has_table(name):
            catalog_table = self.spark.catalog.getTable(table)
            if catalog_table.description == checksum:
                return self.spark.catalog.refreshTable(table)
            # Dropping a managed table would delete its files, so leave it and let CREATE TABLE fail below.
            if catalog_table.tableType == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {table}")
        table_ddl = (
            f"({metadata['columns']}) USING parquet PARTITIONED BY ({partition_column})"
        )
        self.spark.sql(
            f"CREATE TABLE {table} {table_ddl} LOCATION {self._literal('data')}"
        )
        if partition_specs:
            self.spark.sql(f"ALTER TABLE {table} ADD {partition_specs}")
        self.spark.sql(f"COMMENT ON TABLE {table} IS '{checksum}'")

    def _move_in(self, pending_moves: Mapping[str, str]) -> None:
        """Move staged files into their table's folders. After a crash, this resumes with the remaining files."""
        for source, target in (
            (self.log.path(src), self.log.path(dst))
            for src, dst in pending_moves.items()
            if src != dst
        ):
            for name in filesystem.list_names(self.spark, source):
                if name.endswith(".parquet"):
                    filesystem.rename(
                        self.spark, f"{source}/{name}", f"{target}/{name}"
                    )

    def _literal(self, relative_path: str) -> str:
        escaped = self.log.path(relative_path).replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"


def _get_partition_folders(metadata: TableMetadata) -> dict[str, str]:
    """Map each partition value to its folder. An unpartitioned table is treated as a single partition."""
    return (
        metadata["partitions"] if "partitions" in metadata else {"": metadata["folder"]}
    )
