"""Stored monthly tables that are updated incrementally instead of being rebuilt.

Each update commits its rows atomically with its progress metadata, so an interrupted job can be rerun without
losing or duplicating data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tillcast.functions.evaluation import prevent_filter_pushdown
from tillcast.functions.numbers import round_money
from tillcast.operators.net_sales import net_sales_lines
from tillcast.operators.rollups import (
    MEASURES,
    add_up,
    aggregate_item_sales,
    booked_sales_lines,
    aggregate_monthly_sales,
    reported_items,
)
from tillcast.schemas import MONTH, SALES
from tillcast.session import create_local_dataframe
from tillcast.sources.delivery import (
    validate_delivery,
    parse_feed_records,
    find_files,
    extract_header_lines,
    parse_lines,
    scan_lines,
)
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize, scratch_scope
from tillcast.sources.versioned import VersionedTable


class NetSalesLedger:
    """Net revenue per month, shop and item, updated by ingesting each delivered sales file exactly once.

    Revenue is stored unrounded, so that rounding errors do not accumulate across deliveries.
    """

    KEYS = (MONTH, "shop_id", "item_id")
    SCHEMA = "date_block_num int, shop_id bigint, item_id bigint, sales double, n_earlier bigint, n_delivered bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.table = VersionedTable(spark, folder, self.SCHEMA, partition_by=MONTH)

    @property
    def applied_files(self) -> DataFrame:
        """The ``file_name`` of every ingested file, from a table that is committed with the report."""
        if folder := self.table.notes.get("applied_files"):
            return self._spark.read.parquet(self.table.log.path(folder))
        return self._file_names([])

    def start_from(self, sales: DataFrame) -> None:
        """Initialize the ledger from historical sales, unless it already exists."""
        if not self.table.exists:
            self.table.replace(
                self._add_up(self._entries(sales, n_earlier=1, n_delivered=0))
            )

    @scratch_scope()
    def apply_delivery(self, csv_folder: str) -> list[str]:
        """Ingest the folder's new sales files, identified by file name, and return their names.

        Only the new files are read, and only the affected month partitions are rewritten.
        """
        files = find_files(self._spark, csv_folder, SALES)
        validate_delivery(self._spark, csv_folder)
        new_names = sorted(
            row.file_name
            for row in self._file_names(files).subtract(self.applied_files).collect()
        )
        if not new_names:
            return new_names
        sales = self._parse(
            scan_lines(self._spark, [files[name] for name in new_names])
        )
        entries = materialize(
            self._add_up(self._entries(sales, n_earlier=0, n_delivered=1))
        )
        months = self.table.partitions_of(entries)
        merged = self._add_up(self.table.read(months).unionByName(entries))
        applied_path = self.table.log.write(
            self.applied_files.union(self._file_names(new_names)).hint("rebalance")
        )
        self.table.replace(merged, months, applied_files=applied_path)
        return new_names

    def report(self) -> DataFrame:
        return self.table.read().withColumn("sales", round_money(col("sales")))

    def _file_names(self, names: Iterable[str]) -> DataFrame:
        return create_local_dataframe(
            self._spark, [(name,) for name in names], "file_name string"
        )

    def _parse(self, lines: DataFrame) -> DataFrame:
        """Parse sales lines, numbering them to skip headers only if a header parses as a valid sale.

        Otherwise, headers are filtered out of the report like any other row without a price or count.
        """
        if not net_sales_lines(
            parse_lines(extract_header_lines(lines), SALES)
        ).isEmpty():
            return parse_feed_records(lines, SALES)
        sale = prevent_filter_pushdown(struct(*self.KEYS, "item_price", "item_cnt_day"))
        return parse_lines(lines, SALES).select(sale.alias("sale")).select("sale.*")

    def _entries(self, sales: DataFrame, **counts: int) -> DataFrame:
        return net_sales_lines(sales).select(
            *self.KEYS, "sales", *(lit(n).alias(name) for name, n in counts.items())
        )

    def _add_up(self, entries: DataFrame) -> DataFrame:
        totals = [
            F.sum(name).alias(name) for name in ("sales", "n_earlier", "n_delivered")
        ]
        return entries.groupBy(*self.KEYS).agg(*totals)


class MonthlyBaseStore:
    """Clean revenue and units per month, shop and item, backfilled and overwritten by month partition."""

    SCHEMA = (
        "date_block_num int, shop_id bigint, item_id bigint, sales double, units bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, folder, self.SCHEMA, partition_by=MONTH)

    @property
    def complete_months(self) -> list[int]:
        """Months that have been written, including those with no clean sales."""
        return self.table.notes.get("complete_months", [])

    def backfill(
        self, data: RetailData, months_per_run: int = 12, max_runs: int | None = None
    ) -> list[int]:
        """Write the missing months, oldest first, committing after each batch; return the months written."""
        source_months = {
            row[MONTH] for row in data.sales.select(MONTH).dropna().distinct().collect()
        }
        missing = sorted(source_months - set(self.complete_months))
        batches = [
            missing[start : start + months_per_run]
            for start in range(0, len(missing), months_per_run)
        ]
        for months in batches[:max_runs]:
            self.rewrite(data, months)
        return [month for months in batches[:max_runs] for month in months]

    def rewrite(self, data: RetailData, months: Sequence[int]) -> None:
        """Recompute and overwrite the given months, leaving the files of all other partitions untouched."""
        filtered = data.replacing(
            sales_train=data.sales.filter(col(MONTH).isin(list(months)))
        )
        completed = sorted({*self.complete_months, *months})
        self.table.replace(
            aggregate_monthly_sales(filtered, "shop_id", "item_id"),
            months,
            complete_months=completed,
        )

    def summary(self) -> DataFrame:
        """Return the stored row count, total revenue and total units per month."""
        totals = [F.sum(name).alias(name) for name in ("sales", "units")]
        return (
            self.table.read()
            .groupBy(MONTH)
            .agg(count("*").alias("n_base_rows"), *totals)
        )


class CategoryRollupStore:
    """Clean revenue and units per month and reporting group, restated when the catalog changes.

    The item-to-group mapping is stored with the rollup and used to detect reclassified items, so restating
    with the same catalog is idempotent.
    """

    SCHEMA = "date_block_num int, new_category string, sales double, units bigint, n_rows bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, folder, self.SCHEMA)

    def rebuild(self, data: RetailData) -> None:
        """Recompute the rollup from all sales."""
        groups_path = self.table.log.write(reported_items(data))
        self.table.replace(
            aggregate_item_sales(
                booked_sales_lines(data), self._read(groups_path), "new_category"
            ),
            item_groups=groups_path,
        )

    @scratch_scope()
    def restate(self, data: RetailData) -> DataFrame:
        """Reassign the sales of items whose group has changed, and return the old and new totals.

        ``data`` must have the new catalog, and the same sales and shops as the stored rollup. Rows that are left
        without sales are removed.
        """
        previous_rollup = self.table.read()
        groups_path = self.table.log.write(reported_items(data))
        old_groups = self._read(self.table.notes["item_groups"]).withColumnRenamed(
            "new_category", "old_category"
        )
        joined_groups = old_groups.join(self._read(groups_path), "item_id", "full")
        changed_items = materialize(
            joined_groups.filter(~col("old_category").eqNullSafe(col("new_category")))
        )

        changed_sales = aggregate_item_sales(
            booked_sales_lines(data), changed_items, "old_category", "new_category"
        )
        reversal = struct(
            col("old_category").alias("new_category"),
            *((-col(m)).alias(m) for m in MEASURES),
        )
        deltas = changed_sales.select(
            MONTH, inline(array(reversal, struct("new_category", *MEASURES)))
        )
        restated = add_up(
            previous_rollup.unionByName(deltas.dropna(subset="new_category")),
            "new_category",
        )
        self.table.replace(restated.filter(col("n_rows") > 0), item_groups=groups_path)

        join_keys = [MONTH, "new_category"]
        measure_cols = ["old_sales", "new_sales", "old_units", "new_units"]
        old_totals = previous_rollup.withColumnsRenamed(
            {"sales": "old_sales", "units": "old_units"}
        )
        new_totals = self.table.read().withColumnsRenamed(
            {"sales": "new_sales", "units": "new_units"}
        )
        return (
            old_totals.join(new_totals, join_keys, "full")
            .select(*join_keys, *measure_cols)
            .fillna(0, measure_cols)
        )

    def _read(self, relative_path: str) -> DataFrame:
        return self.table.log.spark.read.parquet(self.table.log.path(relative_path))
