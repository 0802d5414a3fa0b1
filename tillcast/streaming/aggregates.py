"""Streaming aggregations, updated incrementally as sales arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillcast.features.encoding import with_encoding
from tillcast.features.rows import TARGET, select_model_rows
from tillcast.functions.numbers import round_money
from tillcast.operators.cleaning import ungrouped_clean_sales
from tillcast.operators.joins import broadcast_if_small
from tillcast.operators.net_sales import net_sales_lines
from tillcast.schemas import MONTH
from tillcast.session import create_local_dataframe
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize
from tillcast.sources.versioned import CommitLog, VersionedTable
from tillcast.streaming.base import StreamJob


class ShopRevenueStream(StreamJob):
    """Maintains net revenue per month and shop in Spark's state store and upserts changed rows into ``report``.

    The rows are running totals, so upserting a replayed batch is idempotent.
    """

    KEYS = (MONTH, "shop_id")
    SCHEMA = "date_block_num int, shop_id bigint, shop_name string, n_rows bigint, sales double"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, data: RetailData
    ) -> None:
        super().__init__(spark, inbox, folder)
        self._data = data

    def source(self) -> DataFrame:
        net_df = net_sales_lines(super().source())
        return net_df.groupBy(*self.KEYS).agg(
            count("*").alias("n_rows"), round_money(F.sum("sales")).alias("sales")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = materialize(batch_df).join(
            broadcast_if_small(self._data.shops), "shop_id", "left"
        )
        self._report().upsert(enriched_df, self.KEYS)

    def result(self) -> DataFrame:
        """Return the stored revenue report."""
        return self._report().read()

    def _report(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/report", self.SCHEMA)


class ItemEncodingStream(StreamJob):
    """Appends the per-item count and target sum of each batch's model rows to ``item_totals``.

    A batch writes partial aggregates for its own items only. Once there are more than ``MAX_PARTS`` parts, they
    are compacted into one. Every batch changes the prior and therefore every encoding, so encodings are computed
    on read. The batch ID is committed with the totals so that a replayed batch can be detected and skipped.
    """

    SCHEMA = "item_id bigint, n_rows bigint, units bigint"
    MAX_PARTS = 64

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, data: RetailData
    ) -> None:
        super().__init__(spark, inbox, folder)
        self._data = data

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_log = self._log()
        if batch_id <= commit_log.entry.get("batch_id", -1):
            return
        model_df = select_model_rows(
            ungrouped_clean_sales(self._data.replacing(sales_train=batch_df))
        )
        batch_totals_df = model_df.groupBy("item_id").agg(
            count("*").alias("n_rows"), F.sum(TARGET).alias("units")
        )
        part_paths = [
            *commit_log.entry.get("parts", []),
            commit_log.write(batch_totals_df),
        ]
        if len(part_paths) > self.MAX_PARTS:
            part_paths = [commit_log.write(self._add_up(commit_log, part_paths))]
        commit_log.commit({"batch_id": batch_id, "parts": part_paths})

    def result(self) -> DataFrame:
        """Return the target encoding for each item."""
        commit_log = self._log()
        return with_encoding(
            materialize(self._add_up(commit_log, commit_log.entry.get("parts", []))),
            "n_rows",
        )

    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/item_totals")

    def _add_up(self, commit_log: CommitLog, part_paths: list[str]) -> DataFrame:
        if not part_paths:
            return create_local_dataframe(self.spark, [], self.SCHEMA)
        totals_df = self.spark.read.schema(self.SCHEMA).parquet(
            *map(commit_log.path, part_paths)
        )
        return totals_df.groupBy("item_id").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("units").alias("units")
        )
