"""Streaming ingestion and cleaning of sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tillcast.functions.numbers import sum_or_zero
from tillcast.operators.cleaning import clean_sales
from tillcast.operators.joins import union_by_name
from tillcast.schemas import CLEAN_SALES_SCHEMA, SALES
from tillcast.sources.delivery import TEXT_OPTIONS, parse_feed_records, with_file_split
from tillcast.sources.retail_data import RetailData
from tillcast.streaming.base import BatchTable, StreamJob


class SalesFileIngest(StreamJob):
    """Parses incoming sales CSV files, appending typed records to ``sales`` and malformed lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str) -> None:
        super().__init__(spark, inbox, folder)
        sales_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in SALES.fields.items()
        )
        self.sales = BatchTable(
            spark, f"{folder}/sales", f"file_name string, {sales_ddl}"
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", "file_name string, malformed_line string"
        )

    def source(self) -> DataFrame:
        return with_file_split(self.reader().options(**TEXT_OPTIONS).text(self.inbox))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_feed_records(batch_df, SALES)
        self.sales.append(parsed_df.filter(col("malformed_line").isNull()), batch_id)
        self.quarantine.append(
            parsed_df.filter(col("malformed_line").isNotNull()), batch_id
        )

    def result(self) -> DataFrame:
        """Return ingestion metrics for each file."""
        is_valid = col("malformed_line").isNull()
        return (
            union_by_name([self.sales.read(), self.quarantine.read()])
            .groupBy("file_name")
            .agg(
                count_if(is_valid).alias("rows_stored"),
                count_if(~is_valid).alias("malformed"),
                count_if(is_valid & col("sale_date").isNull()).alias("no_date"),
                sum_or_zero("item_cnt_day").alias("units"),
            )
        )


class CleanSalesStream(StreamJob):
    """Cleans incoming sales postings using the catalog in ``data`` and appends them to ``clean_sales``."""

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, data: RetailData
    ) -> None:
        super().__init__(spark, inbox, folder)
        self._data = data
        self._clean = BatchTable(spark, f"{folder}/clean_sales", CLEAN_SALES_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._clean.append(
            clean_sales(self._data.replacing(sales_train=batch_df)), batch_id
        )

    def result(self) -> DataFrame:
        """Return all cleaned rows written so far."""
        return self._clean.read()
