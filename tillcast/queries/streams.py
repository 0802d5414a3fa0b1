"""Streaming queries that replay the snapshot's history in batches, restarting the job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.demand import EncodedModel
from tillcast.operators.cleaning import ungrouped_clean_sales
from tillcast.plans.modelling import time_split_rows
from tillcast.sources.retail_data import RetailData, read_snapshot_table
from tillcast.sources.scratch import create_scratch_folder
from tillcast.streaming.aggregates import ItemEncodingStream, ShopRevenueStream
from tillcast.streaming.ingest import CleanSalesStream, SalesFileIngest
from tillcast.streaming.monitoring import ModelErrorStream
from tillcast.streaming.replay import replay_postings, replay_sales_files


def stream_sales_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the delivered sales files as they arrive and return load metrics per file."""
    job = SalesFileIngest(spark, *_create_stream_folders(spark))
    return replay_sales_files(job, read_snapshot_table(spark, sf_dir, "csv_lines"))


def stream_clean_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally build the cleaned daily sales table from the sales stream."""
    data = RetailData.from_snapshot(spark, sf_dir)
    return replay_postings(
        CleanSalesStream(spark, *_create_stream_folders(spark), data), data.sales
    )


def stream_net_sales_by_shop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate net revenue per month and shop from the sales stream."""
    data = RetailData.from_snapshot(spark, sf_dir)
    return replay_postings(
        ShopRevenueStream(spark, *_create_stream_folders(spark), data), data.sales
    )


def stream_item_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each item's target encoding from the sales stream."""
    data = RetailData.from_snapshot(spark, sf_dir)
    return replay_postings(
        ItemEncodingStream(spark, *_create_stream_folders(spark), data), data.sales
    )


def stream_model_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the saved model's monthly MSE on the sales stream, with features fitted on the training months."""
    data = RetailData.from_snapshot(spark, sf_dir)
    model = EncodedModel.from_weights(
        time_split_rows(ungrouped_clean_sales(data)), data.table("mlp_weights")
    )
    return replay_postings(
        ModelErrorStream(spark, *_create_stream_folders(spark), data, model), data.sales
    )


def _create_stream_folders(spark: SparkSession) -> tuple[str, str]:
    return (
        create_scratch_folder(spark, "inbox").path,
        create_scratch_folder(spark, "stream").path,
    )
