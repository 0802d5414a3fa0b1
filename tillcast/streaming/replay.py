"""Replay historical data through a streaming job to backfill it or validate it against the batch jobs.

The data is replayed in batches. The job is started for each batch and stops after it, so every batch after the
first also exercises a restart from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillcast.schemas import SALES
from tillcast.sources import filesystem
from tillcast.sources.delivery import find_files
from tillcast.sources.filesystem import TemporaryFolder
from tillcast.sources.line_archive import restore_delivery
from tillcast.streaming.base import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay_postings(
    job: StreamJob, df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay sales postings out of order to simulate late-arriving data and return the job's result."""
    with TemporaryFolder(job.spark, job.folder, "_replay") as staging:
        path = f"{staging.path}/waves"
        df.withColumn(
            "wave", pmod(xxhash64("row_no"), lit(num_batches))
        ).write.partitionBy("wave").parquet(path)
        partition_dirs = [
            name
            for name in filesystem.list_names(job.spark, path)
            if name.startswith("wave=")
        ]
        return _replay_files(
            job, [f"{path}/{name}" for name in partition_dirs], num_batches
        )


def replay_sales_files(
    job: StreamJob, archive_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the sales files from an archived delivery and return the job's result."""
    with TemporaryFolder(job.spark, job.folder, "_replay") as staging:
        delivery_dir = f"{staging.path}/delivery"
        restore_delivery(archive_df.filter(col("feed") == SALES.name), delivery_dir)
        return _replay_files(
            job, list(find_files(job.spark, delivery_dir, SALES).values()), num_batches
        )


def _replay_files(job: StreamJob, paths: Sequence[str], num_batches: int) -> DataFrame:
    for batch_index in range(min(num_batches, len(paths))):
        for path in paths[batch_index::num_batches]:
            filesystem.rename(job.spark, path, f"{job.inbox}/{path.rpartition('/')[2]}")
        job.catch_up()
    return job.result()
