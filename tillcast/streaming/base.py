"""Shared building blocks for streaming jobs: a file source, checkpointing and idempotent sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tillcast.schemas import SALES, SNAPSHOT_SCHEMAS
from tillcast.sources import filesystem
from tillcast.sources.outputs import publishing
from tillcast.sources.scratch import scratch_scope

# Cap the micro-batch size when processing a backlog after extended downtime.
MAX_BYTES_PER_BATCH = 256 * 2**30


class StreamJob(ABC):
    """Base class for jobs that stream files from ``inbox`` and store their checkpoint and outputs in ``folder``.

    On restart, Spark can replay the last micro-batch with the same batch ID, so ``process`` must be
    idempotent. No watermarks are used: a late-arriving sale always updates the month it belongs to.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, inbox: str, folder: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    def source(self) -> DataFrame:
        """Return the input stream, which defaults to Parquet files of raw sales postings."""
        return self.reader().schema(SNAPSHOT_SCHEMAS[SALES.name]).parquet(self.inbox)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the outputs with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the outputs. Can be called while the job is running."""

    def reader(self) -> DataStreamReader:
        # Raise maxFileAge: by default Spark ignores files more than a week older than the newest it has seen.
        return self.spark.readStream.options(
            recursiveFileLookup="true",
            maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
            maxFileAge="36500d",
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"5 minutes"``) or with ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process_and_tidy)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start().awaitTermination()

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the job, await termination and return its result."""
        self.start(interval).awaitTermination()
        return self.result()

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch_df, batch_id)


class BatchTable:
    """An append-only Parquet table partitioned by batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        filesystem.make_folder(spark, folder)

    def append(self, df: DataFrame, batch_id: int) -> None:
        with publishing(
            self._spark, f"{self._folder}/batch_id={batch_id}"
        ) as staging_path:
            df.to(self._schema).write.parquet(staging_path)

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._folder)
            .select(self._schema.names)
        )
