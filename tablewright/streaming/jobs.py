"""Streaming jobs that ingest files from an input folder into a stored table."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.operators.partitioning import Operator
from tablewright.scratch import scratch_scope
from tablewright.session import configured
from tablewright.sources.files import Folder, listing_settings
from tablewright.sources.stored_table import StoredTable
from tablewright.sources.tables import ROW_ID, Layout

FILES_PER_BATCH = 1000

# State grows with the feed, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate records by `ROW_ID`. Parse the feed first to reduce shuffle size.

    Streaming deduplication happens after the shuffle, which would send every duplicate of a record
    to one task. To limit this skew, each task first deduplicates within its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[ROW_ID].unique(), batch[ROW_ID]))

    pre_deduped = (
        feed.mapInArrow(deduplicate_batches, feed.schema) if feed.isStreaming else feed
    )
    return pre_deduped.dropDuplicates([ROW_ID])


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class StreamJob(ABC):
    """A streaming job that keeps its table and checkpoint in one folder and resumes from it."""

    def start(
        self,
        spark: SparkSession,
        input_dir: str,
        job_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, polling for files every `interval` (e.g. "1 minute") or else once."""
        writer = self._writer(spark, input_dir, job_dir, files_per_batch)
        writer = writer.option("checkpointLocation", f"{job_dir}/checkpoint")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()
        }
        with configured(spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(
        self,
        spark: SparkSession,
        input_dir: str,
        job_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Process the files that have arrived since the last run and return the table."""
        with configured(spark, listing_settings(spark)):
            self.start(spark, input_dir, job_dir, files_per_batch).awaitTermination()
        return self.read(spark, job_dir)

    @abstractmethod
    def read(self, spark: SparkSession, job_dir: str) -> DataFrame:
        """Read the table as of the last completed micro-batch. It is empty until one completes."""

    @abstractmethod
    def _writer(
        self, spark: SparkSession, input_dir: str, job_dir: str, files_per_batch: int
    ) -> DataStreamWriter:
        """Build the streaming query from source to sink without starting it."""


@dataclass(frozen=True)
class FeedJob(StreamJob):
    """A streaming job over a crawl feed that arrives as Parquet files.

    With `keys`, each micro-batch applies `per_batch` to its changed rows and upserts the result.
    Without `keys`, each output row is appended exactly once.
    """

    layout: Layout
    transform: Operator
    keys: tuple[str, ...] = ()
    per_batch: Operator = _identity

    def recompute(self, feed: DataFrame) -> DataFrame:
        """Compute in batch mode the table that streaming all of a static `feed` would produce."""
        return self.per_batch(self.transform(feed))

    def read(self, spark: SparkSession, job_dir: str) -> DataFrame:
        """Read the table as of the last completed micro-batch. It is empty until one completes."""
        table = self._table(spark, job_dir)
        if self.keys and table.exists():
            return table.read()
        empty_df = self.recompute(
            spark.createDataFrame([], self.layout.feed_schema).limit(0)
        )
        if self.keys or not Folder(spark, job_dir).names():
            return empty_df
        return spark.read.schema(empty_df.schema).parquet(f"{job_dir}/table")

    def _table(self, spark: SparkSession, job_dir: str) -> StoredTable:
        return StoredTable(spark, f"{job_dir}/table", self.keys)

    def _writer(
        self, spark: SparkSession, input_dir: str, job_dir: str, files_per_batch: int
    ) -> DataStreamWriter:
        reader = spark.readStream.schema(self.layout.feed_schema)
        feed = reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)
        writer = self.transform(feed).writeStream
        if not self.keys:
            return writer.format("parquet").option("path", f"{job_dir}/table")
        table = self._table(spark, job_dir)

        # A micro-batch replayed after a restart yields the same rows, so the upsert is idempotent.
        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope():
                table.upsert(self.per_batch(batch_df))

        return writer.outputMode("update").foreachBatch(upsert_batch)
