"""Shared support for streaming jobs: reading file sources and applying each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.sources.tables import SCHEMAS
from stockflow.storage.stored_table import StoredTable
from stockflow.storage.workspace import cached


def read_feed(
    spark: SparkSession, name: str, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using a raw table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(source_dir))


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint under the ``store`` directory.

    Spark replays the last micro-batch after a failure. To keep writes idempotent, each table commits the batch ID
    together with its data and skips batches it has already committed.
    """

    # The raw tables that ``start`` takes as streams, in order.
    SOURCES: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, store: str, policy: ChannelPolicy = DEFAULT_POLICY
    ) -> None:
        self.spark = spark
        self.store = str(store)
        self.policy = policy

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. It stops once caught up, unless ``every`` sets an interval like "5 minutes"."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self._events(*streams)
            .writeStream.foreachBatch(self._read_and_apply)
            .option("checkpointLocation", f"{self.store}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams).awaitTermination()

    def finish(self) -> None:
        """Flush any buffered rows. Call this after the streams and the query have ended."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored result."""

    @abstractmethod
    def _events(self, *streams: DataFrame) -> DataFrame:
        """Build the single event stream that the job consumes."""

    @abstractmethod
    def _apply(self, events: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables."""

    def _read_and_apply(self, events: DataFrame, batch_id: int) -> None:
        # Cache the batch to avoid rereading its source files for each target table.
        with cached(events):
            self._apply(events, batch_id)

    def _table(self, name: str, partition_by: Column | None = None) -> StoredTable:
        return StoredTable(self.spark, f"{self.store}/{name}", partition_by)


def is_batch_uncommitted(table: StoredTable, batch_id: int) -> bool:
    """Return whether ``table`` has yet to commit the batch. Commit it with the metadata ``{"batch": batch_id}``."""
    last_batch_id = table.notes.get("batch", -1)
    if last_batch_id not in (batch_id - 1, batch_id):
        raise RuntimeError(
            f"batch {batch_id} cannot follow batch {last_batch_id}: the checkpoint is not this table's"
        )
    return last_batch_id < batch_id
