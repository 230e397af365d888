"""Base class and helpers for streaming jobs: output and checkpoint locations, and trigger modes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbline.session import session_settings
from curbline.sources.workspace import short_lived_scratch

# Use RocksDB to keep state that grows with the data on disk instead of on the executor heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 0.02
_IDLE_TRIGGER_INTERVAL = "36500 days"
_WAITING_FOR_TRIGGER_STATUS = "Waiting for next trigger"


class StreamJob(ABC):
    """A streaming job that maintains a table under ``path`` with exactly-once semantics.

    It can be stopped at any time; a job with the same path resumes from the checkpoint.
    """

    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, rows: DataFrame, path: str) -> None:
        self.spark = rows.sparkSession
        self.rows = rows
        self.path = path

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Transform ``rows`` and return the stream writer for the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer().option("checkpointLocation", f"{self.path}/checkpoint")
        # The query copies the session config on start, so it is safe to restore it afterwards.
        with session_settings(self.spark, self.settings):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data and block until finished."""
        self.start().awaitTermination()

    def stop_after_first_batch(self) -> None:
        """Run exactly one micro-batch and stop, leaving any remaining input for the next run."""
        query = self.start(every=_IDLE_TRIGGER_INTERVAL)
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if query.status["message"] == _WAITING_FOR_TRIGGER_STATUS:
                    break
        finally:
            query.stop()


def foreach_batch_writer(
    rows: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` per micro-batch, then frees its scratch storage."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    return rows.writeStream.foreachBatch(process_batch)
