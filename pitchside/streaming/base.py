"""Base class for the streaming jobs.

Polls can arrive days late and must still be processed, so each job persists per-poll state in its
own tables. Streaming state, bounded by a watermark, only holds data waiting for event time to
advance. Spark replays an unfinished micro-batch after a restart, so each `update` is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming query that incrementally updates the tables under `folder`."""

    name: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to `update`."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(
        self, stream_df: DataFrame, every: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`, or with `availableNow` if it is None."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.foreachBatch(lambda batch_df, _: self.update(batch_df))
            .option("checkpointLocation", f"{self.folder}/_progress/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all input that has arrived since the last run, then return."""
        self.start(stream_df, every=None).awaitTermination()
