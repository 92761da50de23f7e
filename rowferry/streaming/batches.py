"""Run a write for each micro-batch with exactly-once semantics.

On restart, Spark replays the last uncommitted batch with the same rows. Each batch has a job ID
that is stable across restarts. The batch stages its changes under that ID before writing to any
table, and writes already completed under that ID are skipped. A batch can therefore write to
several tables and logs and be safely interrupted between any two writes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads Parquet files from a directory and its subdirectories.

    Attributes:
        folder: The input directory.
        files_per_batch: Maximum files per micro-batch, which limits batch size after long downtime.
    """

    folder: str
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, ddl: str) -> DataFrame:
        """Read the files as a streaming DataFrame with the given DDL schema."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        return spark.readStream.schema(ddl).options(**options).parquet(self.folder)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: A checkpoint directory on shared storage, unique to this stream. Restarting with
            the same directory resumes the stream.
        every: The trigger interval, such as ``"5 minutes"``. If unset, the stream processes all
            available data and then stops.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query that calls ``write_fn`` with each micro-batch and its job ID."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_fn(batch_df, f"{query_id}.{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()
