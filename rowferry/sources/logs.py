"""Reports and failure logs, stored as directories with one subdirectory of text files per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.sources.files import OutputFolder


def append_log(lines_df: DataFrame, path: str, job_id: str) -> None:
    """Appends a job's lines to a log, unless an earlier attempt already committed them."""
    OutputFolder(lines_df.sparkSession, path).write_once(job_id, lines_df.write.text)


def read_log(spark: SparkSession, path: str, job_id: str | None = None) -> DataFrame:
    """Reads a log's committed writes into a ``line`` column, optionally filtered to one job."""
    attempts = OutputFolder(spark, path).finished(
        lambda attempt: job_id in (None, attempt.label)
    )
    return spark.read.text([attempt.path for attempt in attempts]).toDF("line")
