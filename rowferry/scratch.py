"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rowferry.errors import JobError

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The library's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder that is
    removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise JobError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = f"file://{_get_local_temp_dir().name}"
    return f"{checkpoint_dir.rstrip('/')}/rowferry"


def new_scratch_path(spark: SparkSession) -> str:
    """Returns a new, unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Creates a scratch subdirectory for large intermediate data and deletes it on exit."""
    temp_dir = new_scratch_path(spark)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Writes the rows to Parquet in the scratch directory and reads them back.

    This truncates the lineage, pins non-deterministic results, and gives Spark accurate size
    statistics. ``partition_by`` columns move to the end of the schema and enable partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also returns an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized_df, observation.get["measure"]


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rowferry-", ignore_cleanup_errors=True)
