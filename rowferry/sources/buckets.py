"""Table snapshots bucketed by primary key.

Spark can join a bucketed table without shuffling it, so a write shuffles only its changes.
Bucketing metadata is only available through a catalog, so each snapshot is temporarily registered
as a uniquely named external table while a read is planned or a write is executed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowferry.model import TableSpec


def repartition_by_bucket(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Repartitions the rows by key into one partition per bucket, if the table is bucketed."""
    return rows.repartition(spec.buckets, *spec.key) if spec.buckets else rows


def read_buckets(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Reads a bucketed snapshot written by `write_buckets`."""
    with _temporary_table_name(spark) as table_name:
        bucket_columns = ", ".join(f"`{column}`" for column in spec.key)
        spark.sql(
            f"CREATE TABLE {table_name} ({spec.schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({bucket_columns}) INTO {spec.buckets} BUCKETS LOCATION {{path}}",
            path=path,
        )
        return spark.table(table_name).toDF(*spec.columns).to(spec.schema)


def write_buckets(rows: DataFrame, spec: TableSpec, path: str) -> None:
    """Writes a bucketed snapshot.

    The rows must already be partitioned as by `repartition_by_bucket`; otherwise every task
    writes one file per bucket.
    """
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer = rows.write.bucketBy(spec.buckets, *spec.key)
        writer.saveAsTable(table_name, format="parquet", path=path)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.rowferry_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
