"""Source and destination databases for the built-in jobs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.copy import CopyJob
from rowferry.jobs.write import Target, WriteRun
from rowferry.model import TableSpec
from rowferry.plans.tables import KEYED_TABLES
from rowferry.scratch import new_scratch_path
from rowferry.sources.parquet import ParquetDatabase


def open_source(spark: SparkSession, data_dir: str) -> ParquetDatabase:
    """Opens ``data_dir`` as a Parquet database."""
    return ParquetDatabase(spark, data_dir, KEYED_TABLES)


def strip_column_underscores(df: DataFrame) -> DataFrame:
    """Strips the leading underscore that distinguishes job metadata columns from table columns."""
    return df.toDF(*[name.removeprefix("_") for name in df.columns])


class Workspace:
    """A source database, plus a destination database and its logs.

    The destination and logs are stored under ``folder``, which defaults to a new path in the
    shared scratch directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)
        self.source = open_source(spark, data_dir)
        self.destination = ParquetDatabase(spark, f"{self.folder}/tables")

    def empty(self, spec: TableSpec, *, report: bool = False) -> Target:
        """Returns a destination table, creating it empty if it does not exist."""
        self.destination.ensure_table(spec)
        return self.target(spec.name, report=report)

    def clone(self, spec: TableSpec, *, report: bool = False) -> Target:
        """Returns a destination table initialized as a zero-copy clone of its source table."""
        self.destination.ensure_table(spec, self.source.plain_path(spec.name))
        return self.target(spec.name, report=report)

    def target(self, table: str, *, report: bool = False) -> Target:
        """Returns the target for a destination table, with a failure log and an optional report."""
        report_path = f"{self.folder}/reports/{table}" if report else None
        return Target(
            self.destination, table, report_path, f"{self.folder}/failures/{table}"
        )

    def job(self, sql: str, mode: str, target: Target, **options: Any) -> CopyJob:
        """Builds a copy job for the target. Pass ``source`` to override the workspace's source."""
        return CopyJob(
            sql=sql,
            destination=target.database,
            table=target.table,
            mode=mode,
            report=target.report,
            failure_log=target.failure_log,
            **{"source": self.source, **options},
        )

    def run(self, sql: str, mode: str, target: Target, **options: Any) -> WriteRun:
        """Builds a copy job and runs it to completion."""
        return self.job(sql, mode, target, **options).start().finish()

    def store(self, sql: str, mode: str, target: Target, **options: Any) -> DataFrame:
        """Runs a copy job and returns the updated target table."""
        self.run(sql, mode, target, **options)
        return target.read()
