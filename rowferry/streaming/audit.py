"""Change feed monitoring: delivery lag metrics and an audit log line for every version.

Duplicates can arrive arbitrarily late, so both streams keep the key and commit time of every
version, and nothing else, in Spark's state store. `build_session` backs that store with RocksDB.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowferry.functions.lines import format_delete_line, format_write_line
from rowferry.functions.times import HOUR, MICROSECOND, period_index, period_start
from rowferry.model import TableSpec, WriteMode
from rowferry.operators.feed import COMMIT_COLUMN, DELETED_COLUMN, ChangeFeed
from rowferry.sources.files import OutputFolder
from rowferry.sources.logs import append_log
from rowferry.sources.parquet import ParquetDatabase
from rowferry.streaming.batches import StreamConfig

_LAG_DDL = (
    "hour_start TIMESTAMP NOT NULL, versions BIGINT, deletes BIGINT, late_versions BIGINT,"
    " max_lag_micros BIGINT"
)


def monitor_lag(
    feed: ChangeFeed,
    arrival_column: str,
    late_threshold: timedelta,
    database: ParquetDatabase,
    table: str,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Maintain a table of version counts, delete counts and delivery lag per UTC commit hour."""
    database.ensure_table(TableSpec(table, _LAG_DDL, ("hour_start",)))
    lag_micros = F.unix_micros(arrival_column) - F.unix_micros(COMMIT_COLUMN)
    hourly_stats_df = (
        feed.rows.select(*feed.key, COMMIT_COLUMN, DELETED_COLUMN, arrival_column)
        .dropDuplicates([*feed.key, COMMIT_COLUMN])
        .groupBy(
            period_start(period_index(F.col(COMMIT_COLUMN), HOUR), HOUR).alias(
                "hour_start"
            )
        )
        .agg(
            F.count("*").alias("versions"),
            F.count_if(DELETED_COLUMN).alias("deletes"),
            F.count_if(lag_micros > late_threshold // MICROSECOND).alias(
                "late_versions"
            ),
            F.max(lag_micros).alias("max_lag_micros"),
        )
    )

    def write_batch(complete_stats_df: DataFrame, job_id: str) -> None:
        if database.snapshots(table).find(job_id):
            _force_state_commit(complete_stats_df)
        database.write_snapshot(table, complete_stats_df, job_id)

    return schedule.start(hourly_stats_df, write_batch, mode="complete")


def report_versions(
    feed: ChangeFeed,
    table: str,
    columns: Sequence[str],
    report: str,
    journal: str,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Append a line to a text report for each version, formatted as a replace or delete on a table.

    Identical lines are indistinguishable in the report, so each line is also written to ``journal``
    with its key and commit time; see `read_journal`.
    """
    fields = {name: feed.rows.schema[name] for name in (*feed.key, *columns)}
    delete_line = format_delete_line(table, {name: fields[name] for name in feed.key})
    replace_line = format_write_line(F.lit(WriteMode.REPLACE.lower()), table, fields)
    entries_df = feed.rows.dropDuplicates([*feed.key, COMMIT_COLUMN]).select(
        *feed.key,
        F.col(COMMIT_COLUMN).alias("commit_ts"),
        F.when(F.col(DELETED_COLUMN), delete_line)
        .otherwise(replace_line)
        .alias("line"),
    )

    def write_batch(batch_df: DataFrame, job_id: str) -> None:
        journal_folder = OutputFolder(batch_df.sparkSession, journal)
        if journal_folder.find(job_id):
            _force_state_commit(batch_df)
        attempt = journal_folder.write_once(job_id, batch_df.write.parquet)
        lines_df = batch_df.sparkSession.read.schema("line STRING").parquet(
            attempt.path
        )
        append_log(lines_df, report, job_id)

    return schedule.start(entries_df, write_batch)


def read_journal(spark: SparkSession, journal: str, spec: TableSpec) -> DataFrame:
    """Read the key, ``commit_ts`` and ``line`` of every version reported so far for a table."""
    paths = [attempt.path for attempt in OutputFolder(spark, journal).finished()]
    schema = spec.key_schema.add("commit_ts", "timestamp").add("line", "string")
    return spark.read.schema(schema).parquet(*paths)


def _force_state_commit(batch_df: DataFrame) -> None:
    """Run an already written batch into the noop sink, as Spark only commits state on execution."""
    batch_df.write.format("noop").mode("append").save()
