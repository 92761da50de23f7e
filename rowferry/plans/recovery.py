"""Recovery plans for time travel reads and point-in-time restores."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.times import DAY, TimeGrid
from rowferry.jobs.incremental import run_incremental_sync
from rowferry.jobs.recovery import (
    restore_tables,
    process_restore_requests,
    restore_deleted_rows,
    roll_back_writes,
)
from rowferry.jobs.sync import sync_table
from rowferry.model import TableSpec, WriteMode
from rowferry.operators.history import build_validity_intervals
from rowferry.plans.tables import (
    DEST_ROWS,
    OWNERS,
    RETAINED_FROM,
    RETAINED_UNTIL,
    SOURCE_ROWS,
)
from rowferry.plans.workspace import Workspace, open_source, strip_column_underscores
from rowferry.sources.database import Database

# The last full hour before a repricing job corrupted the amounts.
LAST_GOOD_TIME = "2022-01-01T12:00:00Z"


def read_as_of(
    spark: SparkSession, data_dir: str, as_of: str = LAST_GOOD_TIME
) -> DataFrame:
    """Read the source rows as of a timestamp, including rows that have since been deleted."""
    return open_source(spark, data_dir).read("source_rows", as_of)


def read_latest_and_as_of(
    database: Database, table: str, as_of: str = LAST_GOOD_TIME
) -> DataFrame:
    """Union a table's ``latest`` and ``as_of`` snapshots, labeled by ``read_kind``."""
    latest_df = database.read(table).select(F.lit("latest").alias("read_kind"), "*")
    return latest_df.union(database.read(table, as_of).select(F.lit("as_of"), "*"))


def point_in_time_recovery(
    spark: SparkSession,
    data_dir: str,
    as_of: str = LAST_GOOD_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Upsert the open rows from a historical snapshot, leaving other rows unchanged."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(SOURCE_ROWS, report=True)
    sql = "SELECT * FROM source_rows WHERE row_state = 'open'"
    return workspace.store(sql, "INSERT_OR_UPDATE", target, read_timestamp=as_of)


def restore_to_other_database(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2022-01-01T13:00:00+01:00",
    folder: str | None = None,
) -> DataFrame:
    """Copy a full historical snapshot to another database, replacing rows with matching keys."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(DEST_ROWS, report=True)
    return workspace.store(
        "SELECT * FROM source_rows", "REPLACE", target, read_timestamp=as_of
    )


def restore_one_column(
    spark: SparkSession,
    data_dir: str,
    as_of: str = LAST_GOOD_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Restore ``amount`` from a historical snapshot, preserving later changes to other columns."""
    workspace = Workspace(spark, data_dir, folder)
    sql = "SELECT row_key, amount FROM source_rows"
    return workspace.store(
        sql, "UPDATE", workspace.clone(SOURCE_ROWS), read_timestamp=as_of
    )


def read_as_of_join(
    spark: SparkSession,
    data_dir: str,
    as_of: str = LAST_GOOD_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Join rows to their owners, reading both as of the same timestamp, and write the result."""
    sql = """
        SELECT row_key, amount, source_rows.owner_id, owner_name, home_zone,
               owners.owner_id IS NOT NULL AS owner_found
        FROM source_rows
        LEFT JOIN owners ON source_rows.owner_id = owners.owner_id
    """
    spec = TableSpec(
        "rows_with_owners",
        """row_key BIGINT NOT NULL, amount DECIMAL(38,9), owner_id BIGINT, owner_name STRING,
        home_zone STRING, owner_found BOOLEAN""",
        key=("row_key",),
    )
    workspace = Workspace(spark, data_dir, folder)
    return workspace.store(sql, "INSERT", workspace.empty(spec), read_timestamp=as_of)


def rollback_table(
    spark: SparkSession,
    data_dir: str,
    as_of: str = LAST_GOOD_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Roll the table back to an exact snapshot in one write and return the applied changes."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(SOURCE_ROWS, report=True)
    changes_df = sync_table(
        workspace.source.read("source_rows", as_of), target, WriteMode.REPLACE
    )
    mode_col = F.when(F.col("_action") == "deleted", WriteMode.DELETE).otherwise(
        WriteMode.REPLACE
    )
    return changes_df.select(
        "row_key", mode_col.alias("write_mode"), *SOURCE_ROWS.value_columns
    )


def restore_whole_database(
    spark: SparkSession,
    data_dir: str,
    as_of: str = LAST_GOOD_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Restore owners and their rows to the same timestamp and return the union of both tables."""
    workspace = Workspace(spark, data_dir, folder)
    targets = [workspace.clone(spec, report=True) for spec in (OWNERS, SOURCE_ROWS)]
    restore_tables(workspace.source, targets, as_of)
    owners_df, rows_df = (
        t.read().select(F.lit(t.table).alias("table_name"), "*") for t in targets
    )
    return rows_df.unionByName(owners_df, allowMissingColumns=True)


def undelete_rows(
    spark: SparkSession,
    data_dir: str,
    start: str = "2022-01-02T03:00:00Z",
    end: str = "2022-01-02T04:00:00Z",
    folder: str | None = None,
) -> DataFrame:
    """Restore rows deleted between ``start`` and ``end`` and return each with its outcome."""
    workspace = Workspace(spark, data_dir, folder)
    feed = workspace.source.feed("source_rows")
    return strip_column_underscores(
        restore_deleted_rows(feed, workspace.clone(SOURCE_ROWS), start, end)
    )


def undo_tagged_job(
    spark: SparkSession,
    data_dir: str,
    tag: str = "reprice_job",
    folder: str | None = None,
) -> DataFrame:
    """Roll back a tagged job's writes, skipping keys modified since, and return all outcomes."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(SOURCE_ROWS, report=True)
    rollback_df = roll_back_writes(
        workspace.source.feed("source_rows"), target, F.col("txn_tag") == tag
    )
    return (
        strip_column_underscores(rollback_df)
        .join(target.read(), "row_key", "left")
        .selectExpr(
            "row_key",
            "outcome",
            "before.amount AS amount_before",
            "amount AS amount_now",
        )
    )


def restore_requested_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all restore requests in one job, each at its own timestamp, and return results."""
    spec = TableSpec(
        "restored_rows",
        """request_id BIGINT NOT NULL, row_key BIGINT, row_value STRING, amount DECIMAL(38,9),
        commit_ts TIMESTAMP""",
        key=("request_id",),
    )
    workspace = Workspace(spark, data_dir, folder)
    feed = workspace.source.feed("source_rows")
    requests_df = workspace.source.read("restore_requests")
    results_df = strip_column_underscores(
        process_restore_requests(
            feed, requests_df, "read_timestamp", workspace.empty(spec)
        )
    )
    return results_df.select(
        "request_id", "row_key", "outcome", "row_value", "amount", "commit_ts"
    )


def incremental_copy(
    spark: SparkSession,
    data_dir: str,
    num_buckets: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Replicate a table with a full load plus daily net changes, and return all applied changes."""
    workspace = Workspace(spark, data_dir, folder)
    feed = workspace.source.feed("source_rows")
    target = workspace.empty(
        replace(SOURCE_ROWS.renamed("row_copy"), buckets=num_buckets)
    )
    daily_grid = TimeGrid.spanning(RETAINED_FROM, RETAINED_UNTIL, DAY)
    return strip_column_underscores(
        run_incremental_sync(feed, workspace.destination, target.table, daily_grid)
    )


def export_history_intervals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export row versions as validity intervals (SCD Type 2) to keep history beyond retention."""
    spec = TableSpec(
        "row_history",
        """row_key BIGINT NOT NULL, valid_from TIMESTAMP NOT NULL, valid_to TIMESTAMP,
        row_value STRING, owner_id BIGINT, amount DECIMAL(38,9), row_state STRING""",
        key=("row_key", "valid_from"),
    )
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.empty(spec)
    workspace.destination.write_snapshot(
        spec.name, build_validity_intervals(workspace.source.feed("source_rows"))
    )
    return target.read()
