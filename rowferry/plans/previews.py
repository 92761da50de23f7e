"""Dry-run plans that preview a job's changes without applying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.lines import parse_integer_key
from rowferry.operators.binding import bind_columns
from rowferry.operators.profile import summarize_write_mode_impact
from rowferry.plans.tables import DEST_ENTRIES, DEST_ROWS
from rowferry.plans.workspace import Workspace, open_source
from rowferry.sources.logs import read_log

_PURGE_KEYS_SQL = "SELECT holder_id, ledger, seq_no FROM purge_requests"


def dry_run_copy(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the dry-run report for a copy, without reading or modifying the destination."""
    sql = "SELECT row_key, row_value FROM source_rows"
    return _get_dry_run_report(
        Workspace(spark, data_dir, folder), sql, "INSERT", "dest_rows"
    )


def dry_run_delete(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the dry-run report for a delete by composite key."""
    return _get_dry_run_report(
        Workspace(spark, data_dir, folder), _PURGE_KEYS_SQL, "DELETE", "dest_entries"
    )


def dry_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Return the dry-run report for an update that marks every pending order as urgent."""
    sql = "SELECT o_orderkey, '1-URGENT' AS o_orderpriority FROM orders WHERE o_orderstatus = 'P'"
    return _get_dry_run_report(
        Workspace(spark, data_dir, folder), sql, "UPDATE", "orders"
    )


def mutation_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the dry-run report for many column types, with the key parsed from each line."""
    sql = """
        SELECT typed_id, boolean_col, numeric_col, json_col, bytes_col, timestamp_col, date_col,
               int64_array, string_array
        FROM typed_rows
    """
    report_df = _get_dry_run_report(
        Workspace(spark, data_dir, folder), sql, "INSERT_OR_UPDATE", "typed_copy"
    )
    key_col = parse_integer_key(F.col("line"), "typed_copy", "typed_id")
    return report_df.select(key_col.alias("typed_id"), "line")


def change_set(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return a load's change set, one row per query row, including duplicate and invalid rows."""
    workspace = Workspace(spark, data_dir, folder)
    sql = "SELECT row_key, row_value FROM staged_rows"
    job = workspace.job(sql, "REPLACE", workspace.target("dest_rows"))
    metadata_cols = F.lit(job.mode).alias("write_mode"), F.lit(job.table).alias(
        "table_name"
    )
    return job.changes().rows.select(*metadata_cols, "*")


def project_delete_keys(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the keys a delete would look up, renamed to the destination's key columns."""
    workspace = Workspace(spark, data_dir, folder)
    changes = workspace.job(
        _PURGE_KEYS_SQL, "DELETE", workspace.target("dest_entries")
    ).changes()
    return bind_columns(changes, DEST_ENTRIES).converted().select(*DEST_ENTRIES.key)


def preview_mode_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each write mode would insert, overwrite, delete or reject for staged keys."""
    source = open_source(spark, data_dir)
    return summarize_write_mode_impact(
        source.read("staged_rows"), source.read("dest_rows"), DEST_ROWS
    )


def _get_dry_run_report(
    workspace: Workspace, sql: str, mode: str, table: str
) -> DataFrame:
    target = workspace.target(table, report=True)
    workspace.job(sql, mode, target, dry_run=True).run()
    return read_log(workspace.spark, target.report)
