"""Reconciliation plans that detect and resolve differences between a source and its replica."""

from __future__ import annotations

from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.copy import CopyJob
from rowferry.jobs.sync import (
    upsert_if_newer,
    merge_three_way,
    sync_table,
    retry_failures,
)
from rowferry.operators.compare import (
    compute_column_drift,
    compare_checksums,
    diff_rows,
    compute_group_checksums,
    join_and_compare,
    estimate_diff_rates,
)
from rowferry.operators.history import measure_staleness
from rowferry.operators.run_logs import reconcile_logs
from rowferry.plans.tables import DEST_ENTRIES, DEST_ROWS, SOURCE_ROWS
from rowferry.plans.workspace import Workspace, open_source, strip_column_underscores
from rowferry.sources.database import Database


def diff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level diff of the missing, extra and changed entries in the destination."""
    source = open_source(spark, data_dir)
    return diff_rows(
        source.read("source_entries"), source.read("dest_entries"), DEST_ENTRIES
    )


def column_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per-column drift between the source and the destination."""
    source = open_source(spark, data_dir)
    return compute_column_drift(
        source.read("source_rows"), source.read("dest_rows"), DEST_ROWS
    )


def checksum_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify owners whose entries differ, using checksums computed independently on each side."""
    source = open_source(spark, data_dir)
    source_checksums_df = compute_group_checksums(
        source.read("source_entries"), ["owner_id"]
    )
    dest_checksums_df = compute_group_checksums(
        source.read("dest_entries"), ["owner_id"]
    )
    return compare_checksums(source_checksums_df, dest_checksums_df, ["owner_id"])


def sampled_copy_check(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Estimate the rates of missing, extra and changed rows from a deterministic key sample."""
    source = open_source(spark, data_dir)
    source_df = source.read("source_rows")
    dest_df = source.read("dest_rows")
    return estimate_diff_rates(source_df, dest_df, DEST_ROWS, fraction, seed)


def replica_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each replica row ever existed in the source, and its lag in commits."""
    source = open_source(spark, data_dir)
    return measure_staleness(source.read("dest_rows"), source.feed("source_rows"))


def mirror_sync(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sync the destination to match the source and return each key's action and resulting row."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(DEST_ROWS, report=True)
    actions_df = strip_column_underscores(
        sync_table(workspace.source.read("source_rows"), target)
    ).select("row_key", "action")
    return actions_df.join(target.read(), "row_key", "full").fillna(
        {"action": "unchanged"}
    )


def merge_newest_wins(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge two diverged databases, resolving each key by last-write-wins on ``commit_ts``."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(DEST_ROWS, report=True)
    upsert_if_newer(workspace.source.read("source_rows"), target, "commit_ts")
    return target.read()


def migrate_in_stages(
    spark: SparkSession,
    data_dir: str,
    initial_load_ts: str = "2022-01-01T12:00:00Z",
    folder: str | None = None,
) -> DataFrame:
    """Migrate a table in five sequential jobs and report the remaining differences after each.

    The jobs load a historical snapshot, insert current keys, update stale rows, propagate deletes,
    and check for stale rows again. Each job runs against the result of the previous one.
    """
    all_rows_sql = "SELECT * FROM source_rows"
    newer_rows_sql = """
        SELECT * FROM source_rows
        SEMI JOIN dest_rows
            ON source_rows.row_key = dest_rows.row_key
            AND (source_rows.commit_ts > dest_rows.commit_ts OR dest_rows.commit_ts IS NULL)
    """
    deleted_keys_sql = (
        "SELECT row_key FROM dest_rows ANTI JOIN source_rows USING (row_key)"
    )
    workspace = Workspace(spark, data_dir, folder)
    source_table = workspace.clone(SOURCE_ROWS)
    target = workspace.clone(DEST_ROWS, report=True)
    jobs = [
        workspace.job(all_rows_sql, "INSERT", target, read_timestamp=initial_load_ts),
        workspace.job(all_rows_sql, "INSERT", target),
        workspace.job(newer_rows_sql, "UPDATE", target, source=workspace.destination),
        workspace.job(deleted_keys_sql, "DELETE", target, source=workspace.destination),
        workspace.job(newer_rows_sql, "UPDATE", target, source=workspace.destination),
    ]

    def run_and_compare(job_number: int, job: CopyJob) -> DataFrame:
        counts = job.run().counts()
        return join_and_compare(source_table.read(), target.read(), DEST_ROWS).agg(
            F.lit(job_number).alias("job_no"),
            F.lit(counts.attempted).cast("bigint").alias("attempted"),
            F.lit(counts.rejected).cast("bigint").alias("failed"),
            F.count("_dest").alias("rows_after"),
            F.count_if(F.col("_finding") != "same").alias("differing_keys"),
        )

    return reduce(DataFrame.union, starmap(run_and_compare, enumerate(jobs, 1)))


def three_way_merge(
    spark: SparkSession,
    data_dir: str,
    copied_at: str = "2021-12-30T00:00:00Z",
    folder: str | None = None,
) -> DataFrame:
    """Merge the source and destination changes made since ``copied_at`` and flag conflicts."""
    workspace = Workspace(spark, data_dir, folder)
    base_df = workspace.source.read("source_rows", copied_at)
    source_df = workspace.source.read("source_rows").drop("commit_ts")
    return strip_column_underscores(
        merge_three_way(base_df, source_df, workspace.clone(DEST_ROWS))
    )


def reconcile_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes each previous run applied, based on its report and failure log."""
    source = open_source(spark, data_dir)
    return reconcile_logs(
        _read_run_log(source, "report"), _read_run_log(source, "failure")
    )


def retry_failure_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Retry the keys listed in previous failure logs and return the outcome for each key."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(DEST_ROWS, report=True)
    retried_df = retry_failures(
        _read_run_log(workspace.source, "failure").select("line"),
        workspace.source.read("source_rows"),
        target,
        quarantine=f"{workspace.folder}/quarantine",
        logged_table="dest",
        logged_key="key",
    )
    return strip_column_underscores(retried_df).join(
        target.read().select("row_key", "row_value"), "row_key", "left"
    )


def _read_run_log(source: Database, log_kind: str) -> DataFrame:
    lines_df = source.read("log_lines").where(F.col("log_kind") == log_kind)
    return lines_df.select("run_id", F.col("log_line").alias("line"))
