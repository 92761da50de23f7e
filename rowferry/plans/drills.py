"""Failure drills that run invalid or interrupted jobs on cloned tables to verify data safety."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.errors import UnwritableResult
from rowferry.operators.joins import join_by_key
from rowferry.operators.rules import OUTCOME
from rowferry.plans.tables import DEST_ENTRIES, DEST_ROWS, TYPED_ROWS
from rowferry.plans.workspace import Workspace
from rowferry.sources.logs import read_log

_SECOND_COLUMN_CASES = {
    "anonymous": ("INSERT", "'hello'"),
    "struct": ("INSERT", "named_struct('text', string_col) AS struct_col"),
    "struct_array": (
        "INSERT",
        "array(named_struct('text', string_col)) AS struct_array",
    ),
    "struct_key": ("DELETE", "named_struct('text', string_col)"),
    "array_key": ("DELETE", "int64_array"),
    "json_key": ("DELETE", "json_col"),
    "valid": ("INSERT", "string_col"),
}


def abort_unwritable_result(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run six jobs with an unwritable column and one valid job, and count the rows each wrote."""
    workspace = Workspace(spark, data_dir, folder)

    def run_case(name: str, mode: str, column_expr: str) -> DataFrame:
        target = workspace.empty(TYPED_ROWS.renamed(f"{name}_rows"), report=True)
        error_message = None
        try:
            workspace.run(
                f"SELECT typed_id, {column_expr} FROM typed_rows", mode, target
            )
        except UnwritableResult as error:
            error_message = str(error)
        return target.read().agg(
            F.lit(name).alias("job_name"),
            F.lit(error_message).cast("string").alias("message"),
            F.count("*").alias("stored_rows"),
        )

    return reduce(
        DataFrame.union,
        [run_case(name, *args) for name, args in _SECOND_COLUMN_CASES.items()],
    )


def copy_with_unknown_columns(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Insert unknown columns and return the report and failure log, which both list every row."""
    sql = "SELECT try_multiply(row_key, 15) AS notkey, 'hello' AS notvalue FROM source_rows"
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(DEST_ROWS, report=True)
    workspace.run(sql, "INSERT", target)
    report_df = read_log(spark, target.report).select(
        F.lit("report").alias("log_kind"), "line"
    )
    return report_df.union(
        read_log(spark, target.failure_log).select(F.lit("failure"), "line")
    )


def reject_key_mismatch(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the rejected rows of three jobs that supply too few or too many key columns.

    A partial key is never treated as a key range, so each job leaves the table unchanged.
    """
    cases = {
        "short_delete": ("DELETE", "holder_id, ledger"),
        "long_delete": ("DELETE", "holder_id, ledger, seq_no, request_id"),
        "short_update": (
            "UPDATE",
            "holder_id AS owner_id, ledger AS book, 0 AS quantity",
        ),
    }
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(DEST_ENTRIES)

    def run_case(name: str, mode: str, select_list: str) -> DataFrame:
        rejected_df = workspace.run(
            f"SELECT {select_list} FROM purge_requests", mode, target
        ).rejected
        return rejected_df.select(F.lit(name), *rejected_df.columns[:2], OUTCOME)

    results = [run_case(name, *args) for name, args in cases.items()]
    return reduce(DataFrame.union, results).toDF(
        "job_name", "holder_id", "ledger", "reason"
    )


def restart_stopped_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Interrupt an insert after the table write but before the log writes, then rerun it."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(DEST_ENTRIES, report=True)
    job = workspace.job(
        "SELECT * FROM source_entries", "INSERT", target, job_id="load-entries"
    )
    job.start().store()
    outcomes_df = job.run().outcomes.select(
        *DEST_ENTRIES.key, F.col(OUTCOME).alias("outcome")
    )
    return join_by_key(outcomes_df, target.read(), DEST_ENTRIES, "left")
