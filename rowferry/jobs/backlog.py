"""Apply an ordered backlog of changes with mixed write modes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowferry.jobs.write import Target
from rowferry.operators.replay import replay_backlog
from rowferry.sources.files import generate_label


def apply_backlog(
    backlog_df: DataFrame, target: Target, order_column: str, mode_column: str
) -> None:
    """Write the state that results from replaying the changes in order, and log failed changes.

    If the database rejects a key's final row, that key is left unchanged and all its changes fail.
    """
    database = target.database
    table = target.table
    job_id = generate_label()
    version = database.version(table)
    result = replay_backlog(
        target.read(), backlog_df, target.spec, order_column, mode_column
    )
    rejected_df = database.apply(table, result.steps, job_id, version=version)
    failures_df = result.failure_lines
    target.log_failures(
        (
            failures_df
            if rejected_df is None
            else failures_df.union(result.lines_of(rejected_df))
        ),
        job_id,
    )
