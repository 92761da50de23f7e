"""Synchronize a target table with a source using the minimal set of changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.errors import JobError
from rowferry.functions.lines import parse_integer_key
from rowferry.jobs.write import Target, write_changes
from rowferry.model import TableSpec, WriteMode
from rowferry.operators.changes import ChangeSet
from rowferry.operators.compare import (
    merge_edits,
    join_and_compare,
    shared_value_columns,
)
from rowferry.operators.joins import join_by_key, join_changes_to_stored
from rowferry.scratch import materialize
from rowferry.session import run_concurrently
from rowferry.sources.files import generate_label
from rowferry.sources.logs import append_log


def sync_table(
    source_df: DataFrame, target: Target, mode: WriteMode = WriteMode.INSERT_OR_UPDATE
) -> DataFrame:
    """Make the target table match ``source_df`` in a single write. Source keys must be unique.

    Missing or changed rows are written using ``mode``, keys absent from the source are deleted, and
    identical rows are skipped. Returns each changed key with its source values and its ``_action``:
    ``inserted``, ``updated`` or ``deleted``.
    """
    spec, target_df = target.spec, target.read()
    diff_df = join_and_compare(source_df, target_df, spec).where("_finding != 'same'")
    actions = materialize(
        _plan_sync_actions(
            diff_df, spec, shared_value_columns(source_df, target_df, spec)
        )
    )
    _apply_sync_actions(actions, target, mode)
    return actions


def upsert_if_newer(df: DataFrame, target: Target, time_column: str) -> None:
    """Upsert the rows that are missing from the target or newer than the existing row.

    Input keys must be unique. A null timestamp in the target is older than any other value. On a
    tie the existing row is kept.
    """
    spec, timestamp = target.spec, F.col(time_column)
    target_df = target.read().select(*spec.key, F.struct(timestamp).alias("_stored"))
    joined_df = join_changes_to_stored(df, target_df, spec, "left")
    newer_df = joined_df.where(
        F.isnull("_stored") | (F.struct(timestamp) > F.col("_stored"))
    )
    changes = ChangeSet(
        newer_df.drop("_stored"), WriteMode.INSERT_OR_UPDATE, unique_by=spec.key
    )
    write_changes(target, changes)


def retry_failures(
    failure_lines: DataFrame,
    source_df: DataFrame,
    target: Target,
    quarantine: str,
    logged_table: str | None = None,
    logged_key: str | None = None,
) -> DataFrame:
    """Re-sync each integer key found in a failure log from the current state of the source.

    The logged values are not replayed, as they may be stale or partially written. Keys no longer
    in the source are deleted. Lines without a parsable key are appended to the ``quarantine`` log.
    ``logged_table`` and ``logged_key`` are the table and key names used in the log, if they differ
    from the target's.

    Returns each key with its ``_failure_lines`` count and its ``_action``: ``inserted``,
    ``updated``, ``deleted`` or ``none``.
    """
    spec, target_df = target.spec, target.read()
    (key,) = spec.key
    parsed_key = parse_integer_key(
        F.col("line"), logged_table or spec.name, logged_key or key
    )
    failed_keys = failure_lines.groupBy(parsed_key.alias(key)).agg(
        F.count("*").alias("_failure_lines")
    )

    value_columns = shared_value_columns(source_df, target_df, spec)
    source_values = source_df.select(key, F.struct(*value_columns).alias("_source"))
    joined_df = join_by_key(
        failed_keys.where(F.isnotnull(key)), source_values, spec, "left"
    )
    joined_df = join_by_key(
        joined_df, target_df.select(key, F.lit(True).alias("_dest")), spec, "left"
    )
    actions, _ = run_concurrently(
        source_df.sparkSession,
        lambda: materialize(
            _plan_sync_actions(joined_df, spec, value_columns, "_failure_lines")
        ),
        lambda: append_log(
            failure_lines.where(parsed_key.isNull()), quarantine, generate_label()
        ),
    )
    _apply_sync_actions(
        actions.drop("_failure_lines"), target, WriteMode.INSERT_OR_UPDATE
    )
    return actions.select(key, "_failure_lines", "_action")


def merge_three_way(
    base_df: DataFrame, source_df: DataFrame, target: Target
) -> DataFrame:
    """Apply the source's edits since ``base_df`` to the target, preserving the target's own edits.

    Returns the merged values of every key present on both sides, with any conflicting columns
    listed in ``_conflicts``.
    """
    spec = target.spec
    merged_df = materialize(merge_edits(base_df, source_df, target.read(), spec))
    updates_df = merged_df.where("_changes_dest").drop("_changes_dest", "_conflicts")
    write_changes(target, ChangeSet(updates_df, WriteMode.UPDATE, unique_by=spec.key))
    return merged_df.drop("_changes_dest")


def archive_rows(
    source: Target, archive: Target, condition: Column, job_id: str
) -> None:
    """Move the rows matching a condition to an archive table with the same key.

    A row is deleted from the source only after all its values have been verified in the archive,
    so an interruption never loses data. Rerun the job with the same id to resume it.
    """
    spec = source.spec
    if missing_columns := set(spec.columns) - set(archive.spec.columns):
        raise JobError(
            f"The archive has no column {', '.join(sorted(missing_columns))}"
        )
    job_description = f"{source.database.address} {source.table} {condition}"
    selected_df = source.read().where(condition)
    inserts = ChangeSet(selected_df, WriteMode.INSERT, unique_by=spec.key)
    write_changes(
        archive, inserts, job_id=f"{job_id}.archive", description=job_description
    )

    verified_df = join_and_compare(selected_df, archive.read(), spec, "inner").where(
        "_finding = 'same'"
    )
    deletes = ChangeSet(
        verified_df.select(*spec.key), WriteMode.DELETE, unique_by=spec.key
    )
    write_changes(
        source, deletes, job_id=f"{job_id}.purge", description=job_description
    )


def _plan_sync_actions(
    joined_df: DataFrame,
    spec: TableSpec,
    value_columns: Sequence[str],
    *extra_columns: str,
) -> DataFrame:
    in_source = F.isnotnull("_source")
    in_dest = F.isnotnull("_dest")
    action = F.when(in_source & in_dest, "updated").when(in_source, "inserted")
    action = action.when(in_dest, "deleted").otherwise("none").alias("_action")
    return joined_df.select(
        *spec.key,
        *[f"_source.{name}" for name in value_columns],
        action,
        *extra_columns,
    )


def _apply_sync_actions(actions: DataFrame, target: Target, mode: WriteMode) -> None:
    key = target.spec.key
    is_upsert = F.col("_action").isin("inserted", "updated")
    write_changes(
        target,
        ChangeSet(
            actions.where(~is_upsert).select(*key), WriteMode.DELETE, unique_by=key
        ),
        ChangeSet(actions.where(is_upsert).drop("_action"), mode, unique_by=key),
    )
