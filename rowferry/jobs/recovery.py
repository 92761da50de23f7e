"""Targeted data recovery from a table's change feed.

To restore a full snapshot, give a `CopyJob` a read timestamp or pass the snapshot to `sync_table`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.times import instant, parse_timestamp
from rowferry.jobs.sync import sync_table
from rowferry.jobs.write import Target, write_changes
from rowferry.model import WriteMode
from rowferry.operators.changes import ChangeSet
from rowferry.operators.feed import COMMIT_COLUMN, DELETED_COLUMN, ChangeFeed
from rowferry.operators.history import (
    find_deleted_rows,
    plan_rollback,
    join_versions_as_of,
)
from rowferry.operators.rules import OUTCOME
from rowferry.scratch import materialize
from rowferry.sources.database import Database


def restore_tables(
    source: Database, targets: Sequence[Target], as_of: str | datetime
) -> None:
    """Restore each target, in order, to a point-in-time snapshot of the same-named source table.

    The timestamp is validated for all tables before any is written. Columns not tracked in the
    history are left unchanged, and are null in reinserted rows. Only differences are written, so
    the job is idempotent and rerunning it after an interruption completes the restore.
    """
    snapshots = source.read_together([target.table for target in targets], as_of)
    for target in targets:
        sync_table(snapshots[target.table], target)


def restore_deleted_rows(
    feed: ChangeFeed, target: Target, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Reinsert the rows deleted in ``[start, end)`` with their last values.

    A key that has since been reinserted keeps its current row. Returns every before-image with its
    ``_deleted_at`` and the ``_outcome`` of its insert.
    """
    before_images = find_deleted_rows(feed, start, end)
    changes = ChangeSet(
        before_images, WriteMode.INSERT, order_by=("_deleted_at",), unique_by=feed.key
    )
    outcomes = write_changes(target, changes).outcomes
    return outcomes.select(*before_images.columns, OUTCOME)


def roll_back_writes(feed: ChangeFeed, target: Target, is_faulty: Column) -> DataFrame:
    """Roll back faulty writes for the keys that have not been modified since.

    Returns the executed plan; see `plan_rollback`.
    """
    plan = materialize(plan_rollback(feed, is_faulty, target.read()))
    before_images = plan.where("_outcome = 'reverted'").select("_before.*")
    write_changes(
        target, ChangeSet(before_images, WriteMode.UPDATE, unique_by=feed.key)
    )
    return plan


def process_restore_requests(
    feed: ChangeFeed, requests: DataFrame, time_column: str, target: Target
) -> DataFrame:
    """Process point-in-time restore requests, each for one key as of an RFC 3339 timestamp string.

    ``requests`` contains the target's key, which identifies a request, and the feed's key. Each
    request gets an ``_outcome``: ``malformed``, ``outside_window``, ``not_found``, ``deleted`` or
    ``restored``. Restored rows are inserted into the target. Returns the result of every request,
    with the target's columns.
    """
    history, spec = feed.spec.history, target.spec
    as_of = parse_timestamp(F.col(time_column))
    is_retained = as_of <= instant(history.retained_until or datetime.now(UTC))
    if history.retained_from:
        is_retained &= as_of >= instant(history.retained_from)
    parsed_df = requests.select(
        *spec.key,
        *feed.key,
        as_of.isNull().alias("_malformed"),
        F.when(is_retained, as_of).alias("_read_at"),
    )
    outcome = (
        F.when(F.col("_malformed"), "malformed")
        .when(F.isnull("_read_at"), "outside_window")
        .when(F.isnull("_version"), "not_found")
        .when(F.col("_version")[DELETED_COLUMN], "deleted")
        .otherwise("restored")
    )
    row = F.when(~F.col("_version")[DELETED_COLUMN], F.col("_version"))
    values = {name: row[name] for name in feed.values} | {
        history.commit_column: row[COMMIT_COLUMN]
    }
    joined_df = join_versions_as_of(feed, parsed_df, "_read_at").withColumns(
        {OUTCOME: outcome, **values}
    )
    result_df = materialize(joined_df.select(*spec.columns, OUTCOME))
    restored_df = result_df.where("_outcome = 'restored'").drop(OUTCOME)
    write_changes(target, ChangeSet(restored_df, WriteMode.INSERT, unique_by=spec.key))
    return result_df
