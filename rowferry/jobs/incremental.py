"""Incremental sync: keep a replica current by applying net changes between fixed cutoffs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.times import TimeGrid
from rowferry.jobs.write import Target
from rowferry.model import WriteMode
from rowferry.operators.feed import DELETED_COLUMN, ChangeFeed
from rowferry.operators.history import net_changes_by_tick
from rowferry.operators.merge import NetChanges
from rowferry.scratch import materialize
from rowferry.sources.database import Database
from rowferry.sources.files import HadoopPath


def get_last_cutoff(destination: Database, table: str) -> datetime | None:
    """Return the cutoff of the latest checkpointed run, or None if there is none."""
    checkpoints = HadoopPath(
        destination.spark, _checkpoint_dir(destination, table)
    ).names()
    return max(map(datetime.fromisoformat, checkpoints), default=None)


def run_incremental_sync(
    feed: ChangeFeed,
    destination: Database,
    table: str,
    cutoffs: TimeGrid,
    failure_log: str | None = None,
) -> DataFrame:
    """Run one incremental sync for each pending cutoff.

    After each run the table matches the feed's state as of that cutoff, including late-arriving
    versions. The feed is read once for all pending runs. Each run sends only its own changes,
    under a job id derived from its cutoff, so a restart can neither skip nor repeat it. Changes
    rejected by the database are written to ``failure_log``.

    Returns the changes sent by these runs, each with its ``_cutoff`` and ``_write_mode``.
    """
    target = Target(destination, table, failure_log=failure_log)
    key = target.spec.key
    is_delete = F.col(DELETED_COLUMN)
    last_cutoff = get_last_cutoff(destination, table)
    start_index = (
        max((last_cutoff - cutoffs.first) // cutoffs.step + 1, 0) if last_cutoff else 0
    )
    if destination.has_applied(table, _cutoff_job_id(cutoffs.at(start_index))):
        _write_checkpoint(target, cutoffs.at(start_index))
        start_index += 1

    num_pending = cutoffs.count - start_index
    ticks = TimeGrid(cutoffs.at(start_index), cutoffs.step, max(num_pending, 1))
    changes = net_changes_by_tick(feed, ticks, target.read())
    changes = materialize(changes, "_tick") if num_pending > 0 else changes.limit(0)
    for tick in range(num_pending):
        batch_df = changes.where(F.col("_tick") == tick)
        cutoff = ticks.at(tick)
        steps = [
            NetChanges(batch_df.where(is_delete).select(*key), WriteMode.DELETE),
            NetChanges(
                batch_df.where(~is_delete).select(*feed.columns),
                WriteMode.INSERT_OR_UPDATE,
            ),
        ]
        target.send(steps, _cutoff_job_id(cutoff), cutoff)
        _write_checkpoint(target, cutoff)

    mode = F.when(is_delete, WriteMode.DELETE).otherwise(WriteMode.INSERT_OR_UPDATE)
    return changes.select(
        ticks.time_of(F.col("_tick")).alias("_cutoff"),
        *key,
        mode.alias("_write_mode"),
        *[
            F.when(~is_delete, F.col(name)).alias(name)
            for name in feed.columns
            if name not in key
        ],
    )


def _format_cutoff(cutoff: datetime) -> str:
    return f"{cutoff.astimezone(UTC):%Y%m%dT%H%M%S.%f}Z"


def _cutoff_job_id(cutoff: datetime) -> str:
    return f"cutoff-{_format_cutoff(cutoff)}"


def _checkpoint_dir(destination: Database, table: str) -> str:
    return destination.job_folder(table, "cutoffs")


def _write_checkpoint(target: Target, cutoff: datetime) -> None:
    checkpoint_dir = _checkpoint_dir(target.database, target.table)
    HadoopPath(
        target.database.spark, f"{checkpoint_dir}/{_format_cutoff(cutoff)}"
    ).create_text("")
