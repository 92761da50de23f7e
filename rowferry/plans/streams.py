"""Streaming jobs that incrementally update tables from incoming files.

Each job processes the files available in its input directory in micro-batches and returns the
table it maintains. When rerun with the same workspace, it resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from rowferry.model import TableSpec
from rowferry.operators.feed import ChangeFeed
from rowferry.plans.tables import (
    DEST_ENTRIES,
    DEST_ROWS,
    PURGE_REQUESTS,
    SOURCE_ROWS,
    SOURCE_VERSIONS_DDL,
    STAGED_ROWS,
)
from rowferry.plans.workspace import Workspace
from rowferry.streaming.audit import monitor_lag, read_journal, report_versions
from rowferry.streaming.batches import FileStreamSource, StreamConfig
from rowferry.streaming.replicate import maintain_totals, replicate
from rowferry.streaming.requests import load_validated, purge

LATENESS_THRESHOLD = timedelta(minutes=10)

LOADED_ROWS = TableSpec(
    "loaded_rows",
    "row_key BIGINT NOT NULL, stage_id BIGINT, row_value VARCHAR(200), valid_changes BIGINT",
    key=("row_key",),
)


def replicate_rows(workspace: Workspace, source: FileStreamSource) -> DataFrame:
    """Replicates the source's change feed to the destination table."""
    target = workspace.clone(DEST_ROWS)
    feed = _read_change_feed(workspace, source)
    config = _build_stream_config(workspace, target.table)
    replicate(feed, workspace.destination, target.table, config).awaitTermination()
    return target.read()


def total_by_owner(workspace: Workspace, source: FileStreamSource) -> DataFrame:
    """Maintains the live row count and total amount per owner."""
    database = workspace.destination
    table = "owner_totals"
    feed = _read_change_feed(workspace, source)
    config = _build_stream_config(workspace, table)
    maintain_totals(
        feed, "owner_id", "amount", database, table, config
    ).awaitTermination()
    return database.read(table).select("owner_id", "live_rows", "total_amount")


def watch_feed_lag(workspace: Workspace, source: FileStreamSource) -> DataFrame:
    """Maintains hourly write, delete and delivery lag metrics for the change feed."""
    database = workspace.destination
    table = "feed_lag"
    feed = _read_change_feed(workspace, source)
    config = _build_stream_config(workspace, table)
    monitor_lag(
        feed, "arrived_at", LATENESS_THRESHOLD, database, table, config
    ).awaitTermination()
    return database.read(table)


def audit_feed(workspace: Workspace, source: FileStreamSource) -> DataFrame:
    """Appends one report line per version and returns the lines with their keys and timestamps."""
    report_path = f"{workspace.folder}/reports/feed"
    journal_path = f"{workspace.folder}/journal"
    feed = _read_change_feed(workspace, source)
    config = _build_stream_config(workspace, "audit")
    report_versions(
        feed, "dest_rows", ["row_value"], report_path, journal_path, config
    ).awaitTermination()
    return read_journal(workspace.spark, journal_path, SOURCE_ROWS)


def load_staged(workspace: Workspace, source: FileStreamSource) -> DataFrame:
    """Upserts the latest valid staged row per key and logs the invalid rows."""
    target = workspace.empty(LOADED_ROWS)
    load_validated(
        source.read(workspace.spark, STAGED_ROWS.ddl).select(
            "row_key", "stage_id", "row_value"
        ),
        order_column="stage_id",
        count_column="valid_changes",
        database=workspace.destination,
        table=target.table,
        failure_log=target.failure_log,
        schedule=_build_stream_config(workspace, target.table),
    ).awaitTermination()
    return target.read()


def purge_entries(workspace: Workspace, source: FileStreamSource) -> DataFrame:
    """Deletes the requested entries from the destination and returns the deletion receipts."""
    table = workspace.clone(DEST_ENTRIES).table
    keys_df = source.read(workspace.spark, PURGE_REQUESTS.ddl).drop("request_id")
    purge(
        keys_df,
        "requested_at",
        workspace.destination,
        table,
        _build_stream_config(workspace, table),
    ).awaitTermination()
    return workspace.destination.read(f"{table}_receipts")


def _read_change_feed(workspace: Workspace, source: FileStreamSource) -> ChangeFeed:
    return ChangeFeed.of(source.read(workspace.spark, SOURCE_VERSIONS_DDL), SOURCE_ROWS)


def _build_stream_config(workspace: Workspace, stream_name: str) -> StreamConfig:
    return StreamConfig(f"{workspace.folder}/checkpoints/{stream_name}")
