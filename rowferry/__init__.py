"""Bulk, query-driven changes to keyed tables: copy, backfill, purge and recover with Spark."""

from rowferry.errors import (
    JobError,
    UnknownTable,
    UnreadableTimestamp,
    UnwritableResult,
)
from rowferry.jobs.copy import CopyJob
from rowferry.jobs.write import Target, WriteRun, write_changes
from rowferry.model import History, Outcome, TableSpec, WriteMode
from rowferry.operators.changes import ChangeSet
from rowferry.operators.feed import ChangeFeed
from rowferry.operators.screening import Counts, Screening
from rowferry.session import build_session
from rowferry.sources.catalog import CatalogDatabase
from rowferry.sources.database import Database
from rowferry.sources.logs import read_log
from rowferry.sources.parquet import ParquetDatabase

__all__ = [
    "CatalogDatabase",
    "ChangeFeed",
    "ChangeSet",
    "CopyJob",
    "Counts",
    "Database",
    "History",
    "JobError",
    "Outcome",
    "ParquetDatabase",
    "Screening",
    "TableSpec",
    "Target",
    "UnknownTable",
    "UnreadableTimestamp",
    "UnwritableResult",
    "WriteMode",
    "WriteRun",
    "build_session",
    "read_log",
    "write_changes",
]
