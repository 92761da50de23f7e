"""The copy job: run a query on one database and apply each result row to a table by key."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from rowferry.errors import JobError
from rowferry.functions.times import to_utc_datetime
from rowferry.jobs.write import Target, WriteRun
from rowferry.model import WriteMode
from rowferry.operators.changes import ChangeSet
from rowferry.sources.database import Database
from rowferry.sources.files import validate_label, generate_label
from rowferry.sources.logs import append_log
from rowferry.sources.query import (
    SourceQuery,
    iter_referenced_tables,
    normalize_subquery,
)

_REQUIRED_OPTIONS = ("source", "sql", "destination", "table", "mode")


@dataclass(frozen=True)
class CopyJob:
    """A copy, backfill, purge or recovery of any size.

    Rejected rows fail individually; the job continues and writes the rest. Options are validated
    when the job is created, and the result schema is validated before any rows are read.

    Attributes:
        source: the database to query.
        sql: a Spark SQL query. For a delete, it must select exactly the key columns, in key order.
        destination: the database to write to, which may be the same as the source.
        table: an existing destination table, which the query may also read.
        mode: a `WriteMode` or its name.
        read_timestamp: read the source as of this RFC 3339 timestamp instead of the job start.
        report: output folder for the report, with one line per attempted change, including failures.
        failure_log: output folder for the failure log, with one line per failed change.
        dry_run: only write the report. The destination is neither read nor modified.
        order_by: result columns used to order changes with the same key. They are not written.
        job_id: idempotency key that lets an interrupted job be rerun with its changes applied once.
        in_source: push the query down to the source, which must be a SQL database. The query uses
            the source's dialect, and only its result is read.
    """

    source: Database
    sql: str
    destination: Database
    table: str
    mode: WriteMode | str
    read_timestamp: str | datetime | None = None
    report: str | None = None
    failure_log: str | None = None
    dry_run: bool = False
    order_by: tuple[str, ...] = ()
    job_id: str | None = None
    in_source: bool = False

    def __post_init__(self) -> None:
        if missing := [
            option for option in _REQUIRED_OPTIONS if not getattr(self, option)
        ]:
            raise JobError(f"Missing required option: {', '.join(missing)}")
        object.__setattr__(self, "mode", WriteMode(self.mode))
        read_timestamp = (
            to_utc_datetime(self.read_timestamp) if self.read_timestamp else None
        )
        object.__setattr__(self, "read_timestamp", read_timestamp)
        if self.job_id is not None:
            validate_label(self.job_id)
        if self.in_source and read_timestamp:
            raise JobError(
                "A query that the source evaluates must state its own read timestamp"
            )

    def run(self) -> WriteRun | None:
        """Run the job to completion and return the finished `WriteRun`, or ``None`` for a dry run."""
        if not self.dry_run:
            return self.start().finish()
        with self._one_state():
            report_df = self.preview()
            if self.report:
                append_log(
                    report_df, self.report, f"{self.job_id or generate_label()}.dry-run"
                )
        return None

    def preview(self) -> DataFrame:
        """Return the report ``line`` for every change that the job would attempt."""
        return self.changes().report(self.table)

    def changes(self) -> ChangeSet:
        """Return the query's change set, validated but not yet evaluated."""
        if self.in_source:
            spec = self.destination.find_spec(self.table)
            result_df = self.source.evaluate(
                normalize_subquery(self.sql), spec.key if spec else ()
            )
            return self._changes_of(result_df)
        return self._changes_of(
            SourceQuery(self.source, self.sql, self.read_timestamp).rows
        )

    def start(self) -> WriteRun:
        """Snapshot the job's changes and return a `WriteRun` with all of its steps pending."""
        if self.dry_run:
            raise JobError("A dry run has no write to start")
        target = Target(self.destination, self.table, self.report, self.failure_log)
        source_identity = f"{self.source.address} {self.sql} {self.read_timestamp}"
        with self._one_state():
            return WriteRun(
                target, [self._changes_for(target)], self.job_id, source_identity
            )

    def _one_state(self) -> AbstractContextManager:
        return self.source.frozen(
            None if self.in_source else iter_referenced_tables(self.source, self.sql)
        )

    def _changes_for(self, target: Target) -> ChangeSet:
        if self.in_source:
            return self.changes()
        query = SourceQuery(self.source, self.sql, self.read_timestamp)
        changes = self._changes_of(query.rows)
        key_columns = target.spec.key
        if self.read_timestamp and self.mode is WriteMode.REPLACE:
            self._refuse_to_clear_unrecorded(target, query.rows)
        return (
            replace(changes, unique_by=key_columns)
            if query.is_unique_by(key_columns)
            else changes
        )

    def _refuse_to_clear_unrecorded(self, target: Target, df: DataFrame) -> None:
        selected_columns = {name.lower() for name in df.columns}
        cleared_columns = {
            name for name in target.spec.columns if name.lower() not in selected_columns
        }
        for table in iter_referenced_tables(self.source, self.sql):
            if (
                unrecoverable_columns := cleared_columns
                & self.source.unrecorded_columns(table)
            ):
                raise JobError(
                    f"The history of {table} does not keep {', '.join(sorted(unrecoverable_columns))}, which REPLACE"
                    " would clear. Use INSERT_OR_UPDATE, or select values for them."
                )

    def _changes_of(self, df: DataFrame) -> ChangeSet:
        return ChangeSet(df, self.mode, tuple(self.order_by))
