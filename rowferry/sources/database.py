"""The database interface used by jobs, independent of the storage backend."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import JobError, UnknownTable, UnreadableTimestamp
from rowferry.functions.times import to_utc_datetime
from rowferry.model import TableSpec
from rowferry.operators.feed import ChangeFeed
from rowferry.operators.merge import NetChanges
from rowferry.scratch import get_scratch_root
from rowferry.session import get_shuffle_partitions
from rowferry.sources.files import OutputFolder, validate_label


class Database(ABC):
    """A set of tables that jobs read from and write to.

    Args:
        spark: the Spark session to use.
        address: a unique identifier for this database.
        tables: specs for tables whose keys and constraints the database cannot provide itself.
    """

    # Whether the database may reject a change that satisfies every constraint in the table spec.
    enforces_rules = False

    def __init__(
        self, spark: SparkSession, address: str, tables: Iterable[TableSpec] = ()
    ) -> None:
        self.spark = spark
        self.address = address
        self._specs = {spec.name: spec for spec in tables}

    def resolve(self, name: str) -> str:
        """Resolves a case-insensitive name from a query to the actual table name."""
        for table in chain(self._specs, self._undeclared_tables()):
            if table.lower() == name.lower():
                return table
        raise UnknownTable(f"The source has no table named {name}")

    def find_spec(self, table: str) -> TableSpec | None:
        """Returns a table's spec, if any. Tables without a spec are read-only."""
        return self._specs.get(table)

    def spec(self, table: str) -> TableSpec:
        """Returns a table's validated spec, raising `UnknownTable` if it has none."""
        if spec := self.find_spec(table):
            return spec.checked()
        raise UnknownTable(f"No keyed table named {table}")

    def read(self, table: str, at: str | datetime | None = None) -> DataFrame:
        """Reads a table's current state, or its state as of a past timestamp."""
        return self.read_together([table], at)[table]

    def read_together(
        self, tables: Iterable[str], at: str | datetime | None = None
    ) -> dict[str, DataFrame]:
        """Reads several tables, either all in their current state or all as of one past timestamp.

        Raises:
            UnreadableTimestamp: the timestamp is malformed, in the future, or outside a table's
                retention period.
        """
        if at is None:
            return self._read_present(list(tables))
        timestamp = to_utc_datetime(at)
        if timestamp > datetime.now(UTC):
            raise UnreadableTimestamp(
                f"Read timestamp is in the future: {timestamp.isoformat()}"
            )
        snapshots = {table: self._read_past(table, timestamp) for table in tables}
        if len(snapshots) == 1:
            return snapshots
        # AQE cannot split a skewed key in a join that reuses an aggregation's partitioning.
        # Coalescing to the same partition count makes Spark discard that output partitioning.
        num_partitions = get_shuffle_partitions(self.spark)
        return {
            table: (
                snapshot.coalesce(num_partitions)
                if self._has_history(table)
                else snapshot
            )
            for table, snapshot in snapshots.items()
        }

    def frozen(self, tables: Iterable[str] | None = None) -> AbstractContextManager:
        """Returns a context in which reads of ``tables`` (default: all declared) share a snapshot."""
        return nullcontext()

    def evaluate(self, sql: str, split_by: Sequence[str]) -> DataFrame:
        """Pushes a query down to the database and reads it range-partitioned by ``split_by``."""
        raise JobError("Only a SQL database can evaluate a query itself")

    def unrecorded_columns(self, table: str) -> set[str]:
        """Returns the columns missing from a table's history, and thus from its past snapshots."""
        if not self._has_history(table):
            return set()
        return set(self.spec(table).columns) - set(self.feed(table).columns)

    def ensure_table(self, spec: TableSpec) -> None:
        """Ensures a job's table is available. By default it must already exist and be declared."""
        existing_spec = self.find_spec(spec.name)
        if existing_spec is None or (existing_spec.columns, existing_spec.key) != (
            spec.columns,
            spec.key,
        ):
            raise UnknownTable(
                f"The job needs a table {spec.name} ({spec.ddl}), key {spec.key}"
            )

    def no_rows(self, table: str) -> DataFrame:
        """Returns an empty DataFrame with the table's schema.

        The optimizer knows it is empty and eliminates joins and unions with it.
        """
        return self.spark.range(1).select().to(self.spec(table).schema).limit(0)

    def version(self, table: str) -> str | None:
        """Returns the table's current version for `apply`, or None if the database enforces keys."""
        return None

    def feed(self, table: str) -> ChangeFeed:
        """Returns the change feed of a table's retained versions."""
        spec = self.spec(table)
        if spec.history is None:
            raise UnknownTable(f"Table {table} declares no history")
        return ChangeFeed.of(self.read(spec.history.table), spec)

    def job_folder(self, table: str, job_id: str) -> str:
        """Returns the directory holding the restart state of a job that writes to this table."""
        address_hash = hashlib.sha256(self.address.encode()).hexdigest()[:16]
        return f"{get_scratch_root(self.spark)}/jobs/{address_hash}/{table}/{validate_label(job_id)}"

    def read_before(self, table: str, job_id: str) -> DataFrame:
        """Returns a snapshot from before the job's write, with at least the constraint columns.

        A table that is updated in place loses its earlier state, so these columns are persisted.
        """
        spec = self.spec(table)
        constraint_columns = dict.fromkeys(
            [*spec.key, *spec.unique, *spec.foreign_keys]
        )
        return self.save_for_job(
            table, job_id, "before", self.read(table).select(*constraint_columns)
        )

    def save_for_job(
        self, table: str, job_id: str, name: str, df: DataFrame
    ) -> DataFrame:
        """Persists a DataFrame on a job's first attempt and returns that data on every attempt."""
        folder = OutputFolder(self.spark, f"{self.job_folder(table, job_id)}/{name}")
        attempt = folder.write_once(job_id, df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(attempt.path)

    def parent_keys(self, table: str, job_id: str) -> dict[str, DataFrame]:
        """Returns the valid parent keys for each foreign key column of a table."""
        return {
            column: self.read_before(parent, job_id).select(*self.spec(parent).key)
            for column, parent in self.spec(table).foreign_keys.items()
        }

    def child_links(self, table: str, job_id: str) -> list[DataFrame]:
        """Returns the foreign key columns in other tables that reference this table."""
        specs = map(self.find_spec, sorted({*self._specs, *self._undeclared_tables()}))
        return [
            self.read_before(child.name, job_id).select(column)
            for child in filter(None, specs)
            for column, parent in child.foreign_keys.items()
            if parent == table != child.name
        ]

    @abstractmethod
    def apply(
        self,
        table: str,
        steps: Sequence[NetChanges],
        job_id: str,
        at: datetime | None = None,
        version: str | None = None,
    ) -> DataFrame | None:
        """Merges net changes into a table. Idempotent for a given job ID.

        ``at`` sets the commit timestamp, if the database lets writers choose it. ``version`` is the
        table `version` that the changes were validated against. If `enforces_rules` is set, returns
        the keys whose changes the database rejected.
        """

    @abstractmethod
    def has_applied(self, table: str, job_id: str) -> bool:
        """Returns whether `apply` has completed for a job."""

    @abstractmethod
    def _scan(self, table: str, at: datetime | None) -> DataFrame:
        """Reads a table directly from the backend, optionally as of a timestamp."""

    def _undeclared_tables(self) -> Iterator[str]:
        """Lists the backend's tables. Name resolution uses this only if no declared table matches."""
        return iter(())

    def _read_present(self, tables: list[str]) -> dict[str, DataFrame]:
        return {table: self._scan(table, None) for table in tables}

    def _has_history(self, table: str) -> bool:
        spec = self.find_spec(table)
        return spec is not None and spec.history is not None

    def _read_past(self, table: str, timestamp: datetime) -> DataFrame:
        if not self._has_history(table):
            return self._scan(table, timestamp)
        history = self.spec(table).history
        retained_from = history.retained_from
        retained_until = history.retained_until
        if retained_from and timestamp < to_utc_datetime(retained_from):
            raise UnreadableTimestamp(
                f"Table {table} is not retained before {retained_from}"
            )
        if retained_until and timestamp > to_utc_datetime(retained_until):
            raise UnreadableTimestamp(
                f"The history of table {table} ends at {retained_until}"
            )
        return self.feed(table).state_at(timestamp)
