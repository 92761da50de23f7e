"""A database backed by a directory of Parquet tables.

::

    <root>/<table>/_table.json             table definition
    <root>/<table>/<time>_<job>_<attempt>/ immutable snapshot of the full table
    <root>/<table>.parquet                 plain Parquet table, written externally

Each write adds a snapshot without modifying earlier ones. A job can therefore read the table it
writes, readers never see a partial write, and past snapshots stay readable. There is no locking, so
run only one writer per table at a time. Concurrent writes are detected but not prevented.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import (
    ConcurrentWriteError,
    JobError,
    UnknownTable,
    UnreadableTimestamp,
)
from rowferry.functions.times import MICROSECOND, to_utc_datetime
from rowferry.model import TableSpec
from rowferry.operators.merge import NetChanges, merge
from rowferry.sources.buckets import repartition_by_bucket, read_buckets, write_buckets
from rowferry.sources.database import Database
from rowferry.sources.files import (
    WriteAttempt,
    OutputFolder,
    HadoopPath,
    validate_label,
    generate_label,
)

_PARQUET_SUFFIX = ".parquet"


@dataclass(frozen=True)
class _TableDefinition:
    spec: TableSpec
    created_at: datetime
    initial_rows: str | None

    def to_json(self) -> str:
        metadata = {
            "created_at": self.created_at.isoformat(),
            "initial_rows": self.initial_rows,
        }
        return json.dumps({"table": self.spec.to_dict(), **metadata}, indent=2)

    @classmethod
    def from_json(cls, text: str) -> _TableDefinition:
        data = json.loads(text)
        spec = TableSpec.from_dict(data["table"])
        return cls(spec, to_utc_datetime(data["created_at"]), data["initial_rows"])


class ParquetDatabase(Database):
    """A collection of Parquet tables under one root directory.

    Args:
        spark: The Spark session.
        root: The root directory, on any file system accessible to all executors.
        tables: Specs for the plain ``<table>.parquet`` files under ``root``.
    """

    def __init__(
        self, spark: SparkSession, root: str, tables: Iterable[TableSpec] = ()
    ) -> None:
        self.root = HadoopPath(spark, root).absolute().rstrip("/")
        super().__init__(spark, self.root, tables)
        self._definitions: dict[str, _TableDefinition] = {}

    def create_table(self, spec: TableSpec, initial_rows: str | None = None) -> None:
        """Create a table, either empty or initialized from the Parquet data at ``initial_rows``.

        The initial data is not copied or validated, and is never modified.
        """
        definition_file = self._definition_file(spec.name)
        if definition_file.exists():
            raise JobError(f"Table {spec.name} already exists in {self.root}")
        initial_rows = initial_rows and HadoopPath(self.spark, initial_rows).absolute()
        definition = _TableDefinition(spec.checked(), datetime.now(UTC), initial_rows)
        definition_file.create_text(definition.to_json())
        self._definitions[spec.name] = definition

    def ensure_table(self, spec: TableSpec, initial_rows: str | None = None) -> None:
        """Create a table if it does not exist. An existing table must have the same spec."""
        existing_spec = self.find_spec(spec.name)
        if existing_spec is None:
            self.create_table(spec, initial_rows)
        elif existing_spec != spec:
            raise JobError(
                f"Table {spec.name} exists in {self.root} with another definition"
            )

    def plain_path(self, table: str) -> str:
        """Return the path of the plain Parquet table with this name."""
        return f"{self.root}/{table}{_PARQUET_SUFFIX}"

    def snapshots(self, table: str) -> OutputFolder:
        """Return the folder that holds the table's snapshots."""
        return OutputFolder(self.spark, f"{self.root}/{table}")

    def write_snapshot(
        self,
        table: str,
        df: DataFrame,
        job_id: str | None = None,
        at: str | datetime | None = None,
    ) -> None:
        """Write ``df`` as a full snapshot without validation, effective now or from ``at``."""
        spec = self.spec(table)
        self._store(
            spec,
            repartition_by_bucket(df, spec),
            job_id or generate_label(),
            at and to_utc_datetime(at),
        )

    def find_spec(self, table: str) -> TableSpec | None:
        if declared_spec := super().find_spec(table):
            return declared_spec
        definition = self._definition(table)
        return definition.spec if definition else None

    def job_folder(self, table: str, job_id: str) -> str:
        return f"{self.root}/{table}/_jobs/{validate_label(job_id)}"

    def read_before(self, table: str, job_id: str) -> DataFrame:
        """Read the full table as it was before the job's write, even if that write has finished."""
        snapshots = self.snapshots(table)
        job_snapshot = snapshots.find(job_id)
        return self._load(
            table,
            snapshots.newest(job_snapshot.at - MICROSECOND if job_snapshot else None),
        )

    def version(self, table: str) -> str:
        return _get_snapshot_version(self.snapshots(table).newest())

    def has_applied(self, table: str, job_id: str) -> bool:
        return self.snapshots(table).find(job_id) is not None

    def apply(
        self,
        table: str,
        steps: Sequence[NetChanges],
        job_id: str,
        at: datetime | None = None,
        version: str | None = None,
    ) -> None:
        """Merge the changes into the table and write a new snapshot, effective now or from ``at``.

        Raises:
            ConcurrentWriteError: Another job wrote to the table either since ``version``, in which
                case nothing is written, or during this write.
        """
        spec = self.spec(table)
        snapshots = self.snapshots(table)
        if snapshots.find(job_id):
            return
        base = snapshots.newest()
        if version not in (None, _get_snapshot_version(base)):
            raise ConcurrentWriteError(
                f"Job {base.label} wrote {table} after job {job_id} had begun"
            )
        base_df = (
            self._load(table, base)
            if base
            else repartition_by_bucket(self._load(table, None), spec)
        )
        steps = [
            replace(step, rows=repartition_by_bucket(step.rows, spec)) for step in steps
        ]
        self._store(spec, merge(base_df, spec, *steps), job_id, at)
        for snapshot in snapshots.finished(
            lambda attempt: base is None or attempt > base
        ):
            if snapshot.label != job_id:
                raise ConcurrentWriteError(
                    f"Jobs {job_id} and {snapshot.label} wrote {table} at once"
                )

    def _store(
        self, spec: TableSpec, df: DataFrame, job_id: str, at: datetime | None
    ) -> None:
        df = df.select(*spec.columns)
        write_fn = (
            partial(write_buckets, df, spec) if spec.buckets else df.write.parquet
        )
        self.snapshots(spec.name).write_once(job_id, write_fn, at)

    def _undeclared_tables(self) -> Iterator[str]:
        for name in HadoopPath(self.spark, self.root).names():
            yield name.removesuffix(_PARQUET_SUFFIX)

    def _scan(self, table: str, at: datetime | None) -> DataFrame:
        snapshot = self.snapshots(table).newest(at)
        if at and snapshot is None:
            definition = self._definition(table)
            if definition is None or at < definition.created_at:
                raise UnreadableTimestamp(
                    f"Table {table} has no state as old as {at.isoformat()}"
                )
        return self._load(table, snapshot)

    def _initial_rows(self, table: str) -> str | None:
        """Return the path of the table's initial data, or ``None`` if it was created empty."""
        definition = self._definition(table)
        if definition and definition.initial_rows:
            return definition.initial_rows
        if HadoopPath(self.spark, self.plain_path(table)).exists():
            return self.plain_path(table)
        if definition is None:
            raise UnknownTable(f"No table named {table} in {self.root}")
        return None

    def _load(self, table: str, snapshot: WriteAttempt | None) -> DataFrame:
        """Read a snapshot, or the table's initial data if ``snapshot`` is ``None``."""
        spec = self.find_spec(table)
        if snapshot and spec and spec.buckets:
            return read_buckets(self.spark, spec, snapshot.path)
        path = snapshot.path if snapshot else self._initial_rows(table)
        if path is None:
            return self.no_rows(table)
        reader = self.spark.read.schema(spec.schema) if spec else self.spark.read
        return reader.parquet(path)

    def _definition(self, table: str) -> _TableDefinition | None:
        if (
            table not in self._definitions
            and (definition_file := self._definition_file(table)).exists()
        ):
            self._definitions[table] = _TableDefinition.from_json(
                definition_file.read_text()
            )
        return self._definitions.get(table)

    def _definition_file(self, table: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/{table}/_table.json")


def _get_snapshot_version(snapshot: WriteAttempt | None) -> str:
    return snapshot.path if snapshot else "initial"
