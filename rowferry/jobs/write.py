"""Write change sets to a table, along with the report and the failure log."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from rowferry.errors import JobError
from rowferry.model import TableSpec, WriteMode
from rowferry.operators.changes import ChangeSet, cast_null_types
from rowferry.operators.joins import join_by_key
from rowferry.operators.merge import NetChanges
from rowferry.operators.rules import ForeignKeyReferences
from rowferry.operators.screening import (
    Counts,
    Screening,
    count_outcomes,
    needs_stored_rows,
)
from rowferry.plan_facts import is_deterministic_scan
from rowferry.scratch import materialize
from rowferry.session import run_concurrently
from rowferry.sources.database import Database
from rowferry.sources.files import OutputFolder, HadoopPath, generate_label
from rowferry.sources.logs import append_log


@dataclass(frozen=True)
class Target:
    """A destination table and the locations of its write logs.

    Attributes:
        database: the database containing the table.
        table: the table name.
        report: a directory for the report, with one line per attempted change, including failures.
        failure_log: a directory for the failure log, with one line per failed change.
    """

    database: Database
    table: str
    report: str | None = None
    failure_log: str | None = None

    @property
    def spec(self) -> TableSpec:
        """The table's definition."""
        return self.database.spec(self.table)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self.database.read(self.table)

    def log_failures(self, lines: DataFrame, job_id: str) -> None:
        """Append a job's lines to the failure log, if one is configured."""
        if self.failure_log:
            append_log(lines, self.failure_log, job_id)

    def send(
        self,
        steps: Sequence[NetChanges],
        job_id: str,
        timestamp: datetime | None = None,
    ) -> DataFrame | None:
        """Apply changes that need no validation, skipping the write if there are none.

        Logs the changes rejected by the database and returns their keys, as `Database.apply` does.
        """
        if _union_by_name([step.rows.select() for step in steps]).isEmpty():
            return None
        rejected_keys = self.database.apply(self.table, steps, job_id, timestamp)
        if rejected_keys is not None:
            failed_changes = [
                ChangeSet(
                    join_by_key(step.rows, rejected_keys, self.spec, "semi"), step.mode
                )
                for step in steps
            ]
            lines = _union_by_name(
                [changes.report(self.table) for changes in failed_changes]
            )
            self.log_failures(lines, f"{job_id}.refused")
        return rejected_keys


class WriteRun:
    """A single write of change sets to a table. The change sets must have disjoint keys.

    Creating the run snapshots the changes, so that the table and both logs see the same rows even
    if the query is non-deterministic or an executor is lost. A deterministic file scan is used as
    is; anything else is materialized once.

    Args:
        target: the table and its logs.
        change_sets: the changes to apply.
        job_id: makes the run restartable. A later run with the same id reuses the saved changes
            and only performs the unfinished steps.
        description: identifies the job, so that a different job is not mistaken for a restart.
    """

    def __init__(
        self,
        target: Target,
        change_sets: Sequence[ChangeSet],
        job_id: str | None = None,
        description: str = "",
    ) -> None:
        self.target = target
        self.job_id = job_id or generate_label()
        self._spark = target.database.spark
        self._spec = target.spec
        self._is_restartable = job_id is not None
        self._change_sets = [
            self._fix(changes, index, description)
            for index, changes in enumerate(change_sets)
        ]
        self._version = target.database.version(target.table)
        self._screenings = self._screen()

    def finish(self) -> WriteRun:
        """Run all remaining steps."""
        if self._is_restartable or self.target.database.enforces_rules:
            # Failures are only final once the table is written: the database may reject more rows,
            # and the table may have changed before a restart.
            run_concurrently(self._spark, self.store, self.write_report)
            self.write_failure_log()
        else:
            run_concurrently(
                self._spark, self.store, self.write_report, self.write_failure_log
            )
        return self

    def store(self) -> None:
        """Write the accepted changes, skipping the write if no change set can modify the table."""
        if not any(screening.can_change_table for screening in self._screenings):
            return
        steps = [screening.net_changes for screening in self._screenings]
        database = self.target.database
        table = self.target.table
        rejected_keys = database.apply(table, steps, self.job_id, version=self._version)
        for screening in self._screenings:
            screening.refused_keys = rejected_keys

    def write_report(self) -> None:
        """Write the report, if the target has one."""
        if self.target.report:
            lines = _union_by_name(
                [changes.report(self.target.table) for changes in self._change_sets]
            )
            append_log(lines, self.target.report, self.job_id)

    def write_failure_log(self) -> None:
        """Write the failure log, if the target has one."""
        if self.target.failure_log:
            lines = _union_by_name(
                [screening.failure_lines for screening in self._screenings]
            )
            self.target.log_failures(lines, self.job_id)

    @property
    def outcomes(self) -> DataFrame:
        """Every input change, with ``_outcome`` and ``_bad_column`` appended."""
        return _union_by_name([screening.outcomes for screening in self._screenings])

    @property
    def rejected(self) -> DataFrame:
        """The rows of `outcomes` that failed."""
        return _union_by_name([screening.rejected for screening in self._screenings])

    def counts(self) -> Counts:
        """Count the attempted, applied, superseded and rejected changes. Costs an extra pass."""
        return count_outcomes(self.outcomes)

    def write_counts(self, output_dir: str) -> None:
        """Write `counts` to ``<job id>.json`` in a directory, unless the file already exists."""
        path = HadoopPath(self._spark, f"{output_dir}/{self.job_id}.json")
        if not path.exists():
            path.create_text(json.dumps(asdict(self.counts())))

    def _screen(self) -> list[Screening]:
        database, spec = self.target.database, self._spec
        if any(needs_stored_rows(changes, spec) for changes in self._change_sets):
            existing_df = database.read_before(spec.name, self.job_id)
        else:
            existing_df = database.no_rows(spec.name)
        has_deletes = any(
            changes.mode is WriteMode.DELETE for changes in self._change_sets
        )
        references = ForeignKeyReferences(
            database.parent_keys(spec.name, self.job_id),
            database.child_links(spec.name, self.job_id) if has_deletes else (),
        )
        screenings = [
            Screening(existing_df, changes, spec, references)
            for changes in self._change_sets
        ]
        if self.target.failure_log:
            for screening in screenings:
                screening.save_costly_decisions()
        return screenings

    def _fix(self, changes: ChangeSet, index: int, description: str) -> ChangeSet:
        if not self._is_restartable and is_deterministic_scan(changes.rows):
            return changes
        df = cast_null_types(changes.slotted())
        if self._is_restartable:
            signature = [
                description,
                changes.mode,
                changes.order_by,
                changes.rows.dtypes,
            ]
            snapshot_df = self._save_for_restart(
                df, f"changes-{index}", repr(signature)
            )
        else:
            snapshot_df = materialize(df)
        return replace(changes, rows=snapshot_df.toDF(*changes.rows.columns))

    def _save_for_restart(self, df: DataFrame, name: str, signature: str) -> DataFrame:
        job_folder = self.target.database.job_folder(self.target.table, self.job_id)
        folder = OutputFolder(self._spark, f"{job_folder}/{name}")
        fingerprint = hashlib.sha256(signature.encode()).hexdigest()[:16]
        if (previous := folder.newest()) and previous.label != fingerprint:
            raise JobError(f"Job id {self.job_id} was already used for a different job")
        output = folder.write_once(fingerprint, df.write.parquet)
        return self._spark.read.schema(df.schema).parquet(output.path)


def write_changes(
    target: Target,
    *change_sets: ChangeSet,
    job_id: str | None = None,
    description: str = "",
) -> WriteRun:
    """Apply change sets to a table in a single write, and write the target's logs."""
    return WriteRun(target, change_sets, job_id, description).finish()


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
