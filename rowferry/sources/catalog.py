"""A database backed by a Spark catalog, for table formats with native time travel and MERGE."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.logic import all_of
from rowferry.model import TableSpec, WriteMode
from rowferry.operators.merge import NetChanges
from rowferry.scratch import materialize
from rowferry.sources.database import Database
from rowferry.sources.files import HadoopPath


class CatalogDatabase(Database):
    """The tables in one catalog namespace. All are readable; only declared tables are writable.

    Time travel reads use ``TIMESTAMP AS OF`` and writes use ``MERGE INTO``, so both need a table
    format that supports them. Such formats rewrite only the affected files, which makes this the
    better destination for small changes to a very large table.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, tables: Iterable[TableSpec] = ()
    ) -> None:
        super().__init__(spark, namespace, tables)

    def has_applied(self, table: str, job_id: str) -> bool:
        return self._merged_mark(table, job_id).exists()

    def apply(
        self,
        table: str,
        steps: Sequence[NetChanges],
        job_id: str,
        at: datetime | None = None,
        version: str | None = None,
    ) -> None:
        if self.has_applied(table, job_id):
            return
        # The changes were validated against this table, so materialize them before modifying it.
        materialized_steps = [
            NetChanges(materialize(step.rows), step.mode) for step in steps
        ]
        for step in materialized_steps:
            self._merge(self.spec(table), step)
        self._merged_mark(table, job_id).create_text("")

    def _merged_mark(self, table: str, job_id: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.job_folder(table, job_id)}/merged")

    def _merge(self, spec: TableSpec, step: NetChanges) -> None:
        def key_matches(name: str) -> Column:
            target_col = F.col(f"{spec.name}.{name}")
            source_col = F.col(f"_change.{name}")
            return (
                target_col == source_col
                if name in spec.not_null
                else target_col.eqNullSafe(source_col)
            )

        source_values = {name: F.col(f"_change.{name}") for name in step.rows.columns}
        full_row = {name: F.lit(None) for name in spec.columns} | source_values
        assignments = full_row if step.mode is WriteMode.REPLACE else source_values
        updates = {
            name: value for name, value in assignments.items() if name not in spec.key
        }

        target = f"{self.address}.`{spec.name}`"
        merge_condition = all_of(map(key_matches, spec.key))
        writer = step.rows.alias("_change").mergeInto(target, merge_condition)
        if step.mode is WriteMode.DELETE:
            writer = writer.whenMatched().delete()
        elif updates and step.mode is not WriteMode.INSERT:
            writer = writer.whenMatched().update(updates)
        elif step.mode is WriteMode.UPDATE:
            return
        if step.mode not in (WriteMode.UPDATE, WriteMode.DELETE):
            writer = writer.whenNotMatched().insert(full_row)
        writer.merge()

    def _undeclared_tables(self) -> Iterator[str]:
        catalog_tables = self.spark.sql(f"SHOW TABLES IN {self.address}").collect()
        yield from (row.tableName for row in catalog_tables if not row.isTemporary)

    def _scan(self, table: str, at: datetime | None) -> DataFrame:
        as_of_clause = f"TIMESTAMP AS OF '{at.isoformat()}'" if at else ""
        df = self.spark.sql(f"SELECT * FROM {self.address}.`{table}` {as_of_clause}")
        return df.to(spec.schema) if (spec := self.find_spec(table)) else df
