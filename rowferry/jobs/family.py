"""Cascading copy and delete of selected parent rows and their child rows in other tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.jobs.write import Target, write_changes
from rowferry.model import WriteMode
from rowferry.operators.changes import ChangeSet
from rowferry.operators.joins import skew_aware_join
from rowferry.session import run_concurrently
from rowferry.sources.database import Database
from rowferry.sources.parquet import ParquetDatabase


@dataclass(frozen=True)
class TableGroup:
    """A parent table and the child tables that reference it.

    Attributes:
        parent: the parent table name.
        id_column: the parent's primary key, which is also the foreign key in every child table.
        children: the child table names.
    """

    parent: str
    id_column: str
    children: tuple[str, ...]

    @property
    def tables(self) -> tuple[str, ...]:
        """The parent and child table names."""
        return (self.parent, *self.children)

    def owned_by(self, parents_df: DataFrame, df: DataFrame) -> DataFrame:
        """Filter any table in the group to the rows that belong to the given distinct parents."""
        return skew_aware_join(
            df, parents_df.select(self.id_column), [self.id_column], "semi"
        )

    def count_owned(
        self, parents_df: DataFrame, dfs_by_table: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Add one column per table with each parent's row count in that table."""
        for table, df in dfs_by_table.items():
            counts_df = df.groupBy(self.id_column).agg(F.count("*").alias(table))
            parents_df = parents_df.join(counts_df, self.id_column, "left").fillna(
                0, [table]
            )
        return parents_df


def cascade_copy(
    group: TableGroup,
    parents_df: DataFrame,
    source: Database,
    destination: ParquetDatabase,
) -> DataFrame:
    """Create the group's tables in a new database and copy the given parents and their child rows.

    Returns the parents with one column per child table holding the number of rows written.
    """

    def copy_table(table: str) -> None:
        destination.create_table(source.spec(table).renamed(table))
        destination.write_snapshot(
            table, group.owned_by(parents_df, source.read(table))
        )

    run_concurrently(
        source.spark, *[partial(copy_table, table) for table in group.tables]
    )
    return group.count_owned(parents_df, destination.read_together(group.children))


def delete_members(
    group: TableGroup,
    parents_df: DataFrame,
    database: ParquetDatabase,
    report_dir: str | None = None,
) -> DataFrame:
    """Delete the given parents and their child rows, with one report per table in ``report_dir``.

    Child rows are deleted first, so an interrupted job leaves no orphans and is safe to rerun.
    Returns the parents with one column per child table holding the number of rows deleted.
    """

    def delete_rows(table: str, df: DataFrame) -> None:
        key_columns = database.spec(table).key
        matched_df = group.owned_by(
            parents_df, df.select(*dict.fromkeys([*key_columns, group.id_column]))
        )
        target = Target(database, table, report_dir and f"{report_dir}/{table}")
        write_changes(
            target,
            ChangeSet(
                matched_df.select(*key_columns), WriteMode.DELETE, unique_by=key_columns
            ),
        )

    child_dfs = database.read_together(group.children)
    run_concurrently(
        database.spark, *[partial(delete_rows, *child) for child in child_dfs.items()]
    )
    delete_rows(group.parent, database.read(group.parent))
    return group.count_owned(parents_df, child_dfs)
