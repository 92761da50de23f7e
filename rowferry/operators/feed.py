"""Change feeds: one full row image per write to a table, unordered and possibly duplicated."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from rowferry.errors import JobError
from rowferry.functions.casts import try_cast_value
from rowferry.functions.times import instant
from rowferry.model import TableSpec
from rowferry.operators.skew import select_top_per_key

COMMIT_COLUMN = "_commit"
DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class ChangeFeed:
    """The version history of a table's rows, as a batch or streaming DataFrame.

    A version is identified by its key and commit timestamp; rows that share both are duplicates.

    Attributes:
        rows: the versions, with the commit timestamp in `COMMIT_COLUMN` and a delete flag in
            `DELETED_COLUMN`.
        spec: the spec of the table that was written to.
    """

    rows: DataFrame
    spec: TableSpec

    @classmethod
    def of(cls, versions: DataFrame, spec: TableSpec) -> ChangeFeed:
        """Create a feed from versions in the layout described by ``spec.history``."""
        if spec.history is None:
            raise JobError(f"Table {spec.name} declares no history")
        commit_ts = cls(versions, spec).commit_of(versions)
        is_deleted = F.expr(spec.history.deleted_when).eqNullSafe(True)
        return cls(
            versions.withColumns(
                {COMMIT_COLUMN: commit_ts, DELETED_COLUMN: is_deleted}
            ),
            spec,
        )

    @property
    def key(self) -> tuple[str, ...]:
        """The table's key columns."""
        return self.spec.key

    @property
    def columns(self) -> list[str]:
        """The table columns present in the feed, including the key."""
        feed_columns = self.rows.columns
        return [name for name in self.spec.columns if name in feed_columns]

    @property
    def values(self) -> list[str]:
        """The table columns present in the feed, excluding the key and the commit timestamp."""
        version_key = {*self.key, self.spec.history.commit_column}
        return [name for name in self.columns if name not in version_key]

    def commit_of(self, df: DataFrame) -> Column:
        """Return the commit column of the feed, the table or a replica, cast to a timestamp."""
        field = df.schema[self.spec.history.commit_column]
        return try_cast_value(F.col(field.name), field.dataType, TimestampType())

    def where(self, condition: Column) -> ChangeFeed:
        """Filter the feed to versions that match a condition."""
        return replace(self, rows=self.rows.where(condition))

    def until(self, as_of: str | datetime) -> ChangeFeed:
        """Filter the feed to versions committed at or before ``as_of``."""
        return self.where(F.col(COMMIT_COLUMN) <= instant(as_of))

    def during(self, start: str | datetime, end: str | datetime) -> ChangeFeed:
        """Filter the feed to versions committed from ``start`` (inclusive) to ``end`` (exclusive)."""
        return self.where(
            (F.col(COMMIT_COLUMN) >= instant(start))
            & (F.col(COMMIT_COLUMN) < instant(end))
        )

    def select(self, *columns: str) -> DataFrame:
        """Select the key, `COMMIT_COLUMN`, `DELETED_COLUMN` and ``columns``; keep duplicate rows."""
        return self.rows.select(
            *dict.fromkeys([*self.key, COMMIT_COLUMN, DELETED_COLUMN, *columns])
        )

    def newest(self, **group_by: Column) -> DataFrame:
        """Return the latest version per key and any ``group_by`` columns, including deletes."""
        order_columns = [COMMIT_COLUMN, DELETED_COLUMN, *self.columns]
        return select_top_per_key(
            self.rows.withColumns(group_by), [*self.key, *group_by], order_columns
        )

    def state_at(self, as_of: str | datetime) -> DataFrame:
        """Return a snapshot of the table at ``as_of``, including commits at exactly that time."""
        return (
            self.until(as_of)
            .newest()
            .where(~F.col(DELETED_COLUMN))
            .select(*self.columns)
        )
