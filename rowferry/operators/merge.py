"""The five write modes, implemented as joins between a table and validated changes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.model import TableSpec, WriteMode
from rowferry.operators.joins import join_by_key, join_changes_to_stored


@dataclass(frozen=True)
class NetChanges:
    """Validated changes, at most one per key, using the target table's column names and types.

    Inserts never contain a key that already exists in the table. Updates and deletes may contain
    keys that do not exist; those have no effect.
    """

    rows: DataFrame
    mode: WriteMode


def merge(stored: DataFrame, spec: TableSpec, *batches: NetChanges) -> DataFrame:
    """Apply each batch of net changes in order and return the resulting table.

    The table is always the streamed side of a left or anti join, never part of a full outer join.
    Spark can therefore broadcast a small change set and avoid shuffling the table.
    """
    for mode, group in groupby(
        _decompose_changes(batches, spec), lambda batch: batch.mode
    ):
        change_dfs = [batch.rows for batch in group]
        if mode is WriteMode.DELETE:
            stored = join_by_key(
                stored, reduce(DataFrame.unionByName, change_dfs), spec, "anti"
            )
            continue
        for changes in change_dfs:
            stored = _apply_write_mode(stored, changes, spec, mode)
    return stored


def _decompose_changes(
    batches: Iterable[NetChanges], spec: TableSpec
) -> Iterator[NetChanges]:
    """Split replaces and full-row upserts into delete + insert, so deletes can share a join."""
    for batch in batches:
        has_all_columns = len(batch.rows.columns) == len(spec.columns)
        is_full_row_upsert = (
            batch.mode is WriteMode.INSERT_OR_UPDATE and has_all_columns
        )
        if is_full_row_upsert or batch.mode is WriteMode.REPLACE:
            yield NetChanges(batch.rows.select(*spec.key), WriteMode.DELETE)
            yield NetChanges(batch.rows, WriteMode.INSERT)
        else:
            yield batch


def _apply_write_mode(
    stored: DataFrame, changes: DataFrame, spec: TableSpec, mode: WriteMode
) -> DataFrame:
    if mode is WriteMode.INSERT:
        return _append(stored, changes)
    updated = _update_matched_rows(stored, changes, spec)
    if mode is WriteMode.UPDATE:
        return updated
    return _append(
        updated, join_changes_to_stored(changes, stored.select(*spec.key), spec, "anti")
    )


def _append(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    return stored.unionByName(new_rows, allowMissingColumns=True)


def _update_matched_rows(
    stored: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Update the supplied columns of matched rows. A supplied null overwrites the stored value."""
    update_columns = [name for name in changes.columns if name not in spec.key]
    if not update_columns:
        return stored
    patches = changes.select(*spec.key, F.struct(*update_columns).alias("_patch"))
    is_unmatched = F.isnull("_patch")
    assignments = {
        name: F.when(is_unmatched, F.col(name)).otherwise(F.col(f"_patch.{name}"))
        for name in update_columns
    }
    return (
        join_by_key(stored, patches, spec, "left")
        .withColumns(assignments)
        .drop("_patch")
    )
