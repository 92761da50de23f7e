"""Replay an ordered backlog of changes in mixed write modes, as if applied sequentially.

No row-by-row iteration is needed. Whether or not it fails, every change except an update leaves
its key in a known state: absent after a delete, present otherwise. Each change therefore depends
only on the latest preceding non-update change, or on the target table if there is none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.errors import JobError
from rowferry.functions.lines import format_delete_line, format_write_line
from rowferry.functions.logic import all_of
from rowferry.model import TableSpec, WriteMode
from rowferry.operators.binding import BAD_COLUMN, ColumnBinding, bind_columns
from rowferry.operators.changes import ChangeSet
from rowferry.operators.joins import skew_aware_join
from rowferry.operators.merge import NetChanges
from rowferry.operators.sequences import add_running_max
from rowferry.operators.skew import measure_key_distribution
from rowferry.scratch import materialize


@dataclass(frozen=True)
class ReplayResult:
    """The net changes of a replayed backlog, along with its failed and accepted changes.

    Attributes:
        steps: the net changes to merge into the table. Each key appears in at most one step.
        failure_lines: the report ``line`` of each failed change.
        accepted: the key and ``_line`` of each accepted change.
    """

    steps: list[NetChanges]
    failure_lines: DataFrame
    accepted: DataFrame

    def lines_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the report ``line`` of every accepted change to the given keys."""
        return (
            skew_aware_join(self.accepted, keys_df, keys_df.columns, "semi")
            .select("_line")
            .toDF("line")
        )


def replay_backlog(
    target_df: DataFrame,
    backlog_df: DataFrame,
    spec: TableSpec,
    order_column: str,
    mode_column: str,
) -> ReplayResult:
    """Replay a backlog of changes against the target table.

    ``order_column`` holds a unique integer sequence number, and ``mode_column`` holds each
    change's write mode. All other columns are input values, starting with the key. A change with
    a null sequence number, an unknown mode or an invalid value fails without affecting the others.
    Deleting a key that no row can have, such as null, is a no-op rather than a failure.
    """
    changes = ChangeSet(
        backlog_df, WriteMode.INSERT_OR_UPDATE, order_by=(order_column, mode_column)
    )
    binding = bind_columns(changes, spec)
    starts_with_key = set(list(binding.slots)[: len(spec.key)]) == set(spec.key)
    if not starts_with_key or binding.omitted_required_columns:
        raise JobError(
            f"A backlog holds the key of {spec.name}, then columns that make a row"
        )
    if spec.has_rules_across_rows:
        raise JobError(
            f"A backlog cannot keep the unique columns and foreign keys of {spec.name}"
        )
    position, mode = map(F.col, changes.order_slots)

    is_key_castable = all_of(
        F.isnull(binding.slots[name]) | F.isnotnull(name) for name in spec.key
    )
    has_valid_values = F.when(mode == WriteMode.DELETE, is_key_castable).otherwise(
        F.isnull(BAD_COLUMN)
    )
    is_valid = (
        position.isNotNull() & mode.isin(*WriteMode) & has_valid_values
    ).eqNullSafe(True)
    converted_df = binding.converted()
    flagged_df = materialize(
        _flag_failures(converted_df.where(is_valid), target_df, binding)
    )
    failed_df = (
        flagged_df.where("_fails")
        .drop("_fails")
        .unionByName(converted_df.where(~is_valid))
    )
    accepted_df = flagged_df.where("NOT _fails")
    line = _line(binding)
    return ReplayResult(
        _compute_net_changes(accepted_df, binding),
        failed_df.select(line.alias("line")),
        accepted_df.select(*spec.key, line.alias("_line")),
    )


def _flag_failures(
    valid_df: DataFrame, target_df: DataFrame, binding: ColumnBinding
) -> DataFrame:
    """Add ``_fails``, which is true for inserts of existing keys and updates of missing keys."""
    spec = binding.spec
    position, mode = map(F.col, binding.changes.order_slots)
    non_update_change = F.when(
        mode != WriteMode.UPDATE, F.struct(position, mode.alias("mode"))
    )
    sequenced_df = add_running_max(
        valid_df, spec, position, non_update_change, "_previous"
    )
    target_keys_df = target_df.select(*spec.key, F.lit(True).alias("_stored"))
    joined_df = skew_aware_join(
        sequenced_df,
        target_keys_df,
        spec.key,
        load=measure_key_distribution(valid_df, spec.key),
    )
    key_exists = F.coalesce(
        F.col("_previous.mode") != WriteMode.DELETE, "_stored", F.lit(False)
    )
    is_failure = F.when(key_exists, mode == WriteMode.INSERT).otherwise(
        mode == WriteMode.UPDATE
    )
    return joined_df.select(*valid_df.columns, is_failure.alias("_fails"))


def _compute_net_changes(
    accepted_df: DataFrame, binding: ColumnBinding
) -> list[NetChanges]:
    """Reduce each key to its latest change; any delete or replace also discards the existing row."""
    key = binding.spec.key
    position, mode = map(F.col, binding.changes.order_slots)
    has_delete_or_replace = F.bool_or(
        mode.isin(WriteMode.DELETE, WriteMode.REPLACE)
    ).alias("_wiped")
    latest_row = F.max_by(
        F.when(mode != WriteMode.DELETE, F.struct(*binding.slots)), position
    )
    latest_df = materialize(
        accepted_df.groupBy(*key).agg(latest_row.alias("_row"), has_delete_or_replace)
    )
    writes_df = latest_df.where(F.isnotnull("_row"))
    return [
        NetChanges(latest_df.where(F.isnull("_row")).select(*key), WriteMode.DELETE),
        NetChanges(writes_df.where("_wiped").select("_row.*"), WriteMode.REPLACE),
        NetChanges(
            writes_df.where("NOT _wiped").select("_row.*"), WriteMode.INSERT_OR_UPDATE
        ),
    ]


def _line(binding: ColumnBinding) -> Column:
    spec = binding.spec
    supplied = binding.changes.supplied
    mode = F.col(binding.changes.order_slots[1])
    key_slots = [binding.slots[column] for column in spec.key]
    delete_line = format_delete_line(
        spec.name, {slot: supplied[slot] for slot in key_slots}
    )
    write_line = format_write_line(
        F.coalesce(F.lower(mode), F.lit("NULL")), spec.name, supplied
    )
    return F.when(mode == WriteMode.DELETE, delete_line).otherwise(write_line)
