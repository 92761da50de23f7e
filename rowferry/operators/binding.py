"""Map a change set's columns to a table's schema, and cast and validate their values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.casts import violates_constraints, try_cast_value
from rowferry.functions.logic import first_matching_label
from rowferry.model import Outcome, TableSpec, WriteMode
from rowferry.operators.changes import ChangeSet

BAD_COLUMN = "_bad_column"


@dataclass(frozen=True)
class ColumnBinding:
    """A mapping between a change set's columns and the target table's columns.

    Attributes:
        changes: the change set.
        spec: the target table's spec.
        slots: maps each supplied table column to its slot (positional alias), in query order.
        misfit: the outcome that every change fails with, if the schemas are incompatible.
    """

    changes: ChangeSet
    spec: TableSpec
    slots: dict[str, str]
    misfit: Outcome | None = None

    @property
    def omitted_required_columns(self) -> list[str]:
        """The ``NOT NULL`` columns that the change set does not supply."""
        return sorted(self.spec.not_null - self.slots.keys())

    @property
    def keys_are_distinct(self) -> bool:
        """Whether the keys are known to be unique without scanning the changes."""
        fields = self.changes.fields
        uncast_key_columns = {
            fields[self.slots[column]].name.lower()
            for column in self.spec.key
            if fields[self.slots[column]].dataType == self.spec.schema[column].dataType
        }
        unique_by = {name.lower() for name in self.changes.unique_by}
        return bool(unique_by) and unique_by <= uncast_key_columns

    def converted(self) -> DataFrame:
        """Return the slot columns, followed by their values cast and renamed to the table's schema.

        `BAD_COLUMN` names the first column that fails validation, and is null for a valid change.
        """
        fields = self.changes.fields
        cast_columns, violations = [], []
        for column, slot in self.slots.items():
            raw_value = F.col(slot)
            source_type = fields[slot].dataType
            target_type = self.spec.schema[column].dataType
            cast_value = try_cast_value(raw_value, source_type, target_type)
            cast_columns.append(cast_value.alias(column))
            if self.changes.mode is not WriteMode.DELETE:
                violations.append(
                    (
                        column,
                        violates_constraints(raw_value, source_type, self.spec, column),
                    )
                )
            elif source_type != target_type:
                # A delete stores nothing, so a key that violates a constraint just matches no row.
                violations.append((column, raw_value.isNotNull() & cast_value.isNull()))
        if (
            self.changes.mode in (WriteMode.INSERT, WriteMode.REPLACE)
            and not self.misfit
        ):
            violations += [
                (column, F.lit(True)) for column in self.omitted_required_columns
            ]
        bad_column = first_matching_label(
            (name, condition) for name, condition in violations if condition is not None
        )
        return self.changes.slotted().select(
            "*", *cast_columns, bad_column.alias(BAD_COLUMN)
        )


def bind_columns(changes: ChangeSet, spec: TableSpec) -> ColumnBinding:
    """Bind columns to the table's key by position for deletes, and by name for other writes."""
    supplied = changes.supplied
    if changes.mode is WriteMode.DELETE:
        if len(supplied) != len(spec.key):
            return ColumnBinding(changes, spec, {}, Outcome.KEY_MISMATCH)
        return ColumnBinding(changes, spec, dict(zip(spec.key, supplied, strict=True)))

    canonical_names = {column.lower(): column for column in spec.columns}
    if any(field.name.lower() not in canonical_names for field in supplied.values()):
        return ColumnBinding(changes, spec, {}, Outcome.UNKNOWN_COLUMN)
    slots = {
        canonical_names[field.name.lower()]: slot for slot, field in supplied.items()
    }
    if not slots.keys() >= set(spec.key):
        return ColumnBinding(changes, spec, {}, Outcome.KEY_MISMATCH)
    return ColumnBinding(changes, spec, slots)
