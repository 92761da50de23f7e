"""Change sets: query results in which each row is one change to a keyed table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from rowferry.errors import JobError, UnwritableResult
from rowferry.functions.lines import format_delete_line, format_write_line
from rowferry.model import JSON_METADATA_KEY, WriteMode, element_type

_SCALAR_TYPES = (
    BooleanType,
    NumericType,
    StringType,
    BinaryType,
    TimestampType,
    TimestampNTZType,
    DateType,
    NullType,
)


@dataclass(frozen=True)
class ChangeSet:
    """Changes that share a write mode. Construction validates the schema without reading data.

    Attributes:
        rows: one row per change. Columns bind to the table by case-insensitive name; for deletes,
            they bind to the key by position.
        mode: the write mode of every change.
        order_by: columns of ``rows`` used only to order changes to the same key. They are neither
            written nor reported.
        unique_by: columns whose combined values are known to be unique. If the table's key covers
            them, the duplicate key check is skipped.

    Raises:
        UnwritableResult: a column is unnamed, has a duplicate name or has an unsupported type.
    """

    rows: DataFrame
    mode: WriteMode
    order_by: tuple[str, ...] = ()
    unique_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "mode", WriteMode(self.mode))
        seen_names: set[str] = set()
        supplied = self.supplied
        for position, (slot, field) in enumerate(self.fields.items()):
            if slot not in supplied:
                continue
            if self.mode is WriteMode.DELETE:
                _validate_key_type(field, position)
                continue
            _validate_column_type(field, position)
            if field.name.lower() in seen_names:
                raise UnwritableResult(f"Duplicate column at position: {position}")
            seen_names.add(field.name.lower())

    @property
    def fields(self) -> dict[str, StructField]:
        """All fields by slot, a positional alias used because the original name may be unusable."""
        return {
            f"_{position}": field for position, field in enumerate(self.rows.schema)
        }

    @property
    def order_slots(self) -> list[str]:
        """The slots of the ``order_by`` columns."""
        slots_by_name = {
            field.name.lower(): slot for slot, field in self.fields.items()
        }
        if missing := [
            name for name in self.order_by if name.lower() not in slots_by_name
        ]:
            raise JobError(
                f"The result has no column to order by: {', '.join(missing)}"
            )
        return [slots_by_name[name.lower()] for name in self.order_by]

    @property
    def supplied(self) -> dict[str, StructField]:
        """The fields to write, keyed by slot."""
        order_slots = self.order_slots
        return {
            slot: field
            for slot, field in self.fields.items()
            if slot not in order_slots
        }

    def slotted(self) -> DataFrame:
        """Return the rows with each column renamed to its slot."""
        return self.rows.toDF(*self.fields)

    def as_supplied(self) -> list[Column]:
        """Return the slot columns aliased back to their original names."""
        return [F.col(slot).alias(field.name) for slot, field in self.fields.items()]

    def line(self, table: str) -> Column:
        """Build the expression that formats a report line from the slot columns."""
        if self.mode is WriteMode.DELETE:
            return format_delete_line(table, self.supplied).alias("line")
        return format_write_line(F.lit(self.mode.lower()), table, self.supplied).alias(
            "line"
        )

    def report(self, table: str) -> DataFrame:
        """Return one report ``line`` per change, regardless of its outcome."""
        return self.slotted().select(self.line(table))


def cast_null_types(df: DataFrame) -> DataFrame:
    """Cast ``NullType`` to string so it can be written to files. Any null type fits any column."""
    casts = {
        field.name: F.col(field.name).cast(
            field.dataType.simpleString().replace("void", "string")
        )
        for field in df.schema
        if isinstance(element_type(field.dataType), NullType)
    }
    return df.withColumns(casts)


def _validate_column_type(field: StructField, position: int) -> None:
    # Spark names an unaliased expression after its text and flags it; the flag can survive a rename.
    is_auto_alias = (
        "__autoGeneratedAlias" in field.metadata and not field.name.isidentifier()
    )
    if is_auto_alias or not field.name:
        raise UnwritableResult(f"Anonymous column at position: {position}")
    if isinstance(field.dataType, ArrayType):
        _require_scalar(field.dataType.elementType, "array column value", position)
    else:
        _require_scalar(field.dataType, "column", position)


def _validate_key_type(field: StructField, position: int) -> None:
    _require_scalar(field.dataType, "key column", position)
    if field.metadata.get(JSON_METADATA_KEY):
        raise _unsupported_type_error("key column", position, "JSON")


def _require_scalar(data_type: DataType, role: str, position: int) -> None:
    if not isinstance(data_type, _SCALAR_TYPES):
        raise _unsupported_type_error(role, position, data_type.typeName().upper())


def _unsupported_type_error(
    role: str, position: int, type_name: str
) -> UnwritableResult:
    return UnwritableResult(
        f"Unsupported {role} type in position: {position}: {type_name}"
    )
