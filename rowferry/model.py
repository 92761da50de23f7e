"""Write modes, change outcomes and keyed table definitions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from enum import StrEnum
from functools import cached_property
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from rowferry.errors import JobError

# Spark preserves this field metadata as long as the column is only selected or renamed.
JSON_METADATA_KEY = "rowferry.json"

# Names must start with a letter; a leading underscore is reserved for internal columns.
_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class WriteMode(StrEnum):
    """How a change is applied to the row with the same key."""

    INSERT = "INSERT"
    UPDATE = "UPDATE"
    INSERT_OR_UPDATE = "INSERT_OR_UPDATE"
    REPLACE = "REPLACE"
    DELETE = "DELETE"

    @classmethod
    def _missing_(cls, value: object) -> WriteMode:
        raise JobError(f"Invalid writeMode: {value}")


class Outcome(StrEnum):
    """The result of a change. The first matching outcome applies, in declaration order."""

    UNKNOWN_COLUMN = "UNKNOWN_COLUMN"
    KEY_MISMATCH = "KEY_MISMATCH"
    INVALID_VALUE = "INVALID_VALUE"
    PARENT_MISSING = "PARENT_MISSING"
    CHILD_EXISTS = "CHILD_EXISTS"
    ALREADY_EXISTS = "ALREADY_EXISTS"
    NOT_FOUND = "NOT_FOUND"
    DUPLICATE_KEY = "DUPLICATE_KEY"
    SUPERSEDED = "SUPERSEDED"
    DUPLICATE_VALUE = "DUPLICATE_VALUE"
    REFUSED_BY_DATABASE = "REFUSED_BY_DATABASE"
    APPLIED = "APPLIED"


@dataclass(frozen=True)
class History:
    """Configuration of a history table, which stores one full row version per write.

    Attributes:
        table: the name of the history table, in the same database.
        commit_column: the timestamp column that orders the versions of a key.
        deleted_when: a SQL predicate that is true for versions that represent a delete.
        retained_from: the earliest readable RFC 3339 timestamp, if retention is limited.
        retained_until: the latest readable timestamp, if the history has an end.
    """

    table: str
    commit_column: str = "commit_ts"
    deleted_when: str = "is_deleted"
    retained_from: str | None = None
    retained_until: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints of a keyed table.

    Attributes:
        name: the table name.
        ddl: the columns in Spark DDL. ``NOT NULL`` and ``VARCHAR(n)`` are enforced on every write.
        key: the primary key columns, in order. Keys are compared with null-safe equality.
        json: string or string array columns that must contain valid JSON.
        unique: columns whose non-null values must be unique.
        foreign_keys: maps a column to the table whose single-column key its non-null values must
            match. Unless the table references itself, a referenced row cannot be deleted.
        history: the history table, if past states are read from a change feed.
        buckets: the number of key buckets in Parquet snapshots; requires a ``NOT NULL`` key.
            Writes never shuffle a bucketed table, regardless of the number of changes.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    json: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    history: History | None = None
    buckets: int | None = None

    def __post_init__(self) -> None:
        validate_name(self.name)
        if not self.key:
            raise JobError(f"Table {self.name} needs a key")

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> TableSpec:
        """Build a spec from its JSON representation."""
        tuple_fields = {
            name: tuple(values.get(name, ())) for name in ("key", "json", "unique")
        }
        try:
            history = History(**values["history"]) if values.get("history") else None
            return cls(**{**values, **tuple_fields, "history": history})
        except TypeError as error:
            raise JobError(f"Malformed table definition: {error}") from error

    def to_dict(self) -> dict[str, Any]:
        """Return the spec as a JSON-serializable dict."""
        return asdict(self)

    def renamed(self, name: str) -> TableSpec:
        """Return a renamed copy with the same columns and constraints but no history."""
        return replace(self, name=name, history=None)

    def with_columns(self, ddl: str) -> TableSpec:
        """Return a copy with additional columns, which read as null for existing rows."""
        return replace(self, ddl=f"{self.ddl}, {ddl}")

    def checked(self) -> TableSpec:
        """Validate the column names, constraints and bucketing, and return this spec."""
        names = [validate_name(name) for name in self.columns]
        if len({name.lower() for name in names}) < len(names):
            raise JobError(f"Table {self.name} declares a column twice")
        unknown_cols = {*self.key, *self.json, *self.unique, *self.foreign_keys} - set(
            names
        )
        if unknown_cols:
            raise JobError(
                f"Table {self.name} has no column {', '.join(sorted(unknown_cols))}"
            )
        if self.buckets and not self.not_null >= set(self.key):
            raise JobError(
                f"Table {self.name} can only have buckets if its key is NOT NULL"
            )
        return self

    @cached_property
    def schema(self) -> StructType:
        """The storage schema, with all columns nullable and ``VARCHAR(n)`` mapped to string."""
        return StructType([self._stored_field(declared) for declared in self._declared])

    @property
    def key_schema(self) -> StructType:
        """The storage schema of the key columns, in key order."""
        return StructType([self.schema[name] for name in self.key])

    @property
    def columns(self) -> list[str]:
        """All column names, in schema order."""
        return self._declared.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """The non-key column names, in schema order."""
        return [name for name in self.columns if name not in self.key]

    @property
    def not_null(self) -> frozenset[str]:
        """The columns declared ``NOT NULL``."""
        return frozenset(
            declared.name for declared in self._declared if not declared.nullable
        )

    @property
    def has_rules_across_rows(self) -> bool:
        """Whether the table has unique or foreign key constraints."""
        return bool(self.unique or self.foreign_keys)

    def ddl_of(self, *columns: str) -> str:
        """Return the DDL for the given columns, for use in another table's definition."""
        return ", ".join(
            f"`{name}` {self._declared[name].dataType.simpleString()}"
            + (" NOT NULL" if name in self.not_null else "")
            for name in columns
        )

    def max_length(self, column: str) -> int | None:
        """Return the ``VARCHAR`` limit, in code points, of a column or its elements, if any."""
        declared_type = element_type(self._declared[column].dataType)
        return declared_type.length if isinstance(declared_type, VarcharType) else None

    @cached_property
    def _declared(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def _stored_field(self, declared: StructField) -> StructField:
        storage_type = element_type(declared.dataType)
        if isinstance(storage_type, VarcharType):
            storage_type = StringType()
        if isinstance(declared.dataType, ArrayType):
            storage_type = ArrayType(storage_type)
        metadata = {JSON_METADATA_KEY: True} if declared.name in self.json else {}
        return StructField(declared.name, storage_type, metadata=metadata)


def element_type(data_type: DataType) -> DataType:
    """Return an array's element type, or the type itself if it is not an array."""
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def validate_name(name: str) -> str:
    """Validate a table or column name and return it unchanged."""
    if not _NAME_PATTERN.fullmatch(name):
        raise JobError(
            f"A name is a letter followed by letters, digits or underscores: {name!r}"
        )
    return name
