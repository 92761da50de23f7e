"""Formatting and parsing of the change lines in reports and failure logs.

A write is formatted as ``insert(accounts{id=1,name=Ada})`` and a delete as
``delete(accounts{[1]})``. Values are unquoted, with binary in base64, timestamps in UTC and null as
``NULL``. Line breaks are escaped as ``\\n`` and ``\\r`` to keep each change on one line; nothing
else is escaped.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from rowferry.functions.times import format_timestamp, ntz_to_utc_timestamp
from rowferry.model import WriteMode

_WRITE_MODES_PATTERN = "|".join(
    mode.lower() for mode in WriteMode if mode is not WriteMode.DELETE
)
_ESCAPES = {"\n": r"\n", "\r": r"\r"}


def format_write_line(
    operation: Column, table: str, fields_by_column: Mapping[str, StructField]
) -> Column:
    """Format the log line for a write. ``operation`` is the lowercase write mode.

    Each column in ``fields_by_column`` is formatted using the name and data type of its field.
    """
    parts, prefix = [operation], f"({table}{{"
    for column, field in fields_by_column.items():
        parts += [
            _escaped_literal(f"{prefix}{field.name}="),
            _format_value(F.col(column), field.dataType),
        ]
        prefix = ","
    return F.concat(*parts, F.lit("})"))


def format_delete_line(table: str, key_fields: Mapping[str, StructField]) -> Column:
    """Format the log line for a delete by key."""
    parts, prefix = [], f"delete({table}{{["
    for column, field in key_fields.items():
        parts += [
            _escaped_literal(prefix),
            _format_value(F.col(column), field.dataType),
        ]
        prefix = ","
    return F.concat(*parts, F.lit("]})"))


def is_complete_line(line: Column) -> Column:
    """Check that a line has the prefix and suffix of a change, to detect partially written lines."""
    return line.rlike(rf"\A(?:{_WRITE_MODES_PATTERN}|delete)\(") & line.endswith("})")


def parse_integer_key(line: Column, table: str, key_column: str) -> Column:
    """Extract the leading 64-bit key from a line, or null. The rest of the line may be truncated."""
    table = re.escape(table)
    key_column = re.escape(key_column)
    write_pattern = rf"\A(?:{_WRITE_MODES_PATTERN})\({table}\{{{key_column}=(-?[0-9]+),"
    delete_pattern = rf"\Adelete\({table}\{{\[(-?[0-9]+)\]\}}\)"
    digits = F.concat(
        F.regexp_extract(line, write_pattern, 1),
        F.regexp_extract(line, delete_pattern, 1),
    )
    return digits.try_cast("bigint")


def _escaped_literal(text: str) -> Column:
    return F.lit(text.translate(str.maketrans(_ESCAPES)))


def _format_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            text = value
            for character, escape in _ESCAPES.items():
                text = F.replace(text, F.lit(character), F.lit(escape))
        case ArrayType():
            formatted_elements = F.transform(
                value, lambda element: _format_value(element, data_type.elementType)
            )
            text = F.concat(
                F.lit("["), F.array_join(formatted_elements, ","), F.lit("]")
            )
        case BinaryType():
            text = F.replace(F.base64(value), F.lit("\r\n"))
        case TimestampType():
            text = format_timestamp(value)
        case TimestampNTZType():
            text = format_timestamp(ntz_to_utc_timestamp(value))
        case _:
            # Unlike cast, try_cast never uses scientific notation for decimals, in any ANSI mode.
            text = value.try_cast("string")
    return F.coalesce(text, F.lit("NULL"))
