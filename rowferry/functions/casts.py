"""Type casts allowed when writing a result column to a table column.

Values are never truncated, trimmed or wrapped on overflow to make them fit. Only decimals are
rounded, with ties away from zero (HALF_UP).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rowferry.functions.decimals import parse_decimal
from rowferry.functions.json_text import is_json
from rowferry.functions.logic import all_of, any_of
from rowferry.functions.times import (
    parse_date,
    parse_timestamp,
    to_utc_ntz,
    ntz_to_utc_timestamp,
)
from rowferry.model import TableSpec


def try_cast_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast to the target type. Values and array elements that cannot be cast become null."""
    if source_type == target_type:
        return value
    match source_type, target_type:
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda element: try_cast_value(
                    element, source_type.elementType, target_type.elementType
                ),
            )
        case (
            (IntegralType() | DecimalType(scale=0), IntegralType())
            | (IntegralType() | DecimalType(), DecimalType() | DoubleType())
            | (FloatType(), DoubleType())
            | (StringType(), StringType())
        ):
            return value.try_cast(target_type)
        case TimestampNTZType(), TimestampType():
            return ntz_to_utc_timestamp(value)
        case TimestampType(), TimestampNTZType():
            return to_utc_ntz(value)
        case StringType(), DecimalType():
            return parse_decimal(value, target_type)
        case StringType(), TimestampType():
            return parse_timestamp(value)
        case StringType(), TimestampNTZType():
            return to_utc_ntz(parse_timestamp(value))
        case StringType(), DateType():
            return parse_date(value)
    return F.lit(None).cast(target_type)


def violates_constraints(
    value: Column, source_type: DataType, spec: TableSpec, column: str
) -> Column | None:
    """Check whether the value violates the column's type or constraints; ``None`` if none apply."""
    target_type = spec.schema[column].dataType
    is_array = isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType)
    if is_array:
        source_type, target_type = source_type.elementType, target_type.elementType

    checks: list[Callable[[Column], Column]] = []
    if source_type != target_type:
        checks.append(
            lambda scalar: try_cast_value(scalar, source_type, target_type).isNotNull()
        )
    if isinstance(source_type, StringType):
        if (max_length := spec.max_length(column)) is not None:
            checks.append(lambda text: F.length(text) <= max_length)
        if column in spec.json:
            checks.append(is_json)

    def is_invalid(scalar: Column) -> Column:
        return scalar.isNotNull() & ~all_of(check(scalar) for check in checks)

    violations = [value.isNull()] if column in spec.not_null else []
    if checks:
        violations.append(
            F.exists(value, is_invalid) if is_array else is_invalid(value)
        )
    return any_of(violations) if violations else None
