"""Exact decimal parsing and summation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(38, 9)
AMOUNT_PART_TYPE = DecimalType(38, 0)

# amount = high * 10^14 + low / 10^9. Each part has enough headroom to sum 10^15 amounts.
_HIGH_UNIT = 10**14
_LOW_UNITS_PER_ONE = 10**AMOUNT_TYPE.scale
_LOW_UNITS_PER_HIGH = Decimal(_HIGH_UNIT * _LOW_UNITS_PER_ONE)


def parse_decimal(text: Column, target_type: DecimalType) -> Column:
    """Parse a plain decimal string; null if it is malformed or exceeds the precision or scale."""
    integer_pattern = rf"[0-9]{{1,{max(target_type.precision - target_type.scale, 1)}}}"
    fraction_pattern = (
        rf"(?:\.[0-9]{{1,{target_type.scale}}})?" if target_type.scale else ""
    )
    return F.when(
        text.rlike(rf"\A[+-]?{integer_pattern}{fraction_pattern}\z"),
        text.try_cast(target_type),
    )


def split_amount(amount: Column) -> tuple[Column, Column]:
    """Split an amount into high and low integers that add and subtract without overflow or rounding.

    A plain ``decimal(38,9)`` sum overflows as soon as any partial sum does, so its success depends
    on row order. Spark also rounds the difference of two such values to eight decimal places.
    """
    amount = amount.cast(AMOUNT_TYPE)
    unit = F.lit(Decimal(_HIGH_UNIT))
    fits_in_low = (amount > Decimal(-_HIGH_UNIT)) & (amount < unit)
    high = F.when(fits_in_low, 0).otherwise(F.call_function("div", amount, unit))
    low = F.when(fits_in_low, amount).otherwise(amount % unit).cast(DecimalType(23, 9))
    return high.cast(AMOUNT_PART_TYPE), (low * F.lit(Decimal(_LOW_UNITS_PER_ONE))).cast(
        AMOUNT_PART_TYPE
    )


def combine_amount_parts(high: Column, low: Column) -> Column:
    """Combine summed high and low parts into an amount; null on overflow."""
    unit = F.lit(_LOW_UNITS_PER_HIGH)
    high = high + F.call_function("div", low, unit)
    low = low % unit
    # Borrow one unit from the high part so that the product only overflows if the total does.
    borrow = F.signum(high).cast("int")
    total = F.try_add(F.try_multiply(high - borrow, unit), low + borrow * unit)
    return F.concat(total.cast("string"), F.lit(f"E-{AMOUNT_TYPE.scale}")).try_cast(
        AMOUNT_TYPE
    )


def exact_sum(amount: Column) -> Column:
    """Aggregate amounts into an exact sum; null only if there are none or the total overflows."""
    high, low = split_amount(amount)
    return combine_amount_parts(F.sum(high), F.sum(low))
