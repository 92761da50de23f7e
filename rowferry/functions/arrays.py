"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it.

    Spark's common subexpression elimination does not apply inside higher-order function lambdas.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Uses a Hillis-Steele scan, which doubles the stride at each step. This takes O(n log n)
    additions, whereas appending to an accumulator array would copy O(n^2) elements.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.zeroifnull(F.get(sums, i - stride))
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(steps, values, scan_step)

    return let(numbers, scan)
