"""Helpers for combining conditions over columns that are only known at runtime."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_matching_label(cases: Iterable[tuple[str, Column]]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [F.when(condition, label) for label, condition in cases]
    return F.coalesce(*labels) if labels else F.lit(None).cast("string")


def concat_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in order, as a comma-separated string."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in cases.items()]
    )
