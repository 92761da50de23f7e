"""Cross-row constraint checks: duplicate keys, unique columns and foreign keys.

Each change carries an `OUTCOME` column, which is null while the change is pending. A check assigns
outcomes only to pending changes and never overwrites the result of an earlier check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.logic import all_of
from rowferry.model import Outcome
from rowferry.operators.joins import skew_aware_join
from rowferry.operators.skew import KeyDistribution, flag_first_per_key

OUTCOME = "_outcome"


@dataclass(frozen=True)
class ForeignKeyReferences:
    """Single-column DataFrames used to check a table's referential integrity.

    Attributes:
        parent_keys: the valid parent keys for each of the table's foreign key columns.
        child_links: the foreign key columns of other tables that reference this table.
    """

    parent_keys: Mapping[str, DataFrame] = field(default_factory=dict)
    child_links: Sequence[DataFrame] = ()


def assign_outcome(df: DataFrame, condition: Column, outcome: Outcome) -> DataFrame:
    """Assign ``outcome`` to the pending changes that match ``condition``."""
    return df.withColumn(OUTCOME, F.coalesce(OUTCOME, F.when(condition, outcome)))


def assign_duplicate_outcome(
    df: DataFrame,
    distribution: KeyDistribution,
    order_by: Sequence[Column],
    outcome: Outcome,
) -> DataFrame:
    """Assign ``outcome`` to all but the first pending change for each key of ``distribution``."""
    flagged_df = flag_first_per_key(
        df, distribution, [F.isnotnull(OUTCOME), *order_by], "_first"
    )
    return assign_outcome(flagged_df, ~F.col("_first"), outcome).drop("_first")


def check_unique(
    df: DataFrame,
    column: str,
    target_df: DataFrame,
    key: Sequence[str],
    distribution: KeyDistribution,
) -> DataFrame:
    """Reject duplicate values in ``column``, giving priority to the existing row, then the lowest key."""
    has_value = F.isnotnull(column)
    existing_df = target_df.where(has_value).select(
        column, F.struct(*key).alias("_holder")
    )
    is_same_key = all_of(
        F.col(name).eqNullSafe(F.col(f"_holder.{name}")) for name in key
    )
    checked_df = skew_aware_join(
        df.where(has_value), existing_df, [column], not_null=[column], load=distribution
    )
    checked_df = assign_outcome(
        checked_df, F.isnotnull("_holder") & ~is_same_key, Outcome.DUPLICATE_VALUE
    )
    order_by = [F.asc(name) for name in key]
    checked_df = assign_duplicate_outcome(
        checked_df.drop("_holder"), distribution, order_by, Outcome.DUPLICATE_VALUE
    )
    return checked_df.unionByName(df.where(~has_value))


def check_parent_exists(
    df: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Reject changes whose non-null foreign key has no matching parent key."""
    parents_df = parent_keys.toDF(column).withColumn("_has_parent", F.lit(True))
    joined_df = skew_aware_join(df, parents_df, [column])
    is_orphan = F.isnotnull(column) & F.isnull("_has_parent")
    return assign_outcome(joined_df, is_orphan, Outcome.PARENT_MISSING).drop(
        "_has_parent"
    )


def check_delete_restricted(
    df: DataFrame, column: str, child_links: Sequence[DataFrame]
) -> DataFrame:
    """Reject deletes of keys that a child row still references (``ON DELETE RESTRICT``)."""
    references_df = (
        reduce(DataFrame.union, child_links).toDF(column).where(F.isnotnull(column))
    )
    joined_df = skew_aware_join(
        df, references_df.distinct().withColumn("_has_child", F.lit(True)), [column]
    )
    return assign_outcome(
        joined_df, F.isnotnull("_has_child"), Outcome.CHILD_EXISTS
    ).drop("_has_child")
