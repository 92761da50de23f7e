"""Null-safe and skew-aware joins by key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.model import TableSpec
from rowferry.operators.skew import KeyDistribution, measure_key_distribution
from rowferry.plan_facts import fits_broadcast, is_deterministic_scan
from rowferry.scratch import materialize

_SALT_COLUMN = "_salt"


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    not_null: Collection[str] = (),
) -> DataFrame:
    """Join with null-safe equality, keeping one copy of each join key in its left-side position.

    Keys listed in ``not_null`` must be non-null on at least one side. They are compared with plain
    equality, which lets Spark reuse bucketing and the partitioning of an earlier aggregation.
    """
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    condition = " AND ".join(
        f"`{name}` {'=' if name in not_null else '<=>'} `{alias}`"
        for name, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    if how == "full":
        coalesced_keys = {
            name: F.coalesce(name, alias) for name, alias in right_aliases.items()
        }
        joined = joined.withColumns(coalesced_keys)
    return joined if how in ("semi", "anti") else joined.drop(*right_aliases.values())


def join_by_key(
    left: DataFrame, right: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    """Join on the table's key. Both sides must be unique by key, so there is no skew to handle."""
    return null_safe_join(left, right, spec.key, how, spec.not_null)


def join_changes_to_stored(
    changes: DataFrame, stored: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    """Like `join_by_key`, but prefilter the stored table, which may be far larger than the changes."""
    return join_by_key(changes, prefilter_by_keys(stored, changes, spec.key), spec, how)


def prefilter_by_keys(
    table: DataFrame, df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in ``df``, if those keys are small enough to broadcast.

    Spark cannot broadcast the left side of a left or anti join, however small. Semi-joining the
    right side to the left side's keys first means that only its matching rows are shuffled.
    """
    if fits_broadcast(table) or not fits_broadcast(keys := df.select(*join_keys)):
        return table
    return null_safe_join(table, F.broadcast(keys.distinct()), join_keys, "semi")


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    not_null: Collection[str] = (),
    load: KeyDistribution | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that is unique by join key.

    A lookup table within the session's broadcast threshold is broadcast. Otherwise both sides are
    shuffled: the rows of each hot key are salted, and the lookup row for that key is replicated
    for every salt value. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Pass ``load`` if
    the key distribution of ``df`` has already been measured.
    """
    lookup = prefilter_by_keys(lookup, df, join_keys)
    if not fits_broadcast(lookup) and not is_deterministic_scan(lookup):
        # Spark overestimates the size of a derived table, so materialize it to get the real size.
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return null_safe_join(df, F.broadcast(lookup), join_keys, how, not_null)
    load = load or measure_key_distribution(df, join_keys)
    if not load.hot_hashes:
        return null_safe_join(df, lookup, join_keys, how, not_null)
    salted = df.withColumn(_SALT_COLUMN, load.share(df.columns))
    replicated = lookup.withColumn(_SALT_COLUMN, load.every_share())
    return null_safe_join(
        salted, replicated, [*join_keys, _SALT_COLUMN], how, [*not_null, _SALT_COLUMN]
    ).drop(_SALT_COLUMN)
