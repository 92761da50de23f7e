"""Compare two copies of a table using exact, null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.hashing import is_sampled, row_hash
from rowferry.functions.logic import concat_matching_labels
from rowferry.model import TableSpec
from rowferry.operators.joins import join_by_key, null_safe_join

DIFF_STATUSES = ("missing", "extra", "changed", "same")
_CHECKSUM_SEEDS = (1, 2)


def shared_value_columns(
    source: DataFrame, dest: DataFrame, spec: TableSpec
) -> list[str]:
    """Return the non-key columns present on both sides, in schema order."""
    shared = set(source.columns) & set(dest.columns)
    return [name for name in spec.value_columns if name in shared]


def join_and_compare(
    source: DataFrame, dest: DataFrame, spec: TableSpec, how: str = "full"
) -> DataFrame:
    """Join both sides by key, with their shared values in the structs ``_source`` and ``_dest``.

    ``_finding`` is ``missing`` if only the source has the key, ``extra`` if only the destination
    has it, and otherwise ``changed`` or ``same``.
    """
    values = F.struct(*shared_value_columns(source, dest, spec) or [F.lit(True)])
    left = source.select(*spec.key, values.alias("_source"))
    right = dest.select(*spec.key, values.alias("_dest"))
    status = (
        F.when(F.isnull("_dest"), "missing")
        .when(F.isnull("_source"), "extra")
        .when(F.col("_source") != F.col("_dest"), "changed")
        .otherwise("same")
    )
    return join_by_key(left, right, spec, how).withColumn("_finding", status)


def diff_rows(source: DataFrame, dest: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each mismatched key with its ``difference`` and any ``changed_columns``."""
    mismatches = {
        name: ~_side_column("_source", name).eqNullSafe(_side_column("_dest", name))
        for name in shared_value_columns(source, dest, spec)
    }
    status = F.col("_finding")
    changed_columns = F.when(status == "changed", concat_matching_labels(mismatches))
    return (
        join_and_compare(source, dest, spec)
        .where(status != "same")
        .select(
            *spec.key,
            status.alias("difference"),
            changed_columns.alias("changed_columns"),
        )
    )


def compute_column_drift(
    source: DataFrame, dest: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count, per column, the shared keys whose values match, are null on one side, or differ."""

    def build_column_stats(name: str) -> Column:
        source_value = _side_column("_source", name)
        dest_value = _side_column("_dest", name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("shared_keys"),
            F.count_if(source_value.eqNullSafe(dest_value)).alias("same"),
            F.count_if(source_value.isNull() & dest_value.isNotNull()).alias(
                "source_null"
            ),
            F.count_if(source_value.isNotNull() & dest_value.isNull()).alias(
                "dest_null"
            ),
            F.count_if(source_value != dest_value).alias("different"),
        )

    stats = F.array(
        *map(build_column_stats, shared_value_columns(source, dest, spec))
    ).alias("tallies")
    return (
        join_and_compare(source, dest, spec, "inner")
        .agg(stats)
        .select(F.inline("tallies"))
    )


def estimate_diff_rates(
    source: DataFrame, dest: DataFrame, spec: TableSpec, chance: float, seed: int
) -> DataFrame:
    """Compute ``sampled_keys`` and ``share`` per ``finding`` from a deterministic sample of keys.

    Both sides are filtered to the same keys during the scan, so only the sample is shuffled.
    """
    in_sample = is_sampled(spec.key, chance, seed)

    def build_status_stats(status: str) -> Column:
        key_count = F.count_if(F.col("_finding") == status)
        rate = F.zeroifnull(F.try_divide(key_count, F.count("*")))
        return F.struct(
            F.lit(status).alias("finding"),
            key_count.alias("sampled_keys"),
            rate.alias("share"),
        )

    compared = join_and_compare(source.where(in_sample), dest.where(in_sample), spec)
    return compared.agg(
        F.array(*map(build_status_stats, DIFF_STATUSES)).alias("tallies")
    ).select(F.inline("tallies"))


def compute_group_checksums(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute each group's row ``count`` and an order-independent ``checksum``.

    Row hashes are summed, so tasks pre-aggregate and a large group is never collected in one task.
    Two independent sums of 64-bit hashes guard against accidental collisions, not deliberate ones.
    """
    hash_sums = [
        F.sum(row_hash(df.schema, seed).cast("decimal(28,0)"))
        for seed in _CHECKSUM_SEEDS
    ]
    checksum = F.sha2(F.concat_ws(":", F.count("*"), *hash_sums), 256)
    return df.groupBy(*group_columns).agg(
        F.count("*").alias("count"), checksum.alias("checksum")
    )


def compare_checksums(
    source: DataFrame, dest: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Join two results of `compute_group_checksums` and flag the groups that are ``in_sync``."""
    left, right = (
        checksums.withColumnsRenamed(
            {"count": f"{side}_count", "checksum": f"{side}_checksum"}
        )
        for side, checksums in (("source", source), ("dest", dest))
    )
    return null_safe_join(left, right, group_columns, "full").select(
        *group_columns,
        F.zeroifnull("source_count").alias("source_count"),
        F.zeroifnull("dest_count").alias("dest_count"),
        "source_checksum",
        "dest_checksum",
        F.col("source_checksum").eqNullSafe(F.col("dest_checksum")).alias("in_sync"),
    )


def merge_edits(
    base: DataFrame, source: DataFrame, dest: DataFrame, spec: TableSpec
) -> DataFrame:
    """Perform a column-level three-way merge of the source and destination against a common base.

    The result has one row per key present on both sides. A column that both changed differently,
    or that differs without a base row, keeps the destination's value and is listed in
    ``_conflicts``. ``_changes_dest`` is true if the merged row differs from the destination's.
    """
    columns = shared_value_columns(source, dest, spec)
    base_rows = base.select(*spec.key, F.struct(*columns).alias("_base"))
    merged_columns, conflicts = [], {}
    for name in columns:
        source_value, dest_value = _side_column("_source", name), _side_column(
            "_dest", name
        )
        source_unchanged, dest_unchanged = (
            F.isnotnull("_base") & value.eqNullSafe(_side_column("_base", name))
            for value in (source_value, dest_value)
        )
        merged_columns.append(
            F.when(dest_unchanged, source_value).otherwise(dest_value).alias(name)
        )
        conflicts[name] = ~(
            source_value.eqNullSafe(dest_value) | source_unchanged | dest_unchanged
        )
    return join_by_key(
        join_and_compare(source, dest, spec, "inner"), base_rows, spec, "left"
    ).select(
        *spec.key,
        *merged_columns,
        concat_matching_labels(conflicts).alias("_conflicts"),
        (F.struct(*merged_columns) != F.col("_dest")).alias("_changes_dest"),
    )


def _side_column(side: str, column: str) -> Column:
    return F.col(f"{side}.{column}")
