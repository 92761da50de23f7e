"""Lightweight profiling of a table or a planned load, run before a job starts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.logic import all_of, any_of
from rowferry.model import TableSpec, WriteMode

# Each Theta sketch retains 2^16 hashes: exact up to that many keys, 0.4% standard error beyond.
_SKETCH_BITS = 16
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 20_000


def estimate_key_overlap(
    source_dfs: Mapping[str, DataFrame], dest_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Estimate the distinct source, destination and shared key counts for each named source.

    Keys containing a null are excluded. Each table is aggregated into one fixed-size Theta sketch
    during the scan, so no keys are shuffled or joined.
    """

    def build_sketch(position: int, df: DataFrame) -> DataFrame:
        non_null_df = df.where(all_of(map(F.isnotnull, key_columns)))
        sketch_agg = F.theta_sketch_agg(F.xxhash64(*key_columns), _SKETCH_BITS).alias(
            "sketch"
        )
        return non_null_df.agg(F.lit(position).alias("position"), sketch_agg)

    def get_sketch(position: int) -> Column:
        return F.max(F.when(F.col("position") == position, F.col("sketch")))

    def build_overlap_struct(position: int, table_name: str) -> Column:
        source_sketch = get_sketch(position)
        dest_sketch = get_sketch(0)
        source_count = F.theta_sketch_estimate(source_sketch)
        dest_count = F.theta_sketch_estimate(dest_sketch)
        shared_count = F.theta_sketch_estimate(
            F.theta_intersection(source_sketch, dest_sketch)
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            source_count.alias("source_keys"),
            dest_count.alias("dest_keys"),
            F.least(shared_count, source_count, dest_count).alias("shared_keys"),
        )

    sketch_dfs = [
        build_sketch(position, df)
        for position, df in enumerate([dest_df, *source_dfs.values()])
    ]
    overlaps = F.array(
        *[
            build_overlap_struct(position, name)
            for position, name in enumerate(source_dfs, start=1)
        ]
    )
    return (
        reduce(DataFrame.union, sketch_dfs)
        .agg(overlaps.alias("all"))
        .select(F.inline("all"))
    )


def compute_length_quantiles(
    df: DataFrame, column: str, permilles: Sequence[int]
) -> DataFrame:
    """Return a string column's approximate ``value_length`` at each ``permille`` (exact at 1000)."""
    length = F.length(column).cast("bigint")
    fractions = [permille / 1000 for permille in permilles]
    summary_df = df.agg(
        F.count(length).alias("value_count"),
        F.max(length).alias("longest"),
        F.percentile_approx(length, fractions, _PERCENTILE_ACCURACY).alias("lengths"),
    )
    exploded_permilles = F.posexplode(F.lit(list(permilles))).alias(
        "position", "permille"
    )
    approx_length = F.get("lengths", "position")
    value_length = F.when(F.col("permille") == 1000, F.col("longest")).otherwise(
        approx_length
    )
    return summary_df.select("*", exploded_permilles).select(
        "permille", "value_count", value_length.alias("value_length")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``share`` of the rows.

    All columns must have the same data type. The first pass collects up to ``2 / share``
    candidates per column, which always include the frequent values, and the second pass counts
    only those candidates. Neither pass shuffles the full set of values.
    """
    candidates = df.freqItems(list(columns), share / 2).first()

    def build_candidate_struct(column_name: str, candidate_values: list) -> Column:
        value = F.when(F.col(column_name).isin(candidate_values), F.col(column_name))
        return F.struct(F.lit(column_name).alias("column_name"), value.alias("value"))

    # Group non-candidate values under null so that each column's counts sum to the total row count.
    counts_df = (
        df.select(F.inline(F.array(*map(build_candidate_struct, columns, candidates))))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    return (
        counts_df.withColumn(
            "total", F.expr("sum(`rows`) OVER (PARTITION BY column_name)")
        )
        .where(F.isnotnull("value") & (F.col("rows") / F.col("total") >= share))
        .drop("total")
    )


def summarize_write_mode_impact(
    changes_df: DataFrame, dest_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the row counts each write mode would affect, based only on the key columns."""
    tagged_keys_df = changes_df.select(
        *spec.key, F.lit(True).alias("_is_change")
    ).union(dest_df.select(*spec.key, F.lit(False)))
    key_stats_df = tagged_keys_df.groupBy(*spec.key).agg(
        F.count_if("_is_change").alias("_changes"),
        F.bool_or(~F.col("_is_change")).alias("_stored"),
    )
    change_count = F.col("_changes")
    exists_in_dest = F.col("_stored")
    violates_not_null = any_of(
        F.isnull(name) for name in spec.key if name in spec.not_null
    )

    def count_changes_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, change_count)))

    attempted = count_changes_where(F.lit(True))
    zero = F.lit(0).cast("bigint")
    new_count = F.count_if(~exists_in_dest & ~violates_not_null)
    matched_count = F.count_if(exists_in_dest & (change_count > 0))
    counts_by_mode = {
        WriteMode.INSERT: (new_count, zero, zero, attempted - new_count),
        WriteMode.UPDATE: (
            zero,
            matched_count,
            zero,
            count_changes_where(~exists_in_dest),
        ),
        WriteMode.INSERT_OR_UPDATE: (
            new_count,
            matched_count,
            zero,
            count_changes_where(violates_not_null),
        ),
        WriteMode.REPLACE: (
            new_count,
            matched_count,
            zero,
            count_changes_where(violates_not_null),
        ),
        WriteMode.DELETE: (zero, zero, matched_count, zero),
    }
    impacts = [
        F.struct(
            F.lit(mode).alias("write_mode"),
            attempted.alias("attempted"),
            added.alias("added"),
            overwritten.alias("overwritten"),
            removed.alias("removed"),
            rejected.alias("rejected"),
            (attempted - added - overwritten - removed - rejected).alias("no_effect"),
            (F.count_if(exists_in_dest) + added - removed).alias("rows_after"),
        )
        for mode, (added, overwritten, removed, rejected) in counts_by_mode.items()
    ]
    return key_stats_df.agg(F.array(*impacts).alias("impacts")).select(
        F.inline("impacts")
    )
