"""Skew-aware running aggregates for keys that may have more rows than one task can sort."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.model import TableSpec
from rowferry.operators.joins import null_safe_join
from rowferry.operators.skew import measure_key_distribution
from rowferry.session import run_concurrently, get_shuffle_partitions

_BUCKETS_PER_PARTITION = 4


def add_running_max(
    df: DataFrame, spec: TableSpec, position: Column, value: Column, name: str
) -> DataFrame:
    """Add the column ``name`` with the maximum ``value`` over the preceding rows of the same key.

    ``position`` is an integer that orders a key's rows. Rows with the same key and position must
    be exact duplicates, and only one is kept. To get the latest preceding value, pass a struct that
    starts with the position. The input is scanned several times, so it should be cheap to read.

    A non-skewed key uses one window partition. A hot key is bucketed by position, with one window
    partition per bucket, and one aggregate row per bucket propagates the maximum to later buckets.
    """
    key, df = spec.key, df.withColumn("_position", position)
    distribution, bucketizer = run_concurrently(
        df.sparkSession,
        lambda: measure_key_distribution(df, key),
        lambda: _build_quantile_bucketizer(df),
    )
    if not distribution.hot_hashes:
        return _running_max_within_groups(df, key, value, name)

    group_columns = [*key, "_slice"]
    hot_df = bucketizer.transform(df.where(distribution.is_hot()).distinct())
    hot_df = hot_df.withColumn("_slice", F.col("_slice").cast("int"))
    non_hot_df = df.where(~distribution.is_hot()).withColumn("_slice", F.lit(0))
    preceding_buckets = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_df = (
        hot_df.groupBy(*group_columns)
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_buckets))
    )
    local_max_df = _running_max_within_groups(
        non_hot_df.unionByName(hot_df), group_columns, value, name
    )
    joined_df = null_safe_join(
        local_max_df,
        preceding_max_df,
        group_columns,
        "left",
        {*spec.not_null, "_slice"},
    )
    return joined_df.withColumn(name, F.greatest(name, "_carried")).drop(
        "_carried", "_slice"
    )


def _build_quantile_bucketizer(df: DataFrame) -> Bucketizer:
    """Build a bucketizer that splits positions at their quantiles to keep every bucket small."""
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = sorted(
        set(df.approxQuantile("_position", probabilities, 0.5 / num_buckets))
    ) or [0.0]
    return Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_position",
        outputCol="_slice",
    )


def _running_max_within_groups(
    df: DataFrame, group_columns: Sequence[str], value: Column, name: str
) -> DataFrame:
    window = Window.partitionBy(*group_columns).orderBy("_position")
    window_columns = {
        name: F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "_is_copy": F.lag("_position").over(window).eqNullSafe(F.col("_position")),
    }
    return (
        df.withColumns(window_columns)
        .where("NOT _is_copy")
        .drop("_is_copy", "_position")
    )
