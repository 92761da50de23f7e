"""Detect hot keys and rank rows per key without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rowferry.session import get_shuffle_partitions

# Using more salts than partitions evens out the number of salts that hash to each partition.
_SALTS_PER_PARTITION = 4
# Salt reserved for the final ranking of the top rows from all other salt buckets.
_FINALIST_SALT = -1


@dataclass(frozen=True)
class KeyDistribution:
    """Duplicate and skew statistics for a key.

    Attributes:
        key: the key columns that were measured.
        repeats: whether any key has duplicates.
        hot_hashes: hashes of the keys that would fill over half of an average shuffle partition.
        shares: the number of salt buckets per hot key.
    """

    key: tuple[StructField, ...]
    repeats: bool
    hot_hashes: tuple[int, ...]
    shares: int

    def is_hot(self) -> Column:
        """Return a predicate matching hot keys, usable on any DataFrame with the key columns."""
        key_columns = [F.col(field.name).try_cast(field.dataType) for field in self.key]
        return F.xxhash64(*key_columns).isin(*self.hot_hashes)

    def share(self, columns: Sequence[str]) -> Column:
        """Return a salt in ``[0, shares)`` for rows with a hot key, and 0 for all other rows.

        The salt is a hash of the row's values and its input partition ID, so it also spreads
        exact duplicates and stays deterministic across task retries.
        """
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *columns), self.shares).cast(
            "int"
        )
        return F.when(self.is_hot(), salt).otherwise(0)

    def every_share(self) -> Column:
        """Explode each row into one copy per possible salt value of its key."""
        return F.explode(
            F.sequence(F.lit(0), F.when(self.is_hot(), self.shares - 1).otherwise(0))
        )


NO_DUPLICATE_KEYS = KeyDistribution(key=(), repeats=False, hot_hashes=(), shares=1)


def measure_key_distribution(df: DataFrame, key: Sequence[str]) -> KeyDistribution:
    """Count rows per key in a single pass that reads and shuffles only the key columns."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts_df = df.groupingSets([key, []], *key).agg(
        F.count("*").alias("_rows"), (F.grouping_id() > 0).alias("_is_total")
    )
    # A hot key fills over half a partition, so there are fewer than 2 * num_partitions of them.
    top_counts = (
        counts_df.where("_rows > 1")
        .select("_is_total", "_rows", F.xxhash64(*key).alias("_hash"))
        .orderBy(F.desc("_is_total"), F.desc("_rows"))
        .limit(1 + 2 * num_partitions)
        .collect()
    )
    if len(top_counts) < 2:
        return NO_DUPLICATE_KEYS
    total, *duplicate_keys = top_counts
    threshold = total["_rows"] / num_partitions / 2
    return KeyDistribution(
        key=tuple(df.schema[name] for name in key),
        repeats=True,
        hot_hashes=tuple(
            row["_hash"] for row in duplicate_keys if row["_rows"] > threshold
        ),
        shares=_SALTS_PER_PARTITION * num_partitions,
    )


def select_top_per_key(
    df: DataFrame,
    key: Sequence[str],
    ranking_columns: Sequence[str],
    *,
    least: bool = False,
) -> DataFrame:
    """Return the greatest (or least) row per key by the ranking columns, with nulls lowest.

    Only the key and ranking columns are kept. Partial aggregation means that each task shuffles
    one row per key, regardless of how many it reads.
    """
    value_columns = [name for name in ranking_columns if name not in key]
    if not value_columns:
        return df.select(*key).distinct()
    top_row = (F.min if least else F.max)(F.struct(*value_columns))
    return df.groupBy(*key).agg(top_row.alias("_best")).select(*key, "_best.*")


def flag_first_per_key(
    df: DataFrame,
    distribution: KeyDistribution,
    order_by: Sequence[Column],
    flag_column: str,
) -> DataFrame:
    """Add ``flag_column``, which is true only for the first row of each key. All rows are kept.

    Hot keys are ranked in two stages: within each salt bucket, then across the buckets' top rows.
    """
    if not distribution.repeats:
        return df.withColumn(flag_column, F.lit(True))
    key = [field.name for field in distribution.key]

    def is_first(*partition_columns: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*partition_columns).orderBy(*order_by)
            )
            == 1
        )

    if not distribution.hot_hashes:
        return df.withColumn(flag_column, is_first(*key))
    hot_df = (
        df.where(distribution.is_hot())
        .withColumn("_share", distribution.share(df.columns))
        .withColumn(
            "_share",
            F.when(is_first(*key, "_share"), _FINALIST_SALT).otherwise(F.col("_share")),
        )
        .withColumn(
            flag_column, is_first(*key, "_share") & (F.col("_share") == _FINALIST_SALT)
        )
    )
    return (
        df.where(~distribution.is_hot())
        .withColumn(flag_column, is_first(*key))
        .union(hot_df.drop("_share"))
    )
