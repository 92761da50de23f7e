"""Per-key running totals that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    *,
    value: str,
    key: str,
    part: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows with the same ``key``, 0 for the first row.

    ``part`` splits a key's rows into sub-partitions and must be non-decreasing in ``order``. Each
    sub-partition is summed independently, so the per-key window sees only one subtotal for each.
    The sum of the preceding subtotals is then prepended to each sub-partition as an offset row.
    """

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    offsets_df = (
        df.groupBy(key, part)
        .agg(F.sum(value).alias(value))
        .withColumns({value: sum_preceding([key], [part]), "_given": F.lit(False)})
        .where(F.col(value).isNotNull())
    )
    return (
        df.withColumn("_given", F.lit(True))
        .unionByName(offsets_df, allowMissingColumns=True)
        .withColumn(
            output_col, F.zeroifnull(sum_preceding([key, part], ["_given", *order]))
        )
        .where("_given")
        .drop("_given")
    )
