"""Reconcile the reports and failure logs of previous runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.lines import is_complete_line


def reconcile_logs(reports_df: DataFrame, failures_df: DataFrame) -> DataFrame:
    """Count the applied changes per ``run_id`` by comparing the ``line`` column of both logs.

    Each failure line offsets one identical report line from the same run; unmatched failures are
    ``unreported``. Truncated lines count only as ``broken``. Identical lines are aggregated rather
    than joined, so neither a large run nor a heavily duplicated line causes a row explosion.
    """
    lines_df = reports_df.withColumn("_failed", F.lit(False)).unionByName(
        failures_df.withColumn("_failed", F.lit(True))
    )
    complete_line = F.when(is_complete_line(F.col("line")), F.col("line")).alias(
        "_line"
    )
    counts_df = lines_df.groupBy("run_id", complete_line).agg(
        F.count_if(~F.col("_failed")).alias("_reports"),
        F.count_if("_failed").alias("_failures"),
    )
    reported = F.col("_reports")
    failed = F.col("_failures")
    is_complete = F.isnotnull("_line")
    matched = F.least(reported, failed)

    def sum_if(count: Column, condition: Column = is_complete) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return counts_df.groupBy("run_id").agg(
        sum_if(reported).alias("attempted"),
        sum_if(failed).alias("failed"),
        sum_if(reported - matched).alias("applied"),
        sum_if(failed - matched).alias("unreported"),
        sum_if(reported + failed, ~is_complete).alias("broken"),
    )
