"""Monitoring plans that profile a source and its history to size jobs, schedule them and trace
data corruption."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.times import DAY, HOUR, MINUTE, TimeGrid
from rowferry.operators.activity import (
    estimate_distinct_since,
    forecast_load,
    compute_state_timeline,
    detect_write_bursts,
)
from rowferry.operators.anomalies import score_commits
from rowferry.operators.profile import (
    find_frequent_values,
    estimate_key_overlap,
    compute_length_quantiles,
)
from rowferry.plans.tables import BALANCES, RETAINED_FROM, RETAINED_UNTIL
from rowferry.plans.workspace import open_source
from rowferry.sources.parquet import ParquetDatabase


def hourly_state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total amount at each retained hour to show when corruption began."""
    hourly_grid = TimeGrid.spanning(RETAINED_FROM, RETAINED_UNTIL, HOUR)
    return compute_state_timeline(
        open_source(spark, data_dir).feed("source_rows"), hourly_grid, "amount"
    )


def find_recovery_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of writes or deletes and return the last safe read timestamp before each."""
    minute_grid = TimeGrid.periods_in(RETAINED_FROM, RETAINED_UNTIL, MINUTE)
    return detect_write_bursts(
        open_source(spark, data_dir).feed("source_rows"), minute_grid
    )


def detect_damaging_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank commits by anomaly score, whether they occur in a burst or are spread over time."""
    return score_commits(open_source(spark, data_dir).feed("source_rows"), "txn_tag")


def detect_slow_corruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank running balance commits by anomaly score to find bad writes spread across a week."""
    return score_commits(
        ParquetDatabase(spark, data_dir, [BALANCES]).feed("balances"), "txn_tag"
    )


def forecast_write_load(
    spark: SparkSession,
    data_dir: str,
    day: str = "2022-01-03T00:00:00Z",
    training_days: int = 6,
) -> DataFrame:
    """Forecast hourly write volume for a day so that bulk jobs can be scheduled off-peak."""
    return forecast_load(
        open_source(spark, data_dir).feed("source_rows"), day, training_days
    )


def approx_recovery_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct keys and owners affected by a rollback to each retained midnight."""
    feed = open_source(spark, data_dir).feed("source_rows")
    daily_grid = TimeGrid.periods_in(RETAINED_FROM, RETAINED_UNTIL, DAY)
    return estimate_distinct_since(
        feed, daily_grid, changed_keys="row_key", changed_owners="owner_id"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys and owners that each account for at least 1% of the writes in a replay."""
    versions_df = open_source(spark, data_dir).read("source_versions")
    hot_keys_df = find_frequent_values(versions_df, ("row_key", "owner_id"), share=0.01)
    return hot_keys_df.withColumnsRenamed({"value": "hot_id", "rows": "estimated_rows"})


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many keys the staged and source tables each share with the destination."""
    source = open_source(spark, data_dir)
    input_dfs = source.read_together(["staged_rows", "source_rows"])
    return estimate_key_overlap(input_dfs, source.read("dest_rows"), ["row_key"])


def approx_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile string lengths in three tables to help choose a destination length limit."""
    tables = ("source_rows", "source_versions", "staged_rows")
    profiles = [
        compute_length_quantiles(
            df, "row_value", permilles=(500, 900, 990, 999, 1000)
        ).select(F.lit(table).alias("table_name"), "*")
        for table, df in open_source(spark, data_dir).read_together(tables).items()
    ]
    return reduce(DataFrame.union, profiles)
