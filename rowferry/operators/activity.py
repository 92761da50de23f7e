"""Write activity over time, for choosing a recovery point or a low-traffic window.

Each operator first aggregates the change feed to one row per tick. Subsequent unpartitioned
windows see only those rows, so their size depends on the time range rather than the data volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.decimals import combine_amount_parts, split_amount
from rowferry.functions.times import (
    DAY,
    HOUR,
    TimeGrid,
    to_utc_datetime,
    instant,
    previous_instant,
)
from rowferry.operators.feed import COMMIT_COLUMN, DELETED_COLUMN, ChangeFeed
from rowferry.operators.skew import select_top_per_key

_HOURS_PER_DAY = DAY // HOUR
# 2^16 registers give distinct counts a standard error of 0.4%.
_HLL_PRECISION = 16


def compute_state_timeline(
    feed: ChangeFeed, ticks: TimeGrid, amount_col: str
) -> DataFrame:
    """Compute the table's ``live_rows`` and exact ``total_amount`` at each tick (``read_ts``).

    Uses a single pass over the feed: each key contributes its delta since its previous tick, and
    the deltas are accumulated into a running total.
    """
    tick = ticks.first_to_see(F.col(COMMIT_COLUMN)).alias("_tick")
    versions_df = feed.until(ticks.at(ticks.count - 1)).rows.select("*", tick)
    latest_df = select_top_per_key(
        versions_df, [*feed.key, "_tick"], [COMMIT_COLUMN, DELETED_COLUMN, amount_col]
    )

    is_live = ~F.col(DELETED_COLUMN)
    high, low = split_amount(F.coalesce(F.when(is_live, F.col(amount_col)), F.lit(0)))
    metrics = {"_rows": is_live.cast("bigint"), "_high": high, "_low": low}
    key_window = Window.partitionBy(*feed.key).orderBy("_tick")
    deltas_df = (
        latest_df.withColumns(metrics)
        .withColumns(
            {name: F.col(name) - F.lag(name, 1, 0).over(key_window) for name in metrics}
        )
        .groupBy("_tick")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    running_totals = {
        name: F.zeroifnull(F.sum(name).over(Window.orderBy("_tick")))
        for name in metrics
    }
    return _fill_missing_ticks(deltas_df, ticks).select(
        ticks.time_of(F.col("_tick")).alias("read_ts"),
        running_totals["_rows"].alias("live_rows"),
        combine_amount_parts(running_totals["_high"], running_totals["_low"]).alias(
            "total_amount"
        ),
    )


def detect_write_bursts(
    feed: ChangeFeed, periods: TimeGrid, factor: int = 10
) -> DataFrame:
    """Find runs of consecutive periods with more than ``factor`` times the mean version count.

    ``read_ts`` is the latest timestamp at which a read sees none of the burst's writes.
    """
    feed_in_range = feed.during(periods.first, periods.at(periods.count))
    versions_df = (
        feed_in_range.select()
        .distinct()
        .withColumn("_tick", periods.floor(F.col(COMMIT_COLUMN)))
    )
    burst_ticks_df = (
        versions_df.groupBy("_tick")
        .count()
        .withColumn("_total", F.sum("count").over(Window.partitionBy()))
        .where(F.col("count") * periods.count > F.col("_total") * factor)
        .withColumn(
            "_run", F.col("_tick") - F.row_number().over(Window.orderBy("_tick"))
        )
        .select("_tick", "_run")
    )
    return (
        versions_df.join(burst_ticks_df, "_tick")
        .groupBy("_run")
        .agg(
            periods.time_of(F.min("_tick")).alias("burst_start"),
            periods.time_of(F.max("_tick") + 1).alias("burst_end"),
            F.count("*").alias("versions"),
            F.count_if(DELETED_COLUMN).alias("deletes"),
            F.count_distinct(F.struct(*feed.key)).alias("keys_touched"),
            previous_instant(F.min(COMMIT_COLUMN)).alias("read_ts"),
        )
        .drop("_run")
    )


def estimate_distinct_since(
    feed: ChangeFeed, ticks: TimeGrid, **columns: str
) -> DataFrame:
    """Estimate the number of distinct values written after each tick (``read_ts``).

    Each keyword argument maps an output column to the feed column whose non-null values it counts.
    One HyperLogLog sketch is built per period, and only the sketches are merged for earlier ticks.
    """
    changes_df = feed.rows.where(F.col(COMMIT_COLUMN) > instant(ticks.first))
    last_tick_before = (
        F.least(ticks.first_to_see(F.col(COMMIT_COLUMN)), F.lit(ticks.count)) - 1
    )
    sketches_df = changes_df.groupBy(last_tick_before.alias("_period")).agg(
        *[
            F.hll_sketch_agg(
                F.when(F.isnotnull(source_col), F.xxhash64(source_col)), _HLL_PRECISION
            ).alias(name)
            for name, source_col in columns.items()
        ]
    )
    estimates_df = (
        sketches_df.withColumn("_tick", F.explode(F.sequence(F.lit(0), "_period")))
        .groupBy("_tick")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in columns
            ]
        )
    )
    read_ts = ticks.time_of(F.col("_tick")).alias("read_ts")
    return _fill_missing_ticks(estimates_df, ticks).fillna(0).select(read_ts, *columns)


def forecast_load(
    feed: ChangeFeed, day: str | datetime, training_days: int
) -> DataFrame:
    """Forecast hourly version counts for ``day`` from the preceding ``training_days`` days.

    ``predicted_load`` is the median for the same hour across the training days, which is robust
    to one-off bursts. ``actual_load`` is the count recorded in the feed for that hour so far.
    """
    total_days = training_days + 1
    hours = TimeGrid(
        to_utc_datetime(day) - training_days * DAY, HOUR, total_days * _HOURS_PER_DAY
    )
    versions_df = feed.during(hours.first, hours.at(hours.count)).select().distinct()
    hourly_counts_df = versions_df.groupBy(
        hours.floor(F.col(COMMIT_COLUMN)).alias("_tick")
    ).count()
    is_training = F.col("_tick") < training_days * _HOURS_PER_DAY
    return (
        _fill_missing_ticks(hourly_counts_df, hours)
        .fillna(0)
        .groupBy((F.col("_tick") % _HOURS_PER_DAY).alias("_hour"))
        .agg(
            hours.time_of(F.max("_tick")).alias("hour_start"),
            F.max_by("count", "_tick").alias("actual_load"),
            F.median(F.when(is_training, F.col("count"))).alias("predicted_load"),
        )
        .drop("_hour")
    )


def _fill_missing_ticks(per_tick_df: DataFrame, ticks: TimeGrid) -> DataFrame:
    return ticks.frame(per_tick_df.sparkSession).join(per_tick_df, "_tick", "left")
